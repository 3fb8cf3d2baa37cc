"""Dense surrogate keys that do not depend on how the data is split.

Numbering rows 1..n in a total order with a global ``row_number`` window
would pull every row into one task.  Instead the rows are range-partitioned
on the order, sorted inside each partition, and each row's position inside
its partition is combined with the number of rows in all earlier
partitions.  The partition counts form a table with one row per partition,
so broadcasting it is bounded by the partition count, not the data.  The
tagged rows are written to the shared folder before they are counted, so
the counts and the positions come from the same rows and a lost executor
recomputes nothing that could shift the numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcube.session import materialize

_POSITION_BITS = 33


def dense_ids(df: DataFrame, order: list[str], id_col: str, start=0,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row in ``order`` (1-based).

    ``order`` must be a total order (unique over the rows).  ``start`` may be
    an int or a one-row DataFrame column expression result (a Python int is
    simplest: the largest existing id).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # written first: range partitioning samples its input in a separate job
    source = materialize(df)
    ranged = materialize(source.repartitionByRange(partitions, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_row_tag", F.monotonically_increasing_id()))
    tagged = ranged.withColumn("_part", F.shiftright("_row_tag", _POSITION_BITS)) \
        .withColumn("_pos", F.col("_row_tag").bitwiseAND((1 << _POSITION_BITS) - 1))
    offsets = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_offset", F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))) \
        .select("_part", "_offset")
    return tagged.join(F.broadcast(offsets), "_part") \
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_pos") + 1).cast("bigint")) \
        .drop("_row_tag", "_part", "_pos", "_offset")


def max_id(df: DataFrame, column: str = "id") -> int:
    """The largest value of ``column``, 0 for an empty table (one aggregate row)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
