"""Previous and next values along a key's history, split for busy keys.

``lag``/``lead`` over ``Window.partitionBy(key)`` put a key's whole history
in one task; a key holding a third of all rows would then run on one core.
Here the history is cut into (key, slice) pieces, e.g. calendar months,
each handled by its own window.  Only the first (or last) row of a slice
needs a value from outside it: the neighbour slice's last (or first) value,
taken from a summary with one row per (key, slice).  That summary's own
window per key covers only the slices, a few rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_slice(ts: str) -> Column:
    return F.date_trunc("month", F.col(ts))


def previous_in_key(df: DataFrame, key: str, order: list[str], value: str, out: str,
                    slice_col: Column) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key by ``order``."""
    sliced = df.withColumn("_slice", slice_col)
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    within = sliced.withColumn("_pos", F.row_number().over(w)) \
        .withColumn(out, F.lag(value).over(w))
    last = sliced.groupBy(key, "_slice").agg(
        F.max_by(value, F.struct(*order)).alias("_edge"))
    neighbour = last.withColumn(
        "_outside", F.lag("_edge").over(Window.partitionBy(key).orderBy("_slice"))
    ).select(key, "_slice", "_outside")
    return within.join(neighbour, [key, "_slice"], "left").withColumn(
        out, F.when(F.col("_pos") == 1, F.col("_outside")).otherwise(F.col(out))
    ).drop("_slice", "_pos", "_outside")


def running_max(df: DataFrame, order: str, value: str, out: str, slice_rows: int = 100_000) -> DataFrame:
    """Add ``out``: the largest ``value`` up to each row by ``order``, a whole-number
    column with few gaps.  The rows are cut into slices of ``slice_rows`` numbers."""
    sliced = df.withColumn("_slice", F.floor(F.col(order) / slice_rows))
    upto = Window.partitionBy("_slice").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy("_slice").agg(F.max(value).alias("_most")) \
        .select("_slice", F.max("_most").over(earlier).alias("_before"))
    return sliced.withColumn("_within", F.max(value).over(upto)).join(before, "_slice") \
        .withColumn(out, F.greatest("_within", "_before")).drop("_slice", "_within", "_before")


def next_in_key(df: DataFrame, key: str, order: list[str], value: str, out: str,
                slice_col: Column) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key by ``order``."""
    sliced = df.withColumn("_slice", slice_col)
    w = Window.partitionBy(key, "_slice").orderBy(*[F.col(c).desc() for c in order])
    within = sliced.withColumn("_pos", F.row_number().over(w)) \
        .withColumn(out, F.lag(value).over(w))
    first = sliced.groupBy(key, "_slice").agg(
        F.min_by(value, F.struct(*order)).alias("_edge"))
    neighbour = first.withColumn(
        "_outside", F.lead("_edge").over(Window.partitionBy(key).orderBy("_slice"))
    ).select(key, "_slice", "_outside")
    return within.join(neighbour, [key, "_slice"], "left").withColumn(
        out, F.when(F.col("_pos") == 1, F.col("_outside")).otherwise(F.col(out))
    ).drop("_slice", "_pos", "_outside")
