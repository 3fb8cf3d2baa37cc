"""The demand cube kept current while basket files arrive.

A file stream reads new CSV files of the feed's day folders (oldest first
by modification time, so in landing order).  Every micro-batch adds its
counts to the cube of the batch before, one running sum per cell, and publishes
the complete cube as a committed snapshot numbered by the batch, so a retried
batch changes nothing and readers always see a whole cube.
Progress lives in the checkpoint: after a stop the stream
resumes with the first file not yet committed, so no file is lost or counted
twice.  Unlike the scheduled incremental job, a file landing late in an old
folder is still counted once, since the stream tracks files, not folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopcube import schemas
from shopcube.operators import demand as ops
from shopcube.sources import feed, snapshots


def cell_stream(spark: SparkSession, feed_root: str, schema: T.StructType,
                files_per_batch: int = 50) -> DataFrame:
    """A stream of the positive cells of new CSV files in the day folders.

    Counts such as ``3.0`` are read as the batch scan reads them; a cell that
    is no whole number stops the stream instead of getting lost.  They are checked
    once unpivoted: code that checks every category's column is too long to be compiled."""
    wide = T.StructType([T.StructField(f.name, feed.ORDER_TYPES.get(f.name, T.DoubleType())) for f in schema])
    rows = spark.readStream.schema(wide).option("header", True).option("mode", "FAILFAST") \
        .option("enforceSchema", False).option("maxFilesPerTrigger", files_per_batch) \
        .option("pathGlobFilter", "*.csv").csv(f"{feed_root}/[^._]*")  # lists folders, not every file on its own
    cells = ops.unpivot_baskets(rows)
    return ops.positive_items(cells.withColumn("items_count", feed.whole(F.col("items_count"))))


def start(spark: SparkSession, feed_root: str, schema: T.StructType, cube_dir: str,
          checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 50,
          interval: str = "4 seconds", on_cube: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start keeping the cube below ``cube_dir`` current.

    ``available_now`` processes everything present and stops (a scheduled
    catch-up); otherwise the stream polls every ``interval``.  ``on_cube`` is
    called with the number of each version once it is committed, and again
    if the stream stopped before the call was done.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if not snapshots.is_committed(session, cube_dir, batch_id + 1):
            stored = current_cube(session, cube_dir) if snapshots.latest_version(session, cube_dir) else None
            snapshots.commit(session, cube_dir, {"cube": ops.add_cells(stored, batch)},
                             meta={"batch": batch_id}, version=batch_id + 1)
        if on_cube is not None:
            on_cube(batch_id + 1)

    writer = cell_stream(spark, feed_root, schema, files_per_batch).writeStream.foreachBatch(publish) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def current_cube(spark: SparkSession, cube_dir: str) -> DataFrame:
    return snapshots.read(spark, cube_dir, "cube", schema=schemas.CUBE)
