"""Delivery statuses kept current while status updates arrive as a stream.

Each micro-batch of raw update messages is split into updates for known
deliveries and updates naming no delivery (quarantined).  The known ones
are reduced to one winner per delivery (latest ``updated_at``, then
``update_id``) and the winners are written as the batch's own version, so a
batch writes rows in proportion to its size, never the whole table.

The current table is the base delivery table joined with the overall winner
per delivery across all committed batches.  Taking the maximum makes the
result independent of arrival order and batching: an old message arriving
late never overwrites a newer status, and a resent copy changes nothing.
A batch whose version is already committed is skipped on retry, and the
stream's checkpoint resumes after a stop with the next uncommitted batch.
:func:`compact` folds the batches so far into one; run it now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopcube.functions.columns import with_known_flag
from shopcube.sources import snapshots

STATUS_COLUMNS = ["id", "order_id", "delivery_date", "status"]


def batch_winners(updates: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(winner per known delivery, updates naming no delivery) for one batch."""
    known = with_known_flag(updates, "delivery_id", deliveries, "id", "_known")
    rejected = known.where(~F.col("_known")).drop("_known").dropDuplicates(["update_id"])
    winners = known.where(F.col("_known")).groupBy("delivery_id").agg(
        F.max(F.struct("updated_at", "update_id", "new_status")).alias("winner"))
    return winners, rejected


def start(spark: SparkSession, updates: DataFrame, deliveries: DataFrame, table_dir: str,
          checkpoint_dir: str, available_now: bool = True,
          interval: str = "4 seconds") -> StreamingQuery:
    """Apply the streaming ``updates`` to the deliveries kept below ``table_dir``."""
    base = f"{table_dir}/base"
    if snapshots.latest_version(spark, base) is None:
        snapshots.commit(spark, base, {"deliveries": deliveries.select(*STATUS_COLUMNS)})

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        winners, rejected = batch_winners(batch, snapshots.read(session, base, "deliveries"))
        snapshots.commit(session, f"{table_dir}/batches", {"winners": winners,
                                                           "quarantine": rejected},
                         meta={"batch": batch_id}, version=batch_id + 1)

    writer = updates.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def _overall(winners: DataFrame) -> DataFrame:
    return winners.groupBy("delivery_id").agg(F.max("winner").alias("winner"))


def _once(rejected: DataFrame) -> DataFrame:
    # a message may be sent again in a later batch
    return rejected.dropDuplicates(["update_id"])


def compact(spark: SparkSession, table_dir: str) -> None:
    """Fold all committed batches into one winner per delivery."""
    snapshots.compact(spark, f"{table_dir}/batches", {"winners": _overall, "quarantine": _once})


def current_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The delivery table with every committed batch applied."""
    deliveries = snapshots.read(spark, f"{table_dir}/base", "deliveries")
    paths = snapshots.batch_paths(spark, f"{table_dir}/batches", "winners")
    if not paths:
        return deliveries.select(*STATUS_COLUMNS)
    winners = _overall(spark.read.parquet(*paths))
    return deliveries.join(winners.withColumnRenamed("delivery_id", "id"), "id", "left").select(
        "id", "order_id", "delivery_date",
        F.when(F.col("winner").isNotNull(), F.col("winner.new_status"))
        .otherwise(F.col("status")).alias("status"))


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame | None:
    paths = snapshots.batch_paths(spark, f"{table_dir}/batches", "quarantine")
    return _once(spark.read.parquet(*paths)) if paths else None
