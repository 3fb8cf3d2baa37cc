"""Dimensions and point-in-time facts kept current from a streaming log.

Each micro-batch is one load of a :class:`StoredWarehouse`: only the histories it
touches are replayed, so a batch costs its own size, and a late row takes its
``logged_at`` place even when later calls were already applied.  The load carries
the batch's number, so a retried batch changes nothing, and the checkpoint resumes
after a stop.  ``StoredWarehouse.compact`` folds the batches so far into one; run
it now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopcube.plans.warehouse_store import StoredWarehouse


def start(spark: SparkSession, log_stream: DataFrame, state_dir: str, checkpoint_dir: str,
          available_now: bool = True, interval: str = "4 seconds") -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        StoredWarehouse(batch.sparkSession, state_dir).load(batch, batch_id + 1)

    writer = log_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def current_facts(spark: SparkSession, state_dir: str) -> DataFrame:
    return StoredWarehouse(spark, state_dir).facts(numbered=True).drop("logged_at")
