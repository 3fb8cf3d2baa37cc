"""The store's customers, orders and deliveries as stored tables.

Appended batches and status updates are committed on their own, so each costs its own
size.  Compaction writes every table anew as one version, with all statuses applied; a
stop midway leaves the earlier versions in force.  A delivery remembers which update
gave its status, so an older or resent update changes nothing after compaction either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcube import schemas
from shopcube.plans.store_jobs import store_batch_append
from shopcube.session import run_dir
from shopcube.sources import snapshots, tables
from shopcube.streaming.status_stream import batch_winners

DELIVERIES = "shop_deliveries"
_UPDATE = [T.StructField("updated_at", T.TimestampNTZType()), T.StructField("update_id", T.LongType())]


class StoreTables:
    """The three tables below the folder ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _compacted(self) -> tuple[int | None, int]:
        """The latest compacted version and the last status batch in it."""
        latest = snapshots.latest_version(self.spark, f"{self.base}/compacted")
        return latest, 0 if latest is None else snapshots.meta(self.spark, f"{self.base}/compacted", latest)["statuses_through"]

    def paths(self, name: str) -> list[str]:
        """The folders that hold the rows of a table: one after compaction."""
        return snapshots.batch_paths(self.spark, self.base, name)

    def _statuses(self) -> list[str]:
        statuses = f"{self.base}/statuses"
        return [snapshots.table_path(self.spark, statuses, v, "winners")
                for v in snapshots.committed_versions(self.spark, statuses, self._compacted()[1])]

    def _deliveries(self) -> DataFrame:
        rows = self.spark.read.schema(T.StructType([*schemas.DELIVERIES, *_UPDATE])).parquet(*self.paths(DELIVERIES))
        if not (paths := self._statuses()):
            return rows
        winners = self.spark.read.parquet(*paths).groupBy(F.col("delivery_id").alias("id")).agg(F.max("winner").alias("winner"))
        later = F.struct("winner.updated_at", "winner.update_id") > F.struct("updated_at", "update_id")
        newer = F.col("winner").isNotNull() & (F.col("update_id").isNull() | later)
        return rows.join(winners, "id", "left").select(
            "id", "order_id", "delivery_date", F.when(newer, F.col("winner.new_status")).otherwise(F.col("status")).alias("status"),
            *[F.when(newer, F.col(f"winner.{f.name}")).otherwise(F.col(f.name)).alias(f.name) for f in _UPDATE])

    def read(self, name: str) -> DataFrame:
        """A table with every committed batch and status update."""
        if name == DELIVERIES:
            return self._deliveries().select(*schemas.DELIVERIES.fieldNames())
        return self.spark.read.parquet(*self.paths(name))

    def create(self, extracts: dict[str, DataFrame]) -> None:
        """Start the store from the rows of each table, once."""
        snapshots.commit(self.spark, self.base, extracts, version=1)

    def append(self, signups: DataFrame, order_requests: DataFrame, delivery_requests: DataFrame, batch_id: str) -> DataFrame:
        """Append one day's batches; see :func:`store_batch_append` for what it returns."""
        return store_batch_append(self.spark, self.base, *map(self.read, schemas.STORE_TABLES),
                                  signups, order_requests, delivery_requests, batch_id)

    def update_statuses(self, updates: DataFrame) -> None:
        """Commit a batch of status updates, those of unknown deliveries apart."""
        winners, rejected = batch_winners(updates, self.read(DELIVERIES))
        snapshots.commit(self.spark, f"{self.base}/statuses", {"winners": winners, "quarantine": rejected})

    def compact(self) -> None:
        """Write each table as one version; with nothing new, nothing is written."""
        appended = snapshots.latest_version(self.spark, self.base)
        updated = snapshots.latest_version(self.spark, f"{self.base}/statuses") or 0
        through = {"through": appended, "statuses_through": updated}
        latest, _ = self._compacted()
        if latest is not None and snapshots.meta(self.spark, f"{self.base}/compacted", latest) == through:
            return
        rows = {name: self._deliveries() if name == DELIVERIES else self.read(name) for name in schemas.STORE_TABLES}
        snapshots.commit(self.spark, f"{self.base}/compacted", rows, meta=through)


def store_compaction_job(spark: SparkSession, tables_dir: str, status_batches: int = 3) -> DataFrame:
    """The delivery table after a day's batches, status updates in several batches, and compaction."""
    load = lambda name: tables.load(spark, tables_dir, name)
    store = StoreTables(spark, run_dir(spark, "store_compaction"))
    store.create({name: load(name) for name in schemas.STORE_TABLES})
    store.append(load("signups"), load("order_requests"), load("delivery_requests"), batch_id=tables_dir)
    for batch in range(status_batches):
        store.update_statuses(load("status_updates").where(F.pmod("update_id", F.lit(status_batches)) == batch))
    store.compact()
    return store.read(DELIVERIES)
