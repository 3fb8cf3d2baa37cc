"""Warehouse jobs and reports over the change log.

The log is replayed into two type-2 dimensions (customers by city, products
by price) and point-in-time facts; reports then join facts to the exact
versions they are bound to.  The order documents are the same summary with
money as floating point, kept in a JSON document table upserted by order id.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube import schemas
from shopcube.functions.columns import instant
from shopcube.operators import facts as fact_ops
from shopcube.operators import scd2
from shopcube.operators.sequences import month_slice, next_in_key
from shopcube.session import materialize, run_dir
from shopcube.sources import snapshots, tables

DEFAULT_BATCH_TS = dt.datetime(2025, 1, 1)
DEFAULT_AS_OF = dt.datetime(2024, 7, 1)
DEFAULT_CUSTOMER = "C1"
DOCUMENT_COLUMNS = [f.name for f in schemas.ORDER_DOCUMENTS.fields]


class Warehouse(NamedTuple):
    customers: scd2.Replay
    products: scd2.Replay
    facts: DataFrame        # order_id, product_dim_id, customer_dim_id, order_date, amount
    order_rejects: DataFrame


def log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "warehouse_log")


def replay_dimensions(calls: DataFrame) -> tuple[scd2.Replay, scd2.Replay]:
    """Replay customers and products side by side from calls held once each.

    The two replays share no data, so their Spark jobs are submitted from
    two threads and run concurrently on the same session.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(scd2.replay_calls, calls, scd2.CUSTOMERS)
        products = pool.submit(scd2.replay_calls, calls, scd2.PRODUCTS)
        return customers.result(), products.result()


def replay(raw_log: DataFrame, keep_position: bool = False) -> Warehouse:
    """Replay the whole log: both dimensions, then the point-in-time facts.

    The distinct calls, the judged updates, the version history and the
    judged orders are written once to the shared folder, so the reports
    built on them read written rows instead of recomputing the replay.
    """
    calls = materialize(scd2.distinct_calls(raw_log))
    customers, products = replay_dimensions(calls)
    facts, rejects = fact_ops.facts_as_of(calls, products.positions, customers.positions,
                                          keep_position=keep_position)
    return Warehouse(customers, products, facts, rejects)


def write_warehouse(spark: SparkSession, out_dir: str, wh: Warehouse) -> int:
    """Commit dimensions, facts and rejected calls as one snapshot."""
    rejected = (wh.customers.rejected.unionByName(wh.products.rejected)
                .unionByName(wh.order_rejects))
    return snapshots.commit(spark, out_dir, {
        "dim_customers": wh.customers.versions,
        "dim_products": wh.products.versions,
        "fact_orders": wh.facts.select(*schemas.FACTS.fieldNames()),
        "rejected_calls": rejected,
    }, meta={"job": "warehouse_replay"})


def bound_orders(facts: DataFrame, customers: DataFrame, products: DataFrame, *more: str) -> DataFrame:
    """Every fact with its bound customer and product versions, nine columns,
    and those columns of ``facts`` named by ``more``."""
    c = customers.select(F.col("id").alias("customer_dim_id"), "customer_id",
                         F.col("name").alias("customer_name"), F.col("city").alias("customer_city"))
    p = products.select(F.col("id").alias("product_dim_id"), "product_id",
                        F.col("name").alias("product_name"), F.col("price").alias("product_price"))
    return facts.join(c, "customer_dim_id").join(p, "product_dim_id").select(
        "order_id", "order_date", "customer_id", "customer_name", "customer_city",
        "product_id", "product_name", "product_price", "amount", *more,
    )


def orders_summary(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The bound orders by date, then order id."""
    return bound_orders(facts, customers, products).orderBy("order_date", "order_id")


def to_documents(summary: DataFrame) -> DataFrame:
    """The summary as documents: money as the nearest double."""
    return summary.select(
        "order_id", "order_date", "customer_id", "customer_name", "customer_city",
        "product_id", "product_name", F.col("product_price").cast("double").alias("product_price"),
        F.col("amount").cast("double").alias("amount"))


def amount_per_city(summary: DataFrame) -> DataFrame:
    return summary.groupBy(F.col("customer_city").alias("city")).agg(
        F.sum("amount").alias("total_amount")).orderBy(
        F.col("total_amount").desc(), F.col("city").asc_nulls_last())


def city_month_amounts(summary: DataFrame) -> DataFrame:
    """Order amount per city and month of the order date; a null city is one group."""
    month = F.trunc("order_date", "month").alias("month")
    return summary.groupBy(F.col("customer_city").alias("city"), month).agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"))


def cities_per_customer(customers: DataFrame) -> DataFrame:
    """Distinct non-null cities over each customer's whole history."""
    return customers.groupBy("customer_id").agg(
        F.count_distinct("city").alias("city_count")).orderBy("customer_id")


def customer_order_history(summary: DataFrame, customer_key: str) -> DataFrame:
    return summary.where(F.col("customer_id") == F.lit(customer_key)).select(
        "order_id", "order_date", "customer_city", "product_name", "product_price", "amount",
    ).orderBy("order_date", "order_id")


def price_minus_amount(summary: DataFrame) -> DataFrame:
    """Exact total of list price minus amount; one null row when empty."""
    return summary.agg(F.sum(F.col("product_price") - F.col("amount")).alias(
        "total_price_minus_amount"))


def doc_cities_per_customer(documents: DataFrame) -> DataFrame:
    """Distinct cities ordered from per customer, a null city counting once."""
    return documents.groupBy("customer_id", "customer_city").agg(F.lit(1).alias("_one")) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("city_count")).orderBy("customer_id")


def doc_price_minus_amount(documents: DataFrame) -> DataFrame:
    """Double total of price minus amount; no row at all when empty."""
    return documents.agg(
        F.sum(F.col("product_price") - F.col("amount")).alias("total_price_minus_amount"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0).select("total_price_minus_amount")


def history_audit(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per business key: versions, open versions and gaps between neighbours."""
    def audit(versions: DataFrame, entity: str, key: str) -> DataFrame:
        flagged = next_in_key(versions, key, ["start_date", "id"], "start_date", "_next",
                              month_slice("start_date")).withColumn(
            "_gap", F.col("_next").isNotNull()
            & (F.col("end_date").isNull() | (F.col("end_date") != F.col("_next"))))
        return flagged.groupBy(key).agg(
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(F.col("end_date").isNull(), 1)).alias("current_versions"),
            F.count(F.when(F.col("_gap"), 1)).alias("gaps"),
        ).select(F.lit(entity).alias("entity"), F.col(key).alias("business_key"),
                 "versions", "current_versions", "gaps")
    return audit(customers, "customer", "customer_id").unionByName(
        audit(products, "product", "product_id"))


def as_of(versions: DataFrame, key: str, value: str, at) -> DataFrame:
    """Each key's version valid at instant ``at``: start <= at < end."""
    ts = instant(at)
    return versions.where((F.col("start_date") <= ts)
                          & (F.col("end_date").isNull() | (ts < F.col("end_date")))).select(
        key, value, F.col("id").alias("version_id"))


class DocumentTable:
    """A JSON document table upserted by ``order_id``.

    Every upsert commits only its own documents as a new version, so a sync
    writes in proportion to what changed.  Reading takes, per order id, the
    document of the newest committed version holding it (new ids are added,
    existing ones replaced, nothing is deleted), starting from the last
    compacted full version.  :meth:`compact` writes the current table as a
    full version.  The sync mark is kept in each version's commit record,
    so documents and mark always move together.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _meta(self, version: int) -> dict:
        return snapshots.meta(self.spark, self.base, version)

    def latest(self, orders: DataFrame | None = None) -> tuple[DataFrame | None, dict]:
        """The current documents, only those of the ids in ``orders`` if given, and the
        metadata committed last; None for an empty table."""
        versions = snapshots.committed_versions(self.spark, self.base)
        if not versions:
            return None, {}
        paths = []
        for version in reversed(versions):
            paths.append(snapshots.table_path(self.spark, self.base, version, "documents"))
            if self._meta(version).get("full"):
                break
        version = F.substring_index(F.substring_index("_metadata.file_path", "/v=", -1), "/", 1).cast("long")
        parts = self.spark.read.schema(schemas.ORDER_DOCUMENTS).options(**snapshots.JSON_OPTIONS).json(paths)
        parts = parts.withColumn("_version", version)
        if orders is not None:
            parts = parts.join(orders.select("order_id"), "order_id", "left_semi")
        # a version holds an order once, so there is nothing to merge before the shuffle
        newest = parts.repartition("order_id").groupBy("order_id").agg(
            F.max_by(F.struct(*DOCUMENT_COLUMNS), "_version").alias("_doc"))
        return newest.select("order_id", *(f"_doc.{c}" for c in DOCUMENT_COLUMNS if c != "order_id")), self._meta(versions[-1])

    def upsert(self, documents: DataFrame, meta: dict | None = None) -> DataFrame:
        _, old_meta = self.latest()
        merged_meta = {**old_meta, **(meta or {})}
        merged_meta.pop("full", None)
        snapshots.commit(self.spark, self.base, {"documents": documents.select(*DOCUMENT_COLUMNS)},
                         meta=merged_meta, fmt="json")
        return self.latest()[0]

    def compact(self) -> None:
        current, meta = self.latest()
        if current is not None:
            snapshots.commit(self.spark, self.base, {"documents": current},
                             meta={**meta, "full": True}, fmt="json")


def incremental_sync(table: DocumentTable, summary_with_position: DataFrame) -> DataFrame:
    """Upsert the documents of orders logged at or after the stored mark.

    ``summary_with_position`` is the order summary plus each order call's
    ``logged_at``.  Orders logged right at the mark may have been synced before;
    their documents are left out if they are stored just so already.
    The new mark is the latest ``logged_at`` synced and is committed with the
    documents; with nothing new, nothing is written.
    """
    current, meta = table.latest()
    mark = meta.get("mark")
    batch = summary_with_position
    if mark is not None:
        batch = batch.where(F.col("logged_at") >= instant(mark))
    batch = materialize(batch)
    newest = batch.agg(F.max("logged_at")).first()[0]
    if newest is None:
        return current
    documents = to_documents(batch)
    if current is not None:
        maybe_synced = F.lit(True) if mark is None else F.col("logged_at") == instant(mark)
        again = to_documents(batch.where(maybe_synced))
        if not again.isEmpty():  # else the stored documents need not be read
            stored = table.latest(again)[0]
            again = again.join(stored, [again[c].eqNullSafe(stored[c]) for c in DOCUMENT_COLUMNS], "left_anti")
            documents = to_documents(batch.where(~maybe_synced)).unionByName(again)
        if newest.isoformat() == mark and documents.isEmpty():
            return current
    return table.upsert(documents, meta={"mark": newest.isoformat()})


# Jobs over a tables folder -------------------------------------------------

def _summary(wh: Warehouse) -> DataFrame:
    return bound_orders(wh.facts, wh.customers.versions, wh.products.versions)


def scd2_add_products_job(spark, tables_dir):
    result = scd2.replay_adds(log(spark, tables_dir), scd2.PRODUCTS)
    return _commit_versions(spark, "scd2_add_products", result)


def scd2_add_customers_job(spark, tables_dir):
    result = scd2.replay_adds(log(spark, tables_dir), scd2.CUSTOMERS)
    return _commit_versions(spark, "scd2_add_customers", result)


def scd2_customer_city_job(spark, tables_dir):
    result = scd2.replay_dimension(log(spark, tables_dir), scd2.CUSTOMERS)
    return _commit_versions(spark, "scd2_customer_city", result)


def scd2_product_price_job(spark, tables_dir):
    result = scd2.replay_dimension(log(spark, tables_dir), scd2.PRODUCTS)
    return _commit_versions(spark, "scd2_product_price", result)


def _commit_versions(spark, name, result: scd2.Replay) -> DataFrame:
    out = run_dir(spark, name)
    version = snapshots.commit(spark, out, {"versions": result.versions,
                                            "quarantine": result.rejected}, meta={"job": name})
    return snapshots.read(spark, out, "versions", version)


def fact_load_current_job(spark, tables_dir, batch_ts=DEFAULT_BATCH_TS):
    calls = materialize(scd2.distinct_calls(log(spark, tables_dir)))
    customers, products = replay_dimensions(calls)
    facts, rejected = fact_ops.facts_current(calls, products.versions, customers.versions,
                                             batch_ts)
    out = run_dir(spark, "fact_load_current")
    version = snapshots.commit(spark, out, {"fact_orders": facts, "quarantine": rejected})
    return snapshots.read(spark, out, "fact_orders", version)


def fact_load_asof_job(spark, tables_dir):
    wh = replay(log(spark, tables_dir))
    out = run_dir(spark, "fact_load_asof")
    version = snapshots.commit(spark, out, {"fact_orders": wh.facts,
                                            "quarantine": wh.order_rejects})
    return snapshots.read(spark, out, "fact_orders", version)


def warehouse_replay_job(spark, tables_dir):
    """Replay the whole log, write all tables, return the rejected calls."""
    out = run_dir(spark, "warehouse_replay")
    version = write_warehouse(spark, out, replay(log(spark, tables_dir)))
    return snapshots.read(spark, out, "rejected_calls", version)


def scd2_history_audit_job(spark, tables_dir):
    customers, products = replay_dimensions(materialize(scd2.distinct_calls(log(spark, tables_dir))))
    return history_audit(customers.versions, products.versions)


def _log_until(spark, tables_dir, at) -> DataFrame:
    """The calls up to ``at``; later ones cannot change what held then."""
    return log(spark, tables_dir).where(F.col("logged_at") <= instant(at))


def customer_city_as_of_job(spark, tables_dir, at=DEFAULT_AS_OF):
    versions = scd2.replay_dimension(_log_until(spark, tables_dir, at), scd2.CUSTOMERS).versions
    return as_of(versions, "customer_id", "city", at)


def product_price_as_of_job(spark, tables_dir, at=DEFAULT_AS_OF):
    versions = scd2.replay_dimension(_log_until(spark, tables_dir, at), scd2.PRODUCTS).versions
    return as_of(versions, "product_id", "price", at)


def orders_summary_job(spark, tables_dir):
    wh = replay(log(spark, tables_dir))
    return orders_summary(wh.facts, wh.customers.versions, wh.products.versions)


def amount_per_city_job(spark, tables_dir):
    return amount_per_city(_summary(replay(log(spark, tables_dir))))


def city_month_amounts_job(spark, tables_dir):
    return city_month_amounts(_summary(replay(log(spark, tables_dir))))


def cities_per_customer_job(spark, tables_dir):
    return cities_per_customer(
        scd2.replay_dimension(log(spark, tables_dir), scd2.CUSTOMERS).versions)


def customer_order_history_job(spark, tables_dir, customer_key=DEFAULT_CUSTOMER):
    return customer_order_history(_summary(replay(log(spark, tables_dir))), customer_key)


def price_minus_amount_job(spark, tables_dir):
    return price_minus_amount(_summary(replay(log(spark, tables_dir))))


def export_documents(spark: SparkSession, summary: DataFrame, out_dir: str) -> DataFrame:
    """Write one JSON document per order and read them back with the schema."""
    to_documents(summary).write.mode("errorifexists").options(**snapshots.JSON_OPTIONS).json(out_dir)
    return spark.read.schema(schemas.ORDER_DOCUMENTS).options(**snapshots.JSON_OPTIONS).json(out_dir)


def document_export_job(spark, tables_dir):
    return export_documents(spark, _summary(replay(log(spark, tables_dir))),
                            run_dir(spark, "document_export"))


def _documents(spark, tables_dir) -> DataFrame:
    return export_documents(spark, _summary(replay(log(spark, tables_dir))),
                            run_dir(spark, "order_documents"))


def doc_amount_per_city_job(spark, tables_dir):
    return amount_per_city(_documents(spark, tables_dir))


def doc_cities_per_customer_job(spark, tables_dir):
    return doc_cities_per_customer(_documents(spark, tables_dir))


def doc_customer_orders_job(spark, tables_dir, customer_key=DEFAULT_CUSTOMER):
    return customer_order_history(_documents(spark, tables_dir), customer_key)


def doc_price_minus_amount_job(spark, tables_dir):
    return doc_price_minus_amount(_documents(spark, tables_dir))


def summary_etl(spark: SparkSession, raw_log: DataFrame, doc_dir: str) -> DataFrame:
    """Extract the summary, turn it into documents, upsert them by order id."""
    return DocumentTable(spark, doc_dir).upsert(to_documents(_summary(replay(raw_log))))


def summary_etl_job(spark, tables_dir):
    return summary_etl(spark, log(spark, tables_dir), run_dir(spark, "summary_etl"))
