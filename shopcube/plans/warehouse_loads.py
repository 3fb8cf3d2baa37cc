"""The warehouse as scheduled loads keep it, while log calls arrive late.

A call carries the time it was made; it arrives when the calls before it in the log
have.  A load brings in what has arrived since the last one, so reports over the
stored tables, and documents synced from them, show what was known at that time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.functions.columns import instant
from shopcube.operators import scd2
from shopcube.operators.sequences import running_max
from shopcube.plans import warehouse
from shopcube.plans.warehouse_store import StoredWarehouse
from shopcube.session import materialize, run_dir

MONTHLY = [dt.datetime(2024 + month // 12, month % 12 + 1, 1) for month in range(1, 13)]


def with_arrival(log: DataFrame) -> DataFrame:
    """The distinct calls and when each ``arrived_at``: the latest ``logged_at`` of the calls up to it."""
    return running_max(scd2.distinct_calls(log), "seq", "logged_at", "arrived_at")


def load_on_schedule(store: StoredWarehouse, log: DataFrame, times: list[dt.datetime]) -> Iterator[dt.datetime | None]:
    """Load what arrived before each of ``times``, then the rest; yields the time after each load, None at last.

    The calls are first written apart by load, so that each load reads only its own."""
    past = [(F.col("arrived_at") >= instant(time)).cast("int") for time in times]
    number = F.coalesce(reduce(Column.__add__, past, F.lit(0)), F.lit(len(times)))
    folder = run_dir(store.spark, "arrived_calls")
    numbered = with_arrival(log).withColumn("load_number", number).drop("arrived_at")
    numbered.write.partitionBy("load_number").parquet(folder)
    calls = store.spark.read.schema(numbered.schema).parquet(folder)
    for n, time in enumerate([*times, None]):
        store.load(calls.where(F.col("load_number") == n).drop("load_number"))
        yield time


def city_report_per_load(store: StoredWarehouse, log: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Orders, amounts and discounts per city as the stored tables have them after each load."""
    reports = []
    for time in islice(load_on_schedule(store, log, times), len(times)):
        if not store.is_empty():
            reports.append(materialize(store.summary().groupBy(F.col("customer_city").alias("city")).agg(
                F.count("*").alias("facts"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
                F.sum(F.col("product_price") - F.col("amount")).cast("decimal(21,2)").alias("price_minus_amount"),
            ).select(F.to_date(instant(time)).alias("load_date"), "*")))
    empty = "load_date date, city string, facts long, total_amount decimal(20,2), price_minus_amount decimal(21,2)"
    return reduce(DataFrame.unionByName, reports, store.spark.createDataFrame([], empty))


def audit_documents(synced: DataFrame, reloaded: DataFrame) -> DataFrame:
    """The orders whose synced documents differ from a full reload: order_id and issue."""
    fields = [c for c in warehouse.DOCUMENT_COLUMNS if c != "order_id"]
    both = synced.select("order_id", F.struct(*fields).alias("synced")).join(
        reloaded.select("order_id", F.struct(*fields).alias("reloaded")), "order_id", "full")
    issue = F.when(F.col("synced").isNull(), "missing").when(F.col("reloaded").isNull(), "surplus").when(
        ~F.col("synced").eqNullSafe(F.col("reloaded")), "stale")
    return both.select("order_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def sync_audit(store: StoredWarehouse, documents: warehouse.DocumentTable, log: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Sync documents after each load, then compare them with a reload of the whole log."""
    for time in load_on_schedule(store, log, times):
        if time is not None and not store.is_empty():  # no sync sees the calls that come after the last time
            warehouse.incremental_sync(documents, store.summary())
    synced = documents.latest()[0]
    reloaded = warehouse.to_documents(store.summary()) if not store.is_empty() else None
    if synced is None and reloaded is None:
        return store.spark.createDataFrame([], "order_id string, issue string")
    return audit_documents(reloaded.limit(0) if synced is None else synced, reloaded)


def warehouse_batch_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = StoredWarehouse(spark, run_dir(spark, "warehouse_batch_load"))
    return city_report_per_load(store, warehouse.log(spark, tables_dir), MONTHLY)


def document_sync_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "document_sync_audit")
    documents = warehouse.DocumentTable(spark, f"{base}/documents")
    return sync_audit(StoredWarehouse(spark, f"{base}/warehouse"), documents, warehouse.log(spark, tables_dir), MONTHLY)


def price_version_sales(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders and amount per price version of every product, versions without orders included."""
    sold = facts.groupBy("product_dim_id").agg(F.count("*").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"))
    versions = products.select(F.col("id").alias("product_dim_id"), "product_id", "price", "start_date", "end_date")
    return versions.join(sold, "product_dim_id", "left").fillna(0, ["orders"])


def price_version_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    replayed = warehouse.replay(warehouse.log(spark, tables_dir))
    return price_version_sales(replayed.products.versions, replayed.facts)
