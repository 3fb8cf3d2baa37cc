"""Store maintenance jobs: loading, batch appends and status updates.

Every job that changes the store writes a committed snapshot (see
:mod:`shopcube.sources.snapshots`) together with a quarantine table of
rejected rows and their reasons.  A snapshot is committed as a whole or not
at all, so a batch is applied all or nothing.  Loads write whole tables (a
rerun replaces them); appends write only the batch's accepted rows, so a
daily batch costs its own size, and a store table reads as its base table
plus every committed batch (:func:`store_table`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube import schemas
from shopcube.operators import store
from shopcube.operators.keys import dense_ids, max_id
from shopcube.plans import store_reports
from shopcube.session import run_dir
from shopcube.sources import snapshots, tables

DEFAULT_BATCH_TS = dt.datetime(2025, 1, 1)


def _load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.load(spark, tables_dir, name)


def _quarantine(df: DataFrame, table: str, id_col: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), "reason")


def judged_extracts(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The accepted rows of the three store extracts by table, and the rejected ones.

    A row is rejected for a null or repeated id, or for a reference that is
    null or matches no *accepted* parent, so a delivery of a rejected order
    is rejected too."""
    raw = {name: tables.load(spark, tables_dir, name, schema)
           for name, schema in schemas.STORE_TABLES.items()}
    customers, bad_customers = store.load_with_keys(raw["shop_customers"], "id")
    orders, bad_orders = store.load_with_keys(raw["shop_orders"], "id", "customer_id", customers)
    deliveries, bad_deliveries = store.load_with_keys(raw["shop_deliveries"], "id", "order_id",
                                                      orders)
    quarantine = (_quarantine(bad_customers, "shop_customers", "id")
                  .unionByName(_quarantine(bad_orders, "shop_orders", "id"))
                  .unionByName(_quarantine(bad_deliveries, "shop_deliveries", "id")))
    return {"shop_customers": customers, "shop_orders": orders, "shop_deliveries": deliveries}, quarantine


def store_load(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Load the accepted rows of the store extracts (see :func:`judged_extracts`).

    Returns loaded and rejected counts per table."""
    accepted, quarantine = judged_extracts(spark, tables_dir)
    version = snapshots.commit(spark, store_dir, {**accepted, "quarantine": quarantine}, meta={"job": "store_load"})
    loaded = None
    for name in schemas.STORE_TABLES:
        count = snapshots.read(spark, store_dir, name, version).groupBy().count() \
            .select(F.lit(name).alias("table_name"), F.col("count").alias("loaded"))
        loaded = count if loaded is None else loaded.unionByName(count)
    rejected = snapshots.read(spark, store_dir, "quarantine", version) \
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected"))
    return loaded.join(rejected, "table_name", "left").select(
        "table_name", "loaded", F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))


def store_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_load(spark, tables_dir, run_dir(spark, "store_load"))


def surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for signup rows, continuing after the largest customer id."""
    start = max_id(_load(spark, tables_dir, "shop_customers"))
    return dense_ids(_load(spark, tables_dir, "signups").select("line_no"), ["line_no"],
                     "new_id", start)


def store_table(spark: SparkSession, base: DataFrame, store_dir: str, name: str) -> DataFrame:
    """A store table: its base rows plus the rows of every committed batch."""
    paths = snapshots.batch_paths(spark, store_dir, name)
    return base.unionByName(spark.read.parquet(*paths)) if paths else base


def compact_store(spark: SparkSession, store_dir: str) -> None:
    """Fold the rows of all committed batches, for faster reads by :func:`store_table`."""
    snapshots.compact(spark, store_dir, {name: lambda rows: rows for name in schemas.STORE_TABLES})


def _publish_append(spark: SparkSession, name: str, table: str,
                    result: store.AppendResult) -> DataFrame:
    """Commit the accepted rows and the rejects; return the outcomes."""
    out = run_dir(spark, name)
    version = snapshots.commit(spark, out, {
        table: result.accepted.drop("line_no"),
        "quarantine": result.rejected,
        "outcomes": result.outcomes,
    }, meta={"job": name})
    return snapshots.read(spark, out, "outcomes", version)


def append_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = _load(spark, tables_dir, "shop_customers")
    result = store.append_customers(customers, _load(spark, tables_dir, "signups"))
    return _publish_append(spark, "append_customers", "shop_customers", result)


def append_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = _load(spark, tables_dir, "shop_orders")
    result = store.append_orders(_load(spark, tables_dir, "shop_customers"), orders,
                                 _load(spark, tables_dir, "order_requests"))
    return _publish_append(spark, "append_orders", "shop_orders", result)


def append_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    deliveries = _load(spark, tables_dir, "shop_deliveries")
    result = store.append_deliveries(_load(spark, tables_dir, "shop_orders"), deliveries,
                                     _load(spark, tables_dir, "delivery_requests"))
    return _publish_append(spark, "append_deliveries", "shop_deliveries", result)


def store_batch_append(spark: SparkSession, store_dir: str, customers: DataFrame,
                       orders: DataFrame, deliveries: DataFrame, signups: DataFrame,
                       order_requests: DataFrame, delivery_requests: DataFrame,
                       batch_id: str) -> DataFrame:
    """Append one day's batches to the store, parents first, all or nothing.

    ``customers``, ``orders`` and ``deliveries`` are the store tables as
    they stand (see :func:`store_table`).  Orders are checked against those
    customers plus the ones accepted from ``signups``; deliveries against
    the orders plus the ones just accepted.  The accepted rows of the three
    batches, the quarantine and the outcomes are committed as one snapshot
    that records ``batch_id``; running the same batch again finds it
    recorded, adds nothing and returns that batch's outcomes.
    """
    latest = snapshots.latest_version(spark, store_dir)
    done = {} if latest is None else snapshots.meta(spark, store_dir, latest).get("batches", {})
    if batch_id in done:
        return snapshots.read(spark, store_dir, "outcomes", done[batch_id])
    new_customers = store.append_customers(customers, signups)
    all_customers = customers.unionByName(new_customers.accepted.drop("line_no"))
    new_orders = store.append_orders(all_customers, orders, order_requests)
    all_orders = orders.unionByName(new_orders.accepted.drop("line_no"))
    new_deliveries = store.append_deliveries(all_orders, deliveries, delivery_requests)

    def tagged(df: DataFrame, batch: str) -> DataFrame:
        return df.select(F.lit(batch).alias("batch"), "line_no", "new_id", "reason")

    outcomes = (tagged(new_customers.outcomes, "signups")
                .unionByName(tagged(new_orders.outcomes, "order_requests"))
                .unionByName(tagged(new_deliveries.outcomes, "delivery_requests")))
    quarantine = (new_customers.rejected.select(F.lit("signups").alias("batch"), "line_no", "reason")
                  .unionByName(new_orders.rejected.select(
                      F.lit("order_requests").alias("batch"), "line_no", "reason"))
                  .unionByName(new_deliveries.rejected.select(
                      F.lit("delivery_requests").alias("batch"), "line_no", "reason")))
    version = snapshots.next_version(spark, store_dir)
    snapshots.commit(spark, store_dir, {
        "shop_customers": new_customers.accepted.drop("line_no"),
        "shop_orders": new_orders.accepted.drop("line_no"),
        "shop_deliveries": new_deliveries.accepted.drop("line_no"),
        "quarantine": quarantine, "outcomes": outcomes,
    }, meta={"job": "store_batch_append", "batches": {**done, batch_id: version}}, version=version)
    return snapshots.read(spark, store_dir, "outcomes", version)


def store_batch_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_batch_append(
        spark, run_dir(spark, "store_batch_append"),
        _load(spark, tables_dir, "shop_customers"), _load(spark, tables_dir, "shop_orders"),
        _load(spark, tables_dir, "shop_deliveries"), _load(spark, tables_dir, "signups"),
        _load(spark, tables_dir, "order_requests"), _load(spark, tables_dir, "delivery_requests"),
        batch_id=tables_dir.rstrip("/"),
    )


def update_delivery_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries after the latest status update per delivery is applied."""
    updated, rejected = store.apply_status_updates(_load(spark, tables_dir, "shop_deliveries"),
                                                   _load(spark, tables_dir, "status_updates"))
    out = run_dir(spark, "update_delivery_status")
    version = snapshots.commit(spark, out, {"shop_deliveries": updated, "quarantine": rejected},
                               meta={"job": "update_delivery_status"})
    return snapshots.read(spark, out, "shop_deliveries", version)


def undelivered_after_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    updated, _ = store.apply_status_updates(_load(spark, tables_dir, "shop_deliveries"),
                                            _load(spark, tables_dir, "status_updates"))
    return store_reports.undelivered_orders(_load(spark, tables_dir, "shop_customers"),
                                            _load(spark, tables_dir, "shop_orders"), updated)


def delivery_lead_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    updated, _ = store.apply_status_updates(_load(spark, tables_dir, "shop_deliveries"),
                                            _load(spark, tables_dir, "status_updates"))
    return store_reports.delivery_lead_days(_load(spark, tables_dir, "shop_orders"), updated)


def constraint_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.constraint_violations(_load(spark, tables_dir, "shop_customers"),
                                       _load(spark, tables_dir, "shop_orders"),
                                       _load(spark, tables_dir, "shop_deliveries"))


def append_cart_items_job(spark: SparkSession, tables_dir: str,
                          batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    result = store.append_cart_items(_load(spark, tables_dir, "shop_customers"),
                                     _load(spark, tables_dir, "product_catalog"),
                                     _load(spark, tables_dir, "cart_adds"), batch_ts)
    out = run_dir(spark, "append_cart_items")
    version = snapshots.commit(spark, out, {"shopping_cart": result.accepted,
                                            "quarantine": result.rejected},
                               meta={"job": "append_cart_items"})
    return snapshots.read(spark, out, "shopping_cart", version)


def append_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = store.append_reviews(_load(spark, tables_dir, "shop_customers"),
                                  _load(spark, tables_dir, "product_catalog"),
                                  _load(spark, tables_dir, "review_rows"))
    out = run_dir(spark, "append_reviews")
    version = snapshots.commit(spark, out, {"reviews": result.accepted,
                                            "quarantine": result.rejected},
                               meta={"job": "append_reviews"})
    return snapshots.read(spark, out, "reviews", version)
