"""Validated appends and updates for the store tables.

Each operator takes a whole batch of incoming rows and returns both the rows
to append (with their new ids) and one outcome per incoming row: its new id
or the reason it was rejected.  Accepted plus rejected always equals the
batch.  Ids continue after the largest existing id, in ``line_no`` order,
and are dense among accepted rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.functions.columns import first_reason, instant, with_known_flag
from shopcube.operators.keys import dense_ids, max_id
from shopcube.session import materialize

#: So many keys may be copied to every task.
FEW_KEYS = 100_000


class AppendResult(NamedTuple):
    accepted: DataFrame   # rows to append, with their new id column
    outcomes: DataFrame   # line_no, new_id, reason for every incoming row
    rejected: DataFrame   # incoming rows that were rejected, with reason


def _finish(judged: DataFrame, id_col: str, start: int, table_columns: list[str]) -> AppendResult:
    accepted = dense_ids(judged.where(F.col("reason").isNull()).drop("reason"),
                         ["line_no"], id_col, start)
    rejected = judged.where(F.col("reason").isNotNull())
    outcomes = accepted.select("line_no", F.col(id_col).alias("new_id"),
                               F.lit(None).cast("string").alias("reason")).unionByName(
        rejected.select("line_no", F.lit(None).cast("bigint").alias("new_id"), "reason"))
    return AppendResult(accepted.select(*table_columns), outcomes, rejected)


def append_customers(customers: DataFrame, signups: DataFrame,
                     unique_key: str | None = "email", start: int | None = None) -> AppendResult:
    """New customers from signup rows.

    With a unique key, a row whose key value is held by an existing customer
    is a 'duplicate_key'; otherwise a row whose key repeats an earlier
    surviving row of the batch is a 'duplicate_in_batch'.  Values compare
    exactly and a null key never conflicts.
    """
    batch = signups
    checks = []
    if unique_key is not None:
        batch = with_known_flag(batch, unique_key, customers, unique_key, "_taken")
        first_line = batch.where(~F.col("_taken") & F.col(unique_key).isNotNull()) \
            .groupBy(unique_key).agg(F.min("line_no").alias("_first_line"))
        batch = batch.join(first_line.hint("merge"), unique_key, "left")
        checks = [
            (F.col("_taken"), "duplicate_key"),
            (F.col("_first_line").isNotNull() & (F.col("line_no") > F.col("_first_line")),
             "duplicate_in_batch"),
        ]
    start = max_id(customers) if start is None else start
    return _finish(batch.withColumn("reason", first_reason(*checks)), "id", start,
                   ["id", "name", "email", "phone", "address", "line_no"])


def judge_orders(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Order requests with the ``reason`` to reject them, null if there is none."""
    batch = with_known_flag(requests, "customer_id", customers, "id", "_known")
    return batch.withColumn("reason", first_reason(
        (F.col("customer_id").isNull(), "null_customer"), (~F.col("_known"), "unknown_customer")))


def append_orders(customers: DataFrame, orders: DataFrame, requests: DataFrame,
                  start: int | None = None) -> AppendResult:
    """New orders whose customer exists; nothing else is checked."""
    start = max_id(orders) if start is None else start
    return _finish(judge_orders(customers, requests), "id", start,
                   ["id", "customer_id", "order_date", "total_amount", "product_id",
                    "product_category", "product_name", "line_no"])


def append_deliveries(orders: DataFrame, deliveries: DataFrame, requests: DataFrame,
                      start: int | None = None) -> AppendResult:
    """New deliveries whose order exists; an order may get several."""
    batch = with_known_flag(requests, "order_id", orders, "id", "_known")
    reason = first_reason((F.col("order_id").isNull(), "null_order"),
                          (~F.col("_known"), "unknown_order"))
    start = max_id(deliveries) if start is None else start
    return _finish(batch.withColumn("reason", reason), "id", start,
                   ["id", "order_id", "delivery_date", "status", "line_no"])


def judge_cart_items(customers: DataFrame, catalog: DataFrame, cart_adds: DataFrame, batch_ts) -> DataFrame:
    """Cart rows with defaults filled in and the ``reason`` to reject them, null if there is none."""
    batch = with_known_flag(cart_adds, "customer_id", customers, "id", "_known_customer")
    batch = with_known_flag(batch, "product_id", catalog, "product_id", "_known_product")
    reason = first_reason(
        (F.col("customer_id").isNull(), "null_customer"),
        (~F.col("_known_customer"), "unknown_customer"),
        (F.col("product_id").isNull(), "null_product"),
        (~F.col("_known_product"), "unknown_product"),
    )
    return batch.withColumn("reason", reason) \
        .withColumn("quantity", F.coalesce(F.col("quantity"), F.lit(1)).cast("int")) \
        .withColumn("added_at", F.coalesce(F.col("added_at"), instant(batch_ts)))


def append_cart_items(customers: DataFrame, catalog: DataFrame, cart_adds: DataFrame,
                      batch_ts, start: int = 0) -> AppendResult:
    """Cart rows with defaults: quantity 1 and ``batch_ts`` when not given."""
    return _finish(judge_cart_items(customers, catalog, cart_adds, batch_ts), "cart_item_id", start,
                   ["cart_item_id", "line_no", "customer_id", "product_id", "quantity",
                    "added_at"])


def judge_reviews(customers: DataFrame, catalog: DataFrame, review_rows: DataFrame) -> DataFrame:
    """Review rows with the ``reason`` to reject them, null if there is none."""
    batch = with_known_flag(review_rows, "customer_id", customers, "id", "_known_customer")
    batch = with_known_flag(batch, "product_id", catalog, "product_id", "_known_product")
    return batch.withColumn("reason", first_reason(
        (F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), "rating_out_of_range"),
        (F.col("customer_id").isNotNull() & ~F.col("_known_customer"), "unknown_customer"),
        (F.col("product_id").isNotNull() & ~F.col("_known_product"), "unknown_product"),
    ))


def append_reviews(customers: DataFrame, catalog: DataFrame, review_rows: DataFrame,
                   start: int = 0) -> AppendResult:
    """Reviews: rating 1..5 or null; customer and product known when given."""
    return _finish(judge_reviews(customers, catalog, review_rows), "review_id", start,
                   ["review_id", "line_no", "customer_id", "product_id", "rating", "comment",
                    "review_date"])


def latest_status_updates(updates: DataFrame) -> DataFrame:
    """The winning update per delivery: latest updated_at, then update_id.

    Resent copies of an update are identical rows and cannot change the
    maximum, so no separate de-duplication pass is needed.  The maximum is
    a partial aggregation, so a busy delivery costs one row per task.
    """
    return updates.groupBy("delivery_id").agg(
        F.max(F.struct("updated_at", "update_id", "new_status")).alias("_win")
    ).select("delivery_id", F.col("_win.new_status").alias("new_status"))


def apply_status_updates(deliveries: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the latest update per delivery; returns (deliveries, rejected updates).

    The new status replaces the old one exactly as given, null included.
    Updates naming no known delivery are returned as rejected, resent copies once.
    """
    known = with_known_flag(updates, "delivery_id", deliveries, "id", "_known")
    rejected = known.where(~F.col("_known")).drop("_known") \
        .dropDuplicates(["update_id"]).withColumn("reason", F.lit("unknown_delivery"))
    winners = latest_status_updates(known.where(F.col("_known")).drop("_known")) \
        .withColumn("_updated", F.lit(True))
    updated = deliveries.join(winners.withColumnRenamed("delivery_id", "id"), "id", "left").select(
        "id", "order_id", "delivery_date",
        F.when(F.col("_updated"), F.col("new_status")).otherwise(F.col("status")).alias("status"),
    )
    return updated, rejected


def constraint_violations(customers: DataFrame, orders: DataFrame,
                          deliveries: DataFrame) -> DataFrame:
    """Every (table, row id, rule) broken by a store row.

    Rules: repeated ids, null and unknown customer of an order, null and
    unknown order of a delivery.  Orders are taken as stored, valid or not.
    """
    def broken(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule"))

    def duplicates(df: DataFrame, table: str) -> DataFrame:
        repeated = df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return broken(repeated.select("id", F.explode(F.sequence(F.lit(1), "_n"))), table, "duplicate_id")

    def references(df: DataFrame, table: str, column: str, parent: DataFrame,
                   null_rule: str, unknown_rule: str) -> DataFrame:
        keys = parent.select(F.col("id").alias(column)).hint("merge")  # too many ids to copy to every task
        unknown = df.where(F.col(column).isNotNull()).select("id", column).join(keys, column, "left_anti")
        return broken(df.where(F.col(column).isNull()), table, null_rule).unionByName(broken(unknown, table, unknown_rule))

    return (duplicates(customers, "shop_customers")
            .unionByName(duplicates(orders, "shop_orders"))
            .unionByName(duplicates(deliveries, "shop_deliveries"))
            .unionByName(references(orders, "shop_orders", "customer_id", customers,
                                    "null_customer", "unknown_customer"))
            .unionByName(references(deliveries, "shop_deliveries", "order_id", orders,
                                    "null_order", "unknown_order")))


def load_with_keys(df: DataFrame, key: str, parent_column: str | None = None,
                   parent: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a table into accepted and rejected rows by key and reference rules.

    A null or repeated ``key`` rejects every row carrying it; with a parent,
    a null reference or one matching no accepted parent key rejects the row.
    Only keys and references are shuffled to find the keys to reject.  If these
    are few, the rows themselves are then split where they are read.
    """
    keys, reason = df.where(F.col(key).isNotNull()), F.when(F.count(F.lit(1)) > 1, f"duplicate_{key}")
    if parent_column is not None:
        keys = with_known_flag(keys.select(key, parent_column), parent_column, parent, "id", "_known")
        reason = reason.when(F.max(F.col(parent_column).isNull()), f"null_{parent_column}") \
            .when(~F.min("_known"), f"unknown_{parent_column}")
    faults = materialize(keys.groupBy(key).agg(reason.alias("reason")).where(F.col("reason").isNotNull()))
    faults = F.broadcast(faults) if faults.count() <= FEW_KEYS else faults.hint("merge")
    judged = df.join(faults, key, "left").withColumn(
        "reason", F.when(F.col(key).isNull(), f"null_{key}").otherwise(F.col("reason")))
    accepted = judged.where(F.col("reason").isNull()).select(*df.columns)
    rejected = judged.where(F.col("reason").isNotNull()).select(*df.columns, "reason")
    return accepted, rejected
