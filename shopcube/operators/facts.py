"""Binding logged orders to dimension versions.

An order binds to the version of its product and customer that was current
just after every earlier call was applied: the version opened by the latest
call positioned before the order (by ``logged_at``, then ``seq``).  This is
an as-of join.

It is computed without pairing orders with versions.  Orders and version
openings are merged into one sequence per key and the latest opening is
carried forward.  A busy key (one customer holding a tenth of all orders)
would put its whole sequence in one task, so the sequences of busy keys are
split by day: each (key, day) slice is carried forward on its own, seeded with
the last version opened on an earlier day, which comes from a summary with one
row per busy key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcube.functions.columns import first_reason, instant, too_long
from shopcube.session import materialize

ORDER_ID_LIMIT = 20
BUSY_KEY = 100_000


def bind_as_of(events: DataFrame, positions: DataFrame, key: str, bound_col: str,
               busy: int = BUSY_KEY) -> DataFrame:
    """Add ``bound_col``: the id of the latest version of ``events[key]``
    opened strictly before the event's (logged_at, seq) position, or null.

    ``positions`` has ``id``, ``key``, ``logged_at``, ``seq`` per version.  Keys
    with more than ``busy`` events and versions are split by day.
    """
    events = materialize(events)
    versions = positions.select(key, "logged_at", "seq", F.col("id").alias("_vid"))
    merged = events.withColumn("_event", F.lit(True)).unionByName(
        versions.withColumn("_event", F.lit(False)), allowMissingColumns=True)
    busy_keys = merged.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > busy).select(key, F.lit(True).alias("_busy"))
    # few keys can be busy, so they are copied to every task
    sliced = merged.join(F.broadcast(materialize(busy_keys)), key, "left").withColumn(
        "_day", F.when(F.col("_busy") | F.col(key).isNull(), F.to_date("logged_at")))

    opened = F.when(~F.col("_event"), F.struct("logged_at", "seq"))
    days = sliced.where("_busy").groupBy(key, "_day").agg(F.max_by("_vid", opened).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    seeds = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_seed"))

    in_slice = Window.partitionBy(key, "_day").orderBy("logged_at", "seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = sliced.withColumn("_in_slice", F.last("_vid", ignorenulls=True).over(in_slice)) \
        .where(F.col("_event"))
    return carried.join(seeds, [key, "_day"], "left").select(
        *events.columns, F.coalesce("_in_slice", "_seed").alias(bound_col))


def order_calls(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("kind") == "add_order").select(
        "seq", "logged_at", "kind", "order_id", "product_id", "customer_id", "amount", "order_date")


def own_reason() -> Column:
    """Why a bound order is rejected whatever other orders there are, else null."""
    return first_reason(
        (F.col("product_dim_id").isNull(), "missing_product"),
        (F.col("customer_dim_id").isNull(), "missing_customer"),
        (F.col("order_id").isNull() | too_long("order_id", ORDER_ID_LIMIT), "invalid"),
        (F.col("amount").isNull(), "null_amount"),
    )


def judge_orders(bound: DataFrame) -> DataFrame:
    """Reasons in order: missing product, missing customer, an order id that is
    null or too long (``invalid``: it is the fact's key), null amount, and
    finally a repeat of an order id already accepted earlier."""
    pre = bound.withColumn("reason", own_reason())
    first = pre.where(F.col("reason").isNull()).groupBy("order_id").agg(
        F.min(F.struct("logged_at", "seq")).alias("_first"))
    return pre.join(first, "order_id", "left").withColumn("reason", F.coalesce(
        F.col("reason"),
        F.when((F.col("logged_at") != F.col("_first.logged_at"))
               | (F.col("seq") != F.col("_first.seq")), F.lit("duplicate_order")),
    )).drop("_first")


def facts_as_of(calls: DataFrame, product_positions: DataFrame,
                customer_positions: DataFrame,
                keep_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """Point-in-time facts and rejected order calls (seq, kind, reason).

    With ``keep_position`` the facts also carry the ``logged_at`` and ``seq``
    of their order call, which incremental syncs filter on.
    """
    orders = order_calls(calls)
    bound = bind_as_of(orders, product_positions, "product_id", "product_dim_id")
    bound = bind_as_of(bound, customer_positions, "customer_id", "customer_dim_id")
    judged = materialize(judge_orders(materialize(bound)))  # judging reads the bound orders twice
    extra = ["logged_at", "seq"] if keep_position else []
    facts = judged.where(F.col("reason").isNull()).select(
        "order_id", "product_dim_id", "customer_dim_id",
        F.coalesce("order_date", "logged_at").alias("order_date"), "amount", *extra)
    rejected = judged.where(F.col("reason").isNotNull()).select("seq", "kind", "reason")
    return facts, rejected


def facts_current(calls: DataFrame, products: DataFrame, customers: DataFrame,
                  batch_ts) -> tuple[DataFrame, DataFrame]:
    """Facts bound to the versions current at load time (``is_current``).

    An order without a date is dated ``batch_ts``.
    """
    orders = order_calls(calls)
    current_products = products.where("is_current").select(
        "product_id", F.col("id").alias("product_dim_id"))
    current_customers = customers.where("is_current").select(
        "customer_id", F.col("id").alias("customer_dim_id"))
    bound = orders.join(current_products, "product_id", "left") \
        .join(current_customers, "customer_id", "left")
    judged = judge_orders(bound)
    facts = judged.where(F.col("reason").isNull()).select(
        "order_id", "product_dim_id", "customer_dim_id",
        F.coalesce("order_date", instant(batch_ts)).alias("order_date"),
        "amount")
    rejected = judged.where(F.col("reason").isNotNull()).select("seq", "kind", "reason")
    return facts, rejected
