"""Reports on single products: how they sell and please, and what waits in carts.

Orders, reviews and cart rows are summed up on their own before they meet, so
several deliveries, reviews or orders of one product never multiply each other,
and a product with a third of all orders is one row when it is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.functions.columns import with_known_flag
from shopcube.operators import store
from shopcube.sources import tables

CART_BATCH_TS = dt.datetime(2026, 4, 1)
RETURNED = "Returned"


def product_scorecard(catalog: DataFrame, orders: DataFrame, deliveries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, returns and ratings of every product of ``catalog``.

    ``deliveries`` have their final status; an order is returned if any of its
    deliveries is.  Orders and reviews of other products are left out."""
    returned = deliveries.where(F.col("status") == RETURNED)
    sales = with_known_flag(orders.withColumnRenamed("id", "order_id"), "order_id", returned, "order_id", "returned").groupBy("product_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(28,2)").alias("total_sales"), F.count_if("returned").alias("returned_orders"))
    ratings = reviews.groupBy("product_id").agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"))
    return (catalog.select("product_id", "name", "category").join(sales, "product_id", "left").join(ratings, "product_id", "left")
            .fillna(0, ["orders", "returned_orders", "reviews"])
            .select("product_id", "name", "category", "orders", "total_sales", "returned_orders", "reviews", "avg_rating"))


def open_carts(cart_items: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """What customers still have in their carts, and what it is worth.

    An order settles every cart row of its customer and product that was added
    on or before its day, so only the latest order of each pair matters."""
    pair = ["customer_id", "product_id"]
    latest = orders.groupBy(*pair).agg(F.max("order_date").alias("last_order"))
    # one row for each day on which a pair was added
    added = cart_items.groupBy(*pair, F.to_date("added_at").alias("day")).agg(
        F.sum("quantity").alias("quantity"), F.min("added_at").alias("first_added"))
    unsettled = added.join(latest, pair, "left").where(F.col("last_order").isNull() | (F.col("last_order") < F.col("day")))
    left = unsettled.groupBy(*pair).agg(F.sum("quantity").alias("quantity"), F.min("first_added").alias("first_added"))
    value = (F.col("quantity").cast("decimal(18,0)") * F.col("price")).cast("decimal(20,2)")
    return left.where("quantity > 0").join(catalog.select("product_id", "price"), "product_id").select(
        *pair, "quantity", "first_added", "price", value.alias("cart_value"))


def product_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = lambda name: tables.load(spark, tables_dir, name)
    deliveries, _ = store.apply_status_updates(load("shop_deliveries"), load("status_updates"))
    reviews = store.judge_reviews(load("shop_customers"), load("product_catalog"), load("review_rows"))
    return product_scorecard(load("product_catalog"), load("shop_orders"), deliveries, reviews.where("reason is null"))


def open_carts_job(spark: SparkSession, tables_dir: str, batch_ts: dt.datetime = CART_BATCH_TS) -> DataFrame:
    load = lambda name: tables.load(spark, tables_dir, name)
    customers, catalog = load("shop_customers"), load("product_catalog")
    carts = store.judge_cart_items(customers, catalog, load("cart_adds"), batch_ts)
    requested = store.judge_orders(customers, load("order_requests"))
    dated = ["customer_id", "product_id", "order_date"]
    orders = load("shop_orders").select(*dated).unionByName(requested.where("reason is null").select(*dated))
    return open_carts(carts.where("reason is null"), orders, catalog)
