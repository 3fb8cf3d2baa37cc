"""Reports over the store tables: customers, orders and deliveries.

Orders are pre-aggregated per customer before they meet the customer table,
so a key account holding a large share of all orders becomes a single row
before the join instead of a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.operators.sketches import approx_customers_per_category, order_amount_quantiles
from shopcube.sources import tables


def _load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.load(spark, tables_dir, name)


def list_customers(customers: DataFrame) -> DataFrame:
    """All customers by name (code point order, nulls last), then id."""
    return customers.select("id", "name", "email", "phone", "address").orderBy(
        F.col("name").asc_nulls_last(), F.col("id").asc())


def count_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def orders_by_customer_name(customers: DataFrame, orders: DataFrame,
                            customer_name: str) -> DataFrame:
    """Orders of every customer whose name equals ``customer_name`` exactly."""
    named = customers.where(F.col("name") == F.lit(customer_name)).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "email")
    return orders.join(named, "customer_id").select(
        F.col("id").alias("order_id"), "order_date", "total_amount", "product_id",
        "product_category", "product_name", "customer_name", "email",
    ).orderBy(F.col("order_date").asc_nulls_last(), F.col("order_id"))


def undelivered_orders(customers: DataFrame, orders: DataFrame,
                       deliveries: DataFrame) -> DataFrame:
    """Deliveries whose status is set and differs from 'Delivered' byte for byte."""
    open_deliveries = deliveries.where(
        F.col("status").isNotNull() & (F.col("status") != F.lit("Delivered"))
    ).select(F.col("order_id"), "delivery_date", F.col("status").alias("delivery_status"))
    # the few open deliveries pick their orders before customers are looked up
    open_orders = orders.select(F.col("id").alias("order_id"), "customer_id", "order_date",
                                "total_amount", "product_name").join(open_deliveries, "order_id")
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    return open_orders.join(names, "customer_id").select(
        "order_id", "order_date", "total_amount", "product_name", "customer_name",
        "delivery_date", "delivery_status",
    ).orderBy(F.col("order_date").asc_nulls_last())


def delivery_lead_days(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from order to delivery per product category and delivery status.

    Deliveries without either date, and those dated before their order, are
    counted apart; deliveries of unknown orders are left out.
    """
    dated = deliveries.select("order_id", "delivery_date", "status").join(
        orders.select(F.col("id").alias("order_id"), "order_date", "product_category"), "order_id")
    days = F.datediff("delivery_date", "order_date")
    return dated.withColumn("days", days).groupBy("product_category", "status").agg(
        F.count(F.when(F.col("days") >= 0, 1)).alias("measured"),
        F.avg(F.when(F.col("days") >= 0, F.col("days"))).alias("avg_lead_days"),
        F.max(F.when(F.col("days") >= 0, F.col("days"))).alias("max_lead_days"),
        F.count(F.when(F.col("days").isNull(), 1)).alias("no_date"),
        F.count(F.when(F.col("days") < 0, 1)).alias("early"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each month of first orders order again, by months since.

    Orders are first reduced to one row per customer and month."""
    months = orders.where(F.col("order_date").isNotNull()).select(
        "customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    return months.join(first, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("customers"))


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Order count and non-null spend per customer_id (one row per customer)."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("total_amount").alias("total_spent"),
    )


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with its order count (0 if none) and spend (null if none)."""
    per_customer = orders_per_customer(orders)
    return customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                            "email").join(per_customer, "customer_id", "left").select(
        "customer_id", "customer_name", "email",
        F.coalesce("number_of_orders", F.lit(0)).cast("bigint").alias("number_of_orders"),
        "total_spent",
    ).orderBy(F.col("total_spent").desc_nulls_first(), F.col("customer_id"))


def category_orders(orders: DataFrame) -> DataFrame:
    """Orders and sales per category text exactly as stored; null is a group."""
    return orders.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("total_amount").alias("total_sales_amount"),
    ).orderBy(F.col("number_of_orders").desc(), F.col("product_category").asc_nulls_last())


def repeat_customers(customers: DataFrame, orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` orders."""
    per_customer = orders_per_customer(orders).where(F.col("number_of_orders") >= min_orders)
    return customers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "email", "phone"
    ).join(per_customer, "customer_id").select(
        "customer_id", "customer_name", "email", "phone", "number_of_orders", "total_spent",
    ).orderBy(F.col("number_of_orders").desc(), F.col("total_spent").desc_nulls_first(),
              F.col("customer_id"))


def top_category(orders: DataFrame) -> DataFrame:
    """The category with the largest sales; a null total ranks first."""
    return orders.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("total_amount").alias("total_sales_amount"),
        F.avg("total_amount").alias("average_order_value"),
    ).orderBy(F.col("total_sales_amount").desc_nulls_first(),
              F.col("product_category").asc_nulls_last()).limit(1)


def list_customers_job(spark, tables_dir):
    return list_customers(_load(spark, tables_dir, "shop_customers"))


def count_orders_job(spark, tables_dir):
    return count_orders(_load(spark, tables_dir, "shop_orders"))


def orders_by_customer_name_job(spark, tables_dir, customer_name="Corvid Logistics Ltd"):
    return orders_by_customer_name(_load(spark, tables_dir, "shop_customers"),
                                   _load(spark, tables_dir, "shop_orders"), customer_name)


def undelivered_orders_job(spark, tables_dir):
    return undelivered_orders(_load(spark, tables_dir, "shop_customers"),
                              _load(spark, tables_dir, "shop_orders"),
                              _load(spark, tables_dir, "shop_deliveries"))


def customer_spend_job(spark, tables_dir):
    return customer_spend(_load(spark, tables_dir, "shop_customers"),
                          _load(spark, tables_dir, "shop_orders"))


def category_orders_job(spark, tables_dir):
    return category_orders(_load(spark, tables_dir, "shop_orders"))


def repeat_customers_job(spark, tables_dir, min_orders=2):
    return repeat_customers(_load(spark, tables_dir, "shop_customers"),
                            _load(spark, tables_dir, "shop_orders"), min_orders)


def customer_retention_job(spark, tables_dir):
    return customer_retention(_load(spark, tables_dir, "shop_orders"))


def top_category_job(spark, tables_dir):
    return top_category(_load(spark, tables_dir, "shop_orders"))


def approx_customers_per_category_job(spark, tables_dir):
    return approx_customers_per_category(_load(spark, tables_dir, "shop_orders"))


def order_amount_quantiles_job(spark, tables_dir):
    return order_amount_quantiles(_load(spark, tables_dir, "shop_orders"))
