"""Per-group estimates with stated error bounds, computed with sketches.

Both estimates are mergeable sketches built by partial aggregation, so a
category holding a third of all orders is summarised inside every task
before anything is shuffled; memory per group is fixed by the error bound,
not by the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps a 5% error at five
# standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_customers_per_category(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null customers per category text (null is a group)."""
    return orders.groupBy("product_category").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def order_amount_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact amount count and estimated median and 90th percentile per category.

    The percentiles are amounts that occur in the group; null amounts are
    ignored and groups without any amount are left out.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return orders.groupBy("product_category").agg(
        F.count("total_amount").alias("amounts"), q.alias("_q"),
    ).where(F.col("amounts") > 0).select(
        "product_category", "amounts",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"))
