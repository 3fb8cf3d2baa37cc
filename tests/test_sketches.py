import os

import pandas as pd
import pytest

from shopcube.operators import sketches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_bounds(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pdf = pd.read_parquet(os.path.join(tables_dir, "shop_orders.parquet"))
    exact = pdf.groupby("product_category", dropna=False)["customer_id"].nunique()
    got = sketches.approx_customers_per_category(
        spark.read.parquet(os.path.join(tables_dir, "shop_orders.parquet"))).collect()
    assert len(got) == len(exact)
    errors = []
    for row in got:
        key = row.product_category if row.product_category is not None else float("nan")
        truth = exact[exact.index.isna()].iloc[0] if row.product_category is None else exact[key]
        errors.append(abs(row.customers - truth) / max(truth, 1))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pdf = pd.read_parquet(os.path.join(tables_dir, "shop_orders.parquet"))
    got = sketches.order_amount_quantiles(
        spark.read.parquet(os.path.join(tables_dir, "shop_orders.parquet"))).collect()
    groups = {k: g["total_amount"].dropna().sort_values().tolist()
              for k, g in pdf.groupby(pdf["product_category"].fillna("\0null"))}
    groups = {k: v for k, v in groups.items() if v}
    assert len(got) == len(groups)
    for row in got:
        values = groups[row.product_category if row.product_category is not None else "\0null"]
        n = len(values)
        assert row.amounts == n
        for target, value in ((0.5, row.p50), (0.9, row.p90)):
            assert value in values
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(r - target * n) for r in ranks) <= max(0.01 * n, 1)
