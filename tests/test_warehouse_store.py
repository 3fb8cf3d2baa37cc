import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopcube.plans import warehouse
from shopcube.plans.warehouse_store import StoredWarehouse
from shopcube.session import run_dir
from shopcube.sources import snapshots
from tests.sequential_replay import replay as replay_by_hand


def _time(value):
    return None if value is None or pd.isna(value) else pd.Timestamp(value).to_pydatetime()


def assert_equals_replay(store, log):
    versions, rejected, _, facts = replay_by_hand(log)
    for name, dim, value in (("customers", "customer", "city"), ("products", "product", "price")):
        rows = store.versions(name, numbered=True).select("id", f"{dim}_id", value, "start_date", "end_date", "is_current").collect()
        assert sorted(map(tuple, rows)) == [
            (i + 1, v["key"], v[value], _time(v["start"]), _time(v["end"]), v["end"] is None) for i, v in enumerate(versions[dim])]
    assert sorted(map(tuple, store.rejected().collect())) == sorted(rejected)
    assert sorted(map(tuple, store.facts(numbered=True).drop("logged_at").collect())) == sorted(
        (f["order_id"], f["product_dim_id"], f["customer_dim_id"], _time(f["order_date"]), f["amount"]) for f in facts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_equal_a_full_replay(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    log, calls = pd.read_parquet(f"{tables_dir}/warehouse_log.parquet"), warehouse.log(spark, tables_dir)
    store = StoredWarehouse(spark, run_dir(spark, "loads"))
    late = F.col("seq") % 10 == 3  # these arrive after everything else
    cut = int(log["seq"].quantile(0.6))
    assert store.load(calls.where((F.col("seq") <= cut) & ~late), 1) == 1
    store.load(calls.where((F.col("seq") > cut) & ~late), 2)
    assert_equals_replay(store, log[log["seq"] % 10 != 3])
    store.compact()
    store.load(calls.where(late), 3)
    assert_equals_replay(store, log)

    # what was loaded already changes nothing, nor does an empty load
    store.load(calls.where(late), 3)
    store.load(calls.where("seq % 50 = 0"), 4)
    assert store.load(calls.limit(0)) is None
    store.compact()
    assert_equals_replay(store, log)
    assert warehouse.price_minus_amount(store.summary()).collect() == warehouse.price_minus_amount_job(spark, tables_dir).collect()


def test_a_load_writes_only_what_it_changes(spark, mid_dir):
    calls = warehouse.log(spark, mid_dir)
    last = calls.agg(F.max("seq")).first()[0]
    store = StoredWarehouse(spark, run_dir(spark, "loads"))
    store.load(calls.where(F.col("seq") <= last - 20), 1)
    store.load(calls.where(F.col("seq") > last - 20), 2)
    written = [snapshots.read(spark, store.base, table, 2).count() for table in ("calls", "orders", "customers", "products", "outcomes")]
    assert sum(written) < calls.count() / 10
