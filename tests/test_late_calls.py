"""A call that arrives after the orders it changes, and what the loads keep of it."""

import datetime as dt
from decimal import Decimal

from shopcube.plans import warehouse, warehouse_loads
from shopcube.plans.warehouse_store import StoredWarehouse
from shopcube.session import run_dir
from shopcube.sources import snapshots

# made-up calls
LOG = """seq long, logged_at timestamp_ntz, kind string, customer_id string, product_id string, order_id string, name string,
    email string, city string, category string, price decimal(10,2), amount decimal(10,2), order_date timestamp_ntz"""


def _call(seq, day, kind, **values):
    names = ("customer_id", "product_id", "order_id", "name", "email", "city", "category", "price", "amount", "order_date")
    return seq, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), kind, *(values.get(n) for n in names)


def test_a_late_call_reaches_stored_orders_and_every_call_is_loaded_once(spark, capsys):
    log = spark.createDataFrame([
        _call(1, 1, "add_product", product_id="P", name="Tea", price=Decimal(5)),
        _call(2, 2, "add_customer", customer_id="C", name="Ann", city="Old"),
        _call(3, 3, "add_order", customer_id="C", product_id="P", order_id="O", amount=Decimal(4)),
        _call(4, 40, "add_order", customer_id="C", product_id="P", order_id="O2", amount=Decimal(3)),
        _call(5, 1, "add_customer", customer_id="C", name="Anna", city="New"),
    ], LOG)
    base = run_dir(spark, "late")
    store, documents = StoredWarehouse(spark, f"{base}/a"), warehouse.DocumentTable(spark, f"{base}/b")
    audit = warehouse_loads.sync_audit(store, documents, log, [dt.datetime(2024, 2, 1)])
    assert sorted(map(tuple, audit.collect())) == [("O", "stale"), ("O2", "missing")]
    assert {(r.order_id, r.customer_name, r.customer_city) for r in store.summary().collect()} == {
        ("O", "Anna", "New"), ("O2", "Anna", "New")}
    stored = spark.read.parquet(*snapshots.batch_paths(spark, store.base, "calls"))
    assert sorted(r.seq for r in stored.select("seq").collect()) == [1, 2, 5]
    capsys.readouterr()
    store.summary().explain()
    assert capsys.readouterr().out.count("Exchange") == 1  # reports shuffle the orders once
