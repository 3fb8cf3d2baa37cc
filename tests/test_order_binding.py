"""Binding orders to versions: busy keys, and no step computed twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopcube.operators import facts, scd2
from shopcube.plans import warehouse

T0 = dt.datetime(2024, 1, 1)


def _counted(spark, df, column):
    """``df`` with a count of how often its rows' ``column`` is computed."""
    count = spark.sparkContext.accumulator(0)

    def same(value):
        count.add(1)
        return value
    return df.withColumn(column, F.udf(same, df.schema[column].dataType)(column)), count


def _positions(spark, key, rows):
    at = [(i, k, T0 + dt.timedelta(hours=h), seq) for i, k, h, seq in rows]
    return spark.createDataFrame(at, f"id long, {key} string, logged_at timestamp_ntz, seq long")


def _orders(spark, n):
    # Made-up orders, one every five hours, of three customers and of none.
    rows = [(1000 + i, T0 + dt.timedelta(hours=5 * i), "add_order", f"O{i}", "P1", ["C1", "C2", "C3", None][i % 4], i) for i in range(n)]
    return spark.createDataFrame(rows, "seq long, logged_at timestamp_ntz, kind string, order_id string, product_id string, "
                                       "customer_id string, amount int").withColumn("order_date", F.col("logged_at"))


def test_busy_keys_bind_like_others(spark):
    orders = _orders(spark, 60)
    opened = [(1, "C1", 0, 1), (2, "C1", 20, 1003), (3, "C1", 20, 1005), (4, "C1", 150, 9), (5, "C2", 30, 2), (6, "C2", 200, 3)]
    expected = {}
    for o in orders.collect():
        before = [((T0 + dt.timedelta(hours=h), seq), i) for i, k, h, seq in opened
                  if k == o.customer_id and (T0 + dt.timedelta(hours=h), seq) < (o.logged_at, o.seq)]
        expected[o.order_id] = max(before)[1] if before else None
    for busy in (0, 17, facts.BUSY_KEY):
        got = facts.bind_as_of(orders, _positions(spark, "customer_id", opened), "customer_id", "dim_id", busy)
        assert got.columns == [*orders.columns, "dim_id"]
        assert {r.order_id: r.dim_id for r in got.collect()} == expected


def test_each_order_call_is_read_once(spark):
    calls, count = _counted(spark, _orders(spark, 8), "amount")
    accepted, rejected = facts.facts_as_of(calls, _positions(spark, "product_id", [(1, "P1", -1, 1)]),
                                           _positions(spark, "customer_id", [(1, "C1", -1, 2), (2, "C2", -1, 3)]))
    assert (accepted.count(), rejected.count()) == (4, 4)
    assert count.value == 8


def test_each_dimension_call_is_read_once(spark):
    # Made-up calls.
    rows = [(1, T0, "add_customer", "C1", "Ann", None, "A"), (2, T0 + dt.timedelta(days=1), "update_city", "C1", None, None, "B")]
    calls, count = _counted(spark, spark.createDataFrame(
        rows, "seq long, logged_at timestamp_ntz, kind string, customer_id string, name string, email string, city string"), "city")
    assert scd2.replay_dimension(calls, scd2.CUSTOMERS).versions.count() == 2
    assert count.value == 2


def test_sync_after_the_mark_leaves_stored_documents_unread(spark, tmp_path, monkeypatch):
    summary = spark.range(1, 4).selectExpr(
        "concat('O', id) order_id", "timestamp_ntz'2024-03-01 10:00:00' order_date", "'C1' customer_id", "'Ann' customer_name",
        "'A' customer_city", "'P1' product_id", "'Tea' product_name", "cast(2 as decimal(10,2)) product_price",
        "cast(1 as decimal(10,2)) amount", "make_timestamp_ntz(2024, 3, int(id), 0, 0, 0) logged_at")
    table, asked = warehouse.DocumentTable(spark, f"{tmp_path}/docs"), []
    latest = warehouse.DocumentTable.latest
    monkeypatch.setattr(warehouse.DocumentTable, "latest", lambda self, orders=None: asked.append(orders) or latest(self, orders))
    warehouse.incremental_sync(table, summary.where("order_id = 'O1'"))
    assert warehouse.incremental_sync(table, summary.where("order_id <> 'O1'")).count() == 3
    assert all(orders is None for orders in asked)
    assert warehouse.incremental_sync(table, summary).count() == 3
    assert [r.order_id for orders in asked if orders is not None for r in orders.collect()] == ["O3"]
