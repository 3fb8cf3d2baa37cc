"""Reports whose expected rows are worked out by hand from small made-up tables."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from shopcube.operators.demand import category_columns
from shopcube.plans import demand, store_reports, warehouse, warehouse_loads


def test_category_peak_hours(spark):
    cube = spark.createDataFrame(
        [(1, 9, "tea", 5), (1, 8, "tea", 5), (1, 7, "tea", 9), (1, 6, "tea", 1), (2, 6, "tea", 1), (None, 6, "tea", 99), (1, None, "tea", 99)],
        "day_of_week int, hour_of_day int, category string, items_count long")
    assert sorted(map(tuple, demand.category_peak_hours(cube).collect())) == [
        ("tea", 1, 1, 7, 9), ("tea", 1, 2, 8, 5), ("tea", 1, 3, 9, 5), ("tea", 2, 1, 6, 1)]


def test_city_month_amounts(spark):
    summary = spark.sql("""select * from values
        (timestamp_ntz'2024-01-31 23:59:59', 'Rome', 1.50BD), (timestamp_ntz'2024-01-01 00:00:00', 'Rome', 2.25BD),
        (timestamp_ntz'2024-02-01 00:00:00', 'Rome', 1.00BD), (timestamp_ntz'2024-02-02 00:00:00', null, 3.00BD)
        as t(order_date, customer_city, amount)""")
    rows = {(r.city, r.month): r.total_amount for r in warehouse.city_month_amounts(summary).collect()}
    assert rows == {("Rome", dt.date(2024, 1, 1)): Decimal("3.75"), ("Rome", dt.date(2024, 2, 1)): Decimal("1.00"),
                    (None, dt.date(2024, 2, 1)): Decimal("3.00")}


def test_delivery_lead_days(spark):
    orders = spark.sql("""select * from values (1L, date'2024-01-01', 'tea'), (2L, null, 'tea'), (3L, date'2024-01-05', null)
        as t(id, order_date, product_category)""")
    deliveries = spark.sql("""select * from values (1L, date'2024-01-01', 'Shipped'), (1L, date'2024-01-04', 'Shipped'),
        (2L, date'2024-01-04', 'Shipped'), (3L, date'2024-01-04', null), (9L, date'2024-01-04', 'Shipped')
        as t(order_id, delivery_date, status)""")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in store_reports.delivery_lead_days(orders, deliveries).collect()}
    assert rows == {("tea", "Shipped"): (2, 1.5, 3, 1, 0), (None, None): (0, None, None, 0, 1)}


def test_category_affinity(spark):
    baskets = spark.createDataFrame(
        [(1, 2, 1, 0), (2, 1, 3, None), (3, 1, -1, 0), (4, 0, 0, 0), (4, 0, 0, 0), (5, 1, 1, 1)],
        "order_id long, tea int, `a b` int, salt int")
    assert sorted(map(tuple, demand.category_affinity(baskets).collect())) == [
        ("a b", "salt", 3, 1, 1, 2.0), ("a b", "tea", 3, 4, 3, 1.5), ("salt", "tea", 1, 4, 1, 1.5)]
    assert demand.category_affinity(baskets.limit(0)).count() == 0


def test_category_affinity_equals_comparing_all_pairs(spark, small_dir):
    rows = demand.baskets(spark, small_dir)
    names = sorted(category_columns(rows))
    sets = [{name for name in names if (row[name] or 0) > 0} for row in rows.collect()]
    expected = {}
    for a, b in itertools.combinations(names, 2):
        n_a, n_b, both = (sum(own <= held for held in sets) for own in ({a}, {b}, {a, b}))
        if both:
            expected[a, b] = n_a, n_b, both, pytest.approx(both * len(sets) / (n_a * n_b))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in demand.category_affinity(rows).collect()} == expected


def test_customer_retention(spark):
    orders = spark.sql("""select * from values (1L, date'2024-01-31'), (1L, date'2024-01-02'), (1L, date'2024-02-01'),
        (1L, date'2025-01-15'), (2L, date'2024-01-05'), (3L, date'2024-02-29'), (3L, null), (4L, null) as t(customer_id, order_date)""")
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert sorted(map(tuple, store_reports.customer_retention(orders).collect())) == [
        (january, 0, 2), (january, 1, 1), (january, 12, 1), (february, 0, 1)]


def test_price_version_sales(spark):
    products = spark.sql("""select * from values (1L, 'P1', 2.00BD, timestamp_ntz'2024-01-01', timestamp_ntz'2024-02-01'),
        (2L, 'P1', 3.00BD, timestamp_ntz'2024-02-01', null) as t(id, product_id, price, start_date, end_date)""")
    facts = spark.sql("select * from values (2L, 2.50BD), (2L, 1.00BD) as t(product_dim_id, amount)")
    rows = {r.product_dim_id: (r.orders, r.total_amount) for r in warehouse_loads.price_version_sales(products, facts).collect()}
    assert rows == {1: (0, None), 2: (2, Decimal("3.50"))}
