"""Product reports over small tables made up for the tests, against rows worked out by hand or in a loop."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from shopcube.plans import product_reports
from shopcube.sources import tables


def test_scorecard_counts_each_order_once(spark):
    catalog = spark.sql("select * from values (1L, 'Tea', 'Drinks'), (2L, 'Rice', null) as t(product_id, name, category)")
    orders = spark.sql("""select * from values (1L, 1L, 2.50BD), (2L, 1L, null), (3L, 1L, 1.00BD), (4L, 9L, 7.00BD), (5L, null, 7.00BD)
        as t(id, product_id, total_amount)""")
    deliveries = spark.sql("""select * from values (1L, 'Returned'), (1L, 'Returned'), (2L, 'returned'), (3L, 'Shipped'), (3L, 'Returned'),
        (null, 'Returned') as t(order_id, status)""")
    reviews = spark.sql("select * from values (1L, 5), (1L, 2), (1L, null), (null, 1) as t(product_id, rating)")
    got = {r.product_id: tuple(r)[3:] for r in product_reports.product_scorecard(catalog, orders, deliveries, reviews).collect()}
    assert got == {1: (3, Decimal("3.50"), 2, 3, 3.5), 2: (0, None, 0, 0, None)}


def test_open_carts(spark):
    catalog = spark.sql("select * from values (1L, 2.50BD), (2L, 1.00BD) as t(product_id, price)")
    carts = spark.sql("""select * from values
        (1L, 1L, 2, timestamp_ntz'2024-01-05 10:00:00'), (1L, 1L, 1, timestamp_ntz'2024-01-06 00:00:00'),
        (1L, 1L, 3, timestamp_ntz'2024-01-07 09:00:00'), (1L, 2L, 2, timestamp_ntz'2024-01-07 09:00:00'),
        (1L, 2L, -2, timestamp_ntz'2024-01-08 09:00:00'), (2L, 2L, 1, timestamp_ntz'2024-01-08 09:00:00')
        as t(customer_id, product_id, quantity, added_at)""")
    orders = spark.sql("""select * from values (1L, 1L, date'2024-01-06'), (1L, 1L, date'2024-01-01'), (2L, 2L, null), (2L, null, date'2025-01-01')
        as t(customer_id, product_id, order_date)""")
    got = sorted(map(tuple, product_reports.open_carts(carts, orders, catalog).collect()))
    assert got == [(1, 1, 3, dt.datetime(2024, 1, 7, 9), Decimal("2.50"), Decimal("7.50")),
                   (2, 2, 1, dt.datetime(2024, 1, 8, 9), Decimal("1.00"), Decimal("1.00"))]


def test_open_carts_job_equals_a_loop_over_cart_rows(spark, odd_dir):
    load = lambda name: tables.load(spark, odd_dir, name)
    customers = {r.id for r in load("shop_customers").collect()} - {None}
    prices = {r.product_id: r.price for r in load("product_catalog").collect()}
    orders = [(r.customer_id, r.product_id, r.order_date) for r in load("shop_orders").collect()]
    orders += [(r.customer_id, r.product_id, r.order_date) for r in load("order_requests").collect() if r.customer_id in customers]
    days = defaultdict(list)
    for customer, product, day in orders:
        if day is not None:
            days[customer, product].append(day)
    left = defaultdict(int)
    for r in load("cart_adds").collect():
        added = r.added_at or product_reports.CART_BATCH_TS
        if r.customer_id in customers and r.product_id in prices and all(day < added.date() for day in days[r.customer_id, r.product_id]):
            left[r.customer_id, r.product_id] += 1 if r.quantity is None else r.quantity
    expected = {pair: (n, n * prices[pair[1]]) for pair, n in left.items() if n > 0}
    got = product_reports.open_carts_job(spark, odd_dir).collect()
    assert {(r.customer_id, r.product_id): (r.quantity, r.cart_value) for r in got} == expected and len(got) == len(expected) > 0


def test_scorecard_job_keeps_every_product(spark, odd_dir):
    rows = product_reports.product_scorecard_job(spark, odd_dir).collect()
    assert len(rows) == tables.load(spark, odd_dir, "product_catalog").count()
    known = {r.product_id for r in rows}
    assert sum(r.orders for r in rows) == sum(r.product_id in known for r in tables.load(spark, odd_dir, "shop_orders").collect())
    assert all(r.returned_orders <= r.orders for r in rows) and sum(r.returned_orders for r in rows) > 0
