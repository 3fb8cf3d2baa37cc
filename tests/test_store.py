import datetime as dt

from pyspark.sql import functions as F

from shopcube.functions.columns import with_known_flag
from shopcube.operators import store
from shopcube.operators.keys import dense_ids
from shopcube.plans import store_jobs
from shopcube.sources import snapshots
from shopcube.streaming import status_stream

CUSTOMERS = "id long, name string, email string, phone string, address string"
SIGNUPS = "line_no long, name string, email string, phone string, address string"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).selectExpr("id * 7 % 1000 AS line_no")
    one = {r.line_no: r.k for r in dense_ids(df.repartition(1), ["line_no"], "k", 10, 3).collect()}
    many = {r.line_no: r.k for r in dense_ids(df.repartition(17), ["line_no"], "k", 10, 5).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(11, 511))
    assert [one[k] for k in sorted(one)] == sorted(one.values())


def test_append_customers_rules(spark):
    # made-up customers and signups for the test
    customers = spark.createDataFrame([(1, "Ann", "ann@x", "1", None), (5, "Bo", "bo@x", "1", None)],
                                      CUSTOMERS)
    signups = spark.createDataFrame([
        (10, "Cy", "ann@x", "1", None),      # taken by a customer
        (11, "Di", "new@x", "1", None),      # accepted
        (12, "Ed", "new@x", "2", None),      # repeats line 11
        (13, "Fi", None, "1", None),         # no email: never conflicts
        (14, "Gu", None, "1", None),
        (15, "Ha", "ANN@x", "1", None),      # other case: different email
    ], SIGNUPS)
    result = store.append_customers(customers, signups)
    got = {r.line_no: (r.new_id, r.reason) for r in result.outcomes.collect()}
    assert got == {10: (None, "duplicate_key"), 11: (6, None), 12: (None, "duplicate_in_batch"),
                   13: (7, None), 14: (8, None), 15: (9, None)}


def test_status_updates_latest_wins_and_null_is_kept(spark):
    deliveries = spark.createDataFrame([(1, 10, None, "Pending"), (2, 11, None, "Shipped"),
                                        (3, 12, None, "Pending")],
                                       "id long, order_id long, delivery_date date, status string")
    t = dt.datetime(2025, 1, 1)
    updates = spark.createDataFrame([
        (1, 1, "Shipped", t), (2, 1, None, t + dt.timedelta(hours=1)),
        (2, 1, None, t + dt.timedelta(hours=1)),                # resent copy
        (3, 2, "Delivered", t), (4, 2, "Returned", t),          # same time: larger id wins
        (5, 99, "Delivered", t),                                # unknown delivery
    ], "update_id long, delivery_id long, new_status string, updated_at timestamp_ntz")
    updated, rejected = store.apply_status_updates(deliveries, updates)
    assert {r.id: r.status for r in updated.collect()} == {1: None, 2: "Returned", 3: "Pending"}
    assert [r.update_id for r in rejected.collect()] == [5]


def test_constraint_violations_on_built_rows(spark):
    customers = spark.createDataFrame([(1, "a", None, None, None), (1, "b", None, None, None),
                                       (2, "c", None, None, None)], CUSTOMERS)
    orders = spark.createDataFrame([(10, 2, None, None, None, None, None),
                                    (11, 7, None, None, None, None, None)],
                                   "id long, customer_id long, order_date date, total_amount decimal(18,2), "
                                   "product_id long, product_category string, product_name string")
    deliveries = spark.createDataFrame([(100, None, None, None), (101, 11, None, None)],
                                       "id long, order_id long, delivery_date date, status string")
    got = sorted(tuple(r) for r in store.constraint_violations(customers, orders, deliveries).collect())
    assert got == [("shop_customers", 1, "duplicate_id"), ("shop_customers", 1, "duplicate_id"),
                   ("shop_deliveries", 100, "null_order"), ("shop_orders", 11, "unknown_customer")]


def test_batch_append_rerun_adds_nothing(spark, small_dir, tmp_path):
    def load(name):
        return spark.read.parquet(f"{small_dir}/{name}.parquet")
    args = [load(n) for n in ("shop_customers", "shop_orders", "shop_deliveries", "signups",
                              "order_requests", "delivery_requests")]
    base = str(tmp_path / "store")
    first = store_jobs.store_batch_append(spark, base, *args, batch_id="day-1")
    again = store_jobs.store_batch_append(spark, base, *args, batch_id="day-1")
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert snapshots.latest_version(spark, base) == 1
    customers = store_jobs.store_table(spark, load("shop_customers"), base, "shop_customers")
    accepted = first.where((F.col("batch") == "signups") & F.col("new_id").isNotNull()).count()
    assert customers.count() == load("shop_customers").count() + accepted
    assert customers.select("id").distinct().count() == customers.count()


def test_store_load_accounts_for_every_row(spark, odd_dir, tmp_path):
    counts = store_jobs.store_load(spark, odd_dir, str(tmp_path / "store")).collect()
    for row in counts:
        assert row.loaded + row.rejected == spark.read.parquet(f"{odd_dir}/{row.table_name}.parquet").count()


def test_rerun_returns_its_own_outcomes(spark, tmp_path):
    # Made-up signups of two days.
    people = "id long, name string, email string, phone string, address string"
    customers = spark.createDataFrame([(1, "Ann", "a@x", None, None)], people)
    orders = spark.sql("""select 1L id, 1L customer_id, date'2024-01-01' order_date, cast(1 as decimal(18,2)) total_amount,
        1L product_id, 'tea' product_category, 'Tea' product_name""")
    deliveries = spark.sql("select 1L id, 1L order_id, date'2024-01-02' delivery_date, 'Shipped' status")
    requests = orders.drop("id").withColumn("line_no", F.lit(1).cast("long")).limit(0)
    drops = deliveries.drop("id").withColumn("line_no", F.lit(1).cast("long")).limit(0)
    store_dir = str(tmp_path / "store")

    def run(day, lines):
        signups = spark.createDataFrame([(n, f"N{n}", f"{n}@x", None, None) for n in lines], "line_no long, name string, email string, phone string, address string")
        current = [store_jobs.store_table(spark, t, store_dir, n) for n, t in (("shop_customers", customers), ("shop_orders", orders), ("shop_deliveries", deliveries))]
        return sorted((r.line_no, r.new_id) for r in store_jobs.store_batch_append(spark, store_dir, *current, signups, requests, drops, day).collect())

    first = run("day-1", [1, 2])
    assert run("day-2", [3]) == [(3, 4)]
    assert run("day-1", [1, 2]) == first == [(1, 2), (2, 3)]

    def ids():
        return sorted(r.id for r in store_jobs.store_table(spark, customers, store_dir, "shop_customers").collect())

    assert ids() == [1, 2, 3, 4]
    for _ in range(2):  # the second call finds nothing new
        store_jobs.compact_store(spark, store_dir)
        assert ids() == [1, 2, 3, 4]
        assert len(snapshots.batch_paths(spark, store_dir, "shop_customers")) == 1
    assert run("day-3", [4]) == [(4, 5)]
    assert run("day-2", [3]) == [(3, 4)]
    store_jobs.compact_store(spark, store_dir)
    assert ids() == [1, 2, 3, 4, 5]


def test_compacted_status_batches_give_the_same_deliveries(spark, tmp_path):
    table = str(tmp_path / "deliveries")
    deliveries = spark.sql("""select id, id order_id, date'2024-01-02' delivery_date, 'Shipped' status
        from values (1L), (2L), (3L) t(id)""")
    snapshots.commit(spark, f"{table}/base", {"deliveries": deliveries})

    def batch(*rows):
        updates = spark.createDataFrame(rows, "update_id long, delivery_id long, new_status string, updated_at int")
        winners, rejected = status_stream.batch_winners(updates, deliveries)
        snapshots.commit(spark, f"{table}/batches", {"winners": winners, "quarantine": rejected})

    def state():
        return (sorted((r.id, r.status) for r in status_stream.current_deliveries(spark, table).collect()),
                sorted(r.update_id for r in status_stream.quarantined(spark, table).collect()))

    batch((1, 1, "Delivered", 5), (2, 9, "Lost", 5))
    batch((3, 1, "Pending", 4), (2, 9, "Lost", 5), (4, 2, "Returned", 1))
    expected = ([(1, "Delivered"), (2, "Returned"), (3, "Shipped")], [2])
    assert state() == expected
    status_stream.compact(spark, table)
    assert state() == expected
    assert len(snapshots.batch_paths(spark, f"{table}/batches", "winners")) == 1
    batch((5, 2, "Delivered", 2), (6, 1, "Pending", 3))
    assert state() == ([(1, "Delivered"), (2, "Delivered"), (3, "Shipped")], [2])


def test_judging_extracts_copies_no_table_of_ids_to_every_task(spark):
    orders = spark.range(50).selectExpr("id", "id % 7 AS customer_id")
    accepted, rejected = store.load_with_keys(orders, "id", "customer_id", spark.range(5))
    assert (accepted.count(), rejected.count()) == (36, 14)
    known = with_known_flag(orders, "customer_id", spark.range(5), "id", "known")
    assert known.where("known").count() == 36 and "Broadcast" not in plan(known)


def test_rows_are_split_without_a_shuffle_unless_many_keys_are_faulty(spark, monkeypatch):
    orders = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (2, None, "c"), (3, 9, "d"), (4, None, "e"), (None, 1, "f")],
                                   "id long, customer_id long, note string")
    reasons = {"b": "duplicate_id", "c": "duplicate_id", "d": "unknown_customer_id", "e": "null_customer_id", "f": "null_id"}
    for few in (store.FEW_KEYS, 0):
        monkeypatch.setattr(store, "FEW_KEYS", few)
        accepted, rejected = store.load_with_keys(orders, "id", "customer_id", spark.range(5))
        assert [r.note for r in accepted.collect()] == ["a"]
        assert {r.note: r.reason for r in rejected.collect()} == reasons
        assert ("hashpartitioning" in plan(accepted)) == (few == 0)


def test_constraint_violations_copy_no_ids_and_list_every_repeated_row(spark):
    orders = spark.createDataFrame([(1, 1), (2, 7), (2, None), (2, 1), (None, 8), (None, None)], "id long, customer_id long")
    found = store.constraint_violations(spark.range(3), orders, spark.createDataFrame([(5, 2), (6, 3), (7, None)], "id long, order_id long"))
    assert sorted((r.table_name, r.row_id or 0, r.rule) for r in found.collect()) == [
        ("shop_deliveries", 6, "unknown_order"), ("shop_deliveries", 7, "null_order"), ("shop_orders", 0, "null_customer"),
        ("shop_orders", 0, "unknown_customer"), *[("shop_orders", 2, "duplicate_id")] * 3,
        ("shop_orders", 2, "null_customer"), ("shop_orders", 2, "unknown_customer")]
    assert "Broadcast" not in plan(found)


def test_appended_customers_are_judged_without_copying_emails_to_every_task(spark):
    # made-up customers and signups for the test
    customers = spark.createDataFrame([(1, "Ann", "ann@x", "1", None)], CUSTOMERS)
    signups = spark.createDataFrame([(10, "Cy", "ann@x", "1", None), (11, "Di", "new@x", "1", None), (12, "Ed", "new@x", "2", None)], SIGNUPS)
    rejected = store.append_customers(customers, signups).rejected
    assert sorted(r.line_no for r in rejected.collect()) == [10, 12] and "Broadcast" not in plan(rejected)
