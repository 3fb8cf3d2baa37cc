import datetime as dt
import json
import os
import time

import pandas as pd
import pytest

from shopcube.functions.columns import instant
from shopcube.operators import scd2
from shopcube.plans import warehouse as wh
from tests.sequential_replay import replay as python_replay


def _log_pdf(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "warehouse_log.parquet"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    expected = python_replay(_log_pdf(tables_dir))
    got = wh.replay(wh.log(spark, tables_dir))
    return expected, got


def _ts(v):
    return None if v is None or pd.isna(v) else pd.Timestamp(v).to_pydatetime()


def test_customer_versions(case):
    (versions, _, _, _), got = case
    exp = [(i + 1, v["key"], v["name"], v["email"], v["city"], _ts(v["start"]), _ts(v["end"]),
            v["end"] is None) for i, v in enumerate(versions["customer"])]
    rows = sorted(tuple(r) for r in got.customers.versions.collect())
    assert rows == exp


def test_product_versions(case):
    (versions, _, _, _), got = case
    exp = [(i + 1, v["key"], v["name"], v["category"], v["price"], _ts(v["start"]), _ts(v["end"]),
            v["end"] is None) for i, v in enumerate(versions["product"])]
    rows = sorted(tuple(r) for r in got.products.versions.collect())
    assert rows == exp


def test_rejections_and_noops(case):
    (_, rejected, noops, _), got = case
    all_rejects = (got.customers.rejected.unionByName(got.products.rejected)
                   .unionByName(got.order_rejects))
    assert sorted(tuple(r) for r in all_rejects.collect()) == sorted(rejected)
    got_noops = got.customers.noops.unionByName(got.products.noops)
    assert sorted(tuple(r) for r in got_noops.collect()) == sorted(noops)


def test_facts(case):
    (_, _, _, facts), got = case
    exp = sorted((f["order_id"], f["product_dim_id"], f["customer_dim_id"], _ts(f["order_date"]),
                  f["amount"]) for f in facts)
    assert sorted(tuple(r) for r in got.facts.collect()) == exp


def test_same_instant_chain(spark):
    # Made-up calls: several changes of one key at one instant, chained.
    t0, t1, t2 = "2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 00:00:00"
    rows = [
        (1, t0, "add_customer", "C9", "Ann", "a@x", "A"),
        (2, t0, "update_city", "C9", None, None, "B"),   # not later than the add
        (3, t1, "update_city", "C9", None, None, "A"),   # no-op
        (4, t1, "update_city", "C9", None, None, "B"),   # opens B
        (5, t1, "update_city", "C9", None, None, "C"),   # not later
        (6, t2, "update_city", "C9", None, None, "B"),   # no-op after B
        (7, t2, "update_city", "C9", None, None, None),  # opens null city
        (8, t2, "update_city", "C9", None, None, "D"),   # not later
    ]
    df = spark.createDataFrame(rows, "seq long, logged_at string, kind string, customer_id string, "
                                     "name string, email string, city string") \
        .selectExpr("seq", "cast(logged_at as timestamp_ntz) logged_at", "kind", "customer_id",
                    "name", "email", "city")
    result = scd2.replay_dimension(df, scd2.CUSTOMERS)
    cities = [r.city for r in result.versions.orderBy("id").collect()]
    assert cities == ["A", "B", None]
    assert sorted(r.seq for r in result.noops.collect()) == [3, 6]
    assert sorted((r.seq, r.reason) for r in result.rejected.collect()) == [
        (2, "not_later"), (5, "not_later"), (8, "not_later")]


def test_neighbours_across_slices(spark):
    from shopcube.operators.sequences import month_slice, next_in_key, previous_in_key
    rows = [("K", "2024-01-30 00:00:00", 1), ("K", "2024-01-31 00:00:00", 2),
            ("K", "2024-03-02 00:00:00", 3), ("K", "2024-07-09 00:00:00", 4),
            ("J", "2024-03-01 00:00:00", 5)]
    df = spark.createDataFrame(rows, "k string, t string, v long") \
        .selectExpr("k", "cast(t as timestamp_ntz) t", "v")
    prev = previous_in_key(df, "k", ["t"], "v", "p", month_slice("t"))
    both = next_in_key(prev, "k", ["t"], "v", "n", month_slice("t"))
    got = {r.v: (r.p, r.n) for r in both.collect()}
    assert got == {1: (None, 2), 2: (1, 3), 3: (2, 4), 4: (3, None), 5: (None, None)}


def test_document_table_upserts_and_compacts(spark, tmp_path):
    cols = ("order_id string, order_date timestamp_ntz, customer_id string, customer_name string, "
            "customer_city string, product_id string, product_name string, "
            "product_price double, amount double")

    def docs(rows):
        return spark.createDataFrame([(o, None, "C1", "n", None, "P1", "p", 1.0, a) for o, a in rows],
                                     cols)

    table = wh.DocumentTable(spark, str(tmp_path / "docs"))
    table.upsert(docs([("O1", 1.0), ("O2", 2.0)]), meta={"mark": "a"})
    table.upsert(docs([("O2", 5.0), ("O3", 3.0)]), meta={"mark": "b"})
    current, meta = table.latest()
    assert {r.order_id: r.amount for r in current.collect()} == {"O1": 1.0, "O2": 5.0, "O3": 3.0}
    assert meta["mark"] == "b"
    table.compact()
    table.upsert(docs([("O2", 5.0), ("O3", 3.0)]))          # the same batch again
    current, meta = table.latest()
    assert {r.order_id: r.amount for r in current.collect()} == {"O1": 1.0, "O2": 5.0, "O3": 3.0}
    assert meta["mark"] == "b"


def _calls(spark, rows):
    columns = "seq long, logged_at string, kind string, customer_id string, name string, email string, city string"
    extra = {c: "null" for c in ("product_id", "order_id", "category")}
    return spark.createDataFrame(rows, columns).selectExpr(
        "seq", "cast(logged_at as timestamp_ntz) logged_at", "kind", "customer_id", "name", "email", "city",
        *(f"cast({v} as string) {c}" for c, v in extra.items()),
        "cast(null as decimal(10,2)) price", "cast(null as decimal(10,2)) amount", "cast(null as timestamp_ntz) order_date")


def test_long_chain_of_same_instant_changes(spark):
    # Made-up calls: 1,000 hours in a row with two changes at one instant each.
    start = pd.Timestamp("2024-01-01")
    rows = [(0, str(start), "add_customer", "C9", "Ann", "a@x", "A")]
    for hour in range(1, 1001):
        at = str(start + pd.Timedelta(hours=hour))
        rows += [(2 * hour, at, "update_city", "C9", None, None, "A"), (2 * hour + 1, at, "update_city", "C9", None, None, "B" if hour % 7 else "C")]
    calls = _calls(spark, rows)
    got = scd2.replay_dimension(calls, scd2.CUSTOMERS)
    expected = python_replay(calls.toPandas())[0]["customer"]
    assert [(r.city, r.start_date) for r in got.versions.orderBy("id").collect()] == [(v["city"], _ts(v["start"])) for v in expected]
    assert len(expected) > 900


def test_documents_keep_all_fields_and_idle_syncs_write_nothing(spark, tmp_path):
    # A made-up order without a city.
    summary = spark.sql("""select 'O1' order_id, timestamp_ntz'2024-03-01 10:00:00' order_date, 'C1' customer_id, 'Ann' customer_name,
        cast(null as string) customer_city, 'P1' product_id, 'Tea' product_name, cast(2 as decimal(10,2)) product_price,
        cast(1 as decimal(10,2)) amount, timestamp_ntz'2024-03-01 10:00:00' logged_at""")
    table = wh.DocumentTable(spark, f"{tmp_path}/docs")
    for _ in range(3):
        assert wh.incremental_sync(table, summary).count() == 1
    assert os.listdir(f"{tmp_path}/docs") == ["v=1"]
    wh.export_documents(spark, summary, f"{tmp_path}/out")
    lines = [line for f in os.listdir(f"{tmp_path}/out") if f.endswith(".json") for line in open(f"{tmp_path}/out/{f}")]
    assert [sorted(json.loads(line)) for line in lines] == [sorted(wh.DOCUMENT_COLUMNS)]


def test_instants_do_not_depend_on_time_zones(spark, monkeypatch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for own, session in (("America/New_York", "UTC"), ("UTC", "America/New_York"), ("Asia/Tokyo", "Europe/Paris")):
            monkeypatch.setenv("TZ", own)
            time.tzset()
            spark.conf.set("spark.sql.session.timeZone", session)
            row = spark.range(1).select(instant(dt.datetime(2024, 7, 1)).cast("string"), instant("2025-03-02T00:00:00").cast("string")).first()
            assert tuple(row) == ("2024-07-01 00:00:00", "2025-03-02 00:00:00")
    finally:
        monkeypatch.undo()
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", zone)
