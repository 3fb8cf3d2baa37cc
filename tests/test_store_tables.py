from pyspark.sql import functions as F

from shopcube import schemas
from shopcube.operators import store as rules
from shopcube.plans import store_jobs
from shopcube.plans.store_tables import DELIVERIES, StoreTables
from shopcube.session import run_dir
from shopcube.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_compaction_keeps_rows_and_later_batches_still_apply(spark, small_dir):
    load = lambda name: tables.load(spark, small_dir, name)
    updates = load("status_updates")
    batch = load("signups"), load("order_requests"), load("delivery_requests"), "day one"
    store = StoreTables(spark, run_dir(spark, "store"))
    store.create({name: load(name) for name in schemas.STORE_TABLES})
    store.append(*batch)
    # a made-up update names a delivery that was only just appended
    newest = store.read(DELIVERIES).agg(F.max("id")).first()[0]
    more = spark.createDataFrame([(10**9, newest, None)], "update_id long, delivery_id long, new_status string").withColumn(
        "updated_at", F.lit("2026-12-31 00:00:00").cast("timestamp_ntz"))
    expected, _ = rules.apply_status_updates(store.read(DELIVERIES), updates.unionByName(more))
    expected = _rows(expected.select(*schemas.DELIVERIES.fieldNames()))
    store.update_statuses(updates.where("update_id % 2 = 1"))
    store.compact()
    store.update_statuses(updates.where("update_id % 2 = 0").unionByName(more))

    before = {name: _rows(store.read(name)) for name in schemas.STORE_TABLES}
    assert before[DELIVERIES] == expected and expected[-1] != [] and (newest, None) in {(r[0], r[3]) for r in expected}
    store.compact()
    paths = {name: store.paths(name) for name in schemas.STORE_TABLES}
    assert all(len(own) == 1 for own in paths.values())
    store.compact()
    assert paths == {name: store.paths(name) for name in schemas.STORE_TABLES}
    store.append(*batch)  # sent again
    store.update_statuses(updates)
    assert {name: _rows(store.read(name)) for name in schemas.STORE_TABLES} == before


def test_a_stop_midway_leaves_the_earlier_version(spark, small_dir, monkeypatch):
    store = StoreTables(spark, run_dir(spark, "store"))
    store.create({name: tables.load(spark, small_dir, name) for name in schemas.STORE_TABLES})
    before = store.paths(DELIVERIES)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("shopcube.sources.storage.touch", stop)
        try:
            store.compact()
        except KeyboardInterrupt:
            pass
    assert store.paths(DELIVERIES) == before
    store.compact()
    assert store.read(DELIVERIES).count() == store_jobs.tables.load(spark, small_dir, DELIVERIES).count()
