import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopcube.operators import demand as ops
from shopcube.plans import demand, incremental
from shopcube.sources import snapshots
from tests.oracle import normalise


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return demand.baskets(spark, small_dir).cache()


def test_scheduled_cube_equals_the_runs(spark, rows, tmp_path):
    store = incremental.IncrementalCube(spark, str(tmp_path / "cube"))
    first, last = dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 20)
    run_at = first
    while run_at <= last:
        store.run(rows.where(F.col("landed_at") <= F.lit(run_at)))
        run_at += dt.timedelta(days=1)
    expected = incremental.scheduled_cube(rows, first, last)
    assert normalise(store.cube().collect()) == normalise(expected.collect())


def test_rerun_without_new_folders_changes_nothing(spark, rows, tmp_path):
    store = incremental.IncrementalCube(spark, str(tmp_path / "cube"))
    assert store.run(rows) == rows.agg(F.max("feed_day")).first()[0]
    version = snapshots.latest_version(spark, store.base)
    assert store.run(rows) is None
    assert snapshots.latest_version(spark, store.base) == version
    assert normalise(store.cube().collect()) == normalise(ops.demand_cube(rows).collect())


def test_backfill_resumes_after_a_stop(spark, rows, tmp_path):
    base = str(tmp_path / "cube")
    store = incremental.IncrementalCube(spark, base)
    for _ in range(3):
        store.run(rows, only_day=True)
    _, mark = store.state()
    assert mark == 2
    # a half-written version left by a stopped run is ignored
    spark.range(1).write.parquet(f"{base}/v=99/cube-stopped")
    cube = incremental.backfill(spark, base, rows)
    assert normalise(cube.collect()) == normalise(ops.demand_cube(rows).collect())


def test_unreadable_stored_cube_fails(spark, rows, tmp_path):
    base = str(tmp_path / "cube")
    store = incremental.IncrementalCube(spark, base)
    store.run(rows.where("feed_day = 0"))
    cube_dir = snapshots.table_path(spark, base, 1, "cube")
    with open(f"{cube_dir[len('file:'):] if cube_dir.startswith('file:') else cube_dir}/part-broken.parquet", "wb") as out:
        out.write(b"not parquet")   # deliberately corrupt file, made up for the test
    with pytest.raises(Exception):
        store.run(rows)


def test_schedule_ignores_the_session_time_zone(spark, rows):
    first, last = dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 20)
    utc = normalise(incremental.scheduled_cube(rows, first, last).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")   # DST on 2025-03-09
    try:
        shifted = normalise(incremental.scheduled_cube(rows, first, last).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
