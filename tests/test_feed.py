import os

import pytest
from pyspark.sql import functions as F

from shopcube.operators import demand as ops
from shopcube.plans import demand, incremental
from shopcube.sources import feed
from tests.oracle import normalise

HEADER = "order_id,order_dow,order_hour_of_day,days_since_prior_order,fresh fruit,tea\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(text)


@pytest.fixture()
def feed_root(tmp_path):
    # made-up basket files for the test
    root = tmp_path / "feed"
    _write(f"{root}/0/orders_0.csv", HEADER + "1,0,9,,2,0\n2,0,9,7,3,1\n3,0,9,2,-1,\n")
    _write(f"{root}/day=1/orders_1.csv", HEADER + "4,1,18,30,0,4\n")
    _write(f"{root}/2/orders_2.csv", HEADER + "5,2,7,1,0,0\n")
    _write(f"{root}/notes/readme.csv", HEADER)        # not a day folder
    return str(root)


def test_scan_reads_every_day_folder(spark, feed_root):
    rows = feed.scan_feed(spark, feed_root, with_day=True)
    assert rows.count() == 5
    assert dict(rows.dtypes)["order_id"] == "bigint"
    assert sorted(r.feed_day for r in rows.select("feed_day").distinct().collect()) == [0, 1, 2]
    got = normalise(ops.demand_cube(rows).collect())
    assert got == normalise([(0, 9, "fresh fruit", 5), (0, 9, "tea", 1), (1, 18, "tea", 4)])


def test_reordered_header_fails_the_scan_but_unions_by_name(spark, feed_root):
    _write(f"{feed_root}/3/orders_3.csv",
           "order_id,order_dow,order_hour_of_day,days_since_prior_order,tea,fresh fruit\n6,3,8,1,5,0\n")
    with pytest.raises(ValueError):
        feed.scan_feed(spark, feed_root)
    rows = feed.union_day_files(spark, feed_root, {2, 3})
    got = {r.order_id: (r["fresh fruit"], r.tea) for r in rows.collect()}
    assert got == {5: (0, 0), 6: (0, 5)}


def test_different_column_sets_fail_the_union(spark, feed_root):
    _write(f"{feed_root}/3/orders_3.csv",
           "order_id,order_dow,order_hour_of_day,days_since_prior_order,tea\n6,3,8,1,5\n")
    with pytest.raises(ValueError):
        feed.union_day_files(spark, feed_root, {2, 3})


def test_listing_and_incremental_runs_over_folders(spark, feed_root, tmp_path):
    listing = feed.feed_listing(spark, feed_root)
    assert sorted(r.feed_day for r in listing.collect()) == [0, 1, 2]
    assert sorted(r.day for r in incremental.unprocessed_days(listing, 0).collect()) == [1, 2]
    store = incremental.IncrementalCube(spark, str(tmp_path / "cube"))
    assert store.run_feed(feed_root) == 2
    assert store.run_feed(feed_root) is None          # nothing new: no new snapshot
    _write(f"{feed_root}/1/orders_1_late.csv", HEADER + "7,1,18,1,0,9\n")   # late, below the mark
    _write(f"{feed_root}/3/orders_3.csv", HEADER + "8,3,8,1,1,0\n")
    assert store.run_feed(feed_root) == 3
    got = normalise(store.cube().collect())
    assert got == normalise([(0, 9, "fresh fruit", 5), (0, 9, "tea", 1), (1, 18, "tea", 4),
                             (3, 8, "fresh fruit", 1)])


def test_published_csv_reads_back_and_replaces(spark, small_dir, tmp_path):
    cube = ops.demand_cube(demand.baskets(spark, small_dir))
    base = str(tmp_path / "out")
    first = demand.publish_cube(spark, cube.where("day_of_week = 0"), base)
    second = demand.publish_cube(spark, cube, base)
    assert first.count() < second.count()
    assert normalise(second.collect()) == normalise(cube.collect())
    files = [f for f in os.listdir(f"{base}/v=2/demand_cube") if f.endswith(".csv")]
    assert files == ["demand_cube.csv"]


def test_weekday_split_keeps_every_row_and_column(spark, small_dir, tmp_path):
    rows = demand.baskets(spark, small_dir)
    out = str(tmp_path / "split")
    feed.split_by_weekday(rows, out)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == rows.count()
    assert "order_dow" in back.columns and len(back.columns) == 51
    nulls = back.where(F.col("day").isNull()).count()
    assert nulls == rows.where(F.col("order_dow").isNull()).count()


def test_counts_are_int_whatever_the_file_holds(spark, tmp_path):
    (tmp_path / "1").mkdir()
    (tmp_path / "1" / "a.csv").write_text("order_id,order_dow,order_hour_of_day,days_since_prior_order,tea,rice\n1,2,3,4.0,,3.0\n")
    df = feed.scan_feed(spark, str(tmp_path))
    assert dict(df.dtypes)["tea"] == dict(df.dtypes)["rice"] == "int"
    assert tuple(df.select("tea", "rice").first()) == (None, 3)
    (tmp_path / "1" / "b.csv").write_text("order_id,order_dow,order_hour_of_day,days_since_prior_order,tea,rice\n1,2,3,4.0,1,2.5\n")
    with pytest.raises(Exception, match="whole item count"):
        feed.scan_feed(spark, str(tmp_path)).collect()


def test_declared_schema_is_that_of_a_scan(spark, feed_root):
    assert feed.declared_schema(spark, feed_root).simpleString() == feed.scan_feed(spark, feed_root, infer=False).schema.simpleString()
