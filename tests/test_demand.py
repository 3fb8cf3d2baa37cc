from pyspark.sql import functions as F

from shopcube.operators import demand as ops
from shopcube.plans import demand as plans
from shopcube.plans import sql
from tests.oracle import assert_same, normalise

FIXTURE = [
    # order_id, dow, hour, days_since, fresh fruit, tea
    (1, 0, 9, None, 2, 0),
    (2, 0, 9, 7.0, 3, 1),
    (3, 0, 9, 2.0, -1, None),
    (4, 1, 18, 30.0, 0, 4),
    (5, 2, 7, 1.0, 0, 0),
]
SCHEMA = ("order_id long, order_dow int, order_hour_of_day int, "
          "days_since_prior_order double, `fresh fruit` int, tea int")


def test_cube_of_fixture(spark):
    df = spark.createDataFrame(FIXTURE, SCHEMA)
    got = sorted(tuple(r) for r in ops.demand_cube(df).collect())
    assert got == [(0, 9, "fresh fruit", 5), (0, 9, "tea", 1), (1, 18, "tea", 4)]


def test_unpivot_keeps_every_cell(spark):
    df = spark.createDataFrame(FIXTURE, SCHEMA)
    long = ops.unpivot_baskets(df)
    assert long.columns == ["day_of_week", "hour_of_day", "category", "items_count"]
    assert long.count() == 10
    assert ops.positive_items(long).count() == 4


def test_null_weekday_is_its_own_group(spark):
    df = spark.createDataFrame([(1, None, 3, None, 2, 1), (2, None, 3, None, 5, 0)], SCHEMA)
    got = sorted(tuple(r) for r in ops.demand_cube(df).collect())
    assert got == [(None, 3, "fresh fruit", 7), (None, 3, "tea", 1)]


def test_cube_is_additive(spark, small_dir):
    rows = plans.baskets(spark, small_dir)
    left = rows.where(F.col("feed_day") % 2 == 0)
    right = rows.where(F.col("feed_day") % 2 == 1)
    merged = ops.cube_merge(ops.demand_cube(left), right)
    whole = ops.demand_cube(rows)
    assert normalise(merged.collect()) == normalise(whole.collect())


def test_demand_cube_matches_sql(spark, mid_dir):
    assert_same(plans.demand_cube_job(spark, mid_dir), mid_dir, sql.load("demand_cube"))


def test_demand_cube_odd_rows(spark, odd_dir):
    assert_same(plans.demand_cube_job(spark, odd_dir), odd_dir, sql.load("demand_cube"))
