import pytest
from pyspark.sql import functions as F

from shopcube.operators.demand import demand_cube
from shopcube.plans import demand
from shopcube.plans.incremental import IncrementalCube
from shopcube.session import run_dir


def _cells(cube):
    return sorted(map(tuple, cube.collect()), key=str)


def test_a_folder_is_withdrawn_and_delivered_again_once(spark, odd_dir):
    rows = demand.baskets(spark, odd_dir)
    store = IncrementalCube(spark, run_dir(spark, "withdrawal"))
    store.rebuild(rows)
    full = _cells(store.cube())
    assert full == _cells(demand_cube(rows))
    assert not store.redeliver(rows, 13)
    assert store.withdraw(rows, 13) and not store.withdraw(rows, 13) and not store.withdraw(rows, 99)
    assert _cells(store.cube()) == _cells(demand_cube(rows.where("feed_day <> 13")))
    assert store.run(rows) is None and store.withdrawn() == [13]
    assert store.redeliver(rows, 13) and not store.redeliver(rows, 13)
    assert _cells(store.cube()) == full


def test_rows_that_were_never_counted_cannot_be_withdrawn(spark, small_dir):
    rows = demand.baskets(spark, small_dir)
    store = IncrementalCube(spark, run_dir(spark, "withdrawal"))
    store.rebuild(rows)
    before = _cells(store.cube())
    with pytest.raises(Exception, match="more is withdrawn"):
        store.withdraw(rows.withColumn("feed_day", F.lit(13)).union(rows.withColumn("feed_day", F.lit(13))), 13)
    assert _cells(store.cube()) == before and store.withdrawn() == []
