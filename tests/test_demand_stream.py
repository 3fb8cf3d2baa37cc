"""The demand cube that follows a stream of basket files."""

from shopcube.sources import feed
from shopcube.streaming import demand_stream

HEADER = "order_id,order_dow,order_hour_of_day,days_since_prior_order,fresh fruit,tea\n"


def test_batches_add_up_without_state_beside_the_cube(spark, tmp_path):
    root, cube, checkpoint = tmp_path / "feed", str(tmp_path / "cube"), tmp_path / "checkpoint"
    for day, rows in enumerate(("1,0,9,,2,0\n2,,9,7,3,-1\n", "3,0,9,,4.0,1\n", "4,0,9,,,0\n")):  # made-up basket files
        (root / str(day)).mkdir(parents=True)
        (root / str(day) / "orders.csv").write_text(HEADER + rows)
    schema = feed.declared_schema(spark, str(root))
    demand_stream.start(spark, str(root), schema, cube, str(checkpoint), files_per_batch=1).awaitTermination()
    assert sorted(map(tuple, demand_stream.current_cube(spark, cube).collect()), key=str) == [
        (0, 9, "fresh fruit", 6), (0, 9, "tea", 1), (None, 9, "fresh fruit", 3)]
    assert checkpoint.exists() and not (checkpoint / "state").exists()
