"""Choosing the forest's depth, and predictions that follow a stream of basket files."""

import pytest

from shopcube.operators import forecast as ops
from shopcube.plans import demand, forecast
from shopcube.session import run_dir
from shopcube.sources import feed, snapshots
from shopcube.streaming import forecast_stream

HEADER = "order_id,order_dow,order_hour_of_day,days_since_prior_order,fresh fruit,tea\n"


def test_depth_is_chosen_by_the_error_on_the_next_week(spark, small_dir):
    rows = demand.baskets(spark, small_dir).where("feed_day < 14")
    base = run_dir(spark, "tuning")
    models, table = forecast.ModelStore(spark, f"{base}/models"), forecast.PredictionTable(spark, f"{base}/predictions")
    got = {r.max_depth: r for r in forecast.tune_depth(rows, models, table).collect()}
    cubes = forecast.weekly_cubes(rows)
    assert list(cubes) == [0, 1] and list(got) == [5, 10, 15]
    later = {tuple(r)[:3]: r.items_count for r in cubes[1].collect()}
    early = [r.items_count for r in cubes[0].collect()]
    scored = ops.predict(ops.train_forest(cubes[0], max_depth=5)[0], cubes[1]).collect()
    rmse = lambda errors: (sum(e * e for e in errors) / len(later)) ** 0.5
    assert got[5].holdout_rows == len(later)
    assert got[5].rmse == pytest.approx(rmse([r.prediction - later[tuple(r)[:3]] for r in scored]))
    assert got[5].baseline_rmse == pytest.approx(rmse([n - sum(early) / len(early) for n in later.values()]))
    best = min(got.values(), key=lambda r: (r.rmse, r.max_depth))
    assert [r.max_depth for r in got.values() if r.chosen] == [best.max_depth]
    assert models.load().stages[-1].getOrDefault("maxDepth") == best.max_depth == table.meta()["max_depth"]


def test_without_a_following_week_the_usual_depth_is_chosen(spark, small_dir):
    rows = demand.baskets(spark, small_dir).where("feed_day < 7")
    assert sorted(map(tuple, forecast.depth_errors(forecast.weekly_cubes(rows)).collect())) == [
        (5, 0, None, None, False), (10, 0, None, None, True), (15, 0, None, None, False)]


def test_new_files_bring_new_predictions(spark, tmp_path, monkeypatch):
    root, base = tmp_path / "feed", str(tmp_path / "state")

    def deliver(day, row):  # made-up basket files
        (root / str(day)).mkdir(parents=True)
        (root / str(day) / "orders.csv").write_text(HEADER + row)

    def run():
        forecast_stream.start(spark, str(root), schema, base).awaitTermination()
        return {r.key: (r.trained_items, r.value) for r in forecast_stream.current_predictions(spark, base).collect()}

    deliver(0, "1,0,9,,2,0\n2,0,9,7,3,1\n4,2,10,7,1,1\n")
    schema = feed.scan_feed(spark, str(root)).schema
    first = run()
    assert len(first) == 336 and first["0:9:fresh fruit"][0] == 5 and first["1:9:tea"][0] is None
    models = lambda: snapshots.committed_versions(spark, f"{base}/models")
    assert run() == first and models() == [1]  # no new file, no retraining
    deliver(1, "3,0,9,,95,0\n")
    with monkeypatch.context() as patch:  # a stop between the cube and its predictions
        patch.setattr(forecast.PredictionTable, "publish", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            run()
    second = run()
    assert second["0:9:fresh fruit"][0] == 100 and second["0:9:fresh fruit"][1] > 5
    assert run() == second and len(models()) == 3
