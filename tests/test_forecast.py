import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shopcube import schemas
from shopcube.operators import demand as demand_ops
from shopcube.operators import forecast as ops
from shopcube.plans import demand, forecast
from shopcube.sources import snapshots
from tests.oracle import normalise

FIXTURE = [
    # order_id, dow, hour, days_since, fresh fruit, tea
    (1, 0, 9, None, 2, 0),
    (2, 0, 9, 7.0, 3, 1),
    (3, 0, 9, 2.0, -1, None),
    (4, 1, 18, 30.0, 0, 4),
    (5, 2, 7, 1.0, 0, 0),
    (6, None, 7, 1.0, 5, 0),
]
SCHEMA = ("order_id long, order_dow int, order_hour_of_day int, "
          "days_since_prior_order double, `fresh fruit` int, tea int")


@pytest.fixture(scope="module")
def cube(spark):
    return demand_ops.demand_cube(spark.createDataFrame(FIXTURE, SCHEMA)).cache()


def test_index_bins_grid(cube):
    idx = {r.category: r.category_index for r in ops.category_index(cube).collect()}
    # tea has 2 cube rows, fresh fruit 2 (one with a null weekday): tie by name
    assert idx == {"fresh fruit": 0, "tea": 1}
    assert tuple(ops.forest_bins(cube).first()) == (2, 32)
    assert ops.prediction_grid(cube).count() == 336


def test_null_weekday_rows_are_set_aside(cube):
    rows, rejects = ops.training_rows(cube)
    assert rejects.count() == 1
    features = ops.assemble_features(cube).collect()
    assert len(features) == rows.count() == 3
    assert all(len(r.features) == 3 for r in features)


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    cube = demand_ops.demand_cube(demand.baskets(spark, small_dir)).cache()
    model, max_bins = ops.train_forest(cube)
    return cube, model, max_bins


def test_forest_settings_and_range(trained):
    cube, model, max_bins = trained
    summary = ops.fit_summary(model, cube, max_bins).first()
    assert (summary.num_trees, summary.max_depth, summary.num_features, summary.seed) == (20, 10, 3, 42)
    preds = ops.predict(model, ops.prediction_grid(cube))
    low, high = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert summary.label_min <= low <= high <= summary.label_max


def test_same_input_same_model(spark, trained):
    cube, model, _ = trained
    again, _ = ops.train_forest(cube.repartition(3))
    grid = ops.prediction_grid(cube)
    assert normalise(ops.predict(model, grid).collect()) == normalise(ops.predict(again, grid).collect())


def test_saved_model_predicts_the_same(spark, trained, tmp_path):
    cube, model, _ = trained
    store = forecast.ModelStore(spark, str(tmp_path / "models"))
    store.save(model)
    loaded = store.load()
    assert isinstance(loaded, PipelineModel)
    grid = ops.prediction_grid(cube)
    assert normalise(ops.predict(model, grid).collect()) == normalise(ops.predict(loaded, grid).collect())


def test_table_keys_values_and_lookups(spark, trained, tmp_path):
    cube, model, _ = trained
    direct = ops.predict(model, ops.prediction_grid(cube))
    table = forecast.PredictionTable(spark, str(tmp_path / "predictions"))
    stored = table.publish(ops.keyed_predictions(direct))
    joined = direct.withColumn("key", ops.prediction_key("day_of_week", "hour_of_day", "category")) \
        .join(stored, "key")
    assert joined.count() == direct.count() == stored.count()
    assert joined.where(F.abs(F.col("value") - F.col("prediction")) > 0.005).count() == 0
    # a stale key survives a later publish
    stale = spark.createDataFrame([("9:99:gone", 1.5)], "key string, value double")
    table.publish(stale)
    table.publish(ops.keyed_predictions(direct))
    assert table.read().where("key = '9:99:gone'").count() == 1
    requests = spark.createDataFrame([(0, 12, "tea"), (0, 12, "unknown aisle")],
                                     "day_of_week int, hour_of_day int, category string")
    cached = {r.category: r.value for r in ops.cached_lookup(requests, table.read()).collect()}
    assert cached["unknown aisle"] is None
    sources = {r.category: r.source for r in
               ops.lookup_with_fallback(requests, table.read(), model).collect()}
    assert sources == {"tea": "cache" if cached["tea"] is not None else "model",
                       "unknown aisle": "model"}


def test_training_needs_a_stored_cube(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        forecast.latest_cube(spark, str(tmp_path / "inc"), str(tmp_path / "full"))


def test_training_prefers_the_incremental_cube_and_keeps_what_it_sets_aside(spark, tmp_path):
    inc, full, models = (str(tmp_path / name) for name in ("inc", "full", "models"))
    rows = lambda category, n: spark.createDataFrame([(d, 9, category, n) for d in (None, *range(7))], schemas.CUBE)
    demand.publish_cube(spark, rows("fruit", 1), full)
    assert {r.category for r in forecast.latest_cube(spark, inc, full).collect()} == {"fruit"}
    snapshots.commit(spark, inc, {"cube": rows("bread", 5)}, meta={"mark": 3})
    assert {r.category for r in forecast.latest_cube(spark, inc, full).collect()} == {"bread"}
    summary = forecast.forecast_train_job(spark, inc, full, models).first()
    assert (summary.training_rows, summary.label_min, summary.label_max) == (7, 5, 5)
    left = forecast.ModelStore(spark, models).set_aside().collect()
    assert [(r.day_of_week, r.hour_of_day, r.category) for r in left] == [(None, 9, "bread")]


def test_holdout_error(spark, small_dir):
    from shopcube.plans.demand import baskets
    rows = baskets(spark, small_dir)
    early, later = (demand_ops.demand_cube(rows.where(days)) for days in ("feed_day < 14", "feed_day >= 14"))
    [row] = forecast.holdout_error(early, later).collect()
    known = [r.items_count for r in early.dropna().collect()]
    model, _ = ops.train_forest(early)
    off = [(r.prediction - r.items_count, sum(known) / len(known) - r.items_count)
           for r in model.transform(later.dropna()).collect()]
    rmse = lambda errors: (sum(e * e for e in errors) / len(errors)) ** 0.5
    assert (row.training_rows, row.holdout_rows) == (len(known), len(off))
    assert row.rmse == pytest.approx(rmse([o for o, _ in off]))
    assert row.baseline_rmse == pytest.approx(rmse([b for _, b in off]))
    assert row.mae == pytest.approx(sum(abs(o) for o, _ in off) / len(off))
    assert row.mae <= row.rmse < row.baseline_rmse
    assert tuple(forecast.holdout_error(early, later.limit(0)).first()) == (len(known), 0, None, None, None)
    assert tuple(forecast.holdout_error(early.limit(0), later).first()) == (0, len(off), None, None, None)


def test_incremental_forecast_prefers_the_incremental_cube(spark, small_dir, monkeypatch):
    import datetime as dt

    from shopcube.plans import demand
    monkeypatch.setattr(demand, "LAST_RUN", dt.datetime(2025, 3, 6))  # a few runs only
    rows = forecast.incremental_forecast_run_job(spark, small_dir).collect()
    cube = demand.demand_incremental_run_job(spark, small_dir, last_run=demand.LAST_RUN).dropna().collect()
    known = {(r.day_of_week, r.hour_of_day, r.category): r.items_count for r in cube}
    assert {tuple(r)[:3]: r.trained_items for r in rows if r.trained_items is not None} == known
    assert len(rows) == 7 * 24 * len({k[2] for k in known})
    assert all(min(known.values()) <= r.value <= max(known.values()) for r in rows)
