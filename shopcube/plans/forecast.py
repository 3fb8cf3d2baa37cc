"""Forecast jobs: train from the latest cube, publish and serve predictions.

Models are saved as versioned folders (feature stages and forest together
as one pipeline model) and a version is only visible once it is complete,
so a reader never loads a half-written model and the live model is never
deleted.  The prediction table is a keyed snapshot upserted by key: keys
that leave the grid keep their last value.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube import schemas
from shopcube.operators import demand as demand_ops
from shopcube.operators import forecast as ops
from shopcube.operators.upsert import upsert
from shopcube.plans import demand
from shopcube.plans.incremental import IncrementalCube
from shopcube.session import run_dir
from shopcube.sources import feed, snapshots, storage

#: Depths to choose from, and forests trained at once; their cubes are small.
DEPTHS = (5, 10, 15)
TRAININGS = 4


class ModelStore:
    """Versioned pipeline models below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def save(self, model: PipelineModel, set_aside: DataFrame | None = None, meta: dict | None = None) -> int:
        """Save a model, with the rows that its training had to leave out."""
        version = snapshots.next_version(self.spark, self.base)
        path = snapshots.version_path(self.base, version)
        model.write().save(f"{path}/model")
        tables = {"model": "model"}
        if set_aside is not None:
            set_aside.write.parquet(f"{path}/set_aside")
            tables["set_aside"] = "set_aside"
        record = {**(meta or {}), "_tables": tables}
        storage.touch(self.spark, f"{path}/{snapshots.MARKER}", json.dumps(record))
        return version

    def load(self) -> PipelineModel:
        version = snapshots.latest_version(self.spark, self.base)
        if version is None:
            raise FileNotFoundError(f"no saved model below {self.base}")
        return PipelineModel.load(f"{snapshots.version_path(self.base, version)}/model")

    def set_aside(self) -> DataFrame:
        """Cube rows without a weekday or hour, which the latest model did not learn from."""
        return snapshots.read(self.spark, self.base, "set_aside", schema=schemas.CUBE)


class PredictionTable:
    """The keyed prediction table, one committed snapshot per publish."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self) -> DataFrame | None:
        if snapshots.latest_version(self.spark, self.base) is None:
            return None
        return snapshots.read(self.spark, self.base, "predictions", schema=schemas.PREDICTIONS)

    def publish(self, keyed: DataFrame, meta: dict | None = None) -> DataFrame:
        merged = upsert(self.read(), keyed, "key")
        snapshots.commit(self.spark, self.base, {"predictions": merged}, meta=meta)
        return self.read()

    def meta(self) -> dict:
        """What the latest publish noted, empty before the first."""
        version = snapshots.latest_version(self.spark, self.base)
        return {} if version is None else snapshots.meta(self.spark, self.base, version)


def latest_cube(spark: SparkSession, incremental_dir: str, full_dir: str) -> DataFrame:
    """The stored incremental cube if one exists, else the published full
    cube; fails when neither exists.  Never a union of the two."""
    if snapshots.latest_version(spark, incremental_dir) is not None:
        return IncrementalCube(spark, incremental_dir).cube()
    if snapshots.latest_version(spark, full_dir) is not None:
        return feed.read_published(spark, full_dir, "demand_cube", schemas.CUBE)
    raise FileNotFoundError("no stored cube: run the full or the incremental job first")


def forecast_train_job(spark: SparkSession, incremental_dir: str, full_dir: str,
                       model_dir: str) -> DataFrame:
    """Train on the latest stored cube and save the model as a new version."""
    cube = latest_cube(spark, incremental_dir, full_dir).cache()
    model, max_bins = ops.train_forest(cube)
    ModelStore(spark, model_dir).save(model, ops.training_rows(cube)[1], meta={"max_bins": max_bins})
    return ops.fit_summary(model, cube, max_bins)


def forecast_refresh(spark: SparkSession, incremental_dir: str, full_dir: str,
                     model_dir: str, table_dir: str) -> DataFrame:
    """Retrain on the latest cube and republish its predictions."""
    return train_and_publish(latest_cube(spark, incremental_dir, full_dir), ModelStore(spark, model_dir), PredictionTable(spark, table_dir))


def train_and_publish(cube: DataFrame, models: ModelStore, table: PredictionTable,
                      max_depth: int = ops.MAX_DEPTH, meta: dict | None = None) -> DataFrame:
    """Train, save, then publish predictions from the saved model, in order.

    ``meta`` is noted with both the model and the predictions."""
    model, max_bins = ops.train_forest(cube.cache(), max_depth=max_depth)
    models.save(model, ops.training_rows(cube)[1], meta={**(meta or {}), "max_bins": max_bins})
    predictions = ops.predict(models.load(), ops.prediction_grid(cube))
    return table.publish(ops.keyed_predictions(predictions), meta)


def weekly_cubes(rows: DataFrame) -> dict[int, DataFrame]:
    """The training rows of each week of day folders that has any."""
    first, last = rows.agg(F.min("feed_day"), F.max("feed_day")).first()
    weeks = range(first // 7, last // 7 + 1) if first is not None else ()
    days = lambda n: rows.where(F.col("feed_day").between(7 * n, 7 * n + 6))
    cubes = {n: ops.training_rows(demand_ops.demand_cube(days(n)))[0].cache() for n in weeks}
    return {n: cube for n, cube in cubes.items() if not cube.isEmpty()}


def depth_errors(cubes: dict[int, DataFrame], depths: Iterable[int] = DEPTHS) -> DataFrame:
    """How well forests of each depth, trained on one week, predict the next.

    ``baseline_rmse`` is the error of always predicting the training week's mean.
    The depth of the smallest error is chosen, the lower of equal ones."""
    pairs = [(cubes[n], cubes[n + 1]) for n in cubes if n + 1 in cubes]

    def squares(depth: int, early: DataFrame, later: DataFrame) -> tuple:
        mean = early.agg(F.avg("items_count")).first()[0]
        scored = ops.predict(ops.train_forest(early, max_depth=depth)[0], later).join(later, ops.KEYS)
        off, plain = F.col("prediction") - F.col("items_count"), F.col("items_count") - F.lit(mean)
        return tuple(scored.agg(F.count("*"), F.sum(off * off), F.sum(plain * plain)).first())

    tasks = [(depth, *pair) for depth in depths for pair in pairs]
    with ThreadPoolExecutor(max_workers=TRAININGS) as pool:
        found = list(pool.map(lambda task: squares(*task), tasks))
    rows = []
    for depth in depths:
        n, off, plain = (sum(part) for part in zip((0, 0.0, 0.0), *(f for f, task in zip(found, tasks) if task[0] == depth)))
        rows.append((depth, n, (off / n) ** 0.5 if n else None, (plain / n) ** 0.5 if n else None))
    best = min(rows, key=lambda r: (r[2], r[0]))[0] if pairs else ops.MAX_DEPTH
    spark = SparkSession.active()
    return spark.createDataFrame([(*row, row[0] == best) for row in rows],
                                 "max_depth int, holdout_rows long, rmse double, baseline_rmse double, chosen boolean")


def tune_depth(rows: DataFrame, models: ModelStore, table: PredictionTable) -> DataFrame:
    """Choose the forest's depth by its error on the following week, then train the
    live model with it on all rows and republish every prediction."""
    errors = depth_errors(weekly_cubes(rows))
    depth = errors.where("chosen").first().max_depth
    train_and_publish(demand_ops.demand_cube(rows), models, table, depth, {"max_depth": depth})
    return errors


def holdout_error(early: DataFrame, later: DataFrame) -> DataFrame:
    """The errors of a forest trained on the cube ``early`` over the rows of ``later``.

    ``baseline_rmse`` is the error of always predicting the mean of the training rows.
    Nothing is saved, so the live model stays as it is."""
    train, holdout = (ops.training_rows(cube)[0] for cube in (early.cache(), later))
    known = train.agg(F.count("*").alias("training_rows"), F.avg("items_count").alias("mean"))
    n, mean = known.first()
    scored = ops.predict(ops.train_forest(early)[0], holdout).join(holdout, ops.KEYS) if n else \
        holdout.withColumn("prediction", F.lit(None).cast("double"))
    off = F.col("prediction") - F.col("items_count")
    return scored.agg(
        F.lit(n).cast("long").alias("training_rows"), F.count("*").alias("holdout_rows"),
        F.sqrt(F.avg(off * off)).alias("rmse"), F.avg(F.abs(off)).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("items_count") - F.lit(mean), 2))).alias("baseline_rmse"))


def with_trained_items(predictions: DataFrame, cube: DataFrame) -> DataFrame:
    """The predicted cells of ``cube``'s grid beside what the model learned of them."""
    key = ops.prediction_key(*ops.KEYS)
    return ops.prediction_grid(cube).withColumn("key", key).join(predictions, "key").join(
        ops.training_rows(cube)[0].withColumnRenamed("items_count", "trained_items"), ops.KEYS, "left").select(
        *ops.KEYS, "trained_items", "value")


# Jobs over a tables folder -------------------------------------------------

def _cube(spark, tables_dir) -> DataFrame:
    return demand_ops.demand_cube(demand.baskets(spark, tables_dir))


def _stored_cube_dirs(spark, tables_dir, name) -> tuple[str, str]:
    """Publish the full cube of the tables and return (incremental, full) dirs."""
    base = run_dir(spark, name)
    demand.publish_cube(spark, _cube(spark, tables_dir), f"{base}/full_cube")
    return f"{base}/incremental_cube", f"{base}/full_cube"


def category_index_job(spark, tables_dir):
    return ops.category_index(_cube(spark, tables_dir))


def assemble_features_job(spark, tables_dir):
    return ops.assemble_features(_cube(spark, tables_dir))


def forest_bins_job(spark, tables_dir):
    return ops.forest_bins(_cube(spark, tables_dir))


def prediction_grid_job(spark, tables_dir):
    return ops.prediction_grid(_cube(spark, tables_dir))


def train_forest_job(spark, tables_dir):
    cube = _cube(spark, tables_dir).cache()
    model, max_bins = ops.train_forest(cube)
    ModelStore(spark, run_dir(spark, "train_forest")).save(model, ops.training_rows(cube)[1])
    return ops.fit_summary(model, cube, max_bins)


def forecast_train_job_from_tables(spark, tables_dir):
    inc, full = _stored_cube_dirs(spark, tables_dir, "forecast_train_job")
    return forecast_train_job(spark, inc, full, f"{inc}/../models")


def trained_model(spark, tables_dir) -> tuple[PipelineModel, DataFrame]:
    cube = _cube(spark, tables_dir).cache()
    model, _ = ops.train_forest(cube)
    return model, cube


def predict_demand_job(spark, tables_dir):
    model, cube = trained_model(spark, tables_dir)
    return ops.predict(model, ops.prediction_grid(cube))


def prediction_table_job(spark, tables_dir):
    model, cube = trained_model(spark, tables_dir)
    table = PredictionTable(spark, run_dir(spark, "prediction_table"))
    return table.publish(ops.keyed_predictions(ops.predict(model, ops.prediction_grid(cube))))


def forecast_refresh_job(spark, tables_dir):
    inc, full = _stored_cube_dirs(spark, tables_dir, "forecast_refresh")
    base = inc.rsplit("/", 1)[0]
    return forecast_refresh(spark, inc, full, f"{base}/models", f"{base}/predictions")


def forecast_depth_tuning_job(spark, tables_dir):
    base = run_dir(spark, "forecast_depth_tuning")
    return tune_depth(demand.baskets(spark, tables_dir), ModelStore(spark, f"{base}/models"), PredictionTable(spark, f"{base}/predictions"))


def forecast_holdout_error_job(spark, tables_dir, first_later_day=14):
    rows = demand.baskets(spark, tables_dir)
    return holdout_error(demand_ops.demand_cube(rows.where(F.col("feed_day") < first_later_day)),
                         demand_ops.demand_cube(rows.where(F.col("feed_day") >= first_later_day)))


def incremental_forecast_run_job(spark, tables_dir):
    """Bring the incremental cube up to date, retrain from it and republish."""
    inc, full = _stored_cube_dirs(spark, tables_dir, "incremental_forecast_run")
    demand.run_on_schedule(IncrementalCube(spark, inc), demand.baskets(spark, tables_dir), demand.FIRST_RUN, demand.LAST_RUN)
    base = inc.rsplit("/", 1)[0]
    predictions = forecast_refresh(spark, inc, full, f"{base}/models", f"{base}/predictions")
    return with_trained_items(predictions, latest_cube(spark, inc, full))
