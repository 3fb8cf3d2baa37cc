"""Predictions kept current while basket files arrive.

Each new version of the streamed demand cube starts a retraining, and the
predictions are published once the model is saved.  They note the cube's
version: after a stop the stream repeats the last batch, which neither counts
its files again nor retrains if its predictions are out already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopcube import schemas
from shopcube.operators.forecast import KEYS, prediction_key
from shopcube.plans import forecast
from shopcube.sources import snapshots
from shopcube.streaming import demand_stream


def start(spark: SparkSession, feed_root: str, schema: T.StructType, base: str, **settings) -> StreamingQuery:
    """Start keeping cube, model and predictions below ``base`` current.

    ``settings`` are those of :func:`shopcube.streaming.demand_stream.start`."""
    models, table = forecast.ModelStore(spark, f"{base}/models"), forecast.PredictionTable(spark, f"{base}/predictions")

    def refresh(version: int) -> None:
        if table.meta().get("cube", 0) < version:
            cube = snapshots.read(spark, f"{base}/cube", "cube", version, schema=schemas.CUBE)
            forecast.train_and_publish(cube, models, table, meta={"cube": version})

    return demand_stream.start(spark, feed_root, schema, f"{base}/cube", f"{base}/checkpoint", on_cube=refresh, **settings)


def current_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Every predicted cell beside what the model learned of it: key, trained_items and value."""
    table = forecast.PredictionTable(spark, f"{base}/predictions")
    cube = snapshots.read(spark, f"{base}/cube", "cube", table.meta()["cube"], schema=schemas.CUBE)
    return forecast.with_trained_items(table.read(), cube).select(prediction_key(*KEYS).alias("key"), "trained_items", "value")
