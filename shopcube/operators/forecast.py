"""Demand forecast: a random-forest regression over the demand cube.

Features are (weekday, hour, category index); the label is the cell's item
count.  The category index numbers categories by how many cube rows they
have, most first, ties by name; unseen or null categories share one extra
slot.  The forest treats the index as categorical, so it needs a bin per
category plus the extra slot.

The training set is the cube itself, at most 168 rows per category, so it
is small whatever the basket volume.  To make a seeded fit repeatable it is
hash-partitioned on its key into a fixed number of partitions and sorted:
the forest's per-partition sampling then sees the same rows in the same
order on every run, however the cube was computed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_TREES = 20
MAX_DEPTH = 10
SEED = 42
MIN_BINS = 32
TRAINING_PARTITIONS = 4
KEYS = ["day_of_week", "hour_of_day", "category"]


def training_rows(cube: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with weekday and hour, rows set aside because one is null)."""
    ok = F.col("day_of_week").isNotNull() & F.col("hour_of_day").isNotNull()
    return cube.where(ok), cube.where(~ok)


def category_index(cube: DataFrame) -> DataFrame:
    """category, cube_rows, category_index (0 = most rows, ties by name).

    One row per category; the ordering window runs over this small table.
    """
    counts = cube.groupBy("category").agg(F.count(F.lit(1)).alias("cube_rows"))
    order = Window.orderBy(F.col("cube_rows").desc(), F.col("category").asc())
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def forest_bins(cube: DataFrame) -> DataFrame:
    """categories and max_bins = max(32, categories + 1), as one row."""
    return cube.agg(F.count_distinct("category").alias("categories")).select(
        "categories", F.greatest(F.lit(MIN_BINS), F.col("categories") + 1).cast("int")
        .alias("max_bins"))


def feature_stages(cube: DataFrame) -> PipelineModel:
    """Fit the indexer on the whole cube and pair it with the assembler."""
    indexer = StringIndexer(inputCol="category", outputCol="category_index",
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=["day_of_week", "hour_of_day", "category_index"],
                                outputCol="features", handleInvalid="error")
    return Pipeline(stages=[indexer, assembler]).fit(cube)


def assemble_features(cube: DataFrame) -> DataFrame:
    """Training rows with label (double) and features as an array of doubles."""
    rows, _ = training_rows(cube)
    stages = feature_stages(cube)
    return stages.transform(rows).select(
        *KEYS, F.col("items_count").cast("double").alias("label"),
        vector_to_array("features").alias("features"))


def _stable(rows: DataFrame) -> DataFrame:
    return rows.repartition(TRAINING_PARTITIONS, *KEYS).sortWithinPartitions(*KEYS)


def train_forest(cube: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                 seed: int = SEED) -> tuple[PipelineModel, int]:
    """Fit feature stages and forest as one pipeline model; returns (model, max_bins)."""
    categories = cube.agg(F.count_distinct("category")).first()[0]
    max_bins = max(MIN_BINS, categories + 1)
    rows, _ = training_rows(cube)
    stages = feature_stages(cube)
    train = _stable(stages.transform(rows).withColumn(
        "label", F.col("items_count").cast("double"))).cache()
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed,
    ).fit(train)
    train.unpersist()
    return PipelineModel(stages=[*stages.stages, forest]), max_bins


def fit_summary(model: PipelineModel, cube: DataFrame, max_bins: int) -> DataFrame:
    """One row describing a fitted forest and its training rows."""
    forest = model.stages[-1]
    rows, _ = training_rows(cube)
    return rows.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.min("items_count").cast("bigint").alias("label_min"),
        F.max("items_count").cast("bigint").alias("label_max"),
    ).select(
        F.lit(forest.getNumTrees).cast("int").alias("num_trees"),
        F.lit(forest.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        F.lit(max_bins).cast("int").alias("max_bins"),
        F.lit(forest.numFeatures).cast("int").alias("num_features"),
        F.lit(forest.getOrDefault("seed")).cast("bigint").alias("seed"),
        F.col("training_rows").cast("bigint"), "label_min", "label_max",
    )


def prediction_grid(cube: DataFrame) -> DataFrame:
    """Every weekday 0-6 and hour 0-23 for each distinct non-null category.

    Built with two generators over the category list, not a join.
    """
    return cube.where(F.col("category").isNotNull()).select("category").distinct() \
        .withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6)))) \
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))) \
        .select(F.col("day_of_week").cast("int"), F.col("hour_of_day").cast("int"), "category")


def predict(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score (day_of_week, hour_of_day, category) requests; ranges unchecked."""
    return model.transform(requests).select(*KEYS, F.col("prediction").cast("double"))


def prediction_key(day, hour, category) -> F.Column:
    return F.concat_ws(":", F.col(day).cast("string"), F.col(hour).cast("string"), F.col(category))


def keyed_predictions(predictions: DataFrame) -> DataFrame:
    """key 'day:hour:category' and value rounded half-even to 2 places."""
    return predictions.select(
        prediction_key("day_of_week", "hour_of_day", "category").alias("key"),
        F.bround("prediction", 2).cast("double").alias("value"))


def cached_lookup(requests: DataFrame, table: DataFrame) -> DataFrame:
    """Stored value per request, null when its key is not stored."""
    keyed = requests.withColumn("key", prediction_key("day_of_week", "hour_of_day", "category"))
    return keyed.join(table, "key", "left").select(*KEYS, "value")


def lookup_with_fallback(requests: DataFrame, table: DataFrame,
                         model: PipelineModel) -> DataFrame:
    """Stored values where present ('cache'); misses scored by the model ('model').

    Only the misses are scored, so the model's cost follows the miss rate.
    """
    keyed = requests.withColumn("key", prediction_key("day_of_week", "hour_of_day", "category"))
    found = keyed.join(table.withColumn("_stored", F.lit(True)), "key", "left")
    hits = found.where(F.col("_stored")).select(*KEYS, "value", F.lit("cache").alias("source"))
    misses = found.where(F.col("_stored").isNull()).select(*KEYS)
    scored = predict(model, misses).select(*KEYS, F.col("prediction").alias("value"),
                                           F.lit("model").alias("source"))
    return hits.unionByName(scored)
