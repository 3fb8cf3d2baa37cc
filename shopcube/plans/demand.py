"""Demand reports over the basket table.

Every job reads the ``baskets`` table of a tables folder and returns a
DataFrame; the heavy lifting is in :mod:`shopcube.operators.demand`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube import schemas
from shopcube.functions.columns import instant
from shopcube.operators import demand as ops
from shopcube.plans import incremental
from shopcube.session import materialize, run_dir
from shopcube.sources import feed, tables


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "baskets")


def demand_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive item counts summed per weekday, hour and category."""
    return ops.demand_cube(baskets(spark, tables_dir))


def unpivot_baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every basket cell as a long (weekday, hour, category, count) row."""
    return ops.unpivot_baskets(baskets(spark, tables_dir))


def positive_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long basket cells that carry a positive count."""
    return ops.positive_items(ops.unpivot_baskets(baskets(spark, tables_dir)))


def basket_quality_report(rows: DataFrame) -> DataFrame:
    """Per day folder: repeats, late rows, missing keys and bad cells.

    One pass over the rows counts the flags per folder and landing time; exact repeats are
    counted by grouping on every column (a shuffle keyed on the full row, so
    even a hot folder spreads over many tasks).
    """
    categories = ops.category_columns(rows)
    all_cols = [ops.quoted(c) for c in rows.columns]
    repeats = (rows.groupBy(*all_cols).count()
               .groupBy("feed_day")
               .agg(F.sum(F.col("count") - 1).alias("repeated_rows")))
    null_cells = sum((F.when(ops.quoted(c).isNull(), 1).otherwise(0) for c in categories), F.lit(0))
    negative_cells = sum((F.when(ops.quoted(c) < 0, 1).otherwise(0) for c in categories), F.lit(0))
    items = sum((F.when(ops.quoted(c) > 0, ops.quoted(c).cast("bigint")).otherwise(0)
                 for c in categories), F.lit(0).cast("bigint"))
    flagged = rows.select(
        "feed_day", "landed_at",
        (F.col("order_dow").isNull() | F.col("order_hour_of_day").isNull()).alias("null_key"),
        null_cells.alias("null_cells"),
        negative_cells.alias("negative_cells"),
        items.alias("items"),
    )
    # one row per folder and landing time; only these few meet their folder's first landing
    landings = flagged.groupBy("feed_day", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("null_key").cast("bigint")).alias("null_keys"),
        F.sum(F.col("null_cells").cast("bigint")).alias("null_cells"),
        F.sum(F.col("negative_cells").cast("bigint")).alias("negative_cells"),
        F.sum("items").alias("items"),
    )
    first_landed = F.min("landed_at").over(Window.partitionBy("feed_day"))
    late = F.col("landed_at") > first_landed + F.expr("INTERVAL 1 DAY")
    per_day = landings.withColumn("late_rows", F.when(late, F.col("rows")).otherwise(0)).groupBy("feed_day").agg(
        *(F.sum(c).alias(c) for c in ("rows", "late_rows", "null_keys", "null_cells", "negative_cells", "items")))
    return per_day.join(repeats, "feed_day", "left").select(
        F.col("feed_day").cast("int"), "rows",
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        "late_rows", "null_keys", "null_cells", "negative_cells", "items",
    )


def basket_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_quality_report(baskets(spark, tables_dir))


def category_peak_hours(cube: DataFrame, hours: int = 3) -> DataFrame:
    """The busiest hours of each weekday for every category; of equal hours
    the earlier one comes first.  Cells without weekday or hour are left out."""
    busiest = Window.partitionBy("category", "day_of_week").orderBy(F.desc("items_count"), "hour_of_day")
    ranked = cube.dropna(subset=["day_of_week", "hour_of_day"]).withColumn("rank", F.row_number().over(busiest))
    return ranked.where(F.col("rank") <= hours).select("category", "day_of_week", "rank", "hour_of_day", "items_count")


def category_peak_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_peak_hours(ops.demand_cube(baskets(spark, tables_dir)))


def category_affinity(rows: DataFrame) -> DataFrame:
    """How often two categories share a basket, against chance (``lift``).

    Every basket makes its pairs of category numbers, which are summed up before the
    shuffle.  Number 0 is in every basket, so its pairs count baskets by category."""
    names = sorted(ops.category_columns(rows))
    held = F.array_compact(F.array(F.lit(0), *[F.when(ops.quoted(c) > 0, i) for i, c in enumerate(names, 1)]))
    pairs = materialize(
        rows.select(held.alias("held")).select(F.posexplode("held").alias("at", "a"), "held")
        .select("a", F.explode(F.expr("slice(held, at + 1, size(held))")).alias("b"))
        .groupBy("a", "b").agg(F.count("*").alias("n")))
    total = pairs.where("b = 0").select(F.max("n")).first()[0]
    own = pairs.where("a = 0")
    both = pairs.where("a > 0 and a <> b").join(own.select(F.col("b").alias("a"), F.col("n").alias("baskets_a")), "a") \
        .join(own.select("b", F.col("n").alias("baskets_b")), "b")
    name = F.array(*map(F.lit, names))
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return both.select(
        name[F.col("a") - 1].alias("category_a"), name[F.col("b") - 1].alias("category_b"), "baskets_a", "baskets_b",
        F.col("n").alias("baskets_both"), (F.col("n").cast("double") * F.lit(total) / chance).alias("lift"))


def category_affinity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_affinity(baskets(spark, tables_dir))


# Published outputs and incremental runs ------------------------------------

FIRST_RUN = dt.datetime(2025, 3, 2)
LAST_RUN = dt.datetime(2025, 4, 5)
DEFAULT_MARK = 5
WITHDRAWN_DAY = 13
DEFAULT_AS_OF = dt.datetime(2025, 3, 15)


def publish_cube(spark: SparkSession, cube: DataFrame, out_base: str) -> DataFrame:
    """Publish a cube as one headed CSV and return it as read back."""
    feed.publish_single_csv(spark, cube, out_base, "demand_cube", sort_by=list(ops.CUBE_KEYS))
    return feed.read_published(spark, out_base, "demand_cube", schemas.CUBE)


def demand_full_job(spark: SparkSession, feed_root: str, out_base: str) -> DataFrame:
    """Rebuild the cube from every file of the feed and publish it as CSV.

    Files whose headers disagree fail the job before anything is written.
    """
    return publish_cube(spark, ops.demand_cube(feed.scan_feed(spark, feed_root)), out_base)


def csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_cube(spark, ops.demand_cube(baskets(spark, tables_dir)),
                        run_dir(spark, "csv_export"))


def basket_split_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the baskets into weekday folders and count what each received."""
    out = run_dir(spark, "basket_split_by_weekday")
    feed.split_by_weekday(baskets(spark, tables_dir), out)
    written = spark.read.option("header", True).csv(out)
    return written.groupBy(F.col("day").cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"))


def unprocessed_days_job(spark: SparkSession, tables_dir: str, mark: int = DEFAULT_MARK,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Folders above ``mark`` visible at ``as_of``, from the rows' landing times."""
    return incremental.unprocessed_days(
        baskets(spark, tables_dir).select("feed_day", "landed_at"), mark, as_of)


def run_on_schedule(store: incremental.IncrementalCube, rows: DataFrame, first_run: dt.datetime, last_run: dt.datetime) -> None:
    """Run the incremental job at every midnight, each run seeing the rows landed by then."""
    run_at = first_run
    while run_at <= last_run:
        store.run(rows.where(F.col("landed_at") <= instant(run_at)))
        run_at += dt.timedelta(days=1)


def demand_incremental_run_job(spark: SparkSession, tables_dir: str,
                               first_run: dt.datetime = FIRST_RUN,
                               last_run: dt.datetime = LAST_RUN) -> DataFrame:
    """The stored cube after the last of the scheduled incremental runs."""
    store = incremental.IncrementalCube(spark, run_dir(spark, "demand_incremental_run"))
    run_on_schedule(store, baskets(spark, tables_dir), first_run, last_run)
    return store.cube()


def demand_day_withdrawal_job(spark: SparkSession, tables_dir: str, day: int = WITHDRAWN_DAY) -> DataFrame:
    """The stored cube of all baskets after one day folder was taken back out."""
    rows = baskets(spark, tables_dir)
    store = incremental.IncrementalCube(spark, run_dir(spark, "demand_day_withdrawal"))
    store.rebuild(rows)
    store.withdraw(rows, day)
    return store.cube()


def late_file_audit_job(spark: SparkSession, tables_dir: str,
                        first_run: dt.datetime = FIRST_RUN,
                        last_run: dt.datetime = LAST_RUN) -> DataFrame:
    return incremental.late_file_audit(baskets(spark, tables_dir), first_run, last_run)


def day_by_day_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.backfill(spark, run_dir(spark, "day_by_day_backfill"),
                                baskets(spark, tables_dir))
