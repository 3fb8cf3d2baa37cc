"""The demand cube: basket item counts per (weekday, hour, category).

A basket row is wide: four order columns, optionally the feed columns that
say where the row landed, and one item-count column per category.  The cube
sums the positive counts of every (weekday, hour, category) cell.

Plan: every task sums its wide rows per weekday and hour, and the few sums
are unpivoted after the shuffle.  The shuffle therefore carries at most 200
rows per task whatever the row count, and a busy weekday or hour costs nothing
extra since the partial sums absorb it map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of a basket file that describe the order rather than a category.
ORDER_COLUMNS = ("order_id", "order_dow", "order_hour_of_day", "days_since_prior_order")
# Columns the feed adds to each row: day folder, file inside the feed, landing time.
FEED_COLUMNS = ("feed_day", "file_name", "landed_at")
CUBE_KEYS = ("day_of_week", "hour_of_day", "category")


def quoted(name: str) -> Column:
    """A column reference that is safe for any header text."""
    return F.col("`" + name.replace("`", "``") + "`")


def category_columns(baskets: DataFrame) -> list[str]:
    """Every column that is neither an order nor a feed column."""
    skip = set(ORDER_COLUMNS) | set(FEED_COLUMNS)
    return [name for name in baskets.columns if name not in skip]


def unpivot_baskets(baskets: DataFrame) -> DataFrame:
    """One long row per basket row and category column, all counts kept."""
    categories = category_columns(baskets)
    keyed = baskets.select(
        F.col("order_dow").alias("day_of_week"),
        F.col("order_hour_of_day").alias("hour_of_day"),
        *[quoted(c) for c in categories],
    )
    return keyed.unpivot(
        ["day_of_week", "hour_of_day"], [quoted(c) for c in categories],
        "category", "items_count",
    )


def positive_items(cells: DataFrame) -> DataFrame:
    """Long cells with a positive count; null, zero and negative are dropped."""
    return cells.where(F.col("items_count") > 0)


def demand_cube(baskets: DataFrame) -> DataFrame:
    """Sum of positive item counts per (day_of_week, hour_of_day, category).

    Rows with a null weekday or hour form their own groups.  A cell appears
    only when at least one positive count fed it.
    """
    categories = category_columns(baskets)
    summed = baskets.groupBy(F.col("order_dow").alias("day_of_week"), F.col("order_hour_of_day").alias("hour_of_day")).agg(
        *(F.sum(F.when(quoted(c) > 0, quoted(c).cast("bigint"))).alias(c) for c in categories))
    cells = summed.unpivot(["day_of_week", "hour_of_day"], [quoted(c) for c in categories], "category", "items_count")
    return _typed_cube(cells.where(F.col("items_count").isNotNull()))


def _typed_cube(cube: DataFrame) -> DataFrame:
    return cube.select(
        F.col("day_of_week").cast("int"), F.col("hour_of_day").cast("int"),
        "category", F.col("items_count").cast("bigint"),
    )


def aggregate_cells(cells: DataFrame) -> DataFrame:
    """Cube of long cells that already passed the positive filter."""
    return cells.groupBy(*CUBE_KEYS).agg(
        F.sum(F.col("items_count").cast("bigint")).alias("items_count"))


def cube_merge(stored: DataFrame | None, new_baskets: DataFrame) -> DataFrame:
    """Add the positive cells of ``new_baskets`` to a stored cube.

    With no stored cube the new rows are aggregated alone.  The stored cube
    is unioned with the new cells and everything is summed in one
    aggregation; the stored side is at most one row per cube cell.
    """
    return add_cells(stored, positive_items(unpivot_baskets(new_baskets)))


def add_cells(stored: DataFrame | None, cells: DataFrame) -> DataFrame:
    """Add long cells that already passed the positive filter to a stored cube, if there is one."""
    if stored is not None:
        cells = stored.select(*CUBE_KEYS, F.col("items_count").cast("bigint")).unionByName(
            cells.withColumn("items_count", F.col("items_count").cast("bigint")))
    return _typed_cube(aggregate_cells(cells))


def cube_without(stored: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """A stored cube less what the rows of ``withdrawn`` had added to it.

    A cell left with nothing disappears; one that would fall below nothing
    fails, since then these rows were never counted as they are."""
    added = demand_cube(withdrawn).withColumn("items_count", -F.col("items_count"))
    left = aggregate_cells(stored.select(*CUBE_KEYS, "items_count").unionByName(added))
    count = F.when(F.col("items_count") >= 0, F.col("items_count")).otherwise(
        F.raise_error(F.lit("more is withdrawn from the cube than was counted")).cast("bigint"))
    return _typed_cube(left.withColumn("items_count", count).where("items_count <> 0"))
