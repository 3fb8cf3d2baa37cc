"""Incremental maintenance of the demand cube.

The stored cube and its progress mark (the highest day folder processed)
are committed together as one snapshot, so a run stopped before its commit
leaves the previous cube and mark in place, and a missing snapshot means
"rebuild from every folder".  A run takes every visible folder above the
mark, adds the positive cells of their rows to the cube and moves the mark
to the highest folder taken; with no such folder it writes nothing.

Files that land later in a folder at or below the mark are never counted by
these runs.  :func:`scheduled_cube` computes, without replaying the runs,
exactly what a schedule of runs ends up counting, and
:func:`late_file_audit` compares it with the full cube.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.functions.columns import instant
from shopcube import schemas
from shopcube.operators import demand as ops
from shopcube.sources import feed, snapshots


class IncrementalCube:
    """A cube and its mark, stored as committed snapshots below ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def state(self) -> tuple[DataFrame | None, int]:
        """The stored cube (None before the first run) and the mark (-1).

        A snapshot that exists but cannot be read fails here rather than
        silently restarting from nothing.
        """
        version = snapshots.latest_version(self.spark, self.base)
        if version is None:
            return None, -1
        cube = snapshots.read(self.spark, self.base, "cube", version, schema=schemas.CUBE)
        return cube, int(snapshots.meta(self.spark, self.base, version)["mark"])

    def withdrawn(self) -> list[int]:
        """The folders taken back out of the cube and not delivered again."""
        version = snapshots.latest_version(self.spark, self.base)
        return [] if version is None else snapshots.meta(self.spark, self.base, version).get("withdrawn", [])

    def _commit(self, cube: DataFrame, mark: int, withdrawn: list[int]) -> None:
        snapshots.commit(self.spark, self.base, {"cube": cube}, meta={"mark": int(mark), "withdrawn": withdrawn})

    def cube(self) -> DataFrame:
        cube, _ = self.state()
        if cube is None:
            raise FileNotFoundError(f"no stored cube below {self.base}")
        return cube

    def run(self, rows: DataFrame, only_day: bool = False) -> int | None:
        """Process the folders of ``rows`` (a ``feed_day`` column) above the mark.

        ``rows`` is everything visible in the feed now.  With ``only_day``
        just the lowest pending folder is taken (one backfill step).
        Returns the new mark, or None when nothing was pending.
        """
        stored, mark = self.state()
        pending = rows.where(F.col("feed_day") > mark)
        bounds = pending.agg(F.min("feed_day"), F.max("feed_day")).first()
        if bounds[0] is None:
            return None
        new_mark = bounds[0] if only_day else bounds[1]
        taken = pending.where(F.col("feed_day") <= new_mark)
        merged = ops.cube_merge(stored, taken)
        self._commit(merged, new_mark, self.withdrawn())
        return int(new_mark)

    def rebuild(self, rows: DataFrame) -> None:
        """Start anew from all of ``rows``, files that landed late included."""
        mark = rows.agg(F.max("feed_day")).first()[0]
        self._commit(ops.demand_cube(rows), -1 if mark is None else mark, [])

    def withdraw(self, rows: DataFrame, day: int) -> bool:
        """Take day folder ``day`` back out; ``rows`` holds its rows as they were counted.

        False, with nothing changed, if the folder is not in the cube."""
        stored, mark = self.state()
        if day > mark or day in self.withdrawn():
            return False
        self._commit(ops.cube_without(stored, rows.where(F.col("feed_day") == day)), mark, sorted([*self.withdrawn(), day]))
        return True

    def redeliver(self, rows: DataFrame, day: int) -> bool:
        """Count the new delivery of a withdrawn folder, once."""
        stored, mark = self.state()
        if day not in self.withdrawn():
            return False
        self._commit(ops.cube_merge(stored, rows.where(F.col("feed_day") == day)), mark, [d for d in self.withdrawn() if d != day])
        return True

    def run_feed(self, root: str) -> int | None:
        """One run over a feed folder: only the folders above the mark are read."""
        _, mark = self.state()
        days = [d for d in feed.day_folders(self.spark, root) if d > mark]
        if not days:
            return None
        return self.run(feed.scan_feed(self.spark, root, days=days, with_day=True))


def backfill(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Rebuild cube and mark one folder at a time, committing after each.

    Restarting after a stop resumes from the last committed folder, since
    each step starts from the stored mark.
    """
    store = IncrementalCube(spark, base)
    while store.run(rows, only_day=True) is not None:
        pass
    return store.cube()


def scheduled_cube(rows: DataFrame, first_run: dt.datetime, last_run: dt.datetime,
                   every: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """The cube that runs at ``first_run``, ``first_run + every``, ... up to
    ``last_run`` end up with, computed without replaying them.

    A folder is first seen by the first run at or after its earliest
    landing.  It is taken at that run unless an equal or higher folder was
    seen by an earlier run (the mark is then already at or above it), and
    only its rows landed by then are counted.  The per-folder table has one
    row per day folder, so its global window is small.
    """
    step = int(every.total_seconds()) * 1_000_000
    start = instant(first_run)
    first_landing = rows.groupBy("feed_day").agg(F.min("landed_at").alias("_first"))
    # wall-clock arithmetic on timestamp_ntz: no session time zone involved
    waited = F.greatest(F.lit(0).cast("long"),
                        F.timestamp_diff("MICROSECOND", start, F.col("_first")))
    runs_after = F.ceil(waited / F.lit(step)).cast("long")
    seen = first_landing.withColumn(
        "seen_at", F.timestamp_add("MICROSECOND", runs_after * step, start)
    ).where(F.col("seen_at") <= instant(last_run))
    # the mark when a run starts: the highest folder seen by any earlier run
    earlier_runs = Window.orderBy(F.timestamp_diff("SECOND", start, F.col("seen_at"))) \
        .rangeBetween(Window.unboundedPreceding, -1)
    folders = seen.withColumn("_mark", F.coalesce(
        F.max("feed_day").over(earlier_runs), F.lit(-1)))
    taken = folders.where(F.col("feed_day") > F.col("_mark")).select("feed_day", "seen_at")
    counted = rows.join(F.broadcast(taken), "feed_day") \
        .where(F.col("landed_at") <= F.col("seen_at")).drop("seen_at")
    return ops.demand_cube(counted)


def late_file_audit(rows: DataFrame, first_run: dt.datetime, last_run: dt.datetime,
                    every: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Cells where the scheduled runs' cube differs from the full cube."""
    full = ops.demand_cube(rows).withColumnRenamed("items_count", "full_count")
    inc = scheduled_cube(rows, first_run, last_run, every) \
        .withColumnRenamed("items_count", "incremental_count")
    keys = list(ops.CUBE_KEYS)
    joined = full.join(inc, [full[k].eqNullSafe(inc[k]) for k in keys], "full_outer").select(
        *[F.coalesce(full[k], inc[k]).alias(k) for k in keys],
        F.coalesce("full_count", F.lit(0)).cast("bigint").alias("full_count"),
        F.coalesce("incremental_count", F.lit(0)).cast("bigint").alias("incremental_count"))
    return joined.where(F.col("full_count") != F.col("incremental_count"))


def unprocessed_days(listing: DataFrame, mark: int, as_of=None) -> DataFrame:
    """Day folders above ``mark`` holding at least one file visible at ``as_of``.

    ``listing`` has one row per file (or per row) with ``feed_day`` and
    ``landed_at``; :func:`shopcube.sources.feed.feed_listing` builds it from
    a feed folder without reading file contents.
    """
    visible = listing
    if as_of is not None:
        visible = visible.where(F.col("landed_at") <= instant(as_of))
    return visible.where(F.col("feed_day") > mark).select(
        F.col("feed_day").cast("int").alias("day")).distinct()
