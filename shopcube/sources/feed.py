"""The basket feed: headed CSV files in numbered day folders.

Layout: ``<root>/<day>/<name>.csv`` where ``<day>`` is an integer, written
either bare (``3``) or Hive style (``feed_day=3``).  Every file starts with a
header naming its columns.

Headers are compared before any data is read: each file's first line is
read through the Hadoop client (one small read per file, no data scan), the
files are grouped by header, and each group becomes one scan.  Files whose
headers disagree fail the read instead of being silently misaligned.
"""

from __future__ import annotations

import csv
import json
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcube.sources import snapshots, storage

DAY_FOLDER = re.compile(r"^(?:[A-Za-z_]+=)?(\d+)$")

# Declared types of the order columns of a basket file.
ORDER_TYPES = {
    "order_id": T.LongType(),
    "order_dow": T.IntegerType(),
    "order_hour_of_day": T.IntegerType(),
    "days_since_prior_order": T.DoubleType(),
}


def day_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Day number -> folder path for every day folder holding a CSV file."""
    found = {}
    for name in storage.list_names(spark, root, dirs_only=True):
        match = DAY_FOLDER.match(name)
        if match and storage.files_matching(spark, f"{root}/{name}", ".csv"):
            found[int(match.group(1))] = f"{root}/{name}"
    return found


def feed_files(spark: SparkSession, root: str, days=None) -> dict[int, list[str]]:
    folders = day_folders(spark, root)
    chosen = folders if days is None else {d: p for d, p in folders.items() if d in set(days)}
    return {day: storage.files_matching(spark, path, ".csv") for day, path in chosen.items()}


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return (line or "").lstrip("﻿")
    finally:
        stream.close()


HEADER_READERS = 16


def headers(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Group files by their header (column names in file order).

    Only the first line of each file is read, by a few threads at once.
    """
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        lines = list(pool.map(lambda path: _first_line(spark, path), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, line in zip(files, lines):
        names = tuple(next(csv.reader([line])))
        groups.setdefault(names, []).append(path)
    return groups


def whole(count: Column) -> Column:
    """An item count as int, whatever type it was read as; a fraction fails."""
    number = count.cast("double")
    return F.when(number.isNull() | (number == F.floor(number)), number.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole item count: "), count.cast("string"))).cast("int"))


def typed(df: DataFrame) -> DataFrame:
    """Cast the order columns to their declared types, and counts to int."""
    kinds = dict(df.dtypes)
    return df.select(*[
        F.col(f"`{c}`").cast(ORDER_TYPES[c]).alias(c) if c in ORDER_TYPES
        else F.col(f"`{c}`") if kinds[c] == "int" else whole(F.col(f"`{c}`")).alias(c)
        for c in df.columns
    ])


def read_csv_group(spark: SparkSession, files: list[str], infer: bool = True,
                   schema: T.StructType | None = None, sampling_ratio: float = 1.0) -> DataFrame:
    """One scan over files sharing a header; each file's header is checked."""
    reader = spark.read.option("header", True).option("enforceSchema", False) \
        .option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio)
    return typed(reader.csv(files))


def common_header(spark: SparkSession, files: list[str]) -> tuple[str, ...]:
    """The header that all ``files`` carry; fails when they disagree."""
    groups = headers(spark, files)
    if len(groups) > 1:
        raise ValueError(f"basket files disagree on their header: {sorted(groups)}")
    return next(iter(groups))


def declared_schema(spark: SparkSession, root: str) -> T.StructType:
    """The feed's columns with their declared types, counts as int; reads headers only."""
    files = [f for group in feed_files(spark, root).values() for f in group]
    if not files:
        raise FileNotFoundError(f"no basket files below {root}")
    return T.StructType([T.StructField(c, ORDER_TYPES.get(c, T.IntegerType())) for c in common_header(spark, files)])


def scan_feed(spark: SparkSession, root: str, days=None, infer: bool = True,
              sampling_ratio: float = 1.0, with_day: bool = False) -> DataFrame:
    """Every basket row of the chosen day folders (all of them by default).

    All files must carry the same header, names and order; otherwise the
    read fails.  Column types are inferred from the data and the order
    columns are then cast to their declared types.  With ``with_day`` the
    row's day folder is added as ``feed_day``.
    """
    files = [f for group in feed_files(spark, root, days).values() for f in group]
    if not files:
        raise FileNotFoundError(f"no basket files below {root}")
    common_header(spark, files)
    df = read_csv_group(spark, files, infer=infer, sampling_ratio=sampling_ratio)
    if with_day:
        df = df.withColumn("feed_day", day_of_path(F.input_file_name()))
    return df


def day_of_path(path_col) -> F.Column:
    """Day folder number of a file path (bare or ``name=`` folders); null
    for a file outside any day folder."""
    digits = F.regexp_extract(path_col, r"/(?:[A-Za-z_]+=)?(\d+)/[^/]+$", 1)
    return F.nullif(digits, F.lit("")).cast("int")


def union_day_files(spark: SparkSession, root: str, days, infer: bool = True) -> DataFrame:
    """Rows of the chosen day folders, aligned by column name.

    Files are grouped by header and each group read once; groups are then
    combined with ``unionByName``.  Groups whose column *sets* differ fail.
    """
    files = [f for group in feed_files(spark, root, days).values() for f in group]
    if not files:
        raise FileNotFoundError(f"no basket files for days {sorted(days)}")
    frames = [read_csv_group(spark, group, infer=infer) for group in headers(spark, files).values()]
    names = {frozenset(f.columns) for f in frames}
    if len(names) > 1:
        raise ValueError("basket files differ in their column sets")
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame.select(*[F.col(f"`{c}`") for c in result.columns]))
    return result


def feed_listing(spark: SparkSession, root: str) -> DataFrame:
    """(path, feed_day, landed_at) of every CSV file of the feed.

    Uses the ``binaryFile`` source with only its path and modification time
    selected, so file contents are never read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True) \
        .option("pathGlobFilter", "*.csv").load(root)
    return files.select(
        F.col("path"), day_of_path(F.col("path")).alias("feed_day"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
    ).where(F.col("feed_day").isNotNull())


def publish_single_csv(spark: SparkSession, df: DataFrame, base: str, name: str,
                       sort_by: list[str] | None = None) -> str:
    """Publish ``df`` as one headed CSV file in a new committed version.

    The previous output stays readable until the new version is committed;
    readers take the latest committed version (see :func:`read_published`).
    Use for small results such as a cube; the single file is written by one
    task after the rows are gathered with a shuffle, so the computation
    before it keeps its parallelism.
    """
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    version = snapshots.next_version(spark, base)
    folder = f"{snapshots.version_path(base, version)}/{name}"
    one.write.mode("errorifexists").option("header", True).csv(folder)
    parts = storage.files_matching(spark, folder, ".csv")
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {folder}, found {len(parts)}")
    if not storage.rename(spark, parts[0], f"{folder}/{name}.csv"):
        raise RuntimeError(f"could not name {parts[0]} {name}.csv")
    record = {"_tables": {name: name}}
    storage.touch(spark, f"{snapshots.version_path(base, version)}/{snapshots.MARKER}",
                  json.dumps(record))
    return f"{folder}/{name}.csv"


def read_published(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    version = snapshots.latest_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"nothing published below {base}")
    return spark.read.option("header", True).option("enforceSchema", False).schema(schema) \
        .csv(f"{snapshots.version_path(base, version)}/{name}/{name}.csv")


def split_by_weekday(baskets: DataFrame, out_dir: str) -> None:
    """Write one folder per order weekday (``day=<n>``), headed CSV files
    keeping every basket column; null weekdays share one separate folder.

    Rows are not shuffled by weekday first: every task writes its own file
    into each weekday folder it has rows for, so a busy weekday is written
    by all tasks in parallel."""
    keep = [c for c in baskets.columns if c not in ("feed_day", "file_name", "landed_at")]
    baskets.select(*[F.col(f"`{c}`") for c in keep], F.col("order_dow").alias("day")) \
        .write.mode("errorifexists").option("header", True).partitionBy("day").csv(out_dir)
