"""Versioned snapshots: several tables committed together, read as one.

A snapshot is a folder ``v=<n>`` below a base folder.  Its tables are
written first, each into a folder named for the table and the writing
attempt, then a ``_COMMITTED`` record naming those folders; readers only
ever see the highest committed version and only the folders it names.  A
retried attempt therefore writes beside a half-written one instead of
removing it.  So a job that stops half way leaves the
previous snapshot in place, a rerun never appends twice, and the tables of
one snapshot (for example a cube and its progress mark) always belong
together.  Old versions are kept; nothing is deleted.

Where every version holds only a batch's own rows, :func:`compact` folds them
into one, so that readers need not open every batch ever committed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shopcube.sources import storage

MARKER = "_COMMITTED"

# JSON keeps timestamps to the microsecond (Spark's default writes milliseconds).
# A null field is written as such, so every document has all fields.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _options(fmt: str) -> dict:
    return JSON_OPTIONS if fmt == "json" else {}


def _versions(spark: SparkSession, base: str) -> list[int]:
    found = []
    for name in storage.list_names(spark, base, dirs_only=True):
        if name.startswith("v=") and name[2:].isdigit():
            found.append(int(name[2:]))
    return sorted(found)


def next_version(spark: SparkSession, base: str) -> int:
    """The number a new version below ``base`` takes (committed or not)."""
    existing = _versions(spark, base)
    return (existing[-1] + 1) if existing else 1


def latest_version(spark: SparkSession, base: str) -> int | None:
    """The highest committed version below ``base``, or None."""
    for version in reversed(_versions(spark, base)):
        if storage.exists(spark, f"{base}/v={version}/{MARKER}"):
            return version
    return None


def committed_versions(spark: SparkSession, base: str, after: int = 0) -> list[int]:
    """Every committed version below ``base`` above ``after``, oldest first."""
    return [v for v in _versions(spark, base)
            if v > after and storage.exists(spark, f"{version_path(base, v)}/{MARKER}")]


def is_committed(spark: SparkSession, base: str, version: int) -> bool:
    return storage.exists(spark, f"{version_path(base, version)}/{MARKER}")


def version_path(base: str, version: int) -> str:
    return f"{base}/v={version}"


def commit(spark: SparkSession, base: str, tables: dict[str, DataFrame],
           meta: dict | None = None, fmt: str = "parquet", version: int | None = None) -> int:
    """Write ``tables`` as a new version and commit it; returns the version.

    Without ``version`` the next free number is taken.  With it (a stream's
    batch number, say) an already committed version is left as it is, and
    a half-written one is overwritten, which makes a retried batch
    idempotent.
    """
    if version is None:
        version = next_version(spark, base)
    elif storage.exists(spark, f"{version_path(base, version)}/{MARKER}"):
        return version
    path = version_path(base, version)
    attempt = uuid.uuid4().hex[:8]
    folders = {name: f"{name}-{attempt}" for name in tables}

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").format(fmt).options(**_options(fmt)) \
            .save(f"{path}/{folders[name]}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, tables))
    record = {**(meta or {}), "_tables": folders}
    storage.touch(spark, f"{path}/{MARKER}", json.dumps(record, sort_keys=True))
    return version


def _record(spark: SparkSession, base: str, version: int) -> dict:
    return json.loads(storage.read_text(spark, f"{version_path(base, version)}/{MARKER}") or "{}")


def meta(spark: SparkSession, base: str, version: int) -> dict:
    """The metadata committed with a version."""
    return {k: v for k, v in _record(spark, base, version).items() if k != "_tables"}


def table_path(spark: SparkSession, base: str, version: int, name: str) -> str | None:
    """Folder of table ``name`` in a committed version, None if it has none."""
    folder = _record(spark, base, version).get("_tables", {}).get(name)
    return None if folder is None else f"{version_path(base, version)}/{folder}"


def read(spark: SparkSession, base: str, name: str, version: int | None = None,
         fmt: str = "parquet", schema=None) -> DataFrame:
    """Read table ``name`` of a committed version (the latest by default)."""
    if version is None:
        version = latest_version(spark, base)
        if version is None:
            raise FileNotFoundError(f"no committed snapshot below {base}")
    path = table_path(spark, base, version, name)
    if path is None:
        raise FileNotFoundError(f"version {version} below {base} has no table {name}")
    reader = spark.read.format(fmt).options(**_options(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _folded(spark: SparkSession, base: str) -> tuple[int | None, int]:
    """The latest compacted version and the last version folded into it."""
    latest = latest_version(spark, f"{base}/compacted")
    return latest, 0 if latest is None else meta(spark, f"{base}/compacted", latest)["through"]


def batch_paths(spark: SparkSession, base: str, name: str, through: int | None = None) -> list[str]:
    """The folders that hold table ``name`` of all batches committed below
    ``base`` (up to version ``through``): the compacted one, then later batches."""
    latest, done = _folded(spark, base)
    paths = [] if latest is None else [table_path(spark, f"{base}/compacted", latest, name)]
    paths += [table_path(spark, base, v, name) for v in committed_versions(spark, base, done)
              if through is None or v <= through]
    return [p for p in paths if p is not None]


def compact(spark: SparkSession, base: str,
            tables: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Fold the batches committed below ``base`` into one version.

    ``tables`` names the tables to fold and what to do with their joint rows.
    Batches committed meanwhile stay as they are; with nothing new since the
    last call nothing is written.  One call at a time.
    """
    new = committed_versions(spark, base, _folded(spark, base)[1])
    if not new:
        return
    paths = {name: batch_paths(spark, base, name, new[-1]) for name in tables}
    commit(spark, f"{base}/compacted",
           {name: fold(spark.read.parquet(*paths[name])) for name, fold in tables.items() if paths[name]},
           meta={"through": new[-1]})
