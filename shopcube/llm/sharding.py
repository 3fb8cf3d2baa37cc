"""Spreading records over shards through a fixed set of virtual slots.

A record's slot is a hash of its key and never changes.  Which shard a slot
lives in is kept in a small versioned map.  The map is made from the bytes
that each slot holds, and rebalancing or adding a shard edits a few of its
entries, so only the records of those slots move.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.llm.tables import read_table
from shopcube.session import run_dir
from shopcube.sources import storage

#: Virtual slots. Fixed for the life of a data set: it bounds the map's size.
SLOTS = 4096
SHARDS = 40
#: Bytes that a record takes besides its text.
OVERHEAD = 16


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot of ``records`` (columns virtual_slot, size).  At most
    ``slots`` numbers come to the driver, however many records there are."""
    totals = [0] * slots
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect():
        totals[row.virtual_slot] = row.bytes
    return totals


def balanced_map(totals: list[int], shards: int = SHARDS) -> list[int]:
    """A shard for each slot: the largest slots first, each into the shard that
    holds least so far."""
    loads = [(0, 0, shard) for shard in range(shards)]
    placed = [0] * len(totals)
    for slot in sorted(range(len(totals)), key=lambda s: (-totals[s], s)):
        size, count, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (size + totals[slot], count + 1, shard))
    return placed


def rebalance(current: list[int], totals: list[int], shards: int, tolerance: float = 0.02) -> list[int]:
    """Edit a map until no shard is over the mean by more than ``tolerance``,
    or no single move of a slot helps.  ``shards`` may exceed the number in the
    map: new shards start empty and take slots from the fullest ones."""
    placed = list(current)
    loads = [0] * shards
    held: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(placed):
        loads[shard] += totals[slot]
        held[shard].append(slot)
    mean = sum(loads) / shards
    while True:
        full, empty = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[empty]
        fitting = [s for s in held[full] if 0 < totals[s] < gap]
        if loads[full] <= mean * (1 + tolerance) or not fitting:
            return placed
        slot = min(fitting, key=lambda s: (abs(totals[s] - gap / 2), s))
        placed[slot] = empty
        held[full].remove(slot)
        held[empty].append(slot)
        loads[full] -= totals[slot]
        loads[empty] += totals[slot]


def map_table(spark: SparkSession, placed: list[int]) -> DataFrame:
    """The map as a table (virtual_slot, shard) of one row per slot."""
    listed = F.from_json(F.lit(json.dumps(placed)), "array<int>")
    return spark.range(1).select(F.posexplode(listed).alias("virtual_slot", "shard"))


def save_map(spark: SparkSession, path: str, version: int, placed: list[int]) -> None:
    """Store a map under its version; an existing version is never replaced."""
    map_table(spark, placed).coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}").select("virtual_slot", "shard")


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The highest version whose map is complete, None if there is none."""
    found = [int(name.removeprefix("version=")) for name in storage.list_names(spark, path, dirs_only=True)
             if name.startswith("version=") and storage.exists(spark, f"{path}/{name}/_SUCCESS")]
    return max(found, default=None)


def update_map(spark: SparkSession, path: str, totals: list[int], shards: int = SHARDS) -> int:
    """Fit the stored map to the bytes that the slots hold now; returns its version.

    The first map is made anew.  Later ones edit the one before, so that few slots
    move, and are stored only if any does.  ``shards`` may grow but not shrink."""
    version = latest_version(spark, path)
    if version is None:
        save_map(spark, path, 1, balanced_map(totals, shards))
        return 1
    current = [r.shard for r in load_map(spark, path, version).orderBy("virtual_slot").collect()]
    if len(current) != len(totals) or max(current) >= shards:
        raise ValueError(f"the map below {path} has {len(current)} slots and {max(current) + 1} shards; slots are fixed and shards only grow")
    edited = rebalance(current, totals, shards)
    if edited == current:
        return version
    save_map(spark, path, version + 1, edited)
    return version + 1


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard counted from 0.

    ``records`` has columns virtual_slot, doc_id and size.  A shard's slots
    follow one another, so a place is the number of records in the shard's
    earlier slots plus the place within the slot: no task sorts a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("in_slot"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    # one row per slot, so both sides of this join stay as small as the map
    begins = slot_map.join(counts, "virtual_slot").withColumn(
        "begin", F.coalesce(F.sum("in_slot").over(earlier), F.lit(0))).drop("in_slot")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    return (records.withColumn("within", F.row_number().over(within) - 1)
            .join(F.broadcast(begins), "virtual_slot")
            .withColumn("slot", (F.col("begin") + F.col("within")).cast("long"))
            .drop("begin", "within"))


def shard_documents(docs: DataFrame, maps_path: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Put every document into a shard, with shard sizes in bytes near equal.

    The map is kept below ``maps_path``: a later call edits it (see
    :func:`update_map`), so most documents stay where they are.  Returns doc_id,
    size (UTF-8 bytes of the text plus OVERHEAD), text_crc32, law, shard, slot,
    grown_shard (null: the shards follow bytes, not keys) and virtual_slot.
    A null text counts as empty; rows with equal doc_id share a virtual slot
    and get places of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = docs.select(
        "doc_id", (F.octet_length(content) + OVERHEAD).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), slot_of(F.col("doc_id"), slots).alias("virtual_slot"))
    version = update_map(spark, maps_path, slot_bytes(records, slots), shards)
    return place(records, load_map(spark, maps_path, version)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_documents(read_table(spark, tables_dir, "documents"), run_dir(spark, "slot-map"))
