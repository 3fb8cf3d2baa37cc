"""Removal of lines that many documents share, such as menus, notices and licences.

A line counts by its text without white space at the ends and with A-Z lowered.
Spark counts the documents of every long enough line by a 128-bit hash.  The
repeated ones are dealt by hash into shards of bounded size, and each shard gets a
minimal perfect hash: a few levels of bit arrays that give every line a place of
its own in compact arrays of fingerprints, document counts and keepers.  Documents
look their lines up there, so lines are never joined.

Shards are copied to every task, SHARED_BYTES of them at a time.  A longer index
takes several passes, each over the texts that the last one left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.llm.tables import cut, in_small_batches, read_table
from shopcube.llm.words import mix

LEAST_LENGTH, LEAST_DOCUMENTS = 40, 5
#: Lines of one shard, on average.
SHARD_LINES = 50_000
SHARED_BYTES = 64 << 20
#: Places on each level of a shard's hash for each line that has none yet.
ROOM = 1.5
_LOWEST = -(1 << 63)
SHARD = "shard long, levels array<long>, bits binary, fingerprints binary, counts binary, keepers binary"


def line_hashes(text: str, least_length: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the lines that are long enough, and two 64-bit hashes of each."""
    numbers, digests = [], []
    for i, line in enumerate(text.encode("utf-8", "replace").lower().split(b"\n")):  # bytes lower A-Z only
        line = line.strip(b" \t\n\v\f\r")
        if len(line) >= least_length and (line.isascii() or len(line.decode()) >= least_length):
            numbers.append(i)
            digests.append(xxhash.xxh3_128_digest(line))
    return np.array(numbers, np.int64), np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The lines that stand in at least ``least_documents`` rows of ``docs``: their two
    hashes, ``n_docs`` and ``keeper``, the largest doc_id among these rows."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(line_hashes(text, least_length)[1], axis=0) for text in batch["text"]]
            hashes = np.concatenate([np.zeros((0, 2), np.int64), *found])
            yield pd.DataFrame({"hash": hashes[:, 0], "fingerprint": hashes[:, 1], "doc_id": np.repeat(batch["doc_id"].to_numpy(np.int64), [*map(len, found)])})

    rows = in_small_batches(docs).select(_id(), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.mapInPandas(lines, "hash long, fingerprint long, doc_id long").groupBy("hash", "fingerprint")
            .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= least_documents))


def _id():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)).alias("doc_id")


def _places(hashes: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    both = hashes.view(np.uint64)
    return (mix(both[:, 0] + mix(both[:, 1] + np.uint64(level))) % np.asarray(sizes, np.uint64)).astype(np.int64)


def build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """The minimal perfect hash and the arrays of one shard's lines.

    On each level a line that shares its place with no other takes it; the rest go on
    to the next, smaller level.  A line's number is how many places before its own
    are taken."""
    hashes = lines[["hash", "fingerprint"]].to_numpy(np.int64)
    rest, levels, bits, order = np.arange(len(hashes)), [], [], []
    while len(rest):
        levels.append(int(len(rest) * ROOM) + 1)
        places = _places(hashes[rest], len(levels), levels[-1])
        alone = np.bincount(places, minlength=levels[-1]) == 1
        owner = np.zeros(levels[-1], np.int64)
        owner[places] = rest
        order.append(owner[alone])
        bits.append(alone)
        rest = rest[~alone[places]]
    lines = lines.iloc[np.concatenate(order)]
    return pd.DataFrame([{
        "shard": lines["shard"].iloc[0], "levels": levels, "bits": np.packbits(np.concatenate(bits)).tobytes(),
        "fingerprints": lines["fingerprint"].to_numpy(np.int64).tobytes(), "counts": lines["n_docs"].to_numpy(np.int64).tobytes(),
        "keepers": lines["keeper"].to_numpy(np.int64).tobytes()}])


def index_lines(repeated: DataFrame, shard_lines: int = SHARD_LINES) -> tuple[DataFrame, int]:
    """The index of ``repeated`` lines, a row for each shard (see SHARD), and the number of shards."""
    repeated = cut(repeated)
    shards = -(-repeated.count() // shard_lines)
    dealt = repeated.withColumn("shard", F.pmod("hash", F.lit(max(1, shards)).cast("long")))
    return cut(dealt.groupBy("shard").applyInPandas(build_shard, SHARD)), shards


class LineIndex:
    """Some shards of an index of ``n_shards``, side by side."""

    def __init__(self, rows: list, n_shards: int):
        self._levels = np.zeros((n_shards, max(len(row["levels"]) for row in rows)), np.int64)
        self._starts = self._levels.copy()
        start = 0
        for row in rows:
            sizes = np.array(row["levels"])
            self._levels[row["shard"], :len(sizes)] = sizes
            self._starts[row["shard"], :len(sizes)] = start + np.cumsum(sizes) - sizes
            start += 8 * len(row["bits"])

        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(row[name] for row in rows), kind)

        self._bits = joined("bits", np.uint8)
        self._before = np.cumsum(np.bitwise_count(self._bits), dtype=np.int64) - np.bitwise_count(self._bits)
        self._fingerprints, self._counts, self._keepers = (joined(name, np.int64) for name in ("fingerprints", "counts", "keepers"))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line, in how many documents it stands and which one keeps it; 0 documents if it is not here."""
        shards = hashes[:, 0] % len(self._levels)
        counts, keepers = np.zeros((2, len(hashes)), np.int64)
        rest = np.arange(len(hashes))
        for level in range(self._levels.shape[1]):
            rest = rest[self._levels[shards[rest], level] > 0]
            at = self._starts[shards[rest], level] + _places(hashes[rest], level + 1, self._levels[shards[rest], level])
            bytes_, bit = self._bits[at >> 3], at & 7
            taken = (bytes_ >> (7 - bit)) & 1 == 1
            number = (self._before[at >> 3] + np.bitwise_count(bytes_ >> (8 - bit)))[taken]
            here = self._fingerprints[number] == hashes[rest[taken], 1]
            counts[rest[taken][here]], keepers[rest[taken][here]] = self._counts[number[here]], self._keepers[number[here]]
            rest = rest[~taken]
        return counts, keepers


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS,
                        shard_lines: int = SHARD_LINES, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Every document without the lines that others share: doc_id, text, n_lines
    (before), n_dropped and ``most_docs``, in how many documents the most common of the
    dropped lines stands (0 if none was dropped).

    A line of at least ``least_length`` characters that stands in ``least_documents``
    rows stays only in the one with the largest doc_id, there as often as it did; null
    is the lowest id, and rows that share the largest id all keep it.  A null or empty
    text is one empty line."""
    index, n_shards = index_lines(repeated_lines(docs, least_length, least_documents), shard_lines)
    text = F.coalesce("text", F.lit(""))
    out = in_small_batches(docs).select("doc_id", text.alias("text"), (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                                        F.lit(0).cast("long").alias("n_dropped"), F.lit(0).cast("long").alias("most_docs"))
    for i, shards in enumerate(_portions(index, shared_bytes)):
        rows = index.where(F.col("shard").isin(shards)).toArrow().to_pylist()
        shared = docs.sparkSession.sparkContext.broadcast(LineIndex(rows, n_shards))

        @F.pandas_udf("text string, n long, most long")
        def drop(doc_ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
            found = [line_hashes(text, least_length) for text in texts]
            ends = np.cumsum([len(numbers) for numbers, _ in found])
            counts, keepers = shared.value.find(np.concatenate([np.zeros((0, 2), np.int64), *(hashes for _, hashes in found)]))
            dropped = (counts > 0) & (keepers != np.repeat(doc_ids.to_numpy(np.int64), np.diff(ends, prepend=0)))
            kept = []
            for text, (numbers, _), end in zip(texts, found, ends):
                own = slice(end - len(numbers), end)
                gone = set(numbers[dropped[own]].tolist())
                left = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else None
                kept.append((left, len(gone), int(counts[own][dropped[own]].max()) if gone else 0))
            return pd.DataFrame(kept, columns=["text", "n", "most"])

        out = (cut(out) if i else out).withColumn("of", drop(_id(), "text")).select(
            "doc_id", F.coalesce("of.text", "text").alias("text"), "n_lines",
            (F.col("n_dropped") + F.col("of.n")).alias("n_dropped"), F.greatest("most_docs", "of.most").alias("most_docs"))
    return out


def _portions(index: DataFrame, shared_bytes: int) -> list[list[int]]:
    """The shards in portions of at most ``shared_bytes`` (or one shard) each."""
    size = sum(F.octet_length(name) for name in ("bits", "fingerprints", "counts", "keepers"))
    portions, room = [], 0
    for shard, n in index.select("shard", size).orderBy("shard").toLocalIterator():
        if n > room:
            portions.append([])
            room = shared_bytes
        portions[-1].append(shard)
        room -= n
    return portions


def drop_repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what is left."""
    left = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_docs")
