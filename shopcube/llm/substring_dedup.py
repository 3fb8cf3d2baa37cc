"""Removing passages that repeat anywhere in a corpus.

Seed and extend: winnowing picks a few short word sequences of every text, so
that any two equal passages of the threshold length have a picked one in
common.  Texts that share none are done.  In the others every window of the
threshold length around a shared seed is looked up in turn, which extends each
match both ways to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.llm.tables import in_small_batches, read_table
from shopcube.llm.words import VISIBLE, Words, blocks, hash_words, mix

LENGTH = 35
#: Words of a seed. The smallest of every LENGTH - SEED + 1 in a row is picked.
SEED = 8

_FOUND = "key long, known boolean, row long, pos int"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick() over every ``width`` neighbours, in about log2(width) steps."""
    step, out = 1, values
    while 2 * step <= width:
        out = pick(out[:-step], out[step:])
        step *= 2
    rest = width - step
    return pick(out[:len(out) - rest], out[rest:]) if rest else out


def seeds(words: Words, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the picked seeds of a block of texts.  Which
    seeds are picked depends on the words around them only."""
    width = length - seed + 1
    values = words.sequences(seed)
    if len(values) < width:
        return np.zeros(0, np.int64), values[:0]
    least = _slide(values, width, np.minimum)
    least[~words.inside(length)] = 0
    edge = np.zeros(width - 1, np.uint64)
    # the largest minimum of the windows around a seed is the seed itself, or it was never picked
    picked = np.flatnonzero((_slide(np.concatenate([edge, least, edge]), width, np.maximum) == values) & (values > 0))
    return picked, values[picked]


def _rows(keys: np.ndarray, rows: np.ndarray, positions: np.ndarray) -> pd.DataFrame:
    """Rows to count keys by.  What repeats within this block is known already:
    only its first row keeps the key, so that a passage found everywhere sends
    one row for each block and not for each text."""
    _, first, back, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    known = n[back] > 1
    spare = known.copy()
    spare[first] = False
    keys = np.where(spare, mix(rows.view(np.uint64) + mix(positions.astype(np.uint64))), keys)
    return pd.DataFrame({"key": keys.view(np.int64), "known": known, "row": rows, "pos": positions.astype(np.int32)})


def _find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for first, block in blocks(batch["text"]):
            words = hash_words(block, VISIBLE)
            at, keys = seeds(words)
            text = np.searchsorted(words.bounds, at, "right") - 1
            found.append((keys, batch["row"].to_numpy()[first + text], at - words.bounds[text]))
        if found:
            yield _rows(*(np.concatenate(x) for x in zip(*found)))


def _find_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of LENGTH words that holds one of the given seeds."""
    for batch in batches:
        found = []
        for first, block in blocks(batch["text"]):
            words = hash_words(block, VISIBLE)
            given = batch["positions"].iloc[first:first + len(block)]
            at = np.concatenate([np.asarray(p, np.int64) + words.bounds[i] for i, p in enumerate(given)])
            marks = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(marks, np.maximum(at - (LENGTH - SEED), 0), 1)
            np.add.at(marks, at + 1, -1)
            inside = words.inside(LENGTH)
            at = np.flatnonzero((np.cumsum(marks)[:len(inside)] > 0) & inside)
            text = np.searchsorted(words.bounds, at, "right") - 1
            found.append((words.sequences(LENGTH)[at], batch["row"].to_numpy()[first + text], at - words.bounds[text]))
        if found:
            yield _rows(*(np.concatenate(x) for x in zip(*found)))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, positions in zip(batch["text"], batch["positions"]):
            words = (text or "").encode().split()  # bytes split at ASCII white space only
            n = len(words)
            if positions is not None:
                marks = np.zeros(n + 1, np.int64)
                at = np.unique(np.asarray(positions, np.int64))
                marks[at] += 1
                np.subtract.at(marks, at + LENGTH, 1)
                words = list(compress(words, (np.cumsum(marks[:-1]) == 0).tolist()))
            out.append((n, n - len(words), b" ".join(words).decode()))
        yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept"]).assign(doc_id=batch["doc_id"].astype("Int64"))


def _repeated(found: DataFrame) -> DataFrame:
    """Positions by row of the keys that occur more than once."""
    counted = found.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("known or n > 1")
    return counted.groupBy("row").agg(F.collect_list("pos").alias("positions"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each word that lies in a run of LENGTH words which also starts
    anywhere else in ``docs``, in the same text or another; the first
    occurrence goes as well.

    Returns doc_id, n_words, n_removed and ``kept``, the other words joined by
    single spaces.  Words are separated by ASCII white space.  Null is an empty
    text; rows with equal doc_id are texts of their own.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    shared = _repeated(in_small_batches(docs).select("row", "text").mapInPandas(_find_seeds, _FOUND))
    # both joins take the same columns of docs, so Spark deals them out once and reads that twice
    windows = docs.join(shared, "row").select("row", "doc_id", "text", "positions").mapInPandas(_find_windows, _FOUND)
    return docs.join(_repeated(windows), "row", "left").select("row", "doc_id", "text", "positions").mapInPandas(
        _remove, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document and a digest of what is kept."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
