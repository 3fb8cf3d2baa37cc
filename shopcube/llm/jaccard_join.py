"""Near-duplicate documents: all links of texts whose word n-gram sets have a
Jaccard similarity of at least a threshold.

MinHash bands bring possible partners together.  A pair's MinHash values are
then compared a few at a time, and the pair is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance.
The pairs that are left are decided exactly on their n-gram sets.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.llm.components import connected_components
from shopcube.llm.tables import cut, in_small_batches, read_table
from shopcube.llm.words import blocks, hash_words, mix

WORDS = 5
THRESHOLD = 0.8
#: 45 bands of 6 values: a pair at the threshold meets in none of them with
#: probability 1e-6, one at a similarity of 0.3 in any with 3 %.
BANDS, BAND_ROWS = 45, 6
#: Values compared at once, at most ROUNDS times, and the posterior probability
#: below which a pair is dropped.
STEP, ROUNDS, TOLERANCE = 16, 4, 1e-6
#: Texts that one task compares with one another; larger groups are compared
#: block by block in many tasks.
TASK_TEXTS = 500

_seeds = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)


def shingles(texts: list[bytes], length: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a block of texts, and where each text's begin.  A
    text of fewer words is one n-gram; one without words has none."""
    words = hash_words(texts)
    counts = words.counts()
    of = np.repeat(np.arange(len(texts)), counts)
    inside = np.flatnonzero(words.inside(length))
    owners, values = of[inside], words.sequences(length)[inside]
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = [mix(np.array([hash(tuple(words.hashes[words.bounds[i]:words.bounds[i + 1]].tolist())) & 0xFFFFFFFFFFFFFFFF], np.uint64))[0] for i in short]
    owners, values = np.concatenate([owners, short]), np.concatenate([values, np.array(whole, np.uint64)])
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def min_hashes(values: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values for each text that has n-grams."""
    starts = begins[:-1][np.diff(begins) > 0]
    small = (values >> np.uint64(32)).astype(np.uint32)
    if not len(starts):
        return np.zeros((0, n), np.uint32)
    return np.stack([np.minimum.reduceat(small * (_seeds[0, j] | np.uint32(1)) + _seeds[1, j], starts) for j in range(n)], axis=1)


def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values of ``compared`` that leave a pair a probability of
    ``tolerance`` to reach the threshold, for a uniform prior."""
    below = 0.0
    for matches in range(compared + 1):
        # P(similarity >= t | m of n equal) is P(Binomial(n + 1, t) <= m)
        below += comb(compared + 1, matches) * threshold ** matches * (1 - threshold) ** (compared + 1 - matches)
        if below >= tolerance:
            return matches
    return compared


def _bands(texts: pd.Series) -> pd.Series:
    out: list[list[int]] = []
    for _, block in blocks(texts):
        values, begins = shingles(block)
        rows = min_hashes(values, begins, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
        for i in range(BAND_ROWS):
            keys = mix(keys + rows[:, :, i])
        found = iter(keys.view(np.int64))
        out += [next(found) if size else [] for size in np.diff(begins)]
    return pd.Series(out, dtype=object)


def link_texts(texts: list[str], copies: np.ndarray, groups: np.ndarray, halves: np.ndarray, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the texts of each group with one another.  ``groups`` is sorted.

    Where ``halves`` of a group has both 0 and 1, only pairs across are compared.
    Returns each text's linked documents, linked texts, and the lowest position
    among the texts it is connected to."""
    parts = [shingles(block) for _, block in blocks(texts)]
    values, ids = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
    sizes = np.concatenate([np.diff(b) for _, b in parts])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    rows = np.zeros((len(texts), STEP * ROUNDS), np.uint32)
    rows[sizes > 0] = np.concatenate([min_hashes(v, b, STEP * ROUNDS) for v, b in parts])
    ends = np.searchsorted(groups, groups, "right")
    across = np.zeros(len(texts), bool)
    for first in np.flatnonzero(np.diff(groups, prepend=-1)):
        across[first:ends[first]] = len(np.unique(halves[first:ends[first]])) > 1
    least = [fewest_matches(STEP * (r + 1), threshold) for r in range(ROUNDS)]
    documents, linked, parent = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    marked = np.zeros(len(values), bool)
    for i in np.flatnonzero(sizes):
        others = np.arange(i + 1, ends[i])
        others = others[(sizes[others] >= threshold * sizes[i]) & (sizes[i] >= threshold * sizes[others])]
        if across[i]:
            others = others[halves[others] != halves[i]]
        matches = np.zeros(len(others), np.int64)
        for r in range(ROUNDS):
            if not len(others):
                break
            part = slice(r * STEP, (r + 1) * STEP)
            matches += (rows[others, part] == rows[i, part]).sum(axis=1)
            left = matches >= least[r]
            others, matches = others[left], matches[left]
        if not len(others):
            continue
        own = ids[begins[i]:begins[i + 1]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[ids[begins[j]:begins[j + 1]]]) for j in others])
        marked[own] = False
        near = others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]
        documents[i] += copies[near].sum()
        linked[i] += len(near)
        documents[near] += copies[i]
        linked[near] += 1
        for j in near:
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return documents, linked, np.array([root(i) for i in range(len(texts))], np.int64)


def _link_task(frame: pd.DataFrame) -> pd.DataFrame:
    # rows equal in id and text come as one text each
    frame = frame.drop_duplicates("doc").sort_values(["component", "doc"], ignore_index=True)
    groups = pd.factorize(frame["component"])[0]
    documents, linked, roots = link_texts(frame["text"].tolist(), frame["copies"].to_numpy(), groups, frame["half"].to_numpy())
    return pd.DataFrame({"doc": frame["doc"], "documents": documents, "texts": linked, "root": frame["doc"].to_numpy()[roots]})


def _classes(docs: DataFrame) -> DataFrame:
    """near_duplicates() with class_key, which tells classes apart even without
    ids, and text_key, a hash of the text."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    bands = F.pandas_udf(_bands, "array<bigint>")
    digest = F.unhex(F.sha2(F.coalesce(F.concat(F.lit("t"), "text"), F.lit("")), 256))
    # one row for each document: 45 band keys instead of its text
    keyed = cut(in_small_batches(docs).select("doc_id", "text_key", digest.alias("digest"), bands("text").alias("bands")))
    # every text gets a number, and is read from the row with its lowest id
    texts = keyed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.min("text_key").alias("text_key"), F.count("*").alias("copies"))
    texts = cut(texts.withColumn("doc", F.monotonically_increasing_id()))
    own = keyed.join(texts.select("doc", "id", F.col("digest").alias("of")), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")))
    keys = own.select("doc", F.explode("bands").alias("key"))
    met = keys.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("last")).where("a < last")
    possible = connected_components(keys.join(met, "key").select("a", F.col("doc").alias("b")))

    # groups of texts that may be linked, packed or split into tasks
    sizes = possible.groupBy("component").agg(F.count("*").alias("size"))
    packs = max(1, possible.count() // TASK_TEXTS)
    members = (possible.join(sizes, "component").join(texts, F.col("node") == F.col("doc"))
               .withColumn("parts", F.when(F.col("size") > TASK_TEXTS, F.ceil(F.col("size") * 2 / TASK_TEXTS)).otherwise(1).cast("int"))
               .withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    task = F.when(F.col("parts") == 1, F.array(F.pmod(F.xxhash64("component"), F.lit(packs)))).otherwise(
        F.array("component", F.least("part", "other"), F.greatest("part", "other")))
    members = members.select("doc", "id", F.col("text_key").alias("key"), "copies", "component", task.alias("task"), (F.col("part") > F.col("other")).cast("int").alias("half"))
    compared = docs.join(members, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    compared = compared.select("doc", "copies", "component", "task", "half", "text").groupBy("task").applyInPandas(
        _link_task, "doc long, documents long, texts long, root long")
    compared = cut(compared.where("texts > 0"))
    classes = connected_components(compared.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("doc").agg(F.sum("documents").alias("documents"), F.sum("texts").alias("texts"))
    lowest = classes.join(texts, F.col("node") == F.col("doc")).groupBy("component").agg(F.min("id").alias("lowest"))
    classes = classes.join(lowest, "component")
    named = (texts.join(links, "doc", "left").join(classes, F.col("doc") == F.col("node"), "left")
             .select("digest", "text_key", F.coalesce("component", "doc").alias("class_key"), F.coalesce("lowest", "id").alias("class_id"),
                     (F.coalesce("documents", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("texts", F.lit(0)).cast("long").alias("n_linked_texts")))
    return keyed.select("doc_id", "digest").join(named, "digest").drop("digest")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` its class and links: doc_id, class_id, n_links
    (documents at least THRESHOLD alike, copies included) and n_linked_texts
    (different texts among them).

    A class is everything that links connect, named by its lowest doc_id.
    Equal texts are always of one class, whatever they hold; null equals null
    only.  Texts without words have no other links.  Copies are set aside
    before any comparison, so a text that fills a third of the table costs no
    more than a unique one.  Ids may be null or repeated: texts are told apart
    by what they hold, and a class without any id has a null class_id.
    """
    return _classes(docs).select("doc_id", "class_id", "n_links", "n_linked_texts")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The row with the lowest doc_id of each class of near duplicates; null is
    the highest, and the text's hash decides between equal ids."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    kept = _classes(docs).groupBy("class_key").agg(first).select(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, tables_dir, "documents"))
