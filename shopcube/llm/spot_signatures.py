"""Document fingerprints from spot signatures.

Common words such as "the" or "der" are spread evenly through running text and
rare in menus and lists.  Each of them, with the two content words that follow,
is one signature; where a text has few, its word pairs are signatures too.  The
set of a text's signatures is its fingerprint.  Two texts
are as alike as their sets (Jaccard).
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.llm.tables import in_small_batches, read_table
from shopcube.llm.words import BLOCK_BYTES, hash_words, mix

# Words that open a signature: frequent function words of English, German,
# French and Spanish.
ANCHORS = """the a an and of to in is was that it for with on are be this by from
der die das und ein eine zu mit von ist nicht den dem auf für
le la les des et un une est que pour dans de du
el los las y en una por con para es del""".split()
CHAIN = 2
#: Chains describe a text alone if there are FEWEST of them at least, and one
#: for every SPREAD words. Running text has one for every four or five.
FEWEST, SPREAD = 4, 8
#: Blocks of neighbouring documents for each shuffle partition.
BLOCKS = 8

_anchors = np.unique(hash_words([w.encode() for w in ANCHORS]).hashes)


def signatures(texts: list[bytes]) -> np.ndarray:
    """All distinct signatures of a block of texts, sorted: the text's position
    in the upper 32 bits, the signature in the lower.

    A text with few different chains for its length has its runs of up to CHAIN
    words as well, so that all of it counts, and a text without words a signature
    of its characters; only the empty text has none.
    """
    words = hash_words(texts)
    hashes, counts = words.hashes, words.counts()
    of = np.repeat(np.arange(len(texts)), counts)
    common = np.isin(hashes, _anchors)
    content = np.flatnonzero(~common)
    spots = np.flatnonzero(common)
    first = np.searchsorted(content, spots)
    spots, first = spots[first + CHAIN <= len(content)], first[first + CHAIN <= len(content)]
    whole = of[content[first + CHAIN - 1]] == of[spots] if len(spots) else np.zeros(0, bool)
    spots, first = spots[whole], first[whole]
    values = hashes[spots]
    for step in range(CHAIN):
        values = mix(values + hashes[content[first + step]])
    owners = of[spots]
    chains = _sizes(np.unique(owners.astype(np.uint64) << np.uint64(32) | values >> np.uint64(32)), len(texts))
    few = (chains < FEWEST) | (chains * SPREAD < counts)
    runs = np.flatnonzero(few[of])
    after = np.minimum(runs + 1, len(hashes) - 1)
    runs_values = mix(hashes[runs] + np.where((after > runs) & (of[after] == of[runs]), hashes[after], np.uint64(0)))
    signs = [i for i in np.flatnonzero(counts == 0) if texts[i]]
    signs_values = [int.from_bytes(hashlib.blake2b(texts[i], digest_size=8).digest()) for i in signs]
    owners = np.concatenate([owners, of[runs], np.array(signs, np.int64)]).astype(np.uint64)
    values = np.concatenate([values, runs_values, np.array(signs_values, np.uint64)])
    return np.unique(owners << np.uint64(32) | values >> np.uint64(32))


def _sizes(keys: np.ndarray, n: int) -> np.ndarray:
    return np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=n)


def likeness(one: np.ndarray, other: np.ndarray, n: int) -> np.ndarray:
    """Jaccard similarity of texts 0 to n-1 of two blocks; of two empty sets: 1."""
    shared = _sizes(np.intersect1d(one, other, assume_unique=True), n)
    both = _sizes(one, n) + _sizes(other, n) - shared
    return np.where(both == 0, 1.0, shared / np.maximum(both, 1))


def _texts_of(keys: np.ndarray, n: int) -> list[str]:
    values, ends = (keys & np.uint64(0xFFFFFFFF)).astype(">u4"), np.cumsum(_sizes(keys, n))
    return [values[end - size:end].tobytes().hex() for end, size in zip(ends, _sizes(keys, n))]


def _edit(text: str, following: str) -> str:
    """The text with its last third replaced by the start of the following one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint documents that come in order, each beside its successor."""


    def compared(rows: list[tuple]) -> pd.DataFrame:
        n = len(rows) - 1
        texts = [row[3] for row in rows]
        edited = [_edit(text, following) for text, following in zip(texts, texts[1:])]
        own, changed = signatures([t.encode() for t in texts]), signatures([t.encode() for t in edited])
        after = own[own >= np.uint64(1 << 32)] - np.uint64(1 << 32)
        out = pd.DataFrame({
            "doc_id": pd.array([row[2] for row in rows[:-1]], "Int64"), "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": _texts_of(own, n + 1)[:-1], "edited_fingerprint": _texts_of(changed, n),
            "near_edited": likeness(own[own < np.uint64(n << 32)], changed, n),
            "near_next": likeness(own[own < np.uint64(n << 32)], after, n)})
        # a guest ends its block: it only serves as the successor of the row before
        return out[[not row[1] for row in rows[:-1]]]

    rows: list[tuple] = []
    size = 0
    for batch in batches:
        ids = batch["doc_id"].astype("Int64")
        for row in zip(batch["block"], batch["guest"], (None if pd.isna(i) else i for i in ids), batch["text"]):
            rows.append(row)
            size += len(row[3])
            if size > BLOCK_BYTES and len(rows) > 1:
                yield compared(rows)
                rows, size = rows[-1:], len(rows[-1][3])
    if len(rows) > 1:
        yield compared(rows)


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the text with its last third replaced
    by the start of the next document's, by descending doc_id; the document
    with the lowest id is followed by the one with the highest.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness of the fingerprint to that of the
    edited text and of the next document.  Null is an empty text, a null
    doc_id comes last, and rows with equal doc_id follow one another by text.

    Neighbours meet because documents are dealt out in blocks of id ranges,
    each with about as many documents, however unevenly the ids are spread.
    Each block also gets, as a guest, the document that follows its last one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = BLOCKS * parts
    low, bounds = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()
    place = F.coalesce(F.col("doc_id"), F.lit((low or 0) - 1))
    starts = F.lit(sorted(set(bounds or [0]))).cast("array<bigint>")
    placed = docs.withColumn("place", place).withColumn("block", F.size(F.filter(starts, lambda start: start <= F.col("place"))).cast("long"))
    # at most BLOCKS rows for each shuffle partition
    tops = sorted(tuple(r) for r in placed.groupBy("block").agg(F.max("place")).collect())
    follow = [{"place": top, "to": block} for (_, top), (block, _) in zip(tops, tops[1:] + tops[:1])]
    guests = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(follow)), "array<struct<place: long, to: long>>")))
    guests = placed.join(F.broadcast(guests), "place").select(F.col("to").alias("block"), F.lit(True).alias("guest"), "doc_id", "place", "text")
    rows = placed.select("block", F.lit(False).alias("guest"), "doc_id", "place", "text").union(guests)
    dealt = (rows.repartition(parts, "block").sortWithinPartitions("block", "guest", F.desc("place"), "text")
             .select("block", "guest", "doc_id", "text"))
    return in_small_batches(dealt).mapInPandas(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")


def near_pairs(fingerprints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints at least ``threshold`` alike, each given
    by the lowest doc_id that has it: doc_a, doc_b and likeness.

    Sets whose lengths differ too much never meet: each set is filed under its
    length class and also looked up in the next one.  Within a class only sets
    that share one of their rarest signatures are compared.
    """
    sets = (fingerprints.where("fingerprint <> ''").groupBy("fingerprint").agg(F.min("doc_id").alias("doc"))
            .withColumn("n", F.length("fingerprint") / 8)
            .withColumn("signs", F.transform(F.sequence(F.lit(0), (F.col("n") - 1).cast("int")), lambda i: F.substr("fingerprint", i * 8 + 1, F.lit(8)))))
    spread = sets.select("doc", "n", F.explode("signs").alias("sign"))
    spread = spread.join(spread.groupBy("sign").agg(F.count("*").alias("df")).where("df > 1"), "sign", "left")
    rare = F.row_number().over(Window.partitionBy("doc").orderBy(F.coalesce("df", F.lit(1)), "sign"))
    probes = (spread.withColumn("rank", rare).where(F.col("rank") <= F.col("n") - F.ceil(threshold * F.col("n")) + 1)
              .where("df is not null").withColumn("class", F.floor(F.log("n") / F.log(F.lit(1 / threshold)))))
    a, b = probes.alias("a"), probes.withColumn("class", F.explode(F.array("class", F.col("class") + 1))).alias("b")
    met = a.join(b, ["sign", "class"]).where("a.doc <> b.doc and least(a.n, b.n) >= greatest(a.n, b.n) * " + str(threshold))
    met = met.select(F.least("a.doc", "b.doc").alias("doc_a"), F.greatest("a.doc", "b.doc").alias("doc_b")).distinct()
    named = lambda c: sets.select(F.col("doc").alias(f"doc_{c}"), F.col("signs").alias(c))
    shared, both = F.size(F.array_intersect("a", "b")), F.size(F.array_union("a", "b"))
    return (met.join(named("a"), "doc_a").join(named("b"), "doc_b")
            .select("doc_a", "doc_b", (shared / both).alias("likeness")).where(F.col("likeness") >= threshold))


def fingerprint_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprint_with_edits(read_table(spark, tables_dir, "documents"))
