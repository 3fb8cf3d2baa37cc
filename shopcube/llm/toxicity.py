"""Toxic spans and documents, tagged by a linear-chain conditional random field.

Documents carry labels, tokens do not.  Words that are far more frequent in
toxic documents than in others are taken as their toxic tokens; the field then
learns from these token labels how strongly each word and each step between
tags counts.  Forward-backward marginals give every token a probability, the
tagged spans, and the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcube.llm.samples import held_out, labelled_sample
from shopcube.llm.tables import in_small_batches, read_table
from shopcube.llm.words import Words, blocks, hash_words

#: Learning reads about this many documents of each label on the driver.
SAMPLE = 1500
#: A document is predicted toxic from this score on, a token from TAGGED on.
TOXIC = 0.7
TAGGED = 0.5
#: Score of tag 1 over tag 0 for a word that learning has not seen.
UNSEEN = -6.0
#: Long texts are tagged in stretches of this many tokens, each with MARGIN
#: tokens of context on both sides: further tokens no longer change a marginal.
STRETCH, MARGIN = 512, 48
#: A word is listed as toxic if chance would not give one word of the whole
#: sample such a lean towards toxic documents more often than this.
BY_CHANCE = 0.01


@dataclass
class ToxicField:
    """Score of tag 1 over tag 0 for each word, and of each tag pair.

    Words are known by their 64-bit hashes, in ascending order; the last weight
    is that of all other words."""

    words: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Which weight each word has."""
        at = np.searchsorted(self.words, hashes)
        return np.where(np.append(self.words, np.uint64(0))[at] == hashes, at, len(self.words))

    def marginals(self, places: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of tag 1 for each token of many sequences, and the
        expected number of each tag pair.  All sequences advance together."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
        step, seen = np.exp(self.steps), np.exp(self.weights[places])
        forward, backward = np.empty(len(places)), np.empty(len(places))
        one = np.full(len(starts), 0.5)
        for t, n in enumerate(active):
            at = starts[:n] + t
            one = one[:n]
            if t:
                zero, one = (1 - one) * step[0, 0] + one * step[1, 0], (1 - one) * step[0, 1] + one * step[1, 1]
            else:
                zero = 1 - one
            one = one * seen[at]
            one = one / (zero + one)
            forward[at] = one
        one = np.zeros(0)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            later = np.full(n, 0.5)
            if len(one):
                ahead = seen[at[:len(one)] + 1] * one
                one_, zero_ = step[1, 0] * (1 - one) + step[1, 1] * ahead, step[0, 0] * (1 - one) + step[0, 1] * ahead
                later[:len(one)] = one_ / (one_ + zero_)
            one = later
            backward[at] = one
        both = forward * backward
        p = both / (both + (1 - forward) * (1 - backward))
        joined = np.ones(len(places), bool)
        joined[starts + lengths - 1] = False
        here = np.flatnonzero(joined)
        next_one = seen[here + 1] * backward[here + 1]
        pairs = np.array([[(1 - forward[here]) * step[0, 0] * (1 - backward[here + 1]), (1 - forward[here]) * step[0, 1] * next_one],
                          [forward[here] * step[1, 0] * (1 - backward[here + 1]), forward[here] * step[1, 1] * next_one]])
        return p, (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


def learn(texts: list[str], toxic: np.ndarray, rounds: int = 60, decay: float = 1e-4) -> ToxicField:
    """Fit the field to texts with document labels, by gradient ascent on the
    likelihood of their token labels."""
    hashed = [hash_words(block) for _, block in blocks(texts)]
    if not toxic.any() or not any(len(w.hashes) for w in hashed):
        return ToxicField(np.zeros(0, np.uint64), np.full(1, UNSEEN), np.zeros((2, 2)))
    known, words = np.unique(np.concatenate([w.hashes for w in hashed]), return_inverse=True)
    counts = np.concatenate([w.counts() for w in hashed])
    of = np.repeat(np.arange(len(texts)), counts)
    listed_words = _leaning(words, of, toxic[of])
    tags = listed_words[words] & (toxic[of] == 1)
    # only stretches near a listed word, and as many others, tell anything new
    starts, lengths = _stretches(counts, 64)
    listed = np.add.reduceat(listed_words[words], starts) > 0 if len(starts) else np.zeros(0, bool)
    kept = listed | (np.arange(len(starts)) % max(1, len(starts) // (4 * listed.sum() + 200)) == 0)
    starts, lengths = starts[kept], lengths[kept]
    at = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    used, places = np.unique(words[at], return_inverse=True)
    tags = tags[at].astype(float)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    inner = np.ones(len(tags), bool)
    inner[starts + lengths - 1] = False
    here = np.flatnonzero(inner)
    seen_pairs = np.bincount((2 * tags[here] + tags[here + 1]).astype(int), minlength=4).reshape(2, 2)
    often = np.bincount(places)
    field = ToxicField(known[used], np.full(len(used) + 1, UNSEEN), np.zeros((2, 2)))
    for r in range(rounds):
        p, expected = field.marginals(places, starts, lengths)
        gradient = np.bincount(places, tags - p) - decay * field.weights[:-1]
        # each word's own count scales its step, as a diagonal Newton step would
        field.weights[:-1] += np.clip(gradient / (0.25 * often + 0.5), -2, 2)
        field.steps += np.clip((seen_pairs - expected) / (0.25 * len(here) + 1), -0.5, 0.5)
    return field


def _leaning(words: np.ndarray, of: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words lean towards toxic documents.

    A word counts once for each document and for each word that follows it,
    whichever is less: neither copies of one document nor a word that one
    document repeats add anything.  The test bounds the chance of such a lean
    (Chernoff) and allows for the number of words tested."""

    def spread(others: np.ndarray, tag: int) -> np.ndarray:
        pairs = np.unique((words << 32 | others)[toxic == tag])
        return np.bincount(pairs >> 32, minlength=words.max() + 1)

    follow = np.append(words[1:], 0)
    zeros, ones = (np.minimum(spread(follow, tag), spread(of, tag)) for tag in (0, 1))
    both = zeros + ones
    usual = ones.sum() / max(1, both.sum())
    share = ones / np.maximum(both, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        lean = np.where(share > 0, share * np.log(share / usual), 0) + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - usual)), 0)
    return (share > max(0.5, usual)) & (both * lean > np.log(max(1, np.count_nonzero(both)) / BY_CHANCE))


def _stretches(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts of ``counts`` tokens into stretches: their starts and lengths."""
    pieces = -(-counts // length)
    first = np.repeat(np.cumsum(pieces) - pieces, pieces)
    offset = (np.arange(pieces.sum()) - first) * length
    return np.repeat(np.cumsum(counts) - counts, pieces) + offset, np.minimum(length, np.repeat(counts, pieces) - offset)


def token_probabilities(field: ToxicField, words: Words) -> np.ndarray:
    """Probability that each token of a block of texts is toxic."""
    places, counts = field.places(words.hashes), words.counts()
    starts, lengths = _stretches(counts, STRETCH)
    if not len(starts):
        return np.zeros(0)
    pieces = -(-counts // STRETCH)
    low = np.maximum(starts - MARGIN, np.repeat(words.bounds[:-1], pieces))
    high = np.minimum(starts + lengths + MARGIN, np.repeat(words.bounds[1:], pieces))
    sizes = high - low
    laid = np.cumsum(sizes) - sizes
    at = np.repeat(low - laid, sizes) + np.arange(sizes.sum())
    p, _ = field.marginals(places[at], laid, sizes)
    own = (at >= np.repeat(starts, sizes)) & (at < np.repeat(starts + lengths, sizes))
    return p[own]


def score_documents(docs: DataFrame, field: ToxicField) -> DataFrame:
    """Add ``score`` and ``spans`` to ``docs``, from the whole text alone.

    The score is the highest probability of any token, 0 for texts without
    words.  Spans are the runs of tagged tokens, as code points, end exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

    @F.pandas_udf(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))]))
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, spans = [], []
        for _, block in blocks(texts):
            words = hash_words(block)
            p = token_probabilities(shared.value, words)
            best = np.zeros(len(block))
            full = np.flatnonzero(words.counts())
            if len(full):
                best[full] = np.maximum.reduceat(p, words.bounds[full])
            scores.append(best)
            tagged = [[] for _ in block]
            last = -2
            for w in np.flatnonzero(p >= TAGGED):
                i = int(np.searchsorted(words.bounds, w, "right")) - 1
                start, end = (len(block[i][:b].decode("utf-8", "replace")) for b in (words.starts[w], words.ends[w]))
                if w == last + 1 and w > words.bounds[i]:
                    tagged[i][-1]["end"] = end
                else:
                    tagged[i].append({"start": start, "end": end})
                last = w
            spans += tagged
        return pd.DataFrame({"score": np.concatenate(scores), "spans": spans})

    return in_small_batches(docs).withColumn("_toxic", score("text")).withColumns(
        {"score": F.col("_toxic.score"), "spans": F.col("_toxic.spans")}).drop("_toxic")


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicField:
    """Learn from documents with a label; equal texts count once."""
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    chosen = labelled_sample(known, "toxic", sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().drop_duplicates("text")
    rows = rows.sort_values("doc_id")
    return learn(rows["text"].tolist(), rows["toxic"].to_numpy(int))


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    field = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_documents(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), field)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")
