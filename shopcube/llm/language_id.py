"""Language identification with bit-sliced Bloom filters over n-grams.

One table serves all languages: each of its rows is a bit mask with one bit per
language.  An n-gram hashes to a few rows, and the AND of these masks is the
set of languages that use the n-gram.  A text's language is the one whose bit
is set most often, after taking off the hits that chance alone would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcube.llm.samples import held_out, labelled_sample
from shopcube.llm.tables import in_small_batches, read_table
from shopcube.llm.words import LETTERS, blocks

UNKNOWN = "und"
#: Learning reads about this many documents of each language.
SAMPLE = 3000
#: Each language contributes at most this many n-grams, its most frequent ones.
GRAMS = 40_000
#: A language uses an n-gram if it has at least this share of the rate that the
#: n-gram has in the language using it most.
SHARE = 0.3
ROWS_LOG2 = 20
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

_fold = np.where(LETTERS, np.arange(256), 32).astype(np.uint8)
_fold[65:91] = _fold[97:123]
_fold[48:58] = 32


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of a block of texts, four bytes each, and where each text's
    n-grams begin.  Whatever is not a letter counts as a space."""
    data = _fold[np.frombuffer(b"".join(b"   " + t + b"   " for t in texts), np.uint8)].astype(np.uint32)
    codes = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    wanted = (data[1:-2] != 32) & ((data[:-3] != 32) | (data[2:-1] != 32))
    begins = np.concatenate([[0], np.cumsum([len(t) + 6 for t in texts])])
    begins[-1] -= 3
    return codes[wanted], np.concatenate([[0], np.cumsum(wanted)])[begins]


def _rows(codes: np.ndarray) -> list[np.ndarray]:
    folded = codes ^ (codes >> np.uint32(15))
    return [(folded * np.uint32(h)) >> np.uint32(32 - ROWS_LOG2) for h in HASHES]


@dataclass
class LanguageFilter:
    languages: list[str]
    masks: list[np.ndarray]  # one table for every 64 languages

    @classmethod
    def build(cls, found: dict[str, np.ndarray]) -> LanguageFilter:
        """From the n-grams that each language uses."""
        languages = sorted(found)
        masks = [np.zeros(1 << ROWS_LOG2, np.uint64) for _ in range(0, len(languages), 64)]
        for i, language in enumerate(languages):
            for rows in _rows(found[language]):
                masks[i // 64][rows] |= np.uint64(1 << i % 64)
        return cls(languages, masks)

    def by_chance(self) -> np.ndarray:
        """For each language, how often an n-gram that it lacks hits anyway."""
        filled = [np.mean((self.masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(filled) ** len(HASHES)

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language, the share of n-grams the language uses."""
        codes, begins = grams(texts)
        rows = _rows(codes)
        hits = [mask[rows[0]] & mask[rows[1]] & mask[rows[2]] for mask in self.masks]
        total = np.maximum(np.diff(begins), 1)
        chance = self.by_chance()
        out = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            running = np.concatenate([[0], np.cumsum((hits[i // 64] >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
            share = np.diff(running[begins]) / total
            out[:, i] = np.clip((share - chance[i]) / (1 - chance[i]), 0, 1)
        return out


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for _, block in blocks(rows["text"]):
                codes, n = np.unique(grams(block)[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": codes.astype(np.int64), "n": n})


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """Learn from the text and lang of ``labelled``.  The driver gets at most
    GRAMS n-grams for each language."""
    rows = labelled_sample(labelled.select("doc_id", "text", "lang").where("lang is not null"), "lang", sample)
    counts = in_small_batches(rows.select("lang", "text")).mapInPandas(_count_grams, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    language = Window.partitionBy("lang")
    rates = (counts.withColumn("rate", F.col("n") / F.sum("n").over(language))
             .withColumn("place", F.row_number().over(language.orderBy(F.desc("n"), "gram"))))
    used = (rates.where(F.col("place") <= GRAMS)
            .withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
            .where(F.col("rate") >= SHARE * F.col("most")))
    found = used.select("lang", "gram").toPandas()
    return LanguageFilter.build({lang: g["gram"].to_numpy(np.uint32) for lang, g in found.groupby("lang")})


def identify(docs: DataFrame, learned: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from the whole text alone.

    The score is the share of the text's n-grams that the language uses.  Texts
    that are null or have no letter are ``und`` with score 0; languages that
    fit equally well are taken in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        if not model.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        shares = np.concatenate([model.evidence(block) for _, block in blocks(texts)])
        best = shares.argmax(axis=1)
        letters = np.array([any(map(str.isalpha, text or "")) for text in texts])
        return pd.DataFrame({"lang_pred": np.where(letters, np.array(model.languages, object)[best], UNKNOWN),
                             "score": np.where(letters, shares.max(axis=1), 0.0)})

    return in_small_batches(docs).withColumn("_language", predict("text")).withColumns(
        {"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    learned = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), learned).drop("text")
