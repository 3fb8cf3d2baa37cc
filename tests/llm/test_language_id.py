import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopcube.llm import language_id as lang
from shopcube.llm.samples import held_out


def test_held_out_documents_are_told_apart(spark, mid_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = [r for r in lang.identify_languages_job(spark, mid_dir).collect() if r.held_out]
    right = [r.lang_pred == docs[r.doc_id].lang for r in rows]
    assert len(right) > 250 and sum(right) / len(right) > 0.98


def test_odd_texts(spark):
    known = [(i, "the cat and the dog " * 3, "en") for i in range(9)] + [(10 + i, "der hund und die katze " * 3, "de") for i in range(9)]
    learned = lang.learn_languages(spark.createDataFrame(known + [(30, None, "de"), (31, "x", None)], "doc_id long, text string, lang string"))
    texts = [None, "", "123 !?", "the dog", "DER HUND", "the dog " * 40_000, "п"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score0", F.lit("x"))
    rows = sorted(lang.identify(df, learned).collect())
    assert [r.lang_pred for r in rows][:6] == ["und", "und", "und", "en", "de", "en"]
    assert rows[6].lang_pred in ("de", "en") and all(0 <= r.score <= 1 for r in rows)
    nothing = lang.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string").limit(0))
    assert {r.lang_pred for r in lang.identify(df, nothing).collect()} == {"und"}


def test_more_languages_than_bits_in_a_mask():
    # 70 made-up languages, each with letters of its own
    words = {f"l{i:02}": "".join(chr(0x400 + 3 * i + k) for k in (0, 1, 2, 1)) for i in range(70)}
    found = {name: np.unique(lang.grams([f"{word} {word}".encode()])[0]) for name, word in words.items()}
    learned = lang.LanguageFilter.build(found)
    shares = learned.evidence([word.encode() for word in words.values()])
    assert [learned.languages[i] for i in shares.argmax(1)] == list(words)
