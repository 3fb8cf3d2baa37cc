"""Prepare a text corpus for training: the stages in order, and how to run them.

Every stage takes (spark, docs, tables_dir) and returns what the next one reads.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.llm import bpe, decontamination, jaccard_join, language_id, pii
from shopcube.llm.tables import in_small_batches, read_table
from shopcube.session import run_dir

#: A text must fit its language this well. Texts in a language of their own stay
#: far above it (0.5 or more); symbols, code dumps and unknown languages below.
LEAST_FIT = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language of the corpus.  The fewer
    letters a text has, the less its fit says, so it gets the benefit of the doubt."""
    scored = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), language_id.learn_languages(docs))
    fits = F.col("score") + 1 / F.sqrt(F.length("text")) >= LEAST_FIT
    return scored.where((F.col("lang_pred") != language_id.UNKNOWN) & fits).select("doc.*")


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each class of near duplicates."""
    return jaccard_join.one_of_each_class(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    leaked = found.where("contaminated").select(F.col("doc_id").alias("id"), "text_key").distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key")), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    masked = in_small_batches(docs).withColumn("text", pii.mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens and ids."""
    ids = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    return ids.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_text),
    ("decontamination", drop_leaked_benchmarks),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir``.  Each result is
    written to the shared folder and read again by the next stage."""
    docs, path = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
