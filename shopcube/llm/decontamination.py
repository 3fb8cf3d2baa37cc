"""Finding benchmark passages in training documents by winnowing.

Of every few neighbouring word n-grams the one with the smallest hash becomes a
fingerprint.  Two texts that share WINDOW words in a row share a fingerprint,
so joining fingerprints finds every document with a leaked passage.  Those
documents are then matched window by window, which extends each hit to its
full length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.llm.tables import cut, read_table, small

#: Words in a row that count as leaked. A shorter item counts as a whole.
WINDOW = 10
#: Words of a fingerprint; one of every WINDOW - GRAM + 1 neighbours is kept.
GRAM = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _each(n: Column, make: Callable[[Column], Column]) -> Column:
    """make(1) to make(n) as an array; empty if n is below 1."""
    return F.transform(F.slice(F.sequence(F.lit(0), F.greatest(n, F.lit(0))), 2, F.greatest(n, F.lit(0))), make)


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; A to Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def grams_of(words: Column, length: int) -> Column:
    """Hash of every ``length`` words in a row."""
    return _each(F.size(words) - (length - 1), lambda i: F.xxhash64(F.slice(words, i, F.lit(length))))


def fingerprints_of(words: Column, short: list[int]) -> Column:
    """Winnowed fingerprints, and all n-grams of the ``short`` lengths."""
    width = WINDOW - GRAM + 1
    kept = _with(grams_of(words, GRAM), lambda g: _each(F.size(g) - (width - 1), lambda i: F.array_min(F.slice(g, i, F.lit(width)))))
    return F.array_distinct(F.concat(kept, *(grams_of(words, n) for n in short)))


def _windows_at(words: Column, length: int) -> Column:
    """Every window of ``length`` words with its position."""
    return _with(grams_of(words, length), lambda grams: F.transform(
        grams, lambda window, i: F.struct(F.lit(length).alias("length"), i.alias("pos"), window.alias("window"))))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of every document belong to a benchmark passage.

    Returns doc_id, text_key (a hash of the text), n_words, n_hit (words inside
    a shared window), items (ids of the items concerned, sorted as strings) and
    contaminated.  A window is WINDOW words in a row of an item, or all words
    of a shorter item.  Null and empty texts have no words; equal rows get
    equal results.
    """
    # joins go by a hash of the id, as a null id equals none
    docs = docs.select("doc_id", F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = cut(items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))))
    short = sorted(r.length for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect())

    windows = F.lit(None)
    for length in [*short, WINDOW]:
        windows = F.when(F.col("length") == length, grams_of(F.col("words"), length)).otherwise(windows)
    windows = cut(items.select("item_id", "length", F.explode(windows).alias("window")).distinct())
    marks = F.when(F.col("length") == WINDOW, fingerprints_of(F.col("words"), [])).otherwise(F.array(F.xxhash64("words")))
    marks = small(items.select(F.explode(marks).alias("mark")).distinct().withColumn("found", F.lit(1)))

    # one row for each document again right after the join, before any shuffle
    seen = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "id_key", "text_key", _with(
        words_of(F.col("text")), lambda w: F.struct(F.size(w).alias("n"), fingerprints_of(w, short).alias("marks"))).alias("of"))
    seen = seen.select("row", "doc_id", "id_key", "text_key", F.col("of.n").alias("n_words"), F.explode_outer("of.marks").alias("mark"))
    seen = cut(seen.join(marks, "mark", "left").groupBy("row", "doc_id", "id_key", "text_key", "n_words").agg(F.max("found").alias("found")).drop("row"))

    suspects = small(seen.where("found = 1").select("id_key", "text_key").distinct())
    looked_up = lambda w: F.concat(*(_windows_at(w, n) for n in [*short, WINDOW]))
    spans = docs.join(suspects, ["id_key", "text_key"], "left_semi").select(
        "id_key", "text_key", F.explode_outer(_with(words_of(F.col("text")), looked_up)).alias("at")).select("id_key", "text_key", "at.*")
    hits = spans.join(small(windows.select("length", "window").distinct()), ["length", "window"])
    covered = F.flatten(F.transform(F.collect_set(F.struct("pos", "length")), lambda s: F.sequence(s.pos, s.pos + s.length - 1)))
    hits = cut(hits.groupBy("id_key", "text_key").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.collect_set(F.struct("length", "window")).alias("windows")))
    named = (hits.select("id_key", "text_key", F.explode("windows").alias("w")).select("id_key", "text_key", "w.*")
             .join(windows, ["length", "window"]).groupBy("id_key", "text_key")
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (seen.join(hits.drop("windows"), ["id_key", "text_key"], "left").join(named, ["id_key", "text_key"], "left")
            .select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated")))


def find_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
