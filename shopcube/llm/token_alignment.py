"""Which tokens of two vocabularies cover the same bytes.

A text encoded by a byte-level BPE (A) and by a piece BPE (B) gives two rows of
byte ranges over the same bytes.  All ranges are sorted by start, and the largest
end so far is carried along: a start that reaches it begins a new group, where
tokens of both sides end together.  Tokens whose ranges overlap are links; how many
documents link two ids tells which id of B stands for an id of A.

Neither vocabulary merges across the space before a word, so no group crosses it.
A task aligns each word it meets once and puts documents together from their words.
Texts are read twice: to count the links, then to judge each document by the counts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.llm.bpe import PATTERN
from shopcube.llm.tables import cut, in_small_batches, read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of aligned words, 20 more for each word, that a task keeps.
KEPT_CHARACTERS = 8_000_000
#: Words that are aligned at once.
LEARNED_WORDS = 1_000
#: Counted links (24 bytes each) that may be copied to every task.
SHARED_LINKS = 2_000_000
#: After a character other than a space, a space before one of these begins a word.
_word = re.compile(r"(?<=[^ ]) (?=[!-~]|\w)")


def align_ranges(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two rows of tokens, given by their lengths, that cover the same bytes.

    Returns the group number of each token of A and of B, then the positions in A
    and in B of every pair of tokens that overlap."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    starts_a, starts_b = ends_a - lengths_a, ends_b - lengths_b
    starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), np.int64)
    begins[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(begins) - 1

    first = np.searchsorted(ends_b, starts_a, "right")
    counts = np.searchsorted(starts_b, ends_a, "left") - first
    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (groups[:len(lengths_a)], groups[len(lengths_a):],
            np.repeat(np.arange(len(lengths_a)), counts), np.repeat(first, counts) + steps)


class Aligner:
    """Aligns words for two vocabularies, given as the contents of their files.

    A word is taken with the space before it.  Words get numbers in the order they are met.  ``groups[w]`` is the written form of
    word w, ``links[w]`` its links as 64-bit integers (id of A in the upper half), and
    ``sizes[w]`` the numbers of its tokens in A and B, groups, links, links that are
    their A id's best, and the sum of its links' counts.  The last two come from
    ``counted``: sorted links, their counts and whether each is the best.
    Words in ``unsound`` have tokens that do not give back their bytes, and zeros."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes, counted: tuple[np.ndarray, np.ndarray, np.ndarray] | None):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self._made_of = byte_vocabulary, piece_model, counted
        parsed = json.loads(byte_vocabulary)
        special = {token["content"] for token in parsed["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in parsed["model"]["vocab"].items() if piece not in special}
        self._a = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=piece_model)
        pieces = map(self._b.id_to_piece, range(self._b.vocab_size()))
        self._bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(pieces)]
        self._lengths_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths_a[list(ranks.values())] = [*map(len, ranks)]
        self._lengths_b = np.array([*map(len, self._bytes_b)])
        # every id as text, followed by each separator
        self._written = [f"{i}{end}" for i in range(max(len(self._lengths_a), len(self._lengths_b))) for end in ",|;"]
        self._lengths_written = np.array([*map(len, self._written)])
        self._forget()

    def __reduce__(self) -> tuple:
        # a Python worker that gets a shared aligner sets up its own, once
        return Aligner, self._made_of

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._kept = 0
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.sizes = np.zeros((0, 6), np.int64)
        self.unsound: set[int] = set()
        self._new_sizes: list[np.ndarray] = []

    def _learn(self, words: list[str]) -> None:
        """Align words that may follow each other in a text, all at once."""
        text = " " + " ".join(words)
        ids_a = np.array(self._a.encode_ordinary(text), np.int64)
        ids_b = self._b.encode(text[1:], num_threads=1)  # it adds the space
        if b"".join(map(self._bytes_b.__getitem__, ids_b)) != text.encode():
            if len(words) > 1:
                for word in words:
                    self._learn([word])
                return
            self.unsound.add(len(self.groups))
            ids_a, ids_b = ids_a[:0], []
        ids_b = np.array(ids_b, np.int64)
        lengths_a, lengths_b = self._lengths_a[ids_a], self._lengths_b[ids_b]
        group_a, group_b, link_a, link_b = align_ranges(lengths_a, lengths_b)
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        word_a, word_b = (np.searchsorted(ends, np.cumsum(lengths) - lengths, "right") for lengths in (lengths_a, lengths_b))
        n = len(words)

        # the ids of both sides, group by group, each with what separates it from the next
        group, side = np.concatenate([group_a, group_b]), np.repeat([0, 1], [len(ids_a), len(ids_b)])
        order = np.lexsort((side, group))
        group, side = np.append(group[order], -1), np.append(side[order], 0)
        separator = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
        written = np.concatenate([ids_a, ids_b])[order] * 3 + separator
        joined = "".join(map(self._written.__getitem__, written.tolist()))
        cuts = np.cumsum(np.bincount(np.concatenate([word_a, word_b])[order], self._lengths_written[written], n)).astype(np.int64).tolist()
        self.groups += [joined[start:end - 1] if end > start else "" for start, end in zip([0, *cuts], cuts)]

        links, owner = (ids_a[link_a] << 32) + ids_b[link_b], word_a[link_a]
        n_links = np.bincount(owner, minlength=n)
        data, cuts = links.tobytes(), (8 * np.cumsum(n_links)).tolist()
        self.links += [data[start:end] for start, end in zip([0, *cuts], cuts)]
        best = counts = np.zeros(len(links))
        if self._made_of[2] is not None:
            known, counts, best = self._made_of[2]
            at = np.searchsorted(known, links)
            counts, best = counts[at], best[at]
        n_groups = np.bincount(word_a[np.diff(group_a, prepend=-1) > 0], minlength=n)
        sizes = [np.bincount(word_a, minlength=n), np.bincount(word_b, minlength=n), n_groups, n_links,
                 np.bincount(owner, best, n), np.bincount(owner, counts, n)]
        self._new_sizes.append(np.stack(sizes, 1).astype(np.int64))
        self._numbers.update(zip(words, range(len(self._numbers), len(self.groups))))
        self._kept += len(text) + 19 * n

    def words(self, texts: Iterable[str | None]) -> list[list[int]]:
        """The word numbers of each text, none if it is not sound; they hold until the next call."""
        if self._kept > KEPT_CHARACTERS:
            self._forget()
        split = [_word.split(text) if text else [] for text in texts]
        new, plain = set(chain.from_iterable(split)).difference(self._numbers), []
        for word in sorted(new):
            if word[0].isspace() or word[-1].isspace():  # would merge with its neighbours' spaces
                self._learn([word])
            else:
                plain.append(word)
        for start in range(0, len(plain), LEARNED_WORDS):
            self._learn(plain[start:start + LEARNED_WORDS])
        self.sizes, self._new_sizes = np.concatenate([self.sizes, *self._new_sizes]), []
        numbers = [[*map(self._numbers.__getitem__, text)] for text in split]
        return [own if self.unsound.isdisjoint(own) else [] for own in numbers] if self.unsound else numbers


def _share(spark: SparkSession, byte_path: str, piece_path: str, counted: tuple | None = None) -> Broadcast:
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        return spark.sparkContext.broadcast(Aligner(a.read(), b.read(), counted))


def count_links(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How many documents link each pair of ids anywhere: a_id, b_id, n_docs and
    ``best``, whether no other id of B is linked to a_id by more documents."""
    shared = _share(docs.sparkSession, byte_path, piece_path)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = shared.value
        for batch in batches:
            found = []
            for words in aligner.words(batch["text"]):
                if words:
                    found.append(np.unique(np.frombuffer(b"".join(map(aligner.links.__getitem__, set(words))), np.int64)))
            links, n = np.unique(np.concatenate(found), return_counts=True) if found else np.zeros((2, 0), np.int64)
            yield pd.DataFrame({"link": links, "n": n})

    pairs = in_small_batches(docs).select("text").mapInPandas(count, "link long, n long")
    counts = pairs.groupBy("link").agg(F.sum("n").alias("n_docs")).select(
        F.shiftright("link", 32).alias("a_id"), F.expr("link & 4294967295").alias("b_id"), "n_docs")
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id")))


ALIGNED = "groups string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, shared_links: int = SHARED_LINKS) -> DataFrame:
    """Align every whole text: doc_id, ``groups`` and counts.

    ``groups`` holds the ids of each group as ``a1,a2|b1``, joined by semicolons.
    ``n_best`` counts the links whose pair of ids is the best for its id of A in all
    documents (ties included), ``count_sum`` adds up the documents that hold each
    link's pair.  Special tokens' strings are plain text.  Null and empty texts, and
    those that B cannot give back byte by byte, have no tokens: an empty ``groups``
    and zeros.  Every row of ``docs`` is judged on its own, repeated ids included.

    Up to ``shared_links`` counted pairs are copied to every task; a longer table is joined.
    """
    spark = docs.sparkSession
    counts = cut(count_links(docs, byte_path, piece_path).withColumn("link", F.shiftleft("a_id", 32) + F.col("b_id")))
    counted = None
    if counts.count() <= shared_links:
        table = counts.select("link", "n_docs", "best").toArrow()
        order = np.argsort(table["link"].to_numpy())
        counted = tuple(table[name].to_numpy()[order] for name in table.column_names)
    shared, joined = _share(spark, byte_path, piece_path, counted), counted is None

    @F.pandas_udf(ALIGNED + ", links array<long>")
    def align(texts: pd.Series) -> pd.DataFrame:
        aligner = shared.value
        rows = []
        for words in aligner.words(texts):
            links = np.frombuffer(b"".join(map(aligner.links.__getitem__, words)), np.int64) if joined else None
            rows.append((";".join(map(aligner.groups.__getitem__, words)), *aligner.sizes[words].sum(0).tolist(), links))
        return pd.DataFrame(rows, columns=["groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "links"])

    out = in_small_batches(docs).select("doc_id", align("text").alias("of")).select("doc_id", "of.*")
    if not joined:
        return out.drop("links")
    out = cut(out.withColumn("row", F.monotonically_increasing_id()))
    each = out.select("row", F.explode("links").alias("link")).groupBy("row", "link").agg(F.count("*").alias("n"))
    judged = each.join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("n_docs")).alias("count_sum"))
    return out.drop("n_best", "count_sum", "links").join(judged, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def align_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's alignment and a digest of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
