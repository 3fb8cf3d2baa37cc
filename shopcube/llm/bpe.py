"""Byte-level BPE encoding and decoding through a table of distinct words.

BPE never merges across words, so a text's ids are its words' ids in order.
Spark splits all texts and counts the distinct words; each frequent word is
encoded once, and texts take their words' ids by position from that table.
Decoding looks each id up in the table of pieces that every task holds.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.llm.tables import in_small_batches, read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The table that every task gets holds this many of the most frequent words,
#: whatever the corpus. Rarer words are encoded by the task that meets them.
TABLE_WORDS = 100_000
#: A space before one of these characters always starts a new BPE word, so a
#: text can be cut there without changing its ids.
_STARTS = "[!-~\u00a1-\u167f\u3001-\ud7ff]"
_CUT = f" (?={_STARTS})"
_cut, _other_space = re.compile(_CUT), re.compile(f" (?!{_STARTS})")
#: Longer words are encoded where they occur and not kept.
KEPT_LENGTH = 64


class Vocabulary(dict):
    """Ids by word, as the bytes of 32-bit integers; a word not seen yet is
    encoded when it is looked up."""

    #: Words kept besides the shared table, per Python worker.
    KEPT = 100_000

    def __init__(self, content: str, table: dict[str, bytes] | None = None):
        import tiktoken

        super().__init__(table or {})
        self._content = content
        parsed = json.loads(content)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items() if piece not in special}
        self.pieces = {i: piece for piece, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        self._special = [s for s in special]
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._room = len(self) + self.KEPT

    def __reduce__(self) -> tuple:
        # a Python worker that gets a shared vocabulary sets up its own, once
        return Vocabulary, (self._content, dict(self))

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode(text, allowed_special="all"), np.int32).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) < self._room and len(word) <= KEPT_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self._special):  # a special token may hold a cut
            return np.frombuffer(self._encode(text), np.int32)
        if _other_space.search(text):
            first, *rest = _cut.split(text)
        else:
            first, *rest = text.split(" ")
        return np.frombuffer(self[first] + b"".join(map(self.__getitem__, map(" ".__add__, rest))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, limit: int = TABLE_WORDS) -> DataFrame:
    """The ``limit`` most frequent distinct words of all texts, with counts."""
    words = F.explode(F.split("text", _CUT))
    return (docs.select(words.alias("word")).where(F.length("word") <= KEPT_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
            .where("n > 1").orderBy(F.desc("n"), "word").limit(limit))


def share_vocabulary(docs: DataFrame, vocabulary_path: str, limit: int = TABLE_WORDS) -> Broadcast:
    """Encode the most frequent words of ``docs`` once and give the table to all tasks."""
    with open(vocabulary_path, encoding="utf-8") as f:
        content = f.read()
    one_by_one = Vocabulary(content)
    words = (" " + row.word for row in frequent_words(docs, limit).toLocalIterator())
    return docs.sparkSession.sparkContext.broadcast(Vocabulary(content, {word: one_by_one[word] for word in words}))


def encode_documents(docs: DataFrame, vocabulary_path: str, decode: bool = False) -> DataFrame:
    """Token ids of every whole text: doc_id, ids and, if asked for, ``decoded``,
    the text that the ids give back.

    Ids are those of the tokenizers library for the same file without added
    special tokens; a special token's own string in a text is that token.
    Null and empty texts have no ids.
    """
    shared = share_vocabulary(docs, vocabulary_path)

    @F.pandas_udf("ids array<int>, decoded string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        vocabulary = shared.value
        ids = [vocabulary.encode(text) if text else np.zeros(0, np.int32) for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [vocabulary.decode(i) for i in ids] if decode else None})

    out = in_small_batches(docs).select("doc_id", encoded("text").alias("of")).select("doc_id", "of.*")
    return out if decode else out.drop("decoded")


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    coded = encode_documents(read_table(spark, tables_dir, "documents"), path, decode=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
