import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopcube.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]
# made up for the test
TEXTS = [
    "The quick brown fox", "The quick brown fox", " leading and  double   spaces ", "  x", " ", "\n", "tab\t here\n\n  then",
    "", None, "naïve café — “quoted” 日本語のテキスト и кириллица здесь", "emoji 👩‍👩‍👧 and ½ ﬁ", "<|endoftext|> <s> </s> <0x0A>",
    "a lower ▁ block that the pieces read as a space", "unbroken" * 40, "don't we'll 12345 x=y;", "nul \x00 byte and   hard space",
]


def by_hand(texts):
    """Every token pair compared with every other, one text at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    out, docs = [], Counter()
    for text in texts:
        data, ranges_a, ranges_b = (" " + (text or "")).encode(), [], []
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        for i in ids_a:  # a token may be part of a character: measure it by its byte-level letters
            start = ranges_a[-1][1] if ranges_a else 0
            ranges_a.append((start, start + len(a.id_to_token(i))))
        assert not text or ByteLevel().decode([a.id_to_token(i) for i in ids_a]) == " " + text
        ids_b, joined = b.encode(text) if text else [], b""
        for i in ids_b:
            piece = b.id_to_piece(i)
            joined += (part := bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
            ranges_b.append((len(joined) - len(part), len(joined)))
        if joined != data:
            ids_a = ids_b = ranges_a = ranges_b = []
        links = [(x, y) for x, (s, e) in zip(ids_a, ranges_a) for y, (t, f) in zip(ids_b, ranges_b) if s < f and t < e]
        docs.update(set(links))
        ends = sorted({e for _, e in ranges_a} & {e for _, e in ranges_b})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, ranges) if last < e <= end)
                           for ids, ranges in ((ids_a, ranges_a), (ids_b, ranges_b))) for last, end in zip([0, *ends], ends)]
        out.append((";".join(groups), len(ids_a), len(ids_b), len(groups), links))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    return [(*row, len(links), sum(docs[p] == best[p[0]] for p in links), sum(docs[p] for p in links)) for *row, links in out]


@pytest.mark.parametrize("shared_links", [token_alignment.SHARED_LINKS, 3])
def test_alignment_equals_comparing_all_pairs(spark, shared_links):
    docs = spark.createDataFrame([(i // 2, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    found = token_alignment.align_documents(docs, *PATHS, shared_links=shared_links)
    assert found.columns == ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    expected = sorted((i // 2, *row) for i, row in enumerate(by_hand(TEXTS)))
    assert sorted(map(tuple, found.collect())) == expected


def test_words_are_forgotten_when_there_are_many(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "KEPT_CHARACTERS", 10)
    with open(PATHS[0], encoding="utf-8") as a, open(PATHS[1], "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read(), None)
    for text, expected in zip(TEXTS, by_hand(TEXTS)):
        [words] = aligner.words([text])
        assert ";".join(aligner.groups[w] for w in words) == expected[0]


def test_job_returns_digests_and_takes_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    rows = {r.doc_id: r for r in token_alignment.align_documents_job(spark, f"{tmp_path}/full").collect()}
    assert tuple(rows[2])[1:] == (0, 0, 0, 0, 0, 0, "")
    digest = spark.range(1).select(F.sha2(F.lit(by_hand(["one two"])[0][0]), 256)).first()[0]
    assert rows[1].groups_sha256 == digest
    assert token_alignment.align_documents_job(spark, f"{tmp_path}/none").count() == 0
