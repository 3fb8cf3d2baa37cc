import json
import os

from tokenizers import Tokenizer

from shopcube.llm import bpe

ODD = ["", None, " ", "  two  spaces ", "tab\t and\n newline \n\n end\n", "it's 12³ ½ año x   y", "漢字 かな　 z", "🙂 🙂‍ x",
       "a<|endoftext|> b", "\x1c \x85 \x1f a", " ́x", "the the the", "x" * 5000, "The  cat's  'll 'LL", "и это  текст \u1680 x", "ده نص ده نص", "漢字 漢字 、 漢"]


def test_ids_and_decoding_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, path, decode=True).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert list(rows[i].ids) == ids, text
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False), text
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_stored_texts_equal_the_library(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    library = Tokenizer.from_file(path)
    for row in bpe.encode_documents(docs, path).collect():
        assert list(row.ids) == library.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_two_vocabularies_take_turns(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    with open(path, encoding="utf-8") as f:
        other = json.load(f)
    pieces = other["model"]["vocab"]
    pieces["a"], pieces["b"] = pieces["b"], pieces["a"]  # a second vocabulary, made up for the test
    (tmp_path / "other.json").write_text(json.dumps(other))
    docs = spark.createDataFrame([(1, "a a"), (2, "a b")], "doc_id long, text string").repartition(1)
    ids = [[list(r.ids) for r in sorted(bpe.encode_documents(docs, str(p)).collect())] for p in (path, tmp_path / "other.json") * 3]
    assert ids[0] != ids[1] and ids == ids[:2] * 3
