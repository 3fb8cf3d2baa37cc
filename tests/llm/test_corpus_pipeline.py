import os

from tokenizers import Tokenizer

import corpus_pipeline


def test_every_stage_acts_and_clean_documents_stay(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{mid_dir}/benchmark.parquet").first().text
    clean = docs.where("length(text) > 3000").first().text.split()[:300]
    text = " ".join(clean[::-1])
    # made up for this test: a clean text, copies, a leak, an address and noise
    rows = [(5_000, text), (5_001, text), (5_002, text + " ende"), (5_003, " ".join(clean[::2]) + " " + benchmark),
            (5_004, "Ich und der Hund sind a.b@mail.example oder"), (5_005, "123 456"), (5_006, None)]
    docs = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        out = stage(spark, docs, mid_dir)
        docs = spark.createDataFrame(out.collect(), out.schema)
        seen.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "encoding" or docs.columns == columns
        if name == "personal_data":
            assert docs.where("doc_id = 5004").first().text == "Ich und der Hund sind <email> oder"
            texts = {r.doc_id: r.text for r in docs.collect()}
    made = [{i for i in s if i >= 5_000} for s in seen]
    assert made == [{5000, 5001, 5002, 5003, 5004}, {5000, 5003, 5004}, {5000, 5004}, {5000, 5004}, {5000, 5004}]
    assert len(seen[0]) > 990 and len(seen[-1]) > 700
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in docs.limit(40).collect():
        assert library.decode(list(row.ids), skip_special_tokens=False) == texts[row.doc_id]


def test_null_and_repeated_ids_lose_no_text(spark, small_dir):
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    # made-up texts: four different ones, a copy and two leaks
    own = [" ".join(f"{name}{i}" for i in range(40)) for name in ("red", "blue", "green", "grey")]
    rows = [(None, own[0]), (None, own[1]), (7, own[2]), (7, own[3]), (None, own[3]), (None, benchmark), (7, benchmark + " end of it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.keep_one_of_each_text(spark, docs, small_dir)
    assert {tuple(r) for r in once.collect()} >= set(rows[:4]) and once.where("text like 'grey%'").count() == 1
    clean = corpus_pipeline.drop_leaked_benchmarks(spark, docs, small_dir)
    assert sorted(r.text for r in clean.collect()) == sorted([*own, own[3]])


def test_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_dir)
        assert out.count() == 0
        docs = out if "text" in out.columns else docs
