import random
import re
from collections import Counter

from shopcube.llm import substring_dedup as dedup


def brute(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    n = dedup.LENGTH
    counts = Counter(tuple(w[i:i + n]) for w in words for i in range(len(w) - n + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - n + 1) if counts[tuple(w[i:i + n])] > 1 for j in range(i, i + n)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_equals_brute_force(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", " x", "a\x1cb", "-"]
    make = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passages = [make(n) for n in (33, 34, 35, 36, 60, 200)]
    texts = [None, "", " \t\n", "same " * 34, "same " * 36, "x y " * 40]
    for _ in range(120):
        parts = [make(draw.randrange(0, 90)), draw.choice(passages), make(draw.randrange(0, 50)), draw.choice(passages)]
        texts.append(draw.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += texts[10:14]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    rows = sorted(dedup.remove_repeats(docs.selectExpr("*", "1 row", "2 positions")).collect())
    assert [(r.n_words, r.n_removed, r.kept) for r in rows] == brute(texts)
    assert dedup.remove_repeats(docs.limit(0)).count() == 0


def test_rows_with_one_id(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in dedup.remove_repeats(docs).collect()) == [(0, 0), (2, 0), (40, 40), (40, 40)]
