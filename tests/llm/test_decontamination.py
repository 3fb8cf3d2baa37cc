import random
import re

from shopcube.llm import decontamination as leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute(text, items):
    w, hit, found = words(text), set(), set()
    for item, passage in items:
        p = words(passage)
        n = min(10, len(p))
        for i in range(len(p) - n + 1 if n else 0):
            for j in range(len(w) - n + 1):
                if w[j:j + n] == p[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def check(spark, items):
    draw = random.Random(4)
    vocabulary = ["Aa", "b9", "É", "é", "the", "x_y", "do"]
    passages = [p or "" for _, p in items]
    texts = [None, "", "...", "short one", "Short, ONE!"]
    for _ in range(120):
        leak = draw.choice(passages).split()
        k = draw.randrange(len(leak) + 1)
        noise = lambda: [draw.choice(vocabulary) for _ in range(draw.randrange(30))]
        texts.append(draw.choice([" ", ", ", "\n"]).join(noise() + leak[k:k + draw.randrange(8, 14)] + noise() + leak[:draw.randrange(12)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = sorted(leaks.find_contamination(docs.selectExpr("*", "1 words", "2 length"), table).collect())
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == [brute(t, items) for t in texts]
    assert any(r.contaminated for r in rows) and all(r.contaminated == (r.n_hit > 0) for r in rows)


def test_equals_brute_force(spark):
    draw = random.Random(9)
    long = [(i, " ".join(f"w{draw.randrange(60)}" for _ in range(draw.randrange(10, 40)))) for i in range(12)]
    check(spark, long + [(100, long[3][1]), (7, None), (8, "")])


def test_short_items_count_as_a_whole(spark):
    check(spark, [(1, "short one"), (2, "one two three four five six seven eight nine"), (3, " ".join(map(str, range(14)))), (11, "é")])


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(12)))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "x"), (None, text)], "doc_id long, text string")
    items = spark.createDataFrame([(5, text)], "item_id long, text string")
    assert sorted(r.n_hit for r in leaks.find_contamination(docs.where("doc_id = 1"), items).collect()) == [0, 12, 12]
    assert leaks.find_contamination(docs.limit(0), items).count() == 0
    assert not any(r.contaminated for r in leaks.find_contamination(docs, items.limit(0)).collect())
