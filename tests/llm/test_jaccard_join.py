import random
import re

import numpy as np

from shopcube.llm import jaccard_join as near
from shopcube.llm.components import connected_components


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    sets = [grams(t) for t in texts]
    n = len(texts)
    like = lambda i, j: texts[i] == texts[j] or bool(sets[i] | sets[j]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9
    links = [[j for j in range(n) if j != i and like(i, j)] for i in range(n)]
    classes = list(range(n))
    for _ in range(n):
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(n)]
    return [(i, classes[i], len(links[i]), len({texts[j] for j in links[i]} - {texts[i]})) for i in range(n)]


def corpus(draw, n):
    vocabulary = [f"w{i}" for i in range(500)]
    bases = [[draw.choice(vocabulary) for _ in range(draw.choice([3, 6, 40, 150]))] for _ in range(12)]
    texts = [None, None, "", "", "...", "one", "One!", "a b c", "a b  C"]
    for _ in range(n):
        words = list(draw.choice(bases))
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        texts.append(" ".join(words))
    return texts


def test_links_and_classes_equal_brute_force(spark, monkeypatch):
    texts = corpus(random.Random(3), 150)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, doc int")
    expected = brute(texts)
    assert sorted(map(tuple, near.near_duplicates(docs).collect())) == expected
    monkeypatch.setattr(near, "TASK_TEXTS", 10)  # groups are then split over several tasks
    assert sorted(map(tuple, near.near_duplicates(docs).collect())) == expected
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_rarely_dropped():
    draw = np.random.default_rng(1)
    for r in range(1, near.ROUNDS + 1):
        n = near.STEP * r
        assert (draw.binomial(n, 0.8, 200_000) < near.fewest_matches(n)).mean() < 1e-4
        assert near.fewest_matches(n) > 0.3 * n


def test_components(spark):
    draw = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(60)] + [(5, 5)]
    low = {x: x for e in edges for x in e if e[0] != e[1]}
    for _ in range(len(low)):
        for a, b in edges:
            if a != b:
                low[a] = low[b] = min(low[a], low[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == low and len(got) == len(low)
