import random

import numpy as np
from itertools import product

from shopcube.llm import toxicity
from shopcube.llm.words import hash_words


def test_marginals_equal_the_sum_over_all_taggings():
    draw = np.random.default_rng(3)
    field = toxicity.ToxicField(np.arange(50, dtype=np.uint64), draw.normal(size=51), draw.normal(size=(2, 2)))
    lengths = np.array([1, 5, 3])
    starts, places = np.array([0, 1, 6]), draw.integers(0, 51, 9)
    got, pairs = field.marginals(places, starts, lengths)
    expected, expected_pairs = np.zeros(9), np.zeros((2, 2))
    for s, n in zip(starts, lengths):
        total, ones, steps = 0.0, np.zeros(n), np.zeros((2, 2))
        for tags in product((0, 1), repeat=n):
            score = np.exp(sum(field.weights[b] for b, t in zip(places[s:s + n], tags) if t) + sum(field.steps[a, b] for a, b in zip(tags, tags[1:])))
            total += score
            ones += score * np.array(tags)
            for a, b in zip(tags, tags[1:]):
                steps[a, b] += score
        expected[s:s + n] = ones / total
        expected_pairs += steps / total
    assert np.allclose(got, expected) and np.allclose(pairs, expected_pairs)


def test_stretches_of_long_texts_do_not_change_marginals(monkeypatch):
    draw = np.random.default_rng(4)
    words = hash_words([b" ".join(b"%d" % draw.integers(300) for _ in range(n)) for n in (3000, 0, 7, 600)])
    known = np.unique(words.hashes)[::2]
    field = toxicity.ToxicField(known, draw.normal(size=len(known) + 1), np.array([[0.5, -1], [-1, 1.0]]))
    cut = toxicity.token_probabilities(field, words)
    monkeypatch.setattr(toxicity, "STRETCH", 10_000)
    assert np.allclose(cut, toxicity.token_probabilities(field, words), atol=1e-6)


def test_toxic_words_are_learned_and_located(spark):
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    # "foo" and "bar" stand for insults in these made-up texts
    make = lambda toxic: " ".join(draw.choice(["foo", "bar"]) if toxic and k in (5, 9) else draw.choice(vocabulary) for k in range(30))
    labels = [int(i % 5 == 0) for i in range(400)]
    texts = [make(t) for t in labels]
    field = toxicity.learn(texts[:300], np.array(labels[:300]))
    rows = [(i, t, 0.5) for i, t in enumerate(texts)] + [(900, None, 0.0), (901, "", 0.0), (902, "é foo é", 0.0)]
    got = {r.doc_id: r for r in toxicity.score_documents(spark.createDataFrame(rows, "doc_id long, text string, score double"), field).collect()}
    assert all((got[i].score >= toxicity.TOXIC) == bool(labels[i]) for i in range(300, 400))
    assert [got[i].score for i in (900, 901)] == [0, 0]
    assert [(s.start, s.end) for s in got[902].spans] == [(2, 5)]


def test_only_words_of_several_toxic_documents_count():
    draw = random.Random(2)
    plain = lambda n: " ".join(f"w{draw.randrange(400)}" for _ in range(n))
    # "foo" stands for an insult; "once" is a plain word that one toxic text repeats
    texts = [plain(30) + (" foo " + plain(3) if i % 5 == 0 else "") for i in range(300)]
    texts[0] += "".join(f" once {plain(1)}" for _ in range(40))
    field = toxicity.learn(texts, np.array([int(i % 5 == 0) for i in range(300)]))
    best = lambda text: toxicity.token_probabilities(field, hash_words([text])).max()
    assert best(b"w1 foo w2") > 0.9
    assert best(b"w1 once w2") < 0.1
    # none of many new words is taken for a known one
    assert best(" ".join(f"new{i}" for i in range(200_000)).encode()) < 0.1


def test_texts_without_words_teach_nothing():
    field = toxicity.learn(["", "..."], np.array([1, 0]))
    assert toxicity.token_probabilities(field, hash_words([b"any word"])).max() < 0.1


def test_held_out_documents(spark, mid_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    rows = [r for r in toxicity.score_toxicity_job(spark, mid_dir).collect() if r.held_out and r.doc_id in labels]
    toxic, clean = ([r.predicted for r in rows if labels[r.doc_id] == k] for k in (1, 0))
    assert sum(toxic) > 0.6 * len(toxic) and sum(clean) < 0.03 * len(clean)
