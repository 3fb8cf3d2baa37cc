import hashlib

from shopcube.llm import spot_signatures as spots


def test_neighbours_edits_and_likeness(spark):
    texts = {i: f"the word{i} runs to place{i} and sees the house{i % 7} of mr{i} x{i}. " * (i % 5) for i in range(0, 900, 3)}
    texts |= {12: None, 15: "", 18: "###", 21: "one"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, block string")
    rows = {r.doc_id: r for r in spots.fingerprint_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    by_text = {}
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = texts[i] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        row = rows[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        sets = [{f[k:k + 8] for k in range(0, len(f), 8)} for f in (row.fingerprint, row.edited_fingerprint, rows[after].fingerprint)]
        near = [len(sets[0] & s) / len(sets[0] | s) if sets[0] | s else 1.0 for s in sets[1:]]
        assert [row.near_edited, row.near_next] == near
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert bool(text) == bool(row.fingerprint)


def test_a_far_off_id_leaves_the_blocks_even(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(spots, "in_small_batches", lambda rows: seen.append(rows) or rows)
    docs = spark.range(2000).selectExpr("if(id = 0, 1000000000000000, id) doc_id", "concat('the cat sat ', id) text")
    assert spots.fingerprint_with_edits(docs).count() == 2000
    sizes = [r["count"] for r in seen[0].where("not guest").groupBy("block").count().collect()]
    assert len(sizes) > 50 and max(sizes) < 3 * 2000 / len(sizes)


def test_texts_that_share_their_few_chains_differ():
    for chains in (1, 5):
        shared = " ".join(f"the cat{i} sat{i}" for i in range(chains))
        one, other = ((" ".join([shared, *(f"{name}{i}" for i in range(60))])).encode() for name in ("red", "blue"))
        assert spots.likeness(spots.signatures([one]), spots.signatures([other]), 1)[0] < 0.5
        assert spots.likeness(spots.signatures([one]), spots.signatures([one]), 1)[0] == 1


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(None, "the cat sat on a mat")], "doc_id long, text string")
    assert [r.near_next for r in spots.fingerprint_with_edits(docs).collect()] == [1.0]
    assert spots.fingerprint_with_edits(docs.limit(0)).count() == 0


def test_near_pairs_equal_brute_force(spark):
    base = [f"{i:08x}" for i in range(1, 60)]
    sets = {k: base[k % 9:50 + k % 7] + [f"{1000 + k * j:08x}" for j in range(k % 11)] for k in range(40)}
    sets[40] = sets[3]
    expected = set()
    for a in sets:
        for b in sets:
            x, y = set(sets[a]), set(sets[b])
            if a < b < 40 and x != y and len(x & y) / len(x | y) >= 0.8:
                expected.add((a, b))
    rows = spark.createDataFrame([(k, "".join(sorted(set(s)))) for k, s in sets.items()] + [(99, "")], "doc_id long, fingerprint string")
    lowest = {}
    for k, s in sorted(sets.items()):
        lowest.setdefault("".join(sorted(set(s))), k)
    expected = {(a, b) for a, b in expected if a in lowest.values() and b in lowest.values()}
    assert {(r.doc_a, r.doc_b) for r in spots.near_pairs(rows).collect()} == expected and expected
