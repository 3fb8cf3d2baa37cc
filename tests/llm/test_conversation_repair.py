import hashlib
import itertools
import random
import re

import pytest

from shopcube.llm import conversation_repair
from shopcube.llm.conversation_repair import Texts, audit_conversations, repair_turns

COLUMNS = "conv_id long, turn long, role string, text string, audit string"


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        shown = re.sub(r"[ \t-\r]", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def all_edits(turns, faults):
    """Cost, letters and result of every way to edit the turns, with up to two inserts at each place."""
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    each = []
    for (_, role, text), fault in zip(turns, faults):
        ways = [(2, "D", [])]
        if fault in (None, "truncated"):
            more = 5 * (fault == "truncated")
            ways += [(more, "K", [(role, text)])] + [(1 + more, "R", [(name, text)]) for name in ("user", "assistant")]
        each.append([(5 * len(new) + cost, "I" * len(new) + edit, [(name, "") for name in new] + kept) for new in inserts for cost, edit, kept in ways])
    each.append([(5 * len(new), "I" * len(new), [(name, "") for name in new]) for new in inserts])
    for way in itertools.product(*each):
        result = [row for _, _, rows in way for row in rows]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in result)):
            yield sum(cost for cost, _, _ in way), "".join(letters for _, letters, _ in way), "\n".join(f"{r}:{t}" for r, t in result)


def by_hand(turns):
    turns = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    turns.sort(key=lambda row: (row[0] is not None, row))
    faults, numbers = faults_of(turns), {turn for turn, _, _ in turns if turn is not None}
    cost, audit, text = min(all_edits(turns, faults))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def conversations():
    # made up for the test
    rng = random.Random(3)
    texts = ["Yes.", "No!", "cut off", " ", "", "Why? \n", None]
    out = {}
    for i in range(120):
        out[i] = [(None if rng.random() < 0.05 else turn + (rng.random() < 0.1), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                   f"{turn}." if rng.random() < 0.5 else rng.choice(texts)) for turn in range(rng.choice([1, 2, 3, 3, 3, 3, 3, 4] if i < 40 else [2, 3]))]
    return out | {None: [(0, "user", "Hello."), (1, "assistant", "Hello.")], 2**60 + 1: [(0, "", "?"), (0, "", "?")]}


@pytest.fixture(scope="module")
def expected():
    return {i: by_hand(turns) for i, turns in conversations().items()}


def test_edits_equal_the_best_of_all_ways(spark, expected):
    rows = spark.createDataFrame([(i, *turn, "x") for i, turns in conversations().items() for turn in turns], COLUMNS).repartition(3)
    assert {r.conv_id: tuple(r)[1:] for r in audit_conversations(rows).collect()} == expected


def test_edits_settled_after_every_turn_are_the_same(monkeypatch, expected):
    monkeypatch.setattr(conversation_repair, "SETTLE", 1)
    for i, turns in conversations().items():
        turns = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in turns]
        repair, edits = conversation_repair.Repair(), []
        for turn in sorted(turns, key=lambda row: (row[0] is not None, row)):
            edits += repair.turn(*turn)
        assert "".join(edit[1] for edit in [*edits, *repair.end()]) == expected[i][6]


def test_long_conversations_settle_on_the_way(spark):
    turns = [(i, "assistant" if i % 2 else "user", f"{i}{'.' if i % 7 else ''}") for i in range(5000)]
    rows = repair_turns(spark.createDataFrame([(1, *turn, None) for turn in turns], COLUMNS)).collect()
    assert [r.turn for r in rows if r.edit != "I"] == list(range(5000))
    kept = "".join(r.role[0] for r in rows if r.edit != "D")
    assert kept == "ua" * (len(kept) // 2)


def test_order_of_texts_with_shared_beginnings_and_equal_hashes(monkeypatch):
    for modulus in (Texts._MODULUS, 2):  # modulo 2, most different texts have equal hashes
        monkeypatch.setattr(Texts, "_MODULUS", modulus)
        texts, rng, nodes = Texts(), random.Random(5), {0: ""}
        for _ in range(200):
            node, letters = rng.choice(list(nodes)), "".join(rng.choices("DIKR", k=rng.randint(1, 5)))
            nodes[texts.add(node, letters)] = nodes[node] + letters
        for a, b in rng.choices(list(itertools.permutations(nodes, 2)), k=3000):
            assert texts.spell(a) == nodes[a]
            assert texts.before(a, b) == (nodes[a] < nodes[b])


def test_no_conversations(spark):
    assert audit_conversations(spark.createDataFrame([], COLUMNS)).count() == 0
