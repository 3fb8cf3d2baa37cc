"""The cheapest edits that give every conversation a sound order of speakers.

A sound conversation has an optional system turn and then user and assistant in
turns, each user answered.  Keeping a turn is free; giving it to the other speaker
costs 1, deleting it 2, inserting an empty turn 5, and leaving a truncated turn in
place 5.  Blank and repeated turns must be deleted.

One task reads a conversation in order and keeps, for each speaker that the repaired
turns so far may end with, the cheapest edits that lead there.  These edit texts
(``K``, ``R``, ``D``, ``I``) share their beginnings as linked nodes.  Of equally cheap
ones the first in ASCII order wins; their first difference is found by jumps over
powers of two and rolling hashes.  As soon as all candidates agree on how the text
begins, the turns edited by that part are handed on, so a long conversation is not
held in memory.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.llm.tables import in_small_batches

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5
#: Turns read before a task looks for edits that are settled.
SETTLE = 1000
_SPACE = " \t\n\v\f\r"
#: What the repaired turns end with: nothing yet, or this speaker's initial.
_NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
_NAMES = {"u": "user", "a": "assistant"}
EDITS = "conv_id long, turn long, edit string, fault string, old_role string, role string, text string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Texts:
    """Texts that share their beginnings: a node is its parent's text and a letter."""

    _MODULUS, _BASE = (1 << 61) - 1, 1_000_003

    def __init__(self) -> None:
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.up: list[list[int]] = [[]]  # the ancestors 1, 2, 4, ... letters back

    def add(self, node: int, letters: str) -> int:
        for letter in letters:
            up, k = [node], 0
            while k < len(self.up[up[k]]):
                up.append(self.up[up[k]][k])
                k += 1
            self.hashes.append((self.hashes[node] * self._BASE + ord(letter)) % self._MODULUS)
            self.depths.append(self.depths[node] + 1)
            self.letters.append(letter)
            self.up.append(up)
            node = len(self.up) - 1
        return node

    def spell(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def same(self, a: int, b: int) -> bool:
        """Whether two nodes of equal depth have one text; equal hashes are verified."""
        if self.hashes[a] != self.hashes[b]:
            return False
        while a != b and self.letters[a] == self.letters[b]:
            a, b = self.up[a][0], self.up[b][0]
        return a == b

    def _cut(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.up[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the text of ``a`` comes before that of ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._cut(a, depth), self._cut(b, depth)
        if self.same(x, y):
            return self.depths[a] < self.depths[b]
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and not self.same(self.up[x][k], self.up[y][k]):
                x, y = self.up[x][k], self.up[y][k]
        return self.letters[x] < self.letters[y]


class Repair:
    """The edits of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self._texts = Texts()
        self._best = {"": (0, 0)}  # by last speaker: cost and edits so far
        self._seen: set[bytes] = set()
        self._turns: list[tuple] = []  # turns whose edit is open
        self._last, self._wait = "", SETTLE

    def _fault(self, role: str, text: str) -> str | None:
        key = xxhash.xxh3_128_digest(f"{len(role)} {role}{text}")
        said, shown = key in self._seen, text.strip(_SPACE)
        self._seen.add(key)
        return "blank" if not shown else "duplicate" if said else None if shown[-1] in ".!?" else "truncated"

    def _choose(self, options: dict[str, list[tuple[int, int, str]]]) -> dict[str, tuple[int, int]]:
        best = {}
        for last, found in options.items():
            least = min(cost for cost, _, _ in found)
            first, *others = (self._texts.add(node, letters) for cost, node, letters in found if cost == least)
            for node in others:
                first = node if self._texts.before(node, first) else first
            best[last] = least, first
        return best

    def turn(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """Take the next turn; gives back edits that are settled."""
        fault, initial = self._fault(role, text), role[:1]
        self._turns.append((turn, fault, role, text))
        options: dict[str, list[tuple[int, int, str]]] = {}
        for last, (cost, node) in self._best.items():
            options.setdefault(last, []).append((cost + COSTS["D"], node, "D"))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED if fault else 0
            # one inserted turn before this one may pay off, never two
            for cost, last, inserted in ((cost, last, ""), (cost + COSTS["I"], _NEXT[last], "I")):
                if initial == _NEXT[last] or (initial == "s" and last == ""):
                    options.setdefault(initial, []).append((cost, node, inserted + "K"))
                if initial != _NEXT[last]:
                    options.setdefault(_NEXT[last], []).append((cost + COSTS["R"], node, inserted + "R"))
        self._best = self._choose(options)
        if len(self._turns) >= self._wait:
            texts = {last: self._texts.spell(node) for last, (_, node) in self._best.items()}
            settled = os.path.commonprefix(list(texts.values())).rstrip("I")
            self._texts = Texts()
            self._best = {last: (self._best[last][0], self._texts.add(0, text[len(settled):])) for last, text in texts.items()}
            yield from self._apply(settled)
            self._wait = SETTLE + 2 * len(self._turns)

    def end(self) -> Iterator[tuple]:
        """All edits that are still open."""
        ends = {"": "", "a": "", "u": "I", "s": "II"}
        found = [(cost + COSTS["I"] * len(ends[last]), node, ends[last]) for last, (cost, node) in self._best.items()]
        yield from self._apply(self._texts.spell(self._choose({"": found})[""][1]))

    def _apply(self, edits: str) -> Iterator[tuple]:
        turns = iter(self._turns)
        for edit in edits:
            turn, fault, old_role, text = (None, None, None, "") if edit == "I" else next(turns)
            role = old_role if edit in "KD" else _NAMES[_NEXT[self._last]]
            if edit != "D":
                self._last = role[0]
            yield turn, edit, fault, old_role, role, text
        self._turns = list(turns)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _streamed(rows_of: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(rows_of(_rows(batches)), _arrow(ddl))
    return run


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order: conv_id, turn, ``edit``, ``fault``
    (blank, duplicate, truncated or null), the old and the new role, and the text.

    ``K`` keeps a turn, ``R`` gives it to the other speaker, ``D`` deletes it and ``I``
    inserts an empty one (no turn, fault or old role).  Turns are taken by number, nulls
    first, and of equal numbers by role, then text.  A role counts by its first letter:
    s, u, a, or another that cannot be kept.  A null role or text is one space, and rows
    without a conv_id are one conversation.

    The edits of a conversation are neighbours in one partition."""

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, repair = None, None
        for conv_id, turn, role, text in rows:
            if repair is None or conv_id != current:
                if repair:
                    yield from ((current, *edit) for edit in repair.end())
                current, repair = conv_id, Repair()
            yield from ((current, *edit) for edit in repair.turn(turn, role, text))
        if repair:
            yield from ((current, *edit) for edit in repair.end())

    space = F.lit(" ")
    rows = in_small_batches(turns).select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                          F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_streamed(repaired, EDITS), EDITS)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``, see REPORT: numbers missing between
    its turns, turns by fault, neighbours whose roles may not follow each other, the cost
    and letters of its edits, and a digest of the repaired turns, a ``role:text`` line each."""

    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, audit = None, None
        for conv_id, *edit in rows:
            if audit is None or conv_id != current:
                if audit:
                    yield (current, *audit.row())
                current, audit = conv_id, _Audit()
            audit.add(*edit)
        if audit:
            yield (current, *audit.row())

    return repair_turns(turns).mapInArrow(_streamed(report, REPORT), REPORT)


class _Audit:
    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        self.edits, self.digest, self.first_line = [], hashlib.sha256(), True
        self.lowest = self.turn = self.role = None
        self.turns = self.illegal = self.cost = 0

    def add(self, turn: int | None, edit: str, fault: str | None, old_role: str | None, role: str, text: str) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role[:1]
            if turn is not None and turn != self.turn:
                self.lowest = turn if self.lowest is None else self.lowest
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.digest.update(("" if self.first_line else "\n").encode() + f"{role}:{text}".encode())
            self.first_line = False

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.lowest + 1 - self.turns
        faults = self.faults["blank"], self.faults["duplicate"], self.faults["truncated"]
        return gaps, *faults, self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()
