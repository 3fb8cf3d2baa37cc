"""Words and word sequences of many texts as 64-bit hashes, without a Python
loop over words.

A batch of texts is handled as one byte array.  Words are maximal runs of the
bytes that a 256-entry table marks; a word's hash is a polynomial over its
bytes, and a sequence's hash a polynomial over its words' hashes, both modulo
2**64, so any run can be hashed by subtracting two running sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed in blocks of about this many bytes, which bounds memory.
BLOCK_BYTES = 1 << 18

_bytes = np.arange(256)
#: ASCII digits, letters and every non-ASCII character; ASCII letters lowered.
LETTERS = ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 65) & (_bytes <= 90)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
#: Everything between ASCII white space, unchanged.
VISIBLE = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that similar inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run values[start:end]."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of a block of texts: ``hashes`` of all words in order, text
    ``i`` owning words ``bounds[i]`` to ``bounds[i + 1]``, and each word's
    first and last byte (exclusive) in its own text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sequences(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on.  Entries that would
        run past the last word of the block are left out; those that run into
        the next text are there, see ``inside``."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        starts = np.arange(n)
        return _runs(self.hashes, starts, starts + length)

    def inside(self, length: int) -> np.ndarray:
        """Whether ``length`` words from each word on belong to one text."""
        n = max(0, len(self.hashes) - length + 1)
        ends = np.repeat(self.bounds[1:], self.counts())[:n]
        return np.arange(n) + length <= ends


def hash_words(texts: list[bytes], kind: np.ndarray = LETTERS) -> Words:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    marked = np.zeros(len(data) + 1, np.int8)
    marked[1:] = kind[data]
    edges = np.diff(marked)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    hashes = _runs((_LOWER if kind is LETTERS else _CODES)[data], starts, ends)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    bounds = np.searchsorted(starts, begins)
    own = np.repeat(begins[:-1], np.diff(bounds))
    return Words(hashes, bounds, starts - own, ends - own)


def blocks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Encoded texts in blocks of about BLOCK_BYTES, each with the position of
    its first text; null is an empty text."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if block and size + len(data) > BLOCK_BYTES:
            yield first, block
            first, block, size = i, [], 0
        block.append(data)
        size += len(data)
    if block:
        yield first, block
