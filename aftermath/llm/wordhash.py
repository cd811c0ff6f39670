"""Word boundaries and 64-bit word hashes of whole text batches, in numpy.

Operators that compare texts by their words only need a stable number for each
word.  Working on the UTF-8 bytes of an Arrow batch yields those numbers for
every word of every text at once, without a Python object per word.  A word is
a run of characters other than the ASCII white space ``\\x20 \\x09-\\x0D``; ASCII
bytes never occur inside a longer UTF-8 character, so bytes can be tested alone.

Hashes are polynomial over the bytes (modulo 2**64, random byte codes), then
mixed.  They are the same in every process.  Two different words share a hash
with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes handled at once: bounds the memory of the arrays below (a single longer text goes alone).
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that any part of them is uniform."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class Words(NamedTuple):
    """The words of ``n`` texts, in order."""

    data: np.ndarray  # the texts' bytes, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # uint64 per word
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]
    offsets: np.ndarray  # text i has the bytes offsets[i]:offsets[i + 1]
    sums: np.ndarray  # running hash sums, for other spans of the same bytes

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans; equal bytes give equal hashes."""
        return mix((self.sums[ends] - self.sums[starts]) * _power(len(self.sums))[1][starts])

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[self.bounds])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; nulls count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split texts into words and hash them; ``lower`` treats A-Z as a-z."""
    n = len(data)
    inside = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = _power(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets, total)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column holding about ``limit`` bytes each, at least one row."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, min(to, len(column))
        at = to


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words and the text bounds in them.

    A text with fewer words gives one window of all its words; one without words gives none.
    """
    counts = np.diff(found.bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    first = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], sizes)
    last = np.repeat(found.bounds[1:], sizes)
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        at = first + k
        there = at < last
        word = np.where(there, found.hashes[np.minimum(at, len(found.hashes) - 1)], np.uint64(k + 1)) if len(first) else out
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + word)
    return out, bounds
