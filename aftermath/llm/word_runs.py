"""Find and collapse stretches of a text that repeat themselves periodically.

Generated and scraped texts often loop: the same phrase, list or page comes again and again, word for word.  A *run*
is a longest stretch in which words ``period`` places apart are identical.  All runs of a text are found by internal
pattern matching:

- Ranks for all stretches of 1, 2, 4, ... words come from prefix doubling, whose last step is the suffix array.  With the
  ranks, two places can be extended to the longest equal stretch in a few steps.
- A run that is long enough holds an aligned block of 2**k words which occurs again one period later.  Each such block
  therefore looks for its next occurrences in the neighbouring window: a range of the suffix array holds all its
  occurrences, and a wavelet matrix over the array gives the first one from a place on.
- Occurrences that continue the block's own period form a progression and are passed over in one step; the distances to the
  others are candidate periods.  Each candidate is extended to both sides and kept if it is a run.

Everything works on some megabyte of texts at once in numpy; texts never share a rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.wordhash import Words, chunks, mix, text_bytes, words

LEAST = 12  # words of the shortest run


class Ranks(NamedTuple):
    """Names of all stretches of 2**k words in a range of texts."""

    levels: list[np.ndarray]  # per k: equal stretches that begin at these words have equal numbers
    again: list[np.ndarray]  # per k: the words at which a stretch begins that occurs elsewhere in its text
    suffixes: np.ndarray  # the suffix array; a stretch's number is the first place of its range there
    first: np.ndarray  # per word: the first word of its text
    last: np.ndarray  # per word: the first word of the next text

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are equal (a < b, in one text)."""
        equal, top = np.zeros(len(a), np.int64), len(self.last) - 1
        for k, rank in reversed(list(enumerate(self.levels))):
            there = b + equal
            equal[(there < self.last[b]) & (rank[a + equal] == rank[np.minimum(there, top)])] += 1 << k
        return equal

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b`` are equal (a < b, in one text)."""
        equal = np.zeros(len(a), np.int64)
        for k, rank in reversed(list(enumerate(self.levels))):
            there = a - equal - (1 << k)
            equal[(there >= self.first[a]) & (rank[np.maximum(there, 0)] == rank[np.maximum(b - equal - (1 << k), 0)])] += 1 << k
        return equal


def ranked(found: Words) -> Ranks:
    """Prefix doubling; only stretches that still occur twice are sorted again."""
    sizes = np.diff(found.bounds)
    first, last = np.repeat(found.bounds[:-1], sizes), np.repeat(found.bounds[1:], sizes)
    n = len(first)
    at, key = np.arange(n), mix(found.hashes + mix(first.astype(np.uint64)))  # a text's words are its own
    suffixes, base, rank = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int32)
    levels, again, width = [], [], 1
    while True:
        order = np.argsort(key, kind="stable")
        at, base, key = at[order], base[order], key[order]
        place = np.arange(len(at))
        fresh = np.append(True, base[1:] != base[:-1])[: len(at)]
        place += base - np.maximum.accumulate(np.where(fresh, place, 0))
        suffixes[place] = at
        fresh |= np.append(True, key[1:] != key[:-1])[: len(at)]
        rank = rank.copy()
        rank[at] = base = np.maximum.accumulate(np.where(fresh, place, 0))
        twice = ~(fresh & np.append(fresh[1:], True)[: len(at)])
        at, base = at[twice], base[twice]
        levels.append(rank)
        again.append(at)
        if not len(at):
            return Ranks(levels, again, suffixes, first, last)
        then = at + width
        key = base * (n + 1) + np.where(then < last[at], rank[np.minimum(then, n - 1)] + 1, 0)
        width *= 2


class WaveletMatrix:
    """Order queries on ranges of an array of numbers up to its length."""

    def __init__(self, values: np.ndarray):
        self.rows, self.size = [], len(values)
        for bit in reversed(range(len(values).bit_length())):
            zero = values >> bit & 1 == 0
            self.rows.append((bit, np.append(0, np.cumsum(zero)).astype(np.int32), int(zero.sum())))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of each range ``low:high`` that is at least ``least``, or -1."""
        i, j, smaller = low, high, np.zeros(len(low), np.int64)
        least = np.minimum(least, self.size)
        for bit, zeros, total in self.rows:
            one, a, b = least >> bit & 1 == 1, zeros[i], zeros[j]
            smaller += np.where(one, b - a, 0)
            i, j = np.where(one, total + i - a, a), np.where(one, total + j - b, b)
        there = smaller < high - low
        i, j, left, out = low[there], high[there], smaller[there], np.zeros(int(there.sum()), np.int64)
        for bit, zeros, total in self.rows:
            a, b = zeros[i], zeros[j]
            one = left >= b - a
            left = left - np.where(one, b - a, 0)
            out |= one.astype(np.int64) << bit
            i, j = np.where(one, total + i - a, a), np.where(one, total + j - b, b)
        found = np.full(len(low), -1)
        found[there] = out
        return found


def _candidates(ranks: Ranks, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of equal blocks whose distance may be a period."""
    tree = None
    for k, (rank, at) in enumerate(zip(ranks.levels, ranks.again)):
        size = 1 << k
        # A run of n words with period p holds a block of each size up to (n - p + 1) / 2; the largest has p < 4 * size - 1.
        reach = 4 * size - 2
        nearest = max(1, least - reach)
        at = at[((at - ranks.first[at]) % size == 0) & (at + size <= ranks.last[at])]
        if nearest > reach or not len(at):
            continue
        if nearest == reach:  # a window of one place
            at = at[at + reach < ranks.last[at]]
            at = at[rank[at] == rank[at + reach]]
            yield at, at + reach
            continue
        tree = tree or WaveletMatrix(ranks.suffixes)
        low = rank[at].astype(np.int64)
        high = low + np.bincount(rank)[low]
        start, own = at + nearest, nearest == 1
        while len(at):
            to = tree.successor(low, high, start)
            near = (to >= 0) & (to <= at + reach)
            at, to, low, high = at[near], to[near], low[near], high[near]
            yield at, to
            # The first occurrence goes on with the block's own period as long as the text does.
            start = to + 1 + (np.maximum(ranks.after(at, to) - size, 0) if own else 0)
            own = False


def runs(found: Words, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the end and smallest period of every run of ``least`` words and two periods or more, in order."""
    starts, ends, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(found.hashes):
        ranks = ranked(found)
        for a, b in _candidates(ranks, least):
            start, end = a - ranks.before(a, b), b + ranks.after(a, b)
            long = end - start >= np.maximum(least, 2 * (b - a))
            starts.append(start[long])
            ends.append(end[long])
            periods.append((b - a)[long])
    start, end, period = map(np.concatenate, (starts, ends, periods))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])  # multiples of a period come after it
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    some = np.flatnonzero(kept)
    text = np.searchsorted(found.bounds, some, "right")
    marks = np.zeros(len(found.data) + 1, np.int8)
    marks[found.starts[some]] += 1
    marks[found.ends[some]] -= 1
    keep = np.cumsum(marks[:-1], dtype=np.int8) > 0
    gaps = found.ends[some[:-1][text[1:] == text[:-1]]]
    data = found.data.copy()
    data[gaps], keep[gaps] = 32, True
    offsets = np.append(0, np.cumsum(keep))[found.offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[keep])).cast(pa.string())


def _collapsed(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in chunks(batch.column(1)):
            found = words(*text_bytes(batch.column(1).slice(i, j - i)))
            start, end, period = runs(found, least)
            change = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            text = np.searchsorted(found.bounds, start, "right") - 1
            parts = [pa.array(x) for x in (start - found.bounds[text], end - start, period)]
            lists = pa.ListArray.from_arrays(np.searchsorted(start, found.bounds).astype(np.int32), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
            yield pa.record_batch({"id": batch.column(0).slice(i, j - i), "n_words": np.diff(found.bounds), "runs": lists, "collapsed": _joined(found, np.cumsum(change[:-1]) == 0)})


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = LEAST) -> DataFrame:
    """Where each text repeats itself, and the text without the repeats.

    Words are runs of characters other than ASCII white space and must be identical.  Returns one row per row of
    ``docs``: the id, ``n_words``, ``runs`` and ``collapsed``.  ``runs`` lists every run of at least ``least`` words and two
    periods by ``start`` (a word's number, from 0), ``length`` and smallest ``period``.  ``collapsed`` has the words that no run
    repeats, with one space between them: of each run its first period stays.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``.  Repeated rows and null ids stay rows of
    their own, other columns are ignored, an empty table gives an empty one.  A text is handled as a whole, in some 400
    bytes of memory a word.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    columns = f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(id_column, text_column).mapInArrow(lambda b: _collapsed(b, least), columns).withColumnRenamed("id", id_column)


def run_summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``periodic_runs``: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = (longest.getItem(k) for k in ("length", "col2", "col3"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
