"""Runs of repeated words, against a search of all places and periods."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from aftermath.llm.word_runs import WaveletMatrix, periodic_runs, run_summary, runs
from aftermath.llm.wordhash import text_bytes, words
from corpus import WORD, frame, odd_rows, prose


def all_runs(listed, least):
    """Every run by trying every period, smallest first."""
    found = {}
    for period in range(1, len(listed) // 2 + 1):
        start = 0
        while start + period < len(listed):
            end = start + period
            while end < len(listed) and listed[end] == listed[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(listed, found):
    lost = {i for a, n, p in found for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(listed) if i not in lost)


def made_up(seed):
    """Word lists with loops, also nested and side by side."""
    some = random.Random(seed)
    out = []
    while len(out) < 60 + seed % 150:
        part = some.choices("abcd"[: some.randint(1, 4)], k=some.randint(1, 9))
        out += part * some.choice([1, 1, 2, 3, 7])
        if some.random() < 0.3:
            out += out[-some.randint(1, 40) :]
    return out


@pytest.mark.parametrize("least", [2, 5, 12])
def test_all_runs_are_found(least):
    texts = [made_up(seed) for seed in range(250)] + [["a"] * 300, [], ["a"], ["a", "b"] * 64 + ["b", "a"] * 64]
    found = words(*text_bytes(pa.array([" ".join(t) for t in texts])))
    start, end, period = runs(found, least)
    text = np.searchsorted(found.bounds, start, "right") - 1
    for k, listed in enumerate(texts):
        own = text == k
        got = list(zip((start[own] - found.bounds[k]).tolist(), (end - start)[own].tolist(), period[own].tolist()))
        assert got == sorted(all_runs(listed, least), key=lambda r: (r[0], r[2])), (k, listed)


def test_the_next_number_of_a_range():
    values = np.random.default_rng(1).permutation(500)
    low = np.arange(0, 450, 7)
    high, least = low + 40, np.arange(len(low)) * 8
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert WaveletMatrix(values).successor(low, high, least).tolist() == want


def test_texts_are_collapsed(spark):
    loop = "one two three four five"
    extra = ["\n".join([loop] * 40), prose(1, 50) + " " + " ".join([loop] * 3) + "\tend", "Ä b c " * 9 + "d"]
    rows = odd_rows() + [(100 + k, t, None, None, None, None, None) for k, t in enumerate(extra)]
    found = periodic_runs(frame(spark, rows))
    got = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    want = []
    for row in rows:
        listed = WORD.findall(row[1] or "")
        own = sorted(all_runs(listed, 12), key=lambda r: (r[0], r[2])) if len(listed) < 5000 else []
        want.append((row[0], len(listed), own, collapsed(listed, own)))
    assert got == sorted(want)
    assert periodic_runs(frame(spark).limit(0)).count() == 0

    summary = {r.doc_id: r for r in run_summary(found).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    r = summary[100]
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (1, 0, 200, 5, 40000)
    assert (r.runs_sha256, r.collapsed_sha256) == (digest("0,200,5\n"), digest(loop))
    assert (summary[0].n_runs, summary[0].start, summary[0].runs_sha256, summary[0].collapsed_sha256) == (0, None, digest(""), digest(""))
