"""Fill-in-the-middle texts: cut at the hashed places, and nothing lost."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from aftermath.llm import middle_fill
from aftermath.llm.middle_fill import Markers, fill_middle, with_restored
from corpus import frame, odd_rows, prose


def expected(doc, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc, len(text), "plain", None, None, text, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    spm = h[3] % 100 < 20
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc, len(text), "spm" if spm else "psm", a, b - a, out, text


@pytest.mark.parametrize("part_bytes", [1 << 20, 50, 1])
def test_texts_are_cut_by_code_points(spark, monkeypatch, part_bytes):
    texts = ["a<P>b", "<", "<S", "é", "日本語のテキスト" * 9, "🙂x" * 50, "é" * 7, "\x00\n\r\n", prose(5, 90)]
    rows = odd_rows() if part_bytes > 1000 else []
    rows += [(200 + k, texts[k % len(texts)], None, None, None, None, None) for k in range(90)] + [(None, "no id", *[None] * 5)]
    for k in range(0, len(rows), 40):
        listed = rows[k : k + 40]
        column = pa.array([r[1] or "" for r in listed])
        monkeypatch.setattr(middle_fill, "PART_BYTES", part_bytes)
        cuts = [sorted((hash((r[0], 1)) % (len(r[1] or "") + 1), hash((r[0], 2)) % (len(r[1] or "") + 1))) for r in listed]
        parts = middle_fill._cut(column, np.array([c[0] for c in cuts]), np.array([c[1] for c in cuts]))
        got = list(zip(*(p.to_pylist() for p in parts)))
        assert got == [((r[1] or "")[:a], (r[1] or "")[a:b], (r[1] or "")[b:]) for r, (a, b) in zip(listed, cuts)]
    if part_bytes > 1000:
        got = [tuple(r) for r in with_restored(fill_middle(frame(spark, rows))).collect()]
        key = lambda r: (r[0] is None, r[0], r[5])
        assert sorted(got, key=key) == sorted((expected(r[0], r[1]) for r in rows), key=key)
        assert {r[2] for r in got} == {"plain", "psm", "spm"}
        assert fill_middle(frame(spark).limit(0)).count() == 0


def test_markers_must_be_distinct():
    assert list(Markers("[p]", "[s]", "[m]")) == ["[p]", "[s]", "[m]"]
    for wrong in (("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("aba", "<S>", "<M>"), ("<<", "<S>", "<M>")):
        with pytest.raises(ValueError):
            Markers(*wrong)
