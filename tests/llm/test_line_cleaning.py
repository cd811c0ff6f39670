"""Line-first cleaning: figures against a plain count, verdicts on small texts made up for the tests."""

import random
import re

import pyarrow as pa

from aftermath.llm.line_cleaning import _clean, Limits, clean_documents, line_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_some = random.Random(4)
_vocabulary = "we old road rain home walk bread garden letter window never slowly quiet river green under stone".split()
PROSE, MORE = (" ".join(" ".join(_some.choices(_vocabulary, k=9)).capitalize() + "." for _ in range(8)) for _ in range(2))
TEXTS = [
    None, "", "   \n\t", "one", "a b", "a b a b a b", "é è ü 　x", "x\n", "\nx\n\nx\n", "line one.\nline one.\nline one. ",
    PROSE, PROSE + "\nHome | About | News | Contact\n" + MORE, "Buy " * 80, "#a *b $c %d " * 20,
    PROSE + "\nWe use cookies. See our privacy policy.\n", PROSE.upper(), "word " * 3000 + ".", PROSE + "\nno end here at all",
]  # made up for the tests


def plain(text):
    """The same figures, counted one word at a time."""
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else set(range(len(words) - 1))
    seen, copies = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(covered)]


def test_figures_match_a_plain_count():
    figures, _ = _clean(pa.array(TEXTS), Limits())
    got = list(zip(*(figures[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))))
    assert [list(x) for x in got] == [plain(t) for t in TEXTS]


def test_bad_lines_go_and_good_text_stays():
    figures, cleaned = _clean(pa.array(TEXTS), Limits())
    by_text = dict(zip(TEXTS, zip(figures["kept"].tolist(), [c.decode() for c in cleaned])))
    assert by_text[PROSE] == (True, PROSE)
    assert by_text[TEXTS[11]] == (True, PROSE + "\n" + MORE)
    assert by_text[TEXTS[14]] == (True, PROSE + "\n")
    assert by_text[TEXTS[17]] == (True, PROSE)
    for bad in (None, "", "one", TEXTS[12], TEXTS[13], PROSE.upper()):
        assert not by_text[bad][0]


def test_tables_keep_rows_and_columns(spark):
    rows = [(k // 2, t, "kept", k) for k, t in enumerate(TEXTS)] + [(None, PROSE, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")
    report = line_report(docs).toPandas()
    assert len(report) == len(rows) and report.n_words.sum() == sum(plain(r[1])[0] for r in rows)
    out = clean_documents(docs)
    assert out.columns == docs.columns and out.count() == report.kept.sum()
    assert line_report(docs.limit(0)).count() == clean_documents(docs.limit(0)).count() == 0
