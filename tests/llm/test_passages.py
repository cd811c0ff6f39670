"""Repeated passages in made-up documents."""

from aftermath.llm.passages import ROWS, bands, repeated_passages, without_repeats
from corpus import edited, frame, prose


def test_long_copies_are_found_and_short_ones_left(spark):
    passage, line = prose(50, 60), prose(51, 12)
    texts = [prose(k, 100) + " " + passage + " " + prose(k + 100, 80) for k in range(8)]
    texts += [line + "\n" + prose(k, 150) for k in range(200, 208)] + [None, "", "few words", passage.upper()]
    docs = frame(spark, [(k, t, *[None] * 5) for k, t in enumerate(texts)])
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 4, 5, 6, 7, 19} and {r.first_id for r in found} == {0}
    for r in found:
        at = texts[r.doc_id].lower().index(passage.lower())
        assert at - 20 < r.start <= at and at + len(passage) <= r.end < at + len(passage) + 20  # a word beside it may be equal by chance


def test_slightly_changed_copies_are_found(spark):
    passage = prose(60, 400)
    docs = frame(spark, [(1, passage, *[None] * 5), (2, edited(passage, 3, 0.01), *[None] * 5)])
    cut = sum(r.end - r.start for r in repeated_passages(docs).collect())
    assert cut > 0.6 * len(passage)


def test_changed_copies_of_wrapped_text_are_found(spark):
    listed = prose(61, 120).split(" ")
    wrap = lambda words: "\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12))
    changed = wrap(["other" if k in (40, 80) else w for k, w in enumerate(listed)])
    texts = [wrap(listed), prose(62, 40) + "\n\n" + changed + "\n\nThe end."]
    docs = frame(spark, [(k, t, *[None] * 5) for k, t in enumerate(texts)])
    assert [texts[r.doc_id][r.start : r.end] for r in repeated_passages(docs).collect()] == [changed]


def test_texts_lose_only_copies(spark):
    docs = frame(spark)
    out = without_repeats(docs)
    assert out.columns == docs.columns
    texts = {}
    for r in out.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert texts[0] == [None] and texts[1] == [""] and texts[3] == ["one"]
    assert texts[8] == [prose(2, 30_000)]
    assert prose(1, 80) in texts[6] and prose(1, 80) not in texts.get(7, [])
    assert repeated_passages(docs.limit(0)).count() == without_repeats(docs.limit(0)).count() == 0


def test_bands_follow_from_the_recall():
    assert [bands(80, 0.95, 1), bands(80, 0.99, 1), bands(50, 0.95, 1), bands(80, 0.999, 2)] == [2, 3, 5, 7]
    assert 1 - (1 - 0.8**ROWS) ** bands() > 0.999  # of pairs at the threshold, at most one in a thousand is missed
