"""Benchmark questions in documents, verbatim and with other parameters; all texts are made up."""

from aftermath.llm.decontamination import find_questions, without_questions
from corpus import frame, prose

QUESTION = "Ann has 12 red apples in a basket and gives 5 of them to Tom before they walk 3 km home. How many apples are left in the basket when Ann comes home?"
CHANGED = QUESTION.replace("Ann", "Zoe").replace("Tom", "Max").replace("12", "40").replace("3 km", "7 miles")
MIXED = QUESTION.replace("Ann has", "Zoe has").replace("before they", "before they").replace("when Ann", "when Bob").replace("12", "5")
ITEMS = [(1, QUESTION), (2, prose(70, 30)), (3, "too short"), (4, None), (5, ""), (None, None)]


def bench(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_verbatim_and_changed_questions_are_found(spark):
    texts = [prose(1, 50) + " " + QUESTION + " " + prose(2, 50), "So: " + CHANGED, prose(3, 500), QUESTION[:40], "(" + QUESTION.upper() + ")", prose(70, 30), None, "", MIXED]
    found = {(r.doc_id, r.item_id): r for r in find_questions(frame(spark, [(k, t, *[None] * 5) for k, t in enumerate(texts)]), bench(spark)).collect()}
    assert {(0, 1), (1, 1), (4, 1), (5, 2)} <= set(found) and not {2, 3, 6, 7} & {d for d, _ in found}
    assert found[0, 1].verbatim == 1 and found[1, 1].verbatim < 0.5 <= found[1, 1].coverage
    assert (8, 1) not in found or found[8, 1].verbatim >= 0.5  # one value stands for two: only literal parts count
    assert texts[0].encode()[found[0, 1].start :].decode().startswith("Ann has")


def test_other_sentences_of_the_same_pattern_hide_nothing(spark):
    other = "How many apples are left in the basket when Bob comes home? "
    texts = [other + prose(4, 60) + " " + CHANGED, other + CHANGED, CHANGED + " " + other, other + prose(4, 60)]
    found = find_questions(frame(spark, [(k, t, *[None] * 5) for k, t in enumerate(texts)]), bench(spark)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1)]


def test_clean_rows_stay(spark):
    docs = frame(spark)
    assert without_questions(docs, bench(spark)).count() == docs.count()
    leaked = docs.unionByName(frame(spark, [(None, QUESTION, *[None] * 5), (3, CHANGED, *[None] * 5)]))
    out = without_questions(leaked, bench(spark))
    assert out.columns == docs.columns and out.count() == docs.count()
    assert without_questions(leaked, bench(spark).limit(0)).count() == leaked.count()
    assert find_questions(docs.limit(0), bench(spark)).count() == 0
