"""Small made-up documents that the corpus tests share."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, id string, node int, text_key string, size double, n_chars int"


def word(k):
    """A made-up word for each number."""
    letters = "bdfgklmnprst"
    return letters[k % 12] + "aeiou"[k // 12 % 5] + letters[k // 60 % 12] + "o" + "n" * (k // 720)


def prose(seed, n, vocabulary=900):
    """``n`` made-up words in sentences of ten."""
    words = [word(k) for k in random.Random(seed).choices(range(vocabulary), k=n)]
    return " ".join(" ".join(words[k : k + 10]).capitalize() + "." for k in range(0, n, 10))


def edited(text, seed, share):
    """The text with a share of its words replaced."""
    some = random.Random(seed)
    return " ".join(f"new{some.randrange(10**6)}" if some.random() < share else w for w in text.split(" "))


def odd_rows():
    """Nulls in any column, empty and long texts, repeated rows, copies; other columns have clashing names."""
    texts = [None, "", " \n\t ", "one", "two words", "ONE", prose(1, 80), prose(1, 80), prose(2, 30_000), "x " * 200, "ü" * 5000, prose(3, 80).upper(), prose(3, 80)]
    texts += [edited(prose(4, 300), k, 0.01 * (k % 4)) for k in range(12)] + ["Shared line.\n" + prose(k, 60) for k in range(20, 26)]
    rows = [(k, t, "a", 1, "b", 0.5, len(t or "")) for k, t in enumerate(texts)]
    return rows + [rows[6], (6, prose(9, 70), None, None, None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA)
