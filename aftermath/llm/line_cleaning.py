"""Line-first cleaning: judge every line, drop bad ones, reject texts that lose too much.

A web text is rarely bad as a whole: a good article carries a menu, a cookie notice, a run of symbols.
Each line is therefore judged alone.  Lines that fail a rule are removed, and a document is rejected
only when the failed lines hold too large a share of its words (or when it fails the base rules on
length and repetition).  All rules work on whole batches of text in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aftermath.llm.wordhash import Words, chunks, mix, text_bytes, words

SYMBOLS = b"#*$%&|<>"
# Last characters of a sentence, closing quotes and brackets included.
SENTENCE_ENDS = ".!?:;…\"')]”’»。！？"
# Phrases of notices, menus and legal lines, matched in lines of up to `notice_words` words.
NOTICES = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "log in", "lorem ipsum", "powered by", "privacy policy", "read more", "share this", "sign in", "sign up",
    "skip to content", "subscribe to", "terms of service", "terms of use", "use of cookies", "uses cookies",
)


@dataclass(frozen=True)
class Limits:
    """Limits of the rules; shares are of a line's words unless stated."""

    min_words: int = 50  # base rule: fewer words in the text
    max_repeat_percent: int = 50  # base rule: more words in repeated three-word windows
    prose_words: int = 4  # lines of so many words need a word that ends a sentence
    max_separators: float = 0.2  # menu separators, from two on
    max_symbols: float = 0.1  # symbol characters a word, from three on
    max_repeated: float = 0.5  # words in windows that recur in the text, in lines of 10 words or more
    max_capitals: float = 0.6  # capitals among the letters A-Z, in lines of five words or more
    notice_words: int = 30
    max_lost: float = 0.4  # share of the text's words in removed lines


_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_ENDS = np.array(sorted(int.from_bytes(c.encode(), "big") for c in SENTENCE_ENDS))


def _running(marks: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])


def repeated_words(found: Words) -> np.ndarray:
    """Which words lie in a three-word window that occurs twice or more in its text."""
    n, h = len(found.hashes), found.hashes
    marks = np.zeros(n, bool)
    if n < 3:
        return marks
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    key = mix(mix(mix(h[:-2] + text[:-2].astype(np.uint64)) + h[1:-1]) + h[2:])
    inside = np.flatnonzero(text[:-2] == text[2:])
    _, which, counts = np.unique(key[inside], return_inverse=True, return_counts=True)
    at = inside[counts[which] > 1]
    marks[at] = marks[at + 1] = marks[at + 2] = True
    return marks


def _ends_well(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the character whose last byte is at ``last`` closes a sentence."""
    byte = [data[np.maximum(last - k, 0)].astype(np.int64) for k in range(3)]
    code = np.where(byte[0] < 128, byte[0], np.where(byte[1] >= 192, byte[1] << 8 | byte[0], byte[2] << 16 | byte[1] << 8 | byte[0]))
    return np.isin(code, _ENDS)


def _notices(raw: bytes) -> list[tuple[int, int]]:
    """Start and end of each notice phrase."""
    out = []
    for phrase in map(str.encode, NOTICES):
        at = raw.find(phrase)
        while at >= 0:
            out.append((at, at + len(phrase)))
            at = raw.find(phrase, at + 1)
    return out


def judge(data: np.ndarray, offsets: np.ndarray, limits: Limits = Limits()) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Figures and verdict per text; start, end and verdict (keep) of all lines; bounds of each text's lines."""
    found = words(data, offsets)
    texts = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    # A text's lines start at its offset and after each line feed in it.
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    text_of = np.sort(np.concatenate([np.arange(texts), np.searchsorted(offsets, breaks, "right") - 1]), kind="stable")
    first_line = np.searchsorted(text_of, np.arange(texts + 1))
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    ends[first_line[1:] - 1] = offsets[1:]

    first_word = np.searchsorted(found.starts, starts)
    last_word = np.searchsorted(found.starts, ends)
    n = last_word - first_word
    over = lambda marks: (lambda s: s[last_word] - s[first_word])(_running(marks))
    on = lambda marks: (lambda s: s[ends] - s[starts])(_running(marks))
    size = np.maximum(n, 1)

    repeated = repeated_words(found)
    symbol = _SYMBOL[data]
    upper = (data >= 65) & (data <= 90)
    letters = upper | (data >= 97) & (data <= 122)
    length = found.ends - found.starts
    separator = (length == 1) & np.isin(data[found.starts], list(b"|>")) | (length <= 3) & np.isin(data[found.ends - 1], [0xBB, 0xA2]) & (data[found.starts] >= 0xC2)

    hashes = mix(found.hash_spans(starts, ends) + text_of.astype(np.uint64))
    real = np.flatnonzero(n > 0)
    copy = np.zeros(len(starts), bool)
    copy[real] = True
    copy[real[np.unique(hashes[real], return_index=True)[1]]] = False

    notice = np.zeros(len(starts), bool)
    hits = np.array(_notices(data.tobytes().lower()), np.int64).reshape(-1, 2)
    line = np.searchsorted(starts, hits[:, 0], "right") - 1
    notice[line[hits[:, 1] <= ends[line]]] = True

    bad = np.zeros(len(starts), bool)
    if len(found.ends):
        sentences = _ends_well(data, found.ends - 1)
        bad = (n >= limits.prose_words) & (over(sentences) == 0)
    separators = over(separator)
    bad |= (separators > 1) & (separators > limits.max_separators * size)
    symbols = on(symbol)
    bad |= (symbols > 2) & (symbols > limits.max_symbols * size)
    bad |= (n >= 10) & (over(repeated) > limits.max_repeated * size)
    bad |= (n >= 5) & (on(upper) > limits.max_capitals * np.maximum(on(letters), 1))
    bad |= notice & (n <= limits.notice_words) | copy

    by_text = lambda values: (lambda s: s[first_line[1:]] - s[first_line[:-1]])(_running(values))
    total = np.diff(found.bounds)
    characters = _running((data & 0xC0) != 0x80)
    figures = {
        "n_words": total,
        "word_chars": found.per_text(characters[found.ends] - characters[found.starts]),
        "n_symbols": by_text(symbols),
        "n_dup_lines": by_text(copy),
        "n_repeat_words": found.per_text(repeated),
        "n_lost_words": by_text(n * bad),
    }
    failed = (total < limits.min_words) | (100 * figures["n_repeat_words"] > limits.max_repeat_percent * total)
    figures |= {"base_failed": failed, "kept": ~failed & (figures["n_lost_words"] <= limits.max_lost * total)}
    return figures, starts, ends, ~bad, first_line


def _clean(column: pa.Array, limits: Limits) -> tuple[dict[str, np.ndarray], list[bytes]]:
    """Figures per text and the texts without their failed lines."""
    parts, cleaned = [], []
    for i, j in chunks(column):
        data, offsets = text_bytes(column.slice(i, j - i))
        figures, starts, ends, good, first = judge(data, offsets, limits)
        parts.append(figures)
        raw = data.tobytes()
        for k, lost in enumerate(figures["n_lost_words"]):
            if lost:
                cleaned.append(b"\n".join(raw[starts[x] : ends[x]] for x in range(first[k], first[k + 1]) if good[x]))
            else:
                cleaned.append(raw[offsets[k] : offsets[k + 1]])
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}, cleaned


REPORT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lost_words long, base_failed boolean, kept boolean"


def line_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Figures, verdict and ``clean_text`` (without failed lines) for each row of ``docs``.

    Null texts count as empty and fail the base rules; their ``clean_text`` is empty.  Repeated ids stay rows of
    their own, a null id stays null, other columns are ignored, an empty table gives an empty one.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                figures, cleaned = _clean(batch.column(1), limits)
                yield pa.record_batch({"id": batch.column(0), "clean_text": pa.array(cleaned, pa.binary()).cast(pa.string()), **{k: pa.array(v) for k, v in figures.items()}})

    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, clean_text string, {REPORT}").withColumnRenamed("id", id_column)


def clean_documents(docs: DataFrame, text_column: str = "text", limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, and their text without failed lines."""
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                figures, cleaned = _clean(batch.column(at), limits)
                out = batch.set_column(at, batch.schema.field(at), pa.array(cleaned, pa.binary()).cast(batch.schema.field(at).type))
                yield out.filter(pa.array(figures["kept"]))

    return docs.mapInArrow(run, docs.schema)
