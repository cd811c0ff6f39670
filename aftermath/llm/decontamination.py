"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Questions leak into web text with other parameters: "Ann buys 3 apples" turns into "Bob buys 7 apples".
Every word is therefore made canonical: numbers, names and units become typed placeholders, other words stay.
Windows of canonical words (templates) are joined by hash, and the words behind the placeholders (slots) tell
a re-parameterised question from a chance likeness: each value of the question has to stand for one value of the
document throughout, and the other way round.  That is asked of each place in the document by itself, since other
sentences of the same pattern may have other values.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.staging import fresh, in_bitmap, key_bitmap, saved
from aftermath.llm.wordhash import IS_SPACE, chunks, mix, text_bytes, words

WIDTH = 8  # words of a template
LITERAL = 4  # of them, words that are no placeholders
COVER = 0.5  # share of a question's templates that a document has to hold

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million half twice".split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml l liter liters "
    "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro "
    "euros usd eur percent degrees"
).split()

_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_KINDS = np.array([11, 12, 13], np.uint64)  # what stands for a number, a name and a unit


def _hashes(listed: list[str]) -> np.ndarray:
    return np.sort(words(*text_bytes(pa.array([" ".join(listed)])), lower=True).hashes)


class Text(NamedTuple):
    """Window hashes of one text (0: says too little) and, for each word, its value, whether it is a slot and its first byte."""

    template: np.ndarray
    literal: np.ndarray
    value: np.ndarray
    slot: np.ndarray
    byte: np.ndarray


def _lower_accents(data: np.ndarray) -> np.ndarray:
    """The same bytes with the letters from À to Þ in lower case."""
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = second[(data[second] <= 0x9E) & (data[second] != 0x97)]
    out = data.copy()
    out[second] += 0x20
    return out


def _hash_windows(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(max(len(codes) - WIDTH + 1, 0), np.uint64)
    for k in range(WIDTH):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + codes[k : k + len(out)])
    return out


def read_texts(column: pa.Array) -> Iterator[Text]:
    """Make the words of each text canonical and hash its windows, with placeholders and as they stand."""
    numbers, units = _hashes(NUMBER_WORDS), _hashes(UNITS)
    for i, j in chunks(column):
        data, offsets = text_bytes(column.slice(i, j - i))
        found = words(_lower_accents(data), offsets, lower=True)
        solid = np.flatnonzero(~_PUNCTUATION[data] & ~IS_SPACE[data])
        first, last = np.searchsorted(solid, found.starts), np.searchsorted(solid, found.ends)
        real = first < last  # words of punctuation alone are passed over
        starts, ends = solid[first[real]], solid[last[real] - 1] + 1
        bounds = np.concatenate([[0], np.cumsum(real)])[found.bounds]
        value = found.hash_spans(starts, ends)
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
        second = data[np.minimum(starts + 1, len(data) - 1)] if len(data) else starts
        capital = (data[starts] >= 65) & (data[starts] <= 90) | (data[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E)
        number = (digits[ends] > digits[starts]) | np.isin(value, numbers)
        unit = np.isin(value, units)
        slot = number | unit | capital
        template = _hash_windows(np.where(number, _KINDS[0], np.where(unit, _KINDS[2], np.where(capital, _KINDS[1], value))))
        slots = np.concatenate([[0], np.cumsum(slot)])
        template[slots[WIDTH:] - slots[: len(template)] > WIDTH - LITERAL] = 0
        literal = _hash_windows(value) ^ np.uint64(1)
        for k in range(j - i):
            a, b = bounds[k], bounds[k + 1]
            c = max(a, b - WIDTH + 1)
            yield Text(template[a:c], literal[a:c], value[a:b].view(np.int64), slot[a:b], starts[a:b] - offsets[k])


def _windows(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Distinct windows of each text, and all templates with their places and the values in their slots; of documents, only those wanted."""
    none = np.zeros(0, np.int64)
    for batch in batches:
        row, window, literal, start, place, slots, total = [], [], [], [], [], [], []
        for k, text in enumerate(read_texts(batch.column(1))):
            for plain, hashes in enumerate((text.template, text.literal)):
                some = np.flatnonzero((hashes != 0) if wanted is None else (hashes != 0) & in_bitmap(wanted, hashes))
                once = some[np.unique(hashes[some], return_index=True)[1]]
                some = once if plain else some
                row += [k] * len(some)
                window += hashes[some].view(np.int64).tolist()
                literal += [bool(plain)] * len(some)
                start += text.byte[some].tolist()
                place += some.tolist()
                slots += [none if plain else text.value[x : x + WIDTH][text.slot[x : x + WIDTH]] for x in some]
                total += [len(once)] * len(some)
        columns = {"window": pa.array(window, pa.int64()), "literal": pa.array(literal, pa.bool_()), "start": pa.array(start, pa.int64())}
        columns |= {"slots": pa.array(slots, pa.list_(pa.int64())), "total": pa.array(total, pa.int64()), "place": pa.array(place, pa.int64())}
        yield pa.record_batch({"id": batch.column(0).take(pa.array(row, pa.int64())), **columns})


def _one_to_one(hits: list[dict], total: int) -> bool:
    """Whether these templates are enough of a question's and their values replace its own one to one."""
    if len({h["window"] for h in hits}) < COVER * total:
        return False
    pairs = {pair for h in hits for pair in zip(h["asked"], h["slots"])}
    return len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})


def in_one_place(hits: list[dict], total: int) -> bool:
    """Whether some place of a document holds the question with other values.

    A place is where the question would begin.  Each of its templates is taken from the nearest such place, up to
    a template's or the question's length away, as words may have been added or left out.
    """
    found: dict[int, dict[int, dict]] = {}
    for h in hits:
        found.setdefault(h["at"], {})[h["place"] - h["at"]] = h
    listed = [(sorted(places), places) for places in found.values()]
    if _one_to_one([places[order[0]] for order, places in listed], total):
        return True
    length = max(found) + WIDTH
    for begin in sorted({b for order, _ in listed for b in order}):
        near = []
        for order, places in listed:
            k = bisect_left(order, begin)
            best = min(order[max(k - 1, 0) : k + 1], key=lambda b: abs(b - begin))
            near.append((abs(best - begin), places[best]))
        if any(_one_to_one([h for gap, h in near if gap < reach], total) for reach in (WIDTH, length)):
            return True
    return False


def _leaked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents and items that are verbatim or hold the item in one place."""
    for batch in batches:
        rows = zip(batch["verbatim"].to_pylist(), batch["hits"].to_pylist(), batch["total"].to_pylist())
        keep = [verbatim >= COVER or in_one_place(hits, total) for verbatim, hits, total in rows]
        yield batch.select(["id", "item", "verbatim", "coverage", "start"]).filter(pa.array(keep, pa.bool_()))


def find_questions(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other parameters.

    Returns one row per document id and item: both ids, ``verbatim`` (share of the item's windows found word for word,
    whatever the letter case), ``coverage`` (share of its templates found) and ``start`` (first matching byte).  An item is
    found when half of its windows are there, or half of its templates in one place with values that replace its own one to one.
    Items of fewer than eight words can't be told from ordinary phrases and are never found; nor are null and empty
    texts.  Documents with a null id are left out, and rows that repeat an id count as one
    document.  Other columns are ignored; an empty table on either side gives an empty one.
    """
    spec = "window long, literal boolean, start long, slots array<long>, total long, place long"
    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((benchmark, item_column), (docs, id_column))]
    items = benchmark.select(item_column, item_text_column).mapInArrow(lambda b: _windows(b, None), f"id {kinds[0]}, {spec}")
    items = saved(items.select(F.col("id").alias("item"), "window", F.col("slots").alias("asked"), "total", F.col("place").alias("at")).dropDuplicates(["item", "window", "at"]))
    wanted = key_bitmap(items, "window")
    hits = docs.where(F.col(id_column).isNotNull()).select(id_column, text_column).mapInArrow(lambda b: _windows(b, wanted), f"id {kinds[1]}, {spec}")
    found = hits.drop("total").join(items, "window")
    share = lambda kind: F.coalesce(F.countDistinct(F.when(kind, F.col("window"))) / F.max(F.when(kind, F.col("total"))), F.lit(0.0))
    by_pair = found.groupBy("id", "item").agg(
        share(F.col("literal")).alias("verbatim"),
        share(~F.col("literal")).alias("coverage"),
        F.min("start").alias("start"),
        F.collect_list(F.when(~F.col("literal"), F.struct("window", "place", "at", "slots", "asked"))).alias("hits"),
        F.max(F.when(~F.col("literal"), F.col("total"))).alias("total"),
    )
    likely = by_pair.where((F.col("verbatim") >= COVER) | (F.col("coverage") >= COVER))
    leaked = likely.mapInArrow(_leaked, f"id {kinds[1]}, item {kinds[0]}, verbatim double, coverage double, start long")
    return leaked.select(F.col("id").alias(id_column), F.col("item").alias(fresh(docs.select(id_column), item_column)), "verbatim", "coverage", "start")


def without_questions(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item.

    Texts are told apart by their hash, so that rows without an id, or with a repeated one, are judged too.
    """
    key = fresh(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64(text_column))
    leaked = saved(find_questions(keyed, benchmark, key, text_column, item_column, item_text_column).select(key).distinct())
    return keyed.join(leaked, key, "left_anti").select(*docs.columns)
