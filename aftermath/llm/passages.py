"""Remove passages that recur in other documents, exactly or nearly.

Two kinds of passages are compared.  Paragraphs are lines of ``WORDS`` words or more, and as many words in consecutive
shorter lines, as in hard-wrapped text and lists, up to a blank or a long line.  They are compared by MinHash: each band
joins the smallest values of ``ROWS`` hashes over the paragraph's shingles, and paragraphs that agree in a band are
candidates.  The number of bands follows from the recall wanted; paragraphs that only share a phrase rarely agree in
several hashes at once.  Candidates are compared exactly, and linked ones form components.

A copied passage may also stand amid a paragraph of another text.  Quotes are therefore cut by content, not by
position: one begins at each word whose hash is the smallest of some ``SPAN`` neighbours, and holds ``WORDS`` words.  A
passage of ``WORDS + SPAN - 1`` (50) words thus begins the same quotes wherever it is copied.  Where a copy of a quote and
the first one go on to the same next quote, all between is equal too.  Elsewhere the copy is extended while its words
equal those around the first one.  Looking at ``SPAN - 1`` words a side is enough: where more are equal, another equal
quote begins among them and is extended in turn.  Of each component the first passage stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftermath.llm.components import connected_components
from aftermath.llm.similar_sets import holders_linked, packed, similar_links
from aftermath.llm.staging import fresh, in_bitmap, key_bitmap, saved
from aftermath.llm.wordhash import Words, chunks, mix, shingles, text_bytes, words

WORDS = 24
SPAN = 27
SHINGLE = 5
PERCENT = 80
RECALL = 0.999
ROWS = 3  # hashes a band


def bands(percent: int = PERCENT, recall: float = RECALL, rows: int = ROWS) -> int:
    """Bands of ``rows`` MinHashes each that find a pair at the threshold with at least this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows) - 1e-9)


class Passages(NamedTuple):
    """Passages of a range of texts; passage k has the shingles ``grams[first[k]:last[k]]``."""

    text: np.ndarray
    start: np.ndarray  # bytes in the text
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    grams: np.ndarray
    paragraph: np.ndarray  # false: a quote
    word: np.ndarray  # first word in ``words``
    words: Words

    def over(self, how: np.ufunc, values: np.ndarray, some: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Sum or smallest of a value per shingle over each passage."""
        first, last = self.first[some], self.last[some]
        return how.reduceat(np.append(values, values[:1]), np.stack([first, last], axis=1).ravel())[::2] if len(first) else values[:0]

    def names(self) -> np.ndarray:
        """A number for each passage's shingles and kind."""
        return mix(self.over(np.add, mix(self.grams)) + self.paragraph.astype(np.uint64))


def _quotes(order: np.ndarray) -> np.ndarray:
    """Places with the smallest number of each ``SPAN`` neighbours."""
    if len(order) <= SPAN:
        return np.array([order.argmin()])
    return np.unique(np.lib.stride_tricks.sliding_window_view(order, SPAN).argmin(axis=1) + np.arange(len(order) - SPAN + 1))


def passages(column: pa.Array) -> Iterator[Passages]:
    for i, j in chunks(column):
        data, offsets = text_bytes(column.slice(i, j - i))
        found = words(data, offsets, lower=True)
        grams, bounds = shingles(found, SHINGLE)
        counts = np.diff(found.bounds)
        long = np.flatnonzero(counts >= WORDS)
        if not len(long):
            continue
        order = mix(grams ^ np.uint64(7))
        quotes = [_quotes(order[bounds[t] : bounds[t] + counts[t] - WORDS + 1]) + found.bounds[t] for t in long]
        # Lines begin with their text or after a line feed; both places are in order.
        lines = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
        line_words = np.append(np.searchsorted(found.starts, lines), len(found.starts))
        sizes = np.diff(line_words)
        # A paragraph begins with each text, long line and blank line, and after a long line.
        begins = np.isin(lines, offsets[:-1]) | (sizes >= WORDS) | (sizes == 0)
        begins[1:] |= sizes[:-1] >= WORDS
        edges = np.append(line_words[:-1][begins], len(found.starts))
        full = np.flatnonzero(np.diff(edges) >= WORDS)
        word = np.concatenate([*quotes, edges[full]])
        end = np.concatenate([*[q + WORDS for q in quotes], edges[full + 1]])
        text = np.searchsorted(found.bounds, word, "right") - 1
        first = bounds[text] + word - found.bounds[text]
        paragraph = np.arange(len(word)) >= len(word) - len(full)
        yield Passages(text + i, found.starts[word] - offsets[text], found.ends[end - 1] - offsets[text], first, first + end - word - SHINGLE + 1, grams, paragraph, word, found)


def _band_values(found: Passages, some: np.ndarray, count: int) -> np.ndarray:
    """The bands of some passages, a row each."""
    order, out = mix(found.grams), np.zeros((int(some.sum()), count), np.uint64)
    for k, odd in enumerate(np.random.default_rng(3).integers(1 << 62, 1 << 63, count * ROWS, dtype=np.uint64) | np.uint64(1)):
        band = out[:, k // ROWS]
        band[:] = mix(band + found.over(np.minimum, order * odd, some) + np.uint64(k))
    return out


def _signatures(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Place, name and bands of each paragraph, and the names of quotes; equal paragraphs of some hundred texts give their bands once."""
    for batch in batches:
        for found in passages(batch.column(1)):
            names, quote = found.names(), ~found.paragraph
            new = np.zeros(len(names), bool)
            new[np.unique(names, return_index=True)[1]] = True
            new &= found.paragraph
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(new * count)]).astype(np.int32), _band_values(found, new, count).ravel().view(np.int64))
            places = {"start": found.start, "end": found.end, "size": found.last - found.first}
            places = {k: pa.array(v.astype(np.int32), mask=quote) for k, v in places.items()}
            text = pa.array(found.text, mask=quote)
            yield pa.record_batch({"id": batch.column(0).take(text), **places, "quote": quote, "node": names.view(np.int64), "bands": lists})


def _items(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shingle sets of paragraphs that may be wanted, each once a range of texts."""
    for batch in batches:
        for found in passages(batch.column(0)):
            names = found.names()
            some = np.flatnonzero(found.paragraph & in_bitmap(wanted, names))
            some = some[np.unique(names[some], return_index=True)[1]]
            sets = [packed(np.unique(found.grams[found.first[k] : found.last[k]])) for k in some]
            yield pa.record_batch({"node": names[some].view(np.int64), "items": pa.array(sets, pa.binary())})


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one value."""
    size = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _quoted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Passages, np.ndarray, np.ndarray]]:
    """The quotes of each range of texts, and a number for each one's place and whole text."""
    for batch in batches:
        for found in passages(batch.column(batch.num_columns - 1)):
            quotes = np.flatnonzero(~found.paragraph)
            text = np.searchsorted(found.words.bounds, found.word[quotes], "right") - 1
            offsets = found.words.offsets
            places = mix(found.words.hash_spans(offsets[text], offsets[text + 1]) + found.start[quotes].astype(np.uint64))
            yield batch, found, quotes, places


def _chained(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Quotes that may be wanted: ``next`` and ``back`` stand for all words up to the end of the next quote and from the start of the last one, 0 without one."""
    for batch, found, quotes, places in _quoted(batches):
        names, text = found.names()[quotes], found.text[quotes]
        start, end = found.start[quotes].astype(np.int64), found.end[quotes].astype(np.int64)
        base = found.words.starts[found.word[quotes]] - start
        follows = text[1:] == text[:-1]
        link = np.where(follows, found.words.hash_spans(base[:-1] + start[:-1], np.where(follows, base[1:] + end[1:], base[:-1] + end[:-1])) | np.uint64(1), np.uint64(0))
        none = np.zeros(1, np.uint64)
        columns = {"start": start.astype(np.int32), "end": end.astype(np.int32), "reach": np.append(end[1:], 0).astype(np.int32), "node": names, "place": places, "next": np.append(link, none), "back": np.append(none, link)}
        some = np.flatnonzero(in_bitmap(wanted, names))
        yield pa.record_batch({"id": batch.column(0).take(pa.array(text[some])), **{k: v[some].view(np.int64) if v.dtype == np.uint64 else v[some] for k, v in columns.items()}})


def _surroundings(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words before and after quotes whose places may be wanted, nearest first: a number each, 0 outside the text, and the bytes that each adds."""
    steps = np.concatenate([np.arange(-1, -SPAN, -1), np.arange(WORDS, WORDS + SPAN - 1)])
    for _, found, quotes, places in _quoted(batches):
        some = np.flatnonzero(in_bitmap(wanted, places))
        some = some[np.unique(places[some], return_index=True)[1]]
        all_words, word = found.words, found.word[quotes[some]]
        text = np.searchsorted(all_words.bounds, word, "right") - 1
        at = word[:, None] + steps
        inside = (at >= all_words.bounds[text, None]) & (at < all_words.bounds[text + 1, None])
        at = np.where(inside, at, word[:, None])
        side = np.where(steps < 0, 1, -1)
        nearer = np.where(inside, at + side, at)
        adds = np.where(steps < 0, all_words.starts[nearer] - all_words.starts[at], all_words.ends[at] - all_words.ends[nearer])
        inside &= adds < 1 << 16
        near = np.where(inside, all_words.hashes[at] | np.uint64(1), np.uint64(0)).astype(np.uint16)
        yield pa.record_batch({"place": places[some].view(np.int64), "near": _binary(near), "adds": _binary(np.where(inside, adds, 0).astype(np.uint16))})


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of quotes with all words around them that equal those around the first; ``floor`` is the least start."""
    for batch in batches:
        if not batch.num_rows:
            continue
        near, adds = _matrix(batch["near"], np.uint16), _matrix(batch["adds"], np.uint16).astype(np.int64)
        same = (near == _matrix(batch["first_near"], np.uint16)) & (near != 0)
        before, after = ((np.cumprod(equal, axis=1) * more).sum(axis=1) for equal, more in zip(np.split(same, 2, axis=1), np.split(adds, 2, axis=1)))
        start = np.maximum(batch["start"].to_numpy() - before, batch["floor"].to_numpy()).astype(np.int32)
        end = np.maximum(batch["quote_end"].to_numpy() + after, batch["end"].to_numpy()).astype(np.int32)
        yield pa.record_batch({"id": batch["id"], "start": start, "end": end, "first_id": batch["first_id"], "passage": batch["passage"]})


def _copied_quotes(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Copies of quotes, extended to the whole passage that they share with the first."""
    kind = rows.schema["id"].dataType.simpleString()
    wanted = key_bitmap(found.where("quote").groupBy("node").count().where("count > 1"), "node")
    quotes = saved(rows.mapInArrow(lambda b: _chained(b, wanted), f"id {kind}, start int, end int, reach int, node long, place long, next long, back long"))
    firsts = quotes.groupBy("node").agg(F.min(F.struct("id", "start", "end", "place", "next", "back")).alias("first"), F.count("*").alias("n"))
    firsts = saved(firsts.where("n > 1").select("node", "first"))  # from a table, so that the join can split frequent quotes
    # Quotes overlap: in monotonous text those that touch the kept one aren't copies.
    same = F.col("id") == F.col("first.id")
    later = quotes.hint("merge").join(firsts, "node").where(~same | (F.col("start") >= F.col("first.end")))
    goes_on, came_on = ((F.col(side) == F.col(f"first.{side}")) & (F.col(side) != 0) for side in ("next", "back"))
    later = saved(later.select(
        "id", "start", F.col("end").alias("quote_end"), F.when(goes_on, F.col("reach")).otherwise(F.col("end")).alias("end"), F.col("first.id").alias("first_id"),
        F.col("node").alias("passage"), "place", F.col("first.place").alias("first_place"), F.when(same, F.col("first.end")).otherwise(0).alias("floor"), (goes_on & came_on).alias("inner"),
    ))
    edges = later.where("NOT inner")
    places = key_bitmap(edges.select(F.explode(F.array("place", "first_place")).alias("place")), "place")
    around = rows.select("text").mapInArrow(lambda b: _surroundings(b, places), "place long, near binary, adds binary")
    around = saved(around.groupBy("place").agg(F.min(F.struct("near", "adds")).alias("around")).select("place", "around.*"))
    firsts = around.select(F.col("place").alias("first_place"), F.col("near").alias("first_near"))
    edges = edges.hint("merge").join(around, "place").hint("merge").join(firsts, "first_place")
    return later.where("inner").select("id", "start", "end", "first_id", "passage").unionByName(edges.mapInArrow(_extended, f"id {kind}, start int, end int, first_id {kind}, passage long"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages that an earlier document, or an earlier part of the same one, holds already.

    Returns one row a passage: the document's id, ``start`` and ``end`` (UTF-8 bytes in its text), ``first_id`` (the
    document that keeps the passage, which has the smallest id) and ``passage``, a number shared by its copies.
    Copies of 50 words or more are always found, those of 24 to 49 often; shorter ones are left alone.  What is found
    is reported as far as its words equal those of the document that keeps it.
    Null and short texts have no passages.  Rows with equal ids count as one document; those with a null id are
    left out.  Other columns are ignored; an empty table gives an empty one.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    count = bands()
    found = saved(rows.mapInArrow(lambda b: _signatures(b, count), f"id {kind}, start int, end int, size int, quote boolean, node long, bands array<long>"))

    near = connected_components(holders_linked(found.select(F.explode("bands").alias("entry"), "node")))
    sizes = found.where(F.size("bands") > 0).select("node", "size").distinct()
    clusters = saved(near.join(sizes, "node").withColumnRenamed("component", "cluster"))
    wanted = key_bitmap(clusters, "node")
    items = rows.select("text").mapInArrow(lambda b: _items(b, wanted), "node long, items binary")
    groups = connected_components(similar_links(clusters, items, PERCENT))

    first = F.min(F.struct("id", "start", "end")).alias("first")
    paragraphs = found.where("NOT quote")
    classes = paragraphs.groupBy("node").agg(first, F.count("*").alias("n")).join(groups, "node", "left")
    classes = saved(classes.where("n > 1 OR component IS NOT NULL").withColumn("passage", F.coalesce("component", "node")))
    kept = classes.groupBy("passage").agg(F.min("first").alias("first"))
    copies = paragraphs.select("id", "start", "end", "node").join(classes.select("node", "passage").join(kept, "passage"), "node")
    later = copies.where((F.col("id") != F.col("first.id")) | (F.col("start") >= F.col("first.end")))
    later = later.select("id", "start", "end", F.col("first.id").alias("first_id"), "passage").unionByName(_copied_quotes(rows, found))

    # Passages that touch make one.
    ordered = Window.partitionBy("id").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    joined = later.withColumn("new", F.coalesce((F.col("start") > before).cast("int"), F.lit(1))).withColumn("run", F.sum("new").over(ordered))
    out = joined.groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"), F.min("passage").alias("passage"))
    return out.select(F.col("id").alias(id_column), "start", "end", "first_id", "passage")


def _cut(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    """Take the spans in the last column out of the texts; texts that lose all their words go."""
    for batch in batches:
        texts, keep = [], []
        for text, spans in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            if spans:
                raw, parts, end = text.encode(), [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    parts.append(raw[end : span["start"]])
                    end = span["end"]
                text = b"".join([*parts, raw[end:]]).decode()
            texts.append(text)
            keep.append(not spans or bool(text.strip()))
        columns = [pa.array(texts, f.type) if k == at else batch.column(k) for k, f in enumerate(batch.schema)][:-1]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]).filter(pa.array(keep, pa.bool_()))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, their texts without repeated passages.

    Documents of which nothing is left are dropped.  Texts are told apart by id and hash, so that rows which
    repeat an id are cut by their own passages.
    """
    key, spans = fresh(docs, "text_key"), fresh(docs, "text_spans")
    keyed = docs.withColumn(key, F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text")))
    found = repeated_passages(keyed.select(key, text_column), key, text_column)
    cuts = saved(found.groupBy(key).agg(F.collect_list(F.struct("start", "end")).alias(spans)))
    at = docs.columns.index(text_column)
    # The cuts grow with the documents: one plan for every size.
    return keyed.hint("merge").join(cuts, key, "left").select(*docs.columns, spans).mapInArrow(lambda b: _cut(b, at), docs.schema)
