"""Similarity join on word shingles: which documents are near copies of each other.

Every document is the set of its distinct word shingles.  Two documents are linked when the Jaccard
similarity of their sets reaches a threshold.  The join finds candidates by token combinations:

- Shingles are divided into classes by their hash.  Two similar sets of about ``n`` items differ in few items,
  so when there are more classes than such differences, some class has the same items in both.
- A set is therefore indexed by one combination for each class: all the items that it has there, some five to
  ten in large sets and single ones in small sets.  Documents that only share a licence line or a quoted
  passage have no combination in common, however frequent the passage is, and never meet.
- Documents that share a combination form candidate clusters, whose sets are compared exactly (``similar_sets``).
  Short documents with a common phrase chain up to large clusters, which are taken apart first.

The number of classes grows with the size of the set, in steps; a set near a step is indexed for both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.components import connected_components
from aftermath.llm.similar_sets import holders_linked, packed, similar_links, sketch, without_chains
from aftermath.llm.staging import fresh, in_bitmap, key_bitmap, saved
from aftermath.llm.wordhash import chunks, mix, shingles, text_bytes, words

SMALLEST = 40  # sets up to this size are indexed alike
STEP = 1.6  # from one size level to the next


def document_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z."""
    for i, j in chunks(column):
        found, bounds = shingles(words(*text_bytes(column.slice(i, j - i)), lower=True), width)
        for k in range(j - i):
            yield np.unique(found[bounds[k] : bounds[k + 1]])


def combinations(items: np.ndarray, percent: int, most: int | None = None) -> np.ndarray:
    """Index entries of one set (sorted distinct uint64): similar sets share at least one.

    Sets of ``n`` items or more that reach the threshold differ in ``n * (100 - percent) / percent`` items at most.
    There are somewhat more classes than that, because some may be empty.  That so many are empty as to
    miss a pair is as unlikely as two equal hashes.

    Pairs at the threshold agree in two fifths of their classes, others in more, so large sets can do with the
    ``most`` first ones: with 32, one such pair in ten million is missed.
    """
    n, top, out = len(items), SMALLEST, []
    while True:
        if n * percent <= top * 100:  # similar to some set of this level
            classes = int(top * 1.05 * (100 - percent) / percent) + 6
            own = ((items >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)
            own = own[: np.searchsorted(own, most)] if most else own
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))[: len(own)]
            if len(own):
                out.append(mix(np.add.reduceat(mix(items[: len(own)]), starts) + own[starts] * np.uint64(1 << 20) + np.uint64(top)))
        if n <= top:
            return np.concatenate(out) if out else items[:0]
        top = int(top * STEP)


def set_key(items: np.ndarray) -> int:
    """A number for the whole set; equal sets share it."""
    return int(mix(np.array([items.sum(dtype=np.uint64) + np.uint64(len(items))]))[0].view(np.int64)) if len(items) else 0


def _index(batches: Iterator[pa.RecordBatch], width: int, percent: int, most: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches, entries = [], [], [], []
        for items in document_sets(batch.column(1), width):
            sizes.append(len(items))
            keys.append(set_key(items))
            sketches.append(sketch(items))
            entries.append(combinations(items, percent, most).view(np.int64) if len(items) else np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, entries)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate(entries) if entries else np.zeros(0, np.int64))
        yield pa.record_batch({"id": batch.column(0), "size": pa.array(sizes, pa.int64()), "node": pa.array(keys, pa.int64()), "sketch": pa.array(sketches, pa.binary()), "entries": lists})


def _items(batches: Iterator[pa.RecordBatch], width: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sets whose keys may be wanted, each once a task."""
    seen = set()
    for batch in batches:
        keys, sets = [], []
        for items in document_sets(batch.column(0), width):
            key = set_key(items)
            if len(items) and key not in seen and in_bitmap(wanted, np.array([key]).view(np.uint64))[0]:
                seen.add(key)
                keys.append(key)
                sets.append(packed(items))
        yield pa.record_batch({"node": pa.array(keys, pa.int64()), "items": pa.array(sets, pa.binary())})


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3, percent: int = 90, most: int | None = None) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.  A document's set holds its
    distinct windows of ``width`` words; a shorter one has its whole word sequence as one item.  ``most`` limits the index
    entries of long documents (see ``combinations``); without it no link is missed.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of the set) and ``component_id``, the
    smallest id that links lead to, its own included.  Texts that are null, empty or blank have an empty set
    and are linked with nothing.  Rows that repeat an id are documents of their own.  A null id is never
    the smallest, unless no other is there.  Other columns are ignored; an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    indexed = saved(rows.mapInArrow(lambda b: _index(b, width, percent, most), f"id {kind}, size long, node long, sketch binary, entries array<long>"))

    sets = indexed.drop("id").dropDuplicates(["node"])
    entries = sets.select(F.explode("entries").alias("entry"), "node")
    near = connected_components(holders_linked(entries))
    sizes = indexed.select("node", "size").distinct()
    clusters = saved(near.join(sizes, "node").withColumnRenamed("component", "cluster"))
    clusters = without_chains(clusters, sets, percent)

    wanted = key_bitmap(clusters, "node")
    items = rows.select("text").mapInArrow(lambda b: _items(b, width, wanted), "node long, items binary")
    links = similar_links(clusters, items, percent)
    groups = connected_components(links).withColumnRenamed("component", "group")

    placed = indexed.select("id", "size", "node").join(groups, "node", "left")
    placed = saved(placed.withColumn("group", F.coalesce("group", "node")))
    smallest = placed.where("size > 0").groupBy("group").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, (placed["group"] == smallest["group"]) & (placed["size"] > 0), "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, but of linked documents only the one with the smallest id.

    Rows are told apart by id and text: those that repeat both stay or go together.
    """
    key = fresh(docs, "text_key")
    keyed = docs.withColumn(key, F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text")))
    groups = similar_documents(keyed, key, text_column, width, percent, most=32)
    copies = saved(groups.where(F.col(key) != F.col("component_id")).select(key).distinct())
    # The copies grow with the documents: one plan for every size.
    return keyed.hint("merge").join(copies, key, "left_anti").select(*docs.columns)
