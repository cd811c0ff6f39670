"""Fill-in-the-middle texts: move the middle of a document to its end.

A model trained on such texts learns to write what belongs between two given parts.  Where a text is cut and which form
it takes follow from a hash of its id alone, so the same document comes out the same in every run.

Texts are cut by code points in a pipeline of ``pyarrow.compute`` steps over whole batches: texts become lists of code points, which
are flattened beside the number of their text; each code point's place says which part it belongs to; a part's code
points are filtered out, made lists again and joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.llm.staging import fresh
from aftermath.llm.wordhash import text_bytes

PART_BYTES = 1 << 20  # text cut at once; longer texts are cut in several steps


@dataclass(frozen=True)
class Markers:
    """What stands before the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        for i, a in enumerate(self):
            for j, b in enumerate(self):
                if not a or i != j and a in b or any(a.endswith(b[:k]) for k in range(1, len(b))):
                    raise ValueError(f"markers {a!r} and {b!r} could be mistaken for each other")

    def __iter__(self) -> Iterator[str]:
        return iter((self.prefix, self.suffix, self.middle))


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts, long ones in parts that begin with a code point, and the first part of each text."""
    inner = np.arange(PART_BYTES, len(data), PART_BYTES)
    for _ in range(3):  # bytes within a code point
        inner = inner + ((data[np.minimum(inner, len(data) - 1)] & 0xC0) == 0x80)
    cuts = np.unique(np.concatenate([offsets, inner[inner < len(data)]]))
    parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    return parts, np.searchsorted(cuts, offsets)


def _code_points(texts: pa.Array) -> pa.ListArray:
    """A list of code points for each text."""
    data, offsets = text_bytes(texts)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    flat = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets).astype(np.int32), flat)


def _split(texts: pa.Array, first: pa.Array, last: pa.Array) -> list[pa.Array]:
    """Code points before ``first``, before ``last`` and after it, each joined; the numbers may lie outside a text."""
    units = _code_points(texts)
    sizes = pc.cast(pc.list_value_length(units), pa.int64())
    ends = [pc.min_element_wise(pc.max_element_wise(end, 0), sizes) for end in (first, last)]
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    begin = pc.take(pc.cast(units.offsets, pa.int64()), parent)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), begin)
    role = pc.add(*(pc.cast(pc.greater_equal(ordinal, pc.take(end, parent)), pa.int8()) for end in ends))
    counts = [ends[0], pc.subtract(ends[1], ends[0]), pc.subtract(sizes, ends[1])]
    out = []
    for k, count in enumerate(counts):
        bounds = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(count)]).cast(pa.int32())
        out.append(pc.binary_join(pa.ListArray.from_arrays(bounds, pc.filter(flat, pc.equal(role, k))), ""))
    return out


def _cut(texts: pa.Array, first: np.ndarray, last: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text."""
    parts, bounds = _parts(*text_bytes(texts))
    text = np.searchsorted(bounds, np.arange(len(parts)), "right") - 1
    before = np.append(0, np.cumsum(pc.utf8_length(parts).to_numpy(zero_copy_only=False)))
    before = before[:-1] - before[bounds[text]]  # code points of the text before the part
    sizes = np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False))
    pieces: list[list[pa.Array]] = [[], [], []]
    at = 0
    while at < len(parts):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + PART_BYTES, "right")))
        some = slice(at, to)
        cut = _split(parts[some], pa.array(first[text[some]] - before[some]), pa.array(last[text[some]] - before[some]))
        for done, new in zip(pieces, cut):
            done.append(new)
        at = to
    return [pc.binary_join(pa.ListArray.from_arrays(bounds.astype(np.int32), pa.concat_arrays(p or [pa.array([], pa.string())])), "") for p in pieces]


def _moved(batches: Iterator[pa.RecordBatch], markers: Markers) -> Iterator[pa.RecordBatch]:
    """Rebuild the texts in the first column that are to change."""
    for batch in batches:
        text, changed = batch["text"], pc.not_equal(batch["form"], "plain")
        some = batch.filter(changed)
        if some.num_rows:
            prefix, middle, suffix = _cut(some["text"], *(some[c].to_numpy() for c in ("first", "last")))
            psm = pc.binary_join_element_wise(markers.prefix, prefix, markers.suffix, suffix, markers.middle, middle, "")
            spm = pc.binary_join_element_wise(markers.suffix, suffix, markers.prefix, prefix, markers.middle, middle, "")
            text = pc.replace_with_mask(text, changed, pc.if_else(pc.equal(some["form"], "spm"), spm, psm))
        yield batch.select(["id", "n", "form", "first", "last"]).append_column("output", text)


def fill_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    changed_percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    markers: Markers = Markers(),
) -> DataFrame:
    """Texts for training a model to fill in a missing middle.

    ``changed_percent`` of the texts are cut at two places and rebuilt: prefix, suffix, middle (form ``psm``), or suffix, prefix, middle
    (``spm``, ``suffix_first_percent`` of them), each after its marker.  The others stay as they are (``plain``), as do empty texts and
    those that hold a marker.  Both places are equally likely anywhere in the text, its ends included.

    Returns one row per row of ``docs``: the id, ``n`` (code points of the text), ``form``, ``prefix_chars``, ``middle_chars`` (null if
    plain) and ``output``.  Null texts count as empty.  Rows that repeat an id are cut by the same hash, null ids
    by that of an empty text.  Other columns are ignored; an empty table gives an empty one.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.select("id", "text", digest.alias("digest"), F.length("text").cast("long").alias("n"))
    marked = F.col("text").rlike("|".join(map(re.escape, markers)))
    form = F.when((F.col("n") == 0) | marked | (number(2) % 100 >= changed_percent), "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    places = [number(k) % (F.col("n") + 1) for k in (0, 1)]
    rows = rows.select("id", "text", "n", form.alias("form"), F.least(*places).alias("first"), F.greatest(*places).alias("last"))
    out = rows.mapInArrow(lambda b: _moved(b, markers), f"id {kind}, n long, form string, first long, last long, output string")
    cut = F.col("form") != "plain"
    return out.select(F.col("id").alias(id_column), "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"), F.when(cut, F.col("last") - F.col("first")).alias("middle_chars"), "output")


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text from which ``fill_middle`` made an output."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def with_restored(filled: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """``fill_middle``'s rows with the text rebuilt from each output, to check that nothing is lost."""
    return filled.withColumn(fresh(filled, "restored"), restored(F.col("output"), F.col("form"), markers))
