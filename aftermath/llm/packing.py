"""Best-fit packing of documents into training sequences under several capacities at once.

A sequence has room for so many tokens, so many documents and so much attention cost (the sum of squared
document lengths, when attention stays inside documents).  Pieces are placed longest first.  Each goes to the
open sequence that has room in every capacity and whose remaining capacities, after placing, have the smallest
weighted norm; a new sequence is opened only when none fits.

Pieces are dealt at random into groups of bounded size, and each group is packed by one task.  A group ends
with about one partly filled sequence, a loss that doesn't grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.staging import saved
from aftermath.llm.tokens import encoder

GROUP = 1 << 14  # pieces packed by one task


@dataclass(frozen=True)
class Capacity:
    """Room of one sequence, and how much each capacity counts in the choice of a sequence."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity()) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; no length may exceed the tokens of a sequence."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights) / limits**2
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    smallest = lengths.min() if len(lengths) else 0
    room, names, used = np.empty((3, 1024)), np.empty(1024, np.int64), 0
    made = 0
    for at in order:
        need = np.array([lengths[at], 1, lengths[at] ** 2], np.float64)
        pick = -1
        if used:
            left = room[:, :used] - need[:, None]
            score = weights @ (left * left)
            score[(left < 0).any(axis=0)] = np.inf
            pick = int(score.argmin())
            if score[pick] == np.inf:
                pick = -1
        if pick < 0:
            if need[2] > limits[2]:
                raise ValueError(f"a piece of {lengths[at]} tokens exceeds the attention capacity")
            if used == room.shape[1]:
                room, names = np.hstack([room, np.empty_like(room)]), np.hstack([names, np.empty_like(names)])
            room[:, used], names[used] = limits, made
            pick, used, made = used, used + 1, made + 1
        sequence[at] = names[pick]
        offset[at] = limits[0] - room[0, pick]
        room[:, pick] -= need
        if room[0, pick] < smallest or room[1, pick] < 1:  # nothing more fits: closed
            used -= 1
            room[:, pick], names[pick] = room[:, used], names[used]
    return sequence, offset


def _pieces(batches: Iterator[pa.RecordBatch], path: str, size: int, end_id: int, with_tokens: bool) -> Iterator[pa.RecordBatch]:
    encode = encoder(path).encode
    for batch in batches:
        row, piece, start, length, crc, tokens = [], [], [], [], [], []
        for k, text in enumerate(batch.column(1)):
            ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
            # Only the first piece may be short, so that all others fill a sequence.
            cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
            for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                part = ids[a:b].tobytes()
                row.append(k)
                piece.append(n)
                start.append(a)
                length.append(b - a)
                crc.append(zlib.crc32(part))
                tokens.append(part)
        out = {"id": batch.column(0).take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32())}
        out |= {"start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
        if with_tokens:
            out["tokens"] = pa.array(tokens, pa.binary())
        yield pa.record_batch(out)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: Capacity = Capacity(),
    end_id: int = 0,
    with_tokens: bool = False,
) -> DataFrame:
    """Tokenize documents and place them in training sequences.

    Every document is the ids of its text, then ``end_id``; null texts count as empty.  Documents longer than a
    sequence are cut into pieces of its length, of which the first may be shorter.  Returns one row a piece: the
    document's id, ``piece`` (from 0), ``start`` (ids before it in the document), ``length``, ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in that sequence; ``with_tokens`` adds
    the ids as such bytes.  Repeated rows are documents of their own, null ids stay null, other columns are ignored,
    an empty table gives an empty one.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    columns = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", tokens binary" * with_tokens
    size = min(capacity.tokens, int(capacity.attention**0.5))
    cut = docs.select(id_column, text_column).mapInArrow(lambda b: _pieces(b, tokenizer_path, size, end_id, with_tokens), columns)
    pieces = saved(cut.withColumn("deal", F.monotonically_increasing_id()))
    groups = -(-pieces.count() // GROUP) or 1

    def pack(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        first = group["deal"][0].as_py() << 24  # names each group's sequences apart
        return group.drop(["deal"]).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("deal", F.expr(f"pmod(xxhash64(deal), {groups}L)"))
    return dealt.groupBy("deal").applyInArrow(pack, columns + ", sequence_id long, offset long").withColumnRenamed("id", id_column)
