"""Cut a table into shards along a Hilbert curve over several of its columns.

Readers that want one language, a few sources or a range of lengths can then skip most files, whichever of these columns
they filter by.  Each column is divided into equally frequent steps, which makes every row a cell of a grid.  The curve visits all
cells so that neighbours on it are neighbours in the grid.  Rows are sorted by their place on the curve and cut into
runs of equal length.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from aftermath.llm.staging import fresh, saved

BITS = 5  # steps of a column: 2**BITS


def curve_moves(dims: int) -> list[int]:
    """The curve's table: for each state and corner of a cube, ``next state * 2**dims + place of the corner``.

    A state says at which corner the curve enters a cube (``enter``) and along which axis it leaves it (``axis``).  Corners are
    visited in the order of a Gray code that is turned accordingly; every corner holds a smaller cube with a state of its own.
    """
    corners = 1 << dims
    turn = lambda x, by: (x << by % dims | x >> (dims - by % dims)) & (corners - 1)
    gray = lambda x: x ^ x >> 1
    order = {gray(x): x for x in range(corners)}
    ones = lambda x: (x ^ (x + 1)).bit_length() - 1  # trailing ones
    out = []
    for enter in range(corners):
        for axis in range(dims):
            for corner in range(corners):
                place = order[turn(corner ^ enter, dims - (axis + 1) % dims)]
                inner = gray((place - 1) // 2 * 2) if place else 0
                along = ones(place if place % 2 else place - 1) if place else 0
                state = (enter ^ turn(inner, axis + 1)) * dims + (axis + along + 1) % dims
                out.append(state * corners + place)
    return out


def curve_place(steps: Sequence[Column], bits: int = BITS) -> Column:
    """Where the cell with these steps (from 0 to ``2**bits - 1``) lies on the Hilbert curve."""
    dims = len(steps)
    moves = F.array(*map(F.lit, curve_moves(dims)))
    move, place = F.lit(0), F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        corner = sum((F.shiftleft(F.shiftright(step, bit).bitwiseAND(1), k) for k, step in enumerate(steps)), F.lit(0))
        move = F.get(moves, F.shiftright(move, dims) * (1 << dims) + corner)
        place = place * (1 << dims) + move.bitwiseAND((1 << dims) - 1)
    return place


def _limits_below(value: Column, limits: Sequence[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x < value))


def _steps(rows: DataFrame, by: Sequence[str], bits: int) -> list[Column]:
    """For each column the step that holds its value: about as many rows in each, but equal values together; nulls in the first.

    Texts count by the six bytes after what all of them begin with.
    """
    kinds = [rows.schema[c].dataType for c in by]
    texts = [c for c, kind in zip(by, kinds) if isinstance(kind, StringType)]
    ends = rows.agg(*(f(c).alias(f"{f.__name__}{k}") for k, c in enumerate(texts) for f in (F.min, F.max))).first() if texts else ()
    values = []
    for c, kind in zip(by, kinds):
        if c in texts:
            low, high = ((x or "").encode() for x in ends[2 * texts.index(c) : 2 * texts.index(c) + 2])
            same = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
            raw = F.rpad(F.hex(F.expr(f"substring(cast(`{c}` AS binary), {same + 1}, 6)")), 12, "0")
            values.append(F.conv(raw, 16, 10).cast("double"))
        elif isinstance(kind, NumericType):
            values.append(F.col(c).cast("double"))
        else:
            values.append(F.unix_micros(F.col(c).cast("timestamp")).cast("double"))
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    bounds = rows.agg(*(F.percentile_approx(v, shares, 1 << bits + 5).alias(f"c{k}") for k, v in enumerate(values))).first()
    return [_limits_below(v, b) if b else F.lit(0) for v, b in zip(values, bounds)]


def shard_along_curve(rows: DataFrame, by: Sequence[str], shards: int, ties: Sequence[str] = (), bits: int = BITS) -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot`` (the row's place in its shard, without gaps from 0).

    ``by``: columns by which readers filter; numbers, dates and texts will do.  ``ties`` order the rows of one cell and should tell most of them
    apart, so that frequent cells can be sorted by many tasks.  The numbers of rows of two shards differ by at most one.

    All columns stay; write the result with ``partitionBy("shard")`` to get one folder a shard.  Nulls count as the smallest
    value; rows that are equal in all columns may swap places from run to run; with fewer rows than shards some
    stay empty; an empty table gives an empty one.
    """
    steps = _steps(rows, by, bits)
    names = [fresh(rows, f"step{k}") for k in range(len(by))]
    place, part, row = (fresh(rows, name) for name in ("curve_place", "curve_part", "curve_row"))
    placed = rows.withColumns(dict(zip(names, steps))).withColumn(place, curve_place([F.col(c) for c in names], bits)).drop(*names)
    order = [place, *ties]
    sorted_rows = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(part, F.spark_partition_id()).withColumn(row, F.monotonically_increasing_id())
    # The limits of the ranges come from samples: written once, the rows stay where they are.
    sorted_rows = saved(sorted_rows)
    counts = sorted_rows.groupBy(part).agg(F.count("*").alias("n"))
    # One row a partition, whatever the number of rows.
    whole = Window.orderBy(part)
    before = counts.select(part, (F.sum("n").over(whole) - F.col("n")).alias("before"), F.sum("n").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    numbered = sorted_rows.join(F.broadcast(before), part).withColumn(row, F.col("before") + F.col(row).bitwiseAND((1 << 33) - 1))
    shard = F.expr(f"`{row}` * {shards} div total")
    numbered = numbered.withColumn("shard", shard.cast("int"))
    slot = F.col(row) - F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return numbered.withColumn("slot", slot).select(*rows.columns, "shard", "slot")
