"""Exact comparison of candidate sets: which of them overlap enough to be linked.

Candidate search says which sets may be similar; this module fetches their items and compares
them.  Candidates that hang together are compared in one place, so each set is shipped once rather
than once per pair.  A large group is cut into runs of bounded size and every two runs meet in a
task of their own.  Only links that join two parts come out, never all pairs of a group.

Sets of little in common hang together in chains, which grow faster than the table.  ``without_chains`` first
takes large groups apart by short sketches, which rule out most pairs and never a similar one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.components import connected_components
from aftermath.llm.staging import saved

RUN_ITEMS, RUN_SETS = 1 << 19, 1 << 10  # most items and sets of one run; a task compares two runs
ITEM_BYTES = 5  # of each item's hash; two sets of 1,000 items confuse a pair of theirs once in a million comparisons
SKETCH_BITS, SKETCH_SETS = 512, 1 << 12  # bits of a sketch; most sketches of one run
_COLUMNS = 4096  # items compared at once


def packed(items: np.ndarray) -> bytes:
    """The low bytes of uint64 items, for shipping."""
    return items.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :ITEM_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // ITEM_BYTES, 8), np.uint8)
    out[:, :ITEM_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, ITEM_BYTES)
    return out.view("<u8").ravel()


def sketch(items: np.ndarray) -> bytes:
    """Whether an odd number of uint64 items falls on each bit: two sets differ in as many items, at least, as their sketches in bits."""
    return np.packbits(np.bincount((items & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of arrays without repeats."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    shared = counts[item] > 1
    owner, item = owner[shared], number[item[shared]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, _COLUMNS):
        i, j = np.searchsorted(item, (low, low + _COLUMNS))
        grid = np.zeros((len(sets), int(item[j - 1]) - low + 1), np.float32)
        grid[owner[i:j], item[i:j] - low] = 1
        out += grid @ grid.T
    return out


def _spanning(nodes: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all linked nodes, without cycles; ``linked`` says which of some places are linked with one."""
    todo, out = np.arange(len(nodes)), []
    while len(todo):
        reach, todo = [todo[0]], todo[1:]
        while reach and len(todo):
            at = reach.pop()
            hit = linked(at, todo)
            new, todo = todo[hit], todo[~hit]
            out += [(int(nodes[at]), int(nodes[x])) for x in new]
            reach += new.tolist()
    return out


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links ``100 * intersection >= percent * union`` that connect all linked sets, without cycles."""
    sizes = np.array([len(s) for s in sets])
    common = _overlaps(sets).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return _spanning(nodes, lambda at, others: linked[at, others])


def possible_links(nodes: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links between sets that may be similar by their sizes and sketches; they connect all similar sets."""
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(nodes), -1)

    def linked(at: int, others: np.ndarray) -> np.ndarray:
        apart = np.maximum(np.bitwise_count(bits[others] ^ bits[at]).sum(axis=1, dtype=np.int64), np.abs(sizes[others] - sizes[at]))
        return (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[at])

    return _spanning(nodes, linked)


def _compare(batches: Iterator[pa.RecordBatch], links: Callable[[list[int], list[int], list[bytes]], list[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
    """The links of each run pair, from its nodes, sizes and items; rows arrive sorted by it."""
    key, nodes, sizes, sets, found = None, [], [], [], []
    for batch in batches:
        for c, i, j, node, size, items in zip(*(batch.column(k).to_pylist() for k in ("cluster", "i", "j", "node", "size", "items"))):
            if key != (c, i, j):
                found += links(nodes, sizes, sets) if len(nodes) > 1 else []
                key, nodes, sizes, sets = (c, i, j), [], [], []
            if not nodes or nodes[-1] != node:
                nodes.append(node)
                sizes.append(size)
                sets.append(items)
        yield _links_batch(found)
        found = []
    yield _links_batch(links(nodes, sizes, sets) if len(nodes) > 1 else [])


def _links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch({name: pa.array([link[k] for link in links], pa.int64()) for k, name in enumerate("ab")})


def _meetings(clusters: DataFrame, run_sets: int, run_items: int | None = None) -> DataFrame:
    """``cluster, i, j, node, size``: the nodes of each two runs ``i`` and ``j`` of a cluster."""
    by_items = [F.sum("size") / run_items] if run_items else [F.lit(1.0)]
    runs = clusters.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / run_sets, *by_items)).cast("int").alias("runs"), F.count("*").alias("n")).where("n > 1")
    own, other = F.expr("cast(pmod(xxhash64(node), runs) AS INT)").alias("own"), F.explode(F.expr("sequence(0, runs - 1)")).alias("other")
    cut = clusters.join(runs.drop("n"), "cluster").select(*clusters.columns, own, other)
    return cut.select(*clusters.columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _met(meetings: DataFrame) -> DataFrame:
    return meetings.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "node")


def holders_linked(entries: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from the smallest ``node`` of each ``entry`` to the others that hold it.

    The smallest is found by partial minima.  It comes back from a table, so that the join can split a frequent entry
    among tasks.
    """
    firsts = saved(entries.groupBy("entry").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most").select("entry", "a"))
    return entries.hint("merge").join(firsts, "entry").select("a", F.col("node").alias("b")).where("a < b")


def similar_links(clusters: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the sets of each cluster that are similar enough.

    ``clusters``: ``cluster``, ``node`` (long) and ``size``, one row a node.  ``items``: ``node`` and ``items`` (``packed``);
    equal rows may repeat and nodes without a cluster are left out.  Two sets are linked when
    ``100 * intersection >= percent * union``.  All pairs of a cluster are compared; those links are returned
    that connect the same sets as all links do.
    """
    tasks = _meetings(clusters.select("cluster", "node", "size"), RUN_SETS, RUN_ITEMS)
    exact = lambda nodes, sizes, sets: spanning_links(np.array(nodes), [_unpacked(s) for s in sets], percent)
    # Sets and clusters grow together: one plan for every size.
    return _met(items.hint("merge").join(tasks, "node")).mapInArrow(lambda batches: _compare(batches, exact), "a long, b long")


def without_chains(clusters: DataFrame, sets: DataFrame, percent: int, largest: int = RUN_SETS) -> DataFrame:
    """The ``clusters``, those of more than ``largest`` nodes taken apart where no two sets can be similar.

    ``sets`` has ``node``, ``size``, ``sketch`` and ``entries``, one row a node; similar sets share an entry.  Only sets that
    share one are compared, by their sketches.  Nodes that are similar to no other are left out of large clusters.
    """
    large = clusters.groupBy("cluster").count().where(F.col("count") > largest).select("cluster")
    chained = saved(clusters.join(large, "cluster", "left_semi"))
    if chained.isEmpty():
        return clusters
    held = saved(sets.join(chained.select("node"), "node", "left_semi"))
    holders = held.select(F.explode("entries").alias("cluster"), "node", "size", F.col("sketch").alias("items"))
    possible = lambda nodes, sizes, sketches: possible_links(np.array(nodes), np.array(sizes), sketches, percent)
    links = _met(_meetings(holders, SKETCH_SETS)).mapInArrow(lambda batches: _compare(batches, possible), "a long, b long")
    parts = connected_components(links).withColumnRenamed("component", "cluster").join(chained.select("node", "size"), "node")
    return saved(clusters.join(large, "cluster", "left_anti").unionByName(parts))
