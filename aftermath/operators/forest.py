"""Bagged regression trees grown level by level from histograms.

Equal training rows are counted, and every value is replaced by the number of its bin.  For each level, tasks sum weights and
labels by tree, node, feature and bin; a feature's commonest bin is left out and found by subtraction, so a row costs as much as
it has uncommon values, however many indicator columns there are.  Each tree's sums then meet to choose its splits.  Only the
nodes of the trees come to the driver.  The result is an MLlib forest.

A row that stands for ``n`` equal ones is drawn for a tree as often as ``n`` rows would be: by a Poisson number with mean ``n``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.session import required_shared_dir, written

POINTS = 256  # values of a feature that a batch of rows names at most, evenly spaced by rank
BUFFER_ROWS = 1 << 18  # rows whose sums a task makes at once
CHUNK = 512  # nodes of a tree whose splits are chosen together
BATCH_BYTES = 1 << 23  # sums that a task hands over at once
SUMS = ["tree", "chunk", "block", "cells", "weight", "label", "totals"]
SHARES = {"all": 1.0, "onethird": 1 / 3}


def _points(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        x, n, found = np.stack(frame["x"]), frame["n"].to_numpy(), []
        for feature in range(x.shape[1]):
            values, at = np.unique(x[:, feature], return_inverse=True)
            rows = np.bincount(at, n)
            if len(values) > POINTS:
                place = np.minimum((np.cumsum(rows) / rows.sum() * POINTS).astype(int), POINTS - 1)
                first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
                values, rows = values[first], np.add.reduceat(rows, first)
            found.append((np.full(len(values), feature), values, rows))
        yield pd.DataFrame(dict(zip(("feature", "value", "n"), map(np.concatenate, zip(*found)))))


def _cuts(points: pd.DataFrame, bins: int) -> pd.DataFrame:
    """The upper limits of a feature's bins but the last, and its commonest bin."""
    points = points.sort_values("value")
    values, rows = points["value"].to_numpy(), points["n"].to_numpy()
    last = np.arange(len(values) - 1)
    if len(values) > bins:
        last = np.unique(np.searchsorted(np.cumsum(rows), rows.sum() * np.arange(1, bins) / bins))
        last = last[last < len(values) - 1]
    cuts = (values[last] + values[last + 1]) / 2
    common = np.bincount(np.searchsorted(cuts, values), rows).argmax()
    return pd.DataFrame({"feature": points["feature"].iloc[:1], "cuts": [cuts], "common": [common]})


class _Bins:
    """Where each feature's bins lie in a line of all bins."""

    def __init__(self, cuts: list[np.ndarray], common: np.ndarray):
        self.cuts, self.common = cuts, common
        sizes = np.array([len(c) + 1 for c in cuts])
        self.start, self.total = np.cumsum(sizes) - sizes, int(sizes.sum())
        self.feature = np.repeat(np.arange(len(cuts)), sizes)

    def pack(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches of rows as one row each; its number seeds the draws of its rows."""
        for frame in frames:
            x = np.stack(frame["x"])
            binned = np.stack([np.searchsorted(cuts, x[:, k]) for k, cuts in enumerate(self.cuts)], axis=1).astype(np.uint8)
            y, n = frame["y"].to_numpy(float), frame["n"].to_numpy(np.int64)
            yield pd.DataFrame({"block": frame["place"].iloc[:1], "x": [binned.tobytes()], "y": [y.tobytes()], "n": [n.tobytes()]})


class _Tree:
    """Nodes by level; a node's right child follows its left one.  ``left`` is -1 for nodes without children."""

    def __init__(self):
        self.left, self.feature, self.cut = np.array([-1], np.int32), np.zeros(1, np.int32), np.zeros(1, np.uint8)
        self.first = 0  # the first node of the last level

    def place(self, x: np.ndarray) -> np.ndarray:
        """Each row's node in the last level, from 0; less than 0 if it ended before."""
        node, row = np.zeros(len(x), np.int32), np.arange(len(x))
        while len(row):
            row = row[self.left[node[row]] >= 0]
            at = node[row]
            node[row] = self.left[at] + (x[row, self.feature[at]] > self.cut[at])
        return node - self.first

    def grow(self, found: pd.DataFrame) -> None:
        """Split the nodes of the last level as found."""
        split = found["feature"].to_numpy() >= 0
        end, new = len(self.left), 2 * int(split.sum())
        self.left[self.first :][split] = end + np.arange(0, new, 2)
        self.feature[self.first :], self.cut[self.first :] = np.maximum(found["feature"], 0), found["cut"]
        self.first = end
        self.left = np.r_[self.left, np.full(new, -1, np.int32)]
        self.feature, self.cut = np.r_[self.feature, np.zeros(new, np.int32)], np.r_[self.cut, np.zeros(new, np.uint8)]


def _buffers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, rows = [], 0
    for frame in frames:
        for k in range(len(frame)):
            held.append(frame.iloc[k : k + 1])
            rows += len(frame["y"].iloc[k]) // 8
            if rows >= BUFFER_ROWS:
                yield pd.concat(held)
                held, rows = [], 0
    if held:
        yield pd.concat(held)


def _sums(frames: Iterator[pd.DataFrame], bins: _Bins, trees: list[_Tree], seed: int, split: bool) -> Iterator[pd.DataFrame]:
    """Sums of weights and labels by node and bin, for each tree and chunk of nodes of its last level."""
    for held in _buffers(frames):
        y = np.frombuffer(b"".join(held["y"]))
        copies = [np.frombuffer(n, np.int64) for n in held["n"]]
        x = np.frombuffer(b"".join(held["x"]), np.uint8).reshape(len(y), -1)
        row, feature = np.nonzero(x != bins.common) if split else (np.zeros(0, int), np.zeros(0, int))
        slot = bins.start[feature] + x[row, feature]
        made, size = [], 0
        for number, tree in enumerate(trees):
            nodes = len(tree.left) - tree.first
            if not nodes:
                continue
            drawn = np.concatenate([np.random.default_rng([seed, number, block % 2**63]).poisson(n) for block, n in zip(held["block"], copies)]).astype(float)
            node = np.where(drawn > 0, tree.place(x), -1)
            here = node >= 0
            totals = np.stack([np.bincount(node[here], (drawn * v)[here], nodes) for v in (1.0, y, y * y)], axis=1)
            at = node[row]
            known = at >= 0
            cell, rows = at[known] * np.int64(bins.total) + slot[known], row[known]
            weight, label = (np.bincount(cell, v[rows], nodes * bins.total) for v in (drawn, drawn * y))
            cells = np.flatnonzero(weight)
            for chunk, first in enumerate(range(0, nodes, CHUNK)):
                low, high = np.searchsorted(cells, [first * bins.total, (first + CHUNK) * bins.total])
                mine = cells[low:high]
                parts = ((mine - first * bins.total).astype(np.int32), weight[mine].astype(np.int32), label[mine], totals[first : first + CHUNK])
                made.append((number, chunk, held["block"].iloc[0], *(p.tobytes() for p in parts)))
                size += sum(p.nbytes for p in parts)
                if size > BATCH_BYTES:
                    yield pd.DataFrame(made, columns=SUMS)
                    made, size = [], 0
        if made:
            yield pd.DataFrame(made, columns=SUMS)


def _splits(sums: pd.DataFrame, bins: _Bins, seed: int, depth: int, share: float, split: bool) -> pd.DataFrame:
    """The best split of each node of a chunk; feature -1 where none lowers the squared error."""
    sums = sums.sort_values("block")
    tree, chunk = int(sums["tree"].iloc[0]), int(sums["chunk"].iloc[0])
    totals = sum(np.frombuffer(t).reshape(-1, 3) for t in sums["totals"])
    n, total, squares = totals.T
    mean = total / np.maximum(n, 1)
    error = np.maximum(squares - total * mean, 0)
    out = pd.DataFrame({"tree": tree, "node": chunk * CHUNK + np.arange(len(n)), "n": n, "total": total, "squares": squares, "error": error, "feature": -1, "cut": 0, "gain": 0.0})
    if not split:
        return out
    weight, label = np.zeros(len(n) * bins.total), np.zeros(len(n) * bins.total)
    for cells, w, s in zip(sums["cells"], sums["weight"], sums["label"]):
        cells = np.frombuffer(cells, np.int32)
        weight[cells] += np.frombuffer(w, np.int32)
        label[cells] += np.frombuffer(s)
    weight, label = weight.reshape(len(n), -1), label.reshape(len(n), -1)
    label -= mean[:, None] * weight
    common = bins.start + bins.common
    weight[:, common] = n[:, None] - np.add.reduceat(weight, bins.start, axis=1)
    label[:, common] = -np.add.reduceat(label, bins.start, axis=1)
    low = np.cumsum(weight, axis=1) - bins.feature * n[:, None]
    high = n[:, None] - low
    gain = np.cumsum(label, axis=1) ** 2 * n[:, None] / np.maximum(low * high, 1)
    features = len(bins.cuts)
    if share < 1:
        order = np.random.default_rng([seed, tree, depth, chunk]).random((len(n), features)).argsort(axis=1)
        gain = np.where((order < np.ceil(share * features))[:, bins.feature], gain, 0)
    # Rounded, so that equally good splits stay equal whatever the order of the sums: the first one is taken.
    part = np.where((low > 0) & (high > 0) & (error > 1e-12 * squares)[:, None], gain / np.maximum(error, 1e-300)[:, None], 0).round(9)
    best = part.argmax(axis=1)
    better = part[np.arange(len(n)), best] > 0
    out["feature"] = np.where(better, bins.feature[best], -1)
    out["cut"] = np.where(better, best - bins.start[bins.feature[best]], 0)
    out["gain"] = np.where(better, gain[np.arange(len(n)), best], 0)
    return out


def fit_trees(rows: DataFrame, forest: RandomForestRegressor) -> RandomForestRegressionModel:
    """A forest with the estimator's settings from ``features, y, n, place``: distinct rows, their copies, and a hash of each."""
    spark, seed, depth = rows.sparkSession, forest.getSeed(), forest.getMaxDepth()
    share, most = SHARES[forest.getFeatureSubsetStrategy()], forest.getMaxBins()
    values = rows.select(vector_to_array("features").alias("x"), "y", "n", "place")
    points = values.mapInPandas(_points, "feature int, value double, n double").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    cuts = points.groupBy("feature").applyInPandas(lambda p: _cuts(p, most), "feature int, cuts array<double>, common int")
    cuts = cuts.toArrow().to_pandas().sort_values("feature")
    bins = _Bins([np.asarray(c, float) for c in cuts["cuts"]], cuts["common"].to_numpy())
    blocks = written(values.mapInPandas(bins.pack, "block long, x binary, y binary, n binary"))

    trees, levels = [_Tree() for _ in range(forest.getNumTrees())], []
    for level in range(depth + 1):
        shared, split = spark.sparkContext.broadcast(trees), level < depth
        sums = blocks.mapInPandas(
            lambda frames: _sums(frames, bins, shared.value, seed, split), "tree int, chunk int, block long, cells binary, weight binary, label binary, totals binary"
        )
        best = sums.repartition(len(trees) // 4 + 1, "tree", "chunk").groupBy("tree", "chunk").applyInPandas(
            lambda s: _splits(s, bins, seed, level, share, split),
            "tree int, node int, n double, total double, squares double, error double, feature int, cut int, gain double",
        )
        found = best.toArrow().to_pandas().sort_values(["tree", "node"])
        shared.unpersist()
        for number, nodes in found.groupby("tree"):
            tree = trees[number]
            levels.append(nodes.assign(node=nodes["node"] + tree.first))
            tree.grow(nodes)
        for number in set(range(len(trees))) - set(found["tree"]):
            trees[number].first = len(trees[number].left)
        if (found["feature"] < 0).all():
            break
    return _as_model(rows, forest, bins, trees, pd.concat(levels))


def _as_model(rows: DataFrame, forest: RandomForestRegressor, bins: _Bins, trees: list[_Tree], nodes: pd.DataFrame) -> RandomForestRegressionModel:
    """The trees as an MLlib model: one without splits is saved, given these nodes and loaded."""
    spark = rows.sparkSession
    path = f"{required_shared_dir(spark)}/aftermath-{spark.sparkContext.applicationId}/forest-{uuid.uuid4().hex}"
    one = rows.select("features", "y").limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(64))))
    forest.fit(one.coalesce(1)).save(path)
    schema = spark.read.parquet(f"{path}/data").schema

    nodes = nodes.sort_values(["tree", "node"])
    inner = nodes["feature"].to_numpy() >= 0
    left = np.concatenate([tree.left for tree in trees])
    flat = nodes.assign(
        left=left,
        right=np.where(inner, left + 1, -1),
        prediction=nodes["total"] / np.maximum(nodes["n"], 1),
        impurity=nodes["error"] / np.maximum(nodes["n"], 1),
        gain=np.where(inner, nodes["gain"] / np.maximum(nodes["n"], 1), -1.0),
        threshold=[bins.cuts[f][c] if f >= 0 else None for f, c in zip(nodes["feature"], nodes["cut"])],
    )
    table = spark.createDataFrame(pa.Table.from_pandas(flat, preserve_index=False))
    split = F.struct(
        F.col("feature").alias("featureIndex"), F.array_compact(F.array("threshold")).alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")
    )
    node = {
        "id": F.col("node"), "prediction": F.col("prediction"), "impurity": F.col("impurity"), "impurityStats": F.array("n", "total", "squares"),
        "rawCount": F.col("n").cast("long"), "gain": F.col("gain"), "leftChild": F.col("left"), "rightChild": F.col("right"), "split": split,
    }
    data = F.struct(*(node[f.name].alias(f.name) for f in schema["nodeData"].dataType.fields)).cast(schema["nodeData"].dataType)
    table.select(F.col("tree").alias("treeID"), data.alias("nodeData")).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestRegressionModel.load(path)
