"""A quality score that can be read: an additive model of text figures with pairwise interactions.

The score of a text is a sum of table entries: one table for each figure (word length, share of symbols,
repetition ...) and one for each of a few pairs of figures.  The tables are learned by boosting shallow trees in
turn, one figure after another, so that related figures share an effect instead of cancelling each other.  Scoring
is a few table lookups a text, and every table can be printed and checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.line_cleaning import Limits, judge, repeated_words
from aftermath.llm.staging import saved
from aftermath.llm.wordhash import chunks, mix, text_bytes, words

FIGURES = (
    "log_words", "word_length", "symbols", "bars", "capitals", "digits", "exclamations", "sentence_ends", "repeated_windows",
    "repeated_neighbours", "distinct_words", "repeated_lines", "words_a_line",
)
TRAINING_ROWS = 100_000  # labelled texts that the model is fitted on: all, or about so many drawn by hash
BINS, GRID = 48, 8


def text_figures(column: pa.Array) -> np.ndarray:
    """One row of ``FIGURES`` for each text; null texts count as empty."""
    out = []
    for i, j in chunks(column):
        data, offsets = text_bytes(column.slice(i, j - i))
        found = words(data, offsets)
        judged = judge(data, offsets, Limits())[0]
        running = lambda marks: (lambda s: s[offsets[1:]] - s[offsets[:-1]])(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)]))
        n, size = np.diff(found.bounds), np.maximum(np.diff(found.bounds), 1)
        text = np.repeat(np.arange(j - i), n)
        upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
        last = data[found.ends - 1] if len(found.ends) else np.zeros(0, np.uint8)
        again = np.zeros(len(text), bool)
        again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
        distinct = np.bincount(text[np.unique(mix(found.hashes + text.astype(np.uint64)), return_index=True)[1]], minlength=j - i)
        lines = running(data == 10) + 1
        out.append(
            np.stack(
                [
                    np.log1p(n), judged["word_chars"] / size, judged["n_symbols"] / size, running(data == 124) / size, running(upper) / np.maximum(running(upper | lower), 1),
                    running((data >= 48) & (data <= 57)) / size, running(data == 33) / size, found.per_text(np.isin(last, list(b".!?"))) / size,
                    found.per_text(repeated_words(found)) / size, found.per_text(again) / size, distinct / size, judged["n_dup_lines"] / lines, n / lines,
                ],
                axis=1,
            )
        )
    return np.concatenate(out) if out else np.zeros((0, len(FIGURES)))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Value of each bin under the best tree of this depth on one figure."""
    g, w = gradient.sum(), weight.sum()
    value = np.full(len(gradient), g / (w + 1))
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left_g**2 / (left_w + 1) + (g - left_g) ** 2 / (w - left_w + 1)
        at = int(gain.argmax())
        if gain[at] > g * g / (w + 1) + 1e-9:
            value[: at + 1] = _tree(gradient[: at + 1], weight[: at + 1], depth - 1)
            value[at + 1 :] = _tree(gradient[at + 1 :], weight[at + 1 :], depth - 1)
    return value


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of a grid cut once in each direction where it helps most, and the gain."""
    sums = []
    for grid in (gradient, weight):
        s = grid.cumsum(0).cumsum(1)
        a = s[:-1, :-1]
        sums.append(np.stack([a, s[:-1, -1:] - a, s[-1:, :-1] - a, s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + a]))
    leaf = sums[0] / (sums[1] + 1)
    gain = (sums[0] * leaf).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = np.empty_like(gradient)
    value[: i + 1, : j + 1], value[: i + 1, j + 1 :], value[i + 1 :, : j + 1], value[i + 1 :, j + 1 :] = leaf[:, i, j]
    return value, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Bin edges and tables; ``score`` is the chance of label 1."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, figures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, figures[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def coarse(self, bins: np.ndarray, k: int) -> np.ndarray:
        return bins[:, k] * GRID // (len(self.edges[k]) + 1)

    def score(self, figures: np.ndarray) -> np.ndarray:
        bins = self.bins(figures)
        total = self.base + sum(t[bins[:, k]] for k, t in enumerate(self.tables))
        for (i, j), table in self.pairs.items():
            total = total + table[self.coarse(bins, i), self.coarse(bins, j)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(figures: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, pairs: int = 5) -> AdditiveModel:
    """Boost one table a figure in turn, then tables for the pairs that explain most of what is left.

    Without both labels among the rows, every text gets the same score: their mean, or 0.5 without rows.
    """
    count = figures.shape[1]
    edges = [np.unique(np.quantile(figures[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(labels) else np.zeros(0) for k in range(count)]
    mean = np.clip(labels.mean(), 1e-4, 1 - 1e-4) if len(labels) else 0.5
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(figures)
    total = np.full(len(labels), model.base)
    chance = lambda: 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            p = chance()
            step = rate * _tree(np.bincount(bins[:, k], labels - p, len(table)), np.bincount(bins[:, k], p * (1 - p), len(table)), 2)
            table += step
            total += step[bins[:, k]]

    cells = {(i, j): model.coarse(bins, i) * GRID + model.coarse(bins, j) for i, j in combinations(range(count), 2)}

    def best(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        p = chance()
        return _quadrants(*(np.bincount(cells[pair], v, GRID * GRID).reshape(GRID, GRID) for v in (labels - p, p * (1 - p))))

    chosen = sorted(cells, key=lambda pair: -best(pair)[1])[:pairs]
    model.pairs = {pair: np.zeros((GRID, GRID)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            step = rate * best(pair)[0]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> tuple[DataFrame, AdditiveModel]:
    """Score every document after learning from labelled ones.

    ``labels`` holds ids and 0/1 labels; the model is fitted on about ``TRAINING_ROWS`` of the labelled documents at most and
    sees their texts only.  Returns one row a document (id, ``score`` from 0 to 1, ``predicted`` 0 or 1) and the model.
    Null texts are scored as empty ones, null labels and ids aren't learned from, rows that repeat an id are scored
    each, other columns are ignored, and an empty table gives an empty one.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_figures(batch.column(1))
            lists = pa.FixedSizeListArray.from_arrays(rows.ravel(), len(FIGURES)).cast(pa.list_(pa.float64()))
            yield pa.record_batch({"id": batch.column(0), "figures": lists})

    # Figures are small: texts are read once, for learning and scoring alike.
    measured = saved(docs.select(id_column, text_column).mapInArrow(measure, f"id {kind}, figures array<double>"))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna().dropDuplicates(["id"])
    labelled = saved(measured.join(known, "id"))
    share = min(1.0, TRAINING_ROWS / max(labelled.count(), 1))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = labelled.where(drawn).select("figures", "label").toArrow()
    rows = np.array(sample["figures"].to_pylist(), np.float64).reshape(-1, len(FIGURES))
    order = np.lexsort(rows.T)  # the same model for every layout of the input
    model = fit(rows[order], sample["label"].to_numpy().astype(np.float64)[order])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(batch.column(1).flatten().to_numpy().reshape(-1, len(FIGURES)))
            yield pa.record_batch({"id": batch.column(0), "score": values, "predicted": (values >= 0.5).astype(np.int32)})

    return measured.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_column), model
