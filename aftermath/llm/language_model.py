"""Score texts by how well each word fits between its neighbours.

A small network reads the two words on either side of a gap and predicts the word in it.  The sum of the log
probabilities of all words, each predicted from both sides, is the text's pseudo-likelihood: word salad, wrong
encodings and mixed languages score low.

Every word of the corpus has a probability of its own.  The network tells the most frequent words apart and predicts a class for each of the
others, by its ending; a word's share of its class follows from its count.  All words are counted.  Shares of the more
frequent ones, a bounded number, go out with the scoring tasks; those of the rest, which grow with the corpus, are joined.

Training runs where the data is, and learns from every word once.  In each pass every task trains on its share of the positions of its
texts, and the tasks' parameters are averaged by number of words.  The average depends a little on how the input is split.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.staging import saved
from aftermath.llm.wordhash import Words, chunks, mix, text_bytes, words

KNOWN, ENDINGS = 191, 64  # frequent words and groups of endings; one more class stands outside the text
CLASSES = KNOWN + ENDINGS + 1
OUTSIDE = CLASSES - 1
SIDE = 2  # words read on each side
HIDDEN = 16
CARRIED = 1 << 18  # most words whose shares every task holds
BATCH = 2048
SHAPES = ((2 * SIDE, CLASSES, HIDDEN), (HIDDEN, CLASSES), (CLASSES,))
_SIZES = [int(np.prod(s)) for s in SHAPES]


def _parts(flat: np.ndarray) -> list[np.ndarray]:
    return [p.reshape(s) for p, s in zip(np.split(flat, np.cumsum(_SIZES)[:-1]), SHAPES)]


def endings(found: Words) -> np.ndarray:
    """A group for each word by its last three bytes."""
    return (found.hash_spans(np.maximum(found.starts, found.ends - 3), found.ends) % np.uint64(ENDINGS)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with its ending, counted over some million words at a time."""
    held, groups, size = [], [], 0

    def counted() -> pa.RecordBatch:
        word, first, n = np.unique(np.concatenate(held), return_index=True, return_counts=True)
        return pa.record_batch({"word": word.view(np.int64), "ending": np.concatenate(groups)[first], "n": n.astype(np.int64)})

    for batch in batches:
        for i, j in chunks(batch.column(0)):
            found = words(*text_bytes(batch.column(0).slice(i, j - i)), lower=True)
            held.append(found.hashes)
            groups.append(endings(found))
            size += len(found.hashes)
            if size > 1 << 21:
                yield counted()
                held, groups, size = [], [], 0
    if size:
        yield counted()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` for every word of the corpus."""
    counts = texts.mapInArrow(_word_counts, "word long, ending long, n long")
    return saved(counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


class Vocabulary(NamedTuple):
    """What tasks know about the more frequent words."""

    known: np.ndarray  # hashes of the words that are classes of their own, sorted
    carried: np.ndarray  # hashes of the words whose shares are known, sorted
    shares: np.ndarray  # log of each one's share of its class
    totals: np.ndarray  # words of each ending, without the known ones


def learn_vocabulary(counts: DataFrame, most: int = CARRIED) -> Vocabulary:
    """The ``most`` frequent words, or somewhat fewer; equally frequent ones stay together."""
    step = F.floor(8 * F.log2("n"))  # steps of 9 %
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    enough = np.cumsum([r["count"] for r in steps]) <= most
    least = min((r["step"] for r, fits in zip(steps, enough) if fits), default=1 << 20)
    rows = counts.where(step >= least).toArrow()
    word, ending, n = rows["word"].to_numpy().view(np.uint64), rows["ending"].to_numpy(), rows["n"].to_numpy()
    order = np.lexsort((word.view(np.int64), -n))
    top = order[:KNOWN]
    totals = np.zeros(ENDINGS, np.int64)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n")).collect():
        totals[r["ending"]] = r["n"]
    np.subtract.at(totals, ending[top], n[top])
    shares = np.zeros(len(word))
    shares[order[KNOWN:]] = np.log(n[order[KNOWN:]] / totals[ending[order[KNOWN:]]])
    by_word = np.argsort(word)
    return Vocabulary(np.sort(word[top]), word[by_word], shares[by_word], totals)


def _found(sorted_words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in a sorted list, and whether it does."""
    if not len(sorted_words):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_words, wanted), len(sorted_words) - 1)
    return at, sorted_words[at] == wanted


def word_classes(found: Words, known: np.ndarray) -> np.ndarray:
    """The class of each word: its own if frequent, else that of its ending."""
    at, own = _found(known, found.hashes)
    return np.where(own, at, KNOWN + endings(found))


def contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The classes around each word; places before and after its text are ``OUTSIDE``."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first, last = bounds[text], bounds[text + 1]
    place = np.arange(len(classes))
    out = np.full((len(classes), 2 * SIDE), OUTSIDE)
    for k, gap in enumerate([g for g in range(-SIDE, SIDE + 1) if g]):
        there = (place + gap >= first) & (place + gap < last)
        out[there, k] = classes[place[there] + gap]
    return out


def _logits(around: np.ndarray, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How well every class fits each gap, at most 0, and the hidden values."""
    embedding, out, bias = _parts(parameters)
    hidden = embedding[0][around[:, 0]]
    for k in range(1, 2 * SIDE):
        hidden = hidden + embedding[k][around[:, k]]
    hidden = np.tanh(hidden)
    logits = hidden @ out + bias
    logits -= logits.max(axis=1, keepdims=True)
    return logits, hidden


def log_chances(around: np.ndarray, parameters: np.ndarray, target: np.ndarray | None = None) -> np.ndarray:
    """Log probability of each gap's ``target``, or of every class."""
    logits, _ = _logits(around, parameters)
    total = np.log(np.exp(logits).sum(axis=1))
    return logits - total[:, None] if target is None else logits[np.arange(len(target)), target] - total


def start() -> np.ndarray:
    rng = np.random.default_rng(3)
    return np.concatenate([rng.normal(0, 0.1, _SIZES[0] + _SIZES[1]), np.zeros(_SIZES[2])]).astype(np.float32)


def learn(parameters: np.ndarray, squares: np.ndarray, around: np.ndarray, target: np.ndarray, rate: float = 0.05) -> None:
    """One step on a batch, in place; ``squares`` holds the past squared gradients."""
    logits, hidden = _logits(around, parameters)
    error = np.exp(logits, out=logits)
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(target)), target] -= 1
    error /= len(target)
    _, out, _ = _parts(parameters)
    back = (error @ out.T) * (1 - hidden**2)
    inputs = np.zeros(SHAPES[0], np.float32)
    for k in range(2 * SIDE):
        at = (around[:, k, None] * HIDDEN + np.arange(HIDDEN)).ravel()
        inputs[k] = np.bincount(at, back.ravel(), CLASSES * HIDDEN).reshape(CLASSES, HIDDEN)
    gradient = np.concatenate([inputs.ravel(), (hidden.T @ error).ravel(), error.sum(axis=0)])
    squares += gradient**2
    parameters -= (rate * gradient / np.sqrt(squares + 1e-8)).astype(np.float32)


def _train(batches: Iterator[pa.RecordBatch], known: np.ndarray, parameters: np.ndarray, turn: int, passes: int) -> Iterator[pa.RecordBatch]:
    """Train on this pass's share of the positions of a task's texts; returns its parameters, each times the number of words learned from."""
    own, squares, learned = parameters.copy(), np.zeros(len(parameters), np.float32), 0
    for batch in batches:
        for i, j in chunks(batch.column(0)):
            found = words(*text_bytes(batch.column(0).slice(i, j - i)), lower=True)
            classes = word_classes(found, known)
            around = contexts(classes, found.bounds)
            luck = mix(found.hashes + np.arange(len(classes), dtype=np.uint64))
            masked = np.flatnonzero(luck % np.uint64(passes) == turn)
            masked = masked[np.argsort(luck[masked])]
            for at in range(0, len(masked), BATCH):
                some = masked[at : at + BATCH]
                learn(own, squares, around[some], classes[some])
            learned += len(masked)
    if learned:
        yield pa.record_batch({"k": np.arange(len(own), dtype=np.int32), "value": own.astype(np.float64) * learned, "n": np.full(len(own), learned, np.int64)})


def train(texts: DataFrame, known: np.ndarray, passes: int = 2) -> np.ndarray:
    """The network's parameters, learned from every word of all texts."""
    parameters = start()
    for turn in range(passes):
        trained = texts.mapInArrow(lambda b, p=parameters, t=turn: _train(b, known, p, t, passes), "k int, value double, n long")
        mean = trained.groupBy("k").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow()
        if mean.num_rows:
            parameters = parameters.copy()
            parameters[mean["k"].to_numpy()] = mean["value"].to_numpy()
    return parameters


def score_texts(column: pa.Array, vocabulary: Vocabulary, parameters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, pa.ListArray]]:
    """Number of words and summed log probability of each text, and the words whose shares have still to be added."""
    for i, j in chunks(column):
        found = words(*text_bytes(column.slice(i, j - i)), lower=True)
        classes = word_classes(found, vocabulary.known)
        around = contexts(classes, found.bounds)
        at, carried = _found(vocabulary.carried, found.hashes)
        each = np.where(carried, vocabulary.shares[at], 0.0) if len(vocabulary.carried) else np.zeros(len(classes))
        for k in range(0, len(classes), BATCH):
            each[k : k + BATCH] += log_chances(around[k : k + BATCH], parameters, classes[k : k + BATCH])
        total = np.concatenate([[0], np.cumsum(each)])
        rest = np.flatnonzero(~carried)
        lists = pa.ListArray.from_arrays(np.searchsorted(rest, found.bounds).astype(np.int32), found.hashes[rest].view(np.int64))
        yield np.diff(found.bounds), np.diff(total[found.bounds]), lists


def pseudo_likelihood(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carried: int = CARRIED) -> DataFrame:
    """Train on the documents' texts and score each of them.

    Returns the id, ``n_words``, ``log_likelihood`` (sum over all words) and ``per_word`` (its mean, null without words).
    ``carried`` bounds the words whose shares every task holds; it doesn't change the scores.
    Null and empty texts have a sum of 0.  Repeated rows are scored each, null ids stay null, other columns are
    ignored, an empty table gives an empty one.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    counts = count_words(docs.select(text_column))
    vocabulary = learn_vocabulary(counts, carried)
    parameters = train(docs.select(text_column), vocabulary.known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for n, total, rest in score_texts(batch.column(1), vocabulary, parameters):
                yield pa.record_batch({"id": batch.column(0).slice(done, len(n)), "n_words": n.astype(np.int64), "sure": total, "rest": rest})
                done += len(n)

    scored = docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, n_words long, sure double, rest array<long>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()))
    share = F.ln(F.try_divide("n", F.get(F.array(*map(F.lit, vocabulary.totals.tolist())), F.col("ending").cast("int"))))
    rest = scored.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    added = rest.join(counts.select("word", share.alias("share")), "word").groupBy("row").agg(F.sum(F.col("times") * F.col("share")).alias("added"))
    out = scored.join(added, "row", "left").withColumn("log_likelihood", F.col("sure") + F.coalesce("added", F.lit(0.0)))
    return out.select(F.col("id").alias(id_column), "n_words", "log_likelihood", F.expr("log_likelihood / nullif(n_words, 0)").alias("per_word"))
