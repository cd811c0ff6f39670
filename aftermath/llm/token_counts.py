"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer splits each word into the pieces with the best total score.  To know how many pieces there
are, the ids aren't needed: an Aho-Corasick automaton lists all vocabulary pieces in a word in one pass, and
dynamic programming carries, for every end, the best score and the number of pieces that reach it.  Of equal
scores the piece that starts first wins, as in the ``tokenizers`` library.  Words recur, so each distinct one is
worked out once a worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
UNKNOWN_COST = 10.0  # below the lowest score: what an unknown character costs
WORDS = 500_000  # distinct words kept by a worker


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a ``sentencepiece`` model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]


class PieceCounter:
    """``count(text)``: pieces of a text whose spaces are marked and split before each mark."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_COST
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.found.iter(word):
            ending[end].append(piece)
        # For each end: best score, pieces, and whether the last one is unknown (neighbours of these are one piece).
        best = [(0.0, 0, False)]
        for end, pieces in enumerate(ending, 1):
            pick = None
            single = False
            for length, score in sorted(pieces, reverse=True):  # those that start first come first
                before = best[end - length]
                single |= length == 1
                if pick is None or before[0] + score > pick[0]:
                    pick = (before[0] + score, before[1] + 1, False)
            if not single:
                before = best[end - 1]
                if pick is None or before[0] + self.unknown > pick[0]:
                    pick = (before[0] + self.unknown, before[1] + (not before[2]), True)
            best.append(pick)
        return best[-1][1]

    def count(self, text: str) -> int:
        words = text.split(" ")
        if not words[0] and (len(words) > 1 or not text):
            words = words[1:]  # a leading space is the first word's mark
        total, known = 0, self.known
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= WORDS:
                    known.clear()
                n = known[word] = self.count_word(SPACE + word)
            total += n
        return total


@lru_cache(maxsize=1)
def counter(path: str) -> PieceCounter:
    """One counter a worker process."""
    return PieceCounter(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_tokens`` for each row of ``docs``, beside its id.

    Null and empty texts have none.  Repeated rows are counted each, null ids stay null, other columns are ignored,
    an empty table gives an empty one.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary_path).count
        for batch in batches:
            counts = [count(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch({"id": batch.column(0), "n_tokens": pa.array(counts, pa.int64())})

    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, n_tokens long").withColumnRenamed("id", id_column)
