"""Packing: every token once, capacities kept, few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from aftermath.llm.packing import Capacity, best_fit, pack_documents
from aftermath.llm.tokens import TextEncoder
from corpus import frame, odd_rows, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_come_back_from_their_sequences(spark):
    rows = odd_rows()
    pieces = pack_documents(frame(spark), PATH, with_tokens=True).collect()
    slow = Tokenizer.from_file(PATH)
    want = sorted((r[0], [*slow.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in rows)
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4")
        assert len(ids) == p.length and zlib.crc32(bytes(p.tokens)) == p.ids_crc32
        assert p.piece == 0 or p.length == 2048
        sequences[p.sequence_id].append((p.offset, p.length))
        if p.doc_id != 6:  # two different texts share this id
            texts[p.doc_id].append((p.piece, p.start, ids.tolist()))
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))] and sum(n for _, n in spans) <= 2048
    for doc, ids in want:
        if doc != 6:
            parts = sorted(texts[doc])
            assert [x for _, _, part in parts for x in part] == ids and [s for _, s, _ in parts] == [sum(len(p[2]) for p in parts[:k]) for k in range(len(parts))]
    assert pack_documents(frame(spark).limit(0), PATH).count() == 0


def test_every_capacity_holds():
    lengths = np.random.default_rng(1).integers(1, 900, 3000)
    capacity = Capacity(2048, 6, 1_200_000, (1.0, 0.2, 0.2))
    sequence, offset = best_fit(lengths, capacity)
    for limit, used in zip((2048, 6, 1_200_000), (lengths, np.ones_like(lengths), lengths**2)):
        assert np.bincount(sequence, used).max() <= limit
    free, _ = best_fit(lengths)
    assert free.max() + 1 <= np.ceil(lengths.sum() / 2048) + 1
    with pytest.raises(ValueError):
        best_fit(np.array([2000]), capacity)


def test_ids_are_those_of_the_tokenizer():
    encoder = TextEncoder(PATH)
    for text in ["", " ", "a  b", " x \n\n y", "it's 12 o'clock…", "<|endoftext|> a", "日本語 ü é", "a\t b\x1cc", prose(1, 500)]:
        assert encoder.encode(text).tolist() == encoder.slow.encode(text, add_special_tokens=False).ids
