"""Token ids of whole texts under a byte-level BPE vocabulary, fast enough for a corpus."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TextEncoder:
    """``encode(text)`` gives the ids that ``tokenizers`` gives without added special tokens.

    The vocabulary of the tokenizer's file is handed to ``tiktoken``, which merges the same pairs in the same
    order several times faster.  Only texts that hold a special token's string go to the tokenizer itself.
    """

    def __init__(self, path: str):
        self.slow = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.special = [token.content for token in self.slow.get_added_tokens_decoder().values()]
        byte_of = _byte_of()
        # Ids number the merges in their order, so the pair with the lowest id is merged next.
        ranks = {bytes(byte_of[c] for c in token): k for token, k in vocabulary.items() if token not in self.special}
        self.fast = tiktoken.Encoding("texts", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special=set(), disallowed_special=())


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder a worker process."""
    return TextEncoder(path)
