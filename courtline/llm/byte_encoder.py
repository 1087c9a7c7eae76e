"""Token ids of whole texts by a byte-level `tokenizers` vocabulary.

The vocabulary file is read once and turned into ranks for the `tiktoken`
library, which gives the same ids several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level vocabularies cut a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_signs() -> dict[str, int]:
    """The printable character that such files write for each byte: itself, or one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteEncoder:
    """Encodes texts with the library's defaults: special strings in a text count as special tokens."""

    def __init__(self, vocabulary: str):
        spec, signs = json.loads(vocabulary), byte_signs()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(signs.__getitem__, w)): i for w, i in spec["model"]["vocab"].items() if w not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of ``text``; null counts as empty."""
        return self.encoding.encode_to_numpy(text or "", allowed_special="all")


@lru_cache(maxsize=2)
def byte_encoder_for(vocabulary: str) -> ByteEncoder:
    return ByteEncoder(vocabulary)
