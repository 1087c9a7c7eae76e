"""Token ids of whole texts by a `tokenizers` vocabulary that drops white space.

Such a tokenizer never joins characters across a space, so a text's ids are the
ids of its space-delimited chunks laid end to end. Words repeat, so each worker
process keeps the ids of the chunks it has met and calls the library for new
ones only.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

ID_TYPE = np.dtype("<u4")
CACHED_CHUNKS = 700_000
GROUP_CHARS = 1 << 20


class WordEncoder:
    """Encodes texts with the library's defaults: special strings in a text count as special tokens."""

    def __init__(self, vocabulary: str, cached_chunks: int = CACHED_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cached_chunks = cached_chunks
        self.known: dict[str, bytes] = {"": b""}

    def chunks(self, text: str) -> list[str]:
        """Space-delimited chunks of ``text``, each with its ids in ``known``."""
        found = text.replace("\n", " ").split(" ")
        new = set(found).difference(self.known)
        if new:
            if len(self.known) + len(new) > self.cached_chunks:
                self.known.clear()
                self.known[""] = b""
                new = set(found) - {""}
            self._learn(list(new))
        return found

    def _learn(self, words: list[str]) -> None:
        """Store the ids of new chunks, taking what is known of a chunk without its full stop or comma."""
        known, plain, other = self.known, self.tokenizer.model.tokenize, {}
        for word in words:
            stem = word[:-1] if word[-1] in ".," and word[-2:-1].isalpha() else word
            if stem.isascii() and stem.isalpha():  # one lower-case word for the model, as the library would cut it
                stem = stem.lower()
                if stem not in known:
                    known[stem] = np.array([t.id for t in plain(stem)], ID_TYPE).tobytes()
            elif stem not in known:
                other[stem] = None
        self._encode_apart([*other, *(sign for sign in ".," if sign not in known)])
        for word in words:
            if word not in known:
                cut = word[:-1] if word[-1] in ".," and word[-2:-1].isalpha() else word
                stem = cut.lower() if cut.isascii() and cut.isalpha() else cut
                known[word] = known[stem] + (known[word[-1]] if cut != word else b"")

    def _encode_apart(self, words: list[str]) -> None:
        if not words:
            return
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        owners = np.array(encoded.word_ids, dtype=np.float64)
        if np.isnan(owners).any():  # a special token has no owner: encode chunk by chunk
            parts = self.tokenizer.encode_batch(words, add_special_tokens=False)
            self.known.update((w, np.array(p.ids, ID_TYPE).tobytes()) for w, p in zip(words, parts, strict=True))
            return
        ids = np.array(encoded.ids, ID_TYPE).tobytes()
        ends = (np.bincount(owners.astype(np.int64), minlength=len(words)).cumsum() * ID_TYPE.itemsize).tolist()
        start = 0
        for word, end in zip(words, ends, strict=True):
            self.known[word] = ids[start:end]
            start = end

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers; null counts as empty."""
        return b"".join(b"".join(map(self.known.__getitem__, self.chunks(p))) for p in safe_pieces(text or ""))

    def count(self, text: str | None) -> int:
        """Number of ids of ``text``."""
        return sum(
            sum(map(len, map(self.known.__getitem__, self.chunks(p)))) for p in safe_pieces(text or "")
        ) // ID_TYPE.itemsize


def safe_pieces(text: str, size: int = GROUP_CHARS) -> Iterator[str]:
    """Cut a long text into pieces of about ``size`` characters, only where a space stands.

    No token spans a space, so the pieces' ids add up to the text's ids. A
    stretch without a space stays whole, however long it is.
    """
    start = 0
    while len(text) - start > size:
        cut = text.rfind(" ", start + 1, start + size)
        if cut < 0:
            cut = text.find(" ", start + size)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


def byte_balanced(sizes: Iterable[int], target: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Cut consecutive rows into ranges of about ``target`` bytes each: pairs (first row, end row)."""
    start = end = total = 0
    for size in sizes:
        if total and total + size > target:
            yield start, end
            start, total = end, 0
        total += size
        end += 1
    if end > start:
        yield start, end


@lru_cache(maxsize=2)
def encoder_for(vocabulary: str) -> WordEncoder:
    """The process's encoder of this vocabulary; Spark reuses worker processes, so its cache lasts."""
    return WordEncoder(vocabulary)
