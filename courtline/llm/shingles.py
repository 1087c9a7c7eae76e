"""Hashed word shingles of many texts at once, with numpy on the bytes of an Arrow column."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtline.llm.word_encoder import byte_balanced

# Odd multipliers with well-mixed bits: for the rolling hash of a word and for mixing.
BASE = 0x9E3779B97F4A7C15
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def letter_values() -> np.ndarray:
    """A random-looking number per byte; A-Z have those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ASCII letters in lower case, and the number of words of each text.

    Words are the longest runs without ASCII white space. Null texts have none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]] if len(texts) else np.empty(0, np.uint8)
    ends = ends - ends[0]
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    first[borders] = inside[borders]  # texts lie end to end: a word never spans two
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    stops = np.flatnonzero(last) + 1
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letter_values()[data] * powers(BASE, size)[: len(data)], dtype=np.uint64)])
    words = mixed((sums[stops] - sums[starts]) * powers(INVERSE_BASE, size)[starts])
    return words, np.diff(np.searchsorted(starts, ends))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text; a shorter text is one shingle, an empty one none.

    Texts are hashed about a megabyte at a time, which bounds the working arrays.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    return [s for start, end in byte_balanced(sizes) for s in slice_sets(texts.slice(start, end - start), width)]


def slice_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, counts = word_hashes(texts)
    sets, start = [], 0
    for n in counts.tolist():
        own = words[start : start + n]
        start += n
        if n == 0:
            sets.append(own)
            continue
        span = min(width, n)
        rolled = own[: n - span + 1].copy()
        for i in range(1, span):
            rolled = rolled * np.uint64(BASE) + own[i : n - span + 1 + i]
        sets.append(np.unique(mixed(rolled + np.uint64(span))))
    return sets
