"""Byte-level byte-pair encoding as a lazily built finite-state transducer.

Byte-pair encoding merges the lowest-ranked neighbours first. A sequence of
tokens is the encoding of its bytes exactly when every two neighbours in it are
*stable*: merging their bytes from scratch gives the same two tokens again.
That makes encoding a left-to-right job. While the bytes of a word are read,
the transducer holds every way to cut them into stable tokens plus one token
that is still being read. Tokens that all these ways share are settled and are
emitted at once; since a token has a bounded length, so has the lookahead.

States and transitions are built when a text first needs them and kept, so
later words only follow table entries. When the table is full it starts anew.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from courtline.llm.tables import read_table, read_vocabulary

# Split pattern that belongs to the rank file: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 60
MAX_TRANSITIONS = 400_000
MAX_WORDS = 400_000


def parse_ranks(text: str) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 text and rank."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in text.splitlines() if line.strip())}


class Merges:
    """The merge order: how each token is built, and which neighbours stay apart."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        # All tokens as one tree: the node that a byte leads to, the token that ends there (or -1), and whether longer ones follow.
        self.paths: dict[int, int] = {}
        self.ends, self.goes_on = [-1], [True]
        for token, i in ranks.items():
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.paths:
                    self.paths[key] = len(self.ends)
                    self.goes_on[node] = True
                    self.ends.append(-1)
                    self.goes_on.append(False)
                node = self.paths[key]
            self.ends[node] = i
        self._edges: dict[tuple[bytes, bool], list[tuple[bytes, int]]] = {}
        self._stable: dict[tuple[int, int], bool] = {}

    def merge(self, word: bytes, below: int = NEVER) -> list[bytes]:
        """Plain byte-pair merging of ``word``, with merges ranked under ``below`` only."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, right: bool) -> list[tuple[bytes, int]]:
        """The tokens that stand at one edge of ``token`` while it is built, each with the rank that replaces it."""
        key = (token, right)
        if key not in self._edges:
            if len(token) == 1:
                self._edges[key] = [(token, NEVER)]
            else:
                rank = self.ranks[token]
                part = self.merge(token, rank)[-1 if right else 0]
                inner = self.edge(part, right)
                self._edges[key] = [*inner[:-1], (part, rank), (token, NEVER)]
        return self._edges[key]

    def stable(self, left: int, right: int) -> bool:
        """True when no merge crosses the border of two neighbouring tokens.

        Replays both tokens' own merges in rank order and looks whether the
        pair at the border would merge earlier. Of equal ranks the leftmost
        merges first.
        """
        key = (left, right)
        if key not in self._stable:
            if len(self._stable) > MAX_TRANSITIONS:
                self._stable.clear()
            self._stable[key] = self._replay(self.edge(self.tokens[left], True), self.edge(self.tokens[right], False))
        return self._stable[key]

    def _replay(self, a: list[tuple[bytes, int]], b: list[tuple[bytes, int]]) -> bool:
        i = j = 0
        while True:
            (x, next_a), (y, next_b) = a[i], b[j]
            border = self.ranks.get(x + y, NEVER)
            if border < NEVER and border < next_a and border <= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1


class Encoder:
    """The transducer. Each hypothesis is (tokens not yet emitted, last token, tree node of the token being read)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.words: dict[str, bytes] = {}
        self._restart()

    def _restart(self) -> None:
        start = (((), -1, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.arcs: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.ends: dict[int, tuple[int, ...]] = {}

    def _advance(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        merges, ways = self.merges, []
        for pending, last, node in self.states[state]:
            node = merges.paths.get(node << 8 | byte)
            if node is None:
                continue
            if merges.goes_on[node]:
                ways.append((pending, last, node))
            token = merges.ends[node]
            if token >= 0 and (last < 0 or merges.stable(last, token)):
                ways.append(((*pending, token), token, 0))
        # What the least and the greatest of all ways begin with, all of them begin with.
        least, greatest, shared = min(ways)[0], max(ways)[0], 0
        for a, b in zip(least, greatest, strict=False):
            if a != b:
                break
            shared += 1
        key = tuple((pending[shared:], last, node) for pending, last, node in ways) if shared else tuple(ways)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        return self.numbers[key], least[:shared]

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if len(self.arcs) > MAX_TRANSITIONS:
            self._restart()
        state, out, arcs = 0, [], self.arcs
        for byte in word:
            arc = arcs.get(state << 8 | byte)
            if arc is None:
                arc = arcs[state << 8 | byte] = self._advance(state, byte)
            state, settled = arc
            if settled:
                out += settled
        if state not in self.ends:
            self.ends[state] = next((pending for pending, _, node in self.states[state] if not node), ())
        return [*out, *self.ends[state]]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text (null: none), each match of the split pattern encoded separately."""
        found = self.pattern.findall(text or "")
        new = set(found).difference(self.words)
        if new:
            if len(self.words) + len(new) > MAX_WORDS:
                self.words, new = {}, set(found)
            for word in new:
                self.words[word] = np.array(self.encode_word(word.encode()), "<u4").tobytes()
        return np.frombuffer(b"".join(map(self.words.__getitem__, found)), "<u4")


class StreamDecoder:
    """Turns ids into text piece by piece.

    Ids may end inside a character. The decoder's state is the unfinished
    character's bytes (three at most); they wait for the next ids. Bytes that
    are no valid UTF-8 become replacement characters.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.waiting = b""

    def feed(self, ids: Iterable[int]) -> str:
        data = self.waiting + b"".join(map(self.tokens.__getitem__, ids))
        keep = unfinished(data)
        self.waiting = data[len(data) - keep :]
        return data[: len(data) - keep].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self.waiting = self.waiting, b""
        return rest.decode("utf-8", "replace")


def unfinished(data: bytes) -> int:
    """How many bytes at the end begin a UTF-8 character that needs more bytes."""
    for back in range(1, min(3, len(data)) + 1):
        byte = data[-back]
        if byte >= 0xC0:
            needs = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
            return back if back < needs else 0
        if byte < 0x80:
            break
    return 0


@lru_cache(maxsize=2)
def encoder_for(vocabulary: str) -> Encoder:
    """The process's encoder of this vocabulary, kept with its states between tasks."""
    return Encoder(parse_ranks(vocabulary))


def with_byte_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) to every row: the ids of its whole text, none for null or empty."""
    kept = [c for c in docs.columns if c != "token_ids"]
    schema = docs.select(*kept).schema.add("token_ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches:
            ids = [encoder.encode(t) for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = pa.array(np.concatenate([np.empty(0, "<u4"), *ids]).astype(np.int32))
            column = pa.ListArray.from_arrays(pa.array(ends), flat)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), column], [*kept, "token_ids"])

    return docs.mapInArrow(encode, schema)


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of byte-level tokens and digests of the ids and of the bytes they decode to.

    Ids are written as decimal numbers joined by one space. A null text counts as empty.
    """
    vocabulary = read_vocabulary("byte_bpe_50k.tiktoken")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        numbers = {i: str(i) for i in encoder.merges.tokens}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoder.encode(text).tolist()
                decoder, decoded = StreamDecoder(encoder.merges.tokens), hashlib.sha256()
                for start in range(0, len(ids), 1 << 16):
                    decoded.update(decoder.feed(ids[start : start + (1 << 16)]).encode())
                decoded.update(decoder.finish().encode())
                listed = hashlib.sha256(" ".join(map(numbers.__getitem__, ids)).encode())
                rows.append((doc_id, len(ids), listed.hexdigest(), decoded.hexdigest()))
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], batch.schema.field("doc_id").type),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.string()),
                    pa.array(columns[3], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    schema = docs.select("doc_id").schema.add("n_tokens", "long").add("ids_sha256", "string")
    return docs.mapInArrow(digest, schema.add("decoded_sha256", "string"))
