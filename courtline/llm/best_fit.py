"""Best-fit packing of whole documents into short training sequences.

Only a document longer than a sequence is cut: into full sequences, with what
is over in its first piece. All other pieces stay whole, and as few sequences
as possible are opened:

1. Pieces over a third of the capacity are matched, the longest first, each
   with the longest other one that fits beside it. No sequence has room for
   three of them.
2. Shorter pieces, again the longest first, go where the least room is left
   that still holds them, and into new sequences once there is none.

Both steps need only the number of pieces of each length. So one small plan,
whose size depends on the capacity and not on the corpus, places all pieces of
the whole corpus at once. It says for a run of pieces of equal length where they
lie; every task then looks its own pieces up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.byte_encoder import byte_encoder_for
from courtline.llm.tables import read_table, read_vocabulary
from courtline.sources.tables import new_run_dir, write_table

CAPACITY = 1024
NUMBER_BITS = 48  # for a piece's number, below its length, in one sortable integer


class Run(NamedTuple):
    """Pieces of one length, from number ``first`` on: ``per`` in each sequence from ``sequence`` on, the first at ``offset``."""

    length: int
    first: int
    sequence: int
    per: int
    offset: int


class Plan:
    """Sequences filled length by length; ``room`` holds ranges of sequences by the tokens that they have left."""

    def __init__(self, counts: Mapping[int, int], capacity: int = CAPACITY):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.left, self.placed = dict(counts), defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        longest_first = sorted((n for n in counts if counts[n]), reverse=True)
        self.match_large([n for n in longest_first if 3 * n > capacity])
        for length in longest_first:
            if 3 * length <= capacity:
                self.fit_small(length)

    def put(self, length: int, sequence: int, sequences: int, per: int, offset: int) -> None:
        self.runs.append(Run(length, self.placed[length], sequence, per, offset))
        self.placed[length] += sequences * per
        self.left[length] -= sequences * per

    def match_large(self, lengths: list[int]) -> None:
        for length in lengths:
            while self.left[length]:
                fits = (n for n in lengths if n <= min(length, self.capacity - length) and self.left[n] > (n == length))
                partner, n = next(fits, 0), self.left[length]
                if partner == length:
                    n //= 2
                    self.put(length, self.sequences, n, 2, 0)
                else:
                    n = min(n, self.left[partner]) if partner else n
                    self.put(length, self.sequences, n, 1, 0)
                    if partner:
                        self.put(partner, self.sequences, n, 1, length)
                self.room[self.capacity - length - partner].append((self.sequences, n))
                self.sequences += n

    def fit_small(self, length: int) -> None:
        for room in range(length, self.capacity):
            ranges, self.room[room] = self.room[room], []
            while ranges and self.left[length]:
                self.fill(length, room, *ranges.pop())
            self.room[room] += ranges
            if not self.left[length]:
                return
        new = -(-self.left[length] // (self.capacity // length))
        self.sequences += new
        self.fill(length, self.capacity, self.sequences - new, new)

    def fill(self, length: int, room: int, sequence: int, n: int) -> None:
        """Put pieces into ``n`` sequences with equal room, filling one after the other."""
        per = room // length
        full = min(n, self.left[length] // per)
        if full:
            self.put(length, sequence, full, per, self.capacity - room)
            self.room[room - per * length].append((sequence, full))
        rest = self.left[length] if full < n else 0
        if rest:
            self.put(length, sequence + full, 1, rest, self.capacity - room)
            self.room[room - rest * length].append((sequence + full, 1))
        untouched = n - full - (rest > 0)
        if untouched:
            self.room[room].append((sequence + n - untouched, untouched))


    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and their numbers among all pieces of that length."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, len(Run._fields))
        at = np.searchsorted((runs[:, 0] << NUMBER_BITS) + runs[:, 1], (lengths.astype(np.int64) << NUMBER_BITS) + numbers, "right") - 1
        _, first, sequence, per, offset = runs[at].T
        nth = numbers - first
        return sequence + nth // per, offset + nth % per * lengths


def cut_whole(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens: full ones, after what is over."""
    return [*([n % capacity] if n % capacity else []), *[capacity] * (n // capacity)]


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Encode ``doc_id, text`` rows and cut those longer than ``capacity``.

    Returns per piece ``doc_id``, its number ``piece`` in the document, ``start``,
    ``length`` and CRC-32, and its number ``nth`` among the pieces of equal length
    of the task (``part``) that cut it. A null or empty text is ``end_id`` alone.
    ``with_ids`` adds the ids as little-endian unsigned 32-bit integers.
    """
    names = ["piece", "start", "length", "ids_crc32", "part", "nth", *(["ids"] if with_ids else [])]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), *([pa.binary()] if with_ids else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = byte_encoder_for(vocabulary), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows, owners = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encoder.encode(text.as_py()), end_id).astype("<u4").tobytes()
                start = 0
                for piece, length in enumerate(cut_whole(len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + length)]
                    rows.append((piece, start, length, zlib.crc32(own), part, seen[length], *([own] if with_ids else [])))
                    owners.append(i)
                    seen[length] += 1
                    start += length
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners, pa.int64())), *arrays], ["doc_id", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + (", ids binary" if with_ids else ""))


def place_pieces(pieces: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Replace ``part`` and ``nth`` of stored pieces by ``sequence_id`` and ``offset``.

    Every sequence is gapless from offset 0 and holds at most ``capacity`` tokens.
    """
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = counts.select("length", "part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = write_table(counts, f"{folder}/counts")  # stored, so that its size is known before the join below
    # At most one row per length that a piece can have.
    plan = Plan(dict(counts.groupBy("length").agg(F.sum("n")).collect()), capacity)
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    numbered = pieces.join(counts.drop("n"), ["length", "part"]).select(*kept, (F.col("before") + F.col("nth")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = plan.places(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, found)], [*kept, "sequence_id", "offset"])

    return numbered.mapInArrow(place, pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long"))


def pack_best_fit(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Cut and place all ``doc_id, text`` rows, each closed by ``end_id``; other columns are left out.

    Rows that repeat are packed each; no rows give no pieces.
    """
    folder = new_run_dir(docs.sparkSession, "best_fit")
    return place_pieces(write_table(cut_documents(docs, vocabulary, end_id, capacity, with_ids), f"{folder}/pieces"), folder, capacity)


def whole_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, closed by id 2, packed into sequences of at most 1,024 tokens; one row per piece."""
    return pack_best_fit(read_table(spark, data_dir, "documents"), read_vocabulary("byte_bpe_50k.json"), end_id=2)
