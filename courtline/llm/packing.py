"""Harmonic packing of documents into training sequences of a fixed capacity.

A piece whose length lies between 1/(k+1) and 1/k of the capacity belongs to
class k, and k pieces of that class fill a sequence. Documents are cut so that
their pieces fill their classes well: whole sequences first, then halves,
quarters and so on down to 1/64, and last a tail of 64 to 127 tokens. A
document shorter than that stays whole. Within a class, pieces of equal length
go together, so a piece's place follows from its number alone and no worker
waits for another.

Each class leaves fewer than k pieces over. These remainders, whose number has
a fixed bound whatever the corpus, are packed together at the end, longest
first, each into the first sequence with room.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import read_table, read_vocabulary
from courtline.llm.word_encoder import ID_TYPE, encoder_for
from courtline.sources.tables import new_run_dir, write_table

CAPACITY = 4096
SHARES = 64


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens, in order.

    ``capacity`` is a power of two of at least 64.
    """
    share = capacity // SHARES
    pieces, rest = [capacity] * (n // capacity), n % capacity
    tail = rest if rest < 2 * share else (share + rest % share if rest % share else 0)
    body = rest - tail
    pieces += [1 << bit for bit in reversed(range(body.bit_length())) if body >> bit & 1]
    return [*pieces, tail] if tail else pieces


def cut_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Encode ``doc_id, text`` rows and cut them into pieces.

    Returns per piece its document, ``start``, ``length``, CRC-32, the
    document's number of tokens (``end_id`` included; a null or empty text is
    that id alone), and its number ``nth`` among the pieces of equal length of
    the task (``part``) that cut it. ``with_ids`` adds the ids as little-endian
    unsigned 32-bit integers.
    """
    ending = np.array([end_id], ID_TYPE).tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth", *(["ids"] if with_ids else [])]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), *([pa.binary()] if with_ids else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = encoder_for(vocabulary), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows, owners = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text) + ending
                total, start = len(ids) // 4, 0
                for length in cut_lengths(total, capacity):
                    piece = ids[4 * start : 4 * (start + length)]
                    row = (start, length, zlib.crc32(piece), total, part, seen[length])
                    rows.append((*row, piece) if with_ids else row)
                    owners.append(i)
                    seen[length] += 1
                    start += length
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners, pa.int64())), *arrays], names)

    schema = f"doc_id {id_type}, start bigint, length int, ids_crc32 bigint, doc_tokens bigint, part int, nth bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + (", ids binary" if with_ids else ""))


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece when every piece takes the first sequence with room."""
    used = np.zeros(len(lengths) + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths):
        at = int(np.argmax(used <= capacity - length))
        sequence[i], offset[i] = at, used[at]
        used[at] += length
    return sequence, offset


def place_pieces(pieces: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``part``, ``nth`` and ``length`` from ``cut_documents``).

    Every sequence is gapless from offset 0 and holds at most ``capacity``
    tokens. ``pieces`` must be a stored table, since it is read more than once.
    Counts and remainders are stored in ``folder`` before they meet the pieces:
    Spark then knows that they are few and does not shuffle the pieces' ids.
    """
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("length")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = counts.select(
        "length",
        "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("n"),
    )
    counts = write_table(counts, f"{folder}/counts")
    per = F.floor(F.lit(capacity) / F.col("length")).cast("bigint")
    # One row per length, so at most as many as there are lengths a piece can have.
    lengths = counts.groupBy("length").agg(F.first("n").alias("n")).withColumn("full", F.floor(F.col("n") / per))
    shorter = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    lengths = lengths.select(
        "length",
        "full",
        F.coalesce(F.sum("full").over(shorter), F.lit(0)).alias("first_id"),
        F.sum("full").over(every).alias("after"),
    )

    numbered = (
        pieces.join(counts.drop("n"), ["length", "part"])
        .join(F.broadcast(lengths), "length")
        .withColumn("nth", F.col("before") + F.col("nth"))
        .withColumn("settled", F.col("nth") < F.col("full") * per)
    )
    settled = numbered.where("settled").select(
        *(c for c in pieces.columns if c not in ("part", "nth")),
        (F.col("first_id") + F.floor(F.col("nth") / per)).alias("sequence_id"),
        (F.col("nth") % per * F.col("length")).alias("offset"),
    )

    def pack_rest(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values(["length", "nth"], ascending=[False, True], ignore_index=True)
        sequence, offset = first_fit(rest["length"].to_numpy(), capacity)
        # Their sequences are numbered after all full ones.
        return rest.assign(sequence_id=rest["after"] + sequence, offset=offset)[["length", "nth", "sequence_id", "offset"]]

    rest = numbered.where("not settled").drop("part", "before", "full", "first_id", "settled")
    placed = (
        rest.select("length", "nth", "after")
        .groupBy("after")
        .applyInPandas(pack_rest, "length int, nth bigint, sequence_id bigint, offset bigint")
    )
    placed = write_table(placed, f"{folder}/rest")
    return settled.unionByName(rest.drop("after").join(placed, ["length", "nth"]).drop("nth"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence from placed pieces with ids: its tokens and where each document's piece lies.

    A sequence has at most ``capacity`` pieces, so a group stays small.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("p"))
    joined = F.aggregate("p", F.lit(b"").cast("binary"), lambda ids, x: F.concat(ids, x["ids"]))
    return grouped.select(
        "sequence_id",
        F.aggregate("p", F.lit(0), lambda n, x: n + x["length"]).alias("n_tokens"),
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.start").alias("starts"),
        F.col("p.length").alias("lengths"),
        joined.alias("ids"),
    )


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Cut and place all documents; the pieces are stored once under the session's checkpoint directory."""
    cut = cut_documents(docs, vocabulary, end_id, capacity, with_ids)
    folder = new_run_dir(docs.sparkSession, "packing")
    return place_pieces(write_table(cut, f"{folder}/pieces"), folder, capacity)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, closed by id 2, packed into sequences of at most 4,096 tokens; one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_documents(docs, read_vocabulary("word_bpe_49k.json"), end_id=2)
    return packed.select(
        "doc_id", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
