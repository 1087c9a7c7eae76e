"""Token ids on disk, packed to the fewest bits the vocabulary allows.

The stored table is a folder of Parquet files in ascending document order. A
row holds one document:

``doc_id``         the document
``part``           number of the file part; parts follow each other in document order
``part_start``     ids in the same part before this document
``n_tokens``       number of ids
``block_offsets``  byte position in ``packed`` of every block of 4,096 ids
``packed``         the ids, each in the same number of bits, lowest bit first

A block starts on a byte border, so any range of ids is read by unpacking only
the blocks that it touches, each with a few numpy operations. Spark's own
writer makes the files: they land complete or not at all, on any file system.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import read_table, read_vocabulary
from courtline.llm.word_encoder import ID_TYPE, encoder_for
from courtline.sources.tables import new_run_dir, write_table

BLOCK_IDS = 4096
STORED = (
    "doc_id {id}, part int, part_start bigint, n_tokens bigint, block_offsets array<bigint>, packed binary"
)


def id_bits(vocabulary: str) -> int:
    """Bits that the largest id of a `tokenizers` vocabulary needs."""
    spec = json.loads(vocabulary)
    ids = [*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]), 1]
    return max(ids).bit_length()


def pack_ids(ids: np.ndarray, bits: int) -> tuple[bytes, list[int]]:
    """The packed ids, and the byte offset of each block."""
    if bits % 8 == 0:  # whole bytes, whose order is the same: leave out the empty ones
        packed = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
        return packed, list(range(0, len(packed), BLOCK_IDS * bits // 8))
    places = np.arange(bits, dtype=np.uint32)
    blocks = [
        np.packbits((ids[i : i + BLOCK_IDS, None] >> places & 1).astype(np.uint8), bitorder="little").tobytes()
        for i in range(0, len(ids), BLOCK_IDS)
    ]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks)])[:-1].tolist()


def unpack_ids(packed: bytes, offsets: list[int], n: int, bits: int, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of a document of ``n`` ids, reading only the blocks that hold them."""
    end = n if end is None else min(end, n)
    if start >= end:
        return np.empty(0, ID_TYPE)
    first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
    if bits % 8 == 0:
        wide = np.zeros((end - start, 4), np.uint8)
        at = offsets[first] + (start - first * BLOCK_IDS) * bits // 8
        wide[:, : bits // 8] = np.frombuffer(packed, np.uint8, wide.shape[0] * bits // 8, at).reshape(-1, bits // 8)
        return wide.view(ID_TYPE).ravel()
    parts = []
    for block in range(first, last + 1):
        held = min(BLOCK_IDS, n - block * BLOCK_IDS)
        raw = np.frombuffer(packed, np.uint8, (held * bits + 7) // 8, offsets[block])
        set_bits = np.unpackbits(raw, count=held * bits, bitorder="little").reshape(held, bits)
        wide = np.zeros((held, 32), np.uint8)
        wide[:, :bits] = set_bits
        parts.append(np.packbits(wide, bitorder="little").view(ID_TYPE))
    return np.concatenate(parts)[start - first * BLOCK_IDS : end - first * BLOCK_IDS]


def write_token_table(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = None) -> DataFrame:
    """Encode ``doc_id, text`` rows, store them at ``path`` (a new folder) and return the stored table.

    Null and empty texts hold ``end_id`` alone, or nothing without one. Rows
    with the same id stand next to each other, ordered by text.
    """
    bits = id_bits(vocabulary)
    ending = b"" if end_id is None else np.array([end_id], ID_TYPE).tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = encoder_for(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                ids = np.frombuffer(encoder.encode(text) + ending, ID_TYPE)
                packed, offsets = pack_ids(ids, bits)
                rows.append((part, total, len(ids), offsets, packed))
                total += len(ids)
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "part", "part_start", "n_tokens", "block_offsets", "packed"],
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, STORED.format(id=id_type)).write.mode("errorifexists").parquet(path)
    return docs.sparkSession.read.parquet(path)


def with_starts(stored: DataFrame, folder: str) -> DataFrame:
    """Add ``start``: the number of ids of all documents before each one.

    Only one total per file part is summed across parts. The totals are stored
    in ``folder`` first: Spark then knows that they are few and sends them to the packed ids, not the ids to them.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    parts = write_table(parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")), f"{folder}/parts")
    return stored.join(parts, "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def read_ids(stored: DataFrame, bits: int, start: int = 0, end: int | None = None) -> DataFrame:
    """Rows ``doc_id, token_ids``: ids ``start`` to ``end`` of each stored document."""
    id_type = stored.schema["doc_id"].dataType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [
                unpack_ids(row["packed"], row["block_offsets"], row["n_tokens"], bits, start, end).astype(np.int32)
                for row in batch.select(["packed", "block_offsets", "n_tokens"]).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"]
            )

    return stored.mapInArrow(unpack, f"doc_id {id_type}, token_ids array<int>")


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of every document, each closed by id 1, and read them back.

    Returns each document's place in the whole run of ids, its number of ids
    and the CRC-32 of the ids as they were read.
    """
    vocabulary = read_vocabulary("word_bpe_49k.json")
    bits = id_bits(vocabulary)
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "token_store")
    stored = write_token_table(docs, f"{folder}/ids", vocabulary, end_id=1)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [
                zlib.crc32(unpack_ids(row["packed"], row["block_offsets"], row["n_tokens"], bits).tobytes())
                for row in batch.select(["packed", "block_offsets", "n_tokens"]).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_starts(stored, folder).mapInArrow(digest, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
