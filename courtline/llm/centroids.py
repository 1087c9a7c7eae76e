"""Exact k-means clustering that looks again only at vectors whose bounds have expired.

When a vector is compared with all centroids, the gap between its nearest and
its second nearest one tells how far centroids may move before another could be
nearer. Every cluster keeps the gaps of its vectors in a heap, each raised by
the drift that the cluster had accumulated at that time. After centroids have
moved, vectors are taken off the heap only while the top gap is not above the
drift accumulated by now. These are compared with all centroids again; the
others need no work at all. Assignments equal those of a full scan in every round.

Vectors are stored in blocks with their heaps, one row per block. A round reads
and writes the blocks once, without a shuffle, and sums up only the vectors that
changed their cluster. The driver holds the centroids and never a vector beside
the first ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_table
from courtline.sources.tables import new_run_dir, write_table

LIMIT = 1 << 27  # components stay below it, so that squared distances of up to 64 of them fit in 64 bits
SLACK = 1e-9  # relative, for the rounding of square roots
BLOCK = (
    "ids array<{id}>, vectors binary, sizes array<int>, members binary, gaps binary,"
    " changes array<struct<cluster: int, n: bigint, sums: array<bigint>, inertia: bigint>>"
)
CHANGES = pa.list_(pa.struct([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())), ("inertia", pa.int64())]))

Heaps = list[list[tuple[float, int]]]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to integer centroids."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # Whole numbers are exact in floating point, and fast, while all sums stay below 2**53.
    kind = np.float64 if 4 * int(largest) ** 2 * vectors.shape[1] < 1 << 53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


def smallest_type(values: np.ndarray) -> np.ndarray:
    """The same integers in the fewest bytes that hold them all."""
    size = np.abs(values).max(initial=0)
    return values.astype(np.int16 if size < 1 << 15 else np.int32)


def reassign(vectors: np.ndarray, heaps: Heaps | None, centroids: np.ndarray, drift: np.ndarray) -> tuple[Heaps, dict[int, list]]:
    """Bring a block up to date with ``centroids``: its heaps, and by cluster the number and sum of vectors won less those lost.

    Without heaps, every vector is compared. Of equally near centroids the first wins.
    """
    if heaps is None:
        heaps, expired, before = [[] for _ in centroids], list(range(len(vectors))), None
    else:
        expired, before = [], []
        for cluster, heap in enumerate(heaps):
            while heap and heap[0][0] <= drift[cluster]:
                expired.append(heappop(heap)[1])
                before.append(cluster)
    if not expired:
        return heaps, {}
    again = vectors[expired].astype(np.int64)
    distances = squared_distances(again, centroids)
    nearest = distances.argmin(axis=1)
    if len(centroids) > 1:
        near, second = np.sqrt(np.partition(distances, 1, axis=1)[:, :2].T.astype(np.float64))
        gaps = second - near - SLACK * (second + near + drift[nearest]) + drift[nearest]
    else:
        gaps = np.full(len(again), np.inf)
    for gap, index, cluster in zip(gaps.tolist(), expired, nearest.tolist(), strict=True):
        heappush(heaps[cluster], (gap, index))
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    np.add.at(counts, nearest, 1)
    np.add.at(sums, nearest, again)
    if before is not None:
        np.subtract.at(counts, before, 1)
        np.subtract.at(sums, before, again)
    changed = np.flatnonzero((counts != 0) | (sums != 0).any(axis=1))
    return heaps, {int(c): [int(counts[c]), sums[c].tolist()] for c in changed}


def unpack_block(row: dict, dims: int) -> tuple[np.ndarray, Heaps | None]:
    n = len(row["ids"])
    vectors = np.frombuffer(row["vectors"], np.dtype(f"i{len(row['vectors']) // (n * dims)}")).reshape(n, dims)
    if row["sizes"] is None:
        return vectors, None
    entries = list(zip(np.frombuffer(row["gaps"]).tolist(), np.frombuffer(row["members"], np.int32).tolist(), strict=True))
    ends = np.cumsum(row["sizes"]).tolist()
    return vectors, [entries[end - size : end] for size, end in zip(row["sizes"], ends, strict=True)]


def pack_heaps(heaps: Heaps) -> dict:
    entries = [e for heap in heaps for e in heap]
    gaps, members = zip(*entries, strict=True)
    return {"sizes": [len(h) for h in heaps], "members": np.array(members, np.int32).tobytes(), "gaps": np.array(gaps).tobytes()}


def next_blocks(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray, last: bool) -> DataFrame:
    """The blocks after one more assignment, each with its changes; the ``last`` one adds the clusters' inertia."""
    schema = blocks.schema

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                vectors, heaps = unpack_block(row, centroids.shape[1])
                heaps, changes = reassign(vectors, heaps, centroids, drift)
                inertia = {}
                if last:
                    for cluster, heap in enumerate(heaps):
                        own = vectors[[i for _, i in heap]].astype(np.int64)
                        inertia[cluster] = int(squared_distances(own, centroids[[cluster]]).sum())
                found = [
                    {"cluster": c, "n": changes.get(c, [0])[0], "sums": changes.get(c, [0, None])[1], "inertia": inertia.get(c)}
                    for c in {**changes, **inertia}
                ]
                rows.append({**row, **pack_heaps(heaps), "changes": found})
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return blocks.mapInArrow(assign, schema)


def total_changes(blocks: DataFrame, dims: int) -> list:
    """The blocks' changes summed by cluster: at most one row per cluster."""
    changes = blocks.select(F.inline("changes"))
    sums = F.array(*(F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(dims)))
    return changes.groupBy("cluster").agg(F.sum("n").alias("n"), sums.alias("sums"), F.sum("inertia").alias("inertia")).collect()


def to_blocks(vectors: DataFrame, key: str) -> DataFrame:
    """Rows of ``key, vector`` gathered into blocks, one per Arrow batch, in no cluster yet."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data = smallest_type(batch.column("vector").flatten().to_numpy()).tobytes()
                empty = [pa.nulls(1, t) for t in (pa.list_(pa.int32()), pa.binary(), pa.binary(), CHANGES)]
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(key))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([data]), *empty], ["ids", "vectors", "sizes", "members", "gaps", "changes"]
                )

    id_type = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, "vector").mapInArrow(gather, BLOCK.format(id=id_type))


def cluster_vectors(vectors: DataFrame, first: list[list[int]], rounds: int, key: str = "vec_id") -> DataFrame:
    """Cluster rows ``key, vector`` around ``first`` centroids, moved ``rounds`` times to the floored mean of their vectors.

    Vectors are arrays of integers below ``LIMIT``, as many in each as in a
    centroid. Returns per row ``key, cluster, distance`` (squared, to its
    centroid), ``cluster_inertia`` and ``inertia`` (distances summed over its
    cluster and over all) and ``centroid_sha256``. Repeated rows count each; an
    empty cluster's centroid stays where it is. Without ``first`` there are no rows.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "centroids")
    id_type = vectors.schema[key].dataType.simpleString()
    result = f"{key} {id_type}, cluster int, distance bigint"
    named = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], f"{result}, {named.removeprefix('cluster int, ')}")
    centroids = np.array(first, np.int64)
    counts, sums, drift = np.zeros(len(first), np.int64), np.zeros(centroids.shape, np.int64), np.zeros(len(first))
    blocks = write_table(to_blocks(vectors, key), f"{folder}/blocks")
    for step in range(rounds + 1):
        last = step == rounds
        blocks = write_table(next_blocks(blocks, centroids, drift, last), f"{folder}/assigned-{step}")
        changes = total_changes(blocks, centroids.shape[1])
        for row in changes:
            counts[row["cluster"]] += row["n"]
            sums[row["cluster"]] += row["sums"]
        if not last:
            moved = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
            steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
            others = [np.delete(steps, i).max(initial=0) for i in range(len(steps))]
            drift, centroids = drift + steps + others, moved

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                block, heaps = unpack_block(row, centroids.shape[1])
                cluster = np.empty(len(block), np.int32)
                for c, heap in enumerate(heaps):
                    cluster[[i for _, i in heap]] = c
                distance = ((block - centroids[cluster]) ** 2).sum(axis=1)
                ids = batch.column("ids").slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], [key, "cluster", "distance"])

    total = sum(row["inertia"] for row in changes)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = [(row["cluster"], row["inertia"], total, digests[row["cluster"]]) for row in changes]
    # One row per cluster, so small enough to broadcast.
    return blocks.mapInArrow(members, result).join(F.broadcast(spark.createDataFrame(summary, named)), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def clustered_embeddings(spark: SparkSession, data_dir: str, clusters: int = 40, rounds: int = 5, dims: int = 64) -> DataFrame:
    """Clusters of all stored embeddings with ``dims`` finite components, in steps of 1/256.

    The first centroids are the vectors with the smallest hashes of their ids, so that any run starts alike.
    """
    raw = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    inside = F.forall("embedding", lambda x: F.coalesce(F.abs(256 * x.cast("double")) < LIMIT, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = raw.where((F.size("embedding") == dims) & inside).select("vec_id", whole.alias("vector"))
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).collect()
    return cluster_vectors(vectors, [row["vector"] for row in first], rounds)
