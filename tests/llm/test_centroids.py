"""Centroid clustering with bounds against a full scan in every round."""

from __future__ import annotations

import numpy as np

from courtline.llm.centroids import cluster_vectors, clustered_embeddings, reassign


def full_scan(vectors: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    for step in range(rounds + 1):
        distances = ((vectors[:, None].astype(object) - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.array([vectors[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return nearest, distances.min(axis=1)


def drawn(n: int, dims: int, scale: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return draw.integers(-scale, scale, (n, dims)) // 3 + draw.integers(-3, 4, (n, 1)) * scale


def test_equals_a_full_scan(spark):
    """Small, large and very large components; repeated vectors; two equal centroids, so that one stays empty."""
    for scale in (4, 1000, 1 << 24):
        vectors = drawn(400, 5, scale, scale)
        vectors[:50] = vectors[0]
        first = vectors[[0, 1, 60, 70, 80, 90, 100]]
        rows = [(i, v) for i, v in enumerate(vectors.tolist())]
        df = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
        found = cluster_vectors(df, first.tolist(), rounds=4).orderBy("vec_id").collect()
        nearest, distance = full_scan(vectors, first, 4)
        assert [(r.cluster, r.distance) for r in found] == list(zip(nearest.tolist(), distance.tolist(), strict=True))
        assert {r.inertia for r in found} == {int(distance.sum())}
        assert all(r.cluster_inertia == int(distance[nearest == r.cluster].sum()) for r in found)


def test_only_expired_vectors_are_compared_again():
    vectors = drawn(500, 4, 100, 1)
    centroids = vectors[:6].copy()
    heaps, _ = reassign(vectors, None, centroids, np.zeros(6))
    assert reassign(vectors, heaps, centroids, np.full(6, -1.0))[1] == {}
    gaps = sorted(gap for heap in heaps for gap, _ in heap)
    looked_at = []

    class Watched(np.ndarray):
        def __getitem__(self, rows):
            looked_at.append(len(rows))
            return np.asarray(self)[rows]

    reassign(vectors.view(Watched), heaps, centroids, np.full(6, gaps[20]))
    assert looked_at == [21]


def test_one_centroid_and_none(spark):
    df = spark.createDataFrame([(1, [2, 3]), (1, [2, 3]), (None, [5, 5])], "vec_id long, vector array<long>")
    # The mean (3, 3.67) is floored to (3, 3): distances 1, 1 and 8.
    assert [(r.cluster, r.inertia) for r in cluster_vectors(df, [[0, 0]], rounds=1).collect()] == [(0, 10)] * 3
    assert cluster_vectors(df, [], rounds=1).collect() == []


def test_vectors_with_gaps_are_left_out(spark, tmp_path):
    values = [[0.5, 1.0], [0.25, None], [float("nan"), 1.0], [float("inf"), 0.0], [1.0], None, [], [0.5, 1.0]]
    rows = spark.createDataFrame([(i, v, "own") for i, v in enumerate(values)], "vec_id long, embedding array<float>, cluster string")
    rows.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(r.vec_id for r in clustered_embeddings(spark, str(tmp_path), dims=2).collect()) == [0, 7]
    rows.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert clustered_embeddings(spark, f"{tmp_path}/none", dims=2).collect() == []
