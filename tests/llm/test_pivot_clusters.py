"""Clustering through pivots against plain integer k-means."""

import hashlib
import math

import numpy as np

from ledgerline.llm.pivot_clusters import cluster, cluster_embeddings, lower_bounds, squared


def plain_clusters(vectors, k=8, rounds=10):
    points = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]

    def assign():
        return {
            i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))
            for i, p in points.items()
        }

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [points[i] for i, (_, c) in found.items() if c == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), centroids


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(1)
    points = rng.integers(-(1 << 20), 1 << 20, (500, 8))
    points[:50, 1:] = 0
    pivots, centroids = points[:4], np.vstack([points[10:20], points[:3]])
    low = lower_bounds(np.sqrt(squared(points[:, None], pivots)), centroids, pivots)
    exact = np.sqrt(squared(points[:, None], centroids))
    assert (low <= exact).all() and (low > 0.3 * exact).mean() > 0.2


def test_clusters_match_plain_k_means(spark, tmp_path):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 64))
    vectors = {i: (centres[i % 5] + 0.3 * rng.normal(size=64)).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[3] for i in range(60)} | {400: [0.0] * 64}
    odd = [(1000, None), (1001, [1.0] * 63), (1002, [math.nan] * 64), (1003, [math.inf] * 64), (1004, [1.0, None] * 32)]
    rows = [(i, v, 7) for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centroids = plain_clusters(vectors)
    found = cluster_embeddings(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found} == expected and len(found) == len(vectors)
    for r in found:
        own = sum(d for d, c in expected.values() if c == r["cluster"])
        assert (r["cluster_inertia"], r["inertia"]) == (own, sum(d for d, _ in expected.values()))
        text = ",".join(map(str, centroids[r["cluster"]]))
        assert r["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_few_equal_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0]), (None, [1.0, 2.0]), (6, [9.0, 2.0])], schema)
    found = cluster(same, dimensions=2)
    assert len(found.centroids) == 4
    assert all(r["distance"] == 0 for r in found.vectors.collect()) and found.vectors.count() == 4
    none = cluster(same.where("false"), dimensions=2)
    assert none.centroids == [] and none.vectors.count() == 0
