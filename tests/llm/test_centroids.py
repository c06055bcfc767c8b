"""Clusters of vectors against a plain version with Python's integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cinelake.llm.centroids import Tournament, cluster_vectors, clustered_embeddings


def test_equal_distances_go_to_the_smaller_number():
    centroids = np.array([[4, 0], [0, 0], [0, 4], [4, 4], [4, 0]])
    winners, distances = Tournament(centroids)(np.array([[2, 2], [2, 0], [0, 2], [5, 0], [1, 4], [2, 4]]))
    assert winners.tolist() == [0, 0, 1, 0, 2, 2] and distances.tolist() == [8, 4, 4, 1, 1, 4]


def plain(rows: list[tuple], clusters: int, rounds: int, size: int) -> tuple[list, list]:
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda x: (hashlib.sha256(f"2:{'' if x[0] is None else x[0]}".encode()).hexdigest(), x[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return sorted(((i, *nearest(v)[::-1]) for i, v in kept), key=str), centroids


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with ties and copies, and others that are null, too short, too long or not finite."""
    r = np.random.default_rng(4)
    rows = [(i, (r.integers(-3, 4, 8) / 4 + i % 5).tolist()) for i in range(300)]
    rows += [rows[7], (None, [0.25] * 8), (400, None), (401, []), (402, [1.0] * 7), (403, [1.0] * 9), (404, [None] + [1.0] * 7)]
    rows += [(405, [math.nan] * 8), (406, [math.inf] + [0.0] * 7), (407, [-0.001] * 8), *((500 + i, [2.0] * 8) for i in range(150))]
    return rows, spark.createDataFrame([(i, v, "taken", 3) for i, v in rows], "vec_id long, embedding array<float>, cluster string, distance int").repartition(5)


@pytest.mark.parametrize("clusters", [1, 6, 1000])
def test_clusters_match_a_plain_version(vectors, clusters):
    rows, table = vectors
    found, centroids = cluster_vectors(table, clusters, rounds=3, dimensions=8)
    expected, expected_centroids = plain(rows, clusters, 3, 8)
    assert centroids.tolist() == expected_centroids
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected


def test_no_usable_vectors_and_too_large_ones(spark, vectors):
    table = vectors[1]
    assert cluster_vectors(table.where("vec_id = 402"), 3, dimensions=8)[0].count() == 0
    assert cluster_vectors(table.limit(0), 3, dimensions=8)[0].count() == 0
    huge = spark.createDataFrame([(1, [1e30] * 8)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="not supported"):
        cluster_vectors(huge, 3, dimensions=8)


def test_the_report_covers_every_vector(spark, tmp_path):
    r = np.random.default_rng(5)
    rows = [(i, r.normal(0, 0.2, 64).astype("float32").tolist()) for i in range(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = clustered_embeddings(spark, str(tmp_path)).collect()
    expected, centroids = plain(rows, 40, 5, 64)
    assert sorted(((r["vec_id"], r["cluster"], r["distance"]) for r in found), key=str) == expected
    for row in found:
        assert row["inertia"] == sum(x[2] for x in expected)
        assert row["cluster_inertia"] == sum(x[2] for x in expected if x[1] == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()
