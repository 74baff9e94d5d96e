"""Clusters of vectors against a search through all centroids in plain integers."""

from __future__ import annotations

from hashlib import sha256
from math import floor, inf, nan

import numpy as np
import pytest

from cardbank.llm.clustering import Search, cluster_vectors, clustered_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, distance string"


def brute_force(rows, clusters, rounds, dims, seed):
    """Members as ``(vec_id, cluster, distance)`` and the final centroids."""
    kept = [(i, [floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dims
            and all(x is not None and abs(x) < inf for x in v)]
    drawn = sorted(kept, key=lambda r: (sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, own in groups.items():
            centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centroids


def test_nearest_centroids_with_ties():
    rng = np.random.default_rng(5)
    for spread in (2, 300, 10 ** 8):
        centroids = rng.integers(-spread, spread, (30, 8))
        centroids[7] = centroids[3]
        vectors = np.concatenate([rng.integers(-spread, spread, (500, 8)), centroids])
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = Search(centroids).nearest(vectors)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    good = [(i, [float(np.float32(x)) for x in rng.normal(i % 5, 0.7, 4)]) for i in range(300)]
    return good + good[:40] + [(400, None), (401, []), (402, [1.0] * 3), (403, [1.0, None, 2.0, 3.0]),
                               (404, [nan, 1.0, 2.0, 3.0]), (405, [1.0, -inf, 2.0, 3.0]), (406, [0.0] * 5)]


def test_clusters_of_odd_and_repeated_rows(spark, rows):
    table = spark.createDataFrame([(i, v, None, "kept", None) for i, v in rows], SCHEMA).repartition(5)
    members, centroids = cluster_vectors(table, clusters=9, rounds=4, dims=4, seed=3)
    expected, final = brute_force(rows, 9, 4, 4, 3)
    assert sorted(map(tuple, members.collect())) == sorted(expected)
    found = sorted(centroids.collect())
    assert [r.centroid for r in found] == final
    assert [r.cluster_inertia for r in found] == [sum(d for _, c, d in expected if c == j) for j in range(9)]
    assert {r.inertia for r in found} == {sum(d for _, _, d in expected)}


def test_fewer_vectors_than_clusters(spark, rows):
    few = spark.createDataFrame([(i, v, None, None, None) for i, v in rows[:3]], SCHEMA)
    assert sorted(r.distance for r in cluster_vectors(few, dims=4)[0].collect()) == [0, 0, 0]
    members, centroids = cluster_vectors(few.limit(0), dims=4)
    assert members.count() == centroids.count() == 0


def test_clustered_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    expected, final = brute_force([(r.vec_id, r.embedding) for r in table], 40, 5, 64, 2)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in final]
    sums = [sum(d for _, c, d in expected if c == j) for j in range(40)]
    assert sorted(map(tuple, clustered_embeddings(spark, sf001).collect())) == sorted(
        (i, c, d, sums[c], sum(sums), digests[c]) for i, c, d in expected)
