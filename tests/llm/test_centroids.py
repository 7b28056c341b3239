"""Clustering around centroids, compared with a plain loop over all vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from taxlens.llm.centroids import cluster_vectors, integer_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows: list[tuple[int, list[int]]], k: int, rounds: int):
    starts = sorted((r for r in rows if r[0] is not None), key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in starts[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in rows]
        for i in range(len(centroids)):
            members = [v for (_, v), c in zip(rows, own) if c == i]
            if members:
                centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in rows]
    return [(i, c, d, sum(y for _, x, y in found if x == c), sum(y for _, _, y in found), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for i, c, d in found]


@pytest.mark.parametrize("length", [8, 5])
def test_clusters_match_a_plain_loop(spark, length):
    rng = np.random.default_rng(3)
    vectors = [[float(np.float32(x)) for x in v] for v in rng.normal(size=(400, length)) * 0.3]
    # Repeated vectors, one of them very common, repeated rows and equal distances.
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0], "x") for i in range(100)] + [(5, vectors[5], None), (None, vectors[6], "x")]
    rows += [(2000 + i, [float(i % 2)] * length, "x") for i in range(10)]
    odd = [(3000, None, "x"), (3001, [1.0] * (length + 1), "x"), (3002, [float("nan")] * length, "x"), (3003, [None] + [0.0] * (length - 1), "x"),
           (3004, [float("inf")] * length, "x"), (3005, [], "x"), (3006, [1e30] * length, "x")]
    used = integer_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(7), length)
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows]
    got = [tuple(r) for r in cluster_vectors(used, k=6, rounds=3).collect()]
    assert sorted(got, key=str) == sorted(plain_clusters(whole, 6, 3), key=str)


def test_few_or_no_vectors(spark):
    vectors = integer_vectors(spark.createDataFrame([(1, [0.5, 0.25], "x"), (2, [-0.5, 0.01], "x")], SCHEMA), 2)
    assert sorted((r.vec_id, r.distance, r.inertia) for r in cluster_vectors(vectors).collect()) == [(1, 0, 0), (2, 0, 0)]
    empty = cluster_vectors(vectors.limit(0))
    assert empty.count() == 0 and empty.columns == cluster_vectors(vectors).columns
