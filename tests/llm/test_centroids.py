"""Clusters of embeddings against a plain version of the same rounds."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from signalscope.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def plain(rows, k=16, dimensions=4, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centers = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))

    for _ in range(rounds):
        own = {}
        for _, v in kept:
            own.setdefault(nearest(v)[1], []).append(v)
        centers = [[sum(x) // len(x) for x in zip(*own[n])] if n in own else c for n, c in enumerate(centers)]
    found = [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept]
    total = {n: sum(d for _, c, d in found if c == n) for n in range(k)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((i, n, d, total[n], sum(total.values()), digest[n]) for i, n, d in found)


@pytest.mark.parametrize("count", [0, 5, 400])
def test_clusters_match_plain_rounds(spark, count):
    draw = random.Random(4)
    spot = [[draw.uniform(-1, 1) for _ in range(4)] for _ in range(6)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(spot)]) for i in range(count)]
    rows += [(7, [0.5, 0.5, 0.5, 0.5])] * (60 if count else 0)  # one vector many times
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 0.0, 0.0]), (904, [1.0, math.nan, 0.0, 0.0]), (905, [math.inf] * 4)]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    stored = [(r.vec_id, r.embedding) for r in table.collect()]
    found = centroids.with_inertia(spark, *centroids.cluster(spark, table, dimensions=4))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain(stored)


def test_huge_components_count_as_the_largest(spark):
    table = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 0.0])], "vec_id long, embedding array<float>")
    found = centroids.with_inertia(spark, *centroids.cluster(spark, table, dimensions=2))
    assert [r.distance for r in found.collect()] == [0, 0]
