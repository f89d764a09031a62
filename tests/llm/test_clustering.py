"""Centroid clustering against plain Python."""

import hashlib
import math
import random

import numpy as np
import pytest

from voltgrid.llm.clustering import LARGEST, CentroidIndex, cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, seed, size, scale):
    """Compares every vector with every centroid, in Python integers."""
    kept = [(i, [max(-LARGEST, min(LARGEST, math.floor(x * scale))) for x in map(float, v)]) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in drawn[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(column) // len(groups[n]) for column in zip(*groups[n])] if n in groups else c
                     for n, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    own = {n: sum(d for _, d, m in found if m == n) for _, _, n in found}
    return sorted(((i, n, d, own[n], sum(own.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                   for i, d, n in found), key=repr)


def test_clusters_equal_plain_search(spark):
    make = random.Random(5)
    rows = [(i, [round(make.gauss(i % 5, 1), 2) for _ in range(4)], "x") for i in range(300)]
    # Made up: repeats, broken and very large vectors, and one without an id.
    rows += [rows[3], rows[3], (None, [1.0, 1.0, 1.0, 1.0], "x"), (900, None, None), (901, [1.0], "x"), (902, [], "x"),
             (903, [1.0, None, 1.0, 1.0], "x"), (904, [float("nan"), 0.0, 0.0, 0.0], "x"), (905, [float("inf"), 0.0, 0.0, 0.0], "x"),
             (906, [0.0] * 4, "x"), (907, [3e38, -3e38, 0.0, 1.0], "x"), (908, [2.5] * 4, "x"), (909, [2.5] * 4, "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = cluster_vectors(frame, clusters=6, rounds=4, seed="3", size=4, scale=1024)
    narrow = [(i, v and [x if x is None else float(np.float32(x)) for x in v], c) for i, v, c in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_clusters(narrow, 6, 4, "3", 4, 1024)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], None), (2, [5.0, 5.0], None)]])
def test_fewer_vectors_than_centroids(spark, rows):
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=8, rounds=2, size=2)
    assert sorted(row.vec_id for row in found.collect()) == [i for i, _, _ in rows]
    assert all(row.distance == 0 for row in found.collect())


def test_search_skips_no_nearer_centroid():
    make = np.random.default_rng(1)
    for spread in (1, 5, 1000):
        centroids = make.integers(-spread, spread + 1, (40, 6))
        vectors = make.integers(-spread, spread + 1, (500, 6))
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, best = CentroidIndex(centroids).nearest(vectors)
        assert (number == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()
