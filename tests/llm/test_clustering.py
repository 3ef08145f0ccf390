import hashlib
import math
import random

import numpy as np
import pytest

from shoplens.llm import clustering, queries


def plain_k_means(rows, k, rounds, dimensions, seed=3, scale=1024):
    """({position in rows: (cluster, distance)}, centroids)"""
    points = {}
    for at, (_, v) in enumerate(rows):
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v):
            points[at] = [math.floor(x * scale) for x in v]
    order = sorted(points, key=lambda at: (hashlib.sha256(f"{seed}:{rows[at][0]}".encode()).hexdigest(), rows[at][1]))
    centroids = [points[at] for at in order[:k]]

    def assign():
        return {at: min((sum((x - y) ** 2 for x, y in zip(p, c)), number) for number, c in enumerate(centroids)) for at, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            own = [points[at] for at, (_, c) in found.items() if c == number]
            if own:
                centroids[number] = [sum(x) // len(own) for x in zip(*own)]
    return {at: (c, d) for at, (d, c) in assign().items()}, centroids


def compare(spark, rows, k=3, rounds=5, dimensions=4):
    vectors = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    got = clustering.k_means(vectors.repartition(3), k, rounds, dimensions=dimensions)
    found, centroids = plain_k_means(rows, k, rounds, dimensions)
    assert got.centroids == centroids
    most = (1 << 63) - 1
    wanted = sorted((str(rows[at][0]), c, d if d <= most else -1) for at, (c, d) in found.items())
    assert sorted((str(r.vec_id), r.cluster, -1 if r.distance is None else r.distance) for r in got.assigned.collect()) == wanted


def test_dictionaries_lose_nothing():
    draw = np.random.default_rng(1)
    for vectors in (draw.integers(-3, 3, (200, 7)), draw.integers(-500, 500, (50, 8)), np.tile(draw.integers(0, 9, 64), (300, 1))):
        blocks = clustering.encode(vectors.astype(float))
        assert (np.hstack([entries[codes] for entries, codes in blocks]) == vectors).all()
    assert len(blocks) == 1 and len(blocks[0][0]) == 1  # copies of one vector are one entry


def test_clusters_equal_a_plain_search(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(i % 3, 0.3) for _ in range(4)]) for i in range(400)]
    compare(spark, rows + [(1000 + i, rows[5][1]) for i in range(100)])


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, []), (3, [1.0, None, 2.0, 3.0]), (4, [nan, 1.0, 1.0, 1.0]), (5, [inf, 1.0, 1.0, 1.0]), (6, [1.0, 2.0])]
    compare(spark, [*odd, (7, [0.5, -0.5, 0.1, 0.0])])  # fewer vectors than centroids
    same = [(i, [1.0, 1.0, 1.0, 1.0]) for i in range(9)]
    compare(spark, [*odd, *same, *same, (50, [-2.0, 0.0, 0.0, 0.0])])  # ties, and clusters without vectors
    compare(spark, [(i, [10.0 ** i, -(10.0 ** i), 0.001, -0.001]) for i in range(1, 39)])  # beyond 64 bits
    compare(spark, odd)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found, centroids = plain_k_means(rows, 8, 10, 64)
    got = queries.vector_clusters(spark, folder).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted((rows[at][0], c, d) for at, (c, d) in found.items())
    total = sum(d for _, d in found.values())
    for r in got:
        assert r.inertia == total
        assert r.cluster_inertia == sum(d for c, d in found.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
