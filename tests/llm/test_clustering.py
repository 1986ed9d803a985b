"""K-means over integer vectors against a plain version of it."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def rows() -> list[tuple]:
    """Vectors of three components with ties, copies, a repeated id and every odd kind."""
    draw = random.Random(3)
    vectors = [[draw.choice([-1.5, 0.0, 0.25, 2.0]), draw.uniform(-2, 2), 0.5] for _ in range(120)]
    good = [(i, v, "x") for i, v in enumerate(vectors)] + [(7, vectors[7], "x"), (None, vectors[8], "x"), (900, vectors[9], "x")]
    odd = [None, [], [1.0, 2.0], [1.0, None, 2.0], [1.0, math.nan, 2.0], [1.0, math.inf, 2.0], [1.0] * 4]
    return good + [(1000 + i, v, "x") for i, v in enumerate(odd)]


def plain_clusters(vectors: list[tuple], clusters: int, rounds: int, seed: str = "s") -> tuple[list[tuple], list[list[int]]]:
    key = lambda row: (row[0] is None, hashlib.sha256(f"{seed}{row[0]}".encode()).hexdigest(), row[1])
    centroids = [row[1] for row in sorted(vectors, key=key)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, group in groups.items():
            centroids[i] = [sum(c) // len(group) for c in zip(*group)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in vectors], centroids


@pytest.mark.parametrize("clusters, rounds", [(5, 4), (1, 2), (8, 0), (200, 3)])
def test_clusters_match_the_plain_version(spark, clusters, rounds):
    table = spark.createDataFrame(rows(), SCHEMA).repartition(4)
    vectors = table.withColumn("vector", clustering.to_integers(F.col("embedding"), 3, 8))
    known = [(i, [math.floor(8 * float(np.float32(x))) for x in v]) for i, v, _ in rows()[:123]]
    expected, centroids = plain_clusters(known, clusters, rounds)
    found, found_centroids = clustering.cluster_vectors(vectors, clusters, rounds, seed="s")
    assert found_centroids == centroids
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_vectors(spark):
    table = spark.createDataFrame(rows()[123:], SCHEMA)
    vectors = table.withColumn("vector", clustering.to_integers(F.col("embedding"), 3, 8))
    found, centroids = clustering.cluster_vectors(vectors, 3, 2)
    assert found.columns == ["vec_id", "cluster", "distance"]
    assert (found.count(), centroids) == (0, [])


def test_huge_components_fail_instead_of_overflowing(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0, 0.0], "x")], SCHEMA)
    with pytest.raises(PySparkException):
        table.select(clustering.to_integers(F.col("embedding"), 3, 8)).collect()


def test_pivots_spare_distances():
    draw = np.random.default_rng(1)
    middles = draw.integers(-10_000, 10_000, (20, 6))
    vectors = (middles[draw.integers(0, 20, 5000)] + draw.integers(-50, 50, (5000, 6))).astype(np.int64)
    to_pivots = np.sqrt(np.array([clustering.squared_distances(vectors, p) for p in middles])).T
    nearest, least, measured = clustering.nearest_centroids(vectors, to_pivots, middles + 3, middles)
    exact = np.array([clustering.squared_distances(vectors, c) for c in middles + 3])
    assert (nearest == exact.argmin(axis=0)).all() and (least == exact.min(axis=0)).all()
    assert measured < 2 * len(vectors)
