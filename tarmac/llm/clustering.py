"""K-means over integer vectors with a pivot table instead of all distances.

A few vectors are fixed as pivots, and every vector's distances to them are stored once.
By the triangle inequality a centroid ``c`` is at least ``|d(x, p) - d(c, p)|`` away from
``x`` for every pivot ``p``. In each round these differences bound the distance to every
centroid from below. The most promising centroid is measured first; of the others only
those whose bound doesn't exceed that distance get an exact one.

Vectors are integers, so distances, sums and centroids are exact and a rerun gives the same
clusters, however the rows are spread over tasks. A round reads the stored vectors and
sends one sum for each cluster and component from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import materialise

#: Components beyond this would overflow the 64-bit distances of vectors with up to 256 of them.
LARGEST = 1 << 26


def to_integers(vector: Column, components: int, scale: int) -> Column:
    """``floor(scale * x)`` for each component, in double precision.

    NULL for vectors with another number of components, or with one that is NULL, NaN or
    infinite. Components beyond :data:`LARGEST` after scaling fail the job.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    small = F.forall(scaled, lambda x: F.abs(x) <= LARGEST)
    checked = F.when(small, scaled.cast("array<int>")).otherwise(
        F.raise_error(F.lit(f"a scaled component is beyond {LARGEST}")).cast("array<int>")
    )
    return F.when((F.size(vector) == components) & finite, checked)


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def squared_distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distances of 64-bit integer vectors, row by row or to a single one."""
    apart = vectors - to
    return np.einsum("ij,ij->i", apart, apart)


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """For each vector the number and squared distance of its nearest centroid.

    Ties go to the smaller number. Also returns how many exact distances that took.
    """
    between = np.array([np.sqrt(squared_distances(pivots, c)) for c in centroids])
    bounds = np.array([np.abs(to_pivots - b).max(axis=1) for b in between])
    nearest = bounds.argmin(axis=0)
    least = squared_distances(vectors, centroids[nearest])
    measured = len(vectors)
    first = nearest.copy()
    for number, centroid in enumerate(centroids):
        # Roots are rounded; a bound that is too high by less than this rules nothing out.
        reach = np.sqrt(least) * (1 + 1e-9) + 1e-3
        near = np.flatnonzero((bounds[number] <= reach) & (first != number))
        distance = squared_distances(vectors[near], centroid)
        closer = (distance < least[near]) | ((distance == least[near]) & (number < nearest[near]))
        least[near[closer]], nearest[near[closer]] = distance[closer], number
        measured += len(near)
    return nearest, least, measured


def _cluster_sums(centroids: np.ndarray, pivots: np.ndarray):
    """Adds up the vectors of each cluster within a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"), np.int64)
                nearest, _, _ = nearest_centroids(vectors, _matrix(batch.column("to_pivots"), np.float64), centroids, pivots)
                order = np.argsort(nearest, kind="stable")
                found, starts = np.unique(nearest[order], return_index=True)
                sums[found, :-1] += np.add.reduceat(vectors[order], starts)
                sums[found, -1] += np.diff(np.append(starts, len(order)))
        for number in np.flatnonzero(sums[:, -1]).tolist():
            yield pa.RecordBatch.from_pydict({"cluster": pa.array([number], pa.int32()), "sums": pa.array([sums[number]], pa.list_(pa.int64()))})

    return add


def _with_pivots(pivots: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"), np.int64)
                table = np.sqrt(np.array([squared_distances(vectors, p) for p in pivots])).T
                yield batch.append_column("to_pivots", pa.array(list(table), pa.list_(pa.float64())))

    return measure


def _assigned(centroids: np.ndarray, pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"), np.int64)
                nearest, least, _ = nearest_centroids(vectors, _matrix(batch.column("to_pivots"), np.float64), centroids, pivots)
                columns = [batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(least)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: str = "") -> tuple[DataFrame, list[list[int]]]:
    """K-means clusters of integer vectors, and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; rows whose vector is
    NULL are left out, other columns are ignored. Centroids start as the vectors with the
    smallest SHA-256 of ``seed`` and the id, which are the pivots too; rows without an id
    come last there, and equal hashes are ordered by vector. In each round every vector goes
    to its nearest centroid (ties: the smaller number), and each centroid that has vectors
    moves to the floor of their mean. Fewer vectors than ``clusters`` give as many clusters
    as there are vectors.

    Returns one row for each vector, ``vec_id, cluster, distance`` with the squared distance,
    repeated rows included, and the centroids in order of their number.
    """
    known = vectors.where("vector IS NOT NULL").select("vec_id", "vector")
    key = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = known.orderBy(key.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        empty = known.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return empty, []
    pivots = np.array([row["vector"] for row in first], np.int64)
    centroids = pivots.copy()
    schema = known.schema.simpleString().removeprefix("struct<").removesuffix(">") + ", to_pivots:array<double>"
    table = materialise(known.mapInArrow(_with_pivots(pivots), schema), "pivot_distances")
    for _ in range(rounds):
        sums = table.mapInArrow(_cluster_sums(centroids, pivots), "cluster int, sums array<long>")
        cells = sums.select("cluster", F.posexplode("sums").alias("at", "part")).groupBy("cluster")
        totals = cells.pivot("at", list(range(pivots.shape[1] + 1))).agg(F.sum(F.col("part").cast("decimal(38,0)")))
        for row in totals.collect():
            *total, count = (int(x) for x in row[1:])
            centroids[row["cluster"]] = [x // count for x in total]
    schema = f"vec_id {dict(known.dtypes)['vec_id']}, cluster int, distance long"
    return table.mapInArrow(_assigned(centroids, pivots), schema), centroids.tolist()
