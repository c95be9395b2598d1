"""Cluster integer vectors around centroids, with exact arithmetic throughout.

The nearest centroid is found by equal-average equal-variance search. Centroids are
sorted by the sum of their components. From the place of a vector's own sum the
search goes outward, and two inequalities tell without a distance that a centroid is
too far: with ``S`` the sum, ``V`` the spread and ``d`` the dimensions,
``d * distance >= (S - S')^2 + (V - V')^2``. Sums alone end the search, spreads skip
single centroids, and only what is left gets its exact integer distance.

Each round is one pass over the vectors. A task adds up its vectors per centroid, so
only sums travel, and the driver holds nothing but the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.tables import stored

# With components up to this size, distances in up to 64 dimensions fit in a long.
LARGEST = 2**27


def usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id, vector`` of the rows that can be clustered.

    Vectors that are null, have another number of components, hold a null or one
    beyond ``LARGEST`` take no part.
    """
    fits = F.forall("vector", lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>"))
    return rows.where((F.size("vector") == dimensions) & fits)


class NearestCentroid:
    """Centroids in the order of their sums, ready to be searched."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.sums, self.spreads = _sum_and_spread(self.centroids)
        self.measured = 0

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance of each vector; ties go to the smaller number."""
        count, size = len(vectors), len(self.centroids)
        sums, spreads = _sum_and_spread(vectors)
        best = np.full(count, np.iinfo(np.int64).max)
        found = np.full(count, size)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        rows = np.arange(count)
        while len(rows):
            # The nearer of the next centroid above and the next below.
            up = np.where(above[rows] < size, self.sums[np.minimum(above[rows], size - 1)] - sums[rows], np.inf)
            down = np.where(below[rows] >= 0, sums[rows] - self.sums[np.maximum(below[rows], 0)], np.inf)
            gap, upward = np.minimum(up, down), up <= down
            limit = best[rows] * (vectors.shape[1] * (1 + 1e-9))
            going = (gap < np.inf) & (gap * gap <= limit)
            rows, gap, upward, limit = rows[going], gap[going], upward[going], limit[going]
            at = np.where(upward, above[rows], below[rows])
            above[rows[upward]] += 1
            below[rows[~upward]] -= 1
            # Spreads are rounded, so a little is taken off their difference.
            spread = np.abs(spreads[rows] - self.spreads[at]) - 1e-9 * (1 + spreads[rows] + self.spreads[at])
            near = gap * gap + np.maximum(spread, 0) ** 2 <= limit
            tried, at = rows[near], at[near]
            self.measured += len(tried)
            distance = ((vectors[tried] - self.centroids[at]) ** 2).sum(axis=1)
            number = self.number[at]
            better = (distance < best[tried]) | ((distance == best[tried]) & (number < found[tried]))
            best[tried[better]], found[tried[better]] = distance[better], number[better]
        return found, best


def _sum_and_spread(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of components S and V with V^2 = d * (sum of squares) - S^2."""
    exact = vectors.astype(np.float64)
    sums = exact.sum(axis=1)
    return sums, np.sqrt(vectors.shape[1]) * np.sqrt(((exact - exact.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest digests; all vectors, if there are fewer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in first], np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the rounded-down mean of its vectors; one without vectors stays."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        totals = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            own = _matrix(batch.column(0), dimensions)
            cluster, _ = nearest.search(own)
            np.add.at(totals, cluster, np.column_stack([own, np.ones(len(own), np.int64)]))
        cells = [np.repeat(np.arange(k), dimensions + 1), np.tile(np.arange(dimensions + 1), k), totals.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cells], ["cluster", "place", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, "cluster long, place long, total long")
    sums = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = {(r["cluster"], r["place"]): int(r["total"]) for r in sums.collect()}
    moved = centroids.copy()
    for c in range(k):
        if count := totals.get((c, dimensions)):
            moved[c] = [totals[c, i] // count for i in range(dimensions)]
    return moved


def fit(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> np.ndarray:
    """The centroids after so many rounds, fewer when they stop moving. ``vectors`` are usable ones."""
    centroids = starting_centroids(vectors, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, _moved(vectors, centroids)
        if (before == centroids).all():
            break
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` (squared) of every usable vector."""

    def nearest_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(centroids)
        for batch in batches:
            cluster, distance = nearest.search(_matrix(batch.column(1), centroids.shape[1]))
            columns = [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    rows = vectors.select(F.col("vec_id").cast("long"), "vector")
    return rows.mapInArrow(nearest_of, "vec_id long, cluster int, distance long")


def cluster(vectors: DataFrame, dimensions: int, k: int, rounds: int, seed: int = 0) -> DataFrame:
    """Cluster every usable row of ``vec_id, vector``; see :func:`usable`.

    Returns ``vec_id, cluster, distance`` (squared, to its centroid), the sum of
    distances in the cluster and over all (``cluster_inertia, inertia``), and
    ``centroid``. Repeated rows count as often as they come, those with a null id too,
    though they are the last to be starting centroids. With fewer than k vectors each
    is a centroid. An empty table gives an empty result. Other columns are left out.
    """
    # Every round reads the vectors, so they are prepared once.
    vectors = stored(usable(vectors, dimensions), "centroids")
    centroids = fit(vectors, k, rounds, seed)
    if not len(centroids):
        return assign(vectors, np.zeros((1, dimensions), np.int64)).select(
            "*", F.lit(0).cast("long").alias("cluster_inertia"), F.lit(0).cast("long").alias("inertia"),
            F.array().cast("array<long>").alias("centroid"),
        )
    assigned = stored(assign(vectors, centroids), "centroids")
    inertia = {r["cluster"]: r["i"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("i")).collect()}
    rows = [(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()]
    about = assigned.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    )
    # One row per centroid, as the driver held them all along.
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
