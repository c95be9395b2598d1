"""Exact top-k inner-product search with Fagin's threshold algorithm.

Vectors are dealt into blocks. In a block, each dimension has a list of its
vectors sorted by their value there. A query reads all lists from their better
end in step, scores every vector it meets, and stops once even a vector with the
values read last in every list would score below its kth best. The best of all
blocks are then ranked together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def quantize(vector: str | Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null if the vector or a component is null or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    v = v.cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    return F.when(finite, F.transform(v, lambda x: F.floor(x * scale).cast("long")))


def threshold_search(ids: np.ndarray, vectors: np.ndarray, falling: np.ndarray, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The k best ``(id, score)`` of a block, other than id ``own``, ties to the smaller id.

    ``falling`` holds for each dimension the rows of the block from its largest
    value to its smallest.
    """
    dims = np.flatnonzero(query)
    lists = np.where(query[dims] > 0, falling[:, dims], falling[::-1, dims])
    unseen = ids != own
    best: list[tuple[int, int]] = []
    depth, step = 0, 32
    while unseen.any():
        if not len(dims):
            rows = np.flatnonzero(unseen)
        else:
            met = np.zeros(len(ids), bool)
            met[lists[depth : depth + step]] = True
            rows = np.flatnonzero(met & unseen)
            depth = min(depth + step, len(ids))
            step *= 2
        unseen[rows] = False
        scores = vectors[rows] @ query
        order = np.lexsort((ids[rows], -scores))[:k]
        best = sorted(best + list(zip((-scores[order]).tolist(), ids[rows][order].tolist())))[:k]
        if len(dims) and len(best) == k:
            bound = int(vectors[lists[depth - 1], dims] @ query[dims])
            if -best[-1][0] > bound:
                break
    return [(i, -s) for s, i in best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column.to_pylist()):
        out[i, : len(v)] = v
    return out


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    found: list[tuple[int, int, int]] = []
    if len(queries) and len(block):
        width = max(max(map(len, t["vector"].to_pylist())) for t in (queries, block))
        vectors, ids = _matrix(block["vector"], width), block["vec_id"].to_numpy()
        asked = _matrix(queries["vector"], width)
        falling = np.argsort(-vectors, axis=0, kind="stable")
        # Sums in doubles are exact up to 2^53, and much faster than in integers.
        if width * float(np.abs(vectors).max(initial=0)) * float(np.abs(asked).max(initial=0)) < 2**53:
            vectors, asked = vectors.astype(np.float64), asked.astype(np.float64)
        for own, query in zip(queries["vec_id"].to_pylist(), asked):
            found += [(own, i, int(s)) for i, s in threshold_search(ids, vectors, falling, query, own, k)]
    return pa.table([pa.array(c, pa.int64()) for c in (list(zip(*found)) or [()] * 3)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best vectors of each query.

    Both inputs have ``vec_id`` and an integer ``vector``. A query's own id is
    never in its result. Rows with a null id or vector take no part. Of rows with
    equal ids the one with the smallest vector counts. Shorter vectors end in
    zeros. Scores are exact while they fit in a long. If there are fewer than k
    other vectors, all are returned.
    """
    def one_per_id(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).dropna()
        return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    vectors, queries = one_per_id(vectors), one_per_id(queries)
    blocks = max(1, math.ceil(vectors.count() / BLOCK_VECTORS))
    parts = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """A row for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    asked = dealt(queries, "part", parts, "block", blocks).groupBy("part", "block")
    held = dealt(vectors, "block", blocks, "part", parts).groupBy("part", "block")
    found = asked.cogroup(held).applyInArrow(lambda q, b: _search_block(q, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
