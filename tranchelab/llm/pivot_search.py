"""Exact search for the highest inner products with a pivot-distance index.

Vectors are lifted onto a sphere by one more coordinate, where the highest
inner product with a query is the smallest distance from it.  Every vector is
keyed by its nearest pivot and its distance from that pivot.  The index keeps
them sorted by this key and cut into annuli of bounded size.

A query looks at the annuli around its own distance from each pivot first and
widens them round by round.  By the triangle inequality no vector of an
annulus is nearer to the query than the two distances differ, so the search
stops when all annuli left are farther away than the k-th best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.llm.blocks import BLOCK_QUERIES, best_first, leading, matrix, one_row_per_id
from tranchelab.session import materialize

# Vectors that serve as pivots: those whose ids have the lowest hashes.
PIVOTS = 64
# Vectors of an annulus, unless the table would have more than MOST_ANNULI.
ANNULUS_ROWS, MOST_ANNULI = 2048, 65_536
_FOUND = "query_id long, vec_id long, score long"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


def _lifted(x: np.ndarray, radius: float) -> np.ndarray:
    """Vectors on the sphere: the same coordinates and one more."""
    x = x.astype(float)
    return np.column_stack([x, np.sqrt(np.maximum(radius ** 2 - (x ** 2).sum(1), 0))])


def _aimed(x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Queries stretched to the sphere, without height, and the factor for each."""
    x = x.astype(float)
    length = np.sqrt((x ** 2).sum(1))
    factor = np.divide(radius, length, out=np.zeros(len(x)), where=length > 0)
    return np.column_stack([x * factor[:, None], np.zeros(len(x))]), factor


def build_index(rows: DataFrame, radius: float, pivots: np.ndarray) -> DataFrame:
    """The vectors (id, x) with their pivot, their distance from it and their annulus."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = _distances(_lifted(matrix(batch.column(1)), radius), pivots)
                pivot = apart.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(pivot.astype(np.int32)), pa.array(apart[np.arange(len(pivot)), pivot])],
                    names=["id", "x", "pivot", "distance"])

    annuli = min(max(-(-rows.count() // ANNULUS_ROWS), 1), MOST_ANNULI)
    keyed = rows.select("id", "x").mapInArrow(locate, "id long, x array<long>, pivot int, distance double")
    # Ids part equal vectors, so that any number of copies spreads over annuli.
    return materialize(keyed.repartitionByRange(annuli, "pivot", "distance", "id")
                       .withColumn("annulus", F.spark_partition_id()), "pivot-index")


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have (id, x) as from ``scaled_vectors``.  Returns query_id,
    rank, vec_id and score, the exact integer product; ties go to the smaller
    id.  A query's own id is no candidate of it, and with fewer than k
    candidates all are returned.  Rows without an id take no part, and of
    rows that repeat one a single row does (see ``one_row_per_id``).  Empty
    tables give an empty result.
    """
    rows = materialize(one_row_per_id(vectors.select("id", "x")), "searched")
    asked = materialize(one_row_per_id(queries.select("id", "x")), "queries")
    size = F.aggregate("x", F.lit(0).cast("long"), lambda total, x: total + x * x)
    n_queries, squares, dimension = asked.agg(F.count(F.lit(1)), F.max(size), F.max(F.size("x"))).first()
    longest = rows.agg(F.max(size)).first()[0]
    if longest is None or not n_queries or not dimension:
        return leading(rows.sparkSession.createDataFrame([], _FOUND), ["query_id"], [F.asc("vec_id")], k) \
            .select("query_id", "rank", "vec_id", "score")
    radius = float(max(longest, 1)) ** 0.5
    # Doubles hold whole numbers up to 2**53 exactly.
    kind = float if max(longest, squares) < 1 << 53 else np.int64
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("x").toArrow()
    pivots = _lifted(matrix(sample["x"]), radius)
    index = build_index(rows, radius, pivots)
    # One row per annulus and pivot in it: at most MOST_ANNULI + PIVOTS.
    edges = (index.groupBy("annulus", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
             .orderBy("annulus", "pivot").toArrow())
    annulus, pivot, low, high = (edges[c].to_numpy() for c in ("annulus", "pivot", "low", "high"))
    slices = -(-n_queries // BLOCK_QUERIES)

    def visits(first: int, last: int):
        """The annuli from the ``first`` to the ``last`` nearest of each query that may hold a better vector."""
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    aimed, factor = _aimed(matrix(part.column(1)), radius)
                    apart = _distances(aimed, pivots)[:, pivot]
                    least = np.maximum(np.maximum(low - apart, apart - high), 0)
                    worst = part.column(2).to_numpy(zero_copy_only=False).astype(float)
                    reach = np.sqrt(np.maximum(2 * radius ** 2 - 2 * worst * factor, 0)) + 1e-6 * radius
                    order = np.argsort(least, axis=1, kind="stable")[:, first:last]
                    near = ~(np.take_along_axis(least, order, 1) > reach[:, None])
                    query = pa.array(np.nonzero(near)[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(annulus[order[near]]), pa.array(pivot[order[near]]), *(c.take(query) for c in part.columns)],
                        names=["annulus", "pivot", "id", "x", "worst"])

        return choose

    def compare(table: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64),) * 3]
        if table.num_rows and queries.num_rows:
            table = table.sort_by("id")
            ids, x = table["id"].to_numpy(), matrix(table["x"]).astype(kind)
            own, q = queries["id"].to_numpy(), matrix(queries["x"]).astype(kind)
            worst = queries["worst"].to_pylist()
            for at in range(0, len(q), 256):
                for i, score in enumerate((q[at:at + 256] @ x.T).astype(np.int64), at):
                    near = np.flatnonzero((ids != own[i]) & (worst[i] is None or score >= worst[i]))
                    near = near[best_first(score[near], k)]
                    parts.append((np.full(len(near), own[i]), ids[near], score[near]))
        return pa.table([np.concatenate(c) for c in zip(*parts)], names=["query_id", "vec_id", "score"])

    best, first, last = None, 0, 4
    while first < len(annulus):
        if best is None:
            open_queries = asked.withColumn("worst", F.lit(None).cast("long"))
        else:
            # A query with fewer than k results has no k-th score to beat yet.
            worst = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("worst"))
            open_queries = asked.join(worst, "id", "left")
        chosen = open_queries.select("id", "x", "worst").mapInArrow(
            visits(first, last), "annulus int, pivot int, id long, x array<long>, worst long")
        keys = ["annulus", "pivot", "slice"]
        candidates = index.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        found = (candidates.groupBy(*keys)
                 .cogroup(chosen.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")).groupBy(*keys))
                 .applyInArrow(compare, _FOUND))
        if best is not None:
            found = found.union(best.select("query_id", "vec_id", "score"))
        best = materialize(leading(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k), "best")
        first, last = last, last * 8
    return best.select("query_id", "rank", "vec_id", "score")
