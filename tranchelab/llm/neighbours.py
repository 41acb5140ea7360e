"""Nearest neighbours by one-bit codes with exact reranking.

Vectors are rotated at random into a longer space and reduced to the signs of
their coordinates.  The packed signs and two scalars per vector estimate its
inner product with a query and bound the error; only vectors whose bound
reaches the best distances so far are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest number of rows and of queries that one task compares.
BLOCK_ROWS, BLOCK_QUERIES = 65_536, 8_192


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of finite, non-zero vectors.

    Vectors that are null, all zero, or hold a null or non-finite component
    take no part.  A vector shorter than the longest one is 0 in the
    dimensions it lacks.
    """
    vector = F.col(vector_col).cast("array<double>")
    good = (vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists("vector", lambda x: x != 0)))
    longest = good.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))
    return good.withColumn("vector", F.concat("vector", missing))


class OneBitCodes:
    """Codes of a block of vectors, and distance bounds to queries."""

    def __init__(self, dimension: int, seed: int = 0, bits_per_dimension: int = 4):
        self.bits = -(-dimension * bits_per_dimension // 8) * 8
        gauss = np.random.default_rng(seed).standard_normal((self.bits, dimension))
        self.rotation = np.linalg.qr(gauss)[0].T

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, norm, and the code's cosine with the vector itself."""
        norm = np.linalg.norm(vectors, axis=1)
        turned = vectors @ self.rotation
        fit = np.abs(turned).sum(1) / (np.maximum(norm, 1e-300) * self.bits ** 0.5)
        return np.packbits(turned > 0, axis=1), norm, fit

    def bounds(self, codes, norm, fit, queries: np.ndarray, certainty: float = 3.0):
        """Estimated inner product of every query and code, and its error bound."""
        signs = np.unpackbits(codes, axis=1, count=self.bits).astype(np.float32) * 2 - 1
        turned = (queries @ self.rotation).astype(np.float32)
        estimate = (turned @ signs.T) / self.bits ** 0.5 * (norm / fit)
        error = np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit * norm * certainty / (self.bits - 1) ** 0.5
        return estimate, np.linalg.norm(queries, axis=1)[:, None] * error


def _nearest(ids, vectors, codes, query_ids, queries, k: int, coder: OneBitCodes) -> pd.DataFrame:
    """The k nearest rows of a block for every query, by exact distance."""
    packed, norm, fit = codes
    found = []
    for at in range(0, len(queries), 64):
        some = queries[at:at + 64]
        estimate, error = coder.bounds(packed, norm, fit, some)
        squares = norm ** 2 + (some ** 2).sum(1)[:, None]
        low, high = squares - 2 * (estimate + error), squares - 2 * (estimate - error)
        high[query_ids[at:at + 64, None] == ids] = np.inf
        last = min(k, len(ids)) - 1
        reach = np.partition(high, last, axis=1)[:, last]
        for i, query in enumerate(some):
            near = np.flatnonzero((low[i] <= reach[i]) & (ids != query_ids[at + i]))
            exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[at + i], "vec_id": ids[near[best]],
                                       "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every query: query_id, rank, vec_id, score.

    Both tables have (id, vector) as from ``usable_vectors``.  A query's own
    id is no candidate of it.  ``score`` is the Euclidean distance in double
    precision, ties go to the smaller id, and with fewer than k candidates
    all are returned.  Repeated ids are separate candidates.

    Rows and queries are dealt into blocks of bounded size and every pair of
    blocks is one group, so no task holds a whole table.
    """
    n_rows, n_queries = vectors.count(), queries.count()
    tasks = vectors.sparkSession.sparkContext.defaultParallelism * 4
    row_blocks = max(-(-n_rows // BLOCK_ROWS), min(tasks, -(-n_rows // 1024)), 1)
    query_blocks = max(-(-n_queries // BLOCK_QUERIES), 1)

    def compare(key: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block, ids = np.stack(rows["vector"]), rows["id"].to_numpy()
        coder = OneBitCodes(block.shape[1], seed)
        return _nearest(ids, block, coder.encode(block), asked["id"].to_numpy(), np.stack(asked["vector"]), k, coder)

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    found = (dealt(vectors, "row_block", row_blocks, "query_block", query_blocks)
             .groupBy("row_block", "query_block")
             .cogroup(dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
                      .groupBy("row_block", "query_block"))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
