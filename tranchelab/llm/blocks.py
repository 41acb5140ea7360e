"""Integer vectors, and tasks that compare blocks of them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Longest vector after scaling: all inner products then fit 64 bits.
LONGEST = 2.0 ** 30
# Most queries and most rows that one task compares at a time.
BLOCK_QUERIES, BLOCK_ROWS = 65_536, 16_384


def scaled_vectors(vectors: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str | None = None) -> DataFrame:
    """(id, x) with x = floor(scale * component), and ``label`` if its column is named.

    Vectors that are null, hold a null or non-finite component, or are longer
    than LONGEST after scaling take no part.  A vector shorter than the
    longest one is 0 in the dimensions it lacks.  Other columns are ignored.
    """
    label = [F.col(label_col).cast("long").alias("label")] if label_col else []
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), *label,
                           F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("v").isNotNull())
            .where(F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
            .where(F.aggregate("v", F.lit(0.0), lambda total, c: total + c * scale * c * scale) <= LONGEST ** 2))
    dimension = rows.agg(F.max(F.size("v"))).first()[0] or 0
    whole = F.transform("v", lambda c: F.floor(c * F.lit(float(scale))))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(dimension) - F.size("v"))
    return rows.select("id", *(["label"] if label_col else []), F.concat(whole, missing).alias("x"))


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """Of rows that repeat an id the one with the smallest values; none without an id."""
    others = [c for c in rows.columns if c != "id"]
    return (rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct(*others)).alias("row"))
            .select("id", "row.*"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def compare_blocks(rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table],
                   schema: str) -> DataFrame:
    """``compare(rows, queries)`` for every pair of a block of rows and a block of queries.

    Blocks are dealt by ``id`` and have a bounded size, so no task holds a
    whole table however many rows share a label or a value.
    """
    n_rows, n_queries = rows.count(), queries.count()
    tasks = rows.sparkSession.sparkContext.defaultParallelism * 2
    row_blocks = max(-(-n_rows // BLOCK_ROWS), min(tasks, -(-n_rows // 1024)), 1)
    query_blocks = max(-(-n_queries // BLOCK_QUERIES), 1)

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
                .groupBy("row_block", "query_block"))

    return (dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
            .cogroup(dealt(queries, "query_block", query_blocks, "row_block", row_blocks))
            .applyInArrow(compare, schema))


def best_first(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, equal ones in the order they stand in."""
    if len(scores) > k > 0:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.argsort(-scores[near], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")[:k]


def leading(found: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    """The first k rows of each group with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
