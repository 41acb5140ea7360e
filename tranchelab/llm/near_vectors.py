"""Near-duplicate vectors by tiled comparison in principal-component order.

Vectors are turned into their principal axes, so the leading coordinates
carry most of every inner product.  Two tiles are compared a few axes at a
time; what the remaining axes can add is bounded by the vectors' suffix
norms, and pairs that cannot reach the threshold any more are dropped.

All parts of the table meet, two in a task, and every pair is found.  The work
grows with the square of the table, a task's memory does not.

For tables too large for that, a ``recall`` below 1 compares only tiles, which
hold vectors on the same side of several random planes.  A number of such
tilings together bring that share of the pairs at the threshold (closer pairs
more often) into one tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.llm.components import connected_components, local_roots
from tranchelab.llm.neighbours import usable_vectors
from tranchelab.session import materialize

# Vectors of an average tile.
TILE = 4096
# Numbers in the vectors that one task loads per side (16 MB), and parts that keep many tasks busy.
PART_NUMBERS, PARTS = 1 << 21, 6
# Vectors of either side that are multiplied at a time.
ROWS, COLUMNS = 512, 1024


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes of (id, vector) rows by falling share of their squared length, one per column."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            lists = batch.column(0)
            if len(lists):
                x = lists.flatten().to_numpy().reshape(len(lists), -1)
                x = x / np.linalg.norm(x, axis=1)[:, None]
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["cell", "value"])

    # One row per cell and task before the shuffle, one per cell after it.
    cells = (vectors.select("vector").mapInArrow(products, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas())
    size = math.isqrt(len(cells))
    _, axes = np.linalg.eigh(cells["value"].to_numpy().reshape(size, size))
    return axes[:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, step: int = 16
                ) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) with a[i] @ b[j] >= threshold; unit vectors in principal order.

    The first ``step`` axes are compared for all pairs, the following ones
    only for pairs that can still reach the threshold.
    """
    def suffix(x: np.ndarray, at: int) -> np.ndarray:
        return np.sqrt((x[:, at:] ** 2).sum(1))

    def most(x: np.ndarray) -> np.ndarray:
        """Factors of the largest inner product that the first axes leave possible."""
        return np.column_stack([x[:, :step], suffix(x, step)]).astype(np.float32)

    # Single precision is off by less than its slack; the pairs left are added up in double.
    slack, single_slack = 1e-9, 1e-5
    i, j = np.nonzero(most(a) @ most(b).T >= threshold - single_slack)
    total = np.zeros(len(i))
    for at in range(0, a.shape[1], step):
        total = total + np.einsum("ij,ij->i", a[i, at:at + step], b[j, at:at + step])
        near = total + suffix(a, at + step)[i] * suffix(b, at + step)[j] >= threshold - slack
        i, j, total = i[near], j[near], total[near]
    return i, j


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, recall: float = 1, seed: int = 0) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``: all of them, or with a lower ``recall`` most.

    Returns one row per (vec_id, embedding) row: vec_id, n_links (other rows
    found linked to it), component_id (smallest vec_id reachable by links)
    and kept (whether that is its own).  Cosines are in double precision.
    Vectors that ``usable_vectors`` leaves out have no links.  Equal vectors
    are compared once and count as many times as they occur, and other
    columns are ignored.  Ids are expected to be unique; a null id is its
    own component.
    """
    good = usable_vectors(vectors, "vec_id", "embedding")
    distinct = materialize(good.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                           "vectors")
    everyone = vectors.select(F.col("vec_id").cast("long"))
    n = distinct.count()
    if not n:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                               F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(distinct)
    planes = max(0, round(math.log2(n / TILE))) if recall < 1 else 0
    together = (1 - math.acos(threshold) / math.pi) ** planes
    tilings = 1 if not planes else math.ceil(math.log(1 - recall) / math.log(1 - together))
    normals = np.random.default_rng(seed).standard_normal((tilings, len(axes), planes))
    powers = 1 << np.arange(planes, dtype=np.int64)

    def codes(x: np.ndarray) -> np.ndarray:
        """The tile of every vector in each tiling."""
        return np.stack([(x @ normals[t] > 0) @ powers for t in range(tilings)], axis=1).astype(np.int64)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                tiles = (codes(x) * tilings + np.arange(tilings)).ravel()
                ends = pa.array(np.arange(0, len(tiles) + 1, tilings), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(tiles))],
                                                 names=[*batch.schema.names, "tiles"])

    schema = "vector array<double>, id long, copies long, tiles array<long>"
    placed = (distinct.select("vector", "id", "copies").mapInArrow(locate, schema)
              .withColumn("tile", F.explode("tiles")).drop("tiles"))
    # A tile with too many rows is cut into parts, and every two parts meet in one task.
    if planes:
        sizes = placed.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / (2 * TILE)).alias("parts"))
        placed = placed.join(sizes, "tile")
    else:
        parts = max(math.ceil(n * len(axes) / PART_NUMBERS), min(PARTS, math.ceil(n / TILE)))
        placed = placed.withColumn("parts", F.lit(parts))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts").cast("int") - 1)
    met = (placed.withColumn("part", part).withColumn("other", F.explode(others))
           .select("tile", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                   "part", "id", "copies", "vector"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tile, low, high = key
        original = np.stack(rows["vector"])
        unit = original / np.linalg.norm(original, axis=1)[:, None]
        turned, side = unit @ axes, rows["part"].to_numpy() == low
        left, right = np.flatnonzero(side), np.flatnonzero(~side if low != high else side)
        home, copies, ids = codes(original), rows["copies"].to_numpy(), rows["id"].to_numpy()
        tiling, links = tile % tilings, np.zeros(len(rows), np.int64)
        found = []
        for at, to in product(range(0, len(left), ROWS), range(0, len(right), COLUMNS)):
            i, j = close_pairs(turned[left[at:at + ROWS]], turned[right[to:to + COLUMNS]], threshold)
            i, j = left[i + at], right[j + to]
            if low == high:
                i, j = i[i < j], j[i < j]
            exact = np.concatenate([np.einsum("ij,ij->i", unit[i[k:k + 100_000]], unit[j[k:k + 100_000]])
                                    for k in range(0, len(i), 100_000)] or [np.zeros(0)])
            new = exact >= threshold
            if tiling:
                # A pair that already met in an earlier tiling was counted there.
                new &= (home[i, :tiling] != home[j, :tiling]).all(axis=1)
            i, j = i[new], j[new]
            if not len(i):
                continue
            links += np.bincount(i, copies[j], len(rows)).astype(np.int64)
            links += np.bincount(j, copies[i], len(rows)).astype(np.int64)
            # A spanning star of the links so far is all that connects them.
            root = local_roots(len(rows), i, j)
            tied = np.flatnonzero(root != np.arange(len(rows)))
            found.append((tied, root[tied]))
        i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
        root = local_roots(len(rows), i, j)
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some], "root": ids[root[some]]})

    tied = materialize(met.groupBy("tile", "low", "high").applyInPandas(compare, "id long, links long, root long"),
                       "near")
    linked = tied.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(tied.select(F.col("id").alias("a"), F.col("root").alias("b")))
    members = good.join(distinct, "vector").select(good["id"].alias("vec_id"), distinct["id"], "copies")
    result = (members.join(linked, "id", "left").join(groups, "id", "left")
              .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    return everyone.join(result.distinct(), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
