"""Connected components of a link table that does not fit one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.session import materialize, release


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of n rows over the links (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def nearest(pairs: DataFrame) -> DataFrame:
    """Smallest neighbour ``root`` of every ``a``, itself included, as a stored table.

    Joined to an aggregate of themselves, pairs stay in the aggregate's
    partitions.  With the aggregate stored, Spark can split the pairs of a hub.
    """
    return materialize(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "nearest")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id it can reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns (id, component_id) for ids that have a
    link to another id; an empty table gives an empty result.

    Large-star and small-star steps alternate until every component is a star
    around its smallest id, which takes few rounds even for long chains.  A
    round joins each id to its smallest neighbour, which is stored first, so the
    links of a hub are pre-aggregated and then split over tasks.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(links.where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = nearest(both)
        large = materialize(
            both.join(around, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "links")
        roots = nearest(large)
        small = (large.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(roots.select("a", F.col("root").alias("b")))
                 .where("a <> b").distinct())
        following = materialize(small, "links")
        release(edges, around, large, roots)
        edges = following
        new_state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state or not new_state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = new_state
