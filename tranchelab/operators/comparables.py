"""Price securities without a color from similar ones that have one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchelab.functions import columns as C
from tranchelab.operators.accuracy import finite
from tranchelab.operators.ordering import large_group_median
from tranchelab.operators.sheet import ATTRIBUTES, pivot_attributes

TRAITS = ("AverageLife", "FloaterMargin", "MarketValueOC", "CollateralManagerTier")
# Securities of one sector that a task compares per side.
BLOCK = 4096


def security_traits(snapshot: DataFrame, indicative_info: DataFrame) -> DataFrame:
    """One row per priced security: sec_id, sector and its traits as numbers.

    A missing or non-finite trait takes the median of the others' values, and
    is null only if no security has one.  An id listed in several sectors
    counts in the first of them.
    """
    frame = snapshot.groupBy("sec_id").agg(F.min("sector").alias("sector"))
    info = indicative_info.join(frame, "sec_id", "left_semi")
    wide = pivot_attributes(info, [(name, *ATTRIBUTES[name][1:]) for name in TRAITS], keep_all_ids=False)
    rows = (frame.join(wide, "sec_id", "left")
            .withColumn("CollateralManagerTier", C.manager_tier("CollateralManagerTier"))
            .select("sec_id", "sector", *[finite(name).alias(name) for name in TRAITS]))
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in TRAITS]))
    medians = {r["name"]: r["median"] for r in large_group_median(rows.select(values), ["name"], "value").collect()}
    return rows.select("sec_id", "sector", *[
        F.coalesce(name, F.lit(medians.get(name)).cast("double")).alias(name) for name in TRAITS])


def quoted_comparables(traits: DataFrame, colors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar quoted securities of every unquoted one in its sector.

    ``traits`` is as from ``security_traits``; ``colors`` has one row per
    quoted cusip with new_bid_price and bias.  Distance is Euclidean over the
    traits in units of their standard deviation, rounded to nine decimals;
    ties go to the smaller peer.  A trait that is the same for all adds
    nothing, and a sector with fewer quoted securities gives fewer rows.

    Large sectors are dealt into blocks, and every two blocks meet in a task
    that returns only its k best, so no task holds a whole sector.
    """
    spread = traits.agg(*[F.var_pop(name).alias(name) for name in TRAITS]).first()
    used = [name for name in TRAITS if spread[name]]
    variance = np.array([spread[name] for name in used])
    priced = colors.select(F.col("cusip").alias("peer"), F.col("new_bid_price").alias("peer_price"),
                           F.col("bias").alias("peer_bias"))
    known = priced.select(F.col("peer").alias("sec_id"), F.lit(True).alias("known"))
    has_color = F.coalesce("known", F.lit(False))
    rows = traits.join(known, "sec_id", "left").select(
        "sec_id", "sector", F.array(*used).cast("array<double>").alias("traits"), has_color.alias("has_color"))
    sizes = rows.groupBy("sector").agg(F.ceil(F.count_if(~F.col("has_color")) / BLOCK).alias("asked_blocks"),
                                       F.ceil(F.count_if("has_color") / BLOCK).alias("quoted_blocks"))

    def of_side(quoted: str, asked: str) -> Column:
        return F.when(F.col("has_color"), F.col(quoted)).otherwise(F.col(asked))

    # Each row has a block on its own side and meets every block of the other.
    dealt = (rows.join(sizes, "sector").where("asked_blocks > 0 and quoted_blocks > 0")
             .withColumn("own", F.pmod(F.xxhash64("sec_id"), of_side("quoted_blocks", "asked_blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       of_side("asked_blocks", "quoted_blocks") - 1)))
             .select("sector", of_side("other", "own").alias("asked"), of_side("own", "other").alias("quoted"),
                     "sec_id", "traits", "has_color"))

    def nearest(met: pd.DataFrame) -> pd.DataFrame:
        left, right = met[~met["has_color"]], met[met["has_color"]].sort_values("sec_id")
        found = [pd.DataFrame({"sec_id": [], "peer": [], "distance": []})]
        if len(left) and len(right):
            a, b = np.stack(left["traits"]), np.stack(right["traits"])
            peers, ids = right["sec_id"].to_numpy(), left["sec_id"].to_numpy()
            for at in range(0, len(a), 256):
                squares = np.zeros((len(a[at:at + 256]), len(b)))
                for i, scale in enumerate(variance):
                    squares += (a[at:at + 256, i, None] - b[:, i]) ** 2 / scale
                # Only peers that can be among the k nearest after rounding are sorted.
                last = min(k, len(b)) - 1
                limit = np.sqrt(np.partition(squares, last, axis=1)[:, last]) * (1 + 1e-12) + 2e-9
                row, peer = np.nonzero(squares <= limit[:, None] ** 2)
                distance = np.round(np.sqrt(squares[row, peer]), 9)
                # Peers are in order, so ties go to the smaller one.
                order = np.lexsort([peer, distance, row])
                place = np.arange(len(row)) - np.searchsorted(row, row)
                best = order[place < k]
                found.append(pd.DataFrame({"sec_id": ids[at + row[best]], "peer": peers[peer[best]],
                                           "distance": distance[best]}))
        return pd.concat(found)

    near = dealt.groupBy("sector", "asked", "quoted").applyInPandas(
        nearest, "sec_id string, peer string, distance double")
    position = F.row_number().over(Window.partitionBy("sec_id").orderBy("distance", "peer"))
    return (near.withColumn("position", position).where(F.col("position") <= k).join(priced, "peer")
            .select("sec_id", "position", "peer", "distance", "peer_price", "peer_bias"))
