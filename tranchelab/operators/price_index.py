"""A sector's daily price level from bonds that are quoted now and then."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares levels of the days linked to a sector's first day."""
    days = np.unique(pairs[["earlier", "later"]])
    start, end = (np.searchsorted(days, pairs[c]) for c in ("earlier", "later"))
    n, change = pairs["n"].to_numpy(float), pairs["change"].to_numpy()
    linked = np.arange(len(days)) == 0
    while True:
        wider = linked.copy()
        np.logical_or.at(wider, end, linked[start])
        np.logical_or.at(wider, start, linked[end])
        if (wider == linked).all():
            break
        linked = wider
    # Normal equations: each pair pulls its two days apart by its change.
    matrix, pull = np.zeros((len(days),) * 2), np.zeros(len(days))
    for a, b, sign in ((start, start, 1), (end, end, 1), (start, end, -1), (end, start, -1)):
        np.add.at(matrix, (a, b), sign * n)
    np.add.at(pull, end, change)
    np.add.at(pull, start, -change)
    known = np.flatnonzero(linked)[1:]
    level = np.zeros(len(days))
    level[known] = np.linalg.solve(matrix[np.ix_(known, known)], pull[known])
    ending = np.bincount(end, n, len(days)).astype(int)
    return pd.DataFrame({"sector": pairs["sector"].iloc[0], "market_date": days, "price_index": 100 * np.exp(level),
                         "pairs": ending})[linked]


def sector_price_index(winners: DataFrame, universe: DataFrame, sectors: list[str], lowest: float = 10.0,
                       highest: float = 105.0) -> DataFrame:
    """Each sector's price level per market day, 100 on its first day.

    Every bond is compared only with itself: two consecutive winners of a
    root within the price band form a pair, and a sector's levels fit the
    changes of all its pairs best (repeat-sales regression).  Returns sector,
    market_date, price_index and pairs (those that end on the day), for the
    days that pairs link to the first one.

    Pairs are added up per two days before a task solves a sector, so what it
    holds grows with the calendar, not with the quotes.
    """
    own = universe.where(F.col("sector").isin(*sectors)).select(F.col("sec_id").alias("root"), "sector")
    by_day = Window.partitionBy("root").orderBy("market_date")
    pairs = (winners.where(F.col("price").between(lowest, highest)).join(own, "root")
             .select("sector", F.lag("market_date").over(by_day).alias("earlier"), F.col("market_date").alias("later"),
                     F.log(F.col("price") / F.lag("price").over(by_day)).alias("change"))
             .where(F.col("earlier").isNotNull())
             .groupBy("sector", "earlier", "later").agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("change")))
    return pairs.groupBy("sector").applyInPandas(
        _levels, "sector string, market_date date, price_index double, pairs long")
