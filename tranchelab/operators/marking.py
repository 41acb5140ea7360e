"""Evaluated prices that follow the analysts' margin marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.operators.margins import price_of_margin
from tranchelab.operators.sheet import ATTRIBUTES, pivot_attributes


def marked_prices(prices: DataFrame, universe: DataFrame, indicative_info: DataFrame, dm_marks: DataFrame, batch: str,
                  market_date, new_batch: str, index_rate: float) -> DataFrame:
    """A batch of one date with each bid at the price that its analyst mark implies.

    Keeps the prices of universe securities, repeats included.  A security's
    mark is its latest up to the date; of marks on one day the last entered
    counts.  If the mark, average life and floater margin give a price, the
    bid becomes that price, the ask keeps its distance from the bid, and
    ``marked`` is true.  Otherwise both prices stay.
    """
    day = F.lit(str(market_date)).cast("date")
    rows = (prices.where((F.col("batch") == batch) & (F.col("market_date") == day))
            .join(universe.select("sec_id", "sec_id_type").distinct(), ["sec_id", "sec_id_type"], "left_semi"))
    marks = (dm_marks.where(F.col("mark_date") <= day).groupBy(F.col("cusip").alias("sec_id"))
             .agg(F.max(F.struct("mark_date", "entered_at", "new_dm")).alias("mark")))
    spec = [(column, *ATTRIBUTES[name][1:]) for column, name in (("wal", "AverageLife"), ("margin", "FloaterMargin"))]
    priced = indicative_info.join(rows.select("sec_id").distinct(), "sec_id", "left_semi")
    both = (rows.join(marks, "sec_id", "left").join(pivot_attributes(priced, spec, keep_all_ids=False), "sec_id", "left")
            .withColumn("dm", F.col("mark.new_dm")))
    bid = F.col("bid")
    return both.withColumn("bid", price_of_margin("dm", "wal", "margin", index_rate)).select(
        "sec_id", "sec_id_type", F.lit(new_batch).alias("batch"), "market_date",
        F.coalesce(bid, "price_bid").alias("price_bid"),
        F.when(bid.isNull(), F.col("price_ask")).otherwise(bid + F.col("price_ask") - F.col("price_bid")).alias("price_ask"),
        bid.isNotNull().alias("marked"))
