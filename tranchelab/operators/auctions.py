"""Bond auctions pieced together from the quotes that dealers send about them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUCTION_KINDS = ("BWIC", "BWIC TALK", "BWIC COVER", "BWIC REO")
GAP = dt.timedelta(hours=24)


def auctions(quotes: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per auction: a longest series of a root's quotes with at most ``gap`` between neighbours.

    ``quotes`` have root, ts, contributor, bias, quote_id and price, and are
    of ``AUCTION_KINDS``.  Returns root, started, ended, quotes, dealers,
    talk_low and talk_high (the range of price talk) and cover (the latest
    cover price).

    Quotes of one root less than a gap apart belong together, so a root's
    time is cut into pieces of that length and only the pieces are put in
    order, however many quotes they hold.
    """
    length = gap // dt.timedelta(microseconds=1)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    rows = quotes.withColumn("piece", F.floor(micros / F.lit(length)))
    in_order = Window.partitionBy("root").orderBy("piece")
    last = F.lag("last").over(in_order)
    begins = last.isNull() | (F.timestamp_diff("MICROSECOND", last, F.col("first")) > length)
    pieces = (rows.groupBy("root", "piece").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
              .withColumn("begins", F.when(begins, F.col("first")))
              .withColumn("started", F.max("begins").over(in_order)).select("root", "piece", "started"))
    talk = F.when(F.col("bias") == "BWIC TALK", F.col("price"))
    cover = F.when((F.col("bias") == "BWIC COVER") & F.col("price").isNotNull(), F.struct("ts", "quote_id", "price"))
    return (rows.join(pieces, ["root", "piece"]).groupBy("root", "started")
            .agg(F.max("ts").alias("ended"), F.count(F.lit(1)).alias("quotes"),
                 F.count_distinct("contributor").alias("dealers"), F.min(talk).alias("talk_low"),
                 F.max(talk).alias("talk_high"), F.max(cover).alias("cover"))
            .withColumn("cover", F.col("cover.price")))
