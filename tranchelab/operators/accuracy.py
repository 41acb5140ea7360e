"""How close quotes and evaluated prices came to trades, and checks of price batches.

Several functions take ``quotes`` matched to securities: one row per quote and
``root``, with at least ts, contributor, bias and the price columns named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchelab.operators.ordering import large_group_median
from tranchelab.session import materialize

BID_KINDS = ("BID", "MARKET", "BUYER")
TRADE_KINDS = ("TRADE", "TRADE CONFIRM", "BWIC COVER")


def finite(name: str) -> Column:
    """The column's value, null where it is not a finite number."""
    value = F.col(name)
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """One row for quotes that differ only in quote_id and received_at: the smallest id."""
    same = [c for c in quotes.columns if c not in ("quote_id", "received_at")]
    return quotes.groupBy(*same).agg(F.min("quote_id").alias("quote_id"))


def _error_medians(errors: DataFrame, keys: list[str]) -> DataFrame:
    """median_error and median_abs_error per group, both exact."""
    both = errors.where(F.col("error").isNotNull()).select(*keys, F.inline(F.array(
        F.struct(F.lit("median_error").alias("kind"), F.col("error").alias("value")),
        F.struct(F.lit("median_abs_error").alias("kind"), F.abs("error").alias("value")))))
    medians = large_group_median(both, [*keys, "kind"], "value")
    return medians.groupBy(*keys).agg(*[
        F.max(F.when(F.col("kind") == kind, F.col("median"))).alias(kind)
        for kind in ("median_error", "median_abs_error")])


def next_trades(quotes: DataFrame, days: int = 7) -> DataFrame:
    """Each bid with its outcome: the root's first later trade within ``days`` times 24 hours.

    ``outcome`` is the trade's price, null if there was none; trades at the
    same instant go by quote_id.  Trades later on the bid's own day are found
    within that (root, day); only if there is none, the first trade of the
    root's next trading day counts.  So a much quoted root is spread over its
    days.
    """
    trade = F.when(F.col("bias").isin(*TRADE_KINDS), F.struct("ts", "quote_id", "price"))
    rows = (quotes.where(F.col("bias").isin(*BID_KINDS, *TRADE_KINDS))
            .withColumn("day", F.to_date("ts")).withColumn("trade", trade)
            .withColumn("micros", F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("ts"))))
    later = (Window.partitionBy("root", "day").orderBy(F.desc("micros"))
             .rangeBetween(Window.unboundedPreceding, -1))
    following = Window.partitionBy("root").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    next_day = (rows.groupBy("root", "day").agg(F.min("trade").alias("first"))
                .withColumn("next", F.last("first", ignorenulls=True).over(following))
                .select("root", "day", "next"))
    bids = (rows.withColumn("today", F.min("trade").over(later))
            .where(F.col("bias").isin(*BID_KINDS)).join(next_day, ["root", "day"])
            .withColumn("found", F.coalesce("today", "next")))
    in_time = F.col("found.ts") <= F.col("ts") + F.make_dt_interval(F.lit(days))
    return bids.select("root", "contributor", "quote_id", "price",
                       F.when(in_time, F.col("found.price")).alias("outcome"))


def contributor_accuracy(quotes: DataFrame, contributors: DataFrame, days: int = 7) -> DataFrame:
    """Per contributor: its bids, those followed by a trade, and the median errors against it."""
    # Counts and medians both read the errors.
    errors = materialize(next_trades(quotes, days).select(
        "contributor", "outcome", (F.col("price") - F.col("outcome")).alias("error")), "bid-errors")
    counts = errors.groupBy("contributor").agg(F.count(F.lit(1)).alias("bids"),
                                               F.count("outcome").alias("followed"))
    status = contributors.select("contributor", "status")
    return (counts.join(_error_medians(errors, ["contributor"]), "contributor", "left")
            .join(status, "contributor", "left")
            .select("contributor", "status", "bids", "followed", "median_error", "median_abs_error"))


def prices_before(days: DataFrame, prices: DataFrame) -> DataFrame:
    """(root, day, batch, evaluated): the mean bid of the latest market date before each (root, day) that has one."""
    by_date = Window.partitionBy("root", "batch").orderBy("market_date")
    evaluated = (prices.withColumn("bid", finite("price_bid")).where(F.col("bid").isNotNull())
                 .groupBy(F.col("sec_id").alias("root"), "batch", "market_date")
                 .agg(F.avg("bid").alias("evaluated"))
                 .withColumn("until", F.lead("market_date").over(by_date)))
    valid = (F.col("day") > F.col("market_date")) & (F.col("until").isNull() | (F.col("day") <= F.col("until")))
    return days.join(evaluated, "root").where(valid).select("root", "day", "batch", "evaluated")


def price_backtest(trades: DataFrame, prices: DataFrame, universe: DataFrame) -> DataFrame:
    """Per sector and batch: errors of evaluated prices against later trades.

    A trade (root, ts, price) is compared, per batch, with the mean bid of the
    latest market date before its day that has one.  Trades join one evaluated
    price per root, day and batch, found from the distinct trading days.
    """
    trades = trades.withColumn("day", F.to_date("ts")).where(F.col("price").isNotNull())
    known = prices_before(trades.select("root", "day").distinct(), prices)
    sectors = universe.select(F.col("sec_id").alias("root"), "sector")
    errors = (trades.join(known, ["root", "day"]).join(sectors, "root")
              .select("sector", "batch", (F.col("evaluated") - F.col("price")).alias("error")))
    keys = ["sector", "batch"]
    counts = errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg(F.col("error").between(-1, 1).cast("double")).alias("within_one"))
    return (counts.join(_error_medians(errors, keys), keys)
            .select(*keys, "trades", "median_error", "median_abs_error", "within_one"))


def price_batch_check(prices: DataFrame, universe: DataFrame, quotes: DataFrame,
                      limit: float = 0.5) -> DataFrame:
    """Faults of every evaluated price run (one batch on one market date).

    One row per run, security and issue: missing (priced in the batch's
    previous run only), repeated, no_bid, crossed (ask below bid), wrong_type
    (id type unlike the master's), and jump: the bid moved by more than
    ``limit`` since the last one, and no quote of the security came after that
    date and up to this one.
    """
    master = universe.select("sec_id", F.col("sec_id_type").alias("master_type"))
    rows = (prices.join(master, "sec_id")
            .withColumn("bid", finite("price_bid")).withColumn("ask", finite("price_ask")))
    run = (rows.groupBy("batch", "market_date", "sec_id").agg(
        F.min("bid").alias("bid"), (F.count(F.lit(1)) > 1).alias("repeated"),
        F.max(F.col("bid").isNull()).alias("no_bid"),
        F.max(F.coalesce(F.col("ask") < F.col("bid"), F.lit(False))).alias("crossed"),
        F.max(~F.col("sec_id_type").eqNullSafe(F.col("master_type"))).alias("wrong_type")))
    runs = (run.select("batch", "market_date").distinct()
            .withColumn("next_run", F.lead("market_date").over(Window.partitionBy("batch").orderBy("market_date"))))
    own = Window.partitionBy("batch", "sec_id").orderBy("market_date")
    quoted = F.when(F.col("bid").isNotNull(), F.struct("market_date", "bid"))
    run = (run.withColumn("latest", F.last(quoted, ignorenulls=True).over(own))
           .withColumn("previous", F.lag("latest").over(own))
           .withColumn("next_own", F.lead("market_date").over(own))
           .join(runs, ["batch", "market_date"]))
    key = ["batch", "market_date", "sec_id"]
    missing = (run.where(F.col("next_run").isNotNull() & ~F.col("next_own").eqNullSafe(F.col("next_run")))
               .select("batch", F.col("next_run").alias("market_date"), "sec_id", F.lit("missing").alias("issue"),
                       F.lit(None).cast("double").alias("bid"), F.col("latest.bid").alias("previous_bid")))
    issues = F.array(*[F.when(F.col(c), F.lit(c)) for c in ("repeated", "no_bid", "crossed", "wrong_type")])
    faults = run.select(*key, F.explode(F.array_compact(issues)).alias("issue"), "bid",
                        F.col("previous.bid").alias("previous_bid"))
    moved = run.where(F.abs(F.col("bid") - F.col("previous.bid")) > limit)
    days = quotes.select(F.col("root").alias("sec_id"), F.to_date("ts").alias("day")).distinct()
    explained = ((moved["sec_id"] == days["sec_id"]) & (days["day"] > F.col("previous.market_date"))
                 & (days["day"] <= moved["market_date"]))
    jumps = moved.join(days, explained, "left_anti").select(
        *key, F.lit("jump").alias("issue"), "bid", F.col("previous.bid").alias("previous_bid"))
    return missing.unionByName(faults).unionByName(jumps)
