"""Price accuracy reports run over a folder of tables with the standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchelab.functions import columns as C
from tranchelab.operators import accuracy, auctions, identifiers, margins, marking, price_index, quotes
from tranchelab.plans import quote_job, sheet_job
from tranchelab.session import materialize, output_folder
from tranchelab.sources import snapshots
from tranchelab.sources.tables import Tables

# Three-month index rate behind the floaters' coupons, percent a year.
INDEX_RATE = 4.31


def _by_root(t: Tables, rows: DataFrame) -> DataFrame:
    """Each quote once per security that it names."""
    rows = materialize(rows.where(F.col("quote_id").isNotNull()), "quotes-to-match")
    return identifiers.quotes_by_security(rows, quote_job.aliases(t))


def _usable(t: Tables) -> DataFrame:
    return quotes.usable_quotes(t.dealer_quotes, t.contributors)


def contributor_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each dealer's bids against the trades that followed within seven days."""
    t = Tables(spark, folder)
    # Other kinds are neither bids nor trades, so they need no matching.
    kinds = C.default_bias("bias", "price_bid").isin(*accuracy.BID_KINDS, *accuracy.TRADE_KINDS)
    rows = quotes.prepare_quotes(accuracy.distinct_quotes(_usable(t).where(kinds)), t.contributors)
    priced = rows.withColumn("price", accuracy.finite("price")).where(F.col("price").isNotNull()).select(
        "quote_id", "ts", "contributor", "bias", "price", *identifiers.IDENTIFIERS)
    return accuracy.contributor_accuracy(_by_root(t, priced), t.contributors)


def price_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluated prices against the trades that followed, per sector and batch."""
    t = Tables(spark, folder)
    trades = accuracy.distinct_quotes(_usable(t).where(F.col("bias").isin(*accuracy.TRADE_KINDS)))
    priced = trades.withColumn("price", F.coalesce(accuracy.finite("price_bid"), accuracy.finite("price_ask")))
    return accuracy.price_backtest(_by_root(t, priced), t.prices, quote_job.universe(t))


def price_batch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, repeated, empty, crossed, mistyped and unexplained prices of every run."""
    t = Tables(spark, folder)
    rows = _usable(t).select("quote_id", "ts", *identifiers.IDENTIFIERS)
    return accuracy.price_batch_check(t.prices, quote_job.universe(t), _by_root(t, rows))


def discount_margins(spark: SparkSession, folder: str) -> DataFrame:
    """The discount margins behind each evaluated bid and each new color of the sheet."""
    sheet = sheet_job.pricing_sheet(Tables(spark, folder))
    return sheet.select(
        "sec_id", "price_bid", "new_bid_price",
        margins.discount_margin("price_bid", "wal", "floater_margin", INDEX_RATE).alias("model_dm"),
        margins.discount_margin("new_bid_price", "wal", "floater_margin", INDEX_RATE).alias("new_dm"))


def auction_results(spark: SparkSession, folder: str) -> DataFrame:
    """Price talk, cover and the evaluated price before it of every bond auction."""
    t = Tables(spark, folder)
    rows = accuracy.distinct_quotes(_usable(t).where(F.col("bias").isin(*auctions.AUCTION_KINDS)))
    priced = rows.withColumn("price", F.coalesce(accuracy.finite("price_bid"), accuracy.finite("price_ask")))
    found = materialize(auctions.auctions(_by_root(t, priced)), "auctions").withColumn("day", F.to_date("started"))
    marks = accuracy.prices_before(found.select("root", "day").distinct(), t.prices.where(F.col("batch") == sheet_job.BATCH))
    return found.join(marks, ["root", "day"], "left").select(
        "root", "started", "ended", "quotes", "dealers", "talk_low", "talk_high", "cover", F.col("evaluated").alias("mark"))


def sector_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price levels of the priced sectors, from each bond's own changes."""
    t = Tables(spark, folder)
    winners = quotes.daily_winners(quote_job.contenders(t, as_of=None))
    return price_index.sector_price_index(winners, quote_job.universe(t), sheet_job.SECTORS)


def marked_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The evening prices of 2026-04-10 moved to the analysts' margins, written as a new batch and read back."""
    t = Tables(spark, folder)
    prices = marking.marked_prices(t.prices, quote_job.universe(t), t.indicative_info, t.dm_marks, sheet_job.BATCH,
                                   sheet_job.MARKET_DATE, "MARKED", INDEX_RATE)
    path = output_folder(spark, "marked-prices")
    snapshots.write_result(prices, path)
    return snapshots.read_result(spark, path, prices.schema)
