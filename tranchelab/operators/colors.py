"""From daily winners to published colors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchelab.functions import columns as C
from tranchelab.operators.universe import attribute_of
from tranchelab.operators.ordering import large_group_median, with_position
from tranchelab import schemas
from tranchelab.session import materialize

# Sectors where a price outside the plausible band rejects a color.
BANDED_SECTORS = ("1.0_Mezz", "2.0_Mezz", "2.0_Senior")
PRICE_BAND = (10.0, 105.0)
DEFAULT_RATING = "100"


def enrich_colors(winners: DataFrame, attached: DataFrame) -> DataFrame:
    """Add the root's rating score and currency, the quote's ticker and the normalised bias.

    One row per winner and per combination of the root's
    OriginalBestRatingScore and Currency values (one row if it has none).
    A missing rating reads as '100'.
    """
    rating = attribute_of(attached, "OriginalBestRatingScore", "_rating") \
        .withColumnRenamed("sec_id", "_r_id")
    currency = attribute_of(attached, "Currency", "currency").withColumnRenamed("sec_id", "_c_id")
    return (winners
            .join(rating, F.col("_r_id") == F.col("root"), "left")
            .join(currency, F.col("_c_id") == F.col("root"), "left")
            .withColumn("orig_best_rating", F.coalesce("_rating", F.lit(DEFAULT_RATING)))
            .withColumn("ticker", C.format_ticker("shelf", "series", "class"))
            .withColumn("bias", C.normalize_bias("bias"))
            .drop("_r_id", "_c_id", "_rating"))


def flag_price_outliers(winners: DataFrame, universe: DataFrame,
                        banded_sectors=BANDED_SECTORS, band=PRICE_BAND) -> DataFrame:
    """Attach the root's sector and flag prices outside ``band`` in the banded sectors.

    The band ends themselves pass.
    """
    low, high = band
    sectors = universe.select(F.col("sec_id").alias("_sid"), "sector")
    out = winners.join(sectors, F.col("_sid") == F.col("root")).drop("_sid")
    rejected = (F.col("sector").isin(*banded_sectors)
                & ((F.col("price") > high) | (F.col("price") < low)))
    return out.withColumn("rejected", F.coalesce(rejected, F.lit(False)))


def accept_colors(flags: DataFrame, scope: str = "security") -> DataFrame:
    """Keep the winners that survive the outlier screen.

    ``scope="security"`` keeps every row of a root that has at least one
    unrejected row; ``scope="quote"`` keeps exactly the unrejected rows.
    """
    if scope == "quote":
        return flags.where(~F.col("rejected"))
    if scope != "security":
        raise ValueError(f"unknown scope {scope!r}")
    # A window over the root (at most one row per day of the window) instead
    # of a semi join with a projection of the same rows, which would compute
    # the winners twice.
    any_good = F.max(~F.col("rejected")).over(Window.partitionBy("root"))
    return flags.withColumn("_any_good", any_good).where(F.col("_any_good")).drop("_any_good")


def publish_colors(winners: DataFrame, as_of, currency: str = "USD",
                   attached: DataFrame | None = None) -> DataFrame:
    """The published history rows for accepted winners of roots quoted in ``currency``.

    ``winners`` carry the winning quote's fields; roots without a Currency
    attribute exactly equal to ``currency`` are dropped (via ``attached``).
    Prices missing on the quote publish as 0; a BID with a non-zero ask
    publishes as MARKET; the rank reads the normalised kind before that
    relabel.
    """
    run_date = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    w = winners
    if attached is not None:
        in_currency = (attribute_of(attached, "Currency", "_cur")
                       .where(F.col("_cur") == currency).select(F.col("sec_id").alias("root"))
                       .distinct())
        w = w.join(in_currency, "root", "left_semi")
    norm = C.normalize_bias("bias")
    ask = F.coalesce(F.col("price_ask"), F.lit(0.0))
    px = F.coalesce(F.col("price"), F.lit(0.0))
    null_text = F.lit(None).cast("string")
    return w.select(
        C.id_as_text("message_id").alias("message_id"),
        F.col("market_date").alias("quote_date"),
        null_text.alias("comments"), null_text.alias("note_1"), null_text.alias("note_2"),
        C.format_ticker("shelf", "series", "class").alias("ticker"),
        F.col("root").alias("cusip"),
        F.lit(run_date).alias("run_date"),
        px.alias("price_level"),
        F.coalesce(F.col("price_bid"), F.lit(0.0)).alias("bid"),
        ask.alias("ask"),
        px.alias("price_level_2"),
        px.alias("px"),
        F.when((norm == "BID") & (ask != 0), F.lit("MARKET")).otherwise(norm).alias("bias"),
        F.col("contributor").alias("source"),
        C.publish_rank(norm).alias("rank"),
    )


def color_order(numeric_message: bool = True) -> list:
    """Publication order: rank (nulls last), newest quote date, highest price, message id."""
    msg = C.id_as_number("message_id") if numeric_message else F.col("message_id")
    return [F.col("rank").asc_nulls_last(), F.col("quote_date").desc_nulls_last(),
            F.col("px").desc_nulls_last(), msg.asc_nulls_last()]


def order_colors(colors: DataFrame, limit: int | None = None) -> DataFrame:
    """Published colors numbered by publication order (cusip breaks remaining ties).

    ``limit`` keeps a preview of the first rows.
    """
    order = color_order() + [F.col("cusip").asc_nulls_last()]
    out = with_position(colors, order).select(
        F.col("position").cast("int").alias("position"),
        "cusip", "quote_date", "rank", "px", "message_id")
    if limit is not None:
        out = out.where(F.col("position") <= limit)
    return out


def best_color_per_security(colors: DataFrame) -> DataFrame:
    """One color per cusip: the first in publication order.

    A cusip has at most one color per day of the look-back window, so each
    window partition is small.
    """
    w = Window.partitionBy("cusip").orderBy(*color_order())
    return (colors.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*schemas.PUBLISHED_COLUMNS))


def quote_coverage(usable: DataFrame, matched_ids: DataFrame) -> DataFrame:
    """Per contributor and market day: usable quotes, those naming a universe
    security, and the matched share.

    ``usable`` are prepared quotes (with market_date); ``matched_ids`` the
    distinct quote_ids that matched.  Both sides are keyed by quote_id, and
    the per-contributor counts are partial aggregates, so a contributor
    sending most of the quotes is reduced on the map side.
    """
    flagged = usable.join(matched_ids.select("quote_id").distinct()
                          .withColumn("_matched", F.lit(1)), "quote_id", "left")
    return (flagged.groupBy("contributor", "market_date")
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.sum(F.coalesce(F.col("_matched"), F.lit(0))).cast("long").alias("matched"))
            .withColumn("matched_share", F.col("matched") / F.col("quotes")))


def winning_contributors(candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """Per contributor: matched quotes in the window, the (root, day)s it won,
    and its win share (wins per distinct (root, day) it quoted).

    Every count is a partial aggregate by contributor, so a contributor that
    sends most quotes is reduced on the map side.
    """
    quoted = (candidates.groupBy("contributor")
              .agg(F.count(F.lit(1)).alias("matched_quotes"),
                   F.count_distinct("root", "market_date").alias("days_quoted")))
    wins = winners.groupBy("contributor").agg(F.count(F.lit(1)).alias("days_won"))
    return (quoted.join(wins, "contributor", "left")
            .withColumn("days_won", F.coalesce(F.col("days_won"), F.lit(0)).cast("long"))
            .withColumn("win_share", F.col("days_won") / F.col("days_quoted")))


def sector_color_summary(colors: DataFrame, universe: DataFrame) -> DataFrame:
    """Per pricing sector and quote day: published colors, median price, and the
    median change from each security's color on its previous quoted day.

    The previous color is a lag over a security's days (at most one color a
    day in the window); medians are exact and computed without collecting a
    sector's prices into one task.
    """
    sectors = universe.select(F.col("sec_id").alias("cusip"), "sector")
    by_day = Window.partitionBy("cusip").orderBy("quote_date")
    rows = (colors.join(sectors, "cusip")
            .withColumn("change", F.col("px") - F.lag("px").over(by_day)))
    keys = ["sector", "quote_date"]
    # The count and both medians read them.
    rows = materialize(rows.select(*keys, "px", "change"), "color-changes")
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("colors"))
    med_px = large_group_median(rows, keys, "px").withColumnRenamed("median", "median_px")
    med_change = large_group_median(rows, keys, "change").withColumnRenamed("median", "median_change")
    return (counts.join(med_px, keys, "left").join(med_change, keys, "left")
            .select("sector", "quote_date", "colors", "median_px", "median_change"))
