"""The stored quote history: stale-row removal, merging, retention and lookups.

The history keeps a few rows per security, each with ``seq``, its position
within the security in stored order, so (cusip, seq) identifies a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tranchelab import schemas
from tranchelab.functions.columns import business_day_number
from tranchelab.operators.ordering import with_position


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def history_depth(history: DataFrame) -> DataFrame:
    """Number of stored rows per cusip."""
    return history.groupBy("cusip").agg(F.count(F.lit(1)).alias("rows"))


def drop_stale_history(history: DataFrame, new_colors: DataFrame, keep: int,
                       lag_days: int) -> DataFrame:
    """Remove a security's first stored row when today's color merely repeats it.

    For a new color whose cusip has at least ``keep`` stored rows, the row
    with the lowest seq is stale when its px equals the new px, both ranks
    are equal and not null, and the new run date equals its run date or is
    exactly ``lag_days`` later.  One aggregate per cusip (count and the
    lowest-seq row) finds the stale keys; an anti join removes them.
    """
    first = history.groupBy("cusip").agg(
        F.count(F.lit(1)).alias("_depth"),
        F.min(F.struct("seq", "px", "rank", "run_date")).alias("_first"))
    new = new_colors.select("cusip", F.col("px").alias("_npx"), F.col("rank").alias("_nrank"),
                            F.col("run_date").alias("_nrun"))
    old_run = F.col("_first.run_date")
    stale = (first.join(new, "cusip")
             .where((F.col("_depth") >= keep)
                    & (F.col("_first.px") == F.col("_npx"))
                    & (F.col("_first.rank") == F.col("_nrank"))
                    & ((F.col("_nrun") == old_run)
                       | (F.col("_nrun") == F.date_add(old_run, lag_days))))
             .select("cusip", F.col("_first.seq").alias("seq")))
    return history.join(stale, ["cusip", "seq"], "left_anti").select(*history.columns)


def append_history(new_colors: DataFrame, history: DataFrame) -> DataFrame:
    """Bag union of new colors (is_new, no seq) and stored rows (their seq)."""
    new = (new_colors.select(*schemas.PUBLISHED_COLUMNS)
           .withColumn("seq", F.lit(None).cast("int"))
           .withColumn("is_new", F.lit(True)))
    old = history.select(*schemas.HISTORY_COLUMNS).withColumn("is_new", F.lit(False))
    return new.unionByName(old)


def history_order(with_new: bool = False) -> list:
    """Stored history order: newest run, best rank, newest quote (nulls last), then seq."""
    order = [F.col("run_date").desc_nulls_last(), F.col("rank").asc_nulls_last(),
             F.col("quote_date").desc_nulls_last()]
    if with_new:
        order.append(F.col("is_new").desc())
    order.append(F.col("seq").asc_nulls_last())
    return order


def retain_history(history: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` rows per cusip in history order, seq renumbered 0, 1, ...

    Spark applies the ``row_number() <= keep`` limit inside each map task
    before the shuffle, so a security with many rows sends at most ``keep``
    rows per task.
    """
    with_new = "is_new" in history.columns
    w = Window.partitionBy("cusip").orderBy(*history_order(with_new))
    return (history.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= keep)
            .withColumn("seq", (F.col("_rn") - 1).cast("int"))
            .select(*schemas.HISTORY_COLUMNS))


def order_history(history: DataFrame, limit: int | None = None) -> DataFrame:
    """History rows numbered by display order; ``limit`` keeps a preview of the first rows."""
    order = history_order()[:3] + [F.col("cusip").asc_nulls_last(), F.col("seq").asc_nulls_last()]
    out = with_position(history, order).select(
        "position", "cusip", "seq", "run_date", "rank", "quote_date", "px")
    if limit is not None:
        out = out.where(F.col("position") <= limit)
    return out


def current_color(history: DataFrame, market_date) -> DataFrame:
    """Each cusip's lowest-seq stored row whose run date is ``market_date``."""
    day = _day(market_date)
    first = (history.where(F.col("run_date") == F.lit(day))
             .groupBy("cusip")
             .agg(F.min(F.struct("seq", "comments", "px", "message_id", "bias", "source",
                                 "run_date")).alias("_r")))
    return first.select(
        "cusip", F.col("_r.comments").alias("comments"),
        F.col("_r.px").alias("new_bid_price"), F.col("_r.message_id").alias("message_id"),
        F.col("_r.bias").alias("bias"), F.col("_r.source").alias("source"),
        F.col("_r.run_date").alias("quote_date"))


def previous_color(history: DataFrame, market_date, strict: bool = False) -> DataFrame:
    """Each cusip's lowest-seq stored row from another run date.

    By default any run date not equal to ``market_date`` qualifies (later
    dates and null too); ``strict=True`` takes only earlier run dates.
    """
    day = F.lit(_day(market_date))
    if strict:
        cond = F.col("run_date") < day
    else:
        cond = F.col("run_date").isNull() | (F.col("run_date") != day)
    first = (history.where(cond).groupBy("cusip")
             .agg(F.min(F.struct("seq", "px", "bias", "run_date")).alias("_r")))
    return first.select("cusip", F.col("_r.px").alias("last_color"),
                        F.col("_r.bias").alias("last_bias"),
                        F.col("_r.run_date").alias("last_date"))


def merge_history(history: DataFrame, new_colors: DataFrame, keep: int,
                  lag_days: int) -> DataFrame:
    """Today's colors merged into the stored history, at most ``keep`` rows per cusip."""
    remaining = drop_stale_history(history, new_colors, keep, lag_days)
    return retain_history(append_history(new_colors, remaining), keep)


def stale_colors(securities: DataFrame, history: DataFrame, as_of, max_business_days: int = 5,
                 id_column: str = "sec_id") -> DataFrame:
    """Securities whose latest stored color is more than ``max_business_days``
    business days before ``as_of``, or that have none.

    One row per such id of ``securities``: last_run_date (null when the
    history has no row) and business_days (Monday to Friday after the last
    run up to as_of).  Colors after ``as_of`` do not count.
    """
    last = history.where(F.col("run_date") <= F.lit(_day(as_of))).groupBy("cusip").agg(F.max("run_date").alias("last_run_date"))
    ids = securities.select(F.col(id_column).alias("sec_id")).distinct()
    day = F.lit(_day(as_of))
    gap = business_day_number(day) - business_day_number("last_run_date")
    return (ids.join(last, F.col("cusip") == F.col("sec_id"), "left").drop("cusip")
            .withColumn("business_days", gap.cast("int"))
            .where(F.col("last_run_date").isNull() | (F.col("business_days") > max_business_days)))
