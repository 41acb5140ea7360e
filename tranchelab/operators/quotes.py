"""Quote selection: from raw dealer quotes to one winning quote per security and day.

The four selection steps (confidence, quote kind, median price, earliest
time) each look at a whole (root, market_date) group.  One bond may carry a
large share of all quotes, so no step collects a group into one task:

* the step operators flag distinct (group, confidence, taint, priority,
  price) combinations, computed with partial (map-side) aggregation, and
  keep the rows of flagged combinations with a join on all six columns, so
  a hot group is spread by its full key.  To chain steps, take
  ``combinations`` once, pass those through the steps and finally keep the
  rows of those that are left;
* ``daily_winners`` first collapses the rows of a group into distinct
  (confidence, taint, priority, price) combinations with counts, which a hot
  group reduces to a few hundred rows before the shuffle, and runs all four
  steps on those combinations.

A ticker can name many securities, whose groups then share its quotes.
``leading_quotes`` drops what no security can choose before quotes are copied
to every security that they name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchelab.functions import columns as C
from tranchelab.operators.identifiers import IDENTIFIERS, match_quotes
from tranchelab.session import materialize

GROUP = ["root", "market_date"]
MIN_CONFIDENCE = 8


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _ntz(day: dt.date):
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def quotes_in_window(quotes: DataFrame, as_of, lag_days: int) -> DataFrame:
    """Quotes with ts from midnight of as_of - lag_days to midnight after as_of, both inclusive.

    A ``market_date`` column (the calendar day of ts, as in the landed quote
    store) is used for partition pruning.
    """
    day = _day(as_of)
    start = day - dt.timedelta(days=lag_days)
    end = day + dt.timedelta(days=1)
    kept = quotes.where((F.col("ts") >= _ntz(start)) & (F.col("ts") <= _ntz(end)))
    if "market_date" in quotes.columns:
        # Quotes landed by market day: the same bounds on the partition
        # column let Spark skip every other day's files.
        kept = kept.where(F.col("market_date").between(F.lit(start), F.lit(end)))
    return kept


def _with_status(contributors: DataFrame, status: str) -> DataFrame:
    return (contributors.where(F.col("status") == status)
            .select("contributor").where(F.col("contributor").isNotNull()).distinct())


def usable_quotes(quotes: DataFrame, contributors: DataFrame,
                  demo_owner: str = "DEMO") -> DataFrame:
    """Drop demo, blocked-contributor and priceless quotes.

    Owner and contributor must be present; the owner must not be exactly
    ``demo_owner``; the contributor must not be listed as blocked (exact
    text); and the quote needs a bid or an ask.
    """
    kept = quotes.where(
        F.col("owner").isNotNull() & (F.col("owner") != demo_owner)
        & F.col("contributor").isNotNull()
        & (F.col("price_bid").isNotNull() | F.col("price_ask").isNotNull()))
    return kept.join(_with_status(contributors, "blocked"), "contributor", "left_anti") \
        .select(*quotes.columns)


def prepare_quotes(quotes: DataFrame, contributors: DataFrame) -> DataFrame:
    """Add the effective bias, taint flag, market day, single price and selection priority.

    ``bias`` is replaced by its defaulted value (BID when a bid exists, else
    OFFER); ``tainted`` marks contributors listed as tainted.
    """
    tainted = _with_status(contributors, "tainted").withColumn("tainted", F.lit(True))
    return (quotes.join(tainted, "contributor", "left")
            .withColumn("tainted", F.coalesce(F.col("tainted"), F.lit(False)))
            .withColumn("bias", C.default_bias("bias", "price_bid"))
            .withColumn("market_date", C.market_day("ts"))
            .withColumn("price", C.quote_price("price_bid", "price_ask"))
            .withColumn("priority", C.bias_priority("bias")))


def _top_confidence_rank(conf, has_null, top):
    """True for rows ranked first by confidence, descending with nulls first."""
    return F.when(has_null, conf.isNull()).otherwise(conf == top)


def _keep_confident(conf, tainted, has_null, top, min_confidence):
    rank_one = F.coalesce(_top_confidence_rank(conf, has_null, top), F.lit(False))
    strong = F.coalesce(conf >= min_confidence, F.lit(False))
    return (rank_one & ~tainted) | strong


COMBO = GROUP + ["confidence", "tainted", "priority", "price"]


def combinations(candidates: DataFrame) -> DataFrame:
    """Distinct (group, confidence, taint, priority, price) with their row counts as ``copies``.

    A partial aggregate: a hot group is collapsed on the map side.  Rows that
    have ``copies`` are combinations already.
    """
    if "copies" in candidates.columns:
        return candidates
    return candidates.groupBy(*COMBO).agg(F.count(F.lit(1)).alias("copies"))


def of_combinations(candidates: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``candidates`` whose combination is in ``kept``.

    The join is on all six combination columns (confidence null-safe), so a
    hot group's rows spread over reducers by their full key, and the other
    side has one row per combination.
    """
    kept = kept.select(*[F.col(c).alias(f"_k_{c}") for c in COMBO])
    cond = [candidates[c] == kept[f"_k_{c}"] for c in COMBO if c != "confidence"]
    cond.append(candidates["confidence"].eqNullSafe(kept["_k_confidence"]))
    return candidates.join(kept, cond, "left_semi")


def _keep_flagged(candidates: DataFrame, flagged: DataFrame) -> DataFrame:
    kept = flagged.where("_keep")
    return kept.select(candidates.columns) if "copies" in candidates.columns else of_combinations(candidates, kept)


def confidence_filter(candidates: DataFrame, min_confidence: int = MIN_CONFIDENCE) -> DataFrame:
    """Keep the most confident rows of each (root, market_date), plus all rows at min_confidence or more.

    A row's rank is 1 plus the number of group rows with strictly higher
    confidence, null counting highest; a tainted row adds 1 to its rank, so
    it passes only on the confidence threshold.
    """
    whole = Window.partitionBy(*GROUP)
    conf = F.col("confidence")
    flagged = (combinations(candidates)
               .withColumn("_has_null", F.max(conf.isNull()).over(whole))
               .withColumn("_top", F.max(conf).over(whole)))
    flagged = flagged.withColumn("_keep", _keep_confident(
        conf, F.col("tainted"), F.col("_has_null"), F.col("_top"), min_confidence))
    return _keep_flagged(candidates, flagged)


def best_bias_filter(candidates: DataFrame) -> DataFrame:
    """Keep the rows tied for the lowest selection priority of their group."""
    best = F.min("priority").over(Window.partitionBy(*GROUP))
    flagged = combinations(candidates).withColumn("_keep", F.col("priority") == best)
    return _keep_flagged(candidates, flagged)


def group_median(df: DataFrame, keys: list[str], value: str, mode: str = "exact",
                 weight: str | None = None) -> DataFrame:
    """Per-group median of ``value`` (nulls skipped), one row per group.

    ``mode="exact"`` is the middle value, or the mean of the two middle
    values for an even count; ``mode="lower"`` is the value at position
    ceil(n/2).  Rows are first counted per (group, value) with map-side
    combining, so the window that locates the middle runs over distinct
    values only, however many rows a group has.
    """
    w = F.col(weight) if weight else F.lit(1)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.sum(w).cast("long").alias("_n")))
    by_value = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    hist = (hist.withColumn("_cum", F.sum("_n").over(by_value))
            .withColumn("_total", F.sum("_n").over(whole)))
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2) + 1
    agg = hist.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= lo_pos, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_pos, F.col(value))).alias("_hi"))
    if mode == "lower":
        med = F.col("_lo")
    elif mode == "exact":
        med = (F.col("_lo") + F.col("_hi")) / 2
    else:
        raise ValueError(f"unknown median mode {mode!r}")
    return agg.select(*keys, med.alias("median"))


def median_price_filter(candidates: DataFrame, mode: str = "exact") -> DataFrame:
    """Keep the rows priced exactly at their group's median price.

    Copies of one quote matched several times each count.  With
    ``mode="exact"`` an even group whose two middle prices differ keeps
    nothing; ``mode="lower"`` uses the lower middle price and never empties
    a group.
    """
    whole = Window.partitionBy(*GROUP)
    by_price = whole.orderBy("price").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (combinations(candidates).withColumn("_cum", F.sum("copies").over(by_price))
               .withColumn("_total", F.sum("copies").over(whole)))

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_cum") >= place, F.col("price"))).over(whole)

    median = at(F.floor((F.col("_total") + 1) / 2))
    if mode == "exact":
        median = (median + at(F.floor(F.col("_total") / 2) + 1)) / 2
    elif mode != "lower":
        raise ValueError(f"unknown median mode {mode!r}")
    return _keep_flagged(candidates, counted.withColumn("_keep", F.col("price") == median))


# Fields of the winning quote carried through selection (what publication needs).
WINNER_FIELDS = ["ts", "quote_id", "message_id", "contributor", "bias", "confidence", "price",
                 "price_bid", "price_ask", "shelf", "series", "class"]


def leading_quotes(prepared: DataFrame, *parts: str, min_confidence: int = MIN_CONFIDENCE) -> DataFrame:
    """Prepared quotes without those that fail the first two selection steps for every security.

    Quotes with the same identifiers and market day (and ``parts``) reach the
    same securities.  Some pass the confidence step whatever else a security
    has: those at ``min_confidence`` or more and untainted ones without a
    confidence.  If there are any, all others fail, and so do those of a worse
    kind.  If not, only the most confident can pass; tainted ones among them
    stay, as they outrank the quotes of other identifiers.
    """
    conf = F.col("confidence")
    sure = F.coalesce(conf >= min_confidence, ~F.col("tainted"))
    same = F.struct(*IDENTIFIERS, "market_date", *parts)
    rows = prepared.withColumn("_same", same)
    best = rows.groupBy("_same").agg(F.min(F.when(sure, F.col("priority"))).alias("_best"),
                                     F.max(conf.isNull()).alias("_has_null"), F.max(conf).alias("_top"))
    lead = F.when(F.col("_best").isNotNull(), sure & (F.col("priority") == F.col("_best"))).otherwise(
        _top_confidence_rank(conf, F.col("_has_null"), F.col("_top")))
    return rows.join(best, "_same").where(lead).select(*prepared.columns)


def first_quote_of_day(candidates: DataFrame) -> DataFrame:
    """One row per group: the earliest ts, ties broken by the smallest quote_id.

    ``min`` over a (ts, quote_id, ...) struct is a partial aggregate, so a
    large group is reduced on the map side before the shuffle.
    """
    fields = [c for c in WINNER_FIELDS if c in candidates.columns]
    first = candidates.groupBy(*GROUP).agg(F.min(F.struct(*fields)).alias("_w"))
    return first.select(*GROUP, *[F.col(f"_w.{c}").alias(c) for c in fields])


def daily_winners(candidates: DataFrame, min_confidence: int = MIN_CONFIDENCE,
                  median_mode: str = "exact") -> DataFrame:
    """One winning quote per (root, market_date): confidence, then kind, then median price, then time.

    ``candidates`` are prepared quotes matched to roots (one row per match).
    Equivalent to ``first_quote_of_day(median_price_filter(best_bias_filter(
    confidence_filter(candidates))))``, with no raw row shuffled by group:
    rows are collapsed (map-side, then by the full key) to distinct (group,
    confidence, taint, priority, price) combinations carrying their row count
    and earliest quote, and the four steps run as window functions over
    those combinations.  Rows of ``quote_contenders`` are such combinations
    already.
    """
    fields = [c for c in WINNER_FIELDS if c in candidates.columns]
    if "copies" in candidates.columns:
        combos = candidates.select(*COMBO, F.col("copies").alias("_n"), F.struct(*fields).alias("_w"))
    else:
        combos = candidates.groupBy(*COMBO).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*fields)).alias("_w"))
    whole = Window.partitionBy(*GROUP)
    conf = F.col("confidence")
    combos = (combos
              .withColumn("_has_null", F.max(conf.isNull()).over(whole))
              .withColumn("_top", F.max(conf).over(whole)))
    combos = combos.withColumn("_k1", _keep_confident(conf, F.col("tainted"), F.col("_has_null"),
                                                      F.col("_top"), min_confidence))
    combos = combos.withColumn("_best", F.min(F.when(F.col("_k1"), F.col("priority"))).over(whole))
    combos = combos.withColumn("_k2", F.col("_k1") & (F.col("priority") == F.col("_best")))
    by_price = whole.orderBy("price").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    kept_n = F.when(F.col("_k2"), F.col("_n")).otherwise(F.lit(0))
    combos = (combos.withColumn("_cum", F.sum(kept_n).over(by_price))
              .withColumn("_total", F.sum(kept_n).over(whole)))
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2) + 1
    combos = (combos
              .withColumn("_lo", F.min(F.when(F.col("_k2") & (F.col("_cum") >= lo_pos),
                                              F.col("price"))).over(whole))
              .withColumn("_hi", F.min(F.when(F.col("_k2") & (F.col("_cum") >= hi_pos),
                                              F.col("price"))).over(whole)))
    if median_mode == "exact":
        median = (F.col("_lo") + F.col("_hi")) / 2
    elif median_mode == "lower":
        median = F.col("_lo")
    else:
        raise ValueError(f"unknown median mode {median_mode!r}")
    keep = F.col("_k2") & (F.col("price") == median)
    winners = combos.groupBy(*GROUP).agg(F.min(F.when(keep, F.col("_w"))).alias("_w"))
    return (winners.where(F.col("_w").isNotNull())
            .select(*GROUP, *[F.col(f"_w.{c}").alias(c) for c in fields]))


def quote_candidates(quotes: DataFrame, contributors: DataFrame, aliases: DataFrame,
                     as_of=None, lag_days: int | None = None) -> DataFrame:
    """Usable, prepared quotes matched to roots, optionally limited to the look-back window."""
    if as_of is not None:
        quotes = quotes_in_window(quotes, as_of, lag_days)
    return match_quotes(prepare_quotes(usable_quotes(quotes, contributors), contributors), aliases)


def quote_contenders(quotes: DataFrame, contributors: DataFrame, aliases: DataFrame,
                     as_of=None, lag_days: int | None = None, **parts: Column) -> DataFrame:
    """What ``daily_winners`` needs of ``quote_candidates``, with the same winners.

    Only leading quotes are matched, and those with equal identifiers, day,
    confidence, taint, kind and price as one row: the earliest, with their
    number as ``copies``.  ``parts`` are added as columns; quotes that differ
    in one of them stay apart, so that each part can also be judged alone.
    """
    if as_of is not None:
        quotes = quotes_in_window(quotes, as_of, lag_days)
    prepared = prepare_quotes(usable_quotes(quotes, contributors), contributors).withColumns(parts)
    leading = leading_quotes(prepared, *parts)
    keys = [*IDENTIFIERS, "market_date", *parts, "confidence", "tainted", "priority"]
    fields = [c for c in WINNER_FIELDS if c not in keys]
    alike = leading.groupBy(*keys, F.col("price").alias("_price")).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*fields)).alias("_w"))
    # Matching reads the rows twice.
    stored = materialize(alike.select(*keys, "copies", *[F.col(f"_w.{c}").alias(c) for c in fields]), "contenders")
    return match_quotes(stored, aliases)
