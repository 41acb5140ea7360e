"""The quote job: dealer quotes to published daily colors, merged into the stored history.

Stages (each a DataFrame function from ``tranchelab.operators``):

1. universe      -- approved CLOs outside excluded sectors, with four attributes
2. aliases       -- alias closure, own ids, vendor ISINs and parsed tickers
3. candidates    -- quotes in the look-back window, usable, prepared, matched to roots
4. winners       -- one winning quote per root and market day
5. colors        -- enriched, outlier-screened, USD-only published rows
6. history merge -- best color per security, stale-row removal, bounded retention
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchelab import schemas
from tranchelab.operators import colors as colors_ops
from tranchelab.operators import history as history_ops
from tranchelab.operators import identifiers, quotes, universe as universe_ops
from tranchelab.sources import snapshots
from tranchelab.sources.tables import Tables
from tranchelab.session import materialize

AS_OF = dt.date(2026, 4, 10)
LAG_DAYS = 7
KEEP = 3


def universe(t: Tables) -> DataFrame:
    return universe_ops.eligible_securities(t.security_master)


def quote_attributes(t: Tables, uni: DataFrame | None = None) -> DataFrame:
    uni = universe(t) if uni is None else uni
    return universe_ops.attach_attributes(uni, t.indicative_info)


def closure(t: Tables, uni: DataFrame | None = None) -> DataFrame:
    uni = universe(t) if uni is None else uni
    return identifiers.identifier_closure(uni.select(F.col("sec_id").alias("root")),
                                          t.id_mappings)


def self_ids(t: Tables, uni: DataFrame | None = None) -> DataFrame:
    uni = universe(t) if uni is None else uni
    return identifiers.union_self_ids(closure(t, uni), uni)


def aliases(t: Tables, uni: DataFrame | None = None,
            attached: DataFrame | None = None) -> DataFrame:
    uni = universe(t) if uni is None else uni
    attached = quote_attributes(t, uni) if attached is None else attached
    return identifiers.security_aliases(self_ids(t, uni), t.bond_info, attached)


def candidates(t: Tables, as_of=AS_OF, lag_days: int | None = LAG_DAYS,
               alias_rows: DataFrame | None = None, quotes_df: DataFrame | None = None) -> DataFrame:
    """Prepared quotes matched to roots; ``as_of=None`` takes every day."""
    alias_rows = aliases(t) if alias_rows is None else alias_rows
    q = t.dealer_quotes if quotes_df is None else quotes_df
    return quotes.quote_candidates(q, t.contributors, alias_rows, as_of, lag_days)


def contenders(t: Tables, as_of=AS_OF, lag_days: int | None = LAG_DAYS, alias_rows: DataFrame | None = None,
               quotes_df: DataFrame | None = None, **parts: Column) -> DataFrame:
    """The candidates that can win, collapsed for ``daily_winners``."""
    alias_rows = aliases(t) if alias_rows is None else alias_rows
    q = t.dealer_quotes if quotes_df is None else quotes_df
    return quotes.quote_contenders(q, t.contributors, alias_rows, as_of, lag_days, **parts)


def winners(t: Tables, as_of=AS_OF, lag_days: int = LAG_DAYS, median_mode: str = "exact",
            alias_rows: DataFrame | None = None) -> DataFrame:
    return quotes.daily_winners(contenders(t, as_of, lag_days, alias_rows),
                                median_mode=median_mode)


def daily_colors(t: Tables, as_of=AS_OF, lag_days: int = LAG_DAYS, currency: str = "USD",
                 scope: str = "security", quotes_df: DataFrame | None = None,
                 reference: "Reference | None" = None, won: DataFrame | None = None) -> DataFrame:
    """At most one published color per approved USD CLO and market day of the window.

    ``won`` are the window's daily winners if they are known already.
    """
    ref = Reference.build(t) if reference is None else reference
    if won is None:
        won = quotes.daily_winners(candidates(t, as_of, lag_days, ref.aliases, quotes_df))
    flags = colors_ops.flag_price_outliers(won, ref.universe)
    accepted = colors_ops.accept_colors(flags, scope)
    return colors_ops.publish_colors(accepted, as_of, currency, ref.attached)


class Reference:
    """The reference data a quote run needs: universe, its attributes and alias rows."""

    def __init__(self, universe_df: DataFrame, attached: DataFrame, alias_rows: DataFrame):
        self.universe = universe_df
        self.attached = attached
        self.aliases = alias_rows

    @classmethod
    def build(cls, t: Tables) -> "Reference":
        uni = universe(t)
        attached = quote_attributes(t, uni)
        return cls(uni, attached, aliases(t, uni, attached))

    @classmethod
    def stored(cls, t: Tables) -> "Reference":
        """Built once and written to the work folder, for runs that reuse it many times."""
        ref = cls.build(t)
        return cls(materialize(ref.universe, "universe"), materialize(ref.attached, "attached"),
                   materialize(ref.aliases, "aliases"))


def color_job(t: Tables, history: DataFrame, out_root: str, run_id: str, as_of=AS_OF,
              lag_days: int = LAG_DAYS, keep: int = KEEP,
              history_path: str | None = None, quotes_df: DataFrame | None = None,
              reference: Reference | None = None, won: DataFrame | None = None) -> DataFrame:
    """Publish today's colors and merge them into the stored history.

    Writes the run's published colors to ``out_root/daily_colors/run_id=<id>``
    (a side output, read back to feed the merge so the quote selection runs
    once) and the new history to ``out_root/history/run_id=<id>``; returns
    the new history read back from its snapshot.  ``history_path`` is the
    snapshot that was read; writing over it is refused.
    """
    spark = history.sparkSession
    colors = daily_colors(t, as_of, lag_days, quotes_df=quotes_df, reference=reference, won=won)
    colors_path = snapshots.snapshot_path(f"{out_root}/daily_colors", run_id)
    colors.write.mode("overwrite").parquet(colors_path)
    published = spark.read.schema(schemas.PUBLISHED).parquet(colors_path)
    new = colors_ops.best_color_per_security(published)
    merged = history_ops.merge_history(history, new, keep, lag_days)
    snapshots.write_history_snapshot(merged, f"{out_root}/history", run_id, history_path)
    return snapshots.read_history_snapshot(spark, f"{out_root}/history", run_id)


def business_days(first, last) -> list[dt.date]:
    first = first if isinstance(first, dt.date) else dt.date.fromisoformat(str(first))
    last = last if isinstance(last, dt.date) else dt.date.fromisoformat(str(last))
    days, d = [], first
    while d <= last:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def winners_by_run(t: Tables, days: list[dt.date], lag_days: int, alias_rows: DataFrame,
                   quotes_df: DataFrame | None = None) -> Callable[[dt.date], DataFrame]:
    """The daily winners that each of several runs sees, selected once for all.

    A run's window holds whole market days and, of the day after the run,
    only the quotes of its first instant.  So every market day has the same
    winners in all runs, save those first instants, which are judged apart.
    """
    span = (days[-1] - days[0]).days + lag_days
    first_instant = F.col("ts") == F.col("market_date").cast("timestamp_ntz")
    rows = contenders(t, days[-1], span, alias_rows, quotes_df, first_instant=first_instant)
    # In order of days, a run reads little more than its window.
    whole = materialize(quotes.daily_winners(rows).sortWithinPartitions("market_date"), "winners")
    instants = materialize(quotes.daily_winners(rows.where("first_instant")), "first-instants")

    def seen(day: dt.date) -> DataFrame:
        within = F.col("market_date").between(F.lit(day - dt.timedelta(days=lag_days)), F.lit(day))
        return whole.where(within).unionByName(instants.where(F.col("market_date") == F.lit(day + dt.timedelta(days=1))))

    return seen


def backfill_color_history(t: Tables, start_history: DataFrame, out_root: str, first, last,
                           lag_days: int = LAG_DAYS, keep: int = KEEP,
                           quotes_df: DataFrame | None = None,
                           start_path: str | None = None) -> DataFrame:
    """Replay the quote job for each business day from ``first`` to ``last``.

    Day d reads the history snapshot written for the previous replayed day
    (the start snapshot for the first day) and writes its own snapshot
    ``run_id=<d>``.  Every day is replayed on every run, because a stored day
    may rest on other inputs, settings or earlier days.  ``start_path`` is
    where ``start_history`` was read, so that no day overwrites it.  The
    universe, attributes, alias rows and daily winners are built once and
    shared.  With ``quotes_df`` from the landed store, only the partitions of
    the replayed windows are read.
    """
    days = business_days(first, last)
    reference = Reference.stored(t)
    history, history_path = start_history, start_path
    seen = winners_by_run(t, days, lag_days, reference.aliases, quotes_df) if days else None
    for day in days:
        run_id = day.isoformat()
        history = color_job(t, history, out_root, run_id, as_of=day, lag_days=lag_days,
                            keep=keep, history_path=history_path, reference=reference, won=seen(day))
        history_path = snapshots.snapshot_path(f"{out_root}/history", run_id)
    return history
