"""Quotes by a ticker that many securities share, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tranchelab import schemas
from tranchelab.operators import colors, identifiers, quotes
from tranchelab.plans import quote_job
from tranchelab.sources.tables import Tables

DAY = dt.datetime(2026, 4, 10)


def tables(spark, n=600):
    """Quotes by CUSIP or by one of two tickers, contributors, and the aliases of 12 securities."""
    pick = random.Random(5)
    rows = []
    for i in range(n):
        ticker = pick.random() < 0.5
        rows.append({
            "quote_id": i, "message_id": i, "ts": DAY + dt.timedelta(days=pick.randrange(4), minutes=pick.randrange(500)),
            "received_at": DAY, "contributor": pick.choice(["plain", "tainted"]), "owner": "PROD",
            "cusip": None if ticker else f"C{pick.randrange(12)}",
            **dict(zip(("shelf", "series", "class"), ("S", "1", pick.choice("AB")) if ticker else (None,) * 3)),
            "bias": pick.choice(["TRADE", "BID", "BID", "OFFER", None]), "confidence": pick.choice([None, 3, 5, 6, 7, 7, 8, 9]),
            "price_bid": float(pick.randrange(98, 102))})
    q = spark.createDataFrame([tuple(r.get(c) for c in schemas.QUOTE_COLUMNS) for r in rows], schemas.DEALER_QUOTES)
    people = spark.createDataFrame([("tainted", "tainted")], "contributor string, status string")
    aliases = spark.createDataFrame([(f"C{i}", f"C{i}", isin, "S", "1", "AB"[i % 2]) for i in range(12) for isin in (None, f"I{i}")[:1 + i % 3 // 2]],
                                    "root string, cusip string, isin string, shelf string, series string, class string")
    return q, people, aliases


def test_contenders_have_the_winners_of_all_candidates(spark):
    t = tables(spark)
    few, every = quotes.quote_contenders(*t).cache(), quotes.quote_candidates(*t).cache()
    for mode in ("exact", "lower"):
        found, expected = (sorted(map(str, quotes.daily_winners(c, median_mode=mode).collect())) for c in (few, every))
        assert found == expected and found
    # A shared ticker's quotes are not copied to each security.
    assert few.count() < every.count() / 2


def test_leading_quotes_pass_the_same_steps(spark):
    q, people, aliases = tables(spark)
    rows = quotes.prepare_quotes(q, people)
    kept = []
    for some in (rows, quotes.leading_quotes(rows)):
        steps = quotes.best_bias_filter(quotes.confidence_filter(identifiers.match_quotes(some, aliases)))
        kept.append(sorted(map(tuple, steps.select("root", "quote_id").collect())))
    assert kept[0] == kept[1] and kept[0]
    assert quotes.leading_quotes(rows).count() < rows.count() / 2


def test_backfill_selects_winners_once(spark, small_folder, tmp_path, monkeypatch):
    calls, select = [], quotes.quote_contenders
    monkeypatch.setattr(quotes, "quote_contenders", lambda *a, **k: calls.append(a) or select(*a, **k))
    t = Tables(spark, small_folder)
    quote_job.backfill_color_history(t, t.color_history, str(tmp_path), "2026-04-07", "2026-04-09")
    assert len(calls) == 1


def test_sector_summary_computes_colors_once(spark):
    seen = spark.sparkContext.accumulator(0)
    count = F.udf(lambda px: seen.add(1) or px, "double").asNondeterministic()
    rows = spark.createDataFrame([("A", DAY.date(), 99.0), ("B", DAY.date(), 101.0)], "cusip string, quote_date date, px double")
    universe = spark.createDataFrame([("A", "s"), ("B", "s")], "sec_id string, sector string")
    found = colors.sector_color_summary(rows.withColumn("px", count("px")), universe).collect()
    assert [(r.colors, r.median_px) for r in found] == [(2, 100.0)] and seen.value == 2
