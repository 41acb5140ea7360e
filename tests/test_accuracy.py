"""Accuracy reports, discount margins and the chosen-columns sheet, against plain calculations.

All quotes, prices and bonds here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tranchelab.operators import accuracy, margins
from tranchelab.operators.ordering import large_group_median
from tranchelab.plans import history_queries, sheet_job
from tranchelab.sources.tables import Tables

START = dt.datetime(2026, 4, 1)


def near(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def test_large_group_median(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, 0.0, 0.0, rng.random()])) for _ in range(800)]
    rows += [("empty", None), ("two", 1.0), ("two", 4.0)]
    got = dict(large_group_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect())
    want = {k: [v for g, v in rows if g == k and v is not None] for k, _ in rows}
    assert got == {k: median(v) for k, v in want.items() if v}


def test_bids_against_the_next_trade(spark):
    rng = random.Random(2)
    kinds = ["BID", "MARKET", "TRADE", "BWIC COVER", "OFFER"]
    rows = [(i, rng.choice("RRRS"), START + dt.timedelta(hours=6 * rng.randrange(160)), rng.choice("xyz"),
             rng.choice(kinds), float(rng.randrange(90, 100))) for i in range(120)]
    quotes = spark.createDataFrame(rows, "quote_id long, root string, ts timestamp_ntz, contributor string, "
                                         "bias string, price double")
    outcomes = {}
    for i, root, ts, who, kind, price in rows:
        if kind in accuracy.BID_KINDS:
            later = sorted((t, j, p) for j, r, t, _, k, p in rows if r == root and k in accuracy.TRADE_KINDS
                           and ts < t <= ts + dt.timedelta(days=2))
            outcomes[i] = (who, price, later[0][2] if later else None)
    got = accuracy.next_trades(quotes, days=2).collect()
    assert {r.quote_id: (r.contributor, r.price, r.outcome) for r in got} == outcomes
    assert None in [o for *_, o in outcomes.values()]
    listed = spark.createDataFrame([("x", "tainted")], "contributor string, status string")
    report = {r.contributor: r for r in accuracy.contributor_accuracy(quotes, listed, days=2).collect()}
    for who in "xyz":
        errors = [p - o for w, p, o in outcomes.values() if w == who and o is not None]
        assert report[who].status == ("tainted" if who == "x" else None)
        assert report[who].bids == sum(w == who for w, *_ in outcomes.values())
        assert report[who].followed == len(errors)
        assert near(report[who].median_error, median(errors))
        assert near(report[who].median_abs_error, median(map(abs, errors)))


def test_trades_against_the_price_of_an_earlier_day(spark):
    day = dt.date(2026, 4, 1)
    prices = spark.createDataFrame(
        [("R", "EOD", day, 90.0), ("R", "EOD", day, 92.0), ("R", "EOD", day + dt.timedelta(1), None),
         ("R", "EOD", day + dt.timedelta(2), 99.0), ("R", "EOD", day + dt.timedelta(3), float("nan"))],
        "sec_id string, batch string, market_date date, price_bid double")
    universe = spark.createDataFrame([("R", "CUSIP", "Mezz")], "sec_id string, sec_id_type string, sector string")
    trades = spark.createDataFrame(
        [("R", START + dt.timedelta(hours=h), p) for h, p in [(5, 1.0), (30, 90.5), (60, 95.0), (100, 98.0), (101, None)]],
        "root string, ts timestamp_ntz, price double")
    # Errors: none on the first day, then 91 - 90.5, 91 - 95 and 99 - 98.
    rows = accuracy.price_backtest(trades, prices, universe).collect()
    assert [tuple(r) for r in rows] == [("Mezz", "EOD", 3, 0.5, 1.0, pytest.approx(2 / 3))]


def test_price_batch_faults(spark):
    day = [dt.date(2026, 4, d) for d in range(1, 5)]
    prices = spark.createDataFrame(
        [("A", "CUSIP", "EOD", day[0], 90.0, 91.0), ("B", "CUSIP", "EOD", day[0], 80.0, 79.0),
         ("A", "CUSIP", "EOD", day[1], 90.0, None), ("A", "CUSIP", "EOD", day[1], 90.0, None),
         ("A", "ISIN", "EOD", day[2], None, 91.0), ("A", "CUSIP", "EOD", day[3], 91.0, 92.0),
         ("B", "CUSIP", "EOD", day[3], 81.0, 82.0), ("X", "CUSIP", "EOD", day[3], 1.0, 0.0)],
        "sec_id string, sec_id_type string, batch string, market_date date, price_bid double, price_ask double")
    universe = spark.createDataFrame([("A", "CUSIP", "M"), ("B", "CUSIP", "M")],
                                     "sec_id string, sec_id_type string, sector string")
    quotes = spark.createDataFrame([("B", dt.datetime(2026, 4, 3, 9)), ("A", dt.datetime(2026, 4, 2, 9))],
                                   "root string, ts timestamp_ntz")
    got = {tuple(r) for r in accuracy.price_batch_check(prices, universe, quotes).select(
        "market_date", "sec_id", "issue", "bid", "previous_bid").collect()}
    assert got == {
        (day[0], "B", "crossed", 80.0, None), (day[1], "B", "missing", None, 80.0),
        (day[1], "A", "repeated", 90.0, 90.0), (day[2], "A", "no_bid", None, 90.0),
        (day[2], "A", "wrong_type", None, 90.0), (day[3], "A", "jump", 91.0, 90.0)}


def test_discount_margins_give_the_price_back(spark):
    rng = random.Random(3)
    rows = [(rng.choice([20.0, 99.0, 100.0, 104.0, 250.0]), rng.choice([0.05, 1.0, 7.3, 40.0]),
             rng.choice([-30.0, -4.0, 0.0, 1.5, 9.0])) for _ in range(150)]
    odd = [(None, 1.0, 1.0), (90.0, 0.0, 1.0), (-1.0, 1.0, 1.0), (90.0, float("nan"), 1.0),
           (90.0, 1.0, float("inf")), (90.0, 1.0, -900.0)]
    bonds = spark.createDataFrame(rows + odd, "price double, wal double, fm double")
    out = bonds.withColumn("dm", margins.discount_margin("price", "wal", "fm", 4.0)).collect()
    for price, wal, fm, dm in out[:len(rows)]:
        n, divisor = max(1, math.floor(4 * wal + 0.5)), 1 + (4.0 + dm / 100) / 400
        value = sum((4.0 + fm) / 4 / divisor ** k for k in range(1, n + 1)) + 100 / divisor ** n
        assert divisor > 0 and math.isclose(value, price, rel_tol=1e-7)
        assert price != 100 or math.isclose(dm, 100 * fm, abs_tol=1e-6)
    assert [r.dm for r in out[len(rows):]] == [None] * len(odd)


def test_chosen_columns_keep_the_sheet_rows(spark, odd_folder):
    t = Tables(spark, odd_folder)
    sheet = sheet_job.pricing_sheet(t)
    fields = [("Currency", "currency"), ("bid", "price_bid"), ("id", "sec_id"), ("tests", "OCTest")]
    chosen = sheet_job.custom_sheet(t, fields)
    assert chosen.columns == ["Currency", "bid", "id", "tests"]
    want = sheet.select("currency", "price_bid", "sec_id").collect()
    assert sorted(map(str, want)) == sorted(
        map(str, chosen.select(F.col("Currency").alias("currency"), F.col("bid").alias("price_bid"),
                               F.col("id").alias("sec_id")).collect()))
    assert sheet_job.custom_sheet(t, [("id", "sec_id")]).count() == len(want)
    assert history_queries.custom_sheet(spark, odd_folder).count() == len(want)
    with pytest.raises(ValueError, match="NoSuchField"):
        sheet_job.custom_sheet(t, [("x", "NoSuchField")])
