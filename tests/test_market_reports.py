"""Auctions, sector price levels and marked prices against plain calculations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tranchelab.operators import auctions, margins, price_index
from tranchelab.plans import accuracy_queries, quote_job
from tranchelab.sources.tables import Tables


def test_auctions_end_after_a_quiet_day(spark):
    start = dt.datetime(2026, 4, 1, 22)
    rows = [("R", 0, "a", "BWIC", 1, None), ("R", 24, "b", "BWIC TALK", 2, 90.0), ("R", 24, "B", "BWIC TALK", 3, 92.0),
            ("R", 30, "a", "BWIC COVER", 4, 93.0), ("R", 30, "a", "BWIC COVER", 5, 94.0), ("R", 31, "a", "BWIC COVER", 6, None),
            ("R", 55.001, "a", "BWIC REO", 7, 80.0), ("S", 3, "a", "BWIC", 8, None)]
    quotes = spark.createDataFrame([(r, start + dt.timedelta(hours=h), *rest) for r, h, *rest in rows],
                                   "root string, ts timestamp_ntz, contributor string, bias string, quote_id long, price double")
    found = sorted(map(tuple, auctions.auctions(quotes).collect()))
    hours = [dt.timedelta(hours=h) for h in (0, 31, 55.001, 3)]
    assert found == [("R", start, start + hours[1], 6, 3, 90.0, 92.0, 94.0), ("R", start + hours[2], start + hours[2], 1, 1, None, None, None),
                     ("S", start + hours[3], start + hours[3], 1, 1, None, None, None)]


def test_auction_marks_precede_the_auction(spark, odd_folder):
    found = accuracy_queries.auction_results(spark, odd_folder).collect()
    keys = {(r.root, r.started) for r in found}
    prices = {}
    for p in Tables(spark, odd_folder).prices.where("batch = 'NY_EOD'").collect():
        if p.price_bid is not None and math.isfinite(p.price_bid):
            prices.setdefault(p.sec_id, {}).setdefault(p.market_date, []).append(p.price_bid)
    assert len(keys) == len(found) > 0 and any(r.mark for r in found)
    for r in found:
        days = [day for day in prices.get(r.root, {}) if day < r.started.date()]
        assert r.mark == (pytest.approx(np.mean(prices[r.root][max(days)])) if days else None)


def test_index_fits_all_pairs(spark):
    rng, first = np.random.default_rng(4), dt.date(2026, 3, 2)
    rows = [(f"b{i}", first + dt.timedelta(days=int(d)), float(80 + d + rng.normal())) for i in range(30)
            for d in rng.choice(12, 4, replace=False)]
    # Two days that no pair links to the others, and a price out of the band.
    rows += [("x", first + dt.timedelta(days=40), 50.0), ("x", first + dt.timedelta(days=41), 60.0), ("b0", first + dt.timedelta(days=50), 400.0)]
    winners = spark.createDataFrame(rows, "root string, market_date date, price double")
    universe = winners.select(F.col("root").alias("sec_id"), F.lit("A").alias("sector")).distinct()
    found = price_index.sector_price_index(winners, universe, ["A"]).orderBy("market_date").collect()
    assert price_index.sector_price_index(winners, universe, ["B"]).count() == 0
    own = {}
    for root, day, price in sorted(rows):
        if price <= 105:
            own.setdefault(root, []).append(((day - first).days, price))
    pairs = [(a, b) for bonds in own.values() for a, b in zip(bonds, bonds[1:]) if b[0] < 40]
    days = sorted({day for pair in pairs for day, _ in pair})
    design = np.zeros((len(pairs), len(days)))
    for row, ((a, _), (b, _)) in zip(design, pairs):
        row[days.index(b)], row[days.index(a)] = 1, -1
    change = [math.log(b / a) for (_, a), (_, b) in pairs]
    level = np.concatenate([[0], np.linalg.lstsq(design[:, 1:], change, rcond=None)[0]])
    assert [(r.market_date - first).days for r in found] == days
    np.testing.assert_allclose([r.price_index for r in found], 100 * np.exp(level))
    assert [r.pairs for r in found] == [sum(b == day for _, (b, _) in pairs) for day in days]


def test_margin_of_a_marked_price_is_the_mark(spark):
    rows = [(m, w, f) for m in (-50.0, 0.0, 120.0, 900.0) for w in (0.1, 3.3, 12.0) for f in (0.5, 1.2, 7.0)]
    bonds = spark.createDataFrame(rows, "dm double, wal double, fm double").withColumn("p", margins.price_of_margin("dm", "wal", "fm", 4.31))
    for r in bonds.withColumn("back", margins.discount_margin("p", "wal", "fm", 4.31)).collect():
        assert r.back == pytest.approx(r.dm, abs=1e-6) and (r.dm != 120 or r.fm != 1.2 or r.p == pytest.approx(100))
    odd = spark.createDataFrame([(None, 1.0, 1.0), (1.0, None, 1.0), (1.0, 0.0, 1.0), (float("nan"), 1.0, 1.0), (-50_000.0, 1.0, 1.0)],
                                "dm double, wal double, fm double")
    assert odd.where(margins.price_of_margin("dm", "wal", "fm", 4.31).isNotNull()).count() == 0


def test_marked_batch_keeps_every_row(spark, odd_folder):
    t = Tables(spark, odd_folder)
    found = accuracy_queries.marked_prices(spark, odd_folder)
    universe = quote_job.universe(t).select("sec_id", "sec_id_type")
    old = t.prices.where("batch = 'NY_EOD' and market_date = date'2026-04-10'").join(universe, ["sec_id", "sec_id_type"], "left_semi")
    kept = found.where("not marked").select("sec_id", "price_bid", "price_ask")
    assert found.count() == old.count() and {r.batch for r in found.collect()} == {"MARKED"}
    assert kept.exceptAll(old.select(kept.columns)).count() == 0
    assert found.where("marked").count() > 0 and kept.count() > 0
