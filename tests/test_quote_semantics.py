"""Hand-worked cases for quote selection, each on a few rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tranchelab import schemas
from tranchelab.functions import columns as C
from tranchelab.operators import identifiers, quotes

D = dt.date(2026, 4, 10)


def _ts(h, m=0, day=D):
    return dt.datetime(day.year, day.month, day.day, h, m)


CAND_DDL = ("root string, market_date date, quote_id bigint, ts timestamp_ntz, "
            "confidence int, tainted boolean, bias string, priority int, price double, "
            "message_id bigint, contributor string")


def cands(spark, rows):
    """rows: (quote_id, confidence, tainted, bias, price, hour)."""
    data = [("R", D, qid, _ts(h), conf, taint, bias, None, price, qid, "c")
            for qid, conf, taint, bias, price, h in rows]
    df = spark.createDataFrame(data, CAND_DDL)
    return df.withColumn("priority", C.bias_priority("bias"))


def winner_ids(df):
    return sorted(r.quote_id for r in df.collect())


def kept(df):
    return sorted(r.quote_id for r in df.select("quote_id").collect())


def test_taint_penalty_can_empty_a_day(spark):
    c = cands(spark, [(1, 7, True, "BID", 100.0, 9), (2, 6, False, "BID", 100.0, 9)])
    assert kept(quotes.confidence_filter(c)) == []
    assert winner_ids(quotes.daily_winners(c)) == []


def test_confidence_override_keeps_eight_and_above(spark):
    c = cands(spark, [(1, 9, True, "BID", 100.0, 9), (2, 8, False, "BID", 100.0, 9),
                      (3, 7, False, "BID", 100.0, 9)])
    assert kept(quotes.confidence_filter(c)) == [1, 2]


def test_null_confidence_ranks_first(spark):
    c = cands(spark, [(1, None, False, "BID", 100.0, 9), (2, 7, False, "BID", 100.0, 9)])
    assert kept(quotes.confidence_filter(c)) == [1]


def test_even_group_median_keeps_nothing_or_lower(spark):
    c = cands(spark, [(1, 9, False, "BID", 99.0, 9), (2, 9, False, "BID", 101.0, 10)])
    assert kept(quotes.median_price_filter(c)) == []
    assert kept(quotes.median_price_filter(c, "lower")) == [1]
    assert winner_ids(quotes.daily_winners(c)) == []
    assert winner_ids(quotes.daily_winners(c, median_mode="lower")) == [1]


def test_median_ties_keep_all_middle_prices(spark):
    c = cands(spark, [(1, 9, False, "BID", 99.0, 9), (2, 9, False, "BID", 100.0, 9),
                      (3, 9, False, "BID", 100.0, 9), (4, 9, False, "BID", 101.0, 9)])
    assert kept(quotes.median_price_filter(c)) == [2, 3]


def test_earliest_quote_wins(spark):
    c = cands(spark, [(2, 9, False, "BID", 100.0, 15), (1, 9, False, "BID", 100.0, 9)])
    assert winner_ids(quotes.daily_winners(c)) == [1]
    assert kept(quotes.first_quote_of_day(c)) == [1]


def test_best_kind_ties_stay(spark):
    c = cands(spark, [(1, 9, False, "TRADE", 100.0, 9), (2, 9, False, "TRADE CONFIRM", 100.0, 9),
                      (3, 9, False, "BID", 100.0, 9)])
    assert kept(quotes.best_bias_filter(c)) == [1, 2]


def test_fan_out_copies_weight_the_median(spark):
    # Three alias rows of one root; quote 1 matches by ticker (all three rows),
    # quotes 2 and 3 match one alias row each by CUSIP.
    aliases = spark.createDataFrame(
        [("R", "A1", None, "S", "1", "A"), ("R", "A2", None, "S", "1", "A"),
         ("R", "A3", None, "S", "1", "A")],
        "root string, cusip string, isin string, shelf string, series string, class string")
    q = spark.createDataFrame(
        [(1, None, None, "S", "1", "A", 99.0), (2, "A1", None, None, None, None, 101.0),
         (3, "A2", None, None, None, None, 101.0)],
        "quote_id bigint, cusip string, isin string, shelf string, series string, "
        "class string, price double")
    m = identifiers.match_quotes(q, aliases)
    assert m.count() == 5
    prices = sorted(r.price for r in m.collect())
    assert prices[len(prices) // 2] == 99.0
    assert identifiers.match_quotes_dedupe(m).count() == 3


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder"])
def test_match_equals_plain_or_join(spark, request, tables):
    from tranchelab.plans import quote_job
    from tranchelab.sources.tables import Tables
    t = Tables(spark, request.getfixturevalue(tables))
    aliases = quote_job.aliases(t)
    q = t.dealer_quotes
    fast = identifiers.match_quotes(q, aliases).select("quote_id", "root", "alias_cusip",
                                                       "alias_isin", "alias_shelf")
    a = aliases.alias("a")
    cond = ((F.col("q.cusip") == F.col("a.cusip")) | (F.col("q.isin") == F.col("a.isin"))
            | ((F.col("q.shelf") == F.col("a.shelf")) & (F.col("q.series") == F.col("a.series"))
               & (F.col("q.class") == F.col("a.class"))))
    plain = q.alias("q").join(a, cond).select("q.quote_id", "a.root", "a.cusip", "a.isin",
                                              "a.shelf")
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_closure_follows_edges_forward_and_stops_on_cycles(spark):
    edges = spark.createDataFrame(
        [("A", "B", "CUSIP"), ("B", "C", "ISIN"), ("C", "A", "CUSIP"), ("D", "A", "CUSIP")],
        "orig_id string, duplicate_id string, duplicate_type string")
    roots = spark.createDataFrame([("A",)], "root string")
    got = sorted(r.id for r in identifiers.identifier_closure(roots, edges).collect())
    assert got == ["A", "B", "C"]


def test_closure_follows_long_chains_in_few_rounds(spark, monkeypatch):
    rounds = []

    def store(df, name, keep=identifiers.materialize):
        rounds.append(name)
        return keep(df, name)

    monkeypatch.setattr(identifiers, "materialize", store)
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}", "CUSIP") for i in range(1000)],
                                  "orig_id string, duplicate_id string, duplicate_type string")
    roots = spark.createDataFrame([("n0",), ("n990",), ("x",), (None,)], "root string")
    found = identifiers.identifier_closure(roots, edges).groupBy("root").count().collect()
    assert {r.root: r["count"] for r in found} == {"n0": 1000, "n990": 10}
    assert rounds.count("reached") <= 12


def test_closure_matches_breadth_first_search(spark):
    import random
    rng = random.Random(7)
    nodes = [f"n{i}" for i in range(30)]
    edges = [(rng.choice(nodes), rng.choice(nodes), rng.choice(["CUSIP", "ISIN", None]))
             for _ in range(60)]
    roots = nodes[:8]
    want = set()
    for r in roots:
        seen, frontier = {r}, [r]
        while frontier:
            nxt = []
            for node in frontier:
                for o, d, t in edges:
                    if o == node:
                        want.add((r, d, t))
                        if d not in seen:
                            seen.add(d)
                            nxt.append(d)
            frontier = nxt
    edf = spark.createDataFrame(edges, "orig_id string, duplicate_id string, duplicate_type string")
    rdf = spark.createDataFrame([(r,) for r in roots], "root string")
    got = {tuple(r) for r in identifiers.identifier_closure(rdf, edf).collect()}
    assert got == want


def test_window_bounds_are_inclusive_at_midnight(spark):
    rows = [(1, dt.datetime(2026, 4, 11, 0, 0, 0)), (2, dt.datetime(2026, 4, 11, 0, 0, 1)),
            (3, dt.datetime(2026, 4, 3, 0, 0, 0)), (4, dt.datetime(2026, 4, 2, 23, 59, 59))]
    df = spark.createDataFrame(rows, "quote_id bigint, ts timestamp_ntz")
    assert kept(quotes.quotes_in_window(df, D, 7)) == [1, 3]


def test_ticker_parsing(spark):
    # Made-up tickers for the test.
    df = spark.createDataFrame([("abc 2020-1 a",), ("ABC 2020-1",), ("ABC 2020-1 A Mtge",),
                                ("ABC  2020-1 A",), ("ABC 2020‐1 A",), (None,)], "t string")
    got = [tuple(r) for r in df.select(*C.parse_ticker("t")).collect()]
    assert got[0] == ("abc", "2020-1", "a")
    assert all(g == (None, None, None) for g in got[1:])


def test_winners_equal_the_four_steps_in_order(spark, odd_folder):
    from tranchelab.plans import quote_job
    from tranchelab.sources.tables import Tables
    t = Tables(spark, odd_folder)
    c = quote_job.candidates(t)
    steps = quotes.first_quote_of_day(quotes.median_price_filter(
        quotes.best_bias_filter(quotes.confidence_filter(c))))
    fast = quotes.daily_winners(c)
    cols = ["root", "market_date", "quote_id"]
    assert sorted(map(tuple, steps.select(*cols).collect())) == \
        sorted(map(tuple, fast.select(*cols).collect()))


def test_schema_of_prepared_quotes(spark):
    df = spark.createDataFrame([], schemas.DEALER_QUOTES)
    contributors = spark.createDataFrame([], schemas.CONTRIBUTORS)
    out = quotes.prepare_quotes(df, contributors)
    assert {"bias", "tainted", "market_date", "price", "priority"} <= set(out.columns)


def test_quotes_meet_each_security_once_even_if_they_share_an_id(spark):
    aliases = spark.createDataFrame([("R", "C1", "I1", None, None, None), ("R", "C1", "I2", None, None, None),
                                     ("S", "C2", None, None, None, None)],
                                    "root string, cusip string, isin string, shelf string, series string, class string")
    rows = [(1, "C1", 90.0), (2, "C1", 91.0), (2, "C2", 92.0), (2, "C2", 92.0), (3, "C9", 93.0)]
    given = spark.createDataFrame([(i, c, None, None, None, None, p) for i, c, p in rows],
                                  "quote_id long, cusip string, isin string, shelf string, series string, class string, price double")
    pairs = sorted(map(tuple, identifiers.named_securities(given, aliases).collect()))
    assert pairs == [(1, "R"), (2, "R"), (2, "S")]
    found = sorted((r.quote_id, r.root, r.price) for r in identifiers.quotes_by_security(given, aliases).collect())
    assert found == [(1, "R", 90.0), (2, "R", 91.0), (2, "R", 92.0), (2, "R", 92.0), (2, "S", 91.0), (2, "S", 92.0), (2, "S", 92.0)]


@pytest.mark.parametrize("mode", ["exact", "lower"])
def test_steps_over_combinations_equal_steps_over_rows(spark, mode):
    c = cands(spark, [(i, i % 4 + 6, i % 5 == 0, ["BID", "MARKET", "OFFER"][i % 3], 99.0 + i % 7, 9) for i in range(60)])
    steps = [quotes.confidence_filter, quotes.best_bias_filter, lambda x: quotes.median_price_filter(x, mode)]
    rows, combinations = c, quotes.combinations(c)
    for step in steps:
        rows, combinations = step(rows).localCheckpoint(), step(combinations)
        assert kept(quotes.of_combinations(c, combinations)) == kept(rows)
