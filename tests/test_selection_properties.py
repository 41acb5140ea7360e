"""Randomised checks of quote selection against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tranchelab.functions.columns import OTHER_SELECTION_PRIORITY, SELECTION_PRIORITY
from tranchelab.operators import quotes

D = dt.date(2026, 4, 10)
KINDS = ["BID", "OFFER", "TRADE", "BWIC COVER", "MARKET", "COLOR", "Bid"]
ROW = st.tuples(st.sampled_from(["R1", "R2"]), st.one_of(st.none(), st.integers(0, 10)),
                st.booleans(), st.sampled_from(KINDS),
                st.sampled_from([98.0, 99.0, 99.5, 100.0, 101.0]), st.integers(0, 5))


def brute_force(rows):
    """rows: (quote_id, root, confidence, tainted, bias, price, hour) -> winners by root."""
    out = {}
    for root in {r[1] for r in rows}:
        g = [r for r in rows if r[1] == root]

        def rank(r):
            higher = sum(1 for o in g if (o[2] is None and r[2] is not None)
                         or (o[2] is not None and r[2] is not None and o[2] > r[2]))
            return 1 + higher + (1 if r[3] else 0)

        g = [r for r in g if rank(r) == 1 or (r[2] is not None and r[2] >= 8)]
        if not g:
            continue
        prio = [SELECTION_PRIORITY.get(r[4], OTHER_SELECTION_PRIORITY) for r in g]
        g = [r for r, p in zip(g, prio) if p == min(prio)]
        med = statistics.median(r[5] for r in g)
        g = [r for r in g if r[5] == med]
        if g:
            out[root] = min(g, key=lambda r: (r[6], r[0]))[0]
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=14))
def test_winners_follow_the_rules(spark, rows):
    data = [(i + 1, root, conf, taint, bias, price, hour)
            for i, (root, conf, taint, bias, price, hour) in enumerate(rows)]
    df = spark.createDataFrame(
        [(root, D, qid, dt.datetime(2026, 4, 10, 8 + hour), conf, taint, bias, price, qid, "c")
         for qid, root, conf, taint, bias, price, hour in data],
        "root string, market_date date, quote_id bigint, ts timestamp_ntz, confidence int, "
        "tainted boolean, bias string, price double, message_id bigint, contributor string")
    from tranchelab.functions import columns as C
    df = df.withColumn("priority", C.bias_priority("bias"))
    got = {r.root: r.quote_id for r in quotes.daily_winners(df).collect()}
    assert got == brute_force(data)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.sampled_from([1.0, 2.5, 3.0, 7.25, 9.0]))),
                min_size=1, max_size=30))
def test_group_median_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    exact = {r.g: r.median for r in quotes.group_median(df, ["g"], "v").collect()}
    lower = {r.g: r.median for r in quotes.group_median(df, ["g"], "v", "lower").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert exact == {g: statistics.median(vs) for g, vs in groups.items()}
    assert lower == {g: statistics.median_low(vs) for g, vs in groups.items()}
