"""The pricing day, late revisions and recovered quotes."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tranchelab.operators import quotes, recovery
from tranchelab.plans import quote_job, quote_queries
from tranchelab.sources.tables import Tables


def test_revisions_equal_two_full_selections(spark, odd_folder):
    rows = quote_job.candidates(Tables(spark, odd_folder), as_of=None).cache()

    def winners(some):
        return {(r.root, r.market_date): (r.quote_id, r.bias, r.price) for r in quotes.daily_winners(some).collect()}

    new, old = winners(rows), winners(rows.where(F.col("received_at").cast("date") <= F.col("market_date")))
    kinds = {(False, True): "added", (True, False): "withdrawn", (True, True): "changed"}
    nothing = (None, None, None)
    expected = {(*key, kinds[key in old, key in new], *old.get(key, nothing), *new.get(key, nothing)) for key in old.keys() | new.keys()
                if old.get(key, nothing)[1:] != new.get(key, nothing)[1:]}
    found = list(map(tuple, quote_queries.late_color_revisions(spark, odd_folder).collect()))
    assert len(found) == len(expected) > 0 and set(found) == expected
    rows.unpersist()


def test_identifiers_are_cleaned(spark):
    texts = spark.createDataFrame([(" ab–c \t d− ",), ("　",), ("",), (None,), ("äx",)], "a string")
    assert [r[0] for r in texts.select(recovery.cleaned("a")).collect()] == ["AB-C D-", None, None, None, "äX"]


def test_recovered_quotes_equal_a_plain_search(spark, odd_folder):
    t = Tables(spark, odd_folder)
    usable = quotes.usable_quotes(t.dealer_quotes, t.contributors).collect()
    matched = {r.quote_id for r in quote_queries.match_quotes(spark, odd_folder).collect()}
    aliases = {(r.root, r.cusip, r.isin) for r in quote_queries.security_aliases(spark, odd_folder).collect()}
    tickers = {(r.sec_id, r.field_value) for r in quote_job.quote_attributes(t).where("field_name = 'MkTicker'").collect()}

    def clean(text):
        text = re.sub(r"\s+", " ", re.sub("[‐-―−]", "-", text or "")).strip(" ")
        return text.translate({i: i - 32 for i in range(97, 123)}) or None

    def inner(isin):
        return isin[2:11] if isin and len(isin) == 12 and isin.startswith("US") else None

    known = {(root, clean(cusip), clean(isin)) for root, cusip, isin in aliases}
    names = {(root, re.sub(" MTGE$", "", clean(ticker))) for root, ticker in tickers if clean(ticker)}
    expected, seen = set(), {}
    for quote in usable:
        if quote.quote_id in matched:
            continue
        cusip, isin, *parts = map(clean, (quote.cusip, quote.isin, quote.shelf, quote.series, quote["class"]))
        key = (cusip, isin, *parts)
        if key not in seen:
            found = {}
            for root, other_cusip, other_isin in known:
                tests = [cusip and cusip == other_cusip, isin and isin == other_isin,
                         cusip and cusip == inner(other_isin) or inner(isin) and inner(isin) == other_cusip]
                if any(tests):
                    found[root] = min(found.get(root, 3), [bool(x) for x in tests].index(True))
            for root, ticker in names:
                if all(parts) and " ".join(parts) == ticker:
                    found.setdefault(root, 3)
            seen[key] = found
        expected |= {(quote.quote_id, root, recovery.FOUND_BY[place]) for root, place in seen[key].items()}
    found = list(map(tuple, quote_queries.recover_quotes(spark, odd_folder).collect()))
    assert len(found) >= len(expected) > 0 and set(found) == expected
