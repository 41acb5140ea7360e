"""Physical plans of the main jobs: no Python UDFs, no nested-loop or Cartesian joins,
and filters pushed into the quote scan."""

from __future__ import annotations

import pytest

from tranchelab.plans import history_queries, model_queries, quote_queries
from tranchelab.plans import quote_job, sheet_job
from tranchelab.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    quote_queries.daily_colors, quote_queries.match_quotes, quote_queries.daily_winners,
    quote_queries.quote_coverage, history_queries.enrich_prices, history_queries.attach_colors,
    model_queries.margin_labels,
], ids=lambda f: f.__name__)
def test_no_python_or_pairwise_operators(spark, small_folder, query):
    plan = _plan(query(spark, small_folder))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_quote_scan_gets_the_window_filter_and_needed_columns(spark, small_folder):
    t = Tables(spark, small_folder)
    plan = _plan(quote_job.daily_colors(t))
    scans = [line for line in plan.splitlines() if "dealer_quotes" in line]
    # One scan for the distinct identifiers, one for the quotes.
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThanOrEqual(ts" in scan and "LessThanOrEqual(ts" in scan
        assert "spread_bid" not in scan and "benchmark" not in scan
    assert sum("message_id" in scan.split("ReadSchema")[1] for scan in scans) == 1


def test_sheet_pivots_only_wanted_attributes(spark, small_folder):
    plan = _plan(sheet_job.pricing_sheet(Tables(spark, small_folder)))
    info = [line for line in plan.splitlines() if "indicative_info" in line]
    assert info and all("In(field_name" in line for line in info)


def test_winners_shuffle_combinations_by_their_full_key(spark, small_folder):
    t = Tables(spark, small_folder)
    from tranchelab.operators import quotes
    plan = _plan(quotes.daily_winners(quote_job.candidates(t)))
    exchanges = [line.strip() for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    full_key = [e for e in exchanges if "confidence" in e and "priority" in e and "price" in e]
    assert full_key, exchanges
    # The winning quote is reduced map-side before that exchange.
    partial = [line for line in plan.splitlines() if "partial_min(struct(ts" in line]
    assert partial
