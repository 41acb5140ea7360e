"""Sheets with the caller's own expressions."""

from __future__ import annotations

import pytest

from tranchelab.operators.sheet import ATTRIBUTES
from tranchelab.plans import history_queries, sheet_job
from tranchelab.sources.tables import Tables

from compare import bag


def test_figures_equal_plain_python(spark, odd_folder):
    t = Tables(spark, odd_folder)
    fields = ["DealName", "TrancheName", "CurrentTrancheBalance", "OriginalTrancheBalance", "FloaterMargin",
              "OvercollaterizationTestCusion"]
    rows = sheet_job.custom_sheet(t, [(f, f) for f in ["sec_id", "ticker", "price_bid", "price_ask", "last_color", *fields]]).collect()

    def known(value, *operands):
        return None if None in operands else value()

    expected = [(r.sec_id, r.ticker, known(lambda: f"{r.DealName} {r.TrancheName}", r.DealName, r.TrancheName),
                 known(lambda: (r.price_bid + r.price_ask) / 2, r.price_bid, r.price_ask),
                 known(lambda: r.CurrentTrancheBalance / r.OriginalTrancheBalance, r.CurrentTrancheBalance, r.OriginalTrancheBalance or None),
                 known(lambda: 100 * r.FloaterMargin, r.FloaterMargin), known(lambda: r.price_bid - r.last_color, r.price_bid, r.last_color),
                 known(lambda: r.OvercollaterizationTestCusion < 0, r.OvercollaterizationTestCusion)) for r in rows]
    found = history_queries.calculated_sheet(spark, odd_folder)
    assert found.columns == [name for name, _ in history_queries.DERIVED_FIGURES]
    assert bag(map(tuple, found.collect())) == bag(expected) and len(rows) > 100


def test_every_attribute_and_no_unknown_field(spark, small_folder):
    t = Tables(spark, small_folder)
    everything = sheet_job.calculated_sheet(t, [(f"own {name}", f"`{name}`") for name in ATTRIBUTES])
    assert len(everything.columns) == len(ATTRIBUTES) and everything.count() == sheet_job.pricing_sheet(t).count()
    for expression, reason in (("price_bid + Unheard", "Unheard"), ("price_bid +", "syntax"), ("max(price_bid)", "GROUP_BY"),
                               ("implied_bid", "implied_bid")):
        with pytest.raises(ValueError, match=f"(?i){reason}"):
            sheet_job.calculated_sheet(t, [("a", "sec_id"), ("b", expression)])
    with pytest.raises(ValueError, match="same name"):
        sheet_job.calculated_sheet(t, [("a", "sec_id"), ("A", "sector")])


def test_only_named_attributes_are_read(spark, small_folder):
    sheet = sheet_job.calculated_sheet(Tables(spark, small_folder), [("a", "price_bid - AverageLife")])
    plan = sheet._jdf.queryExecution().executedPlan().toString()
    assert "AverageLife" in plan and "Vintage" not in plan and "MarketValueOC" not in plan
