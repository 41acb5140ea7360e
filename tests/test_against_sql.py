"""Every query with a SQL statement of its result returns the same bag of rows as the SQL.

The SQL runs in DuckDB over the same Parquet tables; floats compare at 1e-6.
"""

from __future__ import annotations

import pytest

from tranchelab.plans import history_queries, ingest_queries, model_queries, quote_queries

from compare import assert_same

MODULES = [quote_queries, history_queries, model_queries, ingest_queries]


def _cases():
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                yield pytest.param(mod, name[:-4].lower(), getattr(mod, name),
                                   id=name[:-4].lower())


CASES = list(_cases())

# The queries most exposed to nulls, repeated rows and repeated keys.
ODD_CASES = {"pricing_sheet_job", "assemble_features", "identifier_closure", "retain_history", "order_history",
             "previous_color", "pivot_attributes", "ingest_dealer_quotes", "margin_labels", "alias_conflicts",
             "color_changes", "stale_colors", "enrich_prices"}


def test_odd_cases_have_sql():
    assert ODD_CASES <= {case.id for case in CASES}


@pytest.mark.parametrize("mod,query,sql", CASES)
def test_small_tables(spark, small_folder, mod, query, sql):
    assert_same(getattr(mod, query)(spark, small_folder), sql, small_folder)


@pytest.mark.parametrize("mod,query,sql", [c for c in CASES if c.id in ODD_CASES])
def test_odd_rows(spark, odd_folder, mod, query, sql):
    assert_same(getattr(mod, query)(spark, odd_folder), sql, odd_folder)


def test_backfill_equals_the_quote_job_day_by_day(spark, odd_folder, tmp_path):
    import datetime as dt
    from compare import bag
    from tranchelab.plans import quote_job
    from tranchelab.sources.tables import Tables
    first, last = dt.date(2026, 4, 8), dt.date(2026, 4, 13)
    t = Tables(spark, odd_folder)
    root = str(tmp_path / "bf")
    # An earlier run over fewer days and with another limit must leave no trace.
    quote_job.backfill_color_history(t, t.color_history, root, dt.date(2026, 4, 9), dt.date(2026, 4, 9), keep=1)
    got = quote_job.backfill_color_history(t, t.color_history, root, first, last)
    history = t.color_history
    for day in quote_job.business_days(first, last):
        history = quote_job.color_job(t, history, str(tmp_path / "single"), day.isoformat(), as_of=day)
    assert bag(tuple(r) for r in got.collect()) == bag(tuple(r) for r in history.select(got.columns).collect())
