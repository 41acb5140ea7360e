"""Round trips through the writers and readers, in fresh folders."""

from __future__ import annotations

import datetime as dt

import pytest

from tranchelab import schemas
from tranchelab.sources import history_csv
from tranchelab.sources.tables import Tables


def tricky_history(spark):
    # Made-up analyst notes with tabs, quotes, commas, line breaks and Unicode.
    rows = [
        ("\t1234567890123", dt.date(2026, 4, 13), 'said "firm", then\nwalked', None, "né ✓",
         "TESSR 2019-3A B-1 ", "C1", dt.date(2026, 4, 13), 99.5, 99.5, 0.0, 99.5, 99.5, "BID",
         "dealer a", 3, 0),
        ("1.2E+12", dt.date(2026, 4, 2), "", "x,y", None, "  ", "C1", dt.date(2026, 4, 2), 0.0,
         0.0, 101.25, 0.0, 0.0, "OFFER", "dealer b", None, 1),
    ]
    return spark.createDataFrame(rows, schemas.COLOR_HISTORY)


def test_history_csv_round_trip_keeps_text(spark, tmp_path):
    h = tricky_history(spark)
    for style in ("US", "EU"):
        path = str(tmp_path / f"h-{style}")
        history_csv.write_history_csv(h, path, style)
        back = history_csv.read_history_csv(spark, path, style)
        got = sorted(map(tuple, back.collect()), key=lambda r: r[-1])
        want = sorted(map(tuple, h.collect()), key=lambda r: r[-1])
        # An empty string is written as an empty field and reads back as null.
        want = [tuple(None if v == "" else v for v in r) for r in want]
        assert got == want


def test_history_csv_wrong_style_never_swaps_days_above_12(spark, tmp_path):
    path = str(tmp_path / "h-us")
    history_csv.write_history_csv(tricky_history(spark), path, "US")
    try:
        rows = history_csv.read_history_csv(spark, path, "EU").collect()
    except Exception:
        return
    by_seq = {r.seq: r for r in rows}
    assert by_seq[0].run_date is None


def test_published_reference_tables_read_like_inputs(spark, tmp_path, odd_folder):
    from tranchelab.sources import reference_data
    out = str(tmp_path / "ref")
    summary = reference_data.publish_reference_data(Tables(spark, odd_folder), out)
    counts = {(r.table, r.check): r.rows for r in summary.collect()}
    published = Tables(spark, out)
    for name in reference_data.CHECKS:
        assert published.read(name).count() == counts[(name, "published")]
        assert counts[(name, "rows_in")] >= counts[(name, "published")]


def test_securities_of_any_id_type_are_published(spark, small_folder):
    from pyspark.sql import functions as F
    from tranchelab.sources import reference_data
    master = Tables(spark, small_folder).security_master.limit(3).withColumn("sec_id_type", F.lit("BBGID"))
    checked = reference_data.check_security_master(master)
    assert checked.where(F.size("blocking") == 0).count() == 3
    assert checked.where(F.array_contains("issues", "unknown_id_type")).count() == 3
