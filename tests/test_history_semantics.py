"""Hand-worked cases for the stored history, colors and the sheet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tranchelab import schemas
from tranchelab.operators import colors, history, sheet

D = dt.date(2026, 1, 30)


def hist_row(cusip, seq, run_date, px=100.0, rank=3, quote_date=None, bias="BID"):
    return ("1", quote_date or run_date, None, None, None, "T", cusip, run_date, px, px, 0.0, px,
            px, bias, "dealer", rank, seq)


def hist(spark, rows):
    return spark.createDataFrame(rows, schemas.COLOR_HISTORY)


def new_color(spark, cusip, run_date, px=100.0, rank=3):
    row = hist_row(cusip, 0, run_date, px, rank)[:-1]
    return spark.createDataFrame([row], schemas.PUBLISHED)


def test_stale_row_dropped_on_same_day_or_exact_lag(spark):
    for gap, dropped in [(0, True), (3, False), (7, True)]:
        old_run = D - dt.timedelta(days=gap)
        h = hist(spark, [hist_row("X", 0, old_run), hist_row("X", 1, old_run - dt.timedelta(1)),
                         hist_row("X", 2, old_run - dt.timedelta(2))])
        out = history.drop_stale_history(h, new_color(spark, "X", D), keep=3, lag_days=7)
        assert (out.count() == 2) == dropped, gap


def test_stale_needs_full_depth_and_equal_rank(spark):
    h = hist(spark, [hist_row("X", 0, D), hist_row("X", 1, D - dt.timedelta(1))])
    assert history.drop_stale_history(h, new_color(spark, "X", D), 3, 7).count() == 2
    h3 = hist(spark, [hist_row("X", i, D - dt.timedelta(i), rank=None) for i in range(3)])
    n = new_color(spark, "X", D, rank=None)
    assert history.drop_stale_history(h3, n, 3, 7).count() == 3


def test_retention_never_exceeds_keep_and_renumbers(spark):
    rows = [hist_row("X", i, D - dt.timedelta(i)) for i in range(6)]
    rows += [hist_row("Y", 0, D)]
    out = history.retain_history(hist(spark, rows), 3)
    got = {(r.cusip, r.seq, r.run_date) for r in out.collect()}
    assert got == {("X", 0, D), ("X", 1, D - dt.timedelta(1)), ("X", 2, D - dt.timedelta(2)),
                   ("Y", 0, D)}


def test_previous_means_other_run_date(spark):
    rows = [hist_row("X", 0, dt.date(2026, 1, 30)), hist_row("X", 1, dt.date(2026, 1, 29)),
            hist_row("X", 2, dt.date(2026, 1, 28))]
    h = hist(spark, rows)
    loose = history.previous_color(h, dt.date(2026, 1, 29)).first()
    strict = history.previous_color(h, dt.date(2026, 1, 29), strict=True).first()
    assert loose.last_date == dt.date(2026, 1, 30)
    assert strict.last_date == dt.date(2026, 1, 28)


def test_trade_with_null_rank_loses_to_offer(spark):
    trade = hist_row("X", 0, D, px=100.0, rank=None, quote_date=D, bias="TRADE")[:-1]
    offer = hist_row("X", 0, D, px=101.0, rank=4, quote_date=D - dt.timedelta(1),
                     bias="OFFER")[:-1]
    df = spark.createDataFrame([trade, offer], schemas.PUBLISHED)
    assert colors.best_color_per_security(df).first().bias == "OFFER"


def test_outlier_scope(spark):
    w = spark.createDataFrame([("S", D, 1, 110.0), ("S", D + dt.timedelta(1), 2, 100.0),
                               ("T", D, 3, 110.0)],
                              "root string, market_date date, quote_id bigint, price double")
    uni = spark.createDataFrame([("S", "CUSIP", "2.0_Senior"), ("T", "CUSIP", "2.0_Senior")],
                                "sec_id string, sec_id_type string, sector string")
    flags = colors.flag_price_outliers(w, uni)
    assert sorted(r.quote_id for r in colors.accept_colors(flags).collect()) == [1, 2]
    assert sorted(r.quote_id for r in colors.accept_colors(flags, "quote").collect()) == [2]


def test_implied_bid_and_difference(spark):
    df = spark.createDataFrame([("X", "OFFER", 101.0, 99.0, 99.5)],
                               "sec_id string, bias string, new_bid_price double, "
                               "price_bid double, price_ask double")
    out = sheet.price_difference(sheet.implied_bid(df)).first()
    assert out.implied_bid == 100.5 and out.diff == -1.5 and out.new_dm is None


def test_conform_columns_checks_count(spark):
    import pytest
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert sheet.conform_columns(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError):
        sheet.conform_columns(df, ["x"])


def test_positions_are_a_total_order(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    from tranchelab.operators.ordering import with_position
    out = with_position(df, [F.col("k").desc()])
    rows = out.select("k", "position").collect()
    assert sorted(r.position for r in rows) == list(range(1, 5001))
    assert all(r.position == 5000 - r.k for r in rows)


def test_project_fields_orders_and_computes(spark):
    df = spark.createDataFrame([(1.0, 2.0, "X")], "price_bid double, price_ask double, sec_id string")
    out = sheet.project_fields(df, ["Cusip", "Mid", "price_bid"],
                               {"Cusip": "sec_id", "Mid": "(price_bid + price_ask) / 2"})
    assert out.columns == ["Cusip", "Mid", "price_bid"]
    assert tuple(out.first()) == ("X", 1.5, 1.0)


def test_every_listed_attribute_pivots(spark, small_folder):
    from tranchelab.sources.tables import Tables
    wide = sheet.pivot_attributes(Tables(spark, small_folder).indicative_info,
                                  sheet.ALL_ATTRIBUTES_SPEC)
    assert len(wide.columns) == 1 + len(sheet.ALL_ATTRIBUTES_SPEC)
    types = dict(wide.dtypes)
    assert types["AverageLife"] == "double" and types["ReinvEndDate"] == "bigint"
    assert types["OCTest"] == "string"
    assert wide.count() == Tables(spark, small_folder).indicative_info.select("sec_id").distinct().count()


def test_color_preview_limit(spark):
    rows = [hist_row(f"C{i}", 0, D, px=100.0 + i)[:-1] for i in range(5)]
    df = spark.createDataFrame(rows, schemas.PUBLISHED)
    out = colors.order_colors(df, limit=2).collect()
    assert [r.position for r in out] == [1, 2] or sorted(r.position for r in out) == [1, 2]
    assert {r.cusip for r in out} == {"C4", "C3"}


def test_backfill_resumes_to_the_same_history(spark, small_folder, tmp_path):
    from tranchelab.plans import quote_job
    from tranchelab.sources.tables import Tables
    t = Tables(spark, small_folder)
    full = quote_job.backfill_color_history(t, t.color_history, str(tmp_path / "a"),
                                            "2026-04-08", "2026-04-10")
    # Stop after the first day, then resume over the whole range.
    quote_job.backfill_color_history(t, t.color_history, str(tmp_path / "b"),
                                     "2026-04-08", "2026-04-08")
    resumed = quote_job.backfill_color_history(t, t.color_history, str(tmp_path / "b"),
                                               "2026-04-08", "2026-04-10")
    assert sorted(map(tuple, full.collect()), key=str) == sorted(map(tuple, resumed.collect()), key=str)
    one_day = quote_job.color_job(t, t.color_history, str(tmp_path / "c"), "x",
                                  as_of="2026-04-08")
    first = quote_job.backfill_color_history(t, t.color_history, str(tmp_path / "d"),
                                             "2026-04-08", "2026-04-08")
    assert sorted(map(tuple, one_day.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    assert history.history_depth(full).agg(F.max("rows")).first()[0] <= 3


def test_business_days_count_weekdays_only(spark):
    from tranchelab.functions.columns import business_day_number
    pairs = [(dt.date(2026, 4, 10), dt.date(2026, 4, 3)),   # Friday to Friday: 5
             (dt.date(2026, 4, 13), dt.date(2026, 4, 10)),  # Monday after Friday: 1
             (dt.date(2026, 4, 12), dt.date(2026, 4, 10)),  # Sunday after Friday: 0
             (dt.date(2026, 4, 10), dt.date(2026, 3, 2))]
    df = spark.createDataFrame(pairs, "later date, earlier date")
    got = [r[0] for r in df.select(business_day_number("later") - business_day_number("earlier"))
           .collect()]
    want = []
    for later, earlier in pairs:
        days = [earlier + dt.timedelta(i) for i in range(1, (later - earlier).days + 1)]
        want.append(sum(1 for d in days if d.weekday() < 5))
    assert got == want
