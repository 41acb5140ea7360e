"""The quote job's queries on three bonds and eight quotes, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tranchelab import schemas
from tranchelab.plans import quote_queries as queries

NINTH, TENTH = dt.date(2026, 4, 9), dt.date(2026, 4, 10)
A, B, C = "AAA111AA1", "BBB222BB2", "CCC333CC3"


def _at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour)


# Made-up tables.  A is a senior bond in dollars with an ISIN alias and a ticker,
# B is in euros, C has its ISIN from the vendor and neither ticker nor rating.
ROWS = {
    "security_master": [(A, "CUSIP", "CLO", "2.0_Senior", "Approved"), (B, "CUSIP", "CLO", "2.0_Mezz", "Approved"),
                        (C, "CUSIP", "CLO", "1.0_Mezz", "Approved"), ("DDD444DD4", "CUSIP", "CLO", "2.0_Mezz", "Pending")],
    "indicative_info": [(A, "CUSIP", "Currency", "String", "USD"), (A, "CUSIP", "MkTicker", "String", "ALPHA 2020-1 A"),
                        (A, "CUSIP", "OriginalBestRatingScore", "Integer", None, 3), (B, "CUSIP", "Currency", "String", "EUR"),
                        (C, "CUSIP", "Currency", "String", "USD"), (C, "ISIN", "MkTicker", "String", "OTHER 1 A")],
    "id_mappings": [(A, "USAAA111AA10", "ISIN"), ("USAAA111AA10", A, "CUSIP")],
    "bond_info": [(C, "USCCC333CC31")],
    "contributors": [("north", "n", "active"), ("south", "s", "active"), ("shut", "x", "blocked")],
    "dealer_quotes": [
        dict(quote_id=1, ts=_at(NINTH, 10), contributor="north", cusip=A, bias="BID", confidence=5, price_bid=99.0),
        dict(quote_id=2, ts=_at(NINTH, 9), contributor="south", isin="USAAA111AA10", confidence=5, price_ask=101.0),
        dict(quote_id=3, ts=_at(TENTH, 9), contributor="south", shelf="ALPHA", series="2020-1", bias="TRADE", confidence=6,
             price_bid=98.0, **{"class": "A"}),
        dict(quote_id=4, ts=_at(TENTH, 9), contributor="north", cusip=B, bias="BID", price_bid=80.0),
        dict(quote_id=5, ts=_at(TENTH, 9), contributor="north", isin="USCCC333CC31", bias="BUYER", confidence=2,
             price_bid=95.0, price_ask=96.0),
        # Too high a price for its sector.
        dict(quote_id=6, ts=_at(NINTH, 9), contributor="north", cusip=C, bias="BID", confidence=9, price_bid=120.0),
        # No such bond; a blocked dealer.
        dict(quote_id=7, ts=_at(TENTH, 9), contributor="south", cusip="EEE555EE5", bias="BID", price_bid=50.0),
        dict(quote_id=8, ts=_at(TENTH, 9), contributor="shut", cusip=A, bias="TRADE CONFIRM", confidence=9, price_bid=97.0),
    ],
    "color_history": [dict(cusip=A, seq=0, message_id="90", run_date=NINTH, quote_date=NINTH, px=99.5, rank=3, bias="BID")],
}


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("desk")
    for name, schema in schemas.TABLES.items():
        rows = []
        for row in ROWS.get(name, []):
            if isinstance(row, dict):
                row = {"message_id": row.get("quote_id"), "owner": "PROD"} | row if name == "dealer_quotes" else row
                rows.append(tuple(row.get(field) for field in schema.names))
            else:
                rows.append(row + (None,) * (len(schema) - len(row)))
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _ordered(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, 0 if value is None else value) for value in row])


def _rows(df, *columns) -> list[tuple]:
    return _ordered(tuple(r) for r in df.select(*columns or df.columns).collect())


def test_attributes_keep_bonds_without_any(spark, desk):
    found = _rows(queries.attach_attributes(spark, desk), "sec_id", "field_name", "field_value")
    assert found == [(A, "Currency", "USD"), (A, "MkTicker", "ALPHA 2020-1 A"), (A, "OriginalBestRatingScore", "3"),
                     (B, "Currency", "EUR"), (C, "Currency", "USD")]


def test_own_ids_and_aliases(spark, desk):
    assert _rows(queries.union_self_ids(spark, desk)) == [
        (A, A, None), (A, None, "USAAA111AA10"), (B, B, None), (C, C, None)]
    ticker = ("ALPHA", "2020-1", "A")
    assert _rows(queries.security_aliases(spark, desk)) == [
        (A, A, None, *ticker), (A, None, "USAAA111AA10", *ticker), (B, B, None, None, None, None),
        (C, C, "USCCC333CC31", None, None, None)]


def test_a_ticker_matches_every_alias_row(spark, desk):
    found = _rows(queries.match_quotes(spark, desk), "quote_id", "root")
    assert found == [(1, A), (2, A), (3, A), (3, A), (4, B), (5, C), (6, C), (8, A)]


def test_enriched_winners(spark, desk):
    found = _rows(queries.enrich_colors(spark, desk))
    assert found == [(A, NINTH, 1, "3", "USD", "  ", "BID"), (A, TENTH, 3, "3", "USD", "ALPHA 2020-1 A", "TRADE"),
                     (B, TENTH, 4, "100", "EUR", "  ", "BID"), (C, NINTH, 6, "100", "USD", "  ", "BID"),
                     (C, TENTH, 5, "100", "USD", "  ", "BID")]


def test_published_colors(spark, desk):
    found = queries.daily_colors(spark, desk)
    assert found.columns == schemas.PUBLISHED_COLUMNS
    columns = ["cusip", "quote_date", "message_id", "run_date", "bid", "ask", "px", "bias", "source", "rank"]
    # A bid with an ask is a market; C's plausible color of the tenth saves that of the ninth.
    assert _rows(found, *columns) == [
        (A, NINTH, "1", TENTH, 99.0, 0.0, 99.0, "BID", "north", 3), (A, TENTH, "3", TENTH, 98.0, 0.0, 98.0, "TRADE", "south", None),
        (C, NINTH, "6", TENTH, 120.0, 0.0, 120.0, "BID", "north", 3), (C, TENTH, "5", TENTH, 95.0, 96.0, 95.0, "MARKET", "north", 3)]
    row = found.where("message_id = '3'").first()
    assert (row.ticker, row.price_level, row.price_level_2) == ("ALPHA 2020-1 A", 98.0, 98.0)
    assert (row.comments, row.note_1, row.note_2) == (None, None, None)


def test_history_after_the_job(spark, desk):
    # A trade has no rank, so A's bid of the day before stands for it.
    new = [(A, "1", TENTH, 99.0), (C, "5", TENTH, 95.0)]
    assert _rows(queries.append_history(spark, desk), "cusip", "message_id", "run_date", "px", "is_new") == _ordered(
        [(*row, True) for row in new] + [(A, "90", NINTH, 99.5, False)])
    assert _rows(queries.color_job(spark, desk), "cusip", "seq", "message_id", "run_date", "px") == [
        (A, 0, "1", TENTH, 99.0), (A, 1, "90", NINTH, 99.5), (C, 0, "5", TENTH, 95.0)]


def test_contributors_and_sectors(spark, desk):
    assert _rows(queries.quote_coverage(spark, desk)) == [
        ("north", NINTH, 2, 2, 1.0), ("north", TENTH, 2, 2, 1.0), ("south", NINTH, 1, 1, 1.0), ("south", TENTH, 2, 1, 0.5)]
    assert _rows(queries.winning_contributors(spark, desk), "contributor", "matched_quotes", "days_quoted", "days_won", "win_share") == [
        ("north", 4, 4, 4, 1.0), ("south", 3, 2, 1, 0.5)]
    assert _rows(queries.sector_color_summary(spark, desk)) == [
        ("1.0_Mezz", NINTH, 1, 120.0, None), ("1.0_Mezz", TENTH, 1, 95.0, -25.0),
        ("2.0_Senior", NINTH, 1, 99.0, None), ("2.0_Senior", TENTH, 1, 98.0, -1.0)]
