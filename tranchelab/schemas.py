"""Declared schemas of every table the jobs read or write.

Sources are always read with these schemas and bound by column name, so a
file with a drifted layout fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(text: str) -> T.StructType:
    """A flat schema from "name type, name type, ..." text."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SECURITY_MASTER = _schema(
    "sec_id string, sec_id_type string, sec_type string, sector string, "
    "status string, created_at timestamp_ntz")

INDICATIVE_INFO = _schema(
    "sec_id string, sec_id_type string, field_name string, field_type string, "
    "string_value string, integer_value bigint, float_value double")

ID_MAPPINGS = _schema("orig_id string, duplicate_id string, duplicate_type string")

BOND_INFO = _schema("cusip string, isin string")

INSTRUMENT_IDS = _schema("id_set bigint, id_type string, id_value string, valid string")

DEALER_QUOTES = _schema(
    "quote_id bigint, message_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
    "contributor string, owner string, cusip string, isin string, shelf string, "
    "series string, class string, bias string, confidence int, price_bid double, "
    "price_ask double, spread_bid double, spread_ask double, benchmark string, "
    "wal double, price_level string")

PRICES = _schema(
    "sec_id string, sec_id_type string, batch string, market_date date, "
    "price_bid double, price_ask double")

# The stored quote history: 16 published columns plus seq, the row's
# position within its security in stored order.
COLOR_HISTORY = _schema(
    "message_id string, quote_date date, comments string, note_1 string, "
    "note_2 string, ticker string, cusip string, run_date date, "
    "price_level double, bid double, ask double, price_level_2 double, "
    "px double, bias string, source string, rank int, seq int")

DM_MARKS = _schema(
    "cusip string, mark_date date, new_dm double, analyst string, entered_at timestamp_ntz")

CONTRIBUTORS = _schema("contributor string, firm string, status string, desk string")

TABLES: dict[str, T.StructType] = {
    "security_master": SECURITY_MASTER,
    "indicative_info": INDICATIVE_INFO,
    "id_mappings": ID_MAPPINGS,
    "bond_info": BOND_INFO,
    "instrument_ids": INSTRUMENT_IDS,
    "dealer_quotes": DEALER_QUOTES,
    "prices": PRICES,
    "color_history": COLOR_HISTORY,
    "dm_marks": DM_MARKS,
    "contributors": CONTRIBUTORS,
}

# A published color: the history layout without seq.
PUBLISHED = T.StructType([f for f in COLOR_HISTORY.fields if f.name != "seq"])

HISTORY_COLUMNS = [f.name for f in COLOR_HISTORY.fields]
PUBLISHED_COLUMNS = HISTORY_COLUMNS[:-1]  # history without seq
QUOTE_COLUMNS = [f.name for f in DEALER_QUOTES.fields]
