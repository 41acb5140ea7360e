"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Priority used to pick a day's best quote kind; lower wins; any other value is 10.
SELECTION_PRIORITY = {
    "TRADE": 1,
    "TRADE CONFIRM": 1,
    "BWIC COVER": 2,
    "BID": 3,
    "MARKET": 3,
    "BUYER": 3,
    "BWIC REO": 5,
    "BWIC TALK": 5,
    "BWIC": 5,
    "OFFER": 6,
    "VALUATION": 7,
    "COLOR": 10,
}
OTHER_SELECTION_PRIORITY = 10

# Publication rank of a normalised quote kind; lower publishes first; any
# other value (TRADE, BWIC, other spellings) has no rank.
PUBLICATION_RANK = {
    "TRADE CONFIRM": 1,
    "BWIC COVER": 2,
    "BWIC REO": 3,
    "BID": 3,
    "COLOR": 3,
    "OFFER": 4,
    "BWIC TALK": 5,
    "VALUATION": 6,
}

# Quote kinds that publish as a plain bid.
BID_SYNONYMS = ("MARKET", "BUYER")

# A market ticker "SHELF SERIES CLASS": shelf of letters and digits, series
# and class of letters, digits and '-', single spaces, letter case ignored.
TICKER_PATTERN = r"^([A-Za-z0-9]+) ([A-Za-z0-9-]+) ([A-Za-z0-9-]+)\z"

US_DATE = "MM/dd/yyyy"
EU_DATE = "dd/MM/yyyy"
DATE_STYLES = {"US": US_DATE, "EU": EU_DATE}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(c: Column, table: dict, default=None) -> Column:
    expr = None
    for key, value in table.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if default is not None:
        return expr.otherwise(F.lit(default))
    return expr


def attribute_text(field_type, string_value, integer_value) -> Column:
    """Value of an attribute row as text, read from the column its type tag names.

    'String' gives the text value, 'Integer' the integer in decimal digits;
    any other tag (including 'Float', lower case and null) gives null.
    """
    t = _col(field_type)
    return (F.when(t == "String", _col(string_value))
            .when(t == "Integer", _col(integer_value).cast("string")))


def parse_ticker(ticker) -> list[Column]:
    """[shelf, series, class] of a market ticker, or three nulls when it does not parse."""
    t = _col(ticker)
    return [F.nullif(F.regexp_extract(t, TICKER_PATTERN, i), F.lit("")) for i in (1, 2, 3)]


def default_bias(bias, price_bid) -> Column:
    """A missing quote kind becomes BID when the quote has a bid, else OFFER."""
    return F.coalesce(_col(bias),
                      F.when(_col(price_bid).isNotNull(), F.lit("BID")).otherwise(F.lit("OFFER")))


def quote_price(price_bid, price_ask) -> Column:
    """The single price of a quote: the bid, else the ask."""
    return F.coalesce(_col(price_bid), _col(price_ask))


def format_ticker(shelf, series, cls) -> Column:
    """Ticker parts joined by single spaces; a null part counts as empty."""
    return F.concat(F.coalesce(_col(shelf), F.lit("")), F.lit(" "),
                    F.coalesce(_col(series), F.lit("")), F.lit(" "),
                    F.coalesce(_col(cls), F.lit("")))


def market_day(ts) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(_col(ts))


def bias_priority(bias) -> Column:
    """Selection priority of a quote kind (exact, case-sensitive)."""
    return _lookup(_col(bias), SELECTION_PRIORITY, OTHER_SELECTION_PRIORITY).cast("int")


def normalize_bias(bias) -> Column:
    """MARKET and BUYER publish as BID; other kinds are unchanged."""
    b = _col(bias)
    return F.when(b.isin(*BID_SYNONYMS), F.lit("BID")).otherwise(b)


def publish_rank(normalized_bias) -> Column:
    """Publication rank of a normalised quote kind, null when it has none."""
    return _lookup(_col(normalized_bias), PUBLICATION_RANK).cast("int")


def id_as_text(message_id) -> Column:
    """A 64-bit id as plain decimal digits."""
    return _col(message_id).cast("long").cast("string")


def id_as_number(message_text) -> Column:
    """Numeric value of an id kept as text (tabs and spaces ignored) for ordering."""
    return F.trim(F.regexp_replace(_col(message_text), r"\s", "")).try_cast("decimal(38,0)")


def manager_tier(tier_label) -> Column:
    """The collateral manager tier as a number: the label's last character when it is a digit."""
    last = F.substring(_col(tier_label), -1, 1)
    return F.when(last.rlike("^[0-9]$"), last.cast("double"))


def format_regional_date(d, style: str) -> Column:
    """A date as text in US (MM/dd/yyyy) or EU (dd/MM/yyyy) order."""
    return F.date_format(_col(d), DATE_STYLES[style])


def parse_regional_date(text, style: str) -> Column:
    """Parse US or EU date text strictly; text not valid in that style gives null."""
    return F.try_to_timestamp(_col(text), F.lit(DATE_STYLES[style])).cast("date")


# A Sunday; business days are counted from the Monday after it.
BUSINESS_DAY_EPOCH = "1970-01-04"


def business_day_number(d) -> Column:
    """Number of Monday-to-Friday days from the epoch Sunday up to ``d`` (inclusive).

    The difference of two such numbers is the count of business days in
    (earlier, later], with no per-row date ranges.
    """
    n = F.datediff(_col(d), F.lit(BUSINESS_DAY_EPOCH).cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))
