"""Securities meant by quotes whose identifiers match none exactly."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchelab.operators.identifiers import IDENTIFIERS, match_quotes
from tranchelab.operators.universe import attribute_of

# Characters with the Unicode property Dash: dash punctuation, and four that are symbols.
DASHES = r"[\p{Pd}⁓⁻₋−]"
FOUND_BY = ["cusip", "isin", "embedded", "ticker"]


def cleaned(column: str | Column) -> Column:
    """Text with A-Z for a-z, plain dashes and single inner spaces; null if nothing is left."""
    text = F.translate(column, string.ascii_lowercase, string.ascii_uppercase)
    text = F.regexp_replace(F.regexp_replace(text, DASHES, "-"), r"\p{IsWhite_Space}+", " ")
    return F.nullif(F.btrim(text), F.lit(""))


def _keys(cusip: Column, isin: Column, ticker: Column, own: str, other: str) -> Column:
    """(place in FOUND_BY, key) pairs; ``own`` marks a CUSIP that is looked for in the other side's ISIN."""
    inside = F.when((F.length(isin) == 12) & isin.startswith("US"), F.substring(isin, 3, 9))
    pairs = [(0, cusip), (1, isin), (2, F.concat(F.lit(own), cusip)), (2, F.concat(F.lit(other), inside)), (3, ticker)]
    return F.filter(F.array(*[F.struct(F.lit(place).alias("place"), key.alias("key")) for place, key in pairs]),
                    lambda pair: pair["key"].isNotNull())


def recover_quotes(quotes: DataFrame, aliases: DataFrame, attached: DataFrame) -> DataFrame:
    """The roots that unmatched quotes mean once case, dashes and spaces are cleaned.

    Quotes that ``match_quotes`` matches are left out.  The others mean a root
    by "cusip" or "isin" if theirs equals one of its aliases'; "embedded" if
    one side's CUSIP is the inner part of the other side's US ISIN; "ticker"
    if their full ticker is one of its market tickers, with or without MTGE at
    the end.  Returns quote_id, root and found_by, the first of these that
    holds, once per quote and root.

    Distinct sets of identifiers are matched by equal keys and joined back to
    the quotes, so a bond that is often misspelled costs no more than others.
    """
    name = F.struct(*IDENTIFIERS).alias("name")
    named = quotes.select(*IDENTIFIERS).distinct()
    exact = match_quotes(named, aliases).select(name).distinct()
    missed = named.select(name, *IDENTIFIERS).join(exact, "name", "left_anti")
    parts = [cleaned(c) for c in ("shelf", "series", "class")]
    ticker = F.when(parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(), F.concat_ws(" ", *parts))
    asked = missed.select("name", F.inline(_keys(cleaned("cusip"), cleaned("isin"), ticker, "cusip ", "isin ")))
    nothing = F.lit(None).cast("string")
    known = (aliases.select("root", F.inline(_keys(cleaned("cusip"), cleaned("isin"), nothing, "isin ", "cusip ")))
             .union(attribute_of(attached, "MkTicker", "ticker").select(
                 F.col("sec_id").alias("root"), F.lit(3), F.regexp_replace(cleaned("ticker"), " MTGE$", "")))
             .where(F.col("key").isNotNull()).distinct())
    meant = asked.join(known, ["place", "key"]).groupBy("name", "root").agg(F.min("place").alias("place"))
    return quotes.select("quote_id", name).join(meant, "name").select(
        "quote_id", "root", F.get(F.array(*[F.lit(kind) for kind in FOUND_BY]), F.col("place")).alias("found_by"))
