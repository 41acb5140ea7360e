"""Quote-job steps run over a folder of tables with the standard parameters.

Each function takes ``(spark, folder)`` and returns a DataFrame; the folder
holds one Parquet table per name in ``tranchelab.schemas.TABLES``.  The
``*_SQL`` constants state the same results in plain SQL over those tables
(registered as views under their names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchelab.functions import columns as C
from tranchelab.operators import colors as colors_ops
from tranchelab.operators import history as history_ops
from tranchelab.operators import identifiers, quotes, recovery, revisions, universe as universe_ops
from tranchelab.plans import pricing_day as day
from tranchelab.plans import quote_job as job
from tranchelab.session import materialize, output_folder
from tranchelab.sources.tables import Tables

# ---------------------------------------------------------------------------
# Building blocks of the SQL statements of the results (as_of 2026-04-10, lag_days 7).

UNIVERSE_CTE = """universe AS (
    SELECT sec_id, sec_id_type, sector FROM security_master
    WHERE sec_type = 'CLO' AND status = 'Approved' AND sector IS NOT NULL
      AND sector NOT IN ('All', 'CDO', 'CDO_Flat', 'TruPS', 'CRT'))"""

CLOSURE_CTE = """closure(root, id, id_type) AS (
    SELECT u.sec_id, e.duplicate_id, e.duplicate_type
    FROM universe u JOIN id_mappings e ON e.orig_id = u.sec_id
    UNION
    SELECT c.root, e.duplicate_id, e.duplicate_type
    FROM closure c JOIN id_mappings e ON e.orig_id = c.id)"""

TICKER_RE = "^([A-Za-z0-9]+) ([A-Za-z0-9-]+) ([A-Za-z0-9-]+)$"

PRIORITY_CASE = """CASE bias WHEN 'TRADE' THEN 1 WHEN 'TRADE CONFIRM' THEN 1 WHEN 'BWIC COVER' THEN 2
        WHEN 'BID' THEN 3 WHEN 'MARKET' THEN 3 WHEN 'BUYER' THEN 3 WHEN 'BWIC REO' THEN 5
        WHEN 'BWIC TALK' THEN 5 WHEN 'BWIC' THEN 5 WHEN 'OFFER' THEN 6 WHEN 'VALUATION' THEN 7
        ELSE 10 END"""

RANK_CASE = """CASE nb WHEN 'TRADE CONFIRM' THEN 1 WHEN 'BWIC COVER' THEN 2 WHEN 'BWIC REO' THEN 3
        WHEN 'BID' THEN 3 WHEN 'COLOR' THEN 3 WHEN 'OFFER' THEN 4 WHEN 'BWIC TALK' THEN 5
        WHEN 'VALUATION' THEN 6 END"""

# ---------------------------------------------------------------------------
# The SQL statement of each query's result.

ALIAS_CONFLICTS_SQL = f"""WITH RECURSIVE {UNIVERSE_CTE}, {CLOSURE_CTE},
claims AS (SELECT root, id FROM closure UNION SELECT sec_id, sec_id FROM universe),
shared AS (SELECT id, COUNT(*) AS n_roots FROM claims GROUP BY id HAVING COUNT(*) > 1)
SELECT c.id, c.root, s.n_roots FROM claims c JOIN shared s ON s.id = c.id"""

ELIGIBLE_SECURITIES_SQL = f"WITH {UNIVERSE_CTE} SELECT sec_id, sec_id_type, sector FROM universe"

ATTRIBUTE_TEXT_SQL = """SELECT sec_id, field_name, field_type,
       CASE WHEN field_type = 'String' THEN string_value
            WHEN field_type = 'Integer' THEN CAST(integer_value AS VARCHAR) END AS field_value
FROM indicative_info"""

PARSE_TICKER_SQL = f"""SELECT sec_id, string_value AS ticker,
       NULLIF(regexp_extract(string_value, '{TICKER_RE}', 1), '') AS shelf,
       NULLIF(regexp_extract(string_value, '{TICKER_RE}', 2), '') AS series,
       NULLIF(regexp_extract(string_value, '{TICKER_RE}', 3), '') AS "class"
FROM indicative_info WHERE field_name = 'MkTicker'"""

IDENTIFIER_CLOSURE_SQL = f"WITH RECURSIVE {UNIVERSE_CTE}, {CLOSURE_CTE} SELECT root, id, id_type FROM closure"

QUOTES_IN_WINDOW_SQL = """SELECT * FROM dealer_quotes
WHERE ts >= TIMESTAMP '2026-04-03 00:00:00' AND ts <= TIMESTAMP '2026-04-11 00:00:00'"""

USABLE_QUOTES_SQL = """SELECT * FROM dealer_quotes
WHERE owner IS NOT NULL AND owner <> 'DEMO' AND contributor IS NOT NULL
  AND (price_bid IS NOT NULL OR price_ask IS NOT NULL)
  AND contributor NOT IN (SELECT contributor FROM contributors
                          WHERE status = 'blocked' AND contributor IS NOT NULL)"""

PREPARE_QUOTES_SQL = """SELECT quote_id,
       COALESCE(bias, CASE WHEN price_bid IS NOT NULL THEN 'BID' ELSE 'OFFER' END) AS bias,
       COALESCE(contributor IN (SELECT contributor FROM contributors
                                WHERE status = 'tainted' AND contributor IS NOT NULL), FALSE) AS tainted,
       CAST(ts AS DATE) AS market_date,
       COALESCE(price_bid, price_ask) AS price
FROM dealer_quotes"""

PUBLISH_RANK_SQL = f"""SELECT bias, nb AS normalised, CAST({RANK_CASE} AS INTEGER) AS rank FROM (
    SELECT DISTINCT bias, CASE WHEN bias IN ('MARKET', 'BUYER') THEN 'BID' ELSE bias END AS nb
    FROM (SELECT COALESCE(bias, CASE WHEN price_bid IS NOT NULL THEN 'BID' ELSE 'OFFER' END) AS bias
          FROM dealer_quotes))"""

BIAS_PRIORITY_SQL = f"""SELECT bias, CAST({PRIORITY_CASE} AS INTEGER) AS priority FROM (
    SELECT DISTINCT COALESCE(bias, CASE WHEN price_bid IS NOT NULL THEN 'BID' ELSE 'OFFER' END) AS bias
    FROM dealer_quotes)"""

FORMAT_TICKER_SQL = """SELECT quote_id,
       COALESCE(shelf, '') || ' ' || COALESCE(series, '') || ' ' || COALESCE("class", '') AS ticker
FROM dealer_quotes"""

ID_AS_TEXT_SQL = "SELECT quote_id, CAST(message_id AS VARCHAR) AS message_text FROM dealer_quotes"


# ---------------------------------------------------------------------------
# Queries over a folder of tables.


def eligible_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Approved CLOs outside the excluded sectors."""
    return job.universe(Tables(spark, folder))


def attach_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Universe securities with the four attributes the quote job reads."""
    return job.quote_attributes(Tables(spark, folder))


def attribute_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute row with its value read as text."""
    return universe_ops.attribute_values(Tables(spark, folder).indicative_info).drop("sec_id_type")


def parse_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Stored market tickers split into shelf, series and class."""
    info = Tables(spark, folder).indicative_info.where(F.col("field_name") == "MkTicker")
    shelf, series, cls = C.parse_ticker("string_value")
    return info.select("sec_id", F.col("string_value").alias("ticker"), shelf.alias("shelf"),
                       series.alias("series"), cls.alias("class"))


def identifier_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Ids reachable from every universe security along alias edges."""
    return job.closure(Tables(spark, folder))


def union_self_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Reachable ids plus own ids, as CUSIP and ISIN columns."""
    return job.self_ids(Tables(spark, folder))


def alias_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that more than one universe security claims, one row per claim."""
    t = Tables(spark, folder)
    uni = job.universe(t)
    return identifiers.alias_conflicts(job.closure(t, uni), uni)


def security_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Every alias row a quote can match."""
    return job.aliases(Tables(spark, folder))


def match_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every dealer quote matched to the alias rows it names, one row per pair."""
    t = Tables(spark, folder)
    m = identifiers.match_quotes(t.dealer_quotes, job.aliases(t))
    return m.select("quote_id", "root", "alias_cusip", "alias_isin", "alias_shelf",
                    "alias_series", "alias_class")


def match_quotes_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Each dealer quote resolved to its roots, once per root."""
    t = Tables(spark, folder)
    return identifiers.named_securities(t.dealer_quotes, job.aliases(t))


def quotes_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes of the look-back window ending the day after the run date."""
    return quotes.quotes_in_window(Tables(spark, folder).dealer_quotes, job.AS_OF, job.LAG_DAYS)


def usable_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes left after dropping demo, blocked and priceless ones."""
    t = Tables(spark, folder)
    return quotes.usable_quotes(t.dealer_quotes, t.contributors)


def prepare_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Effective bias, taint flag, market day and single price of every quote."""
    t = Tables(spark, folder)
    return quotes.prepare_quotes(t.dealer_quotes, t.contributors).select(
        "quote_id", "bias", "tainted", "market_date", "price")


def _steps(t: Tables, upto: int, median_mode: str = "exact") -> DataFrame:
    """Candidates after the first ``upto`` selection steps.

    The first three steps judge combinations of what they look at; the
    matched quotes are stored, counted by combination and joined once with
    those that are left.  From the second step on only leading quotes matter,
    so only those are matched.
    """
    steps = [quotes.confidence_filter, quotes.best_bias_filter,
             lambda c: quotes.median_price_filter(c, median_mode)]
    used = quotes.quotes_in_window(t.dealer_quotes, job.AS_OF, job.LAG_DAYS)
    rows = quotes.prepare_quotes(quotes.usable_quotes(used, t.contributors), t.contributors).select(
        *identifiers.IDENTIFIERS, *[c for c in quotes.COMBO if c != "root"], "ts", "quote_id")
    if upto > 1:
        rows = materialize(quotes.leading_quotes(rows), "leading-quotes")
    fields = [*quotes.COMBO, *(["ts"] if upto > 3 else []), "quote_id"]
    rows = materialize(identifiers.match_quotes(rows, job.aliases(t)).select(*fields), "candidates")
    kept = quotes.combinations(rows)
    for step in steps[:upto]:
        kept = step(kept)
    rows = quotes.of_combinations(rows, kept)
    if upto > 3:
        rows = quotes.first_quote_of_day(rows)
    return rows.select("root", "market_date", "quote_id")


def confidence_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates kept by the confidence step."""
    return _steps(Tables(spark, folder), 1)


def best_bias_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates kept by the confidence and quote-kind steps."""
    return _steps(Tables(spark, folder), 2)


def median_price_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates kept by the confidence, quote-kind and exact-median steps."""
    return _steps(Tables(spark, folder), 3)


def median_price_filter_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Like the median step, keeping the lower middle price of an even group."""
    return _steps(Tables(spark, folder), 3, "lower")


def first_quote_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest remaining quote per root and day, after the three filters."""
    return _steps(Tables(spark, folder), 4)


WINNER_COLUMNS = ["root", "market_date", "quote_id", "message_id", "ts", "contributor", "bias",
                  "confidence", "price"]


def daily_winners(spark: SparkSession, folder: str) -> DataFrame:
    """One winning quote per root and market day of the look-back window."""
    return job.winners(Tables(spark, folder)).select(*WINNER_COLUMNS)


def enrich_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Daily winners with rating, currency, ticker and normalised bias."""
    t = Tables(spark, folder)
    uni = job.universe(t)
    attached = job.quote_attributes(t, uni)
    won = quotes.daily_winners(job.contenders(t, alias_rows=job.aliases(t, uni, attached)))
    return colors_ops.enrich_colors(won, attached).select(
        "root", "market_date", "quote_id", "orig_best_rating", "currency", "ticker", "bias")


def _flags(t: Tables) -> DataFrame:
    uni = job.universe(t)
    won = quotes.daily_winners(job.contenders(t, alias_rows=job.aliases(t, uni)))
    return colors_ops.flag_price_outliers(won, uni)


def flag_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Daily winners with their sector and price-outlier flag."""
    return _flags(Tables(spark, folder)).select(
        "root", "market_date", "quote_id", "sector", "price", "rejected")


def accept_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Winners of every root with at least one unrejected winner."""
    return colors_ops.accept_colors(_flags(Tables(spark, folder))).select(
        "root", "market_date", "quote_id")


def accept_colors_per_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Winners that are not themselves price outliers."""
    return colors_ops.accept_colors(_flags(Tables(spark, folder)), "quote").select(
        "root", "market_date", "quote_id")


def daily_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Published colors of the look-back window."""
    return job.daily_colors(Tables(spark, folder))


def order_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Published colors numbered in publication order."""
    return colors_ops.order_colors(job.daily_colors(Tables(spark, folder)))


def best_color_per_security(spark: SparkSession, folder: str) -> DataFrame:
    """One published color per security across the window."""
    return colors_ops.best_color_per_security(job.daily_colors(Tables(spark, folder)))


def quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per contributor and day, how many usable quotes name a universe security."""
    t = Tables(spark, folder)
    usable = materialize(quotes.prepare_quotes(quotes.usable_quotes(t.dealer_quotes, t.contributors),
                                               t.contributors), "usable-quotes")
    matched = identifiers.match_quotes(usable, job.aliases(t)).select("quote_id")
    return colors_ops.quote_coverage(usable, matched)


def winning_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Per contributor, how many of the (root, day)s it quoted in the window it won."""
    t = Tables(spark, folder)
    cands = materialize(job.candidates(t), "window-candidates")
    return colors_ops.winning_contributors(cands, quotes.daily_winners(cands))


def sector_color_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and day, published colors, their median price and median change."""
    t = Tables(spark, folder)
    return colors_ops.sector_color_summary(job.daily_colors(t), job.universe(t))


def late_color_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily winners of any day that quotes arriving after the day's end have changed."""
    rows = materialize(job.contenders(Tables(spark, folder), as_of=None, late=revisions.arrived_late()), "candidates")
    return revisions.late_color_revisions(rows)


def recover_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Securities meant by usable quotes that match none exactly."""
    t = Tables(spark, folder)
    uni = job.universe(t)
    attached = job.quote_attributes(t, uni)
    aliases = materialize(job.aliases(t, uni, attached), "aliases")
    return recovery.recover_quotes(quotes.usable_quotes(t.dealer_quotes, t.contributors), aliases, attached)


def pricing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Colors, sheet and margins of 2026-04-10 in one run."""
    return day.pricing_day(Tables(spark, folder), output_folder(spark, "pricing-day"))


def _new_colors(t: Tables) -> DataFrame:
    return colors_ops.best_color_per_security(job.daily_colors(t))


def drop_stale_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history without rows that today's colors merely repeat."""
    t = Tables(spark, folder)
    return history_ops.drop_stale_history(t.color_history, _new_colors(t), job.KEEP, job.LAG_DAYS)


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """Today's colors in front of the remaining stored history."""
    t = Tables(spark, folder)
    new = materialize(_new_colors(t), "new-colors")
    remaining = history_ops.drop_stale_history(t.color_history, new, job.KEEP, job.LAG_DAYS)
    return history_ops.append_history(new, remaining)


def bias_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Selection priority of every quote kind seen."""
    t = Tables(spark, folder)
    kinds = quotes.prepare_quotes(t.dealer_quotes, t.contributors).select("bias").distinct()
    return kinds.select("bias", C.bias_priority("bias").alias("priority"))


def publish_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised kind and publication rank of every quote kind seen."""
    t = Tables(spark, folder)
    kinds = quotes.prepare_quotes(t.dealer_quotes, t.contributors).select("bias").distinct()
    norm = C.normalize_bias("bias")
    return kinds.select("bias", norm.alias("normalised"), C.publish_rank(norm).alias("rank"))


def format_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Each quote's ticker parts joined for display."""
    q = Tables(spark, folder).dealer_quotes
    return q.select("quote_id", C.format_ticker("shelf", "series", "class").alias("ticker"))


def id_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids as exact decimal text."""
    q = Tables(spark, folder).dealer_quotes
    return q.select("quote_id", C.id_as_text("message_id").alias("message_text"))


def color_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole quote job for 2026-04-10; the new history snapshot read back."""
    t = Tables(spark, folder)
    out = output_folder(spark, "color-job")
    return job.color_job(t, t.color_history, out, job.AS_OF.isoformat(),
                               history_path=t.path("color_history"))


def backfill_color_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history rebuilt by replaying the quote job on 2026-03-16 .. 2026-04-10."""
    t = Tables(spark, folder)
    out = output_folder(spark, "backfill")
    return job.backfill_color_history(t, t.color_history, out, "2026-03-16", "2026-04-10")
