"""History and pricing-sheet steps run over a folder of tables with the standard parameters.

Each function takes ``(spark, folder)``.  Functions that write do so under
the session's shared work folder (``spark.checkpoint.dir``) and return the
rows read back.  ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchelab.functions import columns as C
from tranchelab.operators import comparables
from tranchelab.operators import history as history_ops
from tranchelab.operators import sheet as sheet_ops
from tranchelab.plans import quote_job, sheet_job
from tranchelab.session import materialize, output_folder
from tranchelab.sources import snapshots
from tranchelab.sources.tables import Tables

HISTORY_DEPTH_SQL = "SELECT cusip, COUNT(*) AS rows FROM color_history GROUP BY cusip"

RETAIN_HISTORY_SQL = """SELECT * EXCLUDE (seq, rn), CAST(rn - 1 AS INTEGER) AS seq FROM (
    SELECT h.*, ROW_NUMBER() OVER (PARTITION BY cusip ORDER BY run_date DESC NULLS LAST,
           rank ASC NULLS LAST, quote_date DESC NULLS LAST, seq ASC) AS rn
    FROM color_history h)
WHERE rn <= 3"""

ORDER_HISTORY_SQL = """SELECT ROW_NUMBER() OVER (ORDER BY run_date DESC NULLS LAST, rank ASC NULLS LAST,
           quote_date DESC NULLS LAST, cusip, seq) AS position,
       cusip, seq, run_date, rank, quote_date, px
FROM color_history"""

CURRENT_COLOR_SQL = """SELECT cusip, comments, px AS new_bid_price, message_id, bias, source,
       run_date AS quote_date
FROM (SELECT h.*, ROW_NUMBER() OVER (PARTITION BY cusip ORDER BY seq) AS rn
      FROM color_history h WHERE run_date = DATE '2026-04-10')
WHERE rn = 1"""

PREVIOUS_COLOR_SQL = """SELECT cusip, px AS last_color, bias AS last_bias, run_date AS last_date
FROM (SELECT h.*, ROW_NUMBER() OVER (PARTITION BY cusip ORDER BY seq) AS rn
      FROM color_history h WHERE run_date IS NULL OR run_date <> DATE '2026-04-10')
WHERE rn = 1"""

PREVIOUS_COLOR_STRICT_SQL = """SELECT cusip, px AS last_color, bias AS last_bias, run_date AS last_date
FROM (SELECT h.*, ROW_NUMBER() OVER (PARTITION BY cusip ORDER BY seq) AS rn
      FROM color_history h WHERE run_date < DATE '2026-04-10')
WHERE rn = 1"""

REGIONAL_DATE_SQL = """SELECT cusip, seq, run_date, strftime(run_date, '%m/%d/%Y') AS us,
       strftime(run_date, '%d/%m/%Y') AS eu, run_date AS us_back, run_date AS eu_back
FROM color_history"""

CONFORM_COLUMNS_SQL = """SELECT message_id AS msg_id, quote_date AS date1, comments AS comment,
       note_1 AS note1, note_2 AS note2, ticker, cusip, run_date AS date2, price_level, bid, ask,
       price_level_2 AS price_level2, px, bias, source, rank, seq
FROM color_history"""

WRITE_HISTORY_SNAPSHOT_SQL = "SELECT * FROM color_history"

SNAPSHOT_CTE = """snap AS (
    SELECT p.sec_id, p.sec_id_type, m.sector, p.batch, p.market_date, p.price_bid, p.price_ask
    FROM prices p JOIN security_master m ON m.sec_id = p.sec_id AND m.sec_id_type = p.sec_id_type
    WHERE p.batch = 'NY_EOD' AND p.market_date = DATE '2026-04-10' AND m.sec_type = 'CLO'
      AND m.status = 'Approved' AND m.sector IN ('2.0_Senior', '2.0_Mezz', '1.0_Mezz'))"""

CROSSWALK_CTE = """crosswalk AS (
    SELECT a.id_value AS id, b.id_value AS ticker
    FROM instrument_ids a JOIN instrument_ids b ON a.id_set = b.id_set
    WHERE a.id_type IN ('CUSIP', 'ISIN') AND b.id_type = 'BLOOMBERG_TICKER'
      AND a.valid = 'Y' AND b.valid = 'Y')"""

PIVOT_COLUMNS_SQL = ",\n".join(
    f"    MAX(CASE WHEN field_name = '{field}' THEN {value} END) AS \"{col}\""
    for col, field, value in sheet_ops.PIVOT_SPEC)

PIVOT_CTE = f"""wide_attrs AS (
    SELECT sec_id,
{PIVOT_COLUMNS_SQL}
    FROM indicative_info GROUP BY sec_id)"""

COLORS_CTE = """cur AS (
    SELECT cusip, comments, px AS new_bid_price, message_id, bias, source, run_date AS quote_date
    FROM (SELECT h.*, ROW_NUMBER() OVER (PARTITION BY cusip ORDER BY seq) AS rn
          FROM color_history h WHERE run_date = DATE '2026-04-10') WHERE rn = 1),
prev AS (
    SELECT cusip, px AS last_color, bias AS last_bias, run_date AS last_date
    FROM (SELECT h.*, ROW_NUMBER() OVER (PARTITION BY cusip ORDER BY seq) AS rn
          FROM color_history h WHERE run_date IS NULL OR run_date <> DATE '2026-04-10') WHERE rn = 1),
attached AS (
    SELECT s.sec_id, s.batch, s.price_bid, s.price_ask, c.comments, c.new_bid_price, c.message_id,
           c.bias, c.source, c.quote_date, p.last_color, p.last_bias, p.last_date
    FROM snap s LEFT JOIN cur c ON c.cusip = s.sec_id LEFT JOIN prev p ON p.cusip = s.sec_id),
implied AS (
    SELECT sec_id, bias, new_bid_price, price_bid, price_ask,
           CASE WHEN bias = 'OFFER' THEN new_bid_price - price_ask + price_bid
                ELSE new_bid_price END AS implied_bid
    FROM attached)"""

SHEET_CTE = """sheet AS (
    SELECT s.sec_id, s.sec_id_type, s.sector, s.batch, s.market_date, s.price_bid, s.price_ask,
           x.ticker, v."AverageLife" AS wal, v."FloaterMargin" AS floater_margin,
           v."MarketValueOC" AS mvoc, v."CollateralManagerTier" AS tier,
           v."ReinvEndDate" AS reinv_end, v."Currency" AS currency, v."DealName" AS deal_name,
           c.comments,
           CASE WHEN c.bias = 'OFFER' THEN c.new_bid_price - s.price_ask + s.price_bid
                ELSE c.new_bid_price END AS new_bid_price,
           s.price_bid - CASE WHEN c.bias = 'OFFER' THEN c.new_bid_price - s.price_ask + s.price_bid
                              ELSE c.new_bid_price END AS diff,
           c.bias, c.quote_date, c.message_id, c.source, p.last_color, p.last_bias, p.last_date,
           CAST(NULL AS DOUBLE) AS new_dm
    FROM snap s
    LEFT JOIN wide_attrs v ON v.sec_id = s.sec_id
    LEFT JOIN crosswalk x ON x.id = s.sec_id
    LEFT JOIN cur c ON c.cusip = s.sec_id
    LEFT JOIN prev p ON p.cusip = s.sec_id)"""

SHEET_CTES = ",\n".join([SNAPSHOT_CTE, CROSSWALK_CTE, PIVOT_CTE, COLORS_CTE, SHEET_CTE])

PRICE_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE} SELECT * FROM snap"
WRITE_RESULT_SQL = PRICE_SNAPSHOT_SQL
PIVOT_ATTRIBUTES_SQL = f"WITH {PIVOT_CTE} SELECT * FROM wide_attrs"
TICKER_CROSSWALK_SQL = f"WITH {CROSSWALK_CTE} SELECT * FROM crosswalk"
ENRICH_PRICES_SQL = f"""WITH {SNAPSHOT_CTE}, {CROSSWALK_CTE}, {PIVOT_CTE}
SELECT s.*, x.ticker, v."AverageLife", v."FloaterMargin", v."MarketValueOC",
       v."CollateralManagerTier", v."ReinvEndDate", v."Currency", v."DealName"
FROM snap s LEFT JOIN wide_attrs v ON v.sec_id = s.sec_id LEFT JOIN crosswalk x ON x.id = s.sec_id"""
ATTACH_COLORS_SQL = f"WITH {SHEET_CTES} SELECT * FROM attached"
IMPLIED_BID_SQL = f"WITH {SHEET_CTES} SELECT * FROM implied"
PRICE_DIFFERENCE_SQL = f"""WITH {SHEET_CTES}
SELECT sec_id, price_bid, implied_bid, price_bid - implied_bid AS diff, CAST(NULL AS DOUBLE) AS new_dm
FROM implied"""
COLOR_CHANGES_SQL = f"""WITH {SHEET_CTES}
SELECT sec_id, new_bid_price AS current_px, last_color AS previous_px,
       new_bid_price - last_color AS change, quote_date AS current_date,
       last_date AS previous_date, quote_date - last_date AS days_apart
FROM attached""".replace("run_date IS NULL OR run_date <> DATE", "run_date < DATE")

STALE_COLORS_SQL = f"""WITH {SNAPSHOT_CTE},
last AS (SELECT cusip, MAX(run_date) AS last_run_date FROM color_history
         WHERE run_date <= DATE '2026-04-10' GROUP BY cusip),
aged AS (
    SELECT i.sec_id, l.last_run_date,
           CASE WHEN l.last_run_date IS NOT NULL THEN
               (SELECT COUNT(*) FROM range(l.last_run_date + 1, DATE '2026-04-11', INTERVAL 1 DAY) d(day)
                WHERE isodow(d.day) < 6) END AS business_days
    FROM (SELECT DISTINCT sec_id FROM snap) i LEFT JOIN last l ON l.cusip = i.sec_id)
SELECT sec_id, last_run_date, CAST(business_days AS INTEGER) AS business_days
FROM aged WHERE last_run_date IS NULL OR business_days > 5"""

PRICING_SHEET_JOB_SQL = f"WITH {SHEET_CTES} SELECT * FROM sheet"


def history_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history rows per security."""
    return history_ops.history_depth(Tables(spark, folder).color_history)


def retain_history(spark: SparkSession, folder: str) -> DataFrame:
    """The first three stored colors per security in history order."""
    return history_ops.retain_history(Tables(spark, folder).color_history, quote_job.KEEP)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored color numbered in display order."""
    return history_ops.order_history(Tables(spark, folder).color_history)


def current_color(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's stored color of the sheet's market date."""
    return history_ops.current_color(Tables(spark, folder).color_history, sheet_job.MARKET_DATE)


def previous_color(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's first stored color from any other run date."""
    return history_ops.previous_color(Tables(spark, folder).color_history, sheet_job.MARKET_DATE)


def previous_color_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's first stored color from an earlier run date."""
    return history_ops.previous_color(Tables(spark, folder).color_history, sheet_job.MARKET_DATE,
                                      strict=True)


def regional_date(spark: SparkSession, folder: str) -> DataFrame:
    """Run dates formatted in US and EU order and parsed back."""
    h = Tables(spark, folder).color_history
    us = C.format_regional_date("run_date", "US")
    eu = C.format_regional_date("run_date", "EU")
    return h.select("cusip", "seq", "run_date", us.alias("us"), eu.alias("eu"),
                    C.parse_regional_date(us, "US").alias("us_back"),
                    C.parse_regional_date(eu, "EU").alias("eu_back"))


CONFORMED_HISTORY = ["msg_id", "date1", "comment", "note1", "note2", "ticker", "cusip", "date2",
                     "price_level", "bid", "ask", "price_level2", "px", "bias", "source", "rank",
                     "seq"]


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The history renamed by position to the conformed layout."""
    return sheet_ops.conform_columns(Tables(spark, folder).color_history, CONFORMED_HISTORY)


def write_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The history stored as the snapshot of run 2026-04-10 and read back."""
    root = output_folder(spark, "history-snapshots")
    snapshots.write_history_snapshot(Tables(spark, folder).color_history, root, "2026-04-10")
    return snapshots.read_history_snapshot(spark, root, "2026-04-10")


def price_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """NY_EOD prices of 2026-04-10 for approved CLOs in the priced sectors."""
    return sheet_job.snapshot(Tables(spark, folder))


def pivot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """One wide attribute row per security."""
    return sheet_ops.pivot_attributes(Tables(spark, folder).indicative_info)


def ticker_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Valid CUSIPs and ISINs paired with the valid tickers of their id set."""
    return sheet_ops.ticker_crosswalk(Tables(spark, folder).instrument_ids)


ENRICH_ATTRIBUTES = [(c, c) for c in ("AverageLife", "FloaterMargin", "MarketValueOC",
                                      "CollateralManagerTier", "ReinvEndDate", "Currency",
                                      "DealName")]


def enrich_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price snapshot with pivoted attributes and tickers."""
    t = Tables(spark, folder)
    out = sheet_ops.enrich_prices(sheet_job.snapshot(t), t.indicative_info, t.instrument_ids,
                                  ENRICH_ATTRIBUTES)
    return out.select("sec_id", "sec_id_type", "sector", "batch", "market_date", "price_bid",
                      "price_ask", "ticker", *[c for c, _ in ENRICH_ATTRIBUTES])


ATTACHED_COLUMNS = ["sec_id", "batch", "price_bid", "price_ask", "comments", "new_bid_price",
                    "message_id", "bias", "source", "quote_date", "last_color", "last_bias",
                    "last_date"]


def _attached(t: Tables) -> DataFrame:
    return sheet_job.sheet_colors(sheet_job.snapshot(t), t.color_history)


def attach_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Priced securities with their current and previous stored colors."""
    return _attached(Tables(spark, folder)).select(*ATTACHED_COLUMNS)


def implied_bid(spark: SparkSession, folder: str) -> DataFrame:
    """The bid implied by each security's current color."""
    return sheet_ops.implied_bid(_attached(Tables(spark, folder))).select(
        "sec_id", "bias", "new_bid_price", "price_bid", "price_ask", "implied_bid")


def price_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Model bid minus implied bid, with an empty margin column."""
    out = sheet_ops.price_difference(sheet_ops.implied_bid(_attached(Tables(spark, folder))))
    return out.select("sec_id", "price_bid", "implied_bid", "diff", "new_dm")


def write_result(spark: SparkSession, folder: str) -> DataFrame:
    """The price snapshot written as a result folder (replacing it) and read back."""
    t = Tables(spark, folder)
    snap = sheet_job.snapshot(t)
    path = output_folder(spark, "price-snapshot-result")
    snapshots.write_result(snap, path, "parquet")
    return snapshots.read_result(spark, path, snap.schema, "parquet")


def pricing_sheet_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sheet job with the standard parameters, written and read back."""
    t = Tables(spark, folder)
    return sheet_job.pricing_sheet_job(t, output_folder(spark, "pricing-sheet"))


# The analysts' sheet: (column, field of the pricing sheet or stored attribute).
ANALYST_SHEET = [
    ("deal", "DealName"), ("tranche", "TrancheName"), ("sec_id", "sec_id"), ("sector", "sector"),
    ("ticker", "ticker"), ("manager", "CollateralManager"), ("moodys", "CurrentMoodysRating"),
    ("vintage", "Vintage"), ("call_date", "CallDate"), ("coupon", "Coupon"),
    ("balance", "CurrentTrancheBalance"), ("ccc_percent", "PercentCCC"), ("warf", "MoodysWarfCurrent"),
    ("oc_test", "OvercollaterizationTest"), ("oc_cushion", "OvercollaterizationTestCusion"),
    ("second_lien", "SecondLienBalance"), ("below_70", "AssetContributedBalanceWithBelow70Price"),
    ("price_bid", "price_bid"), ("price_ask", "price_ask"), ("new_bid_price", "new_bid_price"),
    ("diff", "diff"), ("bias", "bias"), ("last_color", "last_color"), ("last_date", "last_date"),
    ("new_dm", "new_dm"),
]


def custom_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The sheet with the analysts' own choice of columns, written and read back."""
    return sheet_job.custom_sheet_job(Tables(spark, folder), output_folder(spark, "custom-sheet"), ANALYST_SHEET)


# Figures that analysts derive from the sheet: (column, expression).
DERIVED_FIGURES = [
    ("sec_id", "sec_id"), ("ticker", "ticker"), ("tranche", "DealName || ' ' || TrancheName"),
    ("mid", "(price_bid + price_ask) / 2"),
    ("factor", "CurrentTrancheBalance / nullif(OriginalTrancheBalance, 0)"),
    ("margin_bp", "100 * FloaterMargin"), ("move", "price_bid - last_color"),
    ("oc_fails", "OvercollaterizationTestCusion < 0"),
]


def calculated_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The sheet with figures calculated from prices, colors and attributes, written and read back."""
    return sheet_job.calculated_sheet_job(Tables(spark, folder), output_folder(spark, "calculated-sheet"), DERIVED_FIGURES)


def color_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For each priced security, its current stored color against the previous one."""
    t = Tables(spark, folder)
    a = sheet_job.sheet_colors(sheet_job.snapshot(t), t.color_history, strict=True)
    return a.select(
        "sec_id", F.col("new_bid_price").alias("current_px"),
        F.col("last_color").alias("previous_px"),
        (F.col("new_bid_price") - F.col("last_color")).alias("change"),
        F.col("quote_date").alias("current_date"), F.col("last_date").alias("previous_date"),
        F.datediff("quote_date", "last_date").alias("days_apart"))


def stale_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Priced securities whose latest stored color is over five business days old, or missing."""
    t = Tables(spark, folder)
    return history_ops.stale_colors(sheet_job.snapshot(t), t.color_history, sheet_job.MARKET_DATE)


def quoted_comparables(spark: SparkSession, folder: str) -> DataFrame:
    """For every priced security without a color on the day, its five most similar quoted peers."""
    t = Tables(spark, folder)
    traits = materialize(comparables.security_traits(sheet_job.snapshot(t), t.indicative_info), "traits")
    colors = history_ops.current_color(t.color_history, sheet_job.MARKET_DATE)
    return comparables.quoted_comparables(traits, colors)
