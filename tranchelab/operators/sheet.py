"""The pricing sheet: evaluated prices widened with attributes, tickers and colors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICED_SECTORS = ("2.0_Senior", "2.0_Mezz", "1.0_Mezz")

# Wide attribute columns: (column, stored field_name, value column read).
# OCTest and OCCushion read the stored (misspelt) long names.
PIVOT_SPEC = [
    ("MkTicker", "MkTicker", "string_value"),
    ("Currency", "Currency", "string_value"),
    ("DealType", "DealType", "string_value"),
    ("CollateralManager", "CollateralManager", "string_value"),
    ("CollateralManagerTier", "CollateralManagerTier", "string_value"),
    ("CollateralType", "CollateralType", "string_value"),
    ("CurrentMoodysRating", "CurrentMoodysRating", "string_value"),
    ("CurrentSPRating", "CurrentSPRating", "string_value"),
    ("OriginalSPRating", "OriginalSPRating", "string_value"),
    ("DealName", "DealName", "string_value"),
    ("TrancheName", "TrancheName", "string_value"),
    ("TrancheType", "TrancheType", "string_value"),
    ("FloaterIndex", "FloaterIndex", "string_value"),
    ("InterestType", "InterestType", "string_value"),
    ("VolckerCompliant", "VolckerCompliant", "string_value"),
    ("OCTest", "OvercollaterizationTest", "string_value"),
    ("DealComments", "DealComments", "string_value"),
    ("Issuer", "Issuer", "string_value"),
    ("OriginalBestRatingScore", "OriginalBestRatingScore", "integer_value"),
    ("ReinvEndDate", "ReinvEndDate", "integer_value"),
    ("CallDate", "CallDate", "integer_value"),
    ("Vintage", "Vintage", "integer_value"),
    ("AssetCount", "AssetCount", "integer_value"),
    ("TotalLoanCount", "TotalLoanCount", "integer_value"),
    ("PaymentPeriod", "PaymentPeriod", "integer_value"),
    ("TrancheRank", "TrancheRank", "integer_value"),
    ("LiquidityScore", "LiquidityScore", "integer_value"),
    ("AverageLife", "AverageLife", "float_value"),
    ("FloaterMargin", "FloaterMargin", "float_value"),
    ("MarketValueOC", "MarketValueOC", "float_value"),
    ("Coupon", "Coupon", "float_value"),
    ("CurrentTrancheBalance", "CurrentTrancheBalance", "float_value"),
    ("OriginalTrancheBalance", "OriginalTrancheBalance", "float_value"),
    ("TrancheFactor", "TrancheFactor", "float_value"),
    ("PercentCCC", "PercentCCC", "float_value"),
    ("PercentInDefault", "PercentInDefault", "float_value"),
    ("MoodysWarfCurrent", "MoodysWarfCurrent", "float_value"),
    ("ReportedCurrentWAS", "ReportedCurrentWAS", "float_value"),
    ("OCCushion", "OvercollaterizationTestCusion", "float_value"),
    ("EquityPrice", "EquityPrice", "float_value"),
    ("Subordination", "Subordination", "float_value"),
    ("WeightedAvgPrice", "WeightedAvgPrice", "float_value"),
    ("LeveragedRatio", "LeveragedRatio", "float_value"),
]

# Every attribute the wide sheet can carry, by the value column it reads:
# (column, stored field_name, value column).  Misspelt stored names and the
# shorter column names some of them get are as stored.
FLOAT_ATTRIBUTES = [
    "AccumUnrealizedWritedown", "AverageLife", "CapitalEquipment", "CCCAmount", "Coupon",
    "CoverageRatio", "CovLiteBalance", "CovLiteBalancePercent", "CurrentCollatBalance",
    "CurrentTrancheBalance", "EquityBalance", "EquityPrice", "FinalNAV", "FitchWarfCurrent",
    "FitchWarfLimit", "FloaterCap", "FloaterFloor", "FloaterMargin", "FloaterMultiplier",
    "ForestProducts", "IncentiveMgmtFeeCurrPaid", "InterestCollectionAccount",
    "IO_EquityBalance", "LeveragedRatio", "LoansSubTypeBalancePercent", "MarketValue",
    "MarketValueOC", "MLPEvaluatedCoveragePercent", "MoodysWarfCurrent", "MoodysWarfLimit",
    "MVCollateral", "NAVRatio", "NoCountryListed", "NotReportedIndustry",
    "OriginalTrancheBalance", "PercentCCC", "PercentCCCLimit", "PercentInDefault",
    "PercentPerforming", "PercentStructured", "PrincipalCollectionAccount", "REIT",
    "ReportedCurrentWAC", "ReportedCurrentWAS", "Retail", "SecondLienBalance",
    "SecondLienBalancePercent", "SeniorSecuredBalance", "SeniorSecuredPercent",
    "ServicesBusiness", "ServicesConsumer", "ShortFall", "StructuredFinanceObligation",
    "Subordination", "TotalContributedBalance", "TotalLiability", "TrancheFactor",
    "WeightedAvgLiability", ("Below70", "AssetContributedBalanceWithBelow70Price"),
    ("OCCushion", "OvercollaterizationTestCusion"), ("IDCushion", "InterestDiversionTestCusion"),
    "WeightedAvgPrice",
]
INTEGER_ATTRIBUTES = [
    "AssetCount", "AssetCountWithAvailablePrice", "AssetCountWithNoAvailablePrice", "CallDate",
    "LastPaymentDate", "LiquidityScore", "LoanCoverageCount", "MonthTillNextPayment",
    "OriginalBestRatingScore", "OriginalFitchScore", "OriginalMoodysScore", "OriginalSPScore",
    "OriginalWorstRatingScore", "PaymentPeriod", "ReinvEndDate", "RelativeLiquidityScore",
    "TotalLoanCount", "Vintage", "TrancheRank",
]
STRING_ATTRIBUTES = [
    "CollateralManager", "CollateralManagerTier", "CollateralType", "Currency",
    "CurrentFitchRating", "CurrentMoodysRating", "CurrentSPRating", "Cusip", "DealName",
    "DealType", "FloaterIndex", "Insurer", "InterestType", "IsCallImpacted", "Issuer",
    "IssuerDate", "MkTicker", "OptionRedemption", "OriginalFitchRating", "OriginalMoodysRating",
    "OriginalSPRating", "PrincipalType", "ReinvestmentComponent", "RiskRetention",
    "TrancheCurrency", "TrancheName", "TrancheOrder", "TrancheType", "VolckerCompliant",
    ("OCTest", "OvercollaterizationTest"), ("ICTest", "InterestCoverageTest"),
    ("IDTest", "InterestDiversionTest"),
    ("HighestFailIC", "HighestClassFailingInterestCoverageTest"),
    ("HighestFailOC", "HighestClassFailingOvercollaterizationTest"),
    ("HighestFailOCCushion", "HighestClassFailingOvercollaterizationTestCusion"),
]


def _spec(names, value_column):
    out = []
    for entry in names:
        column, field = entry if isinstance(entry, tuple) else (entry, entry)
        out.append((column, field, value_column))
    return out


ALL_ATTRIBUTES_SPEC = (_spec(FLOAT_ATTRIBUTES, "float_value")
                       + _spec(INTEGER_ATTRIBUTES, "integer_value")
                       + _spec(STRING_ATTRIBUTES, "string_value"))

# Sheet columns taken from the pivot: (sheet column, pivot column).
SHEET_ATTRIBUTES = [
    ("wal", "AverageLife"),
    ("floater_margin", "FloaterMargin"),
    ("mvoc", "MarketValueOC"),
    ("tier", "CollateralManagerTier"),
    ("reinv_end", "ReinvEndDate"),
    ("currency", "Currency"),
    ("deal_name", "DealName"),
]

SHEET_COLUMNS = [
    "sec_id", "sec_id_type", "sector", "batch", "market_date", "price_bid", "price_ask",
    "ticker", "wal", "floater_margin", "mvoc", "tier", "reinv_end", "currency", "deal_name",
    "comments", "new_bid_price", "diff", "bias", "quote_date", "message_id", "source",
    "last_color", "last_bias", "last_date", "new_dm",
]

# Every attribute by its stored name and by its column name.
ATTRIBUTES = {name: entry for entry in PIVOT_SPEC + ALL_ATTRIBUTES_SPEC for name in entry[:2]}


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def price_snapshot(prices: DataFrame, security_master: DataFrame, batch: str, market_date,
                   sectors=PRICED_SECTORS, sec_type: str = "CLO",
                   status: str = "Approved") -> DataFrame:
    """One batch's prices on one date for approved CLOs in ``sectors``.

    Prices join the master on sec_id and sec_id_type, so a price row whose
    id type disagrees with the master is dropped.  ``sectors`` may be one
    sector or a list.
    """
    if isinstance(sectors, str):
        sectors = [sectors]
    approved = (security_master
                .where((F.col("sec_type") == sec_type) & (F.col("status") == status)
                       & F.col("sector").isin(*sectors))
                .select("sec_id", "sec_id_type", "sector"))
    day = prices.where((F.col("batch") == batch) & (F.col("market_date") == F.lit(_day(market_date))))
    return (day.join(approved, ["sec_id", "sec_id_type"])
            .select("sec_id", "sec_id_type", "sector", "batch", "market_date",
                    "price_bid", "price_ask"))


def pivot_attributes(indicative_info: DataFrame, spec=PIVOT_SPEC,
                     keep_all_ids: bool = True) -> DataFrame:
    """Attribute rows to one wide row per sec_id, one typed column per spec entry.

    Each column is the maximum (strings by code point) of the value column
    its spec names over the sec_id's rows with that field_name; nulls are
    skipped and field_type is ignored.  A single grouped aggregate with
    conditional maxima computes every column in one shuffle, with map-side
    partial aggregation.  With ``keep_all_ids=False`` rows of other
    attributes are filtered out first, which is cheaper when only ids that
    have some listed attribute matter.
    """
    names = sorted({field for _, field, _ in spec})
    src = indicative_info if keep_all_ids else indicative_info.where(F.col("field_name").isin(*names))
    aggs = [F.max(F.when(F.col("field_name") == field, F.col(value))).alias(col)
            for col, field, value in spec]
    return src.groupBy("sec_id").agg(*aggs)


def ticker_crosswalk(instrument_ids: DataFrame, securities: DataFrame | None = None) -> DataFrame:
    """Every valid CUSIP or ISIN paired with every valid market ticker of the same id set.

    With ``securities`` (distinct ``sec_id``) only their ids are paired, so
    the tickers of all other sets are never joined.
    """
    valid = instrument_ids.where(F.col("valid") == "Y")
    ids = valid.where(F.col("id_type").isin("CUSIP", "ISIN")).select(
        "id_set", F.col("id_value").alias("id"))
    if securities is not None:
        ids = ids.join(securities.select(F.col("sec_id").alias("id")), "id", "left_semi")
    tickers = valid.where(F.col("id_type") == "BLOOMBERG_TICKER").select(
        "id_set", F.col("id_value").alias("ticker"))
    return ids.join(tickers, "id_set").select("id", "ticker")


def enrich_prices(snapshot: DataFrame, indicative_info: DataFrame, instrument_ids: DataFrame,
                  attributes=SHEET_ATTRIBUTES) -> DataFrame:
    """Attach pivoted attributes (by sec_id) and market tickers (one row per ticker).

    Only the snapshot's securities and the wanted attributes are pivoted, and
    only those securities' ids are paired with tickers: semi joins prune both
    tables first.
    ``attributes`` are (column, attribute) pairs; it may be empty.
    """
    ids = snapshot.select("sec_id").distinct()
    tickers = ticker_crosswalk(instrument_ids, ids).withColumnRenamed("id", "sec_id")
    if attributes:
        spec = [(column, *ATTRIBUTES[name][1:]) for column, name in attributes]
        info = indicative_info.join(ids, "sec_id", "left_semi")
        snapshot = snapshot.join(pivot_attributes(info, spec, keep_all_ids=False), "sec_id", "left")
    return snapshot.join(tickers, "sec_id", "left")


def attach_colors(sheet: DataFrame, current: DataFrame, previous: DataFrame) -> DataFrame:
    """Left-join each security's current and previous stored colors by cusip."""
    cur = current.withColumnRenamed("cusip", "_cur_cusip")
    prev = previous.withColumnRenamed("cusip", "_prev_cusip")
    return (sheet
            .join(cur, F.col("_cur_cusip") == F.col("sec_id"), "left")
            .join(prev, F.col("_prev_cusip") == F.col("sec_id"), "left")
            .drop("_cur_cusip", "_prev_cusip"))


def implied_bid(sheet: DataFrame, out: str = "implied_bid") -> DataFrame:
    """The bid an OFFER color implies: color - model ask + model bid; other kinds unchanged."""
    value = F.when(F.col("bias") == "OFFER",
                   F.col("new_bid_price") - F.col("price_ask") + F.col("price_bid")) \
        .otherwise(F.col("new_bid_price"))
    return sheet.withColumn(out, value)


def price_difference(sheet: DataFrame, implied: str = "implied_bid") -> DataFrame:
    """diff = model bid - implied bid, plus an empty new_dm for the analyst's margin."""
    return (sheet.withColumn("diff", F.col("price_bid") - F.col(implied))
            .withColumn("new_dm", F.lit(None).cast("double")))


def conform_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position to ``names``; a different count is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def project_fields(df: DataFrame, wanted: list[str], field_map: dict[str, str]) -> DataFrame:
    """Columns named by display name, in ``wanted`` order.

    A display name found in ``field_map`` is computed from its SQL
    expression; any other name must already be a column of ``df``.
    """
    cols = []
    for name in wanted:
        if name in field_map:
            cols.append(F.expr(field_map[name]).alias(name))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            raise KeyError(f"no column or expression for {name!r}")
    return df.select(*cols)
