"""The security universe and its attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.functions import columns as C

# Pricing sectors the jobs never price.
EXCLUDED_SECTORS = ("All", "CDO", "CDO_Flat", "TruPS", "CRT")

# Attributes the quote job reads for each security.
QUOTE_ATTRIBUTES = ("DealType", "Currency", "OriginalBestRatingScore", "MkTicker")


def eligible_securities(security_master: DataFrame, sec_type: str = "CLO",
                        status: str = "Approved",
                        excluded=EXCLUDED_SECTORS) -> DataFrame:
    """Approved CLOs outside the excluded sectors (exact, case-sensitive tests).

    A null sector, type or status never qualifies.
    """
    return (security_master
            .where((F.col("sec_type") == sec_type) & (F.col("status") == status)
                   & F.col("sector").isNotNull() & ~F.col("sector").isin(*excluded))
            .select("sec_id", "sec_id_type", "sector"))


def attribute_values(indicative_info: DataFrame) -> DataFrame:
    """Each attribute row with its value read as text (repeats kept)."""
    return indicative_info.select(
        "sec_id", "sec_id_type", "field_name", "field_type",
        C.attribute_text("field_type", "string_value", "integer_value").alias("field_value"))


def attach_attributes(universe: DataFrame, indicative_info: DataFrame,
                      names=QUOTE_ATTRIBUTES) -> DataFrame:
    """Pair each universe security with its attribute rows of the given names.

    Matching is on sec_id and sec_id_type; a security with none of the
    attributes keeps one row with null field_name and field_value.  The name
    filter runs before the join so only the few wanted rows are shuffled.
    """
    attrs = (attribute_values(indicative_info.where(F.col("field_name").isin(*names)))
             .select("sec_id", "sec_id_type", "field_name", "field_value"))
    return (universe.join(attrs, ["sec_id", "sec_id_type"], "left")
            .select("sec_id", "sec_id_type", "sector", "field_name", "field_value"))


def attribute_of(attached: DataFrame, name: str, alias: str) -> DataFrame:
    """(sec_id, value) rows of one attribute from ``attach_attributes`` output."""
    return (attached.where(F.col("field_name") == name)
            .select("sec_id", F.col("field_value").alias(alias)))
