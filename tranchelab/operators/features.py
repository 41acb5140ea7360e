"""Model inputs derived from the pricing sheet.

Per-column medians are global aggregates; they come back to the driver as
one row of four numbers and are applied as literals, so no join is needed
to impute.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.functions import columns as C
from tranchelab.operators.ordering import large_group_median

MEDIAN_COLUMNS = [("wal", "med_wal"), ("floater_margin", "med_floater_margin"),
                  ("mvoc", "med_mvoc"), ("tier_num", "med_tier")]

# Quote kinds recent enough colors must have to train the margin models.
TRAINING_BIASES = ("BID", "TRADE CONFIRM", "BWIC COVER", "BWIC REO", "MARKET")
# Quote kinds that count twice in training.
RELIABLE_BIASES = ("TRADE CONFIRM", "BWIC COVER")
TRAINING_DAYS = 7

FEATURES = ["wal", "floater_margin", "mvoc", "tier", "mvocm", "mvocxfm", "walxfm", "rev"]


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def with_tier_number(sheet: DataFrame) -> DataFrame:
    """Add ``tier_num``: the manager tier label's last character as a number."""
    return sheet.withColumn("tier_num", C.manager_tier("tier"))


def column_medians(sheet: DataFrame) -> DataFrame:
    """One row of exact, null-skipping medians of wal, floater_margin, mvoc and tier."""
    values = F.array(*[F.struct(F.lit(alias).alias("name"), F.col(c).cast("double").alias("value"))
                       for c, alias in MEDIAN_COLUMNS])
    long = with_tier_number(sheet).select(F.inline(values))
    medians = large_group_median(long, ["name"], "value")
    return medians.agg(*[F.max(F.when(F.col("name") == alias, F.col("median"))).alias(alias)
                         for _, alias in MEDIAN_COLUMNS])


def approx_column_medians(sheet: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate medians with rank error at most about n / ``accuracy``.

    Memory stays bounded by ``accuracy`` whatever the number of distinct values.
    """
    s = with_tier_number(sheet)
    return s.agg(*[F.percentile_approx(c, 0.5, accuracy).cast("double").alias(alias)
                   for c, alias in MEDIAN_COLUMNS])


def median_values(medians: DataFrame) -> dict[str, float | None]:
    row = medians.first()
    return {alias: (None if row[alias] is None or math.isnan(row[alias]) else float(row[alias]))
            for _, alias in MEDIAN_COLUMNS}


def impute_medians(sheet: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill null wal, floater_margin, mvoc and tier (as a number) with the medians."""
    s = with_tier_number(sheet)
    fill = {"wal": "med_wal", "floater_margin": "med_floater_margin", "mvoc": "med_mvoc"}
    for c, key in fill.items():
        s = s.withColumn(c, F.coalesce(F.col(c), F.lit(medians[key]).cast("double")))
    return s.withColumn("tier", F.coalesce(F.col("tier_num"),
                                           F.lit(medians["med_tier"]).cast("double"))) \
        .drop("tier_num")


def years_to_reinvestment_end(sheet: DataFrame, sheet_date) -> DataFrame:
    """``rev`` = reinvestment end year - the sheet's year, 0 when unknown."""
    year = _day(sheet_date).year
    return sheet.withColumn("rev", F.coalesce((F.col("reinv_end") - F.lit(year)).cast("double"),
                                              F.lit(0.0)))


def center_on_median(sheet: DataFrame, med_mvoc: float | None) -> DataFrame:
    """``mvocm`` = mvoc - the sheet median of mvoc."""
    return sheet.withColumn("mvocm", F.col("mvoc") - F.lit(med_mvoc).cast("double"))


def interaction_features(sheet: DataFrame) -> DataFrame:
    """``mvocxfm`` = mvoc x floater margin, ``walxfm`` = wal x floater margin."""
    return (sheet.withColumn("mvocxfm", F.col("mvoc") * F.col("floater_margin"))
            .withColumn("walxfm", F.col("wal") * F.col("floater_margin")))


def latest_marks(dm_marks: DataFrame, sheet_date) -> DataFrame:
    """Each cusip's latest mark on or before the sheet date; a later entry corrects an earlier one."""
    day = F.lit(_day(sheet_date))
    return (dm_marks.where(F.col("mark_date") <= day)
            .groupBy("cusip")
            .agg(F.max_by("new_dm", F.struct("mark_date", "entered_at")).alias("label")))


def margin_labels(sheet: DataFrame, dm_marks: DataFrame, sheet_date) -> DataFrame:
    """Attach ``new_dm``, the latest analyst mark of each sheet security (exact cusip match)."""
    marks = latest_marks(dm_marks, sheet_date).withColumnRenamed("cusip", "_mark_cusip")
    out = sheet.drop("new_dm") if "new_dm" in sheet.columns else sheet
    return (out.join(marks, F.col("_mark_cusip") == F.col("sec_id"), "left")
            .withColumnRenamed("label", "new_dm").drop("_mark_cusip"))


def training_weight(sheet_date, train_days: int = TRAINING_DAYS, biases=TRAINING_BIASES,
                    reliable=RELIABLE_BIASES):
    """Training weight of a labelled sheet row: 2 for reliable kinds, 1 for other
    recent training kinds, null when the row does not train."""
    start = F.date_sub(F.lit(_day(sheet_date)), train_days)
    trains = ((F.col("quote_date") > start) & F.col("bias").isin(*biases)
              & F.col("new_dm").isNotNull())
    weight = F.when(F.col("bias").isin(*reliable), F.lit(2.0)).otherwise(F.lit(1.0))
    return F.when(F.coalesce(trains, F.lit(False)), weight)


def training_rows(sheet: DataFrame, sheet_date, train_days: int = TRAINING_DAYS,
                  biases=TRAINING_BIASES) -> DataFrame:
    """Labelled rows with a recent color of a training kind, each with weight 1."""
    start = F.date_sub(F.lit(_day(sheet_date)), train_days)
    keep = ((F.col("quote_date") > start) & F.col("bias").isin(*biases)
            & F.col("new_dm").isNotNull())
    return sheet.where(keep).withColumn("weight", F.lit(1.0))


def weight_reliable(rows: DataFrame, reliable=RELIABLE_BIASES) -> DataFrame:
    """Weight 2 for reliable quote kinds (as if the row appeared twice), else 1."""
    return rows.withColumn("weight", F.when(F.col("bias").isin(*reliable), F.lit(2.0))
                           .otherwise(F.lit(1.0)))


def sheet_date_of(sheet: DataFrame):
    """The sheet's market date: the latest market_date (a sheet holds one)."""
    return sheet.agg(F.max("market_date")).first()[0]


def model_frame(sheet: DataFrame, dm_marks: DataFrame, sheet_date=None) -> tuple[DataFrame, dict]:
    """Every sheet row with its eight features, label and training weight.

    Returns the frame and the medians used.  The label is the latest
    analyst mark; the weight is null for rows that do not train.
    """
    sheet_date = sheet_date_of(sheet) if sheet_date is None else sheet_date
    medians = median_values(column_medians(sheet))
    frame = impute_medians(sheet, medians)
    frame = years_to_reinvestment_end(frame, sheet_date)
    frame = center_on_median(frame, medians["med_mvoc"])
    frame = interaction_features(frame)
    frame = margin_labels(frame, dm_marks, sheet_date)
    frame = frame.withColumn("weight", training_weight(sheet_date))
    return frame, medians
