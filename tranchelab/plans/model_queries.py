"""Feature and model steps over a folder of tables with the standard parameters.

The frame is the pricing sheet of NY_EOD prices on 2026-04-10 (sheet date
2026-04-10).  ``*_SQL`` constants state the deterministic results in plain SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tranchelab.operators import features as feat
from tranchelab.operators import models
from tranchelab.plans import model_job, sheet_job
from tranchelab.plans.history_queries import SHEET_CTES
from tranchelab.session import materialize, output_folder
from tranchelab.sources.tables import Tables

SHEET_DATE = dt.date(2026, 4, 10)

FEATURE_CTES = f"""{SHEET_CTES},
tiered AS (
    SELECT *, CASE WHEN regexp_matches(right(tier, 1), '^[0-9]$')
                   THEN CAST(right(tier, 1) AS DOUBLE) END AS tier_num
    FROM sheet),
medians AS (
    SELECT median(wal) AS med_wal, median(floater_margin) AS med_floater_margin,
           median(mvoc) AS med_mvoc, median(tier_num) AS med_tier
    FROM tiered),
imputed AS (
    SELECT t.* EXCLUDE (wal, floater_margin, mvoc, tier, tier_num),
           COALESCE(t.wal, m.med_wal) AS wal,
           COALESCE(t.floater_margin, m.med_floater_margin) AS floater_margin,
           COALESCE(t.mvoc, m.med_mvoc) AS mvoc,
           COALESCE(t.tier_num, m.med_tier) AS tier,
           m.med_mvoc
    FROM tiered t, medians m),
derived AS (
    SELECT *, COALESCE(CAST(reinv_end - 2026 AS DOUBLE), 0) AS rev,
           mvoc - med_mvoc AS mvocm, mvoc * floater_margin AS mvocxfm,
           wal * floater_margin AS walxfm
    FROM imputed),
marks AS (
    SELECT cusip, new_dm AS label FROM (
        SELECT d.*, ROW_NUMBER() OVER (PARTITION BY cusip ORDER BY mark_date DESC,
                                       entered_at DESC) AS rn
        FROM dm_marks d WHERE mark_date <= DATE '2026-04-10')
    WHERE rn = 1),
labelled AS (
    SELECT d.* EXCLUDE (new_dm), k.label AS new_dm
    FROM derived d LEFT JOIN marks k ON k.cusip = d.sec_id),
training AS (
    SELECT sec_id, bias, quote_date, new_dm,
           CASE WHEN bias IN ('TRADE CONFIRM', 'BWIC COVER') THEN 2.0 ELSE 1.0 END AS weight
    FROM labelled
    WHERE quote_date > DATE '2026-04-10' - INTERVAL 7 DAY
      AND bias IN ('BID', 'TRADE CONFIRM', 'BWIC COVER', 'BWIC REO', 'MARKET')
      AND new_dm IS NOT NULL)"""

COLUMN_MEDIANS_SQL = f"WITH {FEATURE_CTES} SELECT * FROM medians"
MANAGER_TIER_SQL = f"WITH {FEATURE_CTES} SELECT sec_id, tier AS tier_text, tier_num FROM tiered"
IMPUTE_MEDIANS_SQL = f"WITH {FEATURE_CTES} SELECT sec_id, wal, floater_margin, mvoc, tier FROM imputed"
YEARS_TO_REINVESTMENT_END_SQL = f"WITH {FEATURE_CTES} SELECT sec_id, reinv_end, rev FROM derived"
CENTER_ON_MEDIAN_SQL = f"WITH {FEATURE_CTES} SELECT sec_id, mvoc, mvocm FROM derived"
INTERACTION_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT sec_id, mvocxfm, walxfm FROM derived"
MARGIN_LABELS_SQL = f"WITH {FEATURE_CTES} SELECT sec_id, new_dm FROM labelled"
TRAINING_ROWS_SQL = f"""WITH {FEATURE_CTES}
SELECT sec_id, bias, quote_date, new_dm, 1.0 AS weight FROM training"""
WEIGHT_RELIABLE_SQL = f"WITH {FEATURE_CTES} SELECT * FROM training"
ASSEMBLE_FEATURES_SQL = f"""WITH {FEATURE_CTES}
SELECT sec_id, new_dm, [wal, floater_margin, mvoc, tier, mvocm, mvocxfm, walxfm, rev] AS features
FROM labelled"""


def _sheet(spark: SparkSession, folder: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, folder)
    return t, sheet_job.pricing_sheet(t)


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact medians of the model inputs over the whole sheet."""
    return feat.column_medians(_sheet(spark, folder)[1])


def approx_column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate medians of the model inputs with bounded memory."""
    return feat.approx_column_medians(_sheet(spark, folder)[1])


def manager_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Manager tier labels read as numbers."""
    sheet = _sheet(spark, folder)[1]
    return feat.with_tier_number(sheet).select("sec_id", F.col("tier").alias("tier_text"),
                                               "tier_num")


def _imputed(sheet: DataFrame) -> tuple[DataFrame, dict]:
    medians = feat.median_values(feat.column_medians(sheet))
    return feat.impute_medians(sheet, medians), medians


def impute_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs with missing values filled by the sheet medians."""
    imputed, _ = _imputed(_sheet(spark, folder)[1])
    return imputed.select("sec_id", "wal", "floater_margin", "mvoc", "tier")


def years_to_reinvestment_end(spark: SparkSession, folder: str) -> DataFrame:
    """Years from the sheet year to each deal's reinvestment end."""
    sheet = _sheet(spark, folder)[1]
    return feat.years_to_reinvestment_end(sheet, SHEET_DATE).select("sec_id", "reinv_end", "rev")


def center_on_median(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed mvoc and mvoc minus its sheet median."""
    imputed, medians = _imputed(_sheet(spark, folder)[1])
    return feat.center_on_median(imputed, medians["med_mvoc"]).select("sec_id", "mvoc", "mvocm")


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Floater margin times mvoc and times wal, after imputation."""
    imputed, _ = _imputed(_sheet(spark, folder)[1])
    return feat.interaction_features(imputed).select("sec_id", "mvocxfm", "walxfm")


def margin_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet row's latest analyst margin mark."""
    t, sheet = _sheet(spark, folder)
    return feat.margin_labels(sheet, t.dm_marks, SHEET_DATE).select("sec_id", "new_dm")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    t, sheet = _sheet(spark, folder)
    return feat.margin_labels(sheet, t.dm_marks, SHEET_DATE)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Recently and reliably quoted, labelled sheet rows, weight 1."""
    rows = feat.training_rows(_labelled(spark, folder), SHEET_DATE)
    return rows.select("sec_id", "bias", "quote_date", "new_dm", "weight")


def weight_reliable(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with reliable quote kinds weighted twice."""
    rows = feat.weight_reliable(feat.training_rows(_labelled(spark, folder), SHEET_DATE))
    return rows.select("sec_id", "bias", "quote_date", "new_dm", "weight")


def _frame(spark: SparkSession, folder: str) -> DataFrame:
    t, sheet = _sheet(spark, folder)
    return model_job.prepared_frame(sheet, t.dm_marks, SHEET_DATE)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight model features and the label of every sheet row."""
    frame = _frame(spark, folder)
    return frame.select("sec_id", "new_dm",
                        F.array(*[F.col(c).cast("double") for c in feat.FEATURES]).alias("features"))


def fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted least-squares margin suggestion for every sheet row."""
    frame = _frame(spark, folder)
    model = models.fit_linear(models.training_set(frame))
    return models.score_linear(model, frame).select("sec_id", F.col("linear_pred").alias("prediction"))


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fully grown regression-tree margin suggestion for every sheet row."""
    frame = _frame(spark, folder)
    model = models.fit_decision_tree(models.training_set(frame))
    return model.transform(frame).select("sec_id", F.col("tree_pred").alias("prediction"))


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """50-tree forest margin suggestion for every sheet row."""
    frame = _frame(spark, folder)
    model = models.fit_random_forest(models.training_set(frame))
    return model.transform(frame).select("sec_id", F.col("forest_pred").alias("prediction"))


def fit_adaboost(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted depth-3 trees margin suggestion for every sheet row."""
    frame = _frame(spark, folder)
    model = models.fit_adaboost(models.training_set(frame))
    return model.transform(frame).select("sec_id", F.col("boost_pred").alias("prediction"))


def margin_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole model job over the written standard sheet; scores written and read back."""
    t = Tables(spark, folder)
    sheet = sheet_job.pricing_sheet_job(t, output_folder(spark, "pricing-sheet"))
    return model_job.margin_model_job(sheet, t.dm_marks, output_folder(spark, "margin-model"),
                                      SHEET_DATE)


def model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and model, the error of the suggestions on marked rows that did not train."""
    t = Tables(spark, folder)
    sheet = sheet_job.pricing_sheet_job(t, output_folder(spark, "pricing-sheet"))
    frame = model_job.prepared_frame(sheet, t.dm_marks, SHEET_DATE)
    scored = materialize(model_job.score_all(frame), "backtest-scores")
    return model_job.backtest(scored)
