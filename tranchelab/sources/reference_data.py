"""Validating and publishing the reference tables the jobs read.

Every row of security_master, indicative_info, id_mappings, bond_info and
instrument_ids is checked.  A row failing a *blocking* check (a missing key,
an id type the jobs cannot use) goes to ``rejects``; other findings are
recorded in the row's ``issues`` array but the row is published, because
the jobs define how they treat such rows (exact, case-sensitive matching).
Exact repeated rows are published once.  Values are never rewritten.

Checks that need other rows (duplicate keys, conflicting values, orphans)
are grouped aggregates joined back on their key, so each is one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchelab.sources.tables import Tables

ID_TYPES = ("CUSIP", "ISIN")
FIELD_TYPES = ("String", "Integer", "Float")
EDGE_TYPES = ("CUSIP", "ISIN", "BBGID")
INSTRUMENT_TYPES = ("CUSIP", "ISIN", "BLOOMBERG_TICKER", "FIGI")
VALID_FLAGS = ("Y", "N")


def _issues(checks: list[tuple[str, Column]]) -> Column:
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def _id_length_ok(id_col: str, type_col: str) -> Column:
    n = F.length(F.col(id_col))
    return (F.when(F.col(type_col) == "CUSIP", n == 9)
            .when(F.col(type_col) == "ISIN", n == 12).otherwise(F.lit(True)))


def _key_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, keys, "left")


def check_security_master(master: DataFrame) -> DataFrame:
    m = _key_count(master, ["sec_id"], "_n")
    blocking = [("missing_key", F.col("sec_id").isNull() | F.col("sec_id_type").isNull())]
    warnings = [("unknown_id_type", ~F.col("sec_id_type").isin(*ID_TYPES)),
                ("bad_id_length", ~_id_length_ok("sec_id", "sec_id_type")),
                ("duplicate_sec_id", F.col("_n") > 1),
                ("missing_sector", F.col("sector").isNull()),
                ("nonstandard_status", ~F.col("status").isin("Approved", "Pending", "Inactive",
                                                             "Matured")),
                ("nonstandard_sec_type", F.col("sec_type") != F.upper(F.col("sec_type")))]
    return _label(m, blocking, warnings).drop("_n")


def check_indicative_info(info: DataFrame, master: DataFrame) -> DataFrame:
    values = F.coalesce(F.col("string_value"), F.col("integer_value").cast("string"),
                        F.col("float_value").cast("string"))
    distinct = (info.groupBy("sec_id", "field_name")
                .agg(F.count_distinct(values).alias("_vals")))
    known = master.select(F.col("sec_id").alias("_known")).distinct()
    i = (info.join(distinct, ["sec_id", "field_name"], "left")
         .join(known, F.col("_known") == F.col("sec_id"), "left"))
    typed_value = (F.when(F.col("field_type") == "String", F.col("string_value").isNull())
                   .when(F.col("field_type") == "Integer", F.col("integer_value").isNull())
                   .when(F.col("field_type") == "Float", F.col("float_value").isNull()))
    blocking = [("missing_key", F.col("sec_id").isNull() | F.col("field_name").isNull())]
    warnings = [("unknown_field_type", ~F.col("field_type").isin(*FIELD_TYPES)
                 | F.col("field_type").isNull()),
                ("missing_value", typed_value),
                ("conflicting_values", F.col("_vals") > 1),
                ("unknown_security", F.col("_known").isNull()),
                ("missing_id_type", F.col("sec_id_type").isNull())]
    return _label(i, blocking, warnings).drop("_vals", "_known")


def check_id_mappings(edges: DataFrame) -> DataFrame:
    blocking = [("missing_key", F.col("orig_id").isNull() | F.col("duplicate_id").isNull())]
    warnings = [("self_loop", F.col("orig_id") == F.col("duplicate_id")),
                ("unknown_id_type", ~F.col("duplicate_type").isin(*EDGE_TYPES)
                 | F.col("duplicate_type").isNull())]
    return _label(edges, blocking, warnings)


def check_bond_info(bonds: DataFrame) -> DataFrame:
    b = (bonds.join(bonds.groupBy("cusip").agg(F.count_distinct("isin").alias("_isins")),
                    "cusip", "left"))
    blocking = [("missing_key", F.col("cusip").isNull())]
    warnings = [("missing_isin", F.col("isin").isNull()),
                ("conflicting_isin", F.col("_isins") > 1),
                ("lower_case_cusip", F.col("cusip") != F.upper(F.col("cusip"))),
                ("bad_id_length", F.length("cusip") != 9)]
    return _label(b, blocking, warnings).drop("_isins")


def check_instrument_ids(ids: DataFrame) -> DataFrame:
    blocking = [("missing_key", F.col("id_set").isNull() | F.col("id_type").isNull()
                 | F.col("id_value").isNull())]
    warnings = [("unknown_id_type", ~F.col("id_type").isin(*INSTRUMENT_TYPES)),
                ("nonstandard_valid_flag", ~F.col("valid").isin(*VALID_FLAGS)
                 | F.col("valid").isNull())]
    return _label(ids, blocking, warnings)


def _label(df: DataFrame, blocking, warnings) -> DataFrame:
    return (df.withColumn("blocking", _issues(blocking))
            .withColumn("issues", _issues(blocking + warnings)))


CHECKS = {
    "security_master": lambda t: check_security_master(t.security_master),
    "indicative_info": lambda t: check_indicative_info(t.indicative_info, t.security_master),
    "id_mappings": lambda t: check_id_mappings(t.id_mappings),
    "bond_info": lambda t: check_bond_info(t.bond_info),
    "instrument_ids": lambda t: check_instrument_ids(t.instrument_ids),
}


def publish_reference_data(t: Tables, out_root: str) -> DataFrame:
    """Check each reference table, write ``out_root/<table>.parquet`` (clean, repeats
    once) and ``out_root/rejects/<table>``, and return per-table counts of each finding.

    The clean tables use the same layout as the inputs, so
    ``Tables(spark, out_root)`` reads them.

    The summary has one row per (table, check) with the number of rows
    flagged, plus 'rows_in', 'published' and 'rejected' rows per table.
    """
    spark = t.spark
    parts = []
    for name, check in CHECKS.items():
        source = t.read(name)
        cols = source.columns
        labelled = check(t)
        labelled.write.mode("overwrite").parquet(f"{out_root}/_labelled/{name}")
        checked = spark.read.parquet(f"{out_root}/_labelled/{name}")
        clean = checked.where(F.size("blocking") == 0).select(*cols).dropDuplicates()
        clean.write.mode("overwrite").parquet(f"{out_root}/{name}.parquet")
        checked.where(F.size("blocking") > 0).write.mode("overwrite").parquet(
            f"{out_root}/rejects/{name}")
        findings = (checked.select(F.explode("issues").alias("check"))
                    .groupBy("check").agg(F.count(F.lit(1)).alias("rows")))
        totals = checked.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.sum(F.when(F.size("blocking") > 0, 1).otherwise(0)).alias("rejected"))
        totals = totals.select(F.expr("stack(2, 'rows_in', rows_in, 'rejected', rejected)")
                               .alias("check", "rows"))
        published = (spark.read.parquet(f"{out_root}/{name}.parquet")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit("published").alias("check"), "rows"))
        parts.append(findings.unionByName(totals.select("check", F.col("rows").cast("long")))
                     .unionByName(published)
                     .select(F.lit(name).alias("table"), "check", F.col("rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
