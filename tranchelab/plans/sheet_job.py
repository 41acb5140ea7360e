"""The sheet job: one batch's prices widened with attributes, tickers and colors.

price_snapshot -> enrich_prices (pivoted attributes, tickers) ->
attach_colors (current and previous stored colors) -> implied_bid ->
price_difference -> columns in sheet order -> written to a folder.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tranchelab.operators import history as history_ops
from tranchelab.operators import sheet as sheet_ops
from tranchelab.sources import snapshots
from tranchelab.sources.tables import Tables

BATCH = "NY_EOD"
MARKET_DATE = dt.date(2026, 4, 10)
SECTORS = sheet_ops.PRICED_SECTORS


def snapshot(t: Tables, batch: str = BATCH, market_date=MARKET_DATE,
             sectors=SECTORS) -> DataFrame:
    return sheet_ops.price_snapshot(t.prices, t.security_master, batch, market_date, sectors)


def sheet_colors(snap: DataFrame, history: DataFrame, market_date=MARKET_DATE,
                 strict: bool = False) -> DataFrame:
    """Snapshot rows with their current and previous stored colors."""
    cur = history_ops.current_color(history, market_date)
    prev = history_ops.previous_color(history, market_date, strict)
    return sheet_ops.attach_colors(snap, cur, prev)


def _priced(t: Tables, history: DataFrame | None, batch: str, market_date, sectors,
            attributes) -> DataFrame:
    history = t.color_history if history is None else history
    snap = snapshot(t, batch, market_date, sectors)
    wide = sheet_ops.enrich_prices(snap, t.indicative_info, t.instrument_ids, attributes)
    with_colors = sheet_colors(wide, history, market_date)
    priced = sheet_ops.price_difference(sheet_ops.implied_bid(with_colors))
    return priced.withColumn("new_bid_price", F.col("implied_bid"))


def pricing_sheet(t: Tables, history: DataFrame | None = None, batch: str = BATCH,
                  market_date=MARKET_DATE, sectors=SECTORS) -> DataFrame:
    """The wide pricing sheet (not written); columns in ``SHEET_COLUMNS`` order."""
    priced = _priced(t, history, batch, market_date, sectors, sheet_ops.SHEET_ATTRIBUTES)
    return priced.select(*sheet_ops.SHEET_COLUMNS)


def custom_sheet(t: Tables, fields: list[tuple[str, str]], history: DataFrame | None = None,
                 batch: str = BATCH, market_date=MARKET_DATE, sectors=SECTORS) -> DataFrame:
    """The pricing sheet with the caller's own columns, in the caller's order.

    ``fields`` are (name, field) pairs; a field is a column of the pricing
    sheet or any attribute in ``sheet_ops.ATTRIBUTES``.  Only the chosen
    attributes are read.  The rows are those of the pricing sheet whatever is
    chosen; an attribute without stored values is null.  Unknown fields and
    repeated names raise a ValueError.
    """
    named = dict(sheet_ops.SHEET_ATTRIBUTES)
    plain = set(sheet_ops.SHEET_COLUMNS) - set(named)
    wanted = [field for _, field in fields if field not in plain]
    unknown = [field for field in wanted if named.get(field, field) not in sheet_ops.ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown sheet fields: {', '.join(unknown)}")
    if len({name.lower() for name, _ in fields}) < len(fields):
        raise ValueError("two sheet columns have the same name")
    columns = {field: f"attribute_{i}" for i, field in enumerate(dict.fromkeys(wanted))}
    priced = _priced(t, history, batch, market_date, sectors,
                     [(column, named.get(field, field)) for field, column in columns.items()])
    return priced.select(*[F.col(columns.get(field, field)).alias(name) for name, field in fields])


def calculated_sheet(t: Tables, columns: list[tuple[str, str]], history: DataFrame | None = None,
                     batch: str = BATCH, market_date=MARKET_DATE, sectors=SECTORS) -> DataFrame:
    """The pricing sheet with the caller's own calculated columns, in the caller's order.

    ``columns`` are (name, expression) pairs.  An expression is SQL over the
    columns of the pricing sheet and every attribute in
    ``sheet_ops.ATTRIBUTES``, row by row; a plain field is one too.  Only
    attributes that an expression names are read.  The rows are those of the
    pricing sheet whatever is calculated.  An expression that names an
    unknown field, aggregates rows or does not parse, and repeated names,
    raise a ValueError.
    """
    if len({name.lower() for name, _ in columns}) < len(columns):
        raise ValueError("two sheet columns have the same name")
    # Words inside quoted text only cause an attribute to be read in vain.
    words = {word.lower() for _, expression in columns for word in re.findall(r"\w+", expression)}
    own = [pair for pair in sheet_ops.SHEET_ATTRIBUTES if pair[0] in words]
    sheet_columns = {column.lower() for column in sheet_ops.SHEET_COLUMNS}
    stored = [name for name in sheet_ops.ATTRIBUTES if name.lower() in words - sheet_columns]
    priced = _priced(t, history, batch, market_date, sectors, own + [(name, name) for name in stored])
    fields = priced.select(*[c for c in sheet_ops.SHEET_COLUMNS if c in priced.columns], *stored)
    try:
        calculated = fields.withColumns({f"calculated_{i}": F.expr(e) for i, (_, e) in enumerate(columns)})
    except (AnalysisException, ParseException) as error:
        raise ValueError(f"sheet expression: {str(error).strip().splitlines()[0]}") from error
    return calculated.select(*[F.col(f"calculated_{i}").alias(name) for i, (name, _) in enumerate(columns)])


def calculated_sheet_job(t: Tables, out_path: str, columns: list[tuple[str, str]], fmt: str = "parquet",
                         **choice) -> DataFrame:
    """Replace the folder ``out_path`` with a ``calculated_sheet`` and return it read back."""
    sheet = calculated_sheet(t, columns, **choice)
    snapshots.write_result(sheet, out_path, fmt)
    return snapshots.read_result(t.spark, out_path, sheet.schema, fmt)


def custom_sheet_job(t: Tables, out_path: str, fields: list[tuple[str, str]], fmt: str = "parquet",
                     **choice) -> DataFrame:
    """Replace the folder ``out_path`` with a ``custom_sheet`` and return it read back."""
    sheet = custom_sheet(t, fields, **choice)
    snapshots.write_result(sheet, out_path, fmt)
    return snapshots.read_result(t.spark, out_path, sheet.schema, fmt)


def pricing_sheet_job(t: Tables, out_path: str, history: DataFrame | None = None,
                      batch: str = BATCH, market_date=MARKET_DATE, sectors=SECTORS,
                      fmt: str = "parquet", wanted: list[str] | None = None,
                      field_map: dict[str, str] | None = None) -> DataFrame:
    """Build the sheet, replace the folder ``out_path`` with it, and return it read back.

    With ``wanted`` the written sheet has exactly those display columns, in
    that order: a name in ``field_map`` is computed from its SQL expression
    over the sheet's columns, any other name must be a sheet column.
    """
    sheet = pricing_sheet(t, history, batch, market_date, sectors)
    if wanted is not None:
        sheet = sheet_ops.project_fields(sheet, wanted, field_map or {})
    snapshots.write_result(sheet, out_path, fmt)
    return snapshots.read_result(t.spark, out_path, sheet.schema, fmt)
