"""Command line: run one job over a folder of tables.

    python -m tranchelab color     --tables DIR --out DIR [--history PATH] --as-of DATE [--lag-days 7] [--keep 3]
    python -m tranchelab backfill  --tables DIR --out DIR --first DATE --last DATE
    python -m tranchelab sheet     --tables DIR --out DIR [--history PATH] --market-date DATE [--batch NY_EOD] [--sectors A,B]
                              [--columns name=field,name=field]
    python -m tranchelab model     --tables DIR --sheet DIR --out DIR [--sheet-date DATE]
    python -m tranchelab ingest    --tables DIR --out DIR
    python -m tranchelab reference --tables DIR --out DIR

Under spark-submit the submitted session and its settings are used; run
directly, a local session is started.  ``--out`` should be shared storage on
a cluster.  ``--history`` is a snapshot folder; the table folder's
color_history is used when it is omitted.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tranchelab.plans import model_job, quote_job, sheet_job
from tranchelab.session import build_session
from tranchelab.sources import ingest, reference_data, snapshots
from tranchelab.sources.tables import Tables


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active if active is not None else build_session()


def _history(spark: SparkSession, t: Tables, path: str | None):
    if path is None:
        return t.color_history, t.path("color_history")
    return snapshots.read_snapshot(spark, path), path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tranchelab")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("color", "backfill", "sheet", "model", "ingest", "reference"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
        if name in ("color", "sheet"):
            p.add_argument("--history")
        if name == "color":
            p.add_argument("--as-of", required=True)
            p.add_argument("--lag-days", type=int, default=quote_job.LAG_DAYS)
            p.add_argument("--keep", type=int, default=quote_job.KEEP)
            p.add_argument("--run-id")
        if name == "backfill":
            p.add_argument("--first", required=True)
            p.add_argument("--last", required=True)
            p.add_argument("--lag-days", type=int, default=quote_job.LAG_DAYS)
            p.add_argument("--keep", type=int, default=quote_job.KEEP)
        if name == "sheet":
            p.add_argument("--market-date", required=True)
            p.add_argument("--batch", default=sheet_job.BATCH)
            p.add_argument("--sectors", default=",".join(sheet_job.SECTORS))
            own = p.add_mutually_exclusive_group()
            own.add_argument("--columns", help="sheet columns as name=field or field, separated by commas")
            own.add_argument("--calculate", action="append", metavar="NAME=EXPRESSION",
                             help="a calculated sheet column; repeat it for each column, in order")
        if name == "model":
            p.add_argument("--sheet", required=True)
            p.add_argument("--sheet-date")
    args = parser.parse_args(argv)

    spark = _session()
    t = Tables(spark, args.tables)
    if args.job == "color":
        history, path = _history(spark, t, args.history)
        quote_job.color_job(t, history, args.out, args.run_id or args.as_of, as_of=args.as_of,
                            lag_days=args.lag_days, keep=args.keep, history_path=path)
    elif args.job == "backfill":
        quote_job.backfill_color_history(t, t.color_history, args.out, args.first, args.last,
                                         args.lag_days, args.keep, start_path=t.path("color_history"))
    elif args.job == "sheet":
        history, _ = _history(spark, t, args.history)
        choice = dict(history=history, batch=args.batch, market_date=args.market_date,
                      sectors=args.sectors.split(","))
        if args.columns:
            pairs = [column.partition("=") for column in args.columns.split(",")]
            fields = [(name, field or name) for name, _, field in pairs]
            sheet_job.custom_sheet_job(t, args.out, fields, **choice)
        elif args.calculate:
            columns = [(name, expression) for name, _, expression in (c.partition("=") for c in args.calculate)]
            sheet_job.calculated_sheet_job(t, args.out, columns, **choice)
        else:
            sheet_job.pricing_sheet_job(t, args.out, **choice)
    elif args.job == "model":
        sheet = spark.read.parquet(args.sheet)
        model_job.margin_model_job(sheet, t.dm_marks, args.out, args.sheet_date)
    elif args.job == "ingest":
        ingest.ingest_dealer_quotes(t.dealer_quotes, args.out)
    elif args.job == "reference":
        reference_data.publish_reference_data(t, args.out).show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
