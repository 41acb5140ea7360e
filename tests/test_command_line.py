"""The command line runs the jobs in the active session."""

from __future__ import annotations

from tranchelab import schemas
from tranchelab.__main__ import main


def test_color_then_sheet_then_model(spark, small_folder, tmp_path):
    out = tmp_path
    assert main(["color", "--tables", small_folder, "--out", str(out / "colors"),
                 "--as-of", "2026-04-10"]) == 0
    history = out / "colors" / "history" / "run_id=2026-04-10"
    assert (history / "_SUCCESS").exists()
    assert main(["sheet", "--tables", small_folder, "--out", str(out / "sheet"),
                 "--history", str(history), "--market-date", "2026-04-10"]) == 0
    sheet = spark.read.parquet(str(out / "sheet"))
    assert sheet.columns[:3] == ["sec_id", "sec_id_type", "sector"]
    assert main(["model", "--tables", small_folder, "--sheet", str(out / "sheet"),
                 "--out", str(out / "model"), "--sheet-date", "2026-04-10"]) == 0
    scores = spark.read.parquet(str(out / "model"))
    assert scores.count() == sheet.count()
    stored = spark.read.schema(schemas.COLOR_HISTORY).parquet(str(history))
    assert stored.groupBy("cusip").count().agg({"count": "max"}).first()[0] <= 3
