"""The quote history as a CSV file with a header and regional dates.

Text survives exactly: fields are quoted RFC-4180 style (quotes doubled),
records may span lines, and leading or trailing white space (a tab before a
message id, a trailing space in a ticker) is kept.  Dates are written and
parsed strictly in one style; reading with the wrong style gives null for a
day above 12 rather than a swapped date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tranchelab import schemas
from tranchelab.functions.columns import DATE_STYLES

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_history_csv(history: DataFrame, path: str, date_style: str = "US") -> str:
    """Write the history to ``path`` (replacing it) as CSV with dates in ``date_style``."""
    (history.select(*schemas.HISTORY_COLUMNS).write.mode("overwrite")
     .options(**_CSV_OPTIONS).option("dateFormat", DATE_STYLES[date_style])
     .csv(path))
    return path


def read_history_csv(spark: SparkSession, path: str, date_style: str = "US") -> DataFrame:
    """Read a history CSV with the declared history schema and ``date_style`` dates."""
    return (spark.read.schema(schemas.COLOR_HISTORY).options(**_CSV_OPTIONS)
            .option("dateFormat", DATE_STYLES[date_style]).option("mode", "PERMISSIVE")
            .csv(path))
