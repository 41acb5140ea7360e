"""Landing and validation jobs run over a folder of tables.

Each function takes ``(spark, folder)`` and writes under the session's
shared work folder, returning what it stored read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tranchelab.session import output_folder
from tranchelab.sources import ingest, reference_data
from tranchelab.sources.tables import Tables

INGEST_DEALER_QUOTES_SQL = """SELECT *, CAST(ts AS DATE) AS market_date,
       CASE WHEN price_bid IS NULL AND price_ask IS NULL THEN 'no_price'
            WHEN (cusip IS NULL OR cusip = '') AND (isin IS NULL OR isin = '')
                 AND (shelf IS NULL OR shelf = '' OR series IS NULL OR series = ''
                      OR "class" IS NULL OR "class" = '') THEN 'no_identifier'
       END AS reason
FROM dealer_quotes"""


def ingest_dealer_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Land dealer_quotes: usable rows by market day, the rest quarantined with a reason.

    Returns every landed row (stored and quarantined) read back.
    """
    root = output_folder(spark, "landed-quotes")
    stored, quarantine = ingest.ingest_dealer_quotes(Tables(spark, folder).dealer_quotes, root)
    return ingest.read_landed(spark, stored).unionByName(ingest.read_landed(spark, quarantine))


def load_reference_data(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and publish the reference tables; per-table counts of each finding."""
    root = output_folder(spark, "reference-data")
    return reference_data.publish_reference_data(Tables(spark, folder), root)
