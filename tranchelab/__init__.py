"""Spark jobs for CLO bond quotes ("colors"), pricing sheets and margin models.

The package is a set of DataFrame functions grouped by concern:

* ``sources``   -- declared-schema readers and writers (Parquet, CSV, JDBC, snapshots)
* ``functions`` -- column expressions (ticker parsing, bias tables, date formats)
* ``operators`` -- DataFrame-to-DataFrame steps (universe, aliases, quote
  selection, history, sheet, features, models)
* ``plans``     -- end-to-end jobs over a folder of tables (quote job, sheet
  job, model job, ingest, backfill)
* ``streaming`` -- Structured Streaming ingest and live daily winners
"""

__version__ = "0.1.0"
