"""Reading database tables in parallel partitions.

Spark's JDBC source splits a numeric or date column's [lower, upper) range
into ``num_partitions`` strides.  The first and last strides are open-ended
and the first also takes null keys, so the bounds only balance the work:
rows outside them are still read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower=None, upper=None, num_partitions: int = 8,
              properties: dict | None = None, schema: T.StructType | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias).

    With ``partition_column`` and bounds the read runs as ``num_partitions``
    parallel queries; without them it is one query.  ``schema`` selects and
    orders columns by name after the read.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("partitioned reads need lower and upper bounds")

        def text(v):
            return v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else str(v)

        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", text(lower)).option("upperBound", text(upper))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
