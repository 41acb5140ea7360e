"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tranchelab import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, binding columns by name."""
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Named access to the tables of one folder, one Parquet file or folder each.

    ``Tables(spark, folder).dealer_quotes`` reads ``folder/dealer_quotes.parquet``
    with its declared schema.  Reads are lazy; Catalyst prunes columns and
    pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
