"""Loading the raw capture tables and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, header: bool = True,
             infer_schema: bool = True) -> DataFrame:
    """Read CSV files with a header line and inferred column types."""
    return spark.read.csv(path, header=header, inferSchema=infer_schema)


def json_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines files under the union of their fields."""
    return spark.read.json(path)
