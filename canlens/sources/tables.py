"""Reading the input tables of a fleet from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema (column pruning and filters
    still reach the Parquet scan)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))
