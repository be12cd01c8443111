"""Folders for tables that a job writes once and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from canlens.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder nobody else uses, below the shared one that the session names."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to a new shared folder and read back, so that it is computed
    once and a lost executor costs no earlier work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
