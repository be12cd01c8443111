"""Quantiles of any period from stored daily sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNAL = ["dbc", "message", "signal"]
# Size of a sketch; its rank error is about 0.4 %, however many are merged.
SKETCH_SIZE = 800
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_sketches(readings: DataFrame) -> DataFrame:
    """One KLL sketch and the exact count for each signal and UTC day. Sketches
    merge within each task, so a hot signal isn't gathered anywhere."""
    return readings.groupBy(*SIGNAL, F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    )


def store_sketches(sketches: DataFrame, path: str) -> None:
    """Stores each day that `sketches` has in place of what was stored of it;
    other days stay."""
    writer = sketches.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def period_quantiles(sketches: DataFrame, periods: list[tuple[date, date]]) -> DataFrame:
    """Count and 5th, 50th and 95th percentile of each signal in each period (its
    first and last day included), from daily sketches alone."""
    days = sketches.sparkSession.createDataFrame(periods, "first_day date, last_day date").distinct()
    within = F.col("day").between(F.col("first_day"), F.col("last_day"))
    merged = sketches.join(F.broadcast(days), within).groupBy("first_day", "last_day", *SIGNAL)
    return merged.agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")).select(
        "first_day", "last_day", *SIGNAL, "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(c) for c, p in SHARES.items()]
    )
