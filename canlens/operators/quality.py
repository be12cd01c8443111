"""Data-quality reports on frames and readings.

Counts are grouped aggregations, which Spark combines inside each task
before the shuffle, so a hot key (one frame ID or file holding much of the
log) costs one partial row per task, not one row per frame.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.operators.catalog import Catalog
from canlens.operators.joins import bounded_broadcast


def unmatched_frames(typed: DataFrame, cat: Catalog) -> DataFrame:
    """Frames whose ID no dictionary of their bus defines, per bus and ID,
    including buses that are not deployed or whose dictionary is missing."""
    frames = typed.where(F.col("frame_id").isNotNull() & F.col("bus").isNotNull())
    bus_dict = bounded_broadcast(cat.deployments.select(F.col("platform").alias("bus"), "dbc").distinct())
    known = bounded_broadcast(cat.blocks.select("dbc", "frame_id").distinct())
    return (
        frames.join(bus_dict, "bus", "left")
        .join(known, ["dbc", "frame_id"], "left_anti")
        .groupBy("bus", "ide_norm")
        .agg(
            F.count(F.lit(1)).alias("n_frames"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def frame_quality_by_day(typed: DataFrame) -> DataFrame:
    """Frames per sensor, UTC day and validation outcome (`ok` when valid)."""
    return typed.groupBy(
        "sensor",
        F.to_date("ts").alias("day"),
        F.coalesce("reason", F.lit("ok")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("n_frames"))


def payload_length_mismatch(matched: DataFrame) -> DataFrame:
    """Matched frames whose byte count differs from the declared length."""
    return (
        matched.where(F.col("data_norm").isNotNull() & (F.col("n_bytes") != F.col("data_length")))
        .groupBy("dbc", "message", "data_length", "n_bytes")
        .agg(F.count(F.lit(1)).alias("n_frames"))
    )


def out_of_range_readings(decoded: DataFrame) -> DataFrame:
    """Readings outside their declared bounds (a bound itself is inside)."""
    return decoded.where(
        F.col("value").isNotNull()
        & F.col("min_value").isNotNull()
        & F.col("max_value").isNotNull()
        & ((F.col("value") < F.col("min_value")) | (F.col("value") > F.col("max_value")))
    ).select("sensor", "bus", "ts", "dbc", "message", "signal", "value", "min_value", "max_value")


def repeated_frame_rows(frame_log: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows and exact repeats (NULLs compare equal).

    Rows are first counted per distinct row, then per file; the second
    shuffle moves one partial row per file and task.
    """
    per_row = frame_log.groupBy("source_path", "ts", "bus_channel", "ide", "data").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("source_path")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > F.col("n_distinct"))
        .select("source_path", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"))
    )


def late_file_arrivals(log_files: DataFrame, frame_log: DataFrame, delay: timedelta = timedelta(days=1)) -> DataFrame:
    """Files that became visible more than `delay` after their last frame."""
    delay_us = int(delay.total_seconds() * 1_000_000)
    last = frame_log.where(F.col("ts").isNotNull()).groupBy("source_path").agg(F.max("ts").alias("last_ts"))
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("last_ts")
    return (
        log_files.join(last, "source_path")
        .where(lag_us > F.lit(delay_us))
        .select(
            "file_id",
            "source_path",
            "last_ts",
            "arrived_at",
            (lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
        )
    )
