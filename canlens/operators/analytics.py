"""Fleet analytics over frames and readings: summaries, sketches, rates and
dictionary cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.operators.catalog import Catalog
from canlens.sources import dbc as dbc_text

SIGNAL_KEY = ["dbc", "message", "signal"]


def daily_signal_summary(readings: DataFrame) -> DataFrame:
    """Count, min, max and mean per sensor, signal and UTC day."""
    return readings.groupBy("sensor", "dbc", "message", "signal", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def write_daily_summary(summary: DataFrame, path: str) -> None:
    # One row a signal and day: by day, so that a day gets few files.
    summary.repartition("day").write.mode("overwrite").partitionBy("day").parquet(path)


# Rank accuracy of the quantile sketch: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_value_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and sketched 5th, 50th and 95th percentiles per signal.
    The sketch merges per task, so a hot signal is not gathered in one task."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        readings.groupBy(*SIGNAL_KEY)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(*SIGNAL_KEY, "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def approx_distinct_ids_per_bus(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct frame IDs per bus."""
    return (
        typed.where(F.col("ide_norm").isNotNull() & F.col("bus").isNotNull())
        .groupBy("bus")
        .agg(F.approx_count_distinct("ide_norm", rsd).alias("n_ids"))
    )


def message_rates(matched: DataFrame) -> DataFrame:
    """Matched frames per bus, message and UTC hour."""
    return matched.groupBy("bus", "dbc", "message", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_frames")
    )


def silent_messages(cat: Catalog, matched: DataFrame) -> DataFrame:
    """Messages of a bus's dictionary never seen on that bus.

    The seen set is reduced to distinct (bus, dictionary, message) before it
    meets the expected set, so the logs contribute one row per pair.
    """
    seen = matched.select(F.col("bus").alias("platform"), "dbc", "message").distinct()
    expected = cat.deployments.select("platform", "dbc").join(
        cat.blocks.select("dbc", "message", "frame_id"), "dbc"
    )
    return expected.join(seen, ["platform", "dbc", "message"], "left_anti").select("platform", "dbc", "message", "frame_id")


def _layout(s) -> object:
    return F.struct(
        s["signal"], s["bit_start"], s["bit_length"], s["byte_order"], s["signed"], s["multiplier"], s["value_offset"]
    )


def shared_frame_ids(blocks: DataFrame) -> DataFrame:
    """Frame IDs defined by two or more dictionaries: their names, and
    whether length and signal layouts agree everywhere."""
    signature = F.to_json(
        F.struct(F.col("data_length"), F.array_sort(F.transform("signal_defs", _layout)).alias("signals"))
    )
    return (
        blocks.groupBy("frame_id")
        .agg(
            F.countDistinct("dbc").alias("n_dbcs"),
            F.array_sort(F.collect_set("message")).alias("names"),
            (F.countDistinct(signature) == 1).alias("same_layout"),
        )
        .where(F.col("n_dbcs") >= 2)
    )


def signal_name_collisions(blocks: DataFrame) -> DataFrame:
    """Signal names used by two or more messages, with how many distinct
    layouts those uses have."""
    sigs = dbc_text.signals_of_blocks(blocks)
    layout = F.struct("bit_start", "bit_length", "byte_order", "signed", "multiplier", "value_offset")
    return (
        sigs.groupBy("signal")
        .agg(
            F.countDistinct("dbc", "message").alias("n_messages"),
            F.countDistinct(layout).alias("n_layouts"),
        )
        .where(F.col("n_messages") >= 2)
    )


def latest_frame_per_id(typed: DataFrame) -> DataFrame:
    """Newest payload per bus and frame ID (ties: largest payload, NULL
    lowest), with how many frames the pair had."""
    frames = typed.where(F.col("ts").isNotNull() & F.col("bus").isNotNull() & F.col("ide_norm").isNotNull())
    return (
        frames.groupBy("bus", "ide_norm")
        .agg(
            F.max(F.struct("ts", F.col("data").isNotNull().alias("has_data"), "data")).alias("last"),
            F.count(F.lit(1)).alias("n_frames"),
        )
        .select("bus", "ide_norm", F.col("last.ts").alias("ts"), F.col("last.data").alias("data"), "n_frames")
    )
