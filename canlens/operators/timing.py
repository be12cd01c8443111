"""Reports on time: missing cycles, frames out of order, how long states
lasted, signals side by side on a time grid, and which follows which."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canlens.functions import frames as fx
from canlens.operators import decode
from canlens.operators.catalog import Catalog

DAY_US = 86_400_000_000


def _micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def signal_gaps(frames: DataFrame, catalog: Catalog, cycles: DataFrame, multiple: float = 3) -> DataFrame:
    """Pauses between neighbouring frames of a message, within one file, that
    are longer than `multiple` cycles.

    `frames` are trace frames and `cycles` the messages' cycle times. Only the
    frames of one message in one file are sorted together.
    """
    valid = frames.select("source_path", "bus", "ts", fx.hex_to_id(F.col("ide")).alias("frame_id"))
    matched = decode.match_frames(valid, catalog).select("source_path", "bus", "dbc", "message", "frame_id", "ts")
    order = Window.partitionBy("source_path", "bus", "dbc", "message").orderBy("ts")
    return (
        matched.join(cycles, ["dbc", "message", "frame_id"])
        .withColumn("gap_end", F.lead("ts").over(order))
        .withColumn("gap_ms", (F.unix_micros("gap_end") - F.unix_micros("ts")) / 1000)
        .where(F.col("gap_ms") > F.lit(multiple) * F.col("cycle_ms"))
        .select("source_path", "bus", "dbc", "message", "cycle_ms", F.col("ts").alias("gap_start"), "gap_end", "gap_ms")
    )


def out_of_order_frames(frames: DataFrame) -> DataFrame:
    """Files with frames earlier than one before them, and the longest fallback."""
    before = Window.partitionBy("source_path").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    us = F.unix_micros("ts")
    fallback = F.max(us).over(before) - us
    return (
        frames.where("ts is not null")
        .select("source_path", fallback.alias("fallback"))
        .groupBy("source_path")
        .agg(
            F.count("*").alias("n_frames"),
            F.count_if(F.col("fallback") > 0).alias("n_out_of_order"),
            (F.max("fallback") / 1000).alias("max_fallback_ms"),
        )
        .where("n_out_of_order > 0")
    )


def state_durations(readings: DataFrame, labels: DataFrame, max_hold: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Seconds each sensor's signals spent in each state, for signals whose
    states have names.

    A state lasts until the signal's next reading, at most `max_hold` (up to a
    day), and the last reading lasts no time. Readings are sorted by signal and
    day; those soon after midnight also go to the day before, where they only
    end the last state. A reading without a next one first counts `max_hold`,
    which is taken back for the signal's very last reading.
    """
    hold = _micros(max_hold)
    signal = ["sensor", "dbc", "message", "signal"]
    states = (
        readings.join(labels.select("dbc", "message", "signal"), ["dbc", "message", "signal"], "left_semi")
        .groupBy(*signal, F.unix_micros("ts").alias("us"))
        .agg(F.max(F.struct("value", "raw"))["raw"].alias("state"))
    )
    day = F.floor(F.col("us") / DAY_US)
    days = F.when(F.pmod("us", F.lit(DAY_US)) < hold, F.array(day, day - 1)).otherwise(F.array(day))
    order = Window.partitionBy(*signal, "day").orderBy("us")
    lasted = F.least(F.coalesce(F.lead("us").over(order) - F.col("us"), F.lit(hold)), F.lit(hold))
    totals = (
        states.withColumn("day", F.explode(days))
        .withColumn("lasted", lasted)
        .where(F.col("day") == day)
        .groupBy(*signal, "state")
        .agg(F.sum("lasted").alias("lasted"), F.max("us").alias("last_us"))
    )
    is_last = F.col("last_us") == F.max("last_us").over(Window.partitionBy(*signal))
    seconds = (F.col("lasted") - F.when(is_last, F.lit(hold)).otherwise(F.lit(0))) / 1_000_000
    name = F.get(F.filter("labels", lambda n: n["state"].try_cast("long") == F.col("state")), F.lit(0))["label"]
    return (
        totals.withColumn("seconds", seconds)
        .join(labels, ["dbc", "message", "signal"])
        .select(*signal, "state", name.alias("label"), "seconds")
    )


def align_signals(
    readings: DataFrame,
    signals: list[str],
    step: timedelta = timedelta(minutes=1),
    max_age: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """One row per sensor and time step with a reading, and in it each signal's
    newest value at the step's end, unless that is older than `max_age`.

    Readings are first reduced to one row per sensor and step; only those rows
    are sorted by sensor.
    """
    width = _micros(step)
    start = F.floor(F.unix_micros("ts") / width) * width
    newest = [
        F.max(F.when(F.col("signal") == s, F.struct(F.unix_micros("ts").alias("us"), "value"))).alias(f"newest_{k}")
        for k, s in enumerate(signals)
    ]
    steps = readings.where(F.col("signal").isin(signals)).groupBy("sensor", start.alias("start")).agg(*newest)
    so_far = Window.partitionBy("sensor").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    known = steps.select(
        "sensor", "start", *[F.last(f"newest_{k}", ignorenulls=True).over(so_far).alias(f"known_{k}") for k in range(len(signals))]
    )
    oldest = F.col("start") + width - _micros(max_age)
    return known.select(
        "sensor",
        F.timestamp_micros("start").alias("step_start"),
        *[F.when(F.col(f"known_{k}.us") >= oldest, F.col(f"known_{k}.value")).alias(s) for k, s in enumerate(signals)],
    )


def lagged_correlation(readings: DataFrame, signals: list[str], step: timedelta = timedelta(minutes=1), max_lag: int = 30) -> DataFrame:
    """How closely one signal (follower) follows another (leader) after each
    number of steps, by sensor.

    Readings are first reduced to the newest value of each signal and step. Each
    step then meets the later ones by an equi-join, and the sums behind a
    correlation combine in each task.
    """
    width = _micros(step)
    newest = [F.max(F.when(F.col("signal") == s, F.struct("ts", "value")))["value"].alias(f"value_{k}") for k, s in enumerate(signals)]
    steps = (
        readings.where(F.col("signal").isin(signals))
        .groupBy("sensor", F.floor(F.unix_micros("ts") / width).alias("step"))
        .agg(*newest)
    )
    leaders = steps.select(
        "sensor", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"), F.col("step").alias("from"),
        *[F.col(f"value_{k}").alias(f"leader_{k}") for k in range(len(signals))],
    ).withColumn("step", F.col("from") + F.col("lag"))
    sums = []
    for a in range(len(signals)):
        for b in range(len(signals)):
            if a != b:
                both = F.col(f"leader_{a}").isNotNull() & F.col(f"value_{b}").isNotNull()
                x, y = F.when(both, F.col(f"leader_{a}")), F.when(both, F.col(f"value_{b}"))
                spread = F.when(F.min(x) < F.max(x), F.var_pop(x)) * F.when(F.min(y) < F.max(y), F.var_pop(y))
                sums.append(
                    F.struct(
                        F.lit(signals[a]).alias("leader"), F.lit(signals[b]).alias("follower"), F.count(x).alias("n"),
                        (F.covar_pop(x, y) / F.sqrt(spread)).alias("correlation"),
                    )
                )
    return (
        leaders.join(steps, ["sensor", "step"]).groupBy("sensor", "lag").agg(F.array(*sums).alias("pairs"))
        .select("sensor", "lag", F.inline("pairs")).where("n > 0")
        .select("sensor", "leader", "follower", "lag", "n", "correlation")
    )
