"""Structured Streaming jobs over frame-log files as they arrive.

Log files land in a folder; the file source picks them up oldest first, many
to a micro-batch. The catalog side is static and broadcast, so decoding is a
stateless stream-static join.

Lateness: a reading is late when its time is below M - delay, M being the
largest frame time of all earlier uploads. Spark's own watermark knows neither
uploads nor readings that are late but fall into an open window, so
`keep_on_time` removes late readings first, for many uploads at once. A batch's
readings are published once, so a batch replayed after a failure adds nothing.

The jobs downstream then run on Spark's watermarked state, which drops windows
once they close. Their watermark follows `settled`, a time that no later upload
can fall behind, and not the readings at hand: however an upload is split into
files, none of its readings is dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canlens import schemas
from canlens.operators import decode
from canlens.operators.catalog import Catalog
from canlens.operators.joins import bounded_broadcast
from canlens.sources import frames as frames_src

READING_COLUMNS = ["sensor", "bus", "ts", "ide", "data", "dbc", "message", "signal", "value"]


def _interval(delta: timedelta) -> str:
    return f"{int(delta.total_seconds())} seconds"


def frame_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int = 10_000) -> DataFrame:
    """Frame rows of files as they appear in `landing`, with a declared
    schema, and when their file arrived. Parquet files carry the frame-log
    columns; CSV logger files get `source_path` from their own path.

    Every micro-batch has a fixed cost of several seconds and uploads are small,
    so a batch takes many of them."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived = F.col("_metadata.file_modification_time").alias("arrived")
    if fmt == "parquet":
        return reader.schema(schemas.FRAME_LOG).parquet(landing).select("*", arrived)
    raw = reader.option("header", True).option("enforceSchema", False).schema(schemas.FRAME_CSV).csv(landing)
    return raw.select(
        F.url_decode(F.col("_metadata.file_path")).alias("source_path"),
        F.col("timestamp").alias("ts"),
        F.col("busChannel").alias("bus_channel"),
        "ide",
        "data",
        arrived,
    )


def _spread(frames: DataFrame) -> DataFrame:
    """Frames dealt out by file and minute. One upload may hold a large part of a
    batch, and its readings take far longer to decode than its frames to move."""
    return frames.repartition("source_path", F.floor(F.unix_seconds("ts") / 60))


def decoded_stream(frames: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode a stream of frames against the static catalog."""
    return decode.decode_signals(frames_src.typed_frames(frames), catalog).select(*READING_COLUMNS)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _run(spark: SparkSession, writer) -> StreamingQuery:
    """Processes what has arrived, then stops. Spark looks up each file of a
    batch, by default in a task of its own; a few tasks for each core do."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    finally:
        spark.conf.set(LISTING_TASKS, before)


def stream_decode(frames: DataFrame, catalog: Catalog, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append decoded readings to a table partitioned by UTC day.

    The file sink commits each batch in its own log, so after a stop the
    query resumes from the checkpoint and writes every row exactly once.
    Processes what has arrived, then stops.
    """
    out = decoded_stream(frames, catalog).withColumn("date", F.to_date("ts"))
    writer = (
        out.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .outputMode("append")
    )
    return _run(frames.sparkSession, writer)


def _file_system(spark: SparkSession, path: str):
    """The file system that holds a folder, and the folder's path on it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _exists(spark: SparkSession, path: str) -> bool:
    files, folder = _file_system(spark, path)
    return files.exists(folder)


def _publish(df: DataFrame, staging: str, path: str) -> None:
    """Writes a table aside and renames its folder, so that readers of `path`
    see all of it or nothing."""
    staged = f"{staging}/{uuid.uuid4().hex}"
    df.write.parquet(staged)
    files, target = _file_system(df.sparkSession, path)
    files.mkdirs(target.getParent())
    if not files.rename(_file_system(df.sparkSession, staged)[1], target):
        raise OSError(f"cannot rename {staged} to {path}")


def _batches(spark: SparkSession, path: str) -> list[int]:
    """The batch IDs that have a folder below `path`."""
    if not _exists(spark, path):
        return []
    files, folder = _file_system(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return [int(name.split("=")[1]) for name in names if name.startswith("batch_id=")]


# Batches after which the rows updated so far are merged into one table.
MERGE_EVERY = 20


def _upsert_by_batch(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that stores each batch's rows under its batch
    ID, overwriting on replay, and merges them now and then, so that readers
    need only the newest merged table and the few batches after it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/updates/batch_id={batch_id}")
        merged = f"{path}/merged/batch_id={batch_id}"
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1 and not _exists(batch.sparkSession, merged):
            _publish(current_rows(batch.sparkSession, path, keys), f"{path}/staging", merged)

    return write


MARKS = "source_path string, before long, latest long, frames long"

# Frames of one upload that a task decodes; those of a larger one are dealt out.
UPLOAD_FRAMES = 200_000


def _upload_limits(batch: DataFrame, marks: DataFrame | None) -> DataFrame:
    """For each upload of a batch, the largest frame time before it and up to
    it, in microseconds, and how many frames it has. `marks` are those of the
    batch before, where an upload may have begun. A row without a path carries
    the time on if nothing arrives."""
    marks = batch.sparkSession.createDataFrame([(None, None, None, None)], MARKS) if marks is None else marks
    latest = marks.agg(F.max("latest").alias("latest")).first()["latest"]
    order = Window.orderBy("arrived", "source_path")
    own = F.greatest(F.max("own").over(order), F.lit(latest).cast("long"))
    earlier = F.max("own").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = marks.where("source_path is not null").select("source_path", F.lit(True).alias("begun"), F.col("before").alias("begun_before"))
    uploads = batch.groupBy("source_path").agg(
        F.min("arrived").alias("arrived"), F.max(F.unix_micros("ts")).alias("own"), F.count("*").alias("frames")
    )
    limits = uploads.join(begun, "source_path", "left").select(
        "source_path",
        F.when(F.col("begun"), F.col("begun_before")).otherwise(F.greatest(earlier, F.lit(latest).cast("long"))).alias("before"),
        own.alias("latest"),
        "frames",
    )
    return limits.union(marks.agg(F.lit(None).cast("string"), F.max("latest"), F.max("latest"), F.lit(None).cast("long")))


def keep_on_time(
    frames: DataFrame, catalog: Catalog, out_path: str, checkpoint: str, delay: timedelta, signals: list[str] | None = None
) -> StreamingQuery:
    """Store the readings of each micro-batch that are not late, or those of
    `signals` only. All frames count for what is late.

    An upload is all files with its `source_path`; uploads count in the order in
    which they arrived, so a micro-batch may bring many of them, and one of them
    may lie in many files. `out_path/kept` holds the kept readings (partitioned by
    batch ID) and `out_path/marks` the time limits of each batch's uploads.

    A batch's readings appear as a whole by a rename, after its marks, and only
    once: a batch replayed after a failure that finds them there does nothing.
    So a stream that reads `kept` gets every reading exactly once. This needs a
    file system that renames folders atomically, as HDFS does.
    """
    kept_path, marks_path = f"{out_path}/kept", f"{out_path}/marks"
    delay_us = delay // timedelta(microseconds=1)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = f"{kept_path}/batch_id={batch_id}"
        if _exists(spark, kept):
            return
        # Every batch leaves its marks, so only the first has none before it.
        marks = spark.read.schema(MARKS).parquet(f"{marks_path}/batch_id={batch_id - 1}") if batch_id else None
        _upload_limits(batch, marks).write.mode("overwrite").parquet(f"{marks_path}/batch_id={batch_id}")
        limits = spark.read.schema(MARKS).parquet(f"{marks_path}/batch_id={batch_id}")
        # A millisecond less, since Spark's joins drop rows right at the watermark.
        whole = limits.agg(F.min(F.coalesce("before", F.lit(0))).alias("settled"), F.max("frames").alias("largest")).first()
        settled = whole.settled - 1000
        # As many rows as a batch has uploads, which the source limits.
        limits = F.broadcast(limits.select(F.col("source_path").alias("path"), "before"))
        on_time = batch.join(limits, F.col("source_path").eqNullSafe(F.col("path"))).where(
            F.coalesce(F.unix_micros("ts") >= F.col("before") - delay_us, F.lit(True))
        )
        if (whole.largest or 0) > UPLOAD_FRAMES:
            on_time = _spread(on_time)
        readings = decode.readings(decode.decode_signals(frames_src.typed_frames(on_time), catalog, signals=signals)).select(
            *READING_COLUMNS, F.timestamp_micros(F.lit(max(settled, 0))).alias("settled")
        )
        _publish(readings, f"{out_path}/staging", kept)

    writer = frames.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(frames.sparkSession, writer)


KEPT = (
    "sensor string, bus string, ts timestamp, ide string, data string, dbc string, message string, signal string, "
    "value double, settled timestamp"
)


def kept_stream(spark: SparkSession, out_path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The kept readings as a stream, in the order the batches were kept."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).schema(KEPT).parquet(f"{out_path}/kept")


def kept_readings(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(KEPT).parquet(f"{out_path}/kept").drop("settled")


def _settling(kept: DataFrame, delay: timedelta) -> DataFrame:
    """Kept readings by time, with a watermark that follows `settled`. Of several
    watermarks Spark takes the smallest, unless its policy is changed. Queries on
    it are started by `_run_settling`."""
    return kept.withWatermark("settled", _interval(delay)).withWatermark("ts", _interval(delay))


ONE_STATEFUL_STEP = "spark.sql.streaming.statefulOperator.allowMultiple"


def _run_settling(spark: SparkSession, writer) -> StreamingQuery:
    """Runs a query with two watermarks, which Spark allows where only one step
    keeps state."""
    before = spark.conf.get(ONE_STATEFUL_STEP)
    spark.conf.set(ONE_STATEFUL_STEP, "false")
    try:
        return _run(spark, writer)
    finally:
        spark.conf.set(ONE_STATEFUL_STEP, before)


def stream_latest_value(readings: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Keep each sensor's newest reading of each signal (largest time, then
    value). State is one row per (sensor, signal); every batch stores the rows
    it changed, for `current_rows`."""
    latest = (
        decode.readings(readings)
        .groupBy("sensor", "signal")
        .agg(F.max(F.struct("ts", "value")).alias("best"))
        .select("sensor", "signal", F.col("best.value").alias("value"), F.col("best.ts").alias("latest_time"))
    )
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(_upsert_by_batch(out_path, ["sensor", "signal"]))
        .option("checkpointLocation", checkpoint)
    )
    return _run(readings.sparkSession, writer)


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last version of every key: the newest merged table and the updates after it."""
    merged = max(_batches(spark, f"{path}/merged"), default=-1)
    updates = spark.read.parquet(f"{path}/updates").where(F.col("batch_id") > merged)
    if merged >= 0:
        updates = updates.unionByName(spark.read.parquet(f"{path}/merged/batch_id={merged}").withColumn("batch_id", F.lit(merged)))
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    best = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("row"))
    return best.select(*keys, *[F.col("row")[c].alias(c) for c in cols])


def stream_trailing_mean(
    kept: DataFrame,
    out_path: str,
    checkpoint: str,
    length: timedelta = timedelta(days=3),
    slide: timedelta = timedelta(days=1),
    delay: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Mean and count per sensor, signal and sliding window, updated as
    readings arrive; Spark drops a window's state once the watermark passes
    its end. Windows start at multiples of `slide` from the epoch."""
    agg = (
        _settling(kept, delay)
        .groupBy("sensor", "signal", F.window("ts", _interval(length), _interval(slide)).alias("w"))
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n"))
        .select("sensor", "signal", F.col("w.start").alias("window_start"), "mean_value", "n")
    )
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_by_batch(out_path, ["sensor", "signal", "window_start"]))
        .option("checkpointLocation", checkpoint)
    )
    return _run_settling(kept.sparkSession, writer)


def trips(readings: DataFrame, above: float = 0.0, pause: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Trips of each sensor: its readings above `above`, cut where two neighbours
    are more than `pause` apart. `readings` are those of one signal, as a table
    or as a stream with a watermark."""
    # A session ends before the gap is over, and a pause of exactly `pause` ends none.
    gap = f"{pause // timedelta(microseconds=1) + 1} microseconds"
    return (
        readings.where(F.col("value") > above)
        .groupBy("sensor", F.session_window("ts", gap))
        .agg(
            F.min("ts").alias("trip_start"),
            F.max("ts").alias("trip_end"),
            F.count("*").alias("n_readings"),
            F.avg("value").alias("mean_value"),
        )
        .select("sensor", "trip_start", "trip_end", "n_readings", "mean_value")
    )


TRIPS = "sensor string, trip_start timestamp, trip_end timestamp, n_readings long, mean_value double"


def stream_trips(
    kept: DataFrame,
    signal: str,
    out_path: str,
    checkpoint: str,
    above: float = 0.0,
    pause: timedelta = timedelta(minutes=15),
    delay: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Store each trip once no reading on time can extend it; Spark then drops
    its state. `known_trips` adds those still open."""
    closed = trips(_settling(kept.where(F.col("signal") == signal), delay), above, pause)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return _run_settling(kept.sparkSession, closed.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint))


def known_trips(
    spark: SparkSession,
    out_path: str,
    kept: DataFrame,
    signal: str,
    above: float = 0.0,
    pause: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """All trips so far. A sensor's trips close in order of time, so those still
    open consist of its kept readings after its last closed trip."""
    closed = spark.read.schema(TRIPS).parquet(out_path).drop("batch_id")
    last = closed.groupBy("sensor").agg(F.max("trip_end").alias("last_end"))
    rest = kept.where(F.col("signal") == signal).join(bounded_broadcast(last), "sensor", "left")
    return closed.unionByName(trips(rest.where("last_end is null or ts > last_end"), above, pause))


def stream_window_means(
    kept: DataFrame,
    out_path: str,
    checkpoint: str,
    length: timedelta = timedelta(hours=1),
    delay: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Mean per tumbling window and signal, updated as readings arrive."""
    agg = (
        _settling(kept, delay)
        .groupBy(F.window("ts", _interval(length)).alias("w"), "dbc", "message", "signal")
        .agg(F.avg("value").alias("mean_value"))
        .select(F.col("w.start").alias("window_start"), "dbc", "message", "signal", "mean_value")
    )
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_by_batch(out_path, ["window_start", "dbc", "message", "signal"]))
        .option("checkpointLocation", checkpoint)
    )
    return _run_settling(kept.sparkSession, writer)


def above_window_means(kept: DataFrame, means: DataFrame, length: timedelta, factor: float) -> DataFrame:
    """Kept readings above factor times their window's mean.

    Readings meet their window's mean by an equi-join on (window, signal);
    the means table has one row per window and signal.
    """
    secs = int(length.total_seconds())
    start_us = F.floor(F.unix_micros("ts") / F.lit(secs * 1_000_000)) * F.lit(secs * 1_000_000)
    keyed = kept.withColumn("window_start", F.timestamp_micros(start_us.cast("long")))
    return (
        keyed.join(means, ["window_start", "dbc", "message", "signal"])
        .where(F.col("value") > F.lit(factor) * F.col("mean_value"))
        .select("window_start", "dbc", "message", "signal", "ts", "value", "mean_value")
    )


def correlation_result(spark: SparkSession, out_path: str, kept: DataFrame, trigger: str, threshold: float) -> DataFrame:
    """The final pairs once the stream has stopped: every emitted row, plus a
    NULL row for each kept trigger reading still waiting in the join state
    (no partner can arrive once the input has ended)."""
    emitted = spark.read.parquet(out_path)
    triggers = decode.with_observation_ids(
        kept.where((F.col("signal") == trigger) & (F.col("value") > threshold))
    ).select(F.col("observation_id").alias("trigger_id"), F.col("value").alias("trigger_value"), "ts")
    pending = triggers.join(emitted.select("trigger_id").distinct(), "trigger_id", "left_anti").select(
        "trigger_id", "trigger_value", "ts",
        F.lit(None).cast("string").alias("other_id"), F.lit(None).cast("double").alias("other_value"),
    )
    return emitted.select("trigger_id", "trigger_value", "ts", "other_id", "other_value").unionByName(pending)


def stream_correlate(
    kept: DataFrame,
    trigger: str,
    threshold: float,
    other: str,
    out_path: str,
    checkpoint: str,
    delay: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Pair above-threshold trigger readings with the other signal's readings
    of the same sensor and whole second, as a stream-stream left outer join.

    Both sides carry the watermark; the time-range condition (within one
    second) bounds the join state, and a trigger without a partner is
    emitted with NULLs once the watermark passes it.
    """
    wm = _settling(kept, delay)
    trig = decode.with_observation_ids(wm.where((F.col("signal") == trigger) & (F.col("value") > threshold))).select(
        F.col("observation_id").alias("trigger_id"),
        F.col("value").alias("trigger_value"),
        F.col("ts").alias("ts"),
        F.col("sensor").alias("t_sensor"),
        F.date_trunc("second", "ts").alias("t_sec"),
    )
    oth = decode.with_observation_ids(wm.where(F.col("signal") == other)).select(
        F.col("observation_id").alias("other_id"),
        F.col("value").alias("other_value"),
        F.col("ts").alias("o_ts"),
        F.col("sensor").alias("o_sensor"),
        F.date_trunc("second", "ts").alias("o_sec"),
    )
    cond = (
        (F.col("t_sensor") == F.col("o_sensor"))
        & (F.col("t_sec") == F.col("o_sec"))
        & (F.col("o_ts") >= F.col("ts") - F.expr("INTERVAL 1 SECOND"))
        & (F.col("o_ts") <= F.col("ts") + F.expr("INTERVAL 1 SECOND"))
    )
    joined = trig.join(oth, cond, "leftOuter").select("trigger_id", "trigger_value", "ts", "other_id", "other_value")
    writer = (
        joined.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run_settling(kept.sparkSession, writer)
