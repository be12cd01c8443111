"""Frame logs: reading raw logger files and typing each frame.

Every frame keeps its row; validation only adds normalised columns and a
reason when the frame cannot be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canlens import schemas
from canlens.functions import frames as fx
from canlens.operators.joins import bounded_broadcast

# Validation outcomes, in the order they are checked.
REASONS = ("null_ts", "null_bus", "bad_id", "bad_payload")


def scan_frame_logs(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read logger CSV files with a declared schema; the file's path becomes
    `source_path`. A file whose header is not `timestamp,busChannel,ide,data`
    fails the job; `traces.trace_frames` reads columns in any order.

    Spark reports the path percent-encoded, so it is decoded first.
    """
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .schema(schemas.FRAME_CSV)
        .csv(path_glob)
    )
    return raw.select(
        F.url_decode(F.col("_metadata.file_path")).alias("source_path"),
        F.col("timestamp").alias("ts"),
        F.col("busChannel").alias("bus_channel"),
        "ide",
        "data",
    )


def named_frames(frame_log: DataFrame) -> DataFrame:
    """Frames with the sensor that logged them, taken from their file's path."""
    return frame_log.select(
        "source_path",
        fx.sensor_from_path(F.col("source_path")).alias("sensor"),
        F.col("bus_channel").alias("bus"),
        "ts",
        "ide",
        "data",
    )


def typed_frames(frame_log: DataFrame) -> DataFrame:
    """Frames with their sensor, typed and validated."""
    return validated_frames(named_frames(frame_log))


def validated_frames(frames: DataFrame) -> DataFrame:
    """Adds normalised ID and payload, frame ID, byte count and the first
    failing check (NULL when the frame is valid)."""
    ide_ok = fx.valid_id(F.col("ide"))
    data_ok = fx.valid_payload(F.col("data"))
    reason = (
        F.when(F.col("ts").isNull(), F.lit(REASONS[0]))
        .when(F.col("bus").isNull(), F.lit(REASONS[1]))
        .when(~ide_ok, F.lit(REASONS[2]))
        .when(~data_ok, F.lit(REASONS[3]))
    )
    return frames.select(
        "*",
        F.when(ide_ok, F.upper("ide")).alias("ide_norm"),
        fx.hex_to_id(F.col("ide")).alias("frame_id"),
        F.when(data_ok, F.upper("data")).alias("data_norm"),
        F.when(data_ok, (F.length("data") / 2).cast("int")).alias("n_bytes"),
        reason.alias("reason"),
    )


def with_file_ids(typed: DataFrame, log_files: DataFrame) -> DataFrame:
    """Attach the upload identifier of each frame's file, by exact path."""
    # A manifest row is a path and an ID (about 100 bytes): up to a million
    # files are broadcast, a larger manifest is shuffle-joined.
    manifest = bounded_broadcast(log_files.select("source_path", "file_id"), limit=1_000_000)
    return typed.join(manifest, "source_path", "left")


INGEST_COLUMNS = [
    "file_id", "sensor", "bus", "ts", "ide", "ide_norm", "frame_id", "data", "data_norm", "n_bytes", "reason",
]


def ingest_frame_logs(frame_log: DataFrame, log_files: DataFrame) -> DataFrame:
    """Every frame row, typed and validated, with its file's upload ID."""
    return with_file_ids(typed_frames(frame_log), log_files).select(*INGEST_COLUMNS)


def write_ingested(ingested: DataFrame, path: str) -> None:
    """Writes two tables in one pass, overwriting: valid frames by UTC day below
    `outcome=valid`, and those with a reason below `outcome=quarantined`.

    Rows are sorted by outcome and day within each task, so a task writes one
    file for each without a shuffle.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    (
        ingested.withColumns({"outcome": outcome, "date": F.to_date("ts")})
        .sortWithinPartitions("outcome", "date", "bus", "ts")
        .write.mode("overwrite")
        .partitionBy("outcome", "date")
        .parquet(path)
    )
