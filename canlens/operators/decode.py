"""Decoding frames into physical readings.

A frame is matched to its message through two broadcast hash joins: bus to
dictionary (one row per bus) and (dictionary, frame ID) to the message's
layout (one row per message, its signals as an array). Both sides are sized
by the catalog, not the logs, and are size-checked before broadcasting.
The payload word is computed once per frame; only then does the row fan
out to the message's signals. The whole job is one stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlens.functions import frames as fx
from canlens.operators.catalog import Catalog
from canlens.operators import joins
from canlens.operators.joins import bounded_broadcast

DECODED_COLUMNS = ["sensor", "bus", "ts", "ide", "data", "dbc", "message", "signal", "value"]


def field_layout(s: Column) -> Column:
    """What decoding needs of a signal's definition: its field's position and
    length, its scaling, and the bytes a payload needs to hold it."""
    le = s["byte_order"] == "LittleEndian"
    lsb = fx.lowest_bit(s["bit_start"], s["bit_length"], le)
    return F.struct(
        s["signal"].alias("signal"),
        le.alias("le"),
        lsb.alias("lsb"),
        s["bit_length"].alias("bit_length"),
        s["signed"].alias("signed"),
        s["multiplier"].alias("multiplier"),
        s["value_offset"].alias("value_offset"),
        s["min_value"].alias("min_value"),
        s["max_value"].alias("max_value"),
        fx.bytes_needed(lsb, s["bit_length"], le).alias("need"),
    )


def message_layouts(blocks: DataFrame) -> DataFrame:
    """One row per message: its key and an array with every signal's layout."""
    fields = F.transform("signal_defs", field_layout)
    return blocks.select("dbc", "message", "frame_id", "data_length", fields.alias("fields"))


def matchable(typed: DataFrame, match_bus: bool = True) -> DataFrame:
    """Frames that can match a message: a time, a valid ID and (when matching
    by bus) a bus."""
    cond = F.col("ts").isNotNull() & F.col("frame_id").isNotNull()
    if match_bus:
        cond = cond & F.col("bus").isNotNull()
    return typed.where(cond)


def match_frames(typed: DataFrame, catalog: Catalog, match_bus: bool = True, signals: list[str] | None = None) -> DataFrame:
    """Join frames to the layouts of the messages they carry.

    With `match_bus` a frame matches the messages of its own bus's
    dictionary; without it, every message with the same frame ID. Passing
    `signals` keeps only messages carrying those signal names, which prunes
    the broadcast side and drops other frames at the join.
    """
    layouts = message_layouts(catalog.blocks)
    if signals is not None:
        wanted = F.array(*[F.lit(s) for s in signals])
        layouts = layouts.withColumn("fields", F.filter("fields", lambda f: F.array_contains(wanted, f["signal"])))
        layouts = layouts.where(F.size("fields") > 0)
    frames = matchable(typed, match_bus)
    if match_bus:
        bus_dict = bounded_broadcast(
            catalog.deployments.select(F.col("platform").alias("bus"), "dbc").distinct()
        )
        frames = frames.join(bus_dict, "bus")
        keys = ["dbc", "frame_id"]
    else:
        keys = ["frame_id"]
    # Layout rows are wide; lowering the general limit lowers this one too.
    layout_limit = min(joins.LAYOUT_ROW_LIMIT, joins.BROADCAST_ROW_LIMIT)
    return frames.join(bounded_broadcast(layouts, limit=layout_limit), keys)


def decode_matched(matched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fan a matched frame out to its signals and compute each value.

    The payload is read as a word once per frame. Values come out of a generator
    of their own (one row each), since Spark would otherwise compute them again
    for each use in a filter, in code too long for the JVM to compile.

    A value is NULL when the payload is missing or malformed, or the field
    does not lie within the first min(n_bytes, 8) bytes.
    """
    words = matched.withColumns(
        {
            "word_le": fx.payload_word(F.col("data_norm"), little_endian=True),
            "word_be": fx.payload_word(F.col("data_norm"), little_endian=False),
            "m": F.least("n_bytes", F.lit(8)),
        }
    )
    exploded = words.select(
        "sensor", "bus", "ts", "ide", "data", "dbc", "message", "data_norm", "word_le", "word_be", "m", *extra, F.explode("fields").alias("f"),
    )
    f = F.col("f")
    word = F.when(f["le"], F.col("word_le")).otherwise(F.col("word_be"))
    kept = ["sensor", "bus", "ts", "ide", "data", "dbc", "message", *extra]
    raw = exploded.select(*kept, "data_norm", "m", "f", fx.extract_field(word, f["lsb"], f["bit_length"], f["signed"]).alias("raw"))
    value = F.when(
        F.col("data_norm").isNotNull() & (F.col("m") >= f["need"]),
        fx.physical_value(F.col("raw"), f["signed"], f["multiplier"], f["value_offset"]),
    )
    return raw.select(
        *kept,
        f["signal"].alias("signal"),
        "raw",
        f["min_value"].alias("min_value"),
        f["max_value"].alias("max_value"),
        F.explode(F.array(value)).alias("value"),
    ).select("sensor", "bus", "ts", "ide", "data", "dbc", "message", "signal", "value", "raw", "min_value", "max_value", *extra)


def decode_signals(
    typed: DataFrame,
    catalog: Catalog,
    match_bus: bool = True,
    signals: list[str] | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One physical value per matched frame and signal of its message, with
    the frame's time, bus, sensor and payload. Repeated frames repeat rows;
    bounds are carried but not applied."""
    return decode_matched(match_frames(typed, catalog, match_bus, signals), extra)


def readings(decoded: DataFrame) -> DataFrame:
    """Decoded rows that have a value and a time."""
    return decoded.where(F.col("value").isNotNull() & F.col("ts").isNotNull())


TS_LITERAL = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FRAME_IRI_PREFIX = "http://example.org/message_log/"


def frame_iri(ide: Column, ts: Column, data: Column) -> Column:
    """IRI of a logged frame from its hex ID, time and payload (NULL without
    a payload)."""
    return F.when(
        data.isNotNull(),
        F.concat(F.lit(FRAME_IRI_PREFIX), ide, F.lit("/"), F.date_format(ts, TS_LITERAL), F.lit("/"), data),
    )


def observation_suffix(sensor: Column, bus: Column, ide: Column, ts: Column, data: Column) -> Column:
    """The part of a reading ID that depends only on its frame:
    `_<yyyyMMddHHmmss>_<16 hex digits>`."""
    digest = F.md5(
        F.concat_ws(
            "/",
            F.coalesce(sensor, F.lit("")),
            F.coalesce(bus, F.lit("")),
            F.coalesce(ide, F.lit("")),
            F.unix_micros(ts).cast("string"),
            F.coalesce(data, F.lit("")),
        )
    )
    return F.concat(F.lit("_"), F.date_format(ts, "yyyyMMddHHmmss"), F.lit("_"), F.substring(digest, 1, 16))


def observation_id(signal: Column, sensor: Column, bus: Column, ide: Column, ts: Column, data: Column) -> Column:
    """Stable reading ID: signal, UTC second, and the first 16 hex digits of
    the MD5 of the frame's sensor, bus, ID, epoch microseconds and payload.
    Identical repeated frames share IDs."""
    return F.concat(signal, observation_suffix(sensor, bus, ide, ts, data))


def with_frame_ids(typed: DataFrame) -> DataFrame:
    """Adds the frame-level parts of reading IDs and the frame IRI, so they
    are computed once per frame rather than once per signal."""
    return typed.withColumns(
        {
            "obs_suffix": observation_suffix(F.col("sensor"), F.col("bus"), F.col("ide"), F.col("ts"), F.col("data")),
            "frame_iri": frame_iri(F.col("ide"), F.col("ts"), F.col("data")),
        }
    )


def decode_with_ids(
    typed: DataFrame, catalog: Catalog, extra: tuple[str, ...] = (), signals: list[str] | None = None
) -> DataFrame:
    """Decoded readings with their IDs and frame IRIs (see
    `with_observation_ids`), the frame-level parts computed before the
    fan-out to signals."""
    decoded = decode_signals(with_frame_ids(typed), catalog, signals=signals, extra=("obs_suffix", "frame_iri", *extra))
    return decoded.withColumn("observation_id", F.concat(F.col("signal"), F.col("obs_suffix")))


def with_observation_ids(decoded: DataFrame) -> DataFrame:
    return decoded.withColumns(
        {
            "observation_id": observation_id(
                F.col("signal"), F.col("sensor"), F.col("bus"), F.col("ide"), F.col("ts"), F.col("data")
            ),
            "frame_iri": frame_iri(F.col("ide"), F.col("ts"), F.col("data")),
        }
    )


def write_observations(decoded: DataFrame, path: str) -> None:
    """Store readings partitioned by UTC day, each file sorted by signal and
    time so that signal and time filters skip row groups. No shuffle: each
    task sorts its own rows."""
    (
        decoded.withColumn("date", F.to_date("ts"))
        .sortWithinPartitions("date", "signal", "ts")
        .write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy("date")
        .parquet(path)
    )


SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def replace_days(readings: DataFrame, path: str) -> None:
    """Replace the stored readings of the days (`date`) in `readings`, which may
    come from the same table. Other days' files stay as they are.

    Stored readings take many times their size while they are sorted, so a task
    reads few files of them."""
    spark = readings.sparkSession
    before = spark.conf.get(SPLIT_BYTES)
    spark.conf.set(SPLIT_BYTES, "8m")
    try:
        (
            readings.sortWithinPartitions("date", "signal", "ts")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("date")
            .parquet(path)
        )
    finally:
        spark.conf.set(SPLIT_BYTES, before)
