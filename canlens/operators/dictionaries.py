"""Checks on bus dictionaries: which one fits a bus, and which would decode wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.functions import frames as fx


def best_dictionary(frame_log: DataFrame, messages: DataFrame) -> DataFrame:
    """For each bus, the dictionary whose frame IDs overlap most with those seen
    there (shared IDs by all IDs of both); ties go to the first name.

    Frames are reduced to distinct IDs by bus within each task, so what is
    shuffled and joined depends on the number of IDs, not of frames.
    """
    seen = frame_log.select(F.col("bus_channel").alias("bus"), fx.hex_to_id(F.col("ide")).alias("frame_id")).where(
        "bus is not null and frame_id is not null"
    ).distinct()
    defined = messages.select("dbc", "frame_id").distinct()
    buses = seen.groupBy("bus").agg(F.count("*").alias("n_bus_ids"))
    sizes = defined.groupBy("dbc").agg(F.count("*").alias("n_ids"))
    shared = seen.join(defined, "frame_id").groupBy("bus", "dbc").agg(F.count("*").alias("n_common"))
    overlap = F.col("n_common") / (F.col("n_bus_ids") + F.col("n_ids") - F.col("n_common"))
    best = (
        shared.join(buses, "bus").join(sizes, "dbc")
        .groupBy("bus").agg(F.min(F.struct((-overlap).alias("apart"), "dbc", "n_common")).alias("best"))
    )
    return buses.join(best, "bus", "left").select(
        "bus",
        "best.dbc",
        "n_bus_ids",
        F.coalesce("best.n_common", F.lit(0)).alias("n_common"),
        F.coalesce(-F.col("best.apart"), F.lit(0.0)).alias("overlap"),
    )


def layout_faults(signals: DataFrame, messages: DataFrame) -> DataFrame:
    """Signals that reach beyond their message, and pairs that share a bit.

    Multiplexed signals of different pages are never sent together, so they may
    share bits. The tables have a row for each bit of the dictionaries' signals.
    """
    key = ["dbc", "message"]
    # A big-endian field goes on from a byte's lowest bit to the next byte's highest.
    first = F.col("bit_start") - F.col("bit_start") % 8 + 7 - F.col("bit_start") % 8
    little = F.col("byte_order") == "LittleEndian"
    start = F.when(little, F.col("bit_start")).otherwise(first)
    place = F.explode(F.sequence(start, start + F.col("bit_length") - 1))
    placed = signals.where("bit_length > 0").select(*key, "signal", F.regexp_extract("mux", r"^m(\d+)", 1).alias("page"), little.alias("little"), place.alias("place"))
    at = F.col("place")
    bit = F.when(F.col("little"), at).otherwise(at - at % 8 + 7 - at % 8)
    bits = placed.select(*key, "signal", F.coalesce("page", F.lit("")).alias("page"), bit.alias("bit")).distinct()
    nobody = F.lit(None).cast("string")
    outside = bits.join(messages.select(*key, "data_length").distinct(), key).where("bit >= 8 * data_length")
    outside = outside.select(*key, F.lit("outside").alias("fault"), "signal", nobody.alias("other"))
    others = bits.select(*key, "bit", F.col("signal").alias("other"), F.col("page").alias("other_page"))
    overlap = bits.join(others, [*key, "bit"]).where("signal < other and (page = other_page or page = '' or other_page = '')")
    return outside.union(overlap.select(*key, F.lit("overlap").alias("fault"), "signal", "other")).distinct()
