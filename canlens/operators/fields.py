"""Finds the bit fields of frames whose dictionary is unknown.

The low bits of a counting or measured value change more often than its high
bits. So along a payload, flips grow rarer within a field and jump up where the
next one begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRAME = ["bus", "frame_id", "n_bytes"]
WORD_DIGITS = 16


def _words(data: str) -> Column:
    """The payload as 64-bit words, its first byte on top of the first word."""
    count = F.ceil(F.length(data) / WORD_DIGITS).cast("int")
    padded = F.rpad(data, 128, "0")
    starts = F.sequence(F.lit(0), count - 1)
    return F.transform(starts, lambda k: F.conv(F.substr(padded, k * WORD_DIGITS + 1, F.lit(WORD_DIGITS)), 16, -10).cast("long"))


def bit_flips(frames: DataFrame) -> DataFrame:
    """How many neighbouring frames differ in each bit: bus, frame_id, n_bytes,
    n_pairs, bit and flips. Neighbours are frames of one kind in one file.

    `frames` are validated trace frames with payloads of up to 64 bytes. Only the
    frames of one kind in one file are sorted together; counts combine in each
    task before they are shuffled.
    """
    order = Window.partitionBy("source_path", *FRAME).orderBy("ts", "line_id")
    pairs = (
        frames.where("reason is null and n_bytes between 1 and 64")
        .select("source_path", *FRAME, "ts", "line_id", _words("data_norm").alias("words"))
        .withColumn("next_words", F.lead("words").over(order))
        .where("next_words is not null")
        .select(*FRAME, F.posexplode(F.zip_with("words", "next_words", lambda a, b: a.bitwiseXOR(b))).alias("word", "changed"))
    )
    # Bit 0 of a byte is its lowest; the first byte is the highest of its word.
    shifts = [56 - 8 * (bit // 8) + bit % 8 for bit in range(64)]
    counts = [F.sum(F.shiftrightunsigned("changed", shift).bitwiseAND(F.lit(1).cast("long"))) for shift in shifts]
    words = pairs.groupBy(*FRAME, "word").agg(F.count("*").alias("n_pairs"), F.array(*counts).alias("counts"))
    bits = words.select(*FRAME, "n_pairs", "word", F.posexplode("counts").alias("place", "flips"))
    return bits.select(*FRAME, "n_pairs", (F.col("word") * 64 + F.col("place")).alias("bit"), "flips").where("bit < 8 * n_bytes")


def unknown_frame_fields(frames: DataFrame, factor: float = 2) -> DataFrame:
    """Proposes the bit fields of each kind of frame from its payloads alone.

    A field is a run of bits that change; a new one starts where flips exceed
    `factor` times those of the bit before. Both byte orders are tried, and the
    one with fewer fields holds. Starts are numbered as dictionaries do.
    """
    flips = bit_flips(frames)
    byte, low = F.floor(F.col("bit") / 8), F.col("bit") % 8
    orders = F.array(
        F.struct(F.lit("LittleEndian").alias("byte_order"), F.col("bit").cast("long").alias("place")),
        F.struct(F.lit("BigEndian").alias("byte_order"), ((F.col("n_bytes") - 1 - byte) * 8 + low).cast("long").alias("place")),
    )
    along = Window.partitionBy(*FRAME, "byte_order").orderBy("place")
    before = F.coalesce(F.lag("flips").over(along), F.lit(0))
    fields = (
        flips.select("*", F.inline(orders))
        .withColumn("starts", (F.col("flips") > 0) & ((before == 0) | (F.col("flips") > F.lit(factor) * before)))
        .withColumn("field", F.count_if("starts").over(along))
        .where("flips > 0")
        .groupBy(*FRAME, "byte_order", "field", "n_pairs")
        .agg(F.count("*").cast("int").alias("bit_length"), F.min_by("bit", "place").alias("lowest"), F.max_by("bit", "place").alias("highest"))
    )
    # Little-endian is the larger name, so it wins ties.
    tried = fields.groupBy(*FRAME, "byte_order").agg(F.count("*").alias("n_fields"))
    best = tried.groupBy(*FRAME).agg(F.max(F.struct(-F.col("n_fields"), "byte_order"))["byte_order"].alias("byte_order"))
    start = F.when(F.col("byte_order") == "LittleEndian", F.col("lowest")).otherwise(F.col("highest"))
    return fields.join(best, [*FRAME, "byte_order"]).select(*FRAME, "byte_order", start.cast("int").alias("bit_start"), "bit_length", "n_pairs")
