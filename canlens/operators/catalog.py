"""The catalog: six tables built from a fleet's dictionaries, deployments
and unit map.

All inputs here are dictionary-sized (they do not grow with the logs), so
the joins are between small tables and Spark picks broadcast joins for
them at run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.sources import dbc as dbc_text
from canlens.sources import units as unit_text

ENCODING_SUFFIX = "Encoding"


def sensors_by_dbc(deployments: DataFrame) -> DataFrame:
    """Each dictionary with the sorted distinct sensors of the buses using it."""
    return deployments.groupBy("dbc").agg(F.array_sort(F.collect_set("sensor")).alias("sensors"))


def catalog_messages(blocks: DataFrame, deployments: DataFrame) -> DataFrame:
    """One row per dictionary message: ID, length, signals and encodings in
    written order, transmitters and the sensors that observe it."""
    names = F.transform("signal_defs", lambda s: s["signal"])
    return (
        blocks.join(sensors_by_dbc(deployments), "dbc", "left")
        .select(
            "dbc",
            "message",
            "frame_id",
            "data_length",
            names.alias("signals"),
            F.transform(names, lambda n: F.concat(n, F.lit(ENCODING_SUFFIX))).alias("encodings"),
            "transmitters",
            F.coalesce("sensors", F.array().cast("array<string>")).alias("sensors"),
        )
    )


def normalize_units(signals: DataFrame, units: DataFrame) -> DataFrame:
    """Adds `unit`: the standard code of `raw_unit`.

    The raw text is trimmed and lower-cased for the lookup. Blank or missing
    units give NULL; a unit the dictionary lacks keeps its raw text.
    """
    trimmed = unit_text.trimmed_unit(F.col("raw_unit"))
    keyed = signals.withColumn("unit_key", F.lower(trimmed)).withColumn("is_blank", trimmed == "")
    return (
        keyed.join(unit_text.unit_lookup(units), "unit_key", "left")
        .withColumn(
            "unit",
            F.when(F.col("raw_unit").isNull() | F.col("is_blank"), F.lit(None).cast("string")).otherwise(
                F.coalesce("std_unit", "raw_unit")
            ),
        )
        .drop("unit_key", "is_blank", "std_unit")
    )


def catalog_signals(blocks: DataFrame, deployments: DataFrame, units: DataFrame) -> DataFrame:
    """One row per signal: encoding name, standard unit, receivers and the
    sensors that observe its dictionary."""
    sigs = dbc_text.signals_of_blocks(blocks)
    return (
        normalize_units(sigs, units)
        .join(sensors_by_dbc(deployments), "dbc", "left")
        .select(
            "dbc",
            "message",
            "signal",
            F.concat("signal", F.lit(ENCODING_SUFFIX)).alias("encoding"),
            "unit",
            "receivers",
            F.coalesce("sensors", F.array().cast("array<string>")).alias("sensors"),
        )
    )


def catalog_encodings(blocks: DataFrame) -> DataFrame:
    """Bit layout, byte order, signedness, scaling and bounds per signal."""
    return dbc_text.signals_of_blocks(blocks).select(
        "dbc",
        "message",
        F.concat("signal", F.lit(ENCODING_SUFFIX)).alias("encoding"),
        "bit_start",
        "bit_length",
        "signed",
        "byte_order",
        "multiplier",
        "value_offset",
        "min_value",
        "max_value",
    )


def catalog_nodes(blocks: DataFrame) -> DataFrame:
    """Every transmitter and receiver name, distinct and sorted. Nodes that
    are only declared on the `BU_` line are not included."""
    senders = blocks.select(F.explode("transmitters").alias("node"))
    receivers = blocks.select(F.explode(F.flatten(F.transform("signal_defs", lambda s: s["receivers"]))).alias("node"))
    return senders.unionByName(receivers).distinct().orderBy("node")


def catalog_platforms(deployments: DataFrame) -> DataFrame:
    """Each bus and the sensor it hosts."""
    return deployments.select("platform", "sensor").distinct()


def catalog_sensors(deployments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each sensor, its bus (the smallest if several) and the sorted names
    of every message its dictionaries define."""
    messages_by_dbc = blocks.groupBy("dbc").agg(F.collect_set("message").alias("names"))
    return (
        deployments.join(messages_by_dbc, "dbc", "left")
        .groupBy("sensor")
        .agg(
            F.min("platform").alias("platform"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("names", F.array().cast("array<string>")))))).alias(
                "observes"
            ),
        )
        .select("sensor", "platform", F.lit(None).cast("string").alias("made_observation"), "observes")
    )


def unknown_units(blocks: DataFrame, units: DataFrame) -> DataFrame:
    """Raw unit texts the dictionary cannot map, with how many signals use them."""
    sigs = dbc_text.signals_of_blocks(blocks).select("raw_unit")
    trimmed = unit_text.trimmed_unit(F.col("raw_unit"))
    candidates = sigs.where(F.col("raw_unit").isNotNull() & (trimmed != "")).withColumn("unit_key", F.lower(trimmed))
    return (
        candidates.join(unit_text.unit_lookup(units), "unit_key", "left_anti")
        .groupBy("raw_unit")
        .agg(F.count(F.lit(1)).alias("n_signals"))
        .orderBy(F.desc("n_signals"), "raw_unit")
    )


def missing_dictionaries(deployments: DataFrame, dbc_files: DataFrame) -> DataFrame:
    """Deployments whose dictionary is not among the DBC files."""
    return deployments.join(dbc_files.select("dbc"), "dbc", "left_anti").select("platform", "dbc", "sensor")


@dataclass
class Catalog:
    """The catalog of a fleet, derived lazily from its three input tables."""

    dbc_files: DataFrame
    deployments: DataFrame
    unit_maps: DataFrame

    @cached_property
    def blocks(self) -> DataFrame:
        """Parsed dictionaries, cached: they are small (one row per message)
        and every catalog table and the decoder read them."""
        return dbc_text.parse_dbc_blocks(self.dbc_files).cache()

    @cached_property
    def units(self) -> DataFrame:
        return unit_text.parse_unit_map(self.unit_maps)

    @cached_property
    def messages(self) -> DataFrame:
        return catalog_messages(self.blocks, self.deployments)

    @cached_property
    def signals(self) -> DataFrame:
        return catalog_signals(self.blocks, self.deployments, self.units)

    @cached_property
    def encodings(self) -> DataFrame:
        return catalog_encodings(self.blocks)

    @cached_property
    def nodes(self) -> DataFrame:
        return catalog_nodes(self.blocks)

    @cached_property
    def platforms(self) -> DataFrame:
        return catalog_platforms(self.deployments)

    @cached_property
    def sensors(self) -> DataFrame:
        return catalog_sensors(self.deployments, self.blocks)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "catalog_messages": self.messages,
            "catalog_signals": self.signals,
            "catalog_encodings": self.encodings,
            "catalog_nodes": self.nodes,
            "catalog_platforms": self.platforms,
            "catalog_sensors": self.sensors,
        }
