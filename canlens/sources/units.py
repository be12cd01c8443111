"""Unit dictionaries: flat JSON objects from raw unit text to a standard code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parsed as JSON into a map, so `°` becomes `°` and keys that differ
# only by case stay separate entries. A body that is not a JSON object makes
# the job fail instead of silently giving no entries.
UNIT_MAP_TYPE = "map<string,string>"


def parse_unit_map(unit_maps: DataFrame) -> DataFrame:
    """One row per (map_name, raw_unit) entry of every unit dictionary."""
    entries = F.from_json(F.col("body"), UNIT_MAP_TYPE, {"mode": "FAILFAST"})
    parsed = unit_maps.select(
        "map_name",
        F.when(F.col("body").rlike(r"^\s*\{"), entries)
        .otherwise(F.raise_error(F.concat(F.lit("unit dictionary is not a JSON object: "), F.col("map_name"))))
        .alias("entries"),
    )
    checked = parsed.select(
        "map_name",
        F.when(F.col("entries").isNotNull(), F.col("entries"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed unit dictionary: "), F.col("map_name"))))
        .alias("entries"),
    )
    return checked.select("map_name", F.explode("entries").alias("raw_unit", "unit"))


def unit_lookup(units: DataFrame) -> DataFrame:
    """Lookup table keyed by lower-cased unit text.

    A key that already equals its lower-cased text wins; otherwise the
    smallest code among keys that match after lower-casing. Fixed size: one
    row per distinct lower-cased key of the dictionaries.
    """
    key = F.lower(F.col("raw_unit"))
    return units.groupBy(key.alias("unit_key")).agg(
        F.coalesce(
            F.min(F.when(F.col("raw_unit") == key, F.col("unit"))),
            F.min("unit"),
        ).alias("std_unit")
    )


def trimmed_unit(raw_unit):
    """Raw unit without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(raw_unit, r"^\s+|\s+$", "")
