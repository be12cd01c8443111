"""Diagnostic questions over the catalog, the frames and the readings.

Each question is a function of DataFrames; its constants are parameters.
Questions about readings take the output of `decode_signals` (or its
`readings`) and are planned so that signal and time filters reach the
broadcast catalog side and the Parquet scan before any join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.functions import rdf
from canlens.operators import decode as dec
from canlens.operators import graph
from canlens.operators.catalog import Catalog
from canlens.operators.joins import bounded_broadcast

# --- messages and signals -------------------------------------------------


def list_signals(cat: Catalog) -> DataFrame:
    return cat.signals.select("signal").distinct()


def list_messages(cat: Catalog) -> DataFrame:
    return cat.messages.select("message").distinct()


def message_signal_pairs(cat: Catalog) -> DataFrame:
    return cat.signals.select("message", "signal").distinct()


def message_properties(cat: Catalog) -> DataFrame:
    return graph.triples_messages(cat.messages, dedup=False).select(F.col("p").alias("property")).distinct()


def signal_units_encodings(cat: Catalog) -> DataFrame:
    return cat.signals.where(F.col("unit").isNotNull()).select("signal", "unit", "encoding").distinct()


def largest_message(cat: Catalog) -> DataFrame:
    """The message with the most distinct signal names; ties go to the
    smallest message name, then dictionary. A top-1 over one row per
    message, so no global sort."""
    counts = cat.messages.select(
        "dbc", "message", F.size(F.array_distinct("signals")).cast("long").alias("signal_count")
    )
    return counts.orderBy(F.desc("signal_count"), "message", "dbc").limit(1)


def signals_with_unit(cat: Catalog, unit: str = "V") -> DataFrame:
    return cat.signals.where(F.col("unit") == unit).select("signal").distinct()


def signals_of_message(cat: Catalog, message: str = "EngineCtl1") -> DataFrame:
    return cat.signals.where(F.col("message") == message).select("signal").distinct()


def message_of_signal(cat: Catalog, signal: str = "Counter") -> DataFrame:
    return cat.messages.where(F.array_contains("signals", signal)).select("message").distinct()


def encoding_of_signal(cat: Catalog, signal: str = "EngCoolantTemp") -> DataFrame:
    """Every graph property of the named signal's encodings. Encodings with
    one name share an individual, so a property may show several values."""
    names = cat.signals.where(F.col("signal") == signal).select("encoding").distinct()
    wanted = cat.encodings.join(names, "encoding", "left_semi")
    triples = graph.triples_encodings(wanted, dedup=False)
    return (
        triples.join(names.select("encoding", rdf.individual(F.col("encoding")).alias("s")), "s")
        .select("encoding", F.col("p").alias("property"), F.col("o").alias("value"), F.col("o_type").alias("value_type"))
        .distinct()
    )


def signals_for_receiver(cat: Catalog, node: str = "Unknown") -> DataFrame:
    return cat.signals.where(F.array_contains("receivers", node)).select("signal").distinct().orderBy("signal")


def frame_id_of_signal(cat: Catalog, signal: str = "EngSpeed") -> DataFrame:
    carriers = cat.signals.where(F.col("signal") == signal).select("dbc", "message").distinct()
    return cat.messages.join(carriers, ["dbc", "message"], "left_semi").select("frame_id").distinct()


# --- sensors and platforms ------------------------------------------------


def sensor_transmitters(cat: Catalog) -> DataFrame:
    """Each sensor with the transmitters of the messages of its dictionary."""
    tx = cat.messages.select("dbc", F.explode("transmitters").alias("node"))
    return (
        cat.deployments.select("sensor", "dbc")
        .join(tx, "dbc")
        .select("sensor", "node")
        .distinct()
        .orderBy("sensor")
    )


def platform_sensors(cat: Catalog) -> DataFrame:
    return cat.platforms.select("platform", "sensor").distinct().orderBy("platform")


def message_platforms(cat: Catalog) -> DataFrame:
    """(message, platform) for each sensor observing a message of that name,
    once per sensor, keeping equal rows from different sensors."""
    observed = cat.sensors.select("sensor", F.explode("observes").alias("message")).distinct()
    return (
        observed.join(cat.platforms, "sensor")
        .select("message", "platform")
        .orderBy("message")
    )


def platform_of_sensor(cat: Catalog, sensor: str = "tap v07 can1") -> DataFrame:
    return cat.deployments.where(F.col("sensor") == sensor).select("platform").distinct()


def _graph_frames(frame_log: DataFrame) -> DataFrame:
    """Frames that have an IRI: ID, time and payload are all present."""
    return frame_log.where(F.col("ide").isNotNull() & F.col("ts").isNotNull() & F.col("data").isNotNull())


def hex_ids_on_bus(frame_log: DataFrame, bus: str = "v03-can1") -> DataFrame:
    return (
        _graph_frames(frame_log.where(F.col("bus_channel") == bus))
        .select(F.col("ide").alias("hex_id"))
        .distinct()
        .orderBy("hex_id")
    )


def transmitters_for_sensor(cat: Catalog, sensor: str = "tap-v03-can1") -> DataFrame:
    tx = cat.messages.select("dbc", F.explode("transmitters").alias("transmitter"))
    return cat.deployments.where(F.col("sensor") == sensor).select("dbc").join(tx, "dbc").select("transmitter").distinct()


# --- observations ---------------------------------------------------------


def observation_types(subclass_triples: DataFrame) -> DataFrame:
    return (
        subclass_triples.where(F.col("o") == rdf.SOSA + "Observation")
        .select(F.col("s").alias("class_iri"))
        .distinct()
    )


def _used_properties(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """The properties whose column has a value in some row: one count per
    column, merged from all tasks."""
    counts = rows.agg(*[F.count(c).alias(f"n_{k}") for k, c in enumerate(columns.values())])
    used = F.array(*[F.when(F.col(f"n_{k}") > 0, F.lit(p)) for k, p in enumerate(columns)])
    return counts.select(F.explode(F.array_compact(used)).alias("property"))


def frame_log_properties(frame_log: DataFrame) -> DataFrame:
    """The properties that logged frames have in the graph."""
    columns = {
        rdf.RDF_TYPE: "ide",
        rdf.DBC + "observedOn": "bus_channel",
        rdf.SOSA + "resultTime": "ts",
        rdf.SOSA + "hasSimpleResult": "data",
        rdf.DBC + "hasHexID": "ide",
    }
    return _used_properties(frame_log.dropna(subset=["ide", "ts", "data"]), columns)


def signal_log_properties(observations: DataFrame, limit: int = 10) -> DataFrame:
    """The properties that decoded readings have in the graph."""
    columns = {
        rdf.RDF_TYPE: "observation_id",
        rdf.DBC + "decodedFrom": "frame_iri",
        rdf.SOSA + "hasSimpleResult": "value",
        rdf.SOSA + "madeBySensor": "sensor",
        rdf.SOSA + "observedProperty": "signal",
        rdf.SOSA + "resultTime": "ts",
    }
    return _used_properties(observations, columns).limit(limit)


def buses_with_traffic(frame_log: DataFrame) -> DataFrame:
    return (
        _graph_frames(frame_log.where(F.col("bus_channel").isNotNull()))
        .select(F.col("bus_channel").alias("platform"))
        .distinct()
    )


def observed_units(cat: Catalog, decoded: DataFrame) -> DataFrame:
    """Units of catalog signals that have at least one decoded value."""
    with_value = decoded.where(F.col("value").isNotNull()).select("dbc", "message", "signal").distinct()
    return (
        cat.signals.where(F.col("unit").isNotNull())
        .join(with_value, ["dbc", "message", "signal"], "left_semi")
        .select("unit")
        .distinct()
    )


def latest_value(readings: DataFrame) -> DataFrame:
    """Newest reading: largest time, then largest value. One aggregate over
    (time, value) pairs, combined per partition before one final merge."""
    best = readings.agg(F.max(F.struct("ts", "value")).alias("best"))
    return best.where(F.col("best").isNotNull()).select(
        F.col("best.value").alias("value"), F.col("best.ts").alias("latest_time")
    )


def unit_of_logged_signal(cat: Catalog, decoded: DataFrame, signal: str = "EngCoolantTemp") -> DataFrame:
    """The signal's units, only if some frame decoded to it at all."""
    logged = decoded.where(F.col("signal") == signal).select("signal").limit(1)
    return (
        cat.signals.where((F.col("signal") == signal) & F.col("unit").isNotNull())
        .join(logged, "signal", "left_semi")
        .select("unit")
        .distinct()
    )


def recent_frames(frame_log: DataFrame, bus: str = "v10-can1", k: int = 300) -> DataFrame:
    """The k newest distinct frames on a bus, newest first."""
    frames = _graph_frames(frame_log.where(F.col("bus_channel") == bus))
    with_iri = frames.select(
        "ts", dec.frame_iri(F.col("ide"), F.col("ts"), F.col("data")).alias("frame_iri"), "data"
    ).dropDuplicates(["frame_iri"])
    return with_iri.orderBy(F.desc("ts"), "frame_iri").limit(k).select("frame_iri", "data")


def mean_since(readings: DataFrame, start: datetime) -> DataFrame:
    """Mean of readings at or after start (NULL when there are none)."""
    return readings.where(F.col("ts") >= F.lit(start)).agg(F.avg("value").alias("mean_value"))


def max_after(readings: DataFrame, start: datetime) -> DataFrame:
    """Largest reading strictly after start (NULL when there is none)."""
    return readings.where(F.col("ts") > F.lit(start)).agg(F.max("value").alias("max_value"))


# --- cross-signal analytics -----------------------------------------------


def correlate_on_threshold(trigger_readings: DataFrame, other_readings: DataFrame, threshold: float) -> DataFrame:
    """Trigger readings above the threshold, each with every reading of the
    other signal from the same sensor in the same whole second (or NULLs).

    An equi-join on (sensor, second): both sides are already cut to one day
    and one signal, so it shuffles only those rows.
    """
    trig = dec.with_observation_ids(trigger_readings.where(F.col("value") > threshold)).select(
        F.col("observation_id").alias("trigger_id"),
        F.col("value").alias("trigger_value"),
        "ts",
        "sensor",
        F.date_trunc("second", "ts").alias("sec"),
    )
    other = dec.with_observation_ids(other_readings).select(
        F.col("observation_id").alias("other_id"),
        F.col("value").alias("other_value"),
        "sensor",
        F.date_trunc("second", "ts").alias("sec"),
    )
    return (
        trig.join(other, ["sensor", "sec"], "left")
        .select("trigger_id", "trigger_value", "ts", "other_id", "other_value")
        .orderBy("ts")
    )


def encodings_of_largest_message(cat: Catalog) -> DataFrame:
    top = largest_message(cat).select("dbc", "message")
    return cat.signals.join(top, ["dbc", "message"]).select("message", "encoding").distinct()


def above_window_mean(readings: DataFrame, start: datetime, end: datetime, factor: float) -> DataFrame:
    """Readings in [start, end] above factor times their signal's mean over
    that range. The means are aggregated first (one row per catalog signal)
    and joined back, instead of a window over each signal, which would put a
    hot signal's rows in one task."""
    window = readings.where(F.col("ts").between(F.lit(start), F.lit(end)))
    keys = ["dbc", "message", "signal"]
    means = window.groupBy(*keys).agg(F.avg("value").alias("mean_value"))
    return (
        window.join(bounded_broadcast(means), keys)
        .where(F.col("value") > F.lit(factor) * F.col("mean_value"))
        .select("dbc", "message", "signal", "ts", "value", "mean_value")
        .orderBy("ts")
    )
