"""Runnable jobs: each takes a Spark session and the folder holding a fleet's
input tables, and returns the job's result as a DataFrame.

Jobs that must store data (the catalog, ingested frames, observations, the
daily summary, the flat sheet) write below `session.output_dir` and return
what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import logging
import math
import re
import uuid
from datetime import date, datetime, timedelta, timezone
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canlens.functions import rdf
from canlens.operators import analytics, corrections, decode, dictionaries, fields, graph, inference, quality, quantiles, segments, sequences, timing
from canlens.operators.catalog import Catalog, missing_dictionaries, unknown_units
from canlens.plans import questions as cq
from canlens.session import checkpoint_dir, ensure_utc, output_dir
from canlens.sources import dbc as dbc_text
from canlens.sources import frames as frames_src
from canlens.sources import ontology as onto
from canlens.sources import sinks, traces, units
from canlens.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

UTC = timezone.utc

# Frames of one task where their readings or triples are sorted or written: the
# readings of so many frames are sorted in memory.
FRAMES_PER_TASK = 400_000


class Fleet:
    """A fleet's input tables and the frames derived from them, lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        # What an earlier job of this session cached of these tables may be out
        # of date by now.
        for name in ("dbc_files", "deployments", "unit_maps", "axiom_lines", "log_files", "log_lines", "frame_log"):
            spark.catalog.refreshByPath(table_path(tables_dir, name))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self.table("dbc_files"), self.table("deployments"), self.table("unit_maps"))

    @cached_property
    def raw_frame_log(self) -> DataFrame:
        """The frame log as stored (its files are listed once)."""
        return self.table("frame_log")

    @cached_property
    def frame_log(self) -> DataFrame:
        """The frame log, spread over the cluster's cores when the files give
        fewer input splits than that (a large log has many splits already,
        so no shuffle is added there). Filters and column pruning still
        reach the Parquet scan below the spread."""
        frames = self.raw_frame_log
        cores = self.spark.sparkContext.defaultParallelism
        if frames.rdd.getNumPartitions() < cores:
            frames = frames.repartition(cores)
        return frames

    @cached_property
    def full_tasks(self) -> int:
        """How many tasks of FRAMES_PER_TASK the log fills. Only the files'
        footers are read for it."""
        return math.ceil(self.raw_frame_log.count() / FRAMES_PER_TASK)

    @cached_property
    def frames_to_store(self) -> DataFrame:
        """The frame log in parts whose rows a task can sort in memory. A file's
        frames of the same minute stay together, since neighbours compress well
        on their way; those of longer would crowd one task after a busy hour."""
        frames = self.raw_frame_log
        parts = max(self.spark.sparkContext.defaultParallelism, self.full_tasks)
        if frames.rdd.getNumPartitions() < parts:
            frames = frames.repartition(parts, "source_path", F.floor(F.unix_seconds("ts") / 60))
        return frames

    @cached_property
    def fanout_partitions(self) -> int:
        """Partitions for a shuffle whose output is then multiplied many
        times (frames to triples). Fixed, because adaptive execution would
        size it from the shuffle's small input and leave one task to
        generate everything: at least four per core, one per input split (so
        a large log keeps its parallelism) and one per FRAMES_PER_TASK, and
        never fewer than the session's shuffle partitions."""
        splits = self.raw_frame_log.rdd.getNumPartitions()
        cores = self.spark.sparkContext.defaultParallelism
        configured = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(4 * cores, splits, self.full_tasks, configured)

    def typed(self, where=None) -> DataFrame:
        """Typed frames; `where` filters raw columns before typing, so it
        reaches the Parquet scan."""
        fl = self.frame_log if where is None else self.frame_log.where(where)
        return frames_src.typed_frames(fl)

    def decoded(self, match_bus: bool = True, signals=None, where=None, extra=()) -> DataFrame:
        return decode.decode_signals(self.typed(where), self.catalog, match_bus, signals, extra)

    def readings(self, signals=None, where=None) -> DataFrame:
        return decode.readings(self.decoded(signals=signals, where=where))

    def readings_to_store(self) -> DataFrame:
        """All decoded readings, for `decode.write_observations`."""
        typed = frames_src.typed_frames(self.frames_to_store)
        return decode.decode_signals(typed, self.catalog).select(*decode.DECODED_COLUMNS)

    def matched(self) -> DataFrame:
        """Frames joined to their message (one row per frame and message)."""
        return decode.match_frames(self.typed(), self.catalog)

    def observations(self) -> DataFrame:
        return decode.decode_with_ids(self.typed(), self.catalog)

    def graph_observations(self, signals=None, where=None) -> tuple[DataFrame, bool]:
        """Readings for the graph, decoded from distinct frames.

        Identical frames decode to identical readings with the same IDs, so
        deduplicating the frames (one row per frame) makes every reading ID
        unique, as long as no dictionary defines a frame ID twice; the flag
        says whether the triples still need a distinct of their own. The
        check reads only the small cached dictionary table.

        A frame without a payload shares its IDs with one whose payload is
        empty. The latter says more, so it stays.
        """
        keys = ["sensor", "bus", "ts", "ide", "payload"]
        log = self.raw_frame_log if where is None else self.raw_frame_log.where(where)
        frames = (
            frames_src.named_frames(log)
            .withColumn("payload", F.coalesce("data", F.lit("")))
            .repartition(self.fanout_partitions, *keys)
            .groupBy(*keys)
            .agg(F.bool_or(F.col("data").isNotNull()).alias("given"))
            .select("sensor", "bus", "ts", "ide", F.when(F.col("given"), F.col("payload")).alias("data"))
        )
        frames = frames_src.validated_frames(frames).withColumns(
            {"sensor_iri": rdf.individual(F.col("sensor")), "ts_lex": rdf.datetime_literal(F.col("ts"))}
        )
        frames = frames.withColumn("graph_frame_iri", graph.frame_subject(F.col("ide"), F.col("ts_lex"), F.col("data")))
        decoded = decode.decode_with_ids(frames, self.catalog, extra=("sensor_iri", "ts_lex", "graph_frame_iri"), signals=signals)
        # The suffix of a reading ID has only unreserved characters, so the
        # reading's IRI is the signal's IRI followed by it.
        signal_iri = rdf.individual(F.col("signal"))
        obs = decoded.withColumns({"signal_iri": signal_iri, "obs_iri": F.concat(signal_iri, F.col("obs_suffix"))})
        shared = (
            self.catalog.blocks.groupBy("dbc", "frame_id").count().where(F.col("count") > 1).limit(1).count() > 0
        )
        return obs, shared

    @cached_property
    def ontology(self) -> DataFrame:
        return onto.ontology_triples(self.table("axiom_lines"))

    def out(self, job: str) -> str:
        key = hashlib.md5(self.tables_dir.encode()).hexdigest()[:10]
        return output_dir(self.spark, job, key)

    def shared_triples(self, only=None) -> DataFrame:
        """Catalog and ontology: small tables that describe the same individuals."""
        cat = self.catalog
        small = [
            graph.triples_nodes(cat.nodes, only, dedup=False),
            graph.triples_messages(cat.messages, only, dedup=False),
            graph.triples_signals(cat.signals, only, dedup=False),
            graph.triples_sensors(cat.sensors, only, dedup=False),
            graph.triples_encodings(cat.encodings, only, dedup=False),
            graph.triples_platforms(cat.platforms, only, dedup=False),
        ]
        if only is None or rdf.RDFS_SUBCLASS in set(only):
            small.insert(0, graph.triples_subclasses(self.ontology))
        return graph.knowledge_graph(small)

    def graph_mappings(self, only=None, signals=None) -> tuple[DataFrame, list[graph.Mapping]]:
        """The graph (with the readings of these signals only, if given) in two kinds: the triples of individuals that several rows
        describe, and the mappings whose rows are one individual each. Their
        subjects are disjoint, and the mappings' triples come out distinct
        without a shuffle of their own."""
        small = self.shared_triples(only)
        frames = graph.frame_mapping(self.raw_frame_log, self.fanout_partitions)
        obs, shared_ids = self.graph_observations(signals)
        readings = graph.observation_mapping(obs)
        if shared_ids:
            return graph.union_all([small, readings.triples(only).distinct()]), [frames]
        return small, [frames, readings]

    def knowledge_graph(self, only=None) -> DataFrame:
        small, mappings = self.graph_mappings(only)
        return graph.union_all([small, *(m.triples(only) for m in mappings)])

    @cached_property
    def closure(self) -> DataFrame:
        return inference.subclass_closure(graph.triples_subclasses(self.ontology))


def _utc(*args) -> datetime:
    return datetime(*args, tzinfo=UTC)


# --- sources and catalog --------------------------------------------------


def parse_dbc_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dbc_text.parse_dbc_messages(Fleet(spark, tables_dir).table("dbc_files"))


def parse_dbc_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dbc_text.parse_dbc_signals(Fleet(spark, tables_dir).table("dbc_files"))


def parse_unit_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units.parse_unit_map(Fleet(spark, tables_dir).table("unit_maps"))


def catalog_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).catalog.messages


def catalog_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).catalog.signals


def catalog_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).catalog.encodings


def catalog_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).catalog.nodes


def catalog_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).catalog.platforms


def catalog_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).catalog.sensors


def unknown_units_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = Fleet(spark, tables_dir).catalog
    return unknown_units(cat.blocks, cat.units)


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six catalog tables (overwriting) and two reports beside them,
    unmapped_units and missing_dictionaries (deployments without one), and
    return one row per signal with its encoding and its message's frame ID."""
    fleet = Fleet(spark, tables_dir)
    cat = fleet.catalog
    paths = sinks.write_tables(cat.tables(), fleet.out("catalog"))
    reports = {
        "unmapped_units": unknown_units(cat.blocks, cat.units),
        "missing_dictionaries": missing_dictionaries(cat.deployments, fleet.table("dbc_files")),
    }
    for name, path in sinks.write_tables(reports, fleet.out("catalog")).items():
        n = spark.read.schema(reports[name].schema).parquet(path).count()
        if n:
            log.warning("%d rows in the report %s", n, path)
    sig = spark.read.parquet(paths["catalog_signals"])
    enc = spark.read.parquet(paths["catalog_encodings"]).drop("min_value", "max_value")
    msg = spark.read.parquet(paths["catalog_messages"]).select("dbc", "message", "frame_id")
    return (
        sig.join(enc, ["dbc", "message", "encoding"])
        .join(msg, ["dbc", "message"])
        .select(
            "dbc", "message", "signal", "frame_id", "encoding", "unit", "bit_start", "bit_length",
            "signed", "byte_order", "multiplier", "value_offset",
        )
    )


def flatten_catalog_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the message sheet, exploded in lockstep, as `;`-separated text."""
    fleet = Fleet(spark, tables_dir)
    sheet = sinks.flatten_catalog_sheets(fleet.catalog.messages)
    sinks.write_sheet(sheet, fleet.out("message_sheet"))
    return sheet


def scan_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog and the class hierarchy as sheets that people can check,
    load all of them back, and return each signal as the sheets describe it."""
    fleet = Fleet(spark, tables_dir)
    tables = {**fleet.catalog.tables(), "triples_subclasses": graph.triples_subclasses(fleet.ontology)}
    paths = sinks.write_catalog_csv(tables, fleet.out("catalog_sheets"))
    sheets = {name: sinks.scan_catalog_csv(spark, path, tables[name].schema) for name, path in paths.items()}
    # Stored typed, so that a cell that does not fit its column fails here.
    stored = sinks.write_tables(sheets, fleet.out("catalog_from_sheets"))
    back = {name: spark.read.schema(tables[name].schema).parquet(path) for name, path in stored.items()}
    messages = back["catalog_messages"].select("dbc", "message", "frame_id", "transmitters")
    return (
        back["catalog_signals"]
        .join(back["catalog_encodings"], ["dbc", "message", "encoding"])
        .join(messages, ["dbc", "message"])
        .select(
            "dbc", "message", "signal", "frame_id", "transmitters", "receivers", "encoding", "unit", "bit_start",
            "bit_length", "signed", "byte_order", "multiplier", "value_offset", "min_value", "max_value",
        )
    )


def ingest_frame_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and validate every frame; store valid frames by day and the rest
    in quarantine; return both, read back."""
    fleet = Fleet(spark, tables_dir)
    ingested = frames_src.ingest_frame_logs(fleet.frames_to_store, fleet.table("log_files"))
    path = fleet.out("frames")
    frames_src.write_ingested(ingested, path)
    # The schema is given, since the table may be empty.
    return spark.read.schema(ingested.schema).parquet(path).select(*frames_src.INGEST_COLUMNS)


def scan_frame_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frames of all raw CSV traces, each field found by its header."""
    return traces.trace_frames(Fleet(spark, tables_dir).table("log_lines"))


def signal_gaps(spark: SparkSession, tables_dir: str, multiple: float = 3) -> DataFrame:
    """Missing cycles in the traces: pauses longer than `multiple` cycle times."""
    fleet = Fleet(spark, tables_dir)
    cycles = dbc_text.cycle_times(fleet.table("dbc_files"), fleet.catalog.blocks)
    return timing.signal_gaps(traces.trace_frames(fleet.table("log_lines")), fleet.catalog, cycles, multiple)


def out_of_order_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traces not written in time order, to set lateness limits by."""
    return timing.out_of_order_frames(scan_frame_logs(spark, tables_dir))


def detect_multivalue_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the catalog's sheets hold lists in one cell."""
    sheets = []
    for name, table in Fleet(spark, tables_dir).catalog.tables().items():
        flags = sinks.detect_multivalue_columns(sinks.flat_table(table), table.columns)
        sheets.append(flags.select(F.lit(name).alias("sheet"), F.col("column").alias("column_name"), "is_multi"))
    return graph.union_all(sheets)


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the catalog tables, frames and observations as views."""
    fleet = Fleet(spark, tables_dir)
    views = dict(fleet.catalog.tables())
    views["frames"] = fleet.typed()
    views["observations"] = fleet.observations().select(
        "observation_id", "frame_iri", "sensor", "bus", "dbc", "message", "signal", "ts", "value"
    )
    return sinks.register_views(spark, views)


# --- decoding -------------------------------------------------------------


def decode_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every frame, store the readings by day (sorted by signal and
    time within each file), and return them read back."""
    fleet = Fleet(spark, tables_dir)
    path = fleet.out("observations")
    decoded = fleet.readings_to_store()
    decode.write_observations(decoded, path)
    return spark.read.schema(decoded.schema).parquet(path).select(*decode.DECODED_COLUMNS)


def apply_catalog_corrections(spark: SparkSession, tables_dir: str, changed: list[corrections.Correction]) -> DataFrame:
    """Correct the encodings that build_catalog stored and the readings that
    decode_signals stored, rewriting only days with changed readings. Returns
    how many readings changed by day and signal, with their means."""
    fleet = Fleet(spark, tables_dir)
    encodings = f"{fleet.out('catalog')}/catalog_encodings"
    return corrections.apply_corrections(spark, changed, fleet.out("observations"), encodings, fleet.out("corrections"))


def decode_signals_any_bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).decoded(match_bus=False).select(*decode.DECODED_COLUMNS)


def observation_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).observations().select(
        "observation_id", "frame_iri", "sensor", "bus", "signal", "ts", "value"
    )


def unmatched_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return quality.unmatched_frames(fleet.typed(), fleet.catalog)


def frame_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.frame_quality_by_day(Fleet(spark, tables_dir).typed())


def payload_length_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payload_length_mismatch(Fleet(spark, tables_dir).matched())


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.out_of_range_readings(Fleet(spark, tables_dir).decoded())


def repeated_frame_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_frame_rows(Fleet(spark, tables_dir).frame_log)


def late_file_arrivals(spark: SparkSession, tables_dir: str, delay: timedelta = timedelta(days=1)) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return quality.late_file_arrivals(fleet.table("log_files"), fleet.frame_log, delay)


def latest_frame_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_frame_per_id(Fleet(spark, tables_dir).typed())


def daily_signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-day summary partitioned by day and return it read back."""
    fleet = Fleet(spark, tables_dir)
    path = fleet.out("daily_signal_summary")
    summary = analytics.daily_signal_summary(fleet.readings())
    analytics.write_daily_summary(summary, path)
    return spark.read.schema(summary.schema).parquet(path).select(
        "sensor", "dbc", "message", "signal", "day", "n", "min_value", "max_value", "mean_value"
    )


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_value_quantiles(Fleet(spark, tables_dir).readings())


def approx_distinct_ids_per_bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_ids_per_bus(Fleet(spark, tables_dir).typed())


def message_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.message_rates(Fleet(spark, tables_dir).matched())


def silent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return analytics.silent_messages(fleet.catalog, fleet.matched())


def shared_frame_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.shared_frame_ids(Fleet(spark, tables_dir).catalog.blocks)


def signal_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.signal_name_collisions(Fleet(spark, tables_dir).catalog.blocks)


def state_durations(spark: SparkSession, tables_dir: str, max_hold: timedelta = timedelta(minutes=10)) -> DataFrame:
    """How long each sensor's signals spent in each named state."""
    fleet = Fleet(spark, tables_dir)
    labels = dbc_text.value_labels(fleet.table("dbc_files"), fleet.catalog.blocks)
    return timing.state_durations(fleet.readings(), labels, max_hold)


def align_signals(
    spark: SparkSession,
    tables_dir: str,
    signals: tuple[str, ...] = ("EngSpeed", "EngCoolantTemp", "EngOilPressure", "EngFuelRate"),
    step: timedelta = timedelta(minutes=1),
    max_age: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Each sensor's signals side by side on a time grid, for plots and models."""
    readings = Fleet(spark, tables_dir).readings(signals=list(signals))
    return timing.align_signals(readings, list(signals), step, max_age)


def lagged_correlation(
    spark: SparkSession,
    tables_dir: str,
    signals: tuple[str, ...] = ("EngSpeed", "EngCoolantTemp", "EngOilPressure", "EngFuelRate"),
    step: timedelta = timedelta(minutes=1),
    max_lag: int = 30,
) -> DataFrame:
    """How strongly one signal follows another after each delay, to find what drives what."""
    return timing.lagged_correlation(Fleet(spark, tables_dir).readings(signals=list(signals)), list(signals), step, max_lag)


def unknown_frame_fields(spark: SparkSession, tables_dir: str, factor: float = 2) -> DataFrame:
    """Bit fields of all traced frames, proposed without a dictionary."""
    return fields.unknown_frame_fields(frames_src.validated_frames(scan_frame_logs(spark, tables_dir)), factor)


def best_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary that fits each bus best, to fill in or check deployments."""
    fleet = Fleet(spark, tables_dir)
    return dictionaries.best_dictionary(fleet.raw_frame_log, dbc_text.parse_dbc_messages(fleet.table("dbc_files")))


def dictionary_layout_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals that overlap or don't fit their message, which would decode wrongly."""
    files = Fleet(spark, tables_dir).table("dbc_files")
    return dictionaries.layout_faults(dbc_text.parse_dbc_signals(files), dbc_text.parse_dbc_messages(files))


WEEKS = tuple((date(2024, 1, day), date(2024, 1, day + 6)) for day in (1, 8, 15, 22))


def stored_quantiles(
    spark: SparkSession, tables_dir: str, periods: tuple[tuple[date, date], ...] = (*WEEKS, (date(2024, 1, 1), date(2024, 1, 31)))
) -> DataFrame:
    """Stores daily sketches of all signals, and answers the quantiles of any
    periods from them. Frames are read for the sketches only."""
    fleet = Fleet(spark, tables_dir)
    path = fleet.out("signal_sketches")
    sketches = quantiles.daily_sketches(fleet.readings())
    quantiles.store_sketches(sketches, path)
    return quantiles.period_quantiles(spark.read.schema(sketches.schema).parquet(path), list(periods))


def signal_segments(spark: SparkSession, tables_dir: str, max_errors: dict[str, float] | None = None) -> DataFrame:
    """Stores all readings as straight lines and returns them. The error is given
    by signal name; for other signals it is small enough that rounding restores
    their raw values."""
    fleet = Fleet(spark, tables_dir)
    given = {"EngSpeed": 90.0, "EngCoolantTemp": 5.5} if max_errors is None else max_errors
    error = F.lit(0.4) * F.abs("multiplier")
    for signal, limit in given.items():
        error = F.when(F.col("signal") == signal, F.lit(limit)).otherwise(error)
    errors = dbc_text.signals_of_blocks(fleet.catalog.blocks).groupBy("dbc", "message", "signal").agg(F.max(error).alias("max_error"))
    work = f"{checkpoint_dir(spark).rstrip('/')}/segments-{uuid.uuid4().hex}"
    lines = segments.signal_segments(fleet.readings(), errors, work)
    path = fleet.out("signal_segments")
    lines.write.mode("overwrite").parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def states_before_fault(
    spark: SparkSession,
    tables_dir: str,
    fault: str = "Fault",
    window: timedelta = timedelta(minutes=30),
    min_percent: int = 30,
    max_length: int = 3,
) -> DataFrame:
    """Stores all changes between named states, and finds the sequences of them
    that often come before a fault."""
    fleet = Fleet(spark, tables_dir)
    labels = dbc_text.value_labels(fleet.table("dbc_files"), fleet.catalog.blocks)
    changes = sequences.state_changes(fleet.readings(), labels)
    path = fleet.out("state_changes")
    changes.write.mode("overwrite").parquet(path)
    return sequences.states_before_fault(spark.read.schema(changes.schema).parquet(path), fault, window, min_percent, max_length)


# --- graph ----------------------------------------------------------------


def knowledge_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).knowledge_graph()


def match_triples(
    spark: SparkSession,
    tables_dir: str,
    patterns: tuple[tuple[str, str, str], ...] = (
        ("?reading", rdf.SOSA + "observedProperty", rdf.INDIVIDUALS + "EngCoolantTemp"),
        ("?reading", rdf.SOSA + "hasSimpleResult", "?value"),
        ("?reading", rdf.DBC + "decodedFrom", "?frame"),
        ("?frame", rdf.DBC + "observedOn", "?bus"),
    ),
) -> DataFrame:
    """Answers a graph question given as triple patterns; by default, the
    readings of a temperature with their frames and buses."""
    fleet = Fleet(spark, tables_dir)
    observed = rdf.SOSA + "observedProperty"

    def triples_with(p: str | None, known: list[tuple[str, str]]) -> DataFrame:
        only = p and [p]
        # A named signal narrows the readings before their frames are decoded.
        names = [unquote(o.removeprefix(rdf.INDIVIDUALS)) for q, o in known if q == observed]
        small, mappings = fleet.graph_mappings(only, names or None)
        return graph.union_all([small, *(m.having(known).triples(only) for m in mappings)])

    return graph.match_triples(triples_with, list(patterns))


def stored_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the whole graph, divided by property, and counts what each one has."""
    fleet = Fleet(spark, tables_dir)
    graph.store_graph(*fleet.graph_mappings(), fleet.out("graph"))
    return graph.property_counts(graph.read_graph(spark, fleet.out("graph")))


def match_stored_triples(spark: SparkSession, tables_dir: str, patterns: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """As `match_triples`, from what `stored_graph` stored."""
    stored = graph.read_graph(spark, Fleet(spark, tables_dir).out("graph"))
    return graph.match_triples(lambda p, _: stored if p is None else stored.where(F.col("p") == p), list(patterns))


# Signal, second and digest, as `decode.observation_id` writes them.
READING_ID = re.compile(r"(.+)_(\d{14})_[0-9a-f]{16}", re.DOTALL)


def _named_readings(names: tuple[str, ...]) -> list[tuple[str, datetime]]:
    """Signal and second of the names that are built like reading IDs."""
    found = []
    for name in names:
        if match := READING_ID.fullmatch(name):
            try:
                found.append((match[1], datetime.strptime(match[2], "%Y%m%d%H%M%S").replace(tzinfo=UTC)))
            except ValueError:
                continue  # No such time, so no such reading.
    return found


def properties_of(
    spark: SparkSession,
    tables_dir: str,
    names: tuple[str, ...] = ("EngineCtl1", "EngCoolantTemp", "tap v07 can1", "v07-can1"),
) -> DataFrame:
    """Everything the graph says about the individuals with these names.

    The log is read only for names built like reading IDs, and of it only the
    seconds and signals that they name."""
    fleet = Fleet(spark, tables_dir)
    triples = fleet.shared_triples()
    if found := _named_readings(names):
        during = F.lit(False)
        for _, second in found:
            during = during | ((F.col("ts") >= F.lit(second)) & (F.col("ts") < F.lit(second + timedelta(seconds=1))))
        obs, shared_ids = fleet.graph_observations([signal for signal, _ in found], during)
        readings = graph.observation_mapping(obs).triples()
        triples = graph.union_all([triples, readings.distinct() if shared_ids else readings])
    return graph.properties_of(triples, list(names))


def export_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the graph and its ontology as gzipped N-Triples text, which other
    graph tools load as it is, and returns the lines."""
    fleet = Fleet(spark, tables_dir)
    small, mappings = fleet.graph_mappings()
    small = graph.knowledge_graph([small, fleet.ontology])
    lines = graph.ntriples(graph.union_all([small, *(m.triples() for m in mappings)]))
    path = fleet.out("graph_text")
    graph.write_text(lines, path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def triples_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return graph.triples_frames(fleet.raw_frame_log, partitions=fleet.fanout_partitions)


def triples_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triples_nodes(Fleet(spark, tables_dir).catalog.nodes)


def triples_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triples_messages(Fleet(spark, tables_dir).catalog.messages)


def triples_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triples_signals(Fleet(spark, tables_dir).catalog.signals)


def triples_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, shared_ids = Fleet(spark, tables_dir).graph_observations()
    triples = graph.observation_mapping(obs).triples()
    return triples.distinct() if shared_ids else triples


def triples_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triples_sensors(Fleet(spark, tables_dir).catalog.sensors)


def triples_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triples_encodings(Fleet(spark, tables_dir).catalog.encodings)


def triples_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triples_platforms(Fleet(spark, tables_dir).catalog.platforms)


def ontology_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).ontology


def triples_subclasses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triples_subclasses(Fleet(spark, tables_dir).ontology)


def subclass_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fleet(spark, tables_dir).closure


def infer_subclass_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    types, mappings = fleet.graph_mappings(only=[rdf.RDF_TYPE])
    return inference.infer_subclass_types(types, fleet.closure, mappings)


def infer_property_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    triples, mappings = fleet.graph_mappings()
    return inference.infer_property_types(triples, inference.property_axioms(fleet.ontology), mappings)


def disjointness_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated, subclass-inferred and property-inferred types, checked
    against the disjointness axioms."""
    fleet = Fleet(spark, tables_dir)
    triples, mappings = fleet.graph_mappings()
    closure, axioms = fleet.closure, inference.property_axioms(fleet.ontology)
    pairs = inference.disjoint_pairs(fleet.ontology)
    types = [
        inference.stated_types(triples),
        inference.subclass_types(triples, closure),
        inference.property_types(triples, axioms),
        *(inference.object_types(m, axioms) for m in mappings),
    ]
    rows = [inference.types_with_conflicts(m, closure, axioms, pairs, mappings) for m in mappings]
    all_types = graph.union_all([*types, *(r for r in rows if r is not None)])
    return inference.disjointness_violations(all_types, pairs)


def properties_of_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inference.properties_of_class(*Fleet(spark, tables_dir).graph_mappings())


# --- diagnostic questions -------------------------------------------------


def list_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.list_signals(Fleet(spark, tables_dir).catalog)


def list_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.list_messages(Fleet(spark, tables_dir).catalog)


def message_signal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.message_signal_pairs(Fleet(spark, tables_dir).catalog)


def message_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.message_properties(Fleet(spark, tables_dir).catalog)


def signal_units_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.signal_units_encodings(Fleet(spark, tables_dir).catalog)


def largest_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.largest_message(Fleet(spark, tables_dir).catalog)


def signals_with_unit(spark: SparkSession, tables_dir: str, unit: str = "V") -> DataFrame:
    return cq.signals_with_unit(Fleet(spark, tables_dir).catalog, unit)


def signals_of_message(spark: SparkSession, tables_dir: str, message: str = "EngineCtl1") -> DataFrame:
    return cq.signals_of_message(Fleet(spark, tables_dir).catalog, message)


def message_of_signal(spark: SparkSession, tables_dir: str, signal: str = "Counter") -> DataFrame:
    return cq.message_of_signal(Fleet(spark, tables_dir).catalog, signal)


def encoding_of_signal(spark: SparkSession, tables_dir: str, signal: str = "EngCoolantTemp") -> DataFrame:
    return cq.encoding_of_signal(Fleet(spark, tables_dir).catalog, signal)


def signals_for_receiver(spark: SparkSession, tables_dir: str, node: str = "Unknown") -> DataFrame:
    return cq.signals_for_receiver(Fleet(spark, tables_dir).catalog, node)


def frame_id_of_signal(spark: SparkSession, tables_dir: str, signal: str = "EngSpeed") -> DataFrame:
    return cq.frame_id_of_signal(Fleet(spark, tables_dir).catalog, signal)


def sensor_transmitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.sensor_transmitters(Fleet(spark, tables_dir).catalog)


def platform_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.platform_sensors(Fleet(spark, tables_dir).catalog)


def message_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.message_platforms(Fleet(spark, tables_dir).catalog)


def platform_of_sensor(spark: SparkSession, tables_dir: str, sensor: str = "tap v07 can1") -> DataFrame:
    return cq.platform_of_sensor(Fleet(spark, tables_dir).catalog, sensor)


def hex_ids_on_bus(spark: SparkSession, tables_dir: str, bus: str = "v03-can1") -> DataFrame:
    return cq.hex_ids_on_bus(Fleet(spark, tables_dir).frame_log, bus)


def transmitters_for_sensor(spark: SparkSession, tables_dir: str, sensor: str = "tap-v03-can1") -> DataFrame:
    return cq.transmitters_for_sensor(Fleet(spark, tables_dir).catalog, sensor)


def observation_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.observation_types(graph.triples_subclasses(Fleet(spark, tables_dir).ontology))


def frame_log_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.frame_log_properties(Fleet(spark, tables_dir).frame_log)


def signal_log_properties(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return cq.signal_log_properties(Fleet(spark, tables_dir).observations(), limit)


def buses_with_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.buses_with_traffic(Fleet(spark, tables_dir).frame_log)


def observed_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return cq.observed_units(fleet.catalog, fleet.decoded())


def latest_value(spark: SparkSession, tables_dir: str, signal: str = "EngCoolantTemp") -> DataFrame:
    return cq.latest_value(Fleet(spark, tables_dir).readings(signals=[signal]))


def unit_of_logged_signal(spark: SparkSession, tables_dir: str, signal: str = "EngCoolantTemp") -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return cq.unit_of_logged_signal(fleet.catalog, fleet.decoded(signals=[signal]), signal)


def recent_frames(spark: SparkSession, tables_dir: str, bus: str = "v10-can1", k: int = 300) -> DataFrame:
    return cq.recent_frames(Fleet(spark, tables_dir).frame_log, bus, k)


def mean_since(
    spark: SparkSession, tables_dir: str, signal: str = "EngOilPressure", start: datetime = _utc(2024, 1, 28)
) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return cq.mean_since(fleet.readings(signals=[signal], where=F.col("ts") >= F.lit(start)), start)


def max_after(
    spark: SparkSession, tables_dir: str, signal: str = "EngSpeed", start: datetime = _utc(2024, 1, 30, 14)
) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    return cq.max_after(fleet.readings(signals=[signal], where=F.col("ts") > F.lit(start)), start)


def correlate_on_threshold(
    spark: SparkSession,
    tables_dir: str,
    trigger: str = "EngCoolantTemp",
    threshold: float = 70.0,
    day: datetime = _utc(2024, 1, 15),
    other: str = "EngFuelRate",
) -> DataFrame:
    """The day filter is applied to the frame scan of both sides, since a
    reading in the same second is on the same day."""
    fleet = Fleet(spark, tables_dir)
    on_day = (F.col("ts") >= F.lit(day)) & (F.col("ts") < F.lit(day + timedelta(days=1)))
    return cq.correlate_on_threshold(
        fleet.readings(signals=[trigger], where=on_day),
        fleet.readings(signals=[other], where=on_day),
        threshold,
    )


def encodings_of_largest_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cq.encodings_of_largest_message(Fleet(spark, tables_dir).catalog)


def above_window_mean(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = _utc(2024, 1, 15),
    end: datetime = _utc(2024, 1, 15, 12),
    factor: float = 1.2,
) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    in_range = F.col("ts").between(F.lit(start), F.lit(end))
    return cq.above_window_mean(fleet.readings(where=in_range), start, end, factor)
