"""The knowledge graph: typed tables mapped to subject-predicate-object rows.

Each mapping reads its table once and emits every triple of a row through
one generator (`inline`), so no table is scanned per property. A NULL object
gives no triple and the graph is a set. `only` limits a mapping to some
predicates at plan time (the type triples, for instance), so unneeded
triples are never generated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canlens.functions import rdf
from canlens.operators import decode as dec

TRIPLE_COLUMNS = ["s", "p", "o", "o_type"]


class Many:
    """Marks a column as an array of term structs rather than one term."""

    def __init__(self, col: Column):
        self.col = col


def map_to_triples(df: DataFrame, subject: Column, terms, only: Iterable[str] | None = None) -> DataFrame:
    """Emit (subject, p, o, o_type) for every term of every row.

    `terms` pairs a predicate IRI with one term struct, or with `Many` of an
    array of them. Terms whose object is NULL give no triple.
    """
    keep = set(only) if only is not None else None
    cols = []
    for p, c in terms:
        if keep is not None and p not in keep:
            continue
        cols.append(c.col if isinstance(c, Many) else F.array(c))
    if not cols:
        # The optimizer sees that this is empty and drops the scan.
        return df.select(*[F.lit(None).cast("string").alias(c) for c in TRIPLE_COLUMNS]).where(F.lit(False))
    # In two steps, so that a row's subject is made once and not for each triple.
    rows = df.select(subject.alias("s"), F.concat(*cols).alias("terms")).where(F.col("s").isNotNull())
    return rows.select("s", F.inline("terms")).where(F.col("o").isNotNull()).select(*TRIPLE_COLUMNS)


class Mapping(NamedTuple):
    """How a table becomes triples when each row is an individual of its own:
    its class, its IRI and its terms besides the type. `refers` has the class of
    objects that are always individuals of another mapping, by predicate."""

    rows: DataFrame
    cls: str
    subject: Column
    terms: list
    refers: dict[str, str] = {}

    def having(self, known: Iterable[tuple[str, str]]) -> Mapping:
        """Only the individuals with all these predicates and objects. Rows are
        dropped before any triple is made."""
        rows = self.rows
        for p, wanted in known:
            held = F.lit(p == rdf.RDF_TYPE and wanted == self.cls)
            for own, term in self.terms:
                if own == p:
                    held = held | (F.exists(term.col, lambda t: t["o"] == wanted) if isinstance(term, Many) else term["o"] == wanted)
            rows = rows.where(held)
        return self._replace(rows=rows)

    def triples(self, only: Iterable[str] | None = None) -> DataFrame:
        return map_to_triples(self.rows, self.subject, [_type(self.cls), *self.terms], only)


def _as_set(df: DataFrame, dedup: bool) -> DataFrame:
    """The graph is a set; a caller that unions several mappings dedups once."""
    return df.distinct() if dedup else df


def _type(cls: str) -> tuple[str, Column]:
    return (rdf.RDF_TYPE, rdf.term(rdf.RDF_TYPE, F.lit(cls)))


def _iri(p: str, name: Column) -> tuple[str, Column]:
    return (p, rdf.term(p, rdf.individual(name)))


def _iris(p: str, names: Column) -> tuple[str, Many]:
    return (p, Many(rdf.iri_terms(p, F.transform(names, rdf.individual))))


def _lit(p: str, lexical: Column, xsd: str) -> tuple[str, Column]:
    return (p, rdf.term(p, lexical, xsd))


def frame_subject(ide: Column, ts_lex: Column, data: Column) -> Column:
    """The IRI of a logged frame in the graph, its parts percent-encoded."""
    # Years after 9999 begin with a plus.
    time = F.replace(F.replace(ts_lex, F.lit(":"), F.lit("%3A")), F.lit("+"), F.lit("%2B"))
    return F.concat(F.lit(dec.FRAME_IRI_PREFIX), rdf.percent_encode(ide), F.lit("/"), time, F.lit("/"), rdf.percent_encode(data))


def frame_mapping(frame_log: DataFrame, partitions: int | None = None) -> Mapping:
    """Logged frames: type, bus, time, payload and hex ID. Rows without an
    ID, time or payload have no IRI and give nothing.

    Frames are first grouped by (ID, time, payload), the parts of the
    subject, with the set of buses they were seen on. Each group then emits
    its triples once, so the triples need no distinct of their own: the
    shuffle moves one row per frame, not one per triple. `partitions` fixes
    the shuffle's width, since each frame becomes five triples after it.
    """
    frames = frame_log.where(F.col("ide").isNotNull() & F.col("ts").isNotNull() & F.col("data").isNotNull())
    if partitions:
        frames = frames.repartition(partitions, "ide", "ts", "data")
    frames = (
        frames.groupBy("ide", "ts", "data")
        .agg(F.collect_set("bus_channel").alias("buses"))
    )
    ts_lex = rdf.datetime_literal(F.col("ts"))
    subject = frame_subject(F.col("ide"), ts_lex, F.col("data"))
    terms = [
        _iris(rdf.DBC + "observedOn", F.col("buses")),
        _lit(rdf.SOSA + "resultTime", ts_lex, rdf.XSD_DATETIME),
        _lit(rdf.SOSA + "hasSimpleResult", F.col("data"), rdf.XSD_STRING),
        _lit(rdf.DBC + "hasHexID", F.col("ide"), rdf.XSD_STRING),
    ]
    return Mapping(frames, rdf.DBC + "MessageLog", subject, terms)


def triples_frames(frame_log: DataFrame, only=None, partitions: int | None = None) -> DataFrame:
    return frame_mapping(frame_log, partitions).triples(only)


def triples_nodes(nodes: DataFrame, only=None, dedup: bool = True) -> DataFrame:
    return _as_set(map_to_triples(nodes, rdf.individual(F.col("node")), [_type(rdf.DBC + "Node")], only), dedup)


def triples_messages(messages: DataFrame, only=None, dedup: bool = True) -> DataFrame:
    """Messages by bare name: equal names in two dictionaries merge."""
    terms = [
        _type(rdf.DBC + "Message"),
        _lit(rdf.DBC + "dataLength", F.col("data_length").cast("string"), rdf.XSD_INTEGER),
        _lit(rdf.DBC + "hasDecID", F.col("frame_id").cast("string"), rdf.XSD_INTEGER),
        _iris(rdf.DBC + "encodedVia", F.col("encodings")),
        _iris(rdf.DBC + "hasSignal", F.col("signals")),
        _iris(rdf.DBC + "hasTransmitter", F.col("transmitters")),
        _iris(rdf.SOSA + "isObservedBy", F.col("sensors")),
    ]
    return _as_set(map_to_triples(messages, rdf.individual(F.col("message")), terms, only), dedup)


def triples_signals(signals: DataFrame, only=None, dedup: bool = True) -> DataFrame:
    terms = [
        _type(rdf.DBC + "Signal"),
        _iri(rdf.DBC + "decodedVia", F.col("encoding")),
        _iris(rdf.DBC + "hasReceiver", F.col("receivers")),
        _iri(rdf.DBC + "isPartOf", F.col("message")),
        _iri(rdf.QUDT + "hasUnit", F.col("unit")),
        _iris(rdf.SOSA + "isObservedBy", F.col("sensors")),
    ]
    return _as_set(map_to_triples(signals, rdf.individual(F.col("signal")), terms, only), dedup)


def observation_mapping(observations: DataFrame) -> Mapping:
    """Decoded readings (rows of `with_observation_ids`) of distinct frames.
    Where two readings still share an ID, their triples need a distinct. Precomputed `obs_iri`, `signal_iri`, `sensor_iri`
    and `ts_lex` columns are used when present."""
    cols = set(observations.columns)

    def given(name: str, expr: Column) -> Column:
        return F.col(name) if name in cols else expr

    ts_lex = given("ts_lex", rdf.datetime_literal(F.col("ts")))
    terms = [
        (rdf.DBC + "decodedFrom", rdf.term(rdf.DBC + "decodedFrom", given("graph_frame_iri", frame_subject(F.col("ide"), ts_lex, F.col("data"))))),
        _lit(rdf.SOSA + "hasSimpleResult", rdf.double_literal(F.col("value")), rdf.XSD_DOUBLE),
        (rdf.SOSA + "madeBySensor", rdf.term(rdf.SOSA + "madeBySensor", given("sensor_iri", rdf.individual(F.col("sensor"))))),
        (rdf.SOSA + "observedProperty", rdf.term(rdf.SOSA + "observedProperty", given("signal_iri", rdf.individual(F.col("signal"))))),
        _lit(rdf.SOSA + "resultTime", ts_lex, rdf.XSD_DATETIME),
    ]
    subject = given("obs_iri", rdf.individual(F.col("observation_id")))
    return Mapping(observations, rdf.DBC + "SignalLog", subject, terms, {rdf.DBC + "decodedFrom": rdf.DBC + "MessageLog"})


def triples_sensors(sensors: DataFrame, only=None, dedup: bool = True) -> DataFrame:
    terms = [
        _type(rdf.SOSA + "Sensor"),
        _iri(rdf.SOSA + "isHostedBy", F.col("platform")),
        _iri(rdf.SOSA + "madeObservation", F.col("made_observation")),
        _iris(rdf.SOSA + "observes", F.col("observes")),
    ]
    return _as_set(map_to_triples(sensors, rdf.individual(F.col("sensor")), terms, only), dedup)


def triples_encodings(encodings: DataFrame, only=None, dedup: bool = True) -> DataFrame:
    terms = [
        _type(rdf.DBC + "SignalEncoding"),
        _lit(rdf.DBC + "bitLength", F.col("bit_length").cast("string"), rdf.XSD_INTEGER),
        _lit(rdf.DBC + "bitStart", F.col("bit_start").cast("string"), rdf.XSD_INTEGER),
        _lit(rdf.DBC + "signed", F.col("signed").cast("string"), rdf.XSD_BOOLEAN),
        _iri(rdf.QUDT + "byteOrder", F.col("byte_order")),
        _lit(rdf.QUDT + "conversionMultiplier", rdf.double_literal(F.col("multiplier")), rdf.XSD_DOUBLE),
        _lit(rdf.QUDT + "conversionOffset", rdf.double_literal(F.col("value_offset")), rdf.XSD_DOUBLE),
        _lit(rdf.QUDT + "maxInclusive", rdf.double_literal(F.col("max_value")), rdf.XSD_DOUBLE),
        _lit(rdf.QUDT + "minInclusive", rdf.double_literal(F.col("min_value")), rdf.XSD_DOUBLE),
    ]
    return _as_set(map_to_triples(encodings, rdf.individual(F.col("encoding")), terms, only), dedup)


def triples_platforms(platforms: DataFrame, only=None, dedup: bool = True) -> DataFrame:
    terms = [_type(rdf.SOSA + "Platform"), _iri(rdf.SOSA + "hosts", F.col("sensor"))]
    return _as_set(map_to_triples(platforms, rdf.individual(F.col("platform")), terms, only), dedup)


def triples_subclasses(ontology: DataFrame) -> DataFrame:
    """Subclass axioms between two IRIs (blank nodes are left out)."""
    return ontology.where(
        (F.col("p") == rdf.RDFS_SUBCLASS)
        & F.col("o_type").isNull()
        & ~F.col("s").startswith("_:")
        & ~F.col("o").startswith("_:")
    ).distinct()


def knowledge_graph(parts: list[DataFrame]) -> DataFrame:
    """The distinct union of the mappings."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union of parts that are sets with disjoint subjects."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _pattern(triples: DataFrame, pattern: tuple[str, str, str]) -> DataFrame:
    """The triples that fit one pattern: a column of terms per variable. A term
    is its text and its literal type, which is empty for an IRI."""
    terms = {
        "s": F.struct(F.col("s").alias("text"), F.lit("").alias("type")),
        "p": F.struct(F.col("p").alias("text"), F.lit("").alias("type")),
        "o": F.struct(F.col("o").alias("text"), F.coalesce("o_type", F.lit("")).alias("type")),
    }
    found, variables = triples, {}
    for place, wanted in zip("spo", pattern):
        if not wanted.startswith("?"):
            found = found.where(F.col(place) == wanted)
        elif wanted in variables:
            found = found.where(terms[place] == variables[wanted])
        else:
            variables[wanted] = terms[place]
    return found.select(*[term.alias(name) for name, term in variables.items()])


def match_triples(
    triples_with: Callable[[str | None, list[tuple[str, str]]], DataFrame], patterns: list[tuple[str, str, str]]
) -> DataFrame:
    """Every way to fill in the variables (`?name`) of triple patterns so that
    all of them are in the graph; one column per variable.

    `triples_with(p, known)` gives the graph's triples with predicate p, or all
    of them for None; it may leave out subjects without the predicates and objects
    in `known`, which other patterns ask of them. Patterns are joined on the variables they share, in any order;
    patterns that share none with the others are an error.
    """
    names = list(dict.fromkeys(t for pattern in patterns for t in pattern if t.startswith("?")))
    waiting, solved = list(patterns), None
    while waiting:
        linked = [p for p in waiting if any(t.startswith("?") and (solved is None or t in solved.columns) for t in p)]
        if not linked:
            raise ValueError(f"no variable links these patterns to the others: {waiting}")
        waiting.remove(linked[0])
        subject, predicate, _ = linked[0]
        known = [(p, o) for s, p, o in patterns if s == subject and not p.startswith("?") and not o.startswith("?")]
        found = _pattern(triples_with(None if predicate.startswith("?") else predicate, known), linked[0])
        solved = found if solved is None else solved.join(found, [c for c in found.columns if c in solved.columns])
    return solved.select(*[F.col(f"`{n}`.text").alias(n[1:]) for n in names]).distinct()


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def store_graph(shared: DataFrame, mappings: list[Mapping], path: str) -> None:
    """Stores the graph with a folder for each property, sorted by subject within
    its files, so that questions read only the properties and subjects they name.

    `shared` are the triples of individuals that several rows describe. A mapping's
    rows are sorted before each becomes many triples, and a task keeps a file open
    for every property, so no triple is sorted by property.
    """
    parts = [shared.repartition("s").sortWithinPartitions("s")]
    parts += [m._replace(rows=m.rows.sortWithinPartitions(m.subject)).triples() for m in mappings]
    conf = shared.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "100")
    try:
        union_all(parts).write.mode("overwrite").option("compression", "zstd").partitionBy("p").parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def read_graph(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(", ".join(f"{c} string" for c in TRIPLE_COLUMNS)).parquet(path).select(*TRIPLE_COLUMNS)


def _count_subjects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subjects of each property in triples whose equal subjects are neighbours. The
    first and last of a batch, which may go on in another one, come by name."""
    for batch in batches:
        p, s = batch.columns
        if not len(s):
            continue
        changes = pc.or_(pc.not_equal(p[1:], p[:-1]), pc.not_equal(s[1:], s[:-1]))
        begins = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1)]
        ends, inner = begins[:1] + begins[1:][-1:], pc.value_counts(p.take(pa.array(begins[1:-1], pa.int64())))
        names = p.take(pa.array(ends)).to_pylist() + inner.field("values").to_pylist()
        subjects = s.take(pa.array(ends)).to_pylist() + [None] * len(inner)
        counts = [0] * len(ends) + inner.field("counts").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(subjects, pa.string()), pa.array(counts, pa.int64())], ["p", "s", "n"])


def property_counts(stored: DataFrame) -> DataFrame:
    """Triples, distinct subjects and distinct objects of each property of a stored
    graph. Its files have all triples of a subject and property side by side, so
    subjects are counted where they lie."""
    subjects = (
        stored.select("p", "s").mapInArrow(_count_subjects, "p string, s string, n long")
        .groupBy("p").agg((F.sum("n") + F.countDistinct("s")).alias("n_subjects"))
    )
    objects = (
        stored.groupBy("p", "o", "o_type").agg(F.count("*").alias("n"))
        .groupBy("p").agg(F.sum("n").alias("n_triples"), F.count("*").alias("n_objects"))
    )
    return objects.join(subjects, "p").select(F.col("p").alias("property"), "n_triples", "n_subjects", "n_objects")


def properties_of(triples: DataFrame, names: list[str]) -> DataFrame:
    """All properties and values of the individuals with these names. The filter
    on subjects reaches the mappings, before any triple is made."""
    subjects = [rdf.individual(F.lit(name)) for name in names]
    return triples.where(F.col("s").isin(subjects)).select(
        "s", F.col("p").alias("property"), F.col("o").alias("value"), F.col("o_type").alias("value_type")
    )


def ntriples(triples: DataFrame) -> DataFrame:
    """Each triple as a line of N-Triples text."""

    def node(name: str) -> Column:
        return F.when(F.col(name).startswith("_:"), F.col(name)).otherwise(F.concat(F.lit("<"), name, F.lit(">")))

    text = F.col("o")
    for char, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(char), F.lit(escaped))
    kind = (
        F.when(F.col("o_type") == rdf.XSD_STRING, F.lit(""))
        .when(F.col("o_type").contains(":"), F.concat(F.lit("^^<"), "o_type", F.lit(">")))
        .otherwise(F.col("o_type"))  # A language tag with its @.
    )
    literal = F.concat(F.lit('"'), text, F.lit('"'), kind)
    value = F.when(F.col("o_type").isNull(), node("o")).otherwise(literal)
    return triples.select(F.concat_ws(" ", node("s"), node("p"), value, F.lit(".")).alias("line"))


def write_text(lines: DataFrame, path: str) -> None:
    """Writes lines as gzipped UTF-8 text, overwriting. IRIs repeat so much that the
    fastest level shrinks them well."""
    lines.write.mode("overwrite").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)
