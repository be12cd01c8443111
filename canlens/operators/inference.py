"""Inference over the graph from the ontology's axioms.

Individuals that several tables describe (messages, signals, sensors, ...) are
grouped by (subject, class) once: inferred and stated types are unioned with a
flag, and a pair is new when no stated row carries it.

Frames and readings are far more, but each comes from one row of a mapping that
fixes its class and predicates. What follows for them is worked out once for
the mapping and added to each row, without a shuffle. Only the objects of their
triples are grouped. No other triple has a frame or reading of these mappings
as its object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.functions import rdf
from canlens.operators.graph import Many, Mapping, union_all
from canlens.operators.joins import bounded_broadcast


def subclass_closure(subclass_triples: DataFrame) -> DataFrame:
    """Every (class, ancestor) linked by a chain of subclass edges, with the
    length of the shortest chain.

    Breadth-first: each round extends the pairs found in the previous round
    by one edge and keeps those not seen before, until a round finds none.
    Cycles end because pairs are finite. Each round's table is checkpointed
    to the cluster's checkpoint folder, so the plan does not grow with the
    number of rounds.
    """
    edges = subclass_triples.select(F.col("s").alias("child"), F.col("o").alias("parent")).distinct()
    closure = edges.select(
        F.col("child").alias("class_iri"), F.col("parent").alias("ancestor_iri"), F.lit(1).alias("depth")
    ).checkpoint()
    frontier, edges = closure, bounded_broadcast(edges)
    while True:
        step = (
            frontier.join(edges, frontier["ancestor_iri"] == edges["child"])
            .select("class_iri", F.col("parent").alias("ancestor_iri"), (F.col("depth") + 1).alias("depth"))
            .join(closure.select("class_iri", "ancestor_iri"), ["class_iri", "ancestor_iri"], "left_anti")
            .groupBy("class_iri", "ancestor_iri")
            .agg(F.min("depth").alias("depth"))
        ).checkpoint()
        if step.isEmpty():
            return closure
        closure = closure.unionByName(step).checkpoint()
        frontier = step


def stated_types(graph_types: DataFrame) -> DataFrame:
    """(s, cls) of the type triples."""
    return graph_types.where((F.col("p") == rdf.RDF_TYPE) & F.col("o_type").isNull()).select(
        "s", F.col("o").alias("cls")
    )


def _only_new(stated: DataFrame, inferred: DataFrame) -> DataFrame:
    """Inferred (s, cls) pairs that the stated types do not already hold."""
    both = stated.withColumn("stated", F.lit(1)).unionByName(inferred.withColumn("stated", F.lit(0)))
    return (
        both.groupBy("s", "cls")
        .agg(F.max("stated").alias("stated"))
        .where(F.col("stated") == 0)
        .transform(_type_triples)
    )


def subclass_types(graph_types: DataFrame, closure: DataFrame) -> DataFrame:
    """(s, ancestor) for every stated type of s and each of its ancestors."""
    stated = stated_types(graph_types)
    return stated.join(bounded_broadcast(closure), stated["cls"] == closure["class_iri"]).select(
        "s", F.col("ancestor_iri").alias("cls")
    )


def _by_key(axioms: DataFrame, key: str, value: str) -> dict[str, list[str]]:
    """An axiom table as a dictionary. Only tables of the ontology's size."""
    grouped = axioms.groupBy(key).agg(F.array_sort(F.collect_set(value)))
    return {k: values for k, values in grouped.collect()}


def _present(term: Column | Many) -> Column:
    """Whether a row of a mapping has a triple with this term."""
    if isinstance(term, Many):
        return F.exists(term.col, lambda t: t["o"].isNotNull())
    return term["o"].isNotNull()


def _type_triples(types: DataFrame) -> DataFrame:
    return types.select("s", F.lit(rdf.RDF_TYPE).alias("p"), F.col("cls").alias("o"), F.lit(None).cast("string").alias("o_type"))


def _row_types(mapping: Mapping, always: set[str], domains: dict[str, list[str]]) -> DataFrame | None:
    """(s, cls) for each row of a mapping: the classes all rows have, and those
    that its predicates imply. None if there are no classes to add."""
    none = F.array().cast("array<string>")
    sets = [F.array(*[F.lit(c) for c in sorted(always)])] if always else []
    for p, term in mapping.terms:
        implied = [c for c in domains.get(p, []) if c not in always]
        if implied:
            sets.append(F.when(_present(term), F.array(*[F.lit(c) for c in implied])).otherwise(none))
    if not sets:
        return None
    rows = mapping.rows.select(mapping.subject.alias("s"), F.array_distinct(F.concat(*sets)).alias("classes"))
    return rows.where("s is not null").select("s", F.explode("classes").alias("cls"))


def infer_subclass_types(graph_types: DataFrame, closure: DataFrame, mappings: list[Mapping] = ()) -> DataFrame:
    """New type triples an individual gets from the class hierarchy.

    `graph_types` needs only the graph's type triples (others are ignored),
    without those of `mappings`.
    """
    parts = [_only_new(stated_types(graph_types), subclass_types(graph_types, closure))]
    ancestors = _by_key(closure, "class_iri", "ancestor_iri") if mappings else {}
    for mapping in mappings:
        types = _row_types(mapping, set(ancestors.get(mapping.cls, [])) - {mapping.cls}, {})
        if types is not None:
            parts.append(_type_triples(types))
    return union_all(parts)


def property_axioms(ontology: DataFrame) -> DataFrame:
    """(property, kind, class) for domain and range axioms whose class is an
    IRI outside the XSD namespace."""
    return ontology.where(
        F.col("p").isin(rdf.RDFS_DOMAIN, rdf.RDFS_RANGE)
        & F.col("o_type").isNull()
        & ~F.col("o").startswith("_:")
        & ~F.col("o").startswith(rdf.XSD)
    ).select(
        F.col("s").alias("prop"),
        F.when(F.col("p") == rdf.RDFS_DOMAIN, F.lit("domain")).otherwise(F.lit("range")).alias("kind"),
        F.col("o").alias("cls"),
    ).distinct()


def property_types(graph: DataFrame, axioms: DataFrame) -> DataFrame:
    """(individual, class) implied by the domain and range of each triple's
    predicate; ranges type only IRI objects."""
    joined = graph.join(bounded_broadcast(axioms), graph["p"] == axioms["prop"])
    typed = F.when(F.col("kind") == "domain", F.col("s")).when(F.col("o_type").isNull(), F.col("o"))
    return joined.select(typed.alias("s"), "cls").where(F.col("s").isNotNull())


def _ranges(mapping: Mapping, axioms: DataFrame) -> dict[str, list[str]]:
    """The range classes of a mapping's predicates, without those that all their
    objects are stated to have."""
    ranges = _by_key(axioms.where("kind = 'range'"), "prop", "cls")
    found = {p: [c for c in ranges.get(p, []) if c != mapping.refers.get(p)] for p, _ in mapping.terms}
    return {p: classes for p, classes in found.items() if classes}


def object_types(mapping: Mapping, axioms: DataFrame) -> DataFrame:
    """(object, class) implied by the ranges of a mapping's predicates, unless
    another mapping states it of each of its rows. So the frame of every reading
    isn't typed one by one."""
    ranges = _ranges(mapping, axioms)
    wanted = F.lit(False)
    for p, classes in ranges.items():
        wanted = wanted | ((F.col("prop") == p) & F.col("cls").isin(classes))
    return property_types(mapping.triples(ranges), axioms.where("kind = 'range'").where(wanted))


def infer_property_types(graph: DataFrame, axioms: DataFrame, mappings: list[Mapping] = ()) -> DataFrame:
    """New type triples from domain and range axioms; `graph` is without the
    triples of `mappings`."""
    implied = union_all([property_types(graph, axioms), *(object_types(m, axioms) for m in mappings)])
    parts = [_only_new(stated_types(graph), implied)]
    domains = _by_key(axioms.where("kind = 'domain'"), "prop", "cls") if mappings else {}
    for mapping in mappings:
        unstated = {p: [c for c in classes if c != mapping.cls] for p, classes in domains.items()}
        types = _row_types(mapping, set(), unstated)
        if types is not None:
            parts.append(_type_triples(types))
    return union_all(parts)


def types_with_conflicts(
    mapping: Mapping, closure: DataFrame, axioms: DataFrame, pairs: DataFrame, others: list[Mapping] = ()
) -> DataFrame | None:
    """All types of a mapping's rows, stated and inferred, if the classes that
    its rows can have include a disjoint pair; else None, and no row is read.
    `others` are mappings that may refer to this one's rows."""
    always = {mapping.cls, *_by_key(closure, "class_iri", "ancestor_iri").get(mapping.cls, [])}
    domains = _by_key(axioms.where("kind = 'domain'"), "prop", "cls")
    possible = always.union(*(domains.get(p, []) for p, _ in mapping.terms))
    for other in others:
        possible.update(*(classes for p, classes in _ranges(other, axioms).items() if other.refers.get(p) == mapping.cls))
    if any(a in possible and possible.intersection(apart) for a, apart in _by_key(pairs, "a", "b").items()):
        return _row_types(mapping, always, domains)
    return None


def disjoint_pairs(ontology: DataFrame) -> DataFrame:
    """Disjoint class pairs in both directions."""
    d = ontology.where((F.col("p") == rdf.OWL_DISJOINT) & F.col("o_type").isNull()).select(
        F.col("s").alias("a"), F.col("o").alias("b")
    )
    return d.unionByName(d.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def disjointness_violations(all_types: DataFrame, pairs: DataFrame) -> DataFrame:
    """(s, class_a, class_b) where s has two classes declared disjoint and
    class_a < class_b.

    Types are first narrowed to classes that occur in some disjoint pair,
    then grouped per subject (at most one row per class of the ontology).
    """
    classes = pairs.select(F.col("a").alias("cls")).distinct()
    per_s = (
        all_types.join(bounded_broadcast(classes), "cls", "left_semi")
        .groupBy("s")
        .agg(F.collect_set("cls").alias("types"))
        .where(F.size("types") > 1)
    )
    ordered = pairs.where(F.col("a") < F.col("b"))
    return (
        per_s.select("s", "types", F.explode("types").alias("a"))
        .join(bounded_broadcast(ordered), "a")
        .where(F.array_contains("types", F.col("b")))
        .select("s", F.col("a").alias("class_a"), F.col("b").alias("class_b"))
        .distinct()
    )


def properties_of_class(graph: DataFrame, mappings: list[Mapping] = ()) -> DataFrame:
    """For each class used as a type, the predicates its individuals use and
    how many distinct individuals use each. `graph` is without the triples of
    `mappings`.

    One pass groups the graph by subject into its set of classes and its set
    of predicates (both bounded by the vocabulary); their pairs are counted.
    A mapping's rows are counted per predicate, merged from all tasks.
    """
    per_s = graph.groupBy("s").agg(
        F.collect_set(F.when((F.col("p") == rdf.RDF_TYPE) & F.col("o_type").isNull(), F.col("o"))).alias("classes"),
        F.collect_set("p").alias("props"),
    )
    parts = [
        per_s.select(F.explode("classes").alias("class_iri"), "props")
        .select("class_iri", F.explode("props").alias("property"))
        .groupBy("class_iri", "property")
        .agg(F.count(F.lit(1)).alias("n_subjects"))
    ]
    for mapping in mappings:
        used = {rdf.RDF_TYPE: F.lit(True)} | {p: _present(term) for p, term in mapping.terms}
        counts = mapping.rows.where(mapping.subject.isNotNull()).agg(
            *[F.count_if(there).alias(f"n_{k}") for k, there in enumerate(used.values())]
        )
        each = F.array(*[F.struct(F.lit(p).alias("property"), F.col(f"n_{k}").alias("n_subjects")) for k, p in enumerate(used)])
        parts.append(counts.select(F.lit(mapping.cls).alias("class_iri"), F.inline(each)).where("n_subjects > 0"))
    return union_all(parts).groupBy("class_iri", "property").agg(F.sum("n_subjects").alias("n_subjects"))
