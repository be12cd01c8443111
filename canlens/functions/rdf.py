"""Column expressions for RDF terms: IRIs of individuals and typed literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespaces of the graph.
INDIVIDUALS = "http://example.org/individuals#"
DBC = "http://example.org/dbc#"
SOSA = "http://www.w3.org/ns/sosa/"
QUDT = "http://qudt.org/schema/qudt/"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_SUBCLASS = RDFS + "subClassOf"
RDFS_DOMAIN = RDFS + "domain"
RDFS_RANGE = RDFS + "range"
OWL_DISJOINT = OWL + "disjointWith"

XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_BOOLEAN = XSD + "boolean"
XSD_DOUBLE = XSD + "double"
XSD_DATETIME = XSD + "dateTime"

DATETIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def percent_encode(value: Column) -> Column:
    """UTF-8 percent-encoding that keeps only A-Z a-z 0-9 - . _ ~.

    `url_encode` follows HTML forms: a space becomes `+`, `*` is kept and
    `~` is escaped, so those three are fixed up (a literal `+` is already
    `%2B` by then). Hex digits, of which most IDs and payloads consist, stay as
    they are without that work.
    """
    encoded = F.url_encode(value)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.when(F.unhex(value).isNotNull(), value).otherwise(encoded)


def individual(name: Column) -> Column:
    """IRI of a named individual (NULL for a NULL name)."""
    return F.concat(F.lit(INDIVIDUALS), percent_encode(name))


def datetime_literal(ts: Column) -> Column:
    return F.date_format(ts, DATETIME_FORMAT)


def double_literal(x: Column) -> Column:
    """Shortest round-trip form with a fractional digit; E notation below
    1e-3 and from 1e7 (Spark's double-to-string cast)."""
    return x.cast("string")


def term(p: str, o: Column, o_type: str | None = None) -> Column:
    """A predicate-object pair; an IRI object has a NULL type."""
    return F.struct(F.lit(p).alias("p"), o.alias("o"), F.lit(o_type).cast("string").alias("o_type"))


def iri_terms(p: str, objects: Column) -> Column:
    """One predicate-object pair per element of an array of IRIs."""
    return F.transform(objects, lambda o: term(p, o))
