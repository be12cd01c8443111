"""What the made-up turbine fleet looks like in the graph, written by hand."""

import pytest

from canlens import schemas
from canlens.functions import rdf
from canlens.operators import graph, inference
from canlens.operators.catalog import Catalog
from canlens.plans import jobs, questions

from fleet import BRAKES_FRAME, fleet_tables, ts

DBC, SOSA, QUDT, ME = rdf.DBC, rdf.SOSA, rdf.QUDT, rdf.INDIVIDUALS
INTEGER, DOUBLE = rdf.XSD_INTEGER, rdf.XSD_DOUBLE


@pytest.fixture(scope="module")
def catalog(spark):
    tables = fleet_tables(spark, [])
    return Catalog(tables["dbc_files"], tables["deployments"], tables["unit_maps"])


def about(triples, name):
    """The (property, object, type) rows of one individual; no row twice."""
    rows = [(r["p"], r["o"], r["o_type"]) for r in triples.where(triples["s"] == ME + name).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_messages_and_their_properties(catalog):
    assert about(graph.triples_messages(catalog.messages), "Winch") == {
        (rdf.RDF_TYPE, DBC + "Message", None),
        (DBC + "dataLength", "3", INTEGER),
        (DBC + "hasDecID", "1301", INTEGER),
        (DBC + "encodedVia", ME + "CableTorqueEncoding", None),
        (DBC + "hasSignal", ME + "CableTorque", None),
        (DBC + "hasTransmitter", ME + "Nacelle", None),
        (SOSA + "isObservedBy", ME + "tapA", None),
        (SOSA + "isObservedBy", ME + "tapB", None),
    }
    assert {r["property"] for r in questions.message_properties(catalog).collect()} == {
        rdf.RDF_TYPE, DBC + "dataLength", DBC + "hasDecID", DBC + "encodedVia", DBC + "hasSignal",
        DBC + "hasTransmitter", SOSA + "isObservedBy",
    }


def test_signals(catalog):
    assert about(graph.triples_signals(catalog.signals), "CableTorque") == {
        (rdf.RDF_TYPE, DBC + "Signal", None),
        (DBC + "decodedVia", ME + "CableTorqueEncoding", None),
        (DBC + "hasReceiver", ME + "Tower", None),
        (DBC + "isPartOf", ME + "Winch", None),
        (QUDT + "hasUnit", ME + "N-M", None),
        (SOSA + "isObservedBy", ME + "tapA", None),
        (SOSA + "isObservedBy", ME + "tapB", None),
    }


def test_encodings(catalog):
    expected = {
        (rdf.RDF_TYPE, DBC + "SignalEncoding", None),
        (DBC + "bitLength", "19", INTEGER),
        (DBC + "bitStart", "2", INTEGER),
        (DBC + "signed", "true", rdf.XSD_BOOLEAN),
        (QUDT + "byteOrder", ME + "LittleEndian", None),
        (QUDT + "conversionMultiplier", "0.5", DOUBLE),
        (QUDT + "conversionOffset", "0.0", DOUBLE),
        (QUDT + "maxInclusive", "90000.0", DOUBLE),
        (QUDT + "minInclusive", "-90000.0", DOUBLE),
    }
    assert about(graph.triples_encodings(catalog.encodings), "CableTorqueEncoding") == expected
    rows = questions.encoding_of_signal(catalog, "CableTorque").collect()
    assert sorted(tuple(r) for r in rows if r["value_type"]) == sorted(
        ("CableTorqueEncoding", *row) for row in expected if row[2]
    )
    assert len(rows) == len(expected)


def test_nodes_sensors_and_platforms(catalog):
    nodes = {(r["s"], r["p"], r["o"]) for r in graph.triples_nodes(catalog.nodes).collect()}
    assert nodes == {(ME + n, rdf.RDF_TYPE, DBC + "Node") for n in ("Hub", "Nacelle", "Tower", "Unknown")}
    sensors = graph.triples_sensors(catalog.sensors)
    assert about(sensors, "tapA") == {
        (rdf.RDF_TYPE, SOSA + "Sensor", None),
        (SOSA + "isHostedBy", ME + "busA", None),
        *((SOSA + "observes", ME + m, None) for m in ("Rotor", "Wind", "Brakes", "Winch", "Beacon")),
    }
    assert about(sensors, "tapC") == {(rdf.RDF_TYPE, SOSA + "Sensor", None), (SOSA + "isHostedBy", ME + "busC", None)}
    assert about(graph.triples_platforms(catalog.platforms), "busC") == {
        (rdf.RDF_TYPE, SOSA + "Platform", None), (SOSA + "hosts", ME + "tapC", None),
    }


def test_kinds_of_observation(spark):
    rows = [
        (DBC + "Reading", rdf.RDFS_SUBCLASS, SOSA + "Observation", None),
        (DBC + "Average", rdf.RDFS_SUBCLASS, DBC + "Reading", None),
    ]
    found = questions.observation_types(spark.createDataFrame(rows, schemas.TRIPLES)).collect()
    assert [r["class_iri"] for r in found] == [DBC + "Reading"]


def test_a_missing_and_an_empty_payload_give_one_set_of_readings(spark, tmp_path):
    at = ts(10, 0, 0)
    frames = [("raw/tapA.csv", at, "busA", "1A3", data) for data in (None, "", BRAKES_FRAME, BRAKES_FRAME)]
    for name, df in fleet_tables(spark, frames).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [tuple(r) for r in jobs.triples_observations(spark, str(tmp_path)).collect()]
    assert len(rows) == len(set(rows))
    # Five signals for each of two frames; only the full payload has values.
    assert sum(p == rdf.RDF_TYPE for _, p, _, _ in rows) == 10
    assert sum(p == SOSA + "hasSimpleResult" for _, p, _, _ in rows) == 5
    assert sum(p == DBC + "decodedFrom" for _, p, _, _ in rows) == 10
    used = {r["property"] for r in questions.signal_log_properties(jobs.Fleet(spark, str(tmp_path)).observations()).collect()}
    assert used == {p for _, p, _, _ in rows}


def test_inference_by_mapping_equals_inference_over_its_triples(spark):
    # Made-up classes: each row is a Log, and one that names a part is also a
    # Piece, which no Thing may be.
    rows = spark.createDataFrame([("x", "p1", "u"), ("y", None, "u"), (None, "p2", None)], "s string, part string, of string")
    terms = [("urn:part", rdf.term("urn:part", rows["part"])), ("urn:of", rdf.term("urn:of", rows["of"]))]
    mapping = graph.Mapping(rows, "urn:Log", rows["s"], terms)
    other = spark.createDataFrame([("u", rdf.RDF_TYPE, "urn:Unit", None), ("u", "urn:of", "v", None)], schemas.TRIPLES)
    axioms = spark.createDataFrame(
        [("urn:part", "domain", "urn:Piece"), ("urn:of", "range", "urn:Unit"), ("urn:of", "domain", "urn:Log"),
         ("urn:part", "range", "urn:Part")],
        "prop string, kind string, cls string",
    )
    closure = spark.createDataFrame(
        [("urn:Log", "urn:Thing", 1), ("urn:Log", "urn:Log", 2), ("urn:Unit", "urn:Thing", 1)],
        "class_iri string, ancestor_iri string, depth int",
    )
    pairs = spark.createDataFrame([("urn:Piece", "urn:Thing"), ("urn:Thing", "urn:Piece")], "a string, b string")
    whole = other.unionByName(mapping.triples())

    def rows_of(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows_of(inference.infer_subclass_types(other, closure, [mapping])) == rows_of(
        inference.infer_subclass_types(whole, closure)
    )
    by_property = rows_of(inference.infer_property_types(other, axioms, [mapping]))
    assert by_property == rows_of(inference.infer_property_types(whole, axioms))
    assert [(s, o) for s, _, o, _ in by_property] == [
        ("p1", "urn:Part"), ("u", "urn:Log"), ("v", "urn:Unit"), ("x", "urn:Piece")
    ]
    assert rows_of(inference.properties_of_class(other, [mapping])) == rows_of(inference.properties_of_class(whole))
    types = inference.types_with_conflicts(mapping, closure, axioms, pairs)
    assert rows_of(inference.disjointness_violations(types, pairs)) == [("x", "urn:Piece", "urn:Thing")]
    assert inference.types_with_conflicts(mapping, closure, axioms.where("prop = 'urn:of'"), pairs) is None
