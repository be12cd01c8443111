from pyspark.sql import functions as F

from canlens import schemas
from canlens.functions import rdf
from canlens.operators import graph, inference
from canlens.sources.ontology import ontology_triples

DBC = rdf.DBC


def test_percent_encoding_and_literals(spark):
    df = spark.createDataFrame([("tap v07 can1", 1.0), ("a~b*c+d/é", 0.125), ("x", 1.0e-4), ("y", 12345678.0)], "n string, x double")
    rows = df.select(rdf.percent_encode(F.col("n")).alias("e"), rdf.double_literal(F.col("x")).alias("d")).collect()
    assert [r["e"] for r in rows] == ["tap%20v07%20can1", "a~b%2Ac%2Bd%2F%C3%A9", "x", "y"]
    assert [r["d"] for r in rows] == ["1.0", "0.125", "1.0E-4", "1.2345678E7"]


AXIOMS = [
    "# comment",
    "",
    f"<{DBC}A> <{rdf.RDFS_SUBCLASS}> <{DBC}B> .",
    f"<{DBC}B> <{rdf.RDFS_SUBCLASS}> <{DBC}C> .",
    f"<{DBC}C> <{rdf.RDFS_SUBCLASS}> <{DBC}B> .\r",
    f"<{DBC}A> <{rdf.RDFS_SUBCLASS}> <{DBC}B> .",
    f'<{DBC}A> <{rdf.RDFS}label> "say \\"hi\\"\\u00e9"@en .',
    f'<{DBC}> <{rdf.OWL}versionInfo> "1.4"^^<{rdf.XSD_STRING}> .',
    f"<{DBC}p> <{rdf.RDFS_DOMAIN}> _:u1 .",
    f"<{DBC}A> <{rdf.OWL_DISJOINT}> <{DBC}D> .",
    f"<{DBC}p> <{rdf.RDFS_RANGE}> <{DBC}D> .",
    f"<{DBC}q> <{rdf.RDFS_RANGE}> <{rdf.XSD_INTEGER}> .",
    f'<{DBC}B> <{rdf.RDFS}comment> "it\\\'s \\U000000E9, \\\\U1 and a\\tb" .',
]


def _ontology(spark):
    lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(AXIOMS)], schemas.AXIOM_LINES)
    return ontology_triples(lines)


def test_ontology_lines(spark):
    rows = {(r["s"], r["p"], r["o"], r["o_type"]) for r in _ontology(spark).collect()}
    assert len(rows) == 10
    assert (f"{DBC}B", f"{rdf.RDFS}comment", "it's é, \\U1 and a\tb", rdf.XSD_STRING) in rows
    assert (f"{DBC}A", f"{rdf.RDFS}label", 'say "hi"é', "@en") in rows
    assert (DBC, f"{rdf.OWL}versionInfo", "1.4", rdf.XSD_STRING) in rows
    assert (f"{DBC}p", rdf.RDFS_DOMAIN, "_:u1", None) in rows


def test_closure_ends_on_a_cycle(spark):
    closure = inference.subclass_closure(graph.triples_subclasses(_ontology(spark)))
    got = {(r["class_iri"].split("#")[1], r["ancestor_iri"].split("#")[1], r["depth"]) for r in closure.collect()}
    assert got == {("A", "B", 1), ("A", "C", 2), ("B", "C", 1), ("C", "B", 1), ("B", "B", 2), ("C", "C", 2)}


def test_inference_and_a_planted_violation(spark):
    onto = _ontology(spark)
    closure = inference.subclass_closure(graph.triples_subclasses(onto))
    # Made-up graph: x is typed A, and x p y types y as D by range.
    g = spark.createDataFrame(
        [("x", rdf.RDF_TYPE, f"{DBC}A", None), ("x", f"{DBC}p", "y", None), ("y", f"{DBC}q", "5", rdf.XSD_INTEGER),
         ("x", rdf.RDF_TYPE, f"{DBC}D", None)],
        schemas.TRIPLES,
    )
    new_sub = {(r["s"], r["o"]) for r in inference.infer_subclass_types(g, closure).collect()}
    assert new_sub == {("x", f"{DBC}B"), ("x", f"{DBC}C")}
    axioms = inference.property_axioms(onto)
    new_prop = {(r["s"], r["o"]) for r in inference.infer_property_types(g, axioms).collect()}
    assert new_prop == {("y", f"{DBC}D")}
    stated = g.where(F.col("p") == rdf.RDF_TYPE).select("s", F.col("o").alias("cls"))
    v = inference.disjointness_violations(stated, inference.disjoint_pairs(onto)).collect()
    assert [(r["s"], r["class_a"], r["class_b"]) for r in v] == [("x", f"{DBC}A", f"{DBC}D")]
    clean = stated.where(F.col("cls") != f"{DBC}D")
    assert inference.disjointness_violations(clean, inference.disjoint_pairs(onto)).count() == 0


def test_frame_triples_skip_nulls_and_merge_buses(spark):
    from datetime import datetime, timezone

    t = datetime(2024, 1, 15, 10, 0, 0, 500000, tzinfo=timezone.utc)
    frames = spark.createDataFrame(
        [("f", t, "busA", "123", "0F"), ("f", t, "busB", "123", "0F"), ("f", t, None, "123", None)], schemas.FRAME_LOG
    )
    rows = graph.triples_frames(frames).collect()
    subjects = {r["s"] for r in rows}
    assert subjects == {"http://example.org/message_log/123/2024-01-15T10%3A00%3A00.500000/0F"}
    assert sum(1 for r in rows if r["p"] == DBC + "observedOn") == 2
    assert sum(1 for r in rows if r["p"] == rdf.RDF_TYPE) == 1


def test_a_subject_is_made_once_for_all_its_triples(spark):
    log = spark.createDataFrame([("a.csv", None, "busA", "1A3", "05")], schemas.FRAME_LOG)
    plan = graph.triples_frames(log)._jdf.queryExecution().optimizedPlan().toString()
    for_each_triple = plan[: plan.index("Generate")]
    assert "message_log" not in for_each_triple
