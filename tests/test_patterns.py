"""Triple patterns, descriptions and N-Triples text over made-up triples."""

import gzip

import pytest
from pyspark.sql import functions as F

from canlens.functions import rdf
from canlens.operators import graph
from canlens.plans import jobs
from canlens.sources.ontology import ontology_triples

from fleet import ts

M, S = rdf.INDIVIDUALS + "m%201", rdf.INDIVIDUALS + "s1"


@pytest.fixture(scope="module")
def triples(spark):
    rows = [
        (M, rdf.RDF_TYPE, "urn:Message", None), (M, "urn:has", S, None), (M, "urn:has", S, rdf.XSD_STRING),
        (S, rdf.RDF_TYPE, "urn:Signal", None), (S, "urn:note", 'a "b" \\ c\nd\re', "@en"), ("_:u1", "urn:n", "1", rdf.XSD_INTEGER),
    ]
    return spark.createDataFrame(rows, "s string, p string, o string, o_type string")


def test_patterns_join_on_shared_variables_and_tell_text_from_iris(triples):
    def solve(*patterns):
        return [tuple(r) for r in graph.match_triples(lambda p, known: triples, list(patterns)).collect()]

    assert solve(("?m", "urn:has", "?s"), ("?s", rdf.RDF_TYPE, "?class")) == [(M, S, "urn:Signal")]
    assert solve(("?s", rdf.RDF_TYPE, "urn:Signal"), ("?m", "?p", "?s")) == [(S, M, "urn:has")]
    assert solve(("?x", "urn:has", "?x")) == []
    with pytest.raises(ValueError):
        solve(("?a", "urn:has", "?b"), ("?c", "urn:note", "?d"))


def test_properties_of_names_with_blanks(triples):
    rows = graph.properties_of(triples, ["m 1", "nobody"]).collect()
    assert len(rows) == 3 and {r["s"] for r in rows} == {M}


def test_ntriples_text_reads_back_as_the_same_triples(spark, triples):
    lines = graph.ntriples(triples)
    assert f'<{S}> <urn:note> "a \\"b\\" \\\\ c\\nd\\re"@en .' in [r["line"] for r in lines.collect()]
    back = ontology_triples(lines.selectExpr("1L AS line_no", "line"))
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in triples.collect()}


def test_graph_text_takes_little_room(spark, tmp_path):
    # Made-up readings: their IRIs repeat as those of the graph do.
    lines = spark.range(2000).selectExpr("concat('<http://example.org/individuals#Tür_', id div 6, '> <urn:p> \"', id, '\" .') AS line").coalesce(1)
    path = f"{tmp_path}/text"
    graph.write_text(lines.limit(1), path)
    graph.write_text(lines, path)
    files = list((tmp_path / "text").glob("part-*"))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in files).decode("utf-8")
    assert text.splitlines() == [r.line for r in lines.collect()]
    assert sum(f.stat().st_size for f in files) < len(text) / 5
    assert {r.value for r in spark.read.text(path).collect()} == set(text.splitlines())


def test_properties_in_use_are_those_of_the_graph(spark):
    from canlens.plans import questions

    schema = "source_path string, ts timestamp, bus_channel string, ide string, data string"
    # Made-up frames: only the one without a payload names its bus.
    rows = spark.createDataFrame([("f", ts(1, 0, 0), None, "1A3", "0F"), ("f", ts(1, 0, 0), "busA", "1A3", None)], schema)
    used = {r["property"] for r in questions.frame_log_properties(rows).collect()}
    assert used == {r["p"] for r in graph.triples_frames(rows).collect()}
    assert len(used) == 4
    assert questions.frame_log_properties(rows.limit(0)).count() == 0


def test_the_stored_graph_answers_the_same(spark, data_root):
    fleet_dir = f"{data_root}/sf0.001"
    jobs.stored_graph(spark, fleet_dir)
    counts = {r.property: r for r in jobs.stored_graph(spark, fleet_dir).collect()}
    triples = jobs.knowledge_graph(spark, fleet_dir).cache()
    objects = F.struct("o", F.coalesce("o_type", F.lit("-")))
    want = triples.groupBy("p").agg(F.count("*"), F.countDistinct("s"), F.countDistinct(objects)).collect()
    assert {p: tuple(r) for p, r in counts.items()} == {r.p: tuple(r) for r in want}
    stored = graph.read_graph(spark, jobs.Fleet(spark, fleet_dir).out("graph"))
    assert stored.exceptAll(triples).isEmpty() and triples.count() == stored.count()

    patterns = (
        ("?reading", rdf.SOSA + "observedProperty", rdf.INDIVIDUALS + "EngCoolantTemp"),
        ("?reading", rdf.DBC + "decodedFrom", "?frame"),
        ("?frame", rdf.DBC + "observedOn", "?bus"),
    )
    found = jobs.match_stored_triples(spark, fleet_dir, patterns)
    assert "PartitionFilters: [isnotnull(p" in found._jdf.queryExecution().toString()
    answers = [sorted(map(tuple, df.collect())) for df in (found, jobs.match_triples(spark, fleet_dir, patterns))]
    assert answers[0] == answers[1] and answers[0]


def test_stored_subjects_are_counted_where_they_lie(spark, triples, tmp_path):
    # Made-up individuals, of which two have several objects.
    more = spark.range(50).selectExpr("concat('urn:', id div 2) AS s", "if(id < 40, 'urn:p', 'urn:q') AS p", "string(id) AS o", "'@en' AS o_type")
    both = triples.union(more)
    path = f"{tmp_path}/graph"
    graph.store_graph(both, [], path)
    stored = graph.read_graph(spark, path)
    assert sorted(map(str, stored.collect())) == sorted(map(str, both.collect()))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    want = both.groupBy("p").agg(F.count("*"), F.countDistinct("s"), F.countDistinct("o", F.coalesce("o_type", F.lit("")))).collect()
    try:
        for rows in ("1", "3", "1000"):
            spark.conf.set(setting, rows)
            counts = graph.property_counts(stored)
            assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want))
    finally:
        spark.conf.set(setting, before)
    # Counting both kinds at once would repeat every triple for each of them.
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()


def test_a_reading_is_described_from_its_second_of_the_log(spark, data_root):
    fleet_dir = f"{data_root}/sf0.001"
    row = jobs.observation_ids(spark, fleet_dir).where("signal = 'EngSpeed' and value is not null").first()
    # The second name is like a reading's, but its day does not exist.
    found = jobs.properties_of(spark, fleet_dir, (row.observation_id, "x_20240230000000_0123456789abcdef", "EngineCtl1"))
    assert "frame_log" in str(found.inputFiles())
    values = {(r.s, r.property): r.value for r in found.collect()}
    reading = rdf.INDIVIDUALS + row.observation_id
    assert len([s for s, _ in values if s == reading]) == 6
    assert values[(reading, rdf.SOSA + "hasSimpleResult")] == str(row.value)
    catalog = jobs.properties_of(spark, fleet_dir, ("EngineCtl1",))
    assert "frame_log" not in str(catalog.inputFiles())
    assert {(r.property, r.value) for r in catalog.collect()} > {(rdf.RDF_TYPE, rdf.DBC + "Message")}
