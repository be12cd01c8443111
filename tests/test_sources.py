import os
import tempfile
from datetime import datetime

import pytest

from canlens import schemas
from canlens.sources.frames import scan_frame_logs, typed_frames
from canlens.sources.units import parse_unit_map


def test_csv_logs_keep_leading_zeros_microseconds_and_paths(spark):
    root = tempfile.mkdtemp(prefix="canlens-csv-")
    folder = os.path.join(root, "raw", "v1", "20240115", "u1")
    os.makedirs(folder)
    # A made-up logger file; the name has a space, as some loggers write.
    with open(os.path.join(folder, "tap A.csv"), "w") as f:
        f.write("timestamp,busChannel,ide,data\n")
        f.write("2024-01-15T10:00:00.000001Z,busA,00000123,0F\n")
        f.write("2024-01-15T10:00:00.250000Z,busA,18FE1001,E803F6FF19002A00\n")
    frames = scan_frame_logs(spark, f"{root}/raw/*/*/*/*.csv")
    rows = typed_frames(frames).orderBy("ts").collect()
    assert [r["ide"] for r in rows] == ["00000123", "18FE1001"]
    assert rows[0]["frame_id"] == 291
    assert rows[0]["ts"].replace(tzinfo=None) == datetime(2024, 1, 15, 10, 0, 0, 1)
    assert rows[0]["sensor"] == "tap A"
    assert rows[0]["data"] == "0F"


def test_csv_logs_with_other_columns_fail(spark):
    root = tempfile.mkdtemp(prefix="canlens-csv-")
    # A made-up file whose ID and bus have changed places.
    with open(f"{root}/tap.csv", "w") as f:
        f.write("timestamp,ide,busChannel,data\n2024-01-15T10:00:00.000001Z,123,busA,0F\n")
    with pytest.raises(Exception, match="(?i)header"):
        scan_frame_logs(spark, f"{root}/*.csv").collect()


def test_unit_map_keeps_case_variants(spark):
    df = spark.createDataFrame([("m", '{"V": "V", "v": "V", "MA": "MegaA", "ma": "MilliA", "\\u00b0": "DEG"}')], schemas.UNIT_MAPS)
    rows = {(r["raw_unit"], r["unit"]) for r in parse_unit_map(df).collect()}
    assert rows == {("V", "V"), ("v", "V"), ("MA", "MegaA"), ("ma", "MilliA"), ("°", "DEG")}


@pytest.mark.parametrize("body", ['["not", "an", "object"]', '{"a": "b"', "plain text"])
def test_malformed_unit_map_fails(spark, body):
    df = spark.createDataFrame([("m", body)], schemas.UNIT_MAPS)
    with pytest.raises(Exception):
        parse_unit_map(df).collect()


def test_ontology_literal_beyond_the_basic_plane(spark):
    from canlens.sources.ontology import ontology_triples

    line = r'<urn:a> <urn:b> "x \U0001F600 \"q\" \\U0001F600" .'
    rows = ontology_triples(spark.createDataFrame([(1, line)], "line_no long, line string")).collect()
    assert 'x 😀 "q" \\U0001F600' in list(rows[0])
