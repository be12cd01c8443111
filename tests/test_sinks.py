import tempfile

import pytest

from canlens.sources import sinks


def test_lockstep_explode_pads_with_null(spark):
    df = spark.createDataFrame([("m", "a, b", "x, y, z"), ("n", "", "t")], "k string, left string, right string")
    rows = sinks.explode_multivalue(df, ["left", "right"], ["k"]).orderBy("k", "position").collect()
    assert [(r["k"], r["position"], r["left"], r["right"]) for r in rows] == [
        ("m", 1, "a", "x"), ("m", 2, "b", "y"), ("m", 3, None, "z"), ("n", 1, None, "t"),
    ]
    flags = {r["column"]: r["is_multi"] for r in sinks.detect_multivalue_columns(df, ["left", "right"]).collect()}
    assert flags == {"left": True, "right": True}


def test_append_keeps_existing_rows_and_checks_the_table(spark):
    path = tempfile.mkdtemp(prefix="canlens-append-") + "/t"
    df = spark.createDataFrame([("a", 1)], "name string, n int")
    with pytest.raises(FileNotFoundError):
        sinks.append_catalog_table(df, path)
    df.write.parquet(path)
    sinks.append_catalog_table(df, path)
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(ValueError):
        sinks.append_catalog_table(spark.createDataFrame([("a",)], "other string"), path)


def test_catalog_csv_round_trip_keeps_zeros_lists_and_microseconds(spark):
    from datetime import datetime

    df = spark.createDataFrame(
        [("00000123", 7, ["a", "b"], datetime(2024, 1, 15, 10, 0, 0, 1)), ("0F", None, [], None)],
        "ide string, n int, names array<string>, ts timestamp",
    )
    out = tempfile.mkdtemp(prefix="canlens-csv-")
    paths = sinks.write_catalog_csv({"t": df}, out)
    back = sinks.scan_catalog_csv(spark, paths["t"], df.schema)
    assert sorted(back.collect(), key=lambda r: r["ide"]) == sorted(df.collect(), key=lambda r: r["ide"])


def test_sheets_keep_any_text_list_and_number(spark):
    texts = [
        "", " ", " a ", "a; b", "a, b", 'say "hi"', '"', "[x]", "two\nlines", "back\\slash\\", "\r", "\t", "é°😀", "\u2028x",
        "\u00a0", "#", "null", "007", "\\N", "'", "a\\\"b", None,
    ]
    lists = [[], None, [""], ["b", "a", "b"], [None], ["a, b", "c"], ["a;b"], [" a"], ["[x"], ["é", '"']]
    numbers = [0.1, 1e-300, -0.0, 123456789.12345679, None, float(2**53), 5e-324]
    rows = [(k, t, lists[k % len(lists)], numbers[k % len(numbers)], 2**62 + k) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k int, t string, l array<string>, x double, n long")
    path = sinks.write_catalog_csv({"t": df}, tempfile.mkdtemp(prefix="canlens-csv-"))["t"]
    back = sinks.scan_catalog_csv(spark, path, df.schema).orderBy("k").collect()
    assert [tuple(r) for r in back] == rows


def test_sheets_are_read_by_heading(spark):
    path = tempfile.mkdtemp(prefix="canlens-csv-") + "/sheet"
    spark.createDataFrame([("bitLenght;note;signal",), ("12;x;Speed",)], "line string").coalesce(1).write.text(path)
    wanted = spark.createDataFrame([], "signal string, bit_length int").schema
    assert [tuple(r) for r in sinks.scan_catalog_csv(spark, path, wanted).collect()] == [("Speed", 12)]
    with pytest.raises(ValueError):
        sinks.scan_catalog_csv(spark, path, spark.createDataFrame([], "unit string").schema)


def test_empty_sheets_have_their_headings(spark):
    df = spark.createDataFrame([], "signal string, l array<string>")
    path = sinks.write_catalog_csv({"t": df}, tempfile.mkdtemp(prefix="canlens-csv-"))["t"]
    assert sinks.scan_catalog_csv(spark, path, df.schema).collect() == []
