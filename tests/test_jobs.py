"""Jobs whose results are checked against brute force or against another
route to the same answer."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from canlens import schemas
from canlens.functions import rdf
from canlens.plans import jobs


def _dir(data_root, folder="sf0.001"):
    return f"{data_root}/{folder}"


def test_quantiles_are_within_rank_error(spark, data_root):
    d = _dir(data_root)
    values = defaultdict(list)
    for r in jobs.Fleet(spark, d).readings().select("dbc", "message", "signal", "value").collect():
        values[(r[0], r[1], r[2])].append(r[3])
    for r in jobs.approx_value_quantiles(spark, d).collect():
        vals = sorted(values[(r["dbc"], r["message"], r["signal"])])
        n = len(vals)
        assert r["n"] == n
        for p, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r, p)
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1, (r, p)


def test_distinct_ids_within_five_percent(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = _dir(data_root, folder)
        exact = defaultdict(set)
        for r in spark.read.parquet(f"{d}/frame_log.parquet").collect():
            if r["bus_channel"] is not None and r["ide"] is not None and re.fullmatch(r"[0-9A-Fa-f]{1,8}", r["ide"]):
                exact[r["bus_channel"]].add(r["ide"].upper())
        got = {r["bus"]: r["n_ids"] for r in jobs.approx_distinct_ids_per_bus(spark, d).collect()}
        assert set(got) == set(exact)
        for bus, ids in exact.items():
            assert abs(got[bus] - len(ids)) <= 0.05 * len(ids), bus


def test_ingest_keeps_every_row_and_types_it(spark, data_root):
    d = _dir(data_root, "odd")
    out = jobs.ingest_frame_logs(spark, d)
    assert out.count() == spark.read.parquet(f"{d}/frame_log.parquet").count()
    reasons = {r["reason"] for r in out.select("reason").distinct().collect()}
    assert reasons <= {None, "null_ts", "null_bus", "bad_id", "bad_payload"} and None in reasons
    bad = out.where(F.col("reason").isNull() & (F.col("frame_id").isNull() | F.col("data_norm").isNull())).count()
    assert bad == 0
    padded = out.where(F.col("ide") == "00000123").select("frame_id").distinct().collect()
    assert all(r["frame_id"] == 291 for r in padded)


def test_graph_agrees_with_tables(spark, data_root):
    d = _dir(data_root)
    fleet = jobs.Fleet(spark, d)
    kg = fleet.knowledge_graph()
    # Messages with signals: from the graph and from the catalog.
    from_graph = {r["s"] for r in kg.where(F.col("p") == rdf.DBC + "hasSignal").select("s").distinct().collect()}
    from_table = {
        r["s"]
        for r in fleet.catalog.messages.where(F.size("signals") > 0)
        .select(rdf.individual(F.col("message")).alias("s"))
        .distinct()
        .collect()
    }
    assert from_graph == from_table
    # Every distinct reading is one SignalLog individual.
    n_obs = fleet.observations().select("observation_id").distinct().count()
    n_typed = kg.where((F.col("p") == rdf.RDF_TYPE) & (F.col("o") == rdf.DBC + "SignalLog")).count()
    assert n_obs == n_typed
    assert kg.count() == kg.distinct().count()


def test_written_tables(spark, data_root):
    d = _dir(data_root)
    rows = jobs.build_catalog(spark, d)
    assert rows.count() == jobs.catalog_signals(spark, d).count()
    sheet = jobs.flatten_catalog_sheets(spark, d)
    expected = sum(
        max(len(r["signals"]), len(r["transmitters"]), 1) for r in jobs.catalog_messages(spark, d).collect()
    )
    assert sheet.count() == expected
    views = {r["view"]: r["n_rows"] for r in jobs.register_views(spark, d).collect()}
    assert views["frames"] == spark.read.parquet(f"{d}/frame_log.parquet").count()
    assert spark.sql("SELECT count(*) FROM catalog_messages").first()[0] == views["catalog_messages"]
    decoded = jobs.decode_signals(spark, d)
    assert decoded.count() == jobs.Fleet(spark, d).decoded().count()
    summary = jobs.daily_signal_summary(spark, d)
    assert summary.agg(F.sum("n")).first()[0] == jobs.Fleet(spark, d).readings().count()


def test_inference_jobs_run_on_the_fleet(spark, data_root):
    d = _dir(data_root)
    closure = {(r[0], r[1]) for r in jobs.subclass_closure(spark, d).collect()}
    assert (rdf.DBC + "ExtendedMessage", rdf.SOSA + "ObservableProperty") in closure
    sub = jobs.infer_subclass_types(spark, d)
    assert sub.where(F.col("o") == rdf.SOSA + "Observation").count() > 0
    props = {(r["class_iri"], r["property"]) for r in jobs.properties_of_class(spark, d).collect()}
    assert (rdf.DBC + "Message", rdf.DBC + "hasSignal") in props


def _write_fleet(spark, folder, tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_jobs_without_any_matching_frame_return_no_rows(spark, tmp_path):
    from fleet import fleet_tables

    tables = fleet_tables(spark, [("raw/x.csv", None, "busA", "1A3", "05")])
    tables["log_files"] = spark.createDataFrame([], schemas.TABLES["log_files"])
    _write_fleet(spark, tmp_path, tables)
    assert jobs.decode_signals(spark, str(tmp_path)).collect() == []
    assert jobs.daily_signal_summary(spark, str(tmp_path)).collect() == []
    assert [r["reason"] for r in jobs.ingest_frame_logs(spark, str(tmp_path)).collect()] == ["null_ts"]


def test_jobs_see_dictionaries_replaced_by_another_process(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from fleet import fleet_tables

    _write_fleet(spark, tmp_path, fleet_tables(spark, []))
    assert jobs.list_messages(spark, str(tmp_path)).count() == 5
    # A made-up dictionary of 150 signals, each with a unit nobody knows.
    signals = "".join(f' SG_ S{k} : {k % 60}|1@1+ (1,0) [0|1] "odd{k}" Hub\n' for k in range(150))
    body = f"BO_ 5 Many: 8 Hub\n{signals}"
    for part in (tmp_path / "dbc_files.parquet").glob("part-*.parquet"):
        rows = {"dbc": ["turbine"], "file_name": ["dbc/turbine.dbc"], "body": [body]}
        pq.write_table(pa.table(rows if part.stat().st_size > 1500 else {k: v[:0] for k, v in rows.items()}), part)
        (part.parent / f".{part.name}.crc").unlink(missing_ok=True)
    assert {r["message"] for r in jobs.list_messages(spark, str(tmp_path)).collect()} == {"Many"}
    jobs.build_catalog(spark, str(tmp_path))
    out = jobs.Fleet(spark, str(tmp_path)).out("catalog")
    assert spark.read.parquet(f"{out}/unmapped_units").count() == 150
    assert spark.read.parquet(f"{out}/missing_dictionaries").count() == 1
