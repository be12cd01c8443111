"""Traces and time reports with hand-written results."""

from datetime import timedelta

from canlens.operators import timing
from canlens.operators.catalog import Catalog
from canlens.sources import dbc
from canlens.sources.traces import trace_frames

from fleet import fleet_tables, ts

# Made-up trace files whose columns stand in different orders.
TRACES = [
    ("x/tap A.csv", 'remark,data,ide,busChannel,timestamp'),
    ("x/tap A.csv", '"cut, ""here""",0F,000001A3,busA,2024-01-15T10:00:00.000000'),
    ("x/tap A.csv", ',0F,1A3,busA,2024-01-15 10:00:00.030000'),
    ("x/tap A.csv", ',,1A3,busA,2024-01-15 10:00:00.060500'),
    ("x/tap A.csv", ',0F,1A3,busA,2024-01-15 10:00:00.050000'),
    ("x/tap A.csv", '"cut off, 0F,1A3'),
    ("y/tapB.csv", "timestamp,busChannel,ide,data"),
    ("y/tapB.csv", "2024-13-15T10:00:00.000000,busB,1A3"),
]


def _frames(spark):
    lines = spark.createDataFrame([(n, *row) for n, row in enumerate(TRACES)], "line_id long, source_path string, line string")
    return trace_frames(lines)


def test_trace_fields_are_found_by_header(spark):
    rows = {r["line_id"]: r for r in _frames(spark).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 7]
    first = rows[1]
    assert (first["sensor"], first["bus"], first["ide"], first["data"]) == ("tap A", "busA", "000001A3", "0F")
    assert first["ts"].isoformat() == "2024-01-15T10:00:00"
    assert rows[3]["data"] is None
    assert (rows[5]["data"], rows[5]["ide"], rows[5]["ts"]) == (None, None, None)
    assert (rows[7]["ts"], rows[7]["ide"], rows[7]["data"]) == (None, "1A3", None)


def test_gaps_and_order(spark):
    t = fleet_tables(spark, [])
    extra = 'BA_DEF_DEF_ "GenMsgCycleTime" 0;\nBA_ "GenMsgCycleTime" BO_ 419 10;\n'
    files = t["dbc_files"].selectExpr("dbc", "file_name", f"concat(body, '{extra}') AS body")
    cat = Catalog(files, t["deployments"], t["unit_maps"])
    cycles = dbc.cycle_times(files, cat.blocks)
    assert [(r["message"], r["cycle_ms"]) for r in cycles.collect()] == [("Brakes", 10)]
    assert timing.signal_gaps(_frames(spark), cat, cycles).count() == 0  # Exactly three cycles are no gap.
    gaps = timing.signal_gaps(_frames(spark), cat, cycles, multiple=2).collect()
    assert [(g["message"], g["gap_ms"]) for g in gaps] == [("Brakes", 30.0)]
    late = timing.out_of_order_frames(_frames(spark)).collect()
    assert [tuple(r) for r in late] == [("x/tap A.csv", 4, 1, 10.5)]


def test_state_durations_across_midnight(spark):
    body = 'BO_ 5 Pump: 1 X\n SG_ Mode : 0|2@1+ (1,0) [0|3] "" X\nVAL_ 5 Mode 0 "Off; idle" 1 "On" ;\n'
    files = spark.createDataFrame([("d", "d.dbc", body)], "dbc string, file_name string, body string")
    labels = dbc.value_labels(files, dbc.parse_dbc_blocks(files))
    midnight = ts(0, 0, 0) + timedelta(days=1)
    times = [(-3600, 0), (-60, 1), (-60, 0), (120, 0), (180, 2)]
    readings = spark.createDataFrame(
        [("s", "d", "Pump", "Mode", midnight + timedelta(seconds=at), float(v), v) for at, v in times],
        "sensor string, dbc string, message string, signal string, ts timestamp, value double, raw long",
    )
    rows = {r["state"]: (r["label"], r["seconds"]) for r in timing.state_durations(readings, labels).collect()}
    # Held for ten minutes at most; of two readings at once the larger counts.
    assert rows == {0: ("Off; idle", 660.0), 1: ("On", 180.0), 2: (None, 0.0)}


def test_aligned_signals_forget_old_values(spark):
    rows = [("a", 0, 1.0), ("a", 0, 2.0), ("b", 30, 5.0), ("b", 599, 6.0), ("b", 660, 7.0)]
    readings = spark.createDataFrame(
        [("s", name, ts(10, 0, 0) + timedelta(seconds=at), v) for name, at, v in rows],
        "sensor string, signal string, ts timestamp, value double",
    )
    got = timing.align_signals(readings, ["a", "b"]).orderBy("step_start").collect()
    assert [(r["step_start"].minute, r["a"], r["b"]) for r in got] == [(0, 2.0, 5.0), (9, 2.0, 6.0), (11, None, 7.0)]
