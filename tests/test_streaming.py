import math
import os
import tempfile
import time
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from canlens import schemas
from canlens.operators.catalog import Catalog
from canlens.streaming import streams

from fleet import BRAKES_FRAME, ROTOR_FRAME, fleet_tables


def _upload(root: str, name: str, lines: list[str]) -> None:
    folder = os.path.join(root, "landing")
    os.makedirs(folder, exist_ok=True)
    # Made-up logger uploads; written aside and renamed so a file appears complete.
    tmp = os.path.join(root, name + ".part")
    with open(tmp, "w") as f:
        f.write("timestamp,busChannel,ide,data\n")
        f.writelines(line + "\n" for line in lines)
    os.rename(tmp, os.path.join(folder, name))


def test_csv_uploads_decode_once_across_a_restart(spark):
    t = fleet_tables(spark, [])
    cat = Catalog(t["dbc_files"], t["deployments"], t["unit_maps"])
    root = tempfile.mkdtemp(prefix="canlens-stream-")
    out, ckpt = f"{root}/observations", f"{root}/checkpoint"
    _upload(root, "tapA.csv", [f"2024-01-15T10:00:00.000001Z,busA,1A3,{BRAKES_FRAME}"])
    _upload(root, "tap B.csv", [f"2024-01-15T10:00:01Z,busB,000001A3,{BRAKES_FRAME}"])
    streams.stream_decode(streams.frame_stream(spark, f"file://{root}/landing", fmt="csv"), cat, out, ckpt)
    _upload(root, "tapA-2.csv", [f"2024-01-15T11:00:00Z,busA,0cfa011a,{ROTOR_FRAME}"])
    streams.stream_decode(streams.frame_stream(spark, f"file://{root}/landing", fmt="csv"), cat, out, ckpt)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 5 + 5 + 3
    assert {r["sensor"] for r in rows} == {"tapA", "tap B", "tapA-2"}
    values = sorted(r["value"] for r in rows if r["sensor"] == "tap B")
    assert values == [0.0, 1.0, 2.0, 6.0, 10.0]


def test_a_replayed_batch_is_kept_and_counted_once(spark):
    """The second run has lost its checkpoint, so it repeats every batch."""
    root = tempfile.mkdtemp(prefix="canlens-stream-")
    t = fleet_tables(spark, [])
    cat = Catalog(t["dbc_files"], t["deployments"], t["unit_maps"])
    _upload(root, "tapA.csv", [f"2024-01-15T10:00:00Z,busA,1A3,{BRAKES_FRAME}"])
    means = []
    for run in ("first", "second"):
        frames = streams.frame_stream(spark, f"file://{root}/landing", fmt="csv", max_files_per_trigger=1)
        streams.keep_on_time(frames, cat, f"{root}/on-time", f"{root}/checkpoint-{run}", timedelta(days=1))
        streams.stream_trailing_mean(streams.kept_stream(spark, f"{root}/on-time"), f"{root}/means", f"{root}/checkpoint-means")
        means.append(streams.current_rows(spark, f"{root}/means", ["sensor", "signal", "window_start"]).collect())
    assert {r["n"] for r in means[0]} == {1}
    assert sorted(means[0]) == sorted(means[1])


def test_a_lost_mark_stops_the_stream(spark):
    root = tempfile.mkdtemp(prefix="canlens-stream-")
    t = fleet_tables(spark, [])
    cat = Catalog(t["dbc_files"], t["deployments"], t["unit_maps"])

    def run(out):
        frames = streams.frame_stream(spark, f"file://{root}/landing", fmt="csv", max_files_per_trigger=1)
        streams.keep_on_time(frames, cat, f"{root}/{out}", f"{root}/checkpoint", timedelta(days=1))

    _upload(root, "tapA.csv", [f"2024-01-15T10:00:00Z,busA,1A3,{BRAKES_FRAME}"])
    run("on-time")
    _upload(root, "tapB.csv", [f"2024-01-15T10:00:00Z,busB,1A3,{BRAKES_FRAME}"])
    with pytest.raises(StreamingQueryException):
        run("elsewhere")  # Holds no marks of the first batch.


def test_an_upload_in_many_files_counts_as_one(spark, monkeypatch):
    """One upload spans 20 days, in three files that are read one at a time; the
    next brings readings on both sides of the limit."""
    monkeypatch.setattr(streams, "MERGE_EVERY", 2)
    root = tempfile.mkdtemp(prefix="canlens-stream-")
    t = fleet_tables(spark, [])
    cat = Catalog(t["dbc_files"], t["deployments"], t["unit_maps"])
    day = timedelta(days=1)
    first = datetime(2024, 1, 1)
    parts = [[20, 19, 5.5], [3, 5, 4], [1, 2, 5]]
    for k, days in enumerate(parts + [[18, 19, 21, 30]]):
        path = "raw/a/1/1/tapA.csv" if k < 3 else "raw/a/2/2/tapA.csv"
        rows = [(path, first + d * day, "busA", "1A3", BRAKES_FRAME) for d in days]
        spark.createDataFrame(rows, schemas.FRAME_LOG).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        if k == 2:
            time.sleep(1.1)  # File times count in seconds on some systems.
    for _ in range(2):
        frames = streams.frame_stream(spark, f"{root}/landing", max_files_per_trigger=2)
        streams.keep_on_time(frames, cat, f"{root}/on-time", f"{root}/checkpoint", day)
    times = [*sum(parts, []), 19, 21, 30]
    kept = streams.kept_readings(spark, f"{root}/on-time")
    signal = kept.first().signal
    assert sorted(r.ts for r in kept.where(F.col("signal") == signal).collect()) == sorted(first + d * day for d in times)
    stream = streams.kept_stream(spark, f"{root}/on-time", max_files_per_trigger=1)

    streams.stream_trailing_mean(stream, f"{root}/means", f"{root}/checkpoint-means")
    means = streams.current_rows(spark, f"{root}/means", ["sensor", "signal", "window_start"]).where(F.col("signal") == signal)
    windows = Counter(first + (math.floor(d) - back) * day for d in times for back in range(3))
    assert {r.window_start: r.n for r in means.collect()} == windows

    keys = ["window_start", "dbc", "message", "signal"]
    streams.stream_window_means(stream, f"{root}/hours", f"{root}/checkpoint-hours")
    hours = streams.current_rows(spark, f"{root}/hours", keys).where(F.col("signal") == signal)
    assert {r.window_start for r in hours.collect()} == {first + d * day for d in times}

    other = kept.where(F.col("signal") != signal).first().signal
    streams.stream_correlate(stream, signal, -1e9, other, f"{root}/pairs", f"{root}/checkpoint-pairs")
    pairs = streams.correlation_result(spark, f"{root}/pairs", kept, signal, -1e9).collect()
    # Day 5 has the same frame twice, so each of its two readings meets both of the other signal.
    assert Counter(r.ts for r in pairs) == {first + d * day: n * n for d, n in Counter(times).items()} and all(r.other_id for r in pairs)

    streams.stream_trips(stream, signal, f"{root}/trips", f"{root}/checkpoint-trips", above=-1e9, pause=day)
    found = streams.known_trips(spark, f"{root}/trips", kept, signal, -1e9, day).collect()
    days = {((r.trip_start - first) / day, (r.trip_end - first) / day, r.n_readings) for r in found}
    assert days == {(1, 5.5, 7), (19, 21, 4), (30, 30, 1)}


def test_many_uploads_fit_one_batch_and_all_their_frames_count(spark):
    """Of 1,200 made-up uploads only the wanted signal is kept, and a frame without
    it still makes later uploads late."""
    root = tempfile.mkdtemp(prefix="canlens-stream-")
    t = fleet_tables(spark, [])
    cat = Catalog(t["dbc_files"], t["deployments"], t["unit_maps"])

    def run():
        frames = streams.frame_stream(spark, f"file://{root}/landing", fmt="csv")
        streams.keep_on_time(frames, cat, f"{root}/on-time", f"{root}/checkpoint", timedelta(days=1), ["RotorSpeed"])

    for n in range(1199):
        _upload(root, f"tap{n}.csv", [f"2024-01-15T10:00:00Z,busA,0cfa011a,{ROTOR_FRAME}"])
    _upload(root, "tapLast.csv", [f"2024-01-20T10:00:00Z,busA,1A3,{BRAKES_FRAME}"])
    run()
    assert len(os.listdir(f"{root}/on-time/kept")) == 1
    _upload(root, "tapLate.csv", [f"2024-01-{day}T10:00:00Z,busA,0cfa011a,{ROTOR_FRAME}" for day in (18, 19)])
    run()
    kept = streams.kept_readings(spark, f"{root}/on-time")
    assert {r.signal for r in kept.select("signal").distinct().collect()} == {"RotorSpeed"}
    assert [r.ts.day for r in kept.where("sensor = 'tapLate'").collect()] == [19]
    assert kept.count() == 1200
