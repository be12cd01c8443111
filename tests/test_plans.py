"""Plan shape: decoding runs without a shuffle or Python, and time filters
reach the Parquet scan."""

import pytest

from canlens.plans import jobs

from fleet import BRAKES_FRAME, fleet_tables, ts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_has_no_shuffle_and_no_python(spark, data_root):
    fleet = jobs.Fleet(spark, f"{data_root}/sf0.001")
    plan = _plan(fleet.decoded())
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    # The frames are the streamed side, printed before the first broadcast side.
    streamed = lines[: next(i for i, line in enumerate(lines) if "BroadcastExchange" in line)]
    exchanges = [line for line in streamed if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges), exchanges
    assert any("Scan parquet" in line for line in streamed)


def test_time_filter_is_pushed_to_the_scan(spark, data_root):
    df = jobs.mean_since(spark, f"{data_root}/sf0.001")
    scan = next(line for line in _plan(df).splitlines() if "frame_log.parquet" in line)
    pushed = scan.split("PushedFilters: [", 1)[1]
    assert "GreaterThanOrEqual(ts," in pushed
    # Only the columns the mean needs are read.
    assert "source_path" not in scan.split("ReadSchema:", 1)[1]


def test_decode_without_broadcast_gives_the_same_rows(spark, data_root, monkeypatch):
    from collections import Counter

    from canlens.operators import joins

    d = f"{data_root}/odd"
    want = Counter(tuple(r) for r in jobs.Fleet(spark, d).decoded().collect())
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    df = jobs.Fleet(spark, d).decoded()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(df)
        got = Counter(tuple(r) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert got == want


@pytest.fixture(scope="module")
def made_up_fleet(spark, tmp_path_factory):
    """A folder with 100 made-up frames, one every ten minutes."""
    folder = tmp_path_factory.mktemp("fleet")
    frames = [("raw/x.csv", ts(n // 6 % 24, n % 6 * 10, n // 144), "busA", "1A3", BRAKES_FRAME) for n in range(100)]
    for name, table in fleet_tables(spark, frames).items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_the_graph_moves_each_frame_once(spark, made_up_fleet):
    for job in (jobs.triples_observations, jobs.triples_frames):
        assert "RoundRobinPartitioning" not in _plan(job(spark, made_up_fleet))


def test_tasks_that_make_triples_get_few_frames(spark, made_up_fleet, monkeypatch):
    monkeypatch.setattr(jobs, "FRAMES_PER_TASK", 1)
    assert jobs.Fleet(spark, made_up_fleet).fanout_partitions == 100


def test_tasks_that_sort_readings_get_few_frames(spark, made_up_fleet, monkeypatch):
    monkeypatch.setattr(jobs, "FRAMES_PER_TASK", 2)
    fleet = jobs.Fleet(spark, made_up_fleet)
    assert fleet.frames_to_store.rdd.getNumPartitions() == 50
    assert fleet.readings_to_store().count() == 500


def test_a_busy_quarter_of_an_hour_is_sorted_in_several_tasks(spark, tmp_path, monkeypatch):
    # 300 made-up frames of one upload, one every three seconds.
    monkeypatch.setattr(jobs, "FRAMES_PER_TASK", 10)
    frames = [("raw/x.csv", ts(1, n // 20, n % 20 * 3), "busA", "1A3", BRAKES_FRAME) for n in range(300)]
    for name, table in fleet_tables(spark, frames).items():
        table.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    sizes = jobs.Fleet(spark, str(tmp_path)).frames_to_store.rdd.glom().map(len).collect()
    assert sum(sizes) == 300 and max(sizes) <= 100
