"""Jobs over whole signals against direct calculations on the same readings."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from canlens.operators import quantiles, timing
from canlens.plans import jobs

READINGS = "sensor string, dbc string, message string, signal string, ts timestamp, value double, raw long"
START = datetime(2024, 1, 15)
SECOND = timedelta(seconds=1)


@pytest.fixture(scope="module")
def fleet_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def readings(spark, fleet_dir):
    return jobs.Fleet(spark, fleet_dir).readings().select("sensor", "dbc", "message", "signal", "ts", "value", "raw").collect()


def test_quantiles_from_stored_days(spark, fleet_dir, readings):
    periods = ((date(2024, 1, 1), date(2024, 1, 15)), (date(2024, 1, 15), date(2024, 1, 31)), (date(2023, 1, 1), date(2023, 1, 2)))
    for _ in range(2):  # Stored again, nothing counts twice.
        got = jobs.stored_quantiles(spark, fleet_dir, periods).collect()
    values = defaultdict(list)
    for r in readings:
        for first, last in periods:
            if first <= r.ts.date() <= last:
                values[(first, last, r.dbc, r.message, r.signal)].append(r.value)
    assert {tuple(r)[:5]: r.n for r in got} == {k: len(v) for k, v in values.items()}
    for r in got:
        own = sorted(values[tuple(r)[:5]])
        for value, p in ((r.p05, 0.05), (r.p50, 0.5), (r.p95, 0.95)):
            lowest, highest = bisect_left(own, value) + 1, bisect_right(own, value)
            assert lowest <= highest, "one of the readings"
            assert lowest - 0.01 * r.n - 1 <= p * r.n <= highest + 0.01 * r.n + 1


def test_storing_a_day_replaces_only_that_day(spark, tmp_path):
    # Made-up readings.
    rows = [("s", "d", "m", "x", START + k * timedelta(hours=12), float(k), k) for k in range(4)]
    own = spark.createDataFrame(rows, READINGS)
    sketches = quantiles.daily_sketches(own)
    quantiles.store_sketches(sketches, f"{tmp_path}/days")
    quantiles.store_sketches(quantiles.daily_sketches(own.where("value = 3")), f"{tmp_path}/days")
    back = spark.read.schema(sketches.schema).parquet(f"{tmp_path}/days")
    assert sorted((r.day.day, r.n) for r in back.collect()) == [(15, 2), (16, 1)]


def straight_lines(points, error):
    """Segments by the definition: the next reading is taken if some line from
    the first one lies near enough to all."""
    out, first = [], 0
    while first < len(points):
        last, low, high = first, -math.inf, math.inf
        for k in range(first + 1, len(points)):
            run = points[k][0] - points[first][0]
            low = max(low, (points[k][1] - error - points[first][1]) / run)
            high = min(high, (points[k][1] + error - points[first][1]) / run)
            if low > high:
                break
            last = k
        out.append((first, last))
        first = last + 1
    return out


def check_segments(found, points, error):
    """`found` are the segments of one series, `points` its readings."""
    want = straight_lines(points, error)
    assert [(r.start_ts, r.end_ts, r.n_readings) for r in found] == [
        (START + timedelta(microseconds=points[a][0]), START + timedelta(microseconds=points[b][0]), b - a + 1) for a, b in want
    ]
    for r, (a, b) in zip(found, want):
        assert r.start_value == points[a][1]
        for us, value in points[a : b + 1]:
            part = (us - points[a][0]) / max(points[b][0] - points[a][0], 1)
            assert abs(r.start_value + part * (r.end_value - r.start_value) - value) <= error * (1 + 1e-9) + 1e-9


def test_segments_of_real_signals(spark, fleet_dir, readings):
    found = defaultdict(list)
    for r in jobs.signal_segments(spark, fleet_dir).collect():
        found[tuple(r)[:4]].append(r)
    series = defaultdict(dict)
    for r in readings:
        us = (r.ts - START) // timedelta(microseconds=1)
        own = series[(r.sensor, r.dbc, r.message, r.signal)]
        own[us] = max(own.get(us, r.value), r.value)
    assert set(found) == set(series)
    for key, own in series.items():
        if key[3] in ("EngSpeed", "EngCoolantTemp"):
            check_segments(sorted(found[key], key=lambda r: r.start_ts), sorted(own.items()), {"EngSpeed": 90, "EngCoolantTemp": 5.5}[key[3]])


def pearson(pairs):
    xs, ys = zip(*pairs)
    if len(set(xs)) < 2 or len(set(ys)) < 2:
        return None
    mx, my = math.fsum(xs) / len(xs), math.fsum(ys) / len(ys)
    both = math.fsum((x - mx) * (y - my) for x, y in pairs)
    return both / math.sqrt(math.fsum((x - mx) ** 2 for x in xs) * math.fsum((y - my) ** 2 for y in ys))


def test_lagged_correlation_of_real_signals(spark, fleet_dir, readings):
    names = ["EngSpeed", "EngCoolantTemp", "EngOilPressure", "EngFuelRate"]
    newest = defaultdict(dict)
    for r in readings:
        if r.signal in names:
            own, step = newest[(r.sensor, r.signal)], (r.ts - START) // timedelta(minutes=1)
            own[step] = max(own.get(step, (r.ts, r.value)), (r.ts, r.value))
    want = {}
    for (sensor, leader), a in newest.items():
        for follower in names:
            b = newest.get((sensor, follower), {})
            for lag in range(31 if leader != follower else 0):
                pairs = [(a[k][1], b[k + lag][1]) for k in a if k + lag in b]
                if pairs:
                    want[(sensor, leader, follower, lag)] = (len(pairs), pearson(pairs))
    got = {tuple(r)[:4]: (r.n, r.correlation) for r in jobs.lagged_correlation(spark, fleet_dir).collect()}
    assert set(got) == set(want)
    for key, (n, value) in want.items():
        assert got[key][0] == n and (got[key][1] is None) == (value is None)
        assert value is None or got[key][1] == pytest.approx(value, abs=1e-9)


def test_a_planted_lag_is_found(spark):
    # Made-up signals: b repeats what a did three minutes before, and c never changes.
    level = [(k * k * 37) % 101 for k in range(200)]
    rows = [("s", "d", "m", "a", START + 60 * k * SECOND, float(v), 0) for k, v in enumerate(level)]
    rows += [("s", "d", "m", "b", START + 60 * (k + 3) * SECOND, 5.0 - v, 0) for k, v in enumerate(level)]
    rows += [("s", "d", "m", "c", START + 60 * k * SECOND, 0.1, 0) for k in range(200)]
    got = timing.lagged_correlation(spark.createDataFrame(rows, READINGS), ["a", "b", "c"], max_lag=5).collect()
    found = {r.lag: r.correlation for r in got if (r.leader, r.follower) == ("a", "b")}
    assert found[3] == pytest.approx(-1) and all(abs(v) < 0.9 for k, v in found.items() if k != 3)
    assert all(r.correlation is None for r in got if "c" in (r.leader, r.follower))


def contains(history, pattern):
    """Whether the changes occur in this order, each later than the one before."""
    end = -math.inf
    for event in pattern:
        later = [us for us, e in history if e == event and us > end]
        if not later:
            return False
        end = min(later)
    return True


def sequences_by_definition(changes, width, percent, longest):
    faults, out = defaultdict(list), {}
    for c in changes:
        if c.label == "Fault":
            own = [(e.us, f"{e.signal}={e.label}") for e in changes if e.sensor == c.sensor and c.us - width <= e.us < c.us]
            faults[(c.dbc, c.message, c.signal)].append(own)
    for key, histories in faults.items():
        level = [()]
        events = {e for own in histories for _, e in own}
        for _ in range(longest):
            counts = {p: sum(contains(own, p) for own in histories) for p in (q + (e,) for q in level for e in events)}
            level = [p for p, n in counts.items() if n >= 2 and 100 * n >= percent * len(histories)]
            out |= {(*key, p): (len(histories), counts[p]) for p in level}
    return out


def test_states_before_real_faults(spark, fleet_dir):
    got = {(r.dbc, r.message, r.signal, tuple(r.pattern)): (r.n_faults, r.n_before) for r in jobs.states_before_fault(spark, fleet_dir).collect()}
    changes = spark.read.parquet(jobs.Fleet(spark, fleet_dir).out("state_changes")).collect()
    assert got == sequences_by_definition(changes, 1_800_000_000, 30, 3) and got
