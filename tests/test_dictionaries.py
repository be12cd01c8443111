"""Field discovery and dictionary checks against the definitions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from canlens.operators import dictionaries, fields
from canlens.plans import jobs

TRACE = "line_id long, source_path string, bus string, ts timestamp, frame_id long, n_bytes int, data_norm string, reason string"


@pytest.fixture(scope="module")
def fleet_dir(data_root):
    return f"{data_root}/sf0.001"


def fields_by_definition(frames, factor=2):
    """frames: (source_path, bus, frame_id, ts, line_id, payload bytes)."""
    files, flips, pairs = defaultdict(list), defaultdict(Counter), Counter()
    for path, bus, frame_id, ts, line_id, data in frames:
        files[(path, bus, frame_id, len(data))].append((ts, line_id, data))
    for (_, *kind), own in files.items():
        own.sort()
        for (*_, a), (*_, b) in zip(own, own[1:]):
            pairs[tuple(kind)] += 1
            for bit in range(8 * len(a)):
                flips[tuple(kind)][bit] += (a[bit // 8] ^ b[bit // 8]) >> bit % 8 & 1
    out = set()
    for kind, n in pairs.items():
        size, found = kind[2], {}
        for order, places in (("LittleEndian", range(size)), ("BigEndian", reversed(range(size)))):
            own, before = [], 0
            for bit in (8 * byte + low for byte in places for low in range(8)):
                now = flips[kind][bit]
                if now and (not before or now > factor * before):
                    own.append([])
                if now:
                    own[-1].append(bit)
                before = now
            found[order] = own
        order = "BigEndian" if len(found["BigEndian"]) < len(found["LittleEndian"]) else "LittleEndian"
        out |= {(*kind, order, bits[0 if order == "LittleEndian" else -1], len(bits), n) for bits in found[order]}
    return out


def test_fields_of_real_traces(spark, fleet_dir):
    rows = jobs.frames_src.validated_frames(jobs.scan_frame_logs(spark, fleet_dir)).where("reason is null").collect()
    frames = [(r.source_path, r.bus, r.frame_id, r.ts, r.line_id, bytes.fromhex(r.data_norm)) for r in rows]
    got = {tuple(r) for r in jobs.unknown_frame_fields(spark, fleet_dir).collect()}
    assert got == fields_by_definition(frames) and got


def test_known_fields_are_found(spark):
    """Made-up frames of 20 bytes: a counter of 12 bits, a 16-bit big-endian
    value in frames of its own, and a flag in the last byte."""
    pick, rows = random.Random(6), []
    for k in range(3000):
        little = (k % 4096 << 4 | pick.randrange(2) << 152).to_bytes(20, "little")
        big = (k * 3 % 65536 << 8).to_bytes(4, "big")
        for frame_id, data in ((1, little), (2, big)):
            rows.append((k, "f.csv", "b", datetime(2024, 1, 1) + timedelta(seconds=k), frame_id, len(data), data.hex().upper(), None))
    frames = spark.createDataFrame(rows, TRACE)
    got = {tuple(r)[1:6] for r in fields.unknown_frame_fields(frames).collect()}
    assert {(1, 20, "LittleEndian", 4, 12), (1, 20, "LittleEndian", 152, 1)} == {g for g in got if g[0] == 1}
    assert {g[2] for g in got if g[0] == 2} == {"BigEndian"}
    assert fields.unknown_frame_fields(frames.limit(0)).count() == 0


def test_dictionaries_of_buses_without_deployment(spark, fleet_dir):
    seen, defined = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{fleet_dir}/frame_log.parquet").collect():
        if r.bus_channel is not None and r.ide and len(r.ide) <= 8 and all(c in "0123456789abcdefABCDEF" for c in r.ide):
            seen[r.bus_channel].add(int(r.ide, 16))
    for r in jobs.parse_dbc_messages(spark, fleet_dir).collect():
        defined[r.dbc].add(r.frame_id)
    want = {}
    for bus, ids in seen.items():
        apart, dbc = min((-len(ids & own) / len(ids | own), dbc) for dbc, own in defined.items())
        want[bus] = (dbc, len(ids), len(ids & defined[dbc]), -apart)
    got = {r.bus: tuple(r)[1:] for r in jobs.best_dictionary(spark, fleet_dir).collect()}
    assert got == want
    served = {r.platform: r.dbc for r in spark.read.parquet(f"{fleet_dir}/deployments.parquet").collect()}
    assert all(got[bus][0] == served[bus] for bus in got if served.get(bus) in defined)


def test_a_bus_no_dictionary_knows(spark):
    # Made-up frames: one ID in three spellings, and rows without one.
    log = spark.createDataFrame([("b", "1a3"), ("b", "000001A3"), ("b", "1A3"), ("b", "x"), (None, "1A3"), ("c", None)], "bus_channel string, ide string")
    messages = spark.createDataFrame([("one", 5), ("two", 419), ("also", 419)], "dbc string, frame_id long")
    assert [tuple(r) for r in dictionaries.best_dictionary(log, messages).collect()] == [("b", "also", 1, 1, 1.0)]
    assert [tuple(r) for r in dictionaries.best_dictionary(log, messages.limit(1)).collect()] == [("b", None, 1, 0, 0.0)]


def bits_of(s):
    if s.byte_order == "LittleEndian":
        return set(range(s.bit_start, s.bit_start + s.bit_length))
    bits, at = set(), s.bit_start
    for _ in range(s.bit_length):
        bits.add(at)
        at = at + 15 if at % 8 == 0 else at - 1
    return bits


def test_layout_faults(spark, fleet_dir):
    sizes = {(m.dbc, m.message): m.data_length for m in jobs.parse_dbc_messages(spark, fleet_dir).collect()}
    messages, want = defaultdict(list), set()
    for s in jobs.parse_dbc_signals(spark, fleet_dir).collect():
        page = s.mux if s.mux and s.mux.startswith("m") else None
        messages[(s.dbc, s.message)].append((s.signal, page, bits_of(s)))
    for key, own in messages.items():
        for signal, page, bits in own:
            if max(bits) >= 8 * sizes[key]:
                want.add((*key, "outside", signal, None))
            for other, other_page, other_bits in own:
                if signal < other and bits & other_bits and (page == other_page or not page or not other_page):
                    want.add((*key, "overlap", signal, other))
    assert {tuple(r) for r in jobs.dictionary_layout_faults(spark, fleet_dir).collect()} == want and want
