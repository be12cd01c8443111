import pytest
from pyspark.sql import functions as F

from canlens import schemas
from canlens.functions import frames as fx
from canlens.operators.catalog import Catalog
from canlens.operators.decode import decode_signals, readings
from canlens.operators.quality import out_of_range_readings
from canlens.sources.frames import typed_frames

from fleet import BRAKES_FRAME, ROTOR_FRAME, fleet_tables, ts

# (payload, start, length, little-endian, signed, scale, offset, value)
VECTORS = [
    (ROTOR_FRAME, 3, 13, True, False, 0.02, 0.0, 20.0),
    (ROTOR_FRAME, 17, 11, True, True, 0.1, -5.0, -8.0),
    (ROTOR_FRAME, 30, 9, True, False, 0.25, -40.0, -15.0),
    ("05", 2, 1, True, False, 1.0, 0.0, 1.0),
    ("FFFFFFFF", 0, 32, True, False, 1.0, 0.0, 4294967295.0),
    ("FFFFFFFFFFFFFFFF", 0, 64, True, True, 1.0, 0.0, -1.0),
    ("FFFFFFFFFFFFFFFF", 0, 64, True, False, 1.0, 0.0, 1.8446744073709552e19),
]


def _value_column():
    le = F.col("le")
    lsb = fx.lowest_bit(F.col("start"), F.col("length"), le)
    word = F.when(le, fx.payload_word(F.col("data"), True)).otherwise(fx.payload_word(F.col("data"), False))
    raw = fx.extract_field(word, lsb, F.col("length"), F.col("signed"))
    return fx.physical_value(raw, F.col("signed"), F.col("scale"), F.col("offset"))


def test_bit_vectors(spark):
    df = spark.createDataFrame(
        VECTORS, "data string, start int, length int, le boolean, signed boolean, scale double, offset double, want double"
    )
    for row in df.select("want", _value_column().alias("got")).collect():
        assert row["got"] == pytest.approx(row["want"], rel=1e-12)


def test_every_layout_matches_python_integers(spark):
    """All starts, lengths, orders and signs against Python's own integers."""
    payload = "8D3A5C7E91B2F40C"
    raw_bytes = bytes.fromhex(payload)
    cases = []
    for le in (True, False):
        for signed in (False, True):
            for length in (1, 3, 8, 13, 16, 31, 32, 63, 64):
                for start in range(64):
                    if le:
                        lsb = start
                        if lsb + length > 64:
                            continue
                        word = int.from_bytes(raw_bytes, "little")
                    else:
                        lsb = 8 * (7 - start // 8) + start % 8 - length + 1
                        if lsb < 0:
                            continue
                        word = int.from_bytes(raw_bytes, "big")
                    raw = (word >> lsb) & ((1 << length) - 1)
                    if signed and raw >> (length - 1):
                        raw -= 1 << length
                    cases.append((payload, start, length, le, signed, 1.0, 0.0, float(raw)))
    df = spark.createDataFrame(
        cases, "data string, start int, length int, le boolean, signed boolean, scale double, offset double, want double"
    )
    bad = df.where(_value_column() != F.col("want")).count()
    assert bad == 0 and len(cases) > 1000


def _decode(spark, frames):
    t = fleet_tables(spark, frames)
    cat = Catalog(t["dbc_files"], t["deployments"], t["unit_maps"])
    return decode_signals(typed_frames(t["frame_log"]), cat)


def test_decode_matches_ids_by_bus_and_handles_bad_payloads(spark):
    p = "raw/v1/20240115/u1/tapA.csv"
    frames = [
        (p, ts(10, 0, 0), "busA", "0cfa011a", ROTOR_FRAME),  # lower case extended ID
        (p, ts(10, 0, 1), "busA", "000001A3", BRAKES_FRAME),  # zero-padded standard ID
        (p, ts(10, 0, 2), "busA", "1A3", "12ZZ"),  # bad hex digit
        (p, ts(10, 0, 3), "busA", "1A3", "123"),  # odd digit count
        (p, ts(10, 0, 4), "busA", "1A3", None),
        (p, ts(10, 0, 5), "busA", "1A3", "31"),  # later fields past the end
        (p, ts(10, 0, 6), "busC", "1A3", "05"),  # bus whose dictionary is missing
        (p, ts(10, 0, 7), "busA", "7FF", "00"),  # unknown ID
        (p, ts(10, 0, 8), "busA", "0x1A3", "05"),  # junk ID
        (p, None, "busA", "1A3", "05"),
    ]
    rows = _decode(spark, frames).collect()
    by = {}
    for r in rows:
        by.setdefault((r["ts"].second if r["ts"] else None, r["signal"]), []).append(r["value"])
    assert by[(0, "RotorSpeed")] == [pytest.approx(20.0)]
    assert by[(0, "PitchAngle")] == [pytest.approx(-8.0)]
    assert by[(0, "HubTemp")] == [-15.0]
    got = [by[(1, s)] for s in ("Armed", "Fault", "PadWear", "DiscWear", "BrakeMode")]
    assert got == [[1.0], [0.0], [6.0], [10.0], [2.0]]
    assert by[(2, "Armed")] == by[(3, "Armed")] == by[(4, "Armed")] == [None]
    assert by[(5, "Armed")] == [1.0] and by[(5, "DiscWear")] == [None]
    assert not any(k[0] in (6, 7, 8, None) for k in by)


def test_repeated_frames_repeat_rows_and_sensor_comes_from_path(spark):
    p = "raw\\v1\\20240115\\u1\\tap A.csv"
    frames = [(p, ts(10, 0, 0), "busB", "1A3", BRAKES_FRAME)] * 2
    rows = readings(_decode(spark, frames)).collect()
    assert len(rows) == 10
    assert {r["sensor"] for r in rows} == {"tap A"}


def test_filters_on_values_do_not_decode_again(spark):
    """Code that decodes once for each use of the value is too long for the JVM to compile."""
    found = out_of_range_readings(_decode(spark, [("a.csv", ts(10, 0, 0), "busA", "1A3", BRAKES_FRAME)]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("shiftleft" in line for line in filters)


def test_hex_digits_are_checked_in_every_place(spark):
    texts = ["", "0", "g0", "0g", "1z3", "12\n", "éé", "/0", "0:", "@A", "`a", "aF09", "123456789", None]
    df = spark.createDataFrame([(text,) for text in texts], "x string")
    checked = df.select(fx.valid_id(F.col("x")), fx.valid_payload(F.col("x")))
    assert "RLIKE" not in checked._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(row) for row in checked.collect()] == [(False, True), (True, False), *[(False, False)] * 9, (True, True), (False, False), (False, False)]


def test_frame_typing(spark):
    df = spark.createDataFrame(
        [("a/b.csv", ts(1, 0, 0), "busA", "00000123", ""), ("a\\c d.csv.csv", None, None, " 12", "0g")],
        schemas.FRAME_LOG,
    )
    rows = typed_frames(df).collect()
    assert rows[0]["frame_id"] == 291 and rows[0]["n_bytes"] == 0 and rows[0]["reason"] is None
    assert rows[0]["ide_norm"] == "00000123"
    assert rows[1]["sensor"] == "c d" and rows[1]["reason"] == "null_ts" and rows[1]["frame_id"] is None


def test_random_payloads_and_layouts(spark):
    """Random payloads (0 to 8 bytes) and layouts against Python integers,
    including fields that do not fit in the payload (NULL)."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from canlens.operators.decode import decode_matched, message_layouts

    layout = st.tuples(
        st.binary(min_size=0, max_size=8),
        st.integers(0, 63),
        st.integers(1, 64),
        st.booleans(),
        st.booleans(),
    )
    cases = []

    @settings(max_examples=300, suppress_health_check=list(HealthCheck), deadline=None)
    @given(layout)
    def collect(case):
        cases.append(case)

    collect()
    rows, want = [], []
    for i, (payload, start, length, le, signed) in enumerate(cases):
        m = min(len(payload), 8)
        word = payload[:8].ljust(8, b"\0")
        if le:
            lsb = start
            fits = lsb + length <= 8 * m
            w = int.from_bytes(word, "little")
        else:
            lsb = 8 * (7 - start // 8) + start % 8 - length + 1
            fits = lsb >= 0 and 64 - lsb <= 8 * m
            w = int.from_bytes(word, "big")
        value = None
        if fits:
            raw = (w >> lsb) & ((1 << length) - 1)
            if signed and raw >> (length - 1):
                raw -= 1 << length
            value = float(raw) * 0.5 + 1.0
        want.append(value)
        order = "LittleEndian" if le else "BigEndian"
        rows.append((i, payload.hex().upper(), len(payload), start, length, order, signed))
    frames = spark.createDataFrame(
        rows, "i int, data_norm string, n_bytes int, bit_start int, bit_length int, byte_order string, signed boolean"
    )
    blocks = frames.select(
        F.col("i").alias("frame_id"),
        F.lit("d").alias("dbc"),
        F.lit("m").alias("message"),
        F.lit(8).alias("data_length"),
        F.array(
            F.struct(
                F.lit("s").alias("signal"), "bit_start", "bit_length", "byte_order", "signed",
                F.lit(0.5).alias("multiplier"), F.lit(1.0).alias("value_offset"),
                F.lit(None).cast("double").alias("min_value"), F.lit(None).cast("double").alias("max_value"),
            )
        ).alias("signal_defs"),
    )
    matched = frames.select(
        F.col("i").alias("frame_id"), "data_norm", "n_bytes",
        F.lit("x").alias("sensor"), F.lit("b").alias("bus"), F.lit(None).cast("timestamp").alias("ts"),
        F.lit("1").alias("ide"), F.col("data_norm").alias("data"),
    ).join(message_layouts(blocks), "frame_id")
    got = {r["frame_id"]: r["value"] for r in decode_matched(matched, extra=("frame_id",)).collect()}
    assert len(got) == len(cases)
    for i, value in enumerate(want):
        assert got[i] == value, (cases[i], got[i], value)
