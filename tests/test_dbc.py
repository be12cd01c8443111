from pyspark.sql import functions as F

from canlens.operators.catalog import Catalog, unknown_units
from canlens.plans import questions as cq
from canlens.sources import dbc

from fleet import fleet_tables


def _catalog(spark):
    t = fleet_tables(spark, [])
    return Catalog(t["dbc_files"], t["deployments"], t["unit_maps"])


def test_messages_ids_lengths_and_transmitters(spark):
    cat = _catalog(spark)
    rows = {r["message"]: r for r in dbc.parse_dbc_messages(cat.dbc_files).collect()}
    # A definition quoted in a comment is none.
    assert set(rows) == {"Rotor", "Wind", "Brakes", "Winch", "Beacon"}
    assert rows["Rotor"]["frame_id"] == 0x0CFA011A and rows["Rotor"]["extended"]
    assert rows["Brakes"]["frame_id"] == 419 and not rows["Brakes"]["extended"]
    assert rows["Brakes"]["transmitters"] == ["Nacelle", "Tower"]
    assert rows["Wind"]["transmitters"] == ["Unknown"]
    assert rows["Rotor"]["n_signals"] == 3
    assert rows["Beacon"]["n_signals"] == 0 and rows["Beacon"]["data_length"] == 4


def test_signal_fields(spark):
    cat = _catalog(spark)
    sig = {r["signal"]: r for r in dbc.parse_dbc_signals(cat.dbc_files).collect()}
    assert len(sig) == 11
    assert sig["PitchAngle"]["signed"] and sig["PitchAngle"]["byte_order"] == "LittleEndian"
    assert sig["WindSpeed"]["byte_order"] == "BigEndian" and sig["WindSpeed"]["bit_start"] == 5
    assert sig["HubTemp"]["min_value"] is None and sig["HubTemp"]["max_value"] is None
    assert sig["HubTemp"]["multiplier"] == 0.25 and sig["HubTemp"]["value_offset"] == -40.0
    assert sig["Armed"]["raw_unit"] is None
    assert sig["HubTemp"]["receivers"] == ["Unknown"]
    assert sig["RotorSpeed"]["receivers"] == ["Nacelle", "Tower"]


def test_units_are_looked_up_lower_cased(spark):
    cat = _catalog(spark)
    units = {r["signal"]: r["unit"] for r in cat.signals.collect()}
    assert units["PitchAngle"] == "DEG"
    assert units["PadWear"] == "MilliM"
    assert units["CableTorque"] == "N-M"
    # `K` finds the key `k`, which equals its lower-cased text.
    assert units["HubTemp"] == "K"
    assert units["BrakeMode"] == "mode"
    assert units["Armed"] is None
    unknown = {r["raw_unit"]: r["n_signals"] for r in unknown_units(cat.blocks, cat.units).collect()}
    assert unknown == {"mode": 1}


def test_nodes_sensors_and_largest_message(spark):
    cat = _catalog(spark)
    assert [r["node"] for r in cat.nodes.collect()] == ["Hub", "Nacelle", "Tower", "Unknown"]
    sensors = {r["sensor"]: r for r in cat.sensors.collect()}
    assert sensors["tapC"]["observes"] == []
    assert "Rotor" in sensors["tapA"]["observes"]
    top = cq.largest_message(cat).collect()
    assert [(r["message"], r["signal_count"]) for r in top] == [("Brakes", 5)]


def test_encodings_and_messages_keep_written_order(spark):
    cat = _catalog(spark)
    rotor = cat.messages.where(F.col("message") == "Rotor").first()
    assert rotor["signals"] == ["RotorSpeed", "PitchAngle", "HubTemp"]
    assert rotor["encodings"][0] == "RotorSpeedEncoding"
    assert rotor["sensors"] == ["tapA", "tapB"]
