"""A small made-up fleet for unit tests: one dictionary written for the
tests (not a real vehicle's), two buses, a unit map and hand-made frames."""

from __future__ import annotations

from datetime import datetime, timezone

from canlens import schemas

TURBINE_DBC = """VERSION ""

BU_: Nacelle Hub Tower Crane

BO_ 2365194522 Rotor: 7 Hub
 SG_ RotorSpeed : 3|13@1+ (0.02,0) [0|160] "rpm" Nacelle,Tower
 SG_ PitchAngle : 17|11@1- (0.1,-5) [-95|95] "Deg" Nacelle
 SG_ HubTemp : 30|9@1+ (0.25,-40) [0|0] "K" Vector__XXX

BO_ 2365194778 Wind: 5 Vector__XXX
 SG_ WindSpeed : 5|14@0+ (0.01,0) [0|150] "m/s" Nacelle
 SG_ WindFrom : 22|12@0- (0.1,0) [-180|180] "Deg" Tower

BO_ 419 Brakes: 2 Tower
 SG_ Armed : 0|1@1+ (1,0) [0|1] "" Nacelle
 SG_ Fault : 2|1@1+ (1,0) [0|1] "" Nacelle
 SG_ PadWear : 4|5@1+ (2,0) [0|60] "mm" Nacelle
 SG_ DiscWear : 9|4@1+ (2,0) [0|30] "mm" Nacelle
 SG_ BrakeMode : 14|2@1+ (1,0) [0|3] "mode" Hub

BO_ 1301 Winch: 3 Nacelle
 SG_ CableTorque : 2|19@1- (0.5,0) [-90000|90000] "Nm" Tower

BO_ 1302 Beacon: 4 Hub

BO_TX_BU_ 419 : Tower,Nacelle;
CM_ SG_ 419 Armed "a comment; with \\"quotes\\" and lines that look like definitions:
BO_ 77 Ghost: 8 Hub
BO_TX_BU_ 419 : Ghost;
";
"""

UNIT_MAP = (
    '{"rpm": "REV-PER-MIN", "deg": "DEG", "k": "K", "K": "UPPER_K", "m/s": "M-PER-SEC", '
    '"m\\u006d": "MilliM", "nm": "N-M"}'
)

DEPLOYMENTS = [("busA", "turbine", "tapA"), ("busB", "turbine", "tapB"), ("busC", "missing", "tapC")]

# Raw fields: speed 1000, pitch -30, temperature 100.
ROTOR_FRAME = (1000 << 3 | (-30 & 0x7FF) << 17 | 100 << 30).to_bytes(7, "little").hex().upper()
# Armed, pad wear 3, disc wear 5, mode 2.
BRAKES_FRAME = (1 | 3 << 4 | 5 << 9 | 2 << 14).to_bytes(2, "little").hex().upper()


def ts(h, m, s, us=0):
    return datetime(2024, 1, 15, h, m, s, us, tzinfo=timezone.utc)


def fleet_tables(spark, frames):
    """The fleet's input tables as DataFrames; `frames` are frame_log rows."""
    # Windows line ends and a byte-order mark, as some uploads have.
    body = "﻿" + TURBINE_DBC.replace("\n", "\r\n")
    return {
        "dbc_files": spark.createDataFrame([("turbine", "dbc/turbine.dbc", body)], schemas.DBC_FILES),
        "unit_maps": spark.createDataFrame([("units", UNIT_MAP)], schemas.UNIT_MAPS),
        "deployments": spark.createDataFrame(DEPLOYMENTS, schemas.DEPLOYMENTS),
        "frame_log": spark.createDataFrame(frames, schemas.FRAME_LOG),
    }
