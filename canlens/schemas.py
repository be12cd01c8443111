"""Declared schemas of the inputs. Nothing is inferred: inference would read
the hex ID `00000123` as the number 123 and drop leading zeros."""

from pyspark.sql import types as T

DBC_FILES = T.StructType([
    T.StructField("dbc", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

UNIT_MAPS = T.StructType([
    T.StructField("map_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

DEPLOYMENTS = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("dbc", T.StringType()),
    T.StructField("sensor", T.StringType()),
])

AXIOM_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOG_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

FRAME_LOG = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("bus_channel", T.StringType()),
    T.StructField("ide", T.StringType()),
    T.StructField("data", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("line", T.StringType()),
])

# A logger's CSV file: the frame columns without the path, which comes from
# the file name. The names are those of the file's header.
FRAME_CSV = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("busChannel", T.StringType()),
    T.StructField("ide", T.StringType()),
    T.StructField("data", T.StringType()),
])

TABLES = {
    "dbc_files": DBC_FILES,
    "unit_maps": UNIT_MAPS,
    "deployments": DEPLOYMENTS,
    "axiom_lines": AXIOM_LINES,
    "log_files": LOG_FILES,
    "frame_log": FRAME_LOG,
    "log_lines": LOG_LINES,
}

TRIPLES = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("p", T.StringType()),
    T.StructField("o", T.StringType()),
    T.StructField("o_type", T.StringType()),
])
