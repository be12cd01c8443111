"""Full-rate traces: raw CSV text whose columns differ by logger.

The lines of all files lie in one table. A file's first line names its
columns, so each field is found by its header wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlens.functions import frames as fx
from canlens.operators.joins import bounded_broadcast

# One field with the comma before it; an unclosed quote runs to the line's end.
FIELD = r',("(?:[^"]++|"")*+"?|[^,]*+)'
TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\.\d{6}\z"
# Output columns and the headers they are found by.
HEADERS = {"ts": "timestamp", "bus": "busChannel", "ide": "ide", "data": "data"}


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line; quotes may hold commas and doubled quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(
        fields,
        lambda f: F.when(f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def trace_frames(log_lines: DataFrame) -> DataFrame:
    """One typed frame per line that is not its file's header.

    A file is all lines of one source_path in order of line_id. Empty and
    missing fields and unreadable times are NULL; IDs and payloads stay text.
    """
    headers = log_lines.groupBy("source_path").agg(F.min(F.struct("line_id", "line")).alias("first"))
    names = csv_fields(F.col("first.line"))
    places = headers.select(
        "source_path",
        F.col("first.line_id").alias("header_id"),
        *[F.array_position(names, header).cast("int").alias(f"{column}_at") for column, header in HEADERS.items()],
    )
    # A row is a path and five numbers, as in the manifest of uploads.
    lines = log_lines.join(bounded_broadcast(places, limit=1_000_000), "source_path").where("line_id <> header_id")
    split = lines.withColumn("fields", csv_fields(F.col("line")))
    text = {c: F.when(F.col(f"{c}_at") > 0, F.nullif(F.get("fields", F.col(f"{c}_at") - 1), F.lit(""))) for c in HEADERS}
    return split.select(
        "line_id",
        "source_path",
        fx.sensor_from_path(F.col("source_path")).alias("sensor"),
        text["bus"].alias("bus"),
        F.when(text["ts"].rlike(TIMESTAMP), text["ts"].try_cast("timestamp")).alias("ts"),
        text["ide"].alias("ide"),
        text["data"].alias("data"),
    )
