"""Parse DBC bus dictionaries into message and signal rows.

Each dictionary is one row of text. The job normalises it, splits it into
`BO_` blocks (a message line and the `SG_` lines under it), and reads every
field with regular expressions. It runs as one narrow stage: each file is
handled by the task that reads it, with no shuffle and no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Node name a DBC uses when there is no sender or receiver, and our name for it.
NO_NODE = "Vector__XXX"
UNKNOWN_NODE = "Unknown"

# `BO_ <id> <name>: <length> <sender>`
MESSAGE_LINE = r"^BO_ +(\d+) +([^\s:]+) *: *(\d+)[ \t]*([^\s]*)"
# `SG_ <name> [mux] : <start>|<length>@<order><sign> (<scale>,<offset>) [<min>|<max>] "<unit>" <receivers>`
SIGNAL_LINE = (
    r"^[ \t]*SG_ +([^\s:]+)(?: +([^\s:]+))? *: *(\d+)\|(\d+)@([01])([+-]) *"
    r"\(([^,)]*),([^)]*)\) *\[([^|\]]*)\|([^\]]*)\] *\"([^\"]*)\" *(.*)$"
)
# `BO_TX_BU_ <id> : a,b;`
EXTRA_SENDERS = r"(?m)^BO_TX_BU_ +(\d+) *: *([^;]*);"
# `CM_ ... "<text>";`, whose text may span lines and quote definitions.
COMMENT = r'(?m)^CM_ [^";]*+"(?:[^"\\]++|\\[\s\S])*+"\s*;'
# The contiguous `SG_` lines that follow a block's first line.
SIGNAL_SECTION = r"^[^\n]*\n((?:[ \t]*SG_ [^\n]*(?:\n|$))*)"


def normalize_body(body: Column) -> Column:
    """Drop a leading byte-order mark and comments, and turn CRLF into LF."""
    text = F.regexp_replace(F.regexp_replace(body, "^﻿", ""), "\r\n", "\n")
    return F.regexp_replace(text, COMMENT, "")


def node_list(names: Column) -> Column:
    """Rename `Vector__XXX` to `Unknown`; an empty list becomes [Unknown]."""
    renamed = F.transform(names, lambda n: F.when(n == NO_NODE, F.lit(UNKNOWN_NODE)).otherwise(n))
    return F.when(F.size(renamed) == 0, F.array(F.lit(UNKNOWN_NODE))).otherwise(renamed)


def split_names(text: Column) -> Column:
    """A comma list of node names, trimmed, without empty parts."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")


def _field(line: Column, group: int) -> Column:
    return F.regexp_extract(line, SIGNAL_LINE, group)


def _number(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def _signal_struct(line: Column) -> Column:
    order = _field(line, 5)
    lo = _number(_field(line, 9))
    hi = _number(_field(line, 10))
    no_bounds = (lo == 0) & (hi == 0)
    unit = _field(line, 11)
    mux = _field(line, 2)
    return F.struct(
        _field(line, 1).alias("signal"),
        F.when(mux != "", mux).alias("mux"),
        _field(line, 3).try_cast("int").alias("bit_start"),
        _field(line, 4).try_cast("int").alias("bit_length"),
        F.when(order == "1", F.lit("LittleEndian")).otherwise(F.lit("BigEndian")).alias("byte_order"),
        (_field(line, 6) == "-").alias("signed"),
        F.coalesce(_number(_field(line, 7)), F.lit(1.0)).alias("multiplier"),
        F.coalesce(_number(_field(line, 8)), F.lit(0.0)).alias("value_offset"),
        F.when(~no_bounds, lo).alias("min_value"),
        F.when(~no_bounds, hi).alias("max_value"),
        F.when(unit != "", unit).alias("raw_unit"),
        node_list(split_names(_field(line, 12))).alias("receivers"),
    )


def parse_dbc_blocks(dbc_files: DataFrame) -> DataFrame:
    """One row per message of every dictionary, with its signals as an
    ordered array of structs (the order they are written in)."""
    bodies = dbc_files.select(
        "dbc",
        normalize_body(F.col("body")).alias("body"),
    ).select(
        "dbc",
        "body",
        F.arrays_zip(
            F.regexp_extract_all("body", F.lit(EXTRA_SENDERS), 1).alias("id"),
            F.regexp_extract_all("body", F.lit(EXTRA_SENDERS), 2).alias("nodes"),
        ).alias("extra_senders"),
    )
    blocks = bodies.select(
        "dbc",
        "extra_senders",
        F.posexplode(F.split("body", r"\n(?=BO_ )")).alias("block_no", "block"),
    ).where(F.col("block").rlike("^BO_ "))

    head = F.substring_index("block", "\n", 1)
    section = F.regexp_extract("block", SIGNAL_SECTION, 1)
    sg_lines = F.filter(F.split(section, "\n"), lambda l: F.trim(l) != "")
    parsed = blocks.select(
        "dbc",
        "block_no",
        F.regexp_extract(head, MESSAGE_LINE, 1).try_cast("long").alias("raw_id"),
        F.regexp_extract(head, MESSAGE_LINE, 2).alias("message"),
        F.regexp_extract(head, MESSAGE_LINE, 3).try_cast("int").alias("data_length"),
        F.regexp_extract(head, MESSAGE_LINE, 4).alias("sender"),
        "extra_senders",
        F.transform(F.filter(sg_lines, lambda l: l.rlike(SIGNAL_LINE)), _signal_struct).alias("signal_defs"),
    ).where((F.col("message") != "") & F.col("raw_id").isNotNull())

    raw_id_text = F.col("raw_id").cast("string")
    extra = F.flatten(
        F.transform(
            F.filter("extra_senders", lambda e: e["id"] == raw_id_text),
            lambda e: split_names(e["nodes"]),
        )
    )
    senders = F.concat(F.when(F.col("sender") != "", F.array("sender")).otherwise(F.array()), extra)
    return parsed.select(
        "dbc",
        "message",
        F.col("raw_id").bitwiseAND(F.lit(0x1FFFFFFF)).alias("frame_id"),
        (F.col("raw_id").bitwiseAND(F.lit(0x80000000)) != 0).alias("extended"),
        "data_length",
        F.array_sort(F.array_distinct(node_list(senders))).alias("transmitters"),
        F.size("signal_defs").alias("n_signals"),
        "signal_defs",
    )


def parse_dbc_messages(dbc_files: DataFrame) -> DataFrame:
    """Every message line of every dictionary: ID, length, transmitters and
    how many signals it carries."""
    return parse_dbc_blocks(dbc_files).select(
        "dbc", "message", "frame_id", "extended", "data_length", "transmitters", "n_signals"
    )


def signals_of_blocks(blocks: DataFrame) -> DataFrame:
    """One row per signal line, keeping its position in the message."""
    return blocks.select(
        "dbc",
        "message",
        "frame_id",
        F.posexplode("signal_defs").alias("position", "s"),
    ).select("dbc", "message", "frame_id", "position", "s.*")


def parse_dbc_signals(dbc_files: DataFrame) -> DataFrame:
    """Every signal line of every dictionary: layout, scaling, bounds, raw
    unit, receivers and multiplexer token."""
    return signals_of_blocks(parse_dbc_blocks(dbc_files)).select(
        "dbc",
        "message",
        "signal",
        "bit_start",
        "bit_length",
        "byte_order",
        "signed",
        "multiplier",
        "value_offset",
        "min_value",
        "max_value",
        "raw_unit",
        "receivers",
        "mux",
    )


# `BA_ "GenMsgCycleTime" BO_ <id> <ms>;` and the default for all other messages.
CYCLE_TIME = r'(?m)^BA_ +"GenMsgCycleTime" +BO_ +(\d+) +(\d+)[.\d]* *;'
DEFAULT_CYCLE_TIME = r'(?m)^BA_DEF_DEF_ +"GenMsgCycleTime" +(\d+)'
# `VAL_ <id> <signal> <n> "<label>" <n> "<label>" ... ;`
VALUE_TABLE = r'(?m)^VAL_ +(\d+) +([^\s;]+)((?:\s+-?\d+\s+"(?:[^"\\]++|\\.)*+")*+)\s*;'
VALUE_LABEL = r'(-?\d+)\s+"((?:[^"\\]++|\\.)*+)"'


def _pairs(text: Column, pattern: str, first: str, second: str) -> Column:
    """Both groups of every match, as an array of structs."""
    groups = [F.regexp_extract_all(text, F.lit(pattern), F.lit(k)).alias(name) for k, name in ((1, first), (2, second))]
    return F.arrays_zip(*groups)


def _declared_ids(blocks: DataFrame) -> DataFrame:
    """Each message with its ID as the dictionary writes it (bit 31 marks an
    extended frame)."""
    declared = F.col("frame_id") + F.when(F.col("extended"), F.lit(0x80000000)).otherwise(F.lit(0))
    return blocks.select("dbc", "message", "frame_id", declared.cast("string").alias("id")).distinct()


def cycle_times(dbc_files: DataFrame, blocks: DataFrame) -> DataFrame:
    """(dbc, message, frame_id, cycle_ms) of the messages sent in a cycle: their
    own cycle time or else the dictionary's default, unless that is 0."""
    body = normalize_body(F.col("body"))
    files = dbc_files.select(
        "dbc",
        _pairs(body, CYCLE_TIME, "id", "ms").alias("own"),
        F.regexp_extract(body, DEFAULT_CYCLE_TIME, 1).try_cast("int").alias("default_ms"),
    )
    own = F.get(F.filter("own", lambda c: c["id"] == F.col("id")), F.lit(0))["ms"].try_cast("int")
    return (
        _declared_ids(blocks)
        .join(files, "dbc")
        .select("dbc", "message", "frame_id", F.coalesce(own, "default_ms").alias("cycle_ms"))
        .where("cycle_ms > 0")
        .distinct()
    )


def value_labels(dbc_files: DataFrame, blocks: DataFrame) -> DataFrame:
    """(dbc, message, signal, labels) of the signals whose raw values have
    names; labels is an array of (state, label)."""
    body = normalize_body(F.col("body"))
    tables = dbc_files.select(
        "dbc",
        F.explode(
            F.arrays_zip(*[F.regexp_extract_all(body, F.lit(VALUE_TABLE), F.lit(k)).alias(n) for k, n in ((1, "id"), (2, "signal"), (3, "text"))])
        ).alias("t"),
    ).select("dbc", "t.id", "t.signal", _pairs(F.col("t.text"), VALUE_LABEL, "state", "label").alias("labels"))
    return _declared_ids(blocks).join(tables, ["dbc", "id"]).select("dbc", "message", "signal", "labels").dropDuplicates(
        ["dbc", "message", "signal"]
    )
