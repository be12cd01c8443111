"""Writing catalog tables and sheets, appending, and registering views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table as Parquet under `out_dir/<name>`, overwriting."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def detect_multivalue_columns(df: DataFrame, columns: list[str], delimiter: str = ",") -> DataFrame:
    """(column, is_multi): a column is multi-valued when any non-null cell
    holds the delimiter. One aggregate pass over the table."""
    flags = df.agg(*[F.coalesce(F.bool_or(F.col(c).cast("string").contains(delimiter)), F.lit(False)).alias(c) for c in columns])
    return flags.unpivot([], columns, "column", "is_multi")


def explode_multivalue(df: DataFrame, columns: list[str], keys: list[str], delimiter: str = ",") -> DataFrame:
    """Split the list cells and explode them in lockstep: row i takes the
    i-th item of every list (trimmed), NULL where a list is shorter. An
    empty cell is an empty list. No cross product."""
    arrays = [
        F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.array().cast("array<string>"))
        .otherwise(F.transform(F.split(F.col(c), delimiter), lambda x: F.trim(x)))
        .alias(c)
        for c in columns
    ]
    zipped = df.select(*keys, F.arrays_zip(*arrays).alias("items"))
    return zipped.select(*keys, F.posexplode_outer("items").alias("pos", "item")).select(
        *keys, (F.col("pos") + 1).alias("position"), *[F.col("item")[c].alias(c) for c in columns]
    )


def message_sheet(messages: DataFrame) -> DataFrame:
    """The message catalog with each list written as one `a, b` cell."""
    return messages.select(
        "dbc",
        "message",
        F.array_join("signals", ", ").alias("signal"),
        F.array_join("encodings", ", ").alias("encoding"),
        F.array_join("transmitters", ", ").alias("transmitter"),
    )


def flatten_catalog_sheets(messages: DataFrame) -> DataFrame:
    """The message sheet exploded in lockstep, one row per list position."""
    return explode_multivalue(message_sheet(messages), ["signal", "encoding", "transmitter"], ["dbc", "message"])


def write_sheet(df: DataFrame, path: str) -> None:
    """Semicolon-separated text with a header, overwriting."""
    df.write.mode("overwrite").option("header", True).option("sep", ";").csv(path)


def flat_table(df: DataFrame, delimiter: str = ", ") -> DataFrame:
    """Each array column written as one delimited cell, for text sheets."""
    return df.select(
        *[
            F.array_join(F.col(f.name), delimiter).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# Options of sheets whose cells hold any text: a quote inside a cell is doubled.
SHEET = {"header": True, "sep": ";", "quote": '"', "escape": '"'}
SHEET_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Cells that would not survive as they are: empty, with outer white space, line
# breaks or control characters, or taken for JSON.
NOT_PLAIN = r'(?s)^$|^["\[\s]|\s$|.*\p{Cntrl}'

# Other headings that a column of a sheet may have.
HEADINGS = {"bit_length": ("bitLength", "bitLenght")}


def _cell(name: str, kind: T.DataType) -> Column:
    """A column as text for a sheet. Plain where it can be: `a`, or `a, b` for a
    list; JSON where that would be read back differently. NULL is an empty cell."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.ArrayType):
        odd = F.exists(value, lambda x: x.isNull() | x.rlike(NOT_PLAIN) | x.contains(","))
        return F.when(odd | (F.size(value) == 0), F.to_json(value)).otherwise(F.array_join(value, ", "))
    if isinstance(kind, T.StringType):
        json = F.to_json(F.array(value))
        return F.when(value.rlike(NOT_PLAIN), F.substring(json, F.lit(2), F.length(json) - 2)).otherwise(value)
    if isinstance(kind, T.TimestampType):
        return F.date_format(value, SHEET_TIME)
    return value.cast("string")


def _value(cell: Column, kind: T.DataType) -> Column:
    """A sheet's cell as the value that `_cell` wrote."""
    texts = "array<string>"
    if isinstance(kind, T.ArrayType):
        plain = F.transform(F.split(cell, ","), lambda x: F.trim(x))
        return F.when(cell.startswith("["), F.from_json(cell, texts)).otherwise(plain)
    if isinstance(kind, T.StringType):
        json = F.from_json(F.concat(F.lit("["), cell, F.lit("]")), texts)
        return F.when(cell.startswith('"'), json[0]).otherwise(cell)
    if isinstance(kind, T.TimestampType):
        return F.to_timestamp(cell, SHEET_TIME)
    return cell.cast(kind)


def write_catalog_csv(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each catalog table as a `;`-separated sheet with a header,
    overwriting, for people to check and `scan_catalog_csv` to read back."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        cells = df.select(*[_cell(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
        cells.write.mode("overwrite").options(**SHEET).csv(path)
        paths[name] = path
    return paths


def scan_catalog_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a sheet back into `schema`. Columns are found by their headings, in
    any order; one that is missing is an error. Cells are read as text, so IDs
    keep their leading zeros, and then typed."""
    raw = spark.read.options(**SHEET).csv(path)
    columns = []
    for field in schema.fields:
        names = [n for n in (field.name, *HEADINGS.get(field.name, ())) if n in raw.columns]
        if not names:
            raise ValueError(f"sheet {path} has no column {field.name}: {raw.columns}")
        columns.append(_value(F.col(f"`{names[0]}`"), field.dataType).alias(field.name))
    return raw.select(*columns)


def append_catalog_table(df: DataFrame, path: str) -> None:
    """Append rows after a table's existing rows, without deduplicating.

    A missing table is an error, and so are rows whose columns or types
    differ from the table's.
    """
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).schema
    except AnalysisException as exc:
        raise FileNotFoundError(f"catalog table does not exist: {path}") from exc
    want = [(f.name, f.dataType.simpleString()) for f in existing.fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if want != got:
        raise ValueError(f"rows do not fit catalog table {path}: {got} != {want}")
    df.write.mode("append").parquet(path)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Create or replace a lazy temporary view per table, for ad-hoc
    `spark.sql`. Returns each view's name and row count."""
    counts = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("view"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
