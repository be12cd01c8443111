"""Finds credentials in texts, weak candidates only next to their other parts.

Assignments to words such as "password", access identifiers and long hex
strings are reported wherever they stand. A long mixed token or a web address
alone is no credential: such weak candidates are joined with the other parts
of a credential on overlapping stretches of the text, and are reported only
where a complementary part lies within SCOPE characters.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlens.llm.scratch import stored

SCOPE = 200


class Kind(NamedTuple):
    """What a kind of part looks like. Matches whose `group` is shorter than
    min_chars are dropped; a weak kind needs one of the kinds in `beside`."""

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    beside: tuple[str, ...] = ()


# In the order in which parts that start together are listed.
KINDS = [
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 18),
    Kind("hex", r"[0-9a-f]{16,}"),
    # A token of upper and lower case letters and digits, as secret keys are.
    Kind(
        "key",
        r"(?<![A-Za-z0-9+/])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}",
        beside=("access",),
    ),
    Kind("endpoint", r"https?://[A-Za-z0-9.-]+[A-Za-z0-9](:[0-9]+)?", beside=("access", "assign")),
]
ORDER = {kind.name: k for k, kind in enumerate(KINDS)}

PARTS = "array<struct<start:int,rank:int,end:int>>"


def _matches(text: Column, kind: Kind) -> Column:
    """The places of all matches, from the lengths of the matches and of the
    texts between them."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("found"), value.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(PARTS).alias("parts"))

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        part = F.struct(start.alias("start"), F.lit(ORDER[kind.name]).alias("rank"), end.alias("end"))
        long = F.length(piece["value"]) >= kind.min_chars
        return F.struct(
            end.alias("at"), F.when(long, F.concat(so_far["parts"], F.array(part))).otherwise(so_far["parts"]).alias("parts")
        )

    parts = F.aggregate(pieces, begin, step)["parts"]
    return F.when(text.rlike(kind.pattern), parts).otherwise(F.array().cast(PARTS))


def _beside(parts: DataFrame) -> DataFrame:
    """The weak parts that a complementary part lies close to: doc_id, text_key
    and linked (their array). Both sides meet in stretches of SCOPE characters."""
    each = parts.select("doc_id", "text_key", F.explode(F.concat("strong", "weak")).alias("part"))
    pairs = [ORDER[k.name] * len(KINDS) + ORDER[b] for k in KINDS for b in k.beside]
    weak = each.where(F.col("part.rank").isin([ORDER[k.name] for k in KINDS if k.beside]))
    around = F.sequence(F.floor((F.col("part.start") - SCOPE) / SCOPE), F.floor((F.col("part.end") + SCOPE) / SCOPE))
    weak = weak.select("*", F.explode(around).alias("stretch")).alias("w")
    covered = F.sequence(F.floor(F.col("part.start") / SCOPE), F.floor(F.col("part.end") / SCOPE))
    strong = each.where(F.col("part.rank").isin([ORDER[b] for k in KINDS for b in k.beside]))
    strong = strong.select("*", F.explode(covered).alias("stretch")).alias("s")
    close = (
        F.col("w.doc_id").eqNullSafe(F.col("s.doc_id"))
        & (F.col("w.text_key") == F.col("s.text_key"))
        & (F.col("w.stretch") == F.col("s.stretch"))
        & (F.col("w.part.start") <= F.col("s.part.end") + SCOPE)
        & (F.col("s.part.start") <= F.col("w.part.end") + SCOPE)
        & (F.col("w.part.rank") * len(KINDS) + F.col("s.part.rank")).isin(pairs)
    )
    return weak.join(strong, close, "left_semi").groupBy("doc_id", "text_key").agg(F.collect_set("part").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The credentials in each row's whole text.

    Returns doc_id, strong and all (arrays of the places of parts: start, rank
    in KINDS, end; characters, the end exclusive; in text order). A null text
    has none. Repeated rows each give a row; other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_key"),
        F.concat(*(_matches(text, k) for k in KINDS if not k.beside)).alias("strong"),
        F.concat(*(_matches(text, k) for k in KINDS if k.beside)).alias("weak"),
    )
    parts = stored(parts, "credential-parts")
    linked = _beside(parts).select(F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"), "linked")
    both = parts.join(linked, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text")), "left")
    every = F.concat("strong", F.coalesce("linked", F.array().cast(PARTS)))
    return both.select("doc_id", F.array_sort("strong").alias("strong"), F.array_sort(every).alias("all"))


def listed(parts: Column) -> Column:
    """Parts as text: kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(parts, lambda p: F.concat_ws(":", names[p["rank"]], p["start"], p["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256 (of the list of those
    three kinds) and spans (the list of all parts) for each row of docs."""
    found = find_secrets(docs)

    def count(name: str) -> Column:
        return F.size(F.filter("strong", lambda p: p["rank"] == ORDER[name])).cast("long").alias(f"n_{name}")

    return found.select(
        "doc_id",
        *(count(k.name) for k in KINDS if not k.beside),
        F.sha2(listed(F.col("strong")), 256).alias("base_sha256"),
        listed(F.col("all")).alias("spans"),
    )
