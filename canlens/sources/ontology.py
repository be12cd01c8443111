"""Ontology axioms written as N-Triples, one line per row.

Lines are independent, so the scan is line-parallel: each line is matched
by one regular expression. Literal escapes in N-Triples are those of JSON
strings, so a literal is unescaped by reading it as a one-element JSON
array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlens.functions import rdf

_IRI = r"<[^>]*>"
_BNODE = r"_:[^\s]+"
# subject, predicate, object (IRI, blank node or literal with a tag or datatype), final dot.
TRIPLE_LINE = (
    r"^\s*(" + _IRI + "|" + _BNODE + r")\s+(" + _IRI + r")\s+("
    + _IRI + "|" + _BNODE
    + r"|\"((?:[^\"\\]|\\.)*)\"(?:@([A-Za-z0-9-]+)|\^\^<([^>]*)>)?)\s*\.\s*$"
)


# An escape is real when preceded by an even number of backslashes.
_UNESCAPED = r"(?<!\\)((?:\\\\)*)"


def _json_ready(lexical):
    r"""Rewrite the N-Triples escapes JSON lacks: `\'` becomes `'`, a
    `\U0000XXXX` code point of the basic plane becomes `\uXXXX`, and one
    above it the character itself."""
    quote = F.regexp_replace(lexical, _UNESCAPED + r"\\'", "$1'")
    basic = F.regexp_replace(quote, _UNESCAPED + r"\\U0000([0-9A-Fa-f]{4})", "$1\\\\u$2")
    codes = F.array_distinct(F.regexp_extract_all(basic, F.lit(r"\\U(00(?:0[1-9A-Fa-f]|10)[0-9A-Fa-f]{4})"), F.lit(1)))

    def put(text, code):
        pattern = F.concat(F.lit(_UNESCAPED + r"\\U"), code)
        return F.regexp_replace(text, pattern, F.concat(F.lit("$1"), F.decode(F.unhex(code), "UTF-32")))

    return F.aggregate(codes, basic, put)


def _node(term):
    return F.when(term.startswith("<"), F.regexp_extract(term, r"^<(.*)>$", 1)).otherwise(term)


def ontology_triples(axiom_lines: DataFrame) -> DataFrame:
    """Distinct triples of the ontology; comments and blank lines give none.

    o_type is NULL for IRIs and blank nodes, `@tag` for a tagged literal,
    the datatype IRI for a typed literal and xsd:string for a plain one.
    """
    line = F.regexp_replace(F.col("line"), r"[\s]+$", "")
    parsed = (
        axiom_lines.select(line.alias("line"))
        .where(~F.col("line").rlike(r"^\s*(#.*)?$"))
        .select(
            F.regexp_extract("line", TRIPLE_LINE, 1).alias("s_raw"),
            F.regexp_extract("line", TRIPLE_LINE, 2).alias("p_raw"),
            F.regexp_extract("line", TRIPLE_LINE, 3).alias("o_raw"),
            F.regexp_extract("line", TRIPLE_LINE, 4).alias("lexical"),
            F.regexp_extract("line", TRIPLE_LINE, 5).alias("lang"),
            F.regexp_extract("line", TRIPLE_LINE, 6).alias("datatype"),
        )
        .where(F.col("p_raw") != "")
    )
    is_literal = F.col("o_raw").startswith('"')
    as_json = F.concat(F.lit('["'), _json_ready(F.col("lexical")), F.lit('"]'))
    unescaped = F.coalesce(F.from_json(as_json, "array<string>").getItem(0), F.col("lexical"))
    o_type = (
        F.when(~is_literal, F.lit(None).cast("string"))
        .when(F.col("lang") != "", F.concat(F.lit("@"), F.col("lang")))
        .when(F.col("datatype") != "", F.col("datatype"))
        .otherwise(F.lit(rdf.XSD_STRING))
    )
    return parsed.select(
        _node(F.col("s_raw")).alias("s"),
        _node(F.col("p_raw")).alias("p"),
        F.when(is_literal, unescaped).otherwise(_node(F.col("o_raw"))).alias("o"),
        o_type.alias("o_type"),
    ).distinct()
