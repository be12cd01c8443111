"""Finds licence statements in documents, and which licence they grant.

A paragraph is a run of lines with words; comment marks are no words. All
paragraphs are cut into pieces, and a logistic regression over word unigrams and
bigrams, trained on notices and ordinary pieces, tells for each piece which licence
families are likelier than none. How sure it must be is set on the ordinary pieces
of all documents. A predicted family counts only if its notices confirm it: a
passage there must hold most of one, and the family's own words. Version and
variant are read from the passage; if they are missing or not known, the family
alone is named.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canlens.llm.scratch import stored

# Customary notices of each family.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the GNU Affero General Public License, version 3.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Licensed under the ISC license.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "BSL": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
FAMILIES = ["unknown", *NOTICES]

# What only a family's statements say, after words_of and joined by spaces.
OWN_WORDS = {
    "MIT": "mit|any person obtaining|deal in the software",
    "Apache": "apache",
    "GPL": "general public licen[sc]e|[al]?gpl",
    "BSD": "bsd|redistribution and use|source and binary forms",
    "MPL": "mozilla|mpl",
    "EPL": "eclipse|epl",
    "ISC": "isc|with or without fee",
    "BSL": "boost",
    "Unlicense": "unencumbered|public domain",
    "CC": "(cc|creative commons) (by|attribution)",
    "CC0-1.0": "waived",
}
# Words that tell a family's variants apart, and what they add to the name.
CC_VARIANTS = {"NC": "nc|non ?commercial", "SA": "sa|share ?alike", "ND": "nd|no ?deriv(ative)?s"}
VERSIONS = {
    "Apache": ["1.0", "1.1", "2.0"],
    "GPL": ["1.0", "2.0", "3.0"],
    "LGPL": ["2.0", "2.1", "3.0"],
    "AGPL": ["1.0", "3.0"],
    "MPL": ["1.0", "1.1", "2.0"],
    "EPL": ["1.0", "2.0"],
    "BSL": ["1.0"],
    "CC": ["1.0", "2.0", "2.5", "3.0", "4.0"],
}
VERSION = r"\b(?:version|v|licen[sc]e|by|attribution|nc|commercial|noncommercial|sa|alike|sharealike|nd|no ?deriv(?:ative)?s|[al]?gpl) ?v?([1-9])(?: ([0-9]))?\b"

# Ordinary pieces that the model is trained on, and documents they come from, at most and on average.
TRAINING_PIECES = 3000
TRAINING_DOCUMENTS = 1000
# Copies of each notice to train on, each without about a tenth of its words.
VARIANTS = 40
FEATURES = 1 << 12
# Words of a piece, and how many of them the next piece shares.
PIECE = 32
OVERLAP = 8
# A family is predicted if it is at least this sure against no licence.
LOWEST_CHANCE = 0.5
# The share of a notice's bigrams that a passage must hold, and from which on a piece isn't ordinary.
CONFIRMING_SHARE = 0.6
RESEMBLING_SHARE = 0.3


class LicenceModel(NamedTuple):
    regression: LogisticRegressionModel
    threshold: float


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9\x80-\x{10FFFF}]+"), lambda word: word != "")


def bigrams(words: Column) -> Column:
    later = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), later, lambda a, b: F.concat(a, F.lit(" "), b))


def notice_table(spark: SparkSession) -> DataFrame:
    """family (its place in FAMILIES) and words of each notice."""
    rows = [F.struct(F.lit(FAMILIES.index(f)).alias("family"), F.lit(n).alias("text")) for f in NOTICES for n in NOTICES[f]]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("n")).select("n.family", words_of(F.col("n.text")).alias("words"))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """doc_id and lines (each line's number from 0 and its words) of each run of
    lines that have a word."""
    lines = F.transform(F.split("text", "\n", -1), lambda text, k: F.struct(k.alias("line"), words_of(text).alias("words")))
    lines = docs.select("doc_id", F.filter(lines, lambda x: F.size(x["words"]) > 0).alias("lines"))
    follows = lambda x, k: F.coalesce(x["line"] == F.get("lines", k - 1)["line"] + 1, F.lit(False))
    firsts = F.filter(F.transform("lines", lambda x, k: F.when(~follows(x, k), k)), lambda k: k.isNotNull())
    end = lambda k: F.coalesce(F.get("firsts", k + 1), F.size("lines"))
    runs = F.transform("firsts", lambda first, k: F.slice("lines", first + 1, end(k) - first))
    return lines.select("doc_id", "lines", firsts.alias("firsts")).select("doc_id", F.explode(runs).alias("lines"))


def _notices() -> tuple[Column, list[str], int, int]:
    """All notices as a constant (family, length and bigrams), their bigrams,
    the fewest of them that resemble a notice, and the longest window."""
    rows, known, fewest, longest = [], set(), math.inf, 0
    for family, notices in NOTICES.items():
        for notice in notices:
            words = re.findall(r"[a-z0-9]+", notice.lower())
            own = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
            parts = {"family": F.lit(FAMILIES.index(family)), "length": F.lit(len(words)), "bigrams": F.array(*map(F.lit, own))}
            rows.append(F.struct(*(c.alias(name) for name, c in parts.items())))
            known.update(own)
            fewest, longest = min(fewest, math.ceil(RESEMBLING_SHARE * len(own))), max(longest, _window(len(words)))
    return F.array(*rows), sorted(known), fewest, longest


def _window(length):
    """Words in which a notice of so many words is looked for, as some may be added."""
    return length + length / 4


def pieces_of(paragraphs: DataFrame) -> DataFrame:
    """All paragraphs in pieces: doc_id, paragraph (the number of its first line),
    first (the place of the piece's first word) and words; and around, the piece
    with so many words before (from place `begin`) and after it that notices which
    touch it are whole, with the lines of these words."""
    reach = math.ceil(_notices()[3])
    numbers = F.flatten(F.transform("lines", lambda own: F.array_repeat(own["line"], F.size(own["words"]))))
    texts = paragraphs.select(
        "doc_id", F.col("lines")[0]["line"].alias("paragraph"), F.flatten("lines.words").alias("text"), numbers.alias("numbers")
    )

    def piece(first: Column) -> Column:
        begin = F.greatest(first - reach, F.lit(0))
        length = first + PIECE + reach - begin
        around, lines = (F.slice(c, begin + 1, length).alias(name) for c, name in (("text", "around"), ("numbers", "lines")))
        return F.struct(first.alias("first"), begin.alias("begin"), F.slice("text", first + 1, PIECE).alias("words"), around, lines)

    firsts = F.sequence(F.lit(0), F.greatest(F.size("text") - OVERLAP - 1, F.lit(0)), F.lit(PIECE - OVERLAP))
    return texts.select("doc_id", "paragraph", F.explode(F.transform(firsts, piece)).alias("p")).select("doc_id", "paragraph", "p.*")


def with_passages(pieces: DataFrame, families: Column) -> DataFrame:
    """Adds passages: where, in or beside a piece, the text resembles a notice of
    these families. Each has its place in the paragraph, the share of the notice's
    bigrams it holds, its family (notice), the line it begins on, and its text."""
    notices, known, fewest, longest = _notices()
    texts = pieces.select("*", F.filter(notices, lambda n: F.array_contains(families, n["family"])).alias("notices"))
    texts = texts.select("*", bigrams(F.col("around")).alias("bigrams"))
    places = F.filter(F.transform("bigrams", lambda b, k: F.when(b.isin(known), k)), lambda k: k.isNotNull())
    texts = texts.select("*", places.alias("places"))

    def compare(place: Column) -> Column:
        def share(n: Column) -> Column:
            def held(length: Column) -> Column:
                return F.size(F.array_intersect(n["bigrams"], F.slice("bigrams", place + 1, length))) / F.size(n["bigrams"])

            wide, exact = held(_window(n["length"]).cast("int")).alias("share"), held(n["length"] - 1).alias("exact")
            return F.struct(wide, exact, n["length"].alias("length"), n["family"].alias("notice"), place.alias("place"))

        return F.array_max(F.transform("notices", share))

    def passage(x: Column) -> Column:
        text = F.array_join(F.slice("around", x["place"] + 1, _window(x["length"]).cast("int")), " ")
        rest = (x[name].alias(name) for name in ("share", "exact", "length", "notice"))
        return F.struct((F.col("begin") + x["place"]).alias("place"), *rest, F.get("lines", x["place"]).alias("line"), text.alias("text"))

    dense = F.filter("places", lambda p, k: F.get("places", k + fewest - 1) - p < longest)
    near = F.filter(dense, lambda p: (F.col("begin") + p).between(F.col("first") - longest, F.col("first") + PIECE - 1))
    texts = texts.select("*", F.filter(F.transform(near, compare), lambda x: x["share"] >= RESEMBLING_SHARE).alias("alike"))
    return texts.select(*pieces.columns, F.transform("alike", passage).alias("passages"))


def _choose(chosen: Column, new: Column) -> Column:
    """Of passages in order of place, the most similar of those that overlap."""
    last = F.get(chosen, F.size(chosen) - 1)
    apart = last.isNull() | (new["place"] >= last["place"] + last["length"])
    better = F.concat(F.slice(chosen, 1, F.greatest(F.size(chosen) - 1, F.lit(0))), F.array(new))
    # Of places with the same share, a notice begins at the last one that needs the fewest words added.
    closer = F.struct(new["share"], new["exact"]) >= F.struct(last["share"], last["exact"])
    return F.when(apart, F.concat(chosen, F.array(new))).when(closer, better).otherwise(chosen)


def _with_features(df: DataFrame) -> DataFrame:
    grams = df.withColumn("grams", F.concat("words", bigrams(F.col("words"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def training_rows(paragraphs: DataFrame) -> DataFrame:
    """family and words: notices without some of their words, half of them amid
    ordinary words, and up to TRAINING_PIECES ordinary pieces, chosen by hash."""
    every = F.array(*(F.lit(k) for k in range(1, len(FAMILIES))))
    ordinary = with_passages(pieces_of(paragraphs), every).where(F.size("passages") == 0).select("words")
    ordinary = stored(ordinary.orderBy(F.xxhash64("words")).limit(TRAINING_PIECES), "ordinary-pieces")
    amid = ordinary.groupBy((2 * F.pmod(F.xxhash64("words"), F.lit(VARIANTS // 2)) + 1).alias("v")).agg(F.max("words").alias("amid"))
    notices = notice_table(paragraphs.sparkSession).withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
    kept = F.filter("words", lambda w, k: (F.col("v") == 0) | (F.pmod(F.xxhash64(w, k, F.col("v")), F.lit(10)) > 0))
    notices = notices.select("family", "v", kept.alias("words")).join(amid, "v", "left")
    before, after = (F.coalesce(F.slice("amid", start, PIECE // 2), F.array().cast("array<string>")) for start in (1, PIECE // 2 + 1))
    # A piece of that text with all of the notice, or with nothing else if the notice is longer.
    whole = F.size(before) + F.size("words") - PIECE
    low, high = F.least(F.size(before), F.greatest(whole, F.lit(0))), F.greatest(F.size(before), whole)
    first = low + F.pmod(F.xxhash64("words", "v"), high - low + 1).cast("int")
    piece = F.slice(F.concat(before, "words", after), first + 1, PIECE)
    return notices.select("family", F.when(F.col("amid").isNull(), F.col("words")).otherwise(piece).alias("words")).union(
        ordinary.select(F.lit(0), "words")
    )


def sample_of(docs: DataFrame) -> DataFrame:
    """About TRAINING_DOCUMENTS different texts, chosen by hash from all of docs."""
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    texts = docs.where(F.xxhash64("text") <= F.lit(min(2**63 - 1, int(2**64 * share) - 2**63)))
    return texts.select("text").distinct().select(F.lit(None).alias("doc_id"), "text")


def train(rows: DataFrame) -> LicenceModel:
    """Fits the regression; the threshold is the lowest that calibrate may set."""
    # A few thousand rows, in one partition so that an iteration is one short task.
    rows = _with_features(stored(rows.coalesce(1), "licence-training"))
    return LicenceModel(LogisticRegression(labelCol="family", maxIter=20, regParam=1e-3, family="multinomial").fit(rows), LOWEST_CHANCE)


def score(pieces: DataFrame, model: LicenceModel) -> DataFrame:
    """The pieces with the families that are likelier than no licence, each with its
    chance against none, and the best chance of any family (known). Words are kept
    only where a family is predicted."""
    scored = model.regression.transform(_with_features(pieces)).withColumn("all", vector_to_array("probability"))

    def against_none(p: Column, k: Column) -> Column:
        return F.struct((p / F.greatest(p + F.col("all")[0], F.lit(1e-300))).alias("chance"), (k + 1).alias("family"))

    scored = scored.withColumn("chances", F.transform(F.slice("all", 2, len(FAMILIES)), against_none))
    scored = scored.withColumn("known", F.array_max("chances")["chance"])
    likely = F.col("known") >= LOWEST_CHANCE
    return scored.select(
        "doc_id", "paragraph", "first", "begin", "known",
        F.when(likely, F.filter("chances", lambda c: c["chance"] >= LOWEST_CHANCE)).alias("predicted"),
        *(F.when(likely, F.col(c)).alias(c) for c in ("around", "lines")),
    )


def calibrate(model: LicenceModel, scored: DataFrame) -> LicenceModel:
    """Sets the threshold to what one in a thousand ordinary pieces exceeds."""
    doubt = scored.where("notice is null").agg(F.percentile_approx("known", 0.999, 100_000)).first()[0]
    return model._replace(threshold=max(model.threshold, doubt or 0.0))


def _holds(words: str) -> Column:
    return F.col("text").rlike(rf"\b({words})\b")


def _licence(family: str) -> Column:
    """The name of the licence that a passage of the family states."""
    name, versions = F.lit(family), VERSIONS.get(family, [])
    if family == "BSD":
        clauses = F.regexp_extract("text", r"\b([0-4]) clause\b", 1)
        return F.when(clauses != "", F.concat(name, F.lit("-"), clauses, F.lit("-Clause"))).otherwise(name)
    major, minor = (F.regexp_extract("text", VERSION, k) for k in (1, 2))
    version = F.concat(major, F.lit("."), F.when(minor == "", "0").otherwise(minor))
    known = version.isin(versions)
    if family == "GPL":
        name = F.when(_holds("affero|agpl"), "AGPL").when(_holds("lesser|library general|lgpl"), "LGPL").otherwise(name)
        known = F.when(name == "AGPL", version.isin(VERSIONS["AGPL"])).when(name == "LGPL", version.isin(VERSIONS["LGPL"])).otherwise(known)
    if family == "CC":
        variants = (F.when(_holds(words), f"-{v}").otherwise("") for v, words in CC_VARIANTS.items())
        name = F.concat(F.lit("CC-BY"), *variants)
    return F.when(known, F.concat(name, F.lit("-"), version)).otherwise(name) if versions else name


def confirmed(compared: DataFrame) -> DataFrame:
    """The passages of the predicted families, each once: doc_id, line, text, notice
    (its family), share, and chance, the best that a piece of its paragraph gives."""
    passages = F.array_sort(F.array_distinct(F.flatten(F.collect_list("passages"))))
    found = compared.where(F.size("passages") > 0).groupBy("doc_id", "paragraph").agg(
        passages.alias("passages"), F.flatten(F.collect_list("predicted")).alias("predicted")
    )
    none = F.array().cast(compared.schema["passages"].dataType)
    found = found.select("doc_id", "predicted", F.explode(F.aggregate("passages", none, _choose)).alias("p"))
    chance = F.array_max(F.filter("predicted", lambda c: c["family"] == F.col("p.notice")))["chance"]
    return found.select("doc_id", "p.line", "p.text", "p.notice", "p.share", chance.alias("chance"))


def statements(passages: DataFrame, model: LicenceModel) -> DataFrame:
    """The passages that state a licence, with its name."""
    sure = passages.where((F.col("share") >= CONFIRMING_SHARE) & (F.col("chance") >= model.threshold))
    licence = F.lit(None).cast("string")
    for k, family in enumerate(NOTICES, 1):
        licence = F.when((F.col("notice") == k) & _holds(OWN_WORDS[family]), _licence(family)).otherwise(licence)
    named = sure.withColumn("licence", licence).where("licence is not null")
    return named.select("doc_id", F.col("line").alias("paragraph"), "licence", F.col("chance").alias("probability"), F.col("share").alias("notice_share"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Each statement of a licence in docs: doc_id, paragraph (the number, from
    0, of the line it begins on), licence, probability and notice_share.

    Null and empty texts state none, repeated rows each give their rows, doc_id
    may be null, and other columns are left out. The model is trained anew on
    paragraphs of docs; without any, it knows only the notices.
    """
    model = train(training_rows(paragraphs_of(sample_of(docs))))
    # A number for each row tells apart rows with the same doc_id; it is stored with the scores.
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc_id"), "text")
    scored = stored(score(pieces_of(paragraphs_of(rows)), model), "licence-scores")
    likely = F.col("known") >= LOWEST_CHANCE
    compared = stored(with_passages(scored.where(likely), F.col("predicted.family")), "licence-passages")
    ordinary = scored.where(~likely).select(F.lit(None).cast("int").alias("notice"), "known")
    model = calibrate(model, ordinary.union(compared.select(F.get("passages", F.lit(0))["notice"], "known")))
    return statements(confirmed(compared), model).withColumn("doc_id", F.col("doc_id.doc_id"))
