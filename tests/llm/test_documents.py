"""Each operator over documents against a brute-force version on small rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from canlens.llm import bpe, decontaminate, licences, lines, quality, secrets, similar, token_files
from canlens.llm.scratch import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_lines(docs, texts, unkeyed, no_docs):
    def key(line):
        return fold(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for d, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(d)
    got = by_id(lines.line_report(docs))
    for d, text in enumerate(texts):
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == d]
        assert tuple(got[d]) == (d, len(own), len(own) - len(kept), digest("\n".join(kept)))
    cleaned = lines.drop_repeated_lines(docs)
    assert cleaned.dtypes == docs.dtypes and cleaned.count() == docs.count()
    assert all(r.n_chars == len(r.text or "") for r in cleaned.collect())
    assert lines.line_report(unkeyed).count() == 6 and lines.line_report(no_docs).count() == 0


def test_lines_of_repeated_and_missing_doc_ids(spark):
    long, other = "a" * 40, "B" * 45
    rows = [(1, f"{long}\nx"), (2, f"{long}\n{long}"), (2, f"y\n{long}"), (2, f"y\n{long}"), (None, f"{long}\nz\n{other}")]
    rows += [(None, other)] * 4 + [(None, None), (3, "")]
    cleaned = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(1, "x"), (2, f"{long}\n{long}"), (2, f"y\n{long}"), (2, f"y\n{long}"), (None, f"z\n{other}")]
    assert sorted(map(repr, map(tuple, cleaned.collect()))) == sorted(map(repr, expected + rows[5:]))


@pytest.mark.parametrize("batches", [1, 3, 9])
def test_each_batch_adds_only_new_lines(spark, batches):
    # Line k stands in every document from k on, and in each of them twice.
    name = lambda k: f"line {k} ".ljust(50, "-")
    rows = [(d, "\n".join(name(k) for k in range(d + 1)) + "\n" + "\n".join(name(k) for k in range(d + 1))) for d in range(30)]
    rows += [(100 + d, name(d)) for d in range(0, 30, 2)]
    got = by_id(lines.line_report(spark.createDataFrame(rows, "doc_id long, text string"), batches=batches))
    repeated = {k: 100 + k if k % 2 == 0 else 29 for k in range(30) if 30 - k + (k % 2 == 0) >= 5}
    for d, text in rows:
        own = text.split("\n")
        kept = [x for x in own if repeated.get(int(x.split()[1]), d) == d]
        assert tuple(got[d]) == (d, len(own), len(own) - len(kept), digest("\n".join(kept)))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_documents(docs, texts, width, percent):
    sets = []
    for text in texts:
        words = WORD.findall(fold(text))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b in range(a):
                if one and sets[b] and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = by_id(similar.similar_documents(docs, width, percent))
    assert [(got[d].n_shingles, got[d].component_id) for d in range(len(sets))] == [(len(s), root[d]) for d, s in enumerate(sets)]


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_sets_at_the_threshold_share_enough_parts(percent):
    pick, parts = np.random.default_rng(5), similar.Parts(percent)
    for _ in range(4000):
        n = int(pick.integers(2, 60))
        larger = np.unique(pick.integers(0, 2**64, n, np.uint64))
        smaller = np.sort(pick.permutation(larger)[: -(-n * percent // 100)])
        found = [list(zip(*(x.tolist() for x in parts.signatures(s)))) for s in (smaller, larger)]
        both = {own for own, _ in found[0]} & {own for own, _ in found[1]}
        for side in found:
            shared = Counter(need for own, need in side if own in both)
            assert len(smaller) == n or any(k >= need for need, k in shared.items())


def test_short_near_copies_are_linked(spark):
    # Five words make one n-gram, so these have four and five: exactly 80 %.
    texts = [" ".join(f"{k}-{w}" for w in range(n)) for k in range(400) for n in (8, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {d: r.component_id for d, r in by_id(similar.similar_documents(docs)).items()} == {d: d - d % 2 for d in range(800)}


def test_similar_documents_without_keys(unkeyed, no_docs):
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar.similar_documents(unkeyed, 3).collect())
    assert rows == [(0, 0, 0), (0, 0, 0), (0, 1, 1), (1, 1, 1), (1, 1, 1), (1, 1, 1)]
    assert similar.similar_documents(no_docs).count() == 0


def test_quality_measures_and_verdicts(docs, texts, unkeyed, no_docs):
    got = by_id(quality.judge_documents(docs))
    for d, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want = (d, len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(repeated), failed)
        assert tuple(got[d])[:7] == want
        assert not (failed and got[d].kept)
    kept = quality.keep_good_documents(docs)
    assert {r.doc_id for r in kept.collect()} == {d for d, r in got.items() if r.kept}
    assert kept.dtypes == docs.dtypes
    assert quality.judge_documents(unkeyed).count() == 6 and quality.judge_documents(no_docs).count() == 0


def test_rule_order_does_not_change_verdicts(docs):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": [r.text for r in docs.collect()]})
    order = list(quality.RULES)
    assert (quality.passes(batch, order) == quality.passes(batch, order[::-1])).all()


def test_encoding_matches_the_tokenizer(spark, docs, texts, unkeyed, no_docs):
    tokenizer = Tokenizer.from_str(bpe.read_definition())
    awkward = ["a<|endoftext|> b", "it's we'LL", "x  y　\n\n z", "\x00\x1c \x0b", "é ½²", "😀 😀", "  \r\n"]
    docs = docs.select("doc_id", "text").union(
        spark.createDataFrame([(1000 + k, t) for k, t in enumerate(awkward)], "doc_id long, text string")
    )
    ids = {
        d: tokenizer.encode(t or "", add_special_tokens=False).ids
        for d, t in [*enumerate(texts), *((1000 + k, t) for k, t in enumerate(awkward))]
    }
    got = by_id(bpe.token_digests(docs))
    for d, own in ids.items():
        want = (d, len(own), digest(np.array(own, "<u4").tobytes()), digest(tokenizer.decode(own, skip_special_tokens=False)))
        assert tuple(got[d]) == want

    found = by_id(token_files.read_token_files(token_files.write_token_files(docs, new_folder(spark, "tokens"))))
    start = 0
    for d in sorted(ids):
        own = np.array([*ids[d], 0], "<u4")
        assert tuple(found[d]) == (d, start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    for few in (unkeyed, no_docs):
        files = token_files.write_token_files(few, new_folder(spark, "tokens"))
        assert token_files.read_token_files(files).count() == few.count() == bpe.token_digests(few).count()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 1001) == ids).all()


def test_benchmark_text(spark, docs, texts, unkeyed, no_docs):
    items = [(7, texts[8]), (10, texts[8]), (8, "one two"), (9, None), (None, "THETA"), (11, "no such words anywhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = PLAIN_WORD.findall(fold(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add("" if item is None else str(item))
    got = {r.row.doc_id: r for r in decontaminate.find_benchmark_text(docs, benchmark).collect()}
    for d, text in enumerate(texts):
        words, hit, found = PLAIN_WORD.findall(fold(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        spans = {i for s in got[d].spans for i in range(s.first_word, s.end_word)}
        assert (got[d].n_words, spans, got[d]["items"]) == (len(words), hit, sorted(found))
    clean = decontaminate.remove_benchmark_text(docs, benchmark)
    assert clean.dtypes == docs.dtypes
    assert all(PLAIN_WORD.findall(fold(r.text)) != ["one", "two"] for r in clean.collect())
    assert all(r.n_chars == len(r.text or "") for r in clean.collect())
    long_only = decontaminate.remove_benchmark_text(docs, benchmark, shortest=3).collect()
    assert texts[4] in {r.text for r in long_only} and texts[8] not in {r.text for r in long_only}
    for few in (unkeyed, no_docs):
        assert decontaminate.find_benchmark_text(few, benchmark).count() == few.count()
    assert not any(r.spans for r in decontaminate.find_benchmark_text(docs, benchmark.limit(0)).collect())


def test_benchmark_blocks_give_the_same_result(docs, spark, texts, monkeypatch):
    benchmark = spark.createDataFrame([(k, texts[8][k * 40 :]) for k in range(6)], "item_id long, text string")
    whole = decontaminate.find_benchmark_text(docs, benchmark).select("row.doc_id", "spans", "items").collect()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    blocks = decontaminate.find_benchmark_text(docs, benchmark).select("row.doc_id", "spans", "items").collect()
    assert sorted(whole) == sorted(blocks) and any(r.spans for r in whole)


# Made-up credentials.
CREDENTIALS = [
    (1, "é token = 'abcdefghijkl' secret=token:abcdefghijklmnop"),
    (2, "AKIAABCDEFGHIJ0123 then wJalrXUtnFEMI7MDENGbPxRfiCYEXAMPLEKEY"),
    (3, "only wJalrXUtnFEMI7MDENGbPxRfiCYEXAMPLEKEY and https://api.example.org/x"),
    (4, None),
    (5, "0123456789abcdef 0123 https://api.example.org password: 123456789012"),
]


def test_secrets(spark, docs, unkeyed, no_docs):
    got = by_id(secrets.secret_report(spark.createDataFrame(CREDENTIALS, "doc_id long, text string")))
    assert {d: r.spans for d, r in got.items()} == {
        1: "assign:2:23",
        2: "access:0:18,key:24:61",
        3: "",
        4: "",
        5: "hex:0:16,endpoint:22:45,assign:46:68",
    }
    assert (got[5].n_assign, got[5].n_access, got[5].n_hex) == (1, 0, 1)
    assert got[5].base_sha256 == digest("hex:0:16,assign:46:68")
    for few in (docs, unkeyed, no_docs):
        assert secrets.secret_report(few).count() == few.count()


def test_licences(spark, docs, no_docs):
    stated = [
        (1001, "some text\nReleased under the MIT License.\nmore", "MIT"),
        (1002, "licensed under the apache license, version 2.0", "Apache-2.0"),
        (1003, "This program is free software: you can redistribute it and modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation, version 3 of the License, or later", "GPL-3.0"),
        (1004, "You need a driving licence to rent this car under the terms below", None),
    ]
    both = docs.select("doc_id", "text").union(spark.createDataFrame([s[:2] for s in stated], "doc_id long, text string"))
    found = licences.find_licences(both).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(d, name) for d, _, name in stated if name}
    assert next(r.paragraph for r in found if r.doc_id == 1001) == 1


WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "BSD": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#""",
    "GPL-3.0": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
}


def test_wrapped_notices(spark, docs):
    # Made-up files: a heading, a blank line, prose and, on line 3, the notice.
    rows = [(2000 + k, f"Heading\n\nA line about what this file does\n{n}\nand more words") for k, n in enumerate(WRAPPED.values())]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.paragraph, r.licence) for r in licences.find_licences(both).collect()}
    assert found == {(2000 + k, 3, name) for k, name in enumerate(WRAPPED)}


def test_versions_and_variants_are_told_apart(spark, docs):
    gpl = " ".join(WRAPPED["GPL-3.0"].replace("*", "").split())
    stated = {
        gpl.replace("version 3", "version 2"): "GPL-2.0",
        gpl.replace("General", "Lesser General").replace("version 3", "version 2.1"): "LGPL-2.1",
        gpl.replace("version 3", "version 7"): "GPL",
        "Licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "Licensed under CC BY 3.0": "CC-BY-3.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under the Mozilla Public License, version 2.0": "MPL-2.0",
        "Licensed under the Foo License, Version 2.0": None,
        "This work is licensed under the GNU Free Documentation License, version 1.3": None,
    }
    rows = spark.createDataFrame([(3000 + k, text) for k, text in enumerate(stated)], "doc_id long, text string")
    found = licences.find_licences(docs.select("doc_id", "text").union(rows)).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(3000 + k, name) for k, name in enumerate(stated.values()) if name}


def test_licences_of_odd_tables(spark, docs, no_docs):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    # Notices at every distance from the borders of pieces, two in one line, repeated rows and rows without doc_id.
    rows = [(4000 + k, "a " * k + mit + " b" * (70 - k)) for k in range(0, 70, 3)]
    rows += [(5000, f"{mit} {apache}"), (5001, mit), (5001, mit), (None, apache), (None, apache), (None, None), (5002, "")]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted(((r.doc_id or 0, r.licence) for r in licences.find_licences(both).collect()))
    expected = [(d or 0, name) for d, text in rows for notice, name in ((mit, "MIT"), (apache, "Apache-2.0")) if notice in (text or "")]
    assert found == sorted(expected)
    assert licences.find_licences(no_docs).count() == 0


def test_only_predicted_families_are_compared(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")
    pieces = licences.pieces_of(licences.paragraphs_of(rows))
    families = {name: F.array(F.lit(licences.FAMILIES.index(name))) for name in ("MIT", "MPL")}
    found = {name: licences.with_passages(pieces, family).first().passages for name, family in families.items()}
    assert max(p.share for p in found["MIT"]) == 1 and all(p.share < licences.CONFIRMING_SHARE for p in found["MPL"])


def test_the_whole_table_sets_the_cut_off(spark):
    from pyspark.sql import functions as F

    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    chosen = sorted(int(r.text.split()[1]) for r in licences.sample_of(many).collect())
    assert 800 < len(chosen) < 1200 and chosen[0] < 500 and chosen[-1] > 19_500
    scored = lambda doubtful: spark.range(10_000).select(F.lit(None).alias("notice"), F.when(F.col("id") < doubtful, 0.9).otherwise(0.1).alias("known"))
    model = licences.LicenceModel(None, 0.5)
    assert [licences.calibrate(model, scored(n)).threshold for n in (2, 100)] == [0.5, 0.9]


def test_held_out_notices_are_recognised(docs):
    from pyspark.sql import functions as F

    rows = licences.training_rows(licences.paragraphs_of(docs)).withColumn("kind", F.pmod(F.xxhash64("words", F.lit(1)), F.lit(4)))
    model = licences.train(rows.where("kind > 0").select("family", "words"))
    scored = model.regression.transform(licences._with_features(rows.where("kind = 0")))
    right = scored.agg(F.avg((F.col("prediction") == F.col("family")).cast("double"))).first()[0]
    assert right > 0.9
