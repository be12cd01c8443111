"""The corpus pipeline, and near copies without ids, on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from canlens.llm import similar
from canlens.session import output_dir

SCHEMA = "doc_id long, text string, key string, component int"


def sentence(seed, n=70):
    pick = random.Random(seed)
    return " ".join(pick.choice("river stone walks green under seven lamps open quiet harbour".split()) + str(pick.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def copies(spark):
    """Near copies with and without ids, repeated ids and rows, and texts of their own."""
    one, two, three = (sentence(k) for k in range(3))
    rows = [
        (5, one), (None, one + " more"), (9, "so " + one), (None, two), (None, two + " end"), (None, two), (7, three), (7, sentence(9)),
        (8, three + " x"), (4, sentence(10)), (4, sentence(10)), (None, None), (None, None), (3, ""), (7, ""), (None, " \n"),
    ]
    return spark.createDataFrame([(d, t, "k", 1) for d, t in rows], SCHEMA).repartition(3)


def test_copies_without_ids_are_linked(copies):
    got = sorted((r.n_shingles, r.doc_id or 0, r.component_id or 0) for r in similar.similar_documents(copies).collect())
    assert [g for g in got if g[0]] == sorted(
        [(66, 5, 5), (67, 0, 5), (67, 9, 5), (66, 0, 0), (67, 0, 0), (66, 0, 0), (66, 7, 7), (66, 7, 7), (67, 8, 7), (66, 4, 4), (66, 4, 4)]
    )


def test_one_row_of_each_group_stays(copies):
    kept = similar.without_copies(copies)
    assert kept.dtypes == copies.dtypes
    rows = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    own = [t for d, t in rows if d == 0 and t.strip()]
    assert len(own) == 1 and own[0] in (sentence(1), sentence(1) + " end")
    rest = [(5, sentence(0)), (7, sentence(2)), (7, sentence(9)), (4, sentence(10)), (0, ""), (0, ""), (3, ""), (7, ""), (0, " \n")]
    assert [r for r in rows if r != (0, own[0])] == sorted(rest)
    assert similar.without_copies(copies.limit(0)).count() == 0


def test_pipeline_keeps_clean_text_and_cuts_the_rest(spark, tmp_path):
    passage, line = sentence("item", 25), "This line is long enough and stands in many of the documents"
    texts = {k: sentence(k + 100, 120) for k in range(12)}
    texts |= {k: texts[k] + "\n" + line for k in range(6)}
    texts |= {12: texts[6] + " again", 13: "too short", 14: f"{sentence(300, 80)}\n{passage}\nanswer {sentence(301, 40)}"}
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, "answer")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    counts = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = spark.read.parquet(output_dir(spark, "clean_documents"))
    assert clean.dtypes == docs.dtypes
    got = {r.doc_id: r.text for r in clean.collect()}
    # Of a repeated line, the copy in the largest doc_id stays.
    want = {k: t.removesuffix("\n" + line) if k < 5 else t for k, t in texts.items() if k not in (12, 13)}
    assert {k: " ".join(t.split()) for k, t in got.items()} == {k: " ".join(t.replace(passage, "").split()) for k, t in want.items()}
    assert {r.doc_id for r in counts} == set(got) and all(r.n_tokens > 0 for r in counts)
    assert clean.where(F.length("text") != F.col("n_chars")).where("doc_id = 14").count() == 0
