"""Prepares a corpus for training: quality rules, repeated lines, near copies,
benchmark passages and, last, token counts of what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canlens.llm import bpe, decontaminate, lines, quality, similar
from canlens.llm.scratch import stored
from canlens.session import output_dir
from canlens.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return lines.drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by similar texts, the one with the smallest doc_id stays."""
    return similar.without_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Benchmark items too short to fill a phrase are no evidence, so they stay."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontaminate.remove_benchmark_text(docs, benchmark, shortest=decontaminate.PHRASE)


def count_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.token_digests(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("BPE encoding and decoding", count_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each written and read again.

    Returns the token counts of what is left; the texts themselves are then in
    the table clean_documents below `session.output_dir`, in place of those of
    an earlier run.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    docs.write.mode("overwrite").parquet(output_dir(spark, "clean_documents"))
    return stored(STAGES[-1][1](spark, docs, sf_dir), "pipeline")
