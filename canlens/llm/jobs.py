"""One function for each job over a folder of Parquet tables.

Every job reads its whole table and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canlens.llm import bpe, decontaminate, licences, lines, near_vectors, quality, secrets, similar, token_files, whitening
from canlens.llm.scratch import new_folder
from canlens.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.token_digests(read_corpus(spark, tables_dir, "documents"))


def write_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's token ids to packed files and lists where each
    document stands in them, as read back from the files."""
    files = token_files.write_token_files(read_corpus(spark, tables_dir, "documents"), new_folder(spark, "tokens"))
    return token_files.read_token_files(files)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items,
    and which items those are."""
    found = decontaminate.find_benchmark_text(
        read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents that share at least 90 % of their three-word runs."""
    return similar.similar_documents(read_corpus(spark, tables_dir, "documents"), width=3, percent=90)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it passes all rules."""
    return quality.judge_documents(read_corpus(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because other documents repeat them."""
    return lines.line_report(read_corpus(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document: counts, and where each part stands."""
    return secrets.secret_report(read_corpus(spark, tables_dir, "documents"))


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence statements in all documents."""
    return licences.find_licences(read_corpus(spark, tables_dir, "documents"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their eight strongest components, at unit variance.
    A deviation that no long holds is null."""
    whitened = whitening.whiten(read_corpus(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups embeddings of one label that point almost the same way."""
    return near_vectors.near_vectors(read_corpus(spark, tables_dir, "embeddings"))
