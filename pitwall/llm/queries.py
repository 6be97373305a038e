"""Named queries over the document tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import copies, decontaminate, katz, language, line_dedup, near_dup, packing, quality, ranked_search, toxicity, warc
from pitwall.llm import token_files as token_files_
from pitwall.llm.tokens import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found in ten or more documents, dropped everywhere."""
    return line_dedup.repeated_line_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_dup.near_duplicate_report(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_report(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counted quality rules and outliers among all documents."""
    return quality.quality_report(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in binary files, described from those files."""
    return token_files_.token_file_report(spark, _table(spark, folder, "documents"), tokenizer_file())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as archive records in ZIP packages, described from those packages."""
    return warc.archive_report(spark, _table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a word-pair model of the corpus."""
    return katz.language_model_report(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return copies.copies_report(_table(spark, folder, "documents"))
