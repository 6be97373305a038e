"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept, as a table written in between, so a
failed stage starts again from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontaminate import remove_benchmark_passages
from pitwall.llm.language import identify_languages
from pitwall.llm.line_dedup import drop_repeated_lines
from pitwall.llm.near_dup import one_of_each_group
from pitwall.llm.packing import pack_documents
from pitwall.llm.staging import staged
from pitwall.llm.tokens import tokenizer_file


def _with_text(changed: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from the struct ``row``, with the new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return changed.select(*(new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus' languages."""
    return identify_languages(docs, docs).where("not rejected").select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that ten or more documents share."""
    return _with_text(drop_repeated_lines(docs), docs, "kept_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more."""
    return one_of_each_group(docs, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of the benchmark, and documents that are mostly such passages."""
    return _with_text(remove_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs, "clean_text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of one folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
