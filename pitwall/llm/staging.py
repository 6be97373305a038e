"""Intermediate tables and document rows, shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import remove_own_folder, scratch_path


#: Arrow batches stay this small, since a Python worker holds a few copies of one.
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Bound what a Python worker gets at once; one longer text is still a batch of its own."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only its own tasks.
    """
    return staged_at(df, purpose)[0]


def staged_at(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Like :func:`staged`, with the folder, which :func:`drop_staged` removes when superseded."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_staged(spark: SparkSession, path: str) -> None:
    remove_own_folder(spark, path)


def keyed(docs: DataFrame, row: bool = True) -> DataFrame:
    """Documents as (row, id, fp, text): ``fp`` tells rows apart that share an id but not a text.

    The caller's columns travel inside the struct ``row``, so their names never clash.
    """
    small_batches(docs.sparkSession)
    parts = [F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("fp"), F.col("text").cast("binary").alias("text")]
    return docs.select(*([F.struct("*").alias("row")] if row else []), *parts)


def same_row(a: DataFrame, b: DataFrame) -> Column:
    """Join condition on id and fp; rows without an id match each other by text."""
    return a["id"].eqNullSafe(b["id"]) & (a["fp"] == b["fp"])
