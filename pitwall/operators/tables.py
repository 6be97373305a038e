"""Table lifecycle on Parquet folders: create, overwrite, replace partitions, upsert.

No table format with a transaction log is assumed. A table is a Parquet folder, optionally
partitioned by one column. Writes that read the table they rewrite (upserts) first stage their
result under the session's shared checkpoint folder, then publish it with a dynamic partition
overwrite, so only partitions with replaced rows are rewritten and all others keep their files.

Publishing is atomic per partition, not across partitions. Jobs are written to be rerun: a
stopped upsert is repaired by running it again with the same source.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import remove_own_folder, scratch_path


class SourceKeyError(ValueError):
    """The rows to merge have a NULL or duplicate key; nothing was written."""


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, root: str | None = None
) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist yet; ``root`` is the table's own folder
    where ``path`` names partitions of it."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        reader = reader.option("basePath", root) if root else reader
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolves the file listing
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _among(partition_col: str, values: Sequence) -> Column:
    """Whether a row is in one of the partitions ``values``, which may include the one without a value."""
    named = F.coalesce(F.col(partition_col).isin([v for v in values if v is not None]), F.lit(False))
    return named | F.col(partition_col).isNull() if None in values else named


def read_partitions(
    spark: SparkSession, path: str, partition_col: str, values: Sequence, schema: T.StructType | None = None
) -> DataFrame | None:
    """The rows of some partitions of the table at ``path``, or None when it has none of them.

    Numbered partitions are named in the path, so Spark lists the files of these folders alone and the
    time to find them does not grow with the table.
    """
    if not values or not all(isinstance(v, int) for v in values):
        table = read_table(spark, path, schema)
        return table if table is None else table.where(_among(partition_col, values))
    return read_table(spark, f"{path}/{partition_col}={{{','.join(map(str, values))}}}", schema, path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_col: str | None = None) -> DataFrame:
    """The table at ``path``; created typed and empty when missing."""
    existing = read_table(spark, path, schema)
    if existing is not None:
        return existing
    writer = spark.createDataFrame([], schema).write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def gathered(df: DataFrame, partition_col: str) -> DataFrame:
    """Bring the rows of each table partition together before a write.

    Otherwise every task writes a file into every partition. Spark splits partitions that are too
    large for one task, so a large one gets several files of a fair size.
    """
    return df.hint("rebalance", F.col(partition_col))


def overwrite_table(df: DataFrame, path: str, partition_col: str | None = None, tasks: int | None = None) -> None:
    """Replace every row of the table (partitions absent from ``df`` disappear).

    ``tasks`` deals many small partitions to so many tasks, where one task would write their files in turn.
    """
    if partition_col:
        rows = df.repartition(tasks, partition_col) if tasks else gathered(df, partition_col)
        rows.write.mode("overwrite").partitionBy(partition_col).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files."""
    (gathered(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


class Staging:
    """Folders one job stages rows in, under the shared checkpoint folder.

    Used as a context manager: on success the folders this object created are removed; on
    failure they are kept, so the staged rows can be inspected or published again. Nothing else
    is ever removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def put(self, df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(self.spark, purpose)
        df.write.mode("overwrite").parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)  # a known schema saves a job that reads it from the files

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        if exc_type is None:
            for path in self.paths:
                remove_own_folder(self.spark, path)
            self.paths.clear()


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts lineage (the rows are computed once, whatever later jobs do with them) and makes a
    source that reads the target safe to publish into that target.
    """
    path = scratch_path(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clear_partitions(spark: SparkSession, path: str, partition_col: str, values: Sequence) -> None:
    """Empty the named partitions through Spark's static partition overwrite.

    A dynamic overwrite writes nothing for a partition whose rows all went away, so such
    partitions are overwritten with no rows instead.
    """
    if not values:
        return
    current = spark.read.parquet(path)
    cols = [f for f in current.schema.fields if f.name != partition_col]
    name = f"pitwall_clear_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in cols)
        for v in values:
            literal = f"'{v}'" if isinstance(v, str) else "NULL" if v is None else str(v)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {literal}) SELECT {empty} FROM range(0)")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


class PartitionsWritten:
    """Counts rows and lists their partitions while they are written, which saves a job that reads them again."""

    def __init__(self, partition_col: str):
        self.partition_col = partition_col
        self.seen = Observation(f"written-{uuid.uuid4().hex[:12]}")

    def watch(self, df: DataFrame) -> DataFrame:
        part = F.col(self.partition_col)
        return df.observe(self.seen, F.count(F.lit(1)).alias("rows"), F.collect_set(part).alias("parts"), F.count_if(part.isNull()).alias("without"))

    @property
    def rows(self) -> int:
        return self.seen.get["rows"]

    @property
    def values(self) -> list:
        return sorted(self.seen.get["parts"]) + ([None] if self.seen.get["without"] else [])


def key_summary(source: DataFrame, keys: Sequence[str], partition_col: str | None = None) -> tuple[int, list]:
    """Check the rows to merge and list the partitions they touch, in one aggregation job.

    Raises before anything is written when a key field is NULL or a key occurs twice. Returns
    the number of rows and the distinct values of ``partition_col`` (one per touched partition,
    so the list is bounded by the table's partition count).
    """
    part = F.first(partition_col) if partition_col else F.lit(None)
    per_key = source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max(_any_null(keys)).alias("null_key"), part.alias("part")
    )
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("n"), F.lit(0)).alias("most"),
        F.coalesce(F.max("null_key"), F.lit(False)).alias("null_key"),
        F.collect_set("part").alias("parts"),
    ).first()
    if stats["null_key"]:
        raise SourceKeyError(f"NULL value in merge key {list(keys)}")
    if stats["most"] > 1:
        raise SourceKeyError(f"duplicate merge key {list(keys)} in the rows to merge")
    return stats["rows"], sorted(stats["parts"])


def check_keys(source: DataFrame, keys: Sequence[str]) -> int:
    """Raise before writing when a key field is NULL or a key occurs twice; returns the row count."""
    return key_summary(source, keys)[0]


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert rule: source rows replace target rows of the same key, others are inserted, and
    target rows without a match are kept. NULL keys never match."""
    return target.join(source.select(*keys), list(keys), "left_anti").unionByName(source)


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    stamp: Column,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
) -> DataFrame:
    """Column upsert: a matched row takes only ``update_cols`` from the source and gets
    ``updated_col = stamp``; an unmatched source row is inserted with ``created_col = stamp`` and
    ``updated_col`` NULL; unmatched target rows are kept. A source NULL overwrites on a match."""
    t = target.withColumn("_in_t", F.lit(True))
    s = source.withColumn("_in_s", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), list(keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c == created_col:
            out.append(F.when(F.col("t._in_t"), F.col(f"t.{c}")).otherwise(stamp).alias(c))
        elif c == updated_col:
            out.append(F.when(F.col("t._in_t") & F.col("s._in_s"), stamp).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("s._in_s"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in source.columns:
            out.append(F.when(F.col("t._in_t"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values of ``df``: one per touched partition (seasons or race groups)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    schema: T.StructType | None = None,
    merge=None,
    checked: bool = False,
    key_partitioned: bool = False,
    touched: Sequence | None = None,
) -> list:
    """Merge ``source`` into the partitioned table at ``path``; returns the partitions written.

    1. Stage the source once and check its keys (no NULL, no duplicate) before any write
       (``checked`` says the caller already did both; ``touched`` then may carry the source's
       partitions from that check).
    2. Find the partitions with rows of a source key. Only key and partition columns are read, and only
       the source's partitions if the partition value is a function of the key (``key_partitioned``);
       otherwise a row moves when its partition value changed.
    3. Merge these partitions (``merge_rows`` unless ``merge`` is given), stage, and publish by dynamic
       partition overwrite. A partition that all its rows moved out of is cleared.
    4. Source rows of all other partitions are new and are added as they are, so a delivery of new
       races costs as much as its own rows, however large the partition they go to. Running a stopped
       upsert again finds the rows that it added and replaces them.
    """
    with Staging(spark) as staging:
        src = source
        if not checked:
            written = PartitionsWritten(partition_col)
            src = staging.put(written.watch(source), "upsert-source")
            touched = written.values
            if written.rows == 0:
                return []
        if touched is None:
            touched = touched_values(src, partition_col)
        where = read_partitions(spark, path, partition_col, touched, schema) if key_partitioned else read_table(spark, path, schema)
        with ThreadPoolExecutor(1) as beside:
            check = None if checked else beside.submit(check_keys, src, keys)
            matched = [] if where is None else touched_values(where.join(src.select(*keys), list(keys), "left_semi"), partition_col)
            if check:
                check.result()
        if matched:
            scope = where.where(_among(partition_col, matched))  # its files are known already
        else:
            scope = spark.createDataFrame([], schema or src.schema).where(F.lit(False))  # lets Spark leave out joins with it
        merged = merge(scope, src, keys) if merge else merge_rows(scope, src.select(*scope.columns), keys)
        new = merged
        if matched:
            left = PartitionsWritten(partition_col)
            ready = staging.put(left.watch(merged), "upsert-merged")
            replace_partitions(ready.where(_among(partition_col, matched)), path, partition_col)
            new = ready.where(~_among(partition_col, matched))
        if set(touched) - set(matched):
            gathered(new, partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
        if matched and not key_partitioned:
            clear_partitions(spark, path, partition_col, list(set(matched) - set(left.values)))
        return list(set(touched) | set(matched))
