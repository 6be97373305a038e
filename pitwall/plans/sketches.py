"""Approximate aggregates from mergeable sketches.

Sketches are the aggregation buffers themselves: each map task builds one per group, and the
shuffle moves only sketches, so the cost does not depend on how many rows a season or circuit
holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.tables import replace_partitions
from pitwall.sources.readers import FeedStore

# 2^14 buckets: about 0.8% standard error in estimation mode. Small counts stay in the sketch's
# exact coupon-list mode.
HLL_LG_K = 14
# Rank error of percentile_approx is 1 / accuracy of the group's row count.
QUANTILE_ACCURACY = 1000
# Stored lap-time sketches: a rank error of about 0.4 percent, also after merging.
KLL_K = 800


def distinct_driver_sketches(results: DataFrame, races: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of driver ids per season; sketches of several loads can be unioned."""
    rows = results.join(races.select("race_id", "race_year"), "race_id")
    return rows.groupBy("race_year").agg(F.hll_sketch_agg("driver_id", HLL_LG_K).alias("sketch"))


def merge_driver_sketches(sketches: DataFrame) -> DataFrame:
    """Union sketches of the same season (for example one per delivery) and estimate."""
    merged = sketches.groupBy("race_year").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("race_year", F.hll_sketch_estimate("sketch").alias("drivers"))


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame) -> DataFrame:
    return merge_driver_sketches(distinct_driver_sketches(results, races))


def refresh_delivery_sketches(spark: SparkSession, store: FeedStore, path: str, file_date: str) -> None:
    """Store one delivery's sketch of driver ids per season; loading it again replaces its sketches."""
    rows = store.read(spark, "results", file_date).select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
    races = store.read(spark, "races", file_date).select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"))
    sketches = distinct_driver_sketches(rows.where("driver_id is not null"), races)
    replace_partitions(sketches.withColumn("delivery", F.lit(file_date)), path, "delivery")


def season_drivers_from_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries and estimated distinct drivers per season, from the stored sketches alone."""
    stored = spark.read.schema("race_year int, sketch binary, delivery string").parquet(path)
    merged = stored.groupBy("race_year").agg(F.count("*").alias("deliveries"), F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("race_year", "deliveries", F.hll_sketch_estimate("sketch").alias("drivers"))


def refresh_lap_time_sketches(spark: SparkSession, store: FeedStore, path: str, file_date: str) -> None:
    """Store a sketch of one delivery's lap times per circuit; loading it again replaces its sketches."""
    laps = store.read(spark, "lap_times", file_date).distinct()
    races = store.read(spark, "races", file_date).select("raceId", F.col("circuitId").alias("circuit_id"))
    sketches = laps.join(races, "raceId").groupBy("circuit_id").agg(
        F.count("milliseconds").alias("laps"), F.kll_sketch_agg_bigint(F.col("milliseconds").cast("long"), F.lit(KLL_K)).alias("sketch"))
    replace_partitions(sketches.withColumn("delivery", F.lit(file_date)), path, "delivery")


def circuit_lap_times_from_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries, laps, and median and 90th percentile lap time per circuit, from the stored sketches alone."""
    stored = spark.read.schema("circuit_id long, laps long, sketch binary, delivery string").parquet(path)
    merged = stored.groupBy("circuit_id").agg(
        F.count("*").alias("deliveries"), F.sum("laps").alias("laps"), F.kll_merge_agg_bigint("sketch", F.lit(KLL_K)).alias("sketch"))
    quantile = lambda share: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int")
    return merged.select("circuit_id", "deliveries", "laps", quantile(0.5).alias("p50_ms"), quantile(0.9).alias("p90_ms"))


def approx_lap_time_quantiles(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Exact lap count and approximate median and 90th percentile lap time per circuit."""
    rows = laps.where(F.col("milliseconds").isNotNull()).join(races.select("race_id", "circuit_id"), "race_id")
    q = rows.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select("circuit_id", "laps", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"))
