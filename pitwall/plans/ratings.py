"""Driver strength from the who-finished-ahead-of-whom graph (PageRank).

Every race adds, for each pair of drivers, an edge from the one behind to the one ahead. The
edges are never materialised: a driver's inflow within a race is the sum, over the drivers who
finished behind, of their score divided by their total outgoing weight -- a running sum over
the race's finishing order. One power-iteration step is therefore a join of scores to result
rows, a window within each race (a few dozen rows) and an aggregate per driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DAMPING = 0.85
RELATIVE_ERROR = 1e-6  # largest error of any driver's score, relative to the score


def beat_rank(
    spark: SparkSession,
    results: DataFrame,
    races: DataFrame,
    damping: float = DAMPING,
    relative_error: float = RELATIVE_ERROR,
) -> DataFrame:
    """PageRank of drivers over finishing order; scores sum to 1.

    ``score_i = (1 - d) / N + d * (sum_j score_j * w(j->i) / W_j + dangling / N)`` where
    ``w(j->i)`` counts races in which i finished ahead of j, ``W_j`` is j's total outgoing weight
    and ``dangling`` is the score of drivers who never finished behind anyone. Each step's scores
    are checkpointed, which keeps the plan of the next step short. The result rows are
    partitioned by race once.

    A step shrinks the remaining error by ``damping`` at least and no score is below (1 - d) / N, so
    the change at which to stop and the number of steps that surely suffice follow from the error
    allowed; if rounding keeps the scores from settling, the job fails.
    """
    rows = results.join(races.select("race_id"), "race_id", "left_semi").select(
        "race_id", "driver_id", "position_order"
    )
    by_race = Window.partitionBy("race_id").orderBy("position_order")
    ahead = rows.withColumn("ahead", F.rank().over(by_race) - 1)
    out_weight = ahead.groupBy("driver_id").agg(F.sum("ahead").cast("double").alias("out_w")).checkpoint()
    n = out_weight.count()
    if n == 0:
        return spark.createDataFrame([], "driver_id bigint, score double")
    rows_w = rows.join(out_weight, "driver_id").repartition("race_id").checkpoint()
    upto = by_race.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    race_total = Window.partitionBy("race_id")
    score = out_weight.select("driver_id", F.lit(1.0 / n).alias("score"), "out_w")
    tolerance = relative_error * (1 - damping) ** 2 / damping / n
    for _ in range(math.ceil(math.log(tolerance / 2) / math.log(damping)) + 2):
        scores = score.select("driver_id", "score")
        share = rows_w.join(scores, "driver_id").withColumn(
            "c", F.when(F.col("out_w") > 0, F.col("score") / F.col("out_w")).otherwise(0.0)
        )
        inflow = share.withColumn(
            "inflow", F.sum("c").over(race_total) - F.sum("c").over(upto)
        ).groupBy("driver_id").agg(F.sum("inflow").alias("inflow"))
        dangling = score.where(F.col("out_w") == 0).agg(F.sum("score")).first()[0] or 0.0
        new = (
            score.select("driver_id", "out_w", F.col("score").alias("old"))
            .join(inflow, "driver_id", "left")
            .select(
                "driver_id", "out_w", "old",
                (F.lit((1 - damping) / n) + damping * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("score"),
            )
            .checkpoint()
        )
        change = new.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
        score = new.drop("old")
        if change < tolerance:
            return score.select("driver_id", "score")
    raise ArithmeticError(f"scores of {n} drivers did not settle to a relative error of {relative_error}")
