"""How much of a good finish is the driver and how much the car.

Every race score is explained as the overall mean plus an effect of the driver plus an effect of the
car (a team in a season), with a penalty on large effects that makes the answer unique. Drivers who
changed teams link the cars, so all effects are solved for together.

For given car effects the best driver effects follow directly, which leaves a linear system over the
cars. It is solved by conjugate gradients. A step sends the cars' values to the drivers who drove them
and back: two aggregations over driver and car pairs, never over result rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators.tables import Staging
from pitwall.plans.reports import SCORED_PLACES

CAR = ["constructor_id", "race_year"]
#: Largest error of any effect.
TOLERANCE = 5e-4


def _over_drivers(pairs: DataFrame, cars: DataFrame, value: str) -> DataFrame:
    """What the drivers' best response takes from each car when the cars have ``value``."""
    drivers = pairs.join(cars.select(*CAR, value), CAR).groupBy("driver_id").agg(
        (F.sum(F.col("races") * F.col(value)) / (F.sum("races") + 1)).alias("answer"))
    return pairs.join(drivers, "driver_id").groupBy(*CAR).agg(F.sum(F.col("races") * F.col("answer")).alias("taken"))


def _stored(staging: Staging, df: DataFrame, purpose: str, **sums) -> tuple[DataFrame, dict]:
    """Write ``df`` and read it back, with sums over its rows taken during the write."""
    seen = Observation()
    rows = staging.put(df.observe(seen, *[F.coalesce(F.sum(e), F.lit(0.0)).alias(n) for n, e in sums.items()]), purpose)
    return rows, seen.get


def driver_and_car_effects(results: DataFrame, races: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(driver_id, races, mean_score, driver_effect, car_effect), one row per driver with a known team.

    Minimises the squared differences between scores and mean + driver + car, plus the sum of all squared
    effects. ``car_effect`` is the mean over the driver's races. The system over the cars has no eigenvalue
    below 1, so the length of its residual bounds the error of every effect. The residual is computed anew at
    the end, and the job fails if it exceeds ``tolerance``.
    """
    scored = results.where(F.col("constructor_id").isNotNull()).join(races.select("race_id", "race_year"), "race_id").select(
        "driver_id", *CAR, F.when(F.col("position").between(1, SCORED_PLACES), position_score(F.col("position"), SCORED_PLACES)).otherwise(0).alias("score"))
    with Staging(results.sparkSession) as staging:
        pairs, total = _stored(staging, scored.groupBy("driver_id", *CAR).agg(F.count("*").alias("races"), F.sum("score").cast("double").alias("score")),
                               "effect-pairs", races=F.col("races").cast("double"), score=F.col("score"))
        mean = total["score"] / max(total["races"], 1)
        above = pairs.withColumn("above", F.col("score") - mean * F.col("races"))
        drivers = above.groupBy("driver_id").agg((F.sum("above") / (F.sum("races") + 1)).alias("answer"))
        r, w = F.col("residual"), F.col("weight")
        start = above.join(drivers, "driver_id").groupBy(*CAR).agg(
            (F.sum("races") + 1).cast("double").alias("weight"),
            F.sum(F.col("above") - F.col("races") * F.col("answer")).alias("goal"),
        ).select(*CAR, "weight", "goal", F.lit(0.0).alias("effect"), F.col("goal").alias("residual"), (F.col("goal") / w).alias("direction"))
        cars, sums = _stored(staging, start, "effect-cars", length=r * r)
        # A weight is at most one more than all races, which bounds the steps that can be needed.
        spread = math.sqrt(total["races"] + 1)
        most = math.ceil(spread / 2 * math.log(2 * spread * (1 + math.sqrt(sums["length"])) / tolerance)) + 1
        for _ in range(most):
            p, s = F.col("direction"), F.col("step")
            stepped = cars.join(_over_drivers(pairs, cars, "direction"), CAR).withColumn("step", w * p - F.col("taken")).drop("taken")
            # Lengths are summed anew in every step: carried on from the first, which may be 10^10 times as long, they lose all digits.
            cars, sums = _stored(staging, stepped, "effect-cars", length=r * r, energy=r * r / w, curve=p * s, cross=r * s / w, square=s * s / w)
            if sums["length"] <= (tolerance / 2) ** 2 or sums["energy"] == 0:
                break
            energy = sums["energy"]
            a = energy / sums["curve"]
            next_energy = max(energy - 2 * a * sums["cross"] + a * a * sums["square"], 0.0)
            left = r - a * s
            cars = cars.select(*CAR, "weight", "goal", (F.col("effect") + a * p).alias("effect"), left.alias("residual"),
                               (left / w + next_energy / energy * p).alias("direction"))
        left = F.col("goal") - w * F.col("effect") + F.col("taken")
        cars, sums = _stored(staging, cars.join(_over_drivers(pairs, cars, "effect"), CAR), "effect-cars", length=left * left)
        if not math.sqrt(sums["length"]) <= tolerance:
            raise ArithmeticError(f"effects did not settle: their error may be {math.sqrt(sums['length']):.2g}, allowed is {tolerance:.2g}")
        n, car = F.sum("races"), F.sum(F.col("races") * F.col("effect"))
        effects = pairs.join(cars, CAR).groupBy("driver_id").agg(
            n.alias("races"), (F.sum("score") / n).alias("mean_score"),
            ((F.sum("score") - mean * n - car) / (n + 1)).alias("driver_effect"), (car / n).alias("car_effect"))
        return Staging(results.sparkSession).put(effects, "driver-effects")
