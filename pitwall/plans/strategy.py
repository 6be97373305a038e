"""How races unfold: retirements over distance, phases of steady pace and common pit-stop strategies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.tables import stage
from pitwall.plans.history import history_sql
from pitwall.plans.laps import clean_laps

PHASE_PENALTY = 3
LAPS_PER_WINDOW = 10
#: A strategy is common when one in so many of a circuit's entries follows it.
COMMON_ONE_IN = 20
#: An undercut is answered when the car ahead stops at most so many laps later.
ANSWER_LAPS = 5


def race_survival(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit and number of laps, the chance that a car goes on after completing that many.

    A retirement is an observed end; every other car only shows that it ran that far. Each step
    multiplies by the share of the cars still counted that did not retire there.
    """
    rows = results.where(F.col("laps").isNotNull()).join(races.select("race_id", "circuit_id"), "race_id")
    ends = rows.groupBy("circuit_id", "laps").agg(
        F.count("*").alias("cars"), F.count_if(F.col("position_text").eqNullSafe("R")).alias("retired"))
    by_laps = Window.partitionBy("circuit_id").orderBy("laps")
    at_risk = ends.withColumn("at_risk", F.sum("cars").over(by_laps.rowsBetween(0, Window.unboundedFollowing)))
    lasting = F.product(1 - F.col("retired") / F.col("at_risk")).over(by_laps)
    return at_risk.select("circuit_id", "laps", "at_risk", "retired", lasting.alias("still_running"))


def undercut_success(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit, how often stopping before the car directly ahead gained the place.

    A try is a car's stop on one lap and the same-numbered stop of the car then one place ahead, up to
    ``ANSWER_LAPS`` laps later; it succeeds if the order is turned around one lap after the second stop.

    The laps are read once, as one row per car with its places by lap. Every stop then names the race, stop
    number, lap and place in which it could have been undercut, so that rivals meet in a plain equi-join.
    """
    car = ["race_id", "driver_id"]
    stops = pit_stops.where(F.col("lap").isNotNull()).groupBy(car).agg(F.array_sort(F.collect_set("lap")).alias("stops"))
    places = lap_times.where(F.col("position").isNotNull()).groupBy(car).agg(
        F.map_from_entries(F.collect_list(F.struct("lap", "position"))).alias("places"))
    made = stops.join(places, car).select("race_id", "places", F.posexplode("stops").alias("number", "lap"))

    def place(lap):
        return F.try_element_at("places", lap)

    after = F.transform(F.sequence(F.lit(1), F.lit(ANSWER_LAPS)), lambda later: place(F.col("lap") + later + 1))
    first = made.select("race_id", "number", "lap", (place(F.col("lap") - 1) - 1).alias("ahead"), after.alias("after"))
    second = made.select("race_id", "number", place(F.col("lap") + 1).alias("answered"), "places", "lap",
                         F.explode(F.sequence(F.lit(1), F.lit(ANSWER_LAPS))).alias("later"))
    second = second.select("race_id", "number", "answered", "later", (F.col("lap") - F.col("later")).alias("lap"),
                           place(F.col("lap") - F.col("later") - 1).alias("ahead"))
    tries = first.join(second, ["race_id", "number", "lap", "ahead"]).select(
        "race_id", F.get("after", F.col("later") - 1).alias("place"), "answered").dropna()
    return tries.join(races.select("race_id", "circuit_id").distinct(), "race_id").groupBy("circuit_id").agg(
        F.count("*").alias("tries"),
        F.count_if(F.col("place") < F.col("answered")).alias("successes"),
        F.avg((F.col("place") < F.col("answered")).cast("int")).alias("success_rate"),
    )


def steady_phases(times: np.ndarray) -> list[int]:
    """Where each phase begins when the series is cut at the least total cost.

    A phase costs its squared deviations from its mean plus a penalty that grows with the noise between
    neighbours. Working from the end, every lap gets the best way to cut what follows it. Among equal totals
    the fewest phases win, then the earliest cuts.
    """
    n = len(times)
    centred = times - int(times.mean())
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred * centred))
    noise = (np.diff(times).astype(float) ** 2).mean() / 2 if n > 1 else 0.0
    penalty = PHASE_PENALTY * noise * np.log(n)
    best, count, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for i in range(n - 1, -1, -1):
        j = np.arange(i + 1, n + 1)
        size = j - i
        # Whole numbers up to the division, so that equal laps cost exactly nothing.
        total = (size * (squares[j] - squares[i]) - (sums[j] - sums[i]) ** 2) / size + penalty + best[j]
        tied = j[total <= total.min() * (1 + 1e-9)]
        end[i] = tied[np.argmin(count[tied])]
        best[i], count[i] = total.min(), count[end[i]] + 1
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def _phases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["race_id", "driver_id", "phase", "first_lap", "last_lap", "laps", "mean_ms", "change_ms"]
    types = [pa.int64()] * 2 + [pa.int32()] * 3 + [pa.int64()] + [pa.float64()] * 2
    for batch in batches:
        out = []
        for race, driver, series in zip(*(c.to_pylist() for c in batch.columns)):
            laps, times = np.array([(x["lap"], x["milliseconds"]) for x in series], dtype=np.int64).T
            starts, before = steady_phases(times), None
            for phase, (a, b) in enumerate(zip(starts, [*starts[1:], len(laps)]), 1):
                mean = float(times[a:b].mean())
                out.append((race, driver, phase, laps[a], laps[b - 1], b - a, mean, None if before is None else mean - before))
                before = mean
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 8, types)], names=names)


def race_pace_phases(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Each driver's clean laps of a race cut into phases of steady pace, with the change between them."""
    series = clean_laps(laps, pit_stops).groupBy("race_id", "driver_id").agg(
        F.array_sort(F.collect_list(F.struct("lap", "milliseconds"))).alias("series"))  # one race's laps at most
    return series.mapInArrow(_phases, "race_id long, driver_id long, phase int, first_lap int, last_lap int, laps long, mean_ms double, change_ms double")


def pit_stop_strategies(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Sequences of stop windows that at least one in twenty of a circuit's entries contain, in order.

    Sequences grow by one window at a time, and only common ones grow further: a sequence is at most as
    common as what it extends. Every entry remembers what follows the earliest place where it contains
    the sequence, so it counts once, and an entry with many stops costs no more than the common
    sequences in it.
    """
    spark = pit_stops.sparkSession
    stops = pit_stops.join(races.select("race_id", "circuit_id"), "race_id")
    window = lambda lap: F.ceil(lap / LAPS_PER_WINDOW).cast("int")
    entries = stage(spark, stops.groupBy("circuit_id", "race_id", "driver_id").agg(
        F.transform(F.array_sort(F.collect_set("lap")), window).alias("rest"), F.lit("").alias("pattern")), "stop-windows")
    totals = entries.groupBy("circuit_id").agg(F.count("*").alias("all_entries"))
    found, stop = None, 0
    while True:
        stop += 1
        longer = entries.withColumn("next", F.explode(F.array_distinct("rest"))).select(
            "circuit_id", "race_id", "driver_id",
            F.concat("pattern", F.lit("-" if stop > 1 else ""), F.col("next")).alias("pattern"),
            F.expr("slice(rest, int(array_position(rest, next)) + 1, size(rest))").alias("rest"))
        counted = longer.groupBy("circuit_id", "pattern").agg(F.count("*").alias("entries")).join(totals, "circuit_id")
        common = stage(spark, counted.where(F.col("entries") * COMMON_ONE_IN >= F.col("all_entries")).select(
            "circuit_id", "pattern", F.lit(stop).alias("stops"), "entries", (F.col("entries") / F.col("all_entries")).alias("share")), "strategies")
        found = common if found is None else found.union(common)
        if common.isEmpty():
            return found
        entries = stage(spark, longer.join(common, ["circuit_id", "pattern"], "left_semi"), "stop-windows")


# Reference SQL (DuckDB) over the raw feed views.
UNDERCUT_SUCCESS_SQL = history_sql(f"""
SELECT circuit_id, count(*) AS tries, count(*) FILTER (WHERE a2.position < b2.position) AS successes,
       count(*) FILTER (WHERE a2.position < b2.position) / count(*) AS success_rate
FROM stops a JOIN stops b ON b.race_id = a.race_id AND b.k = a.k AND b.lap - a.lap BETWEEN 1 AND {ANSWER_LAPS}
JOIN cur_lap_times a1 ON a1.race_id = a.race_id AND a1.driver_id = a.driver_id AND a1.lap = a.lap - 1
JOIN cur_lap_times b1 ON b1.race_id = b.race_id AND b1.driver_id = b.driver_id AND b1.lap = a.lap - 1
JOIN cur_lap_times a2 ON a2.race_id = a.race_id AND a2.driver_id = a.driver_id AND a2.lap = b.lap + 1
JOIN cur_lap_times b2 ON b2.race_id = b.race_id AND b2.driver_id = b.driver_id AND b2.lap = b.lap + 1
JOIN (SELECT DISTINCT race_id, circuit_id FROM cur_races) r ON r.race_id = a.race_id
WHERE b1.position = a1.position - 1 AND a2.position IS NOT NULL AND b2.position IS NOT NULL
GROUP BY circuit_id
""", """
stops AS (
  SELECT race_id, driver_id, lap, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS k
  FROM (SELECT DISTINCT race_id, driver_id, lap FROM cur_pit_stops WHERE lap IS NOT NULL))
""")
