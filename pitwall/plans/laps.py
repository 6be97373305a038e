"""Lap timing and pit stop analytics.

``lap_times`` is the largest table, and one circuit or driver can hold a large share of its
rows. Per-circuit and per-season figures are therefore computed as aggregates (which combine
map-side before the shuffle), joined back through a broadcast of the small aggregate, never as
windows that would pull a whole circuit or driver into one task. Windows run only over bounded
groups: one race (its laps), one lap of a race, or one driver's race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import standing_rank
from pitwall.functions.columns import lap_time_ms
from pitwall.operators.stats import lower_median
from pitwall.plans.history import history_sql

OUTLIER_MADS = 5


def _timed(laps: DataFrame) -> DataFrame:
    return laps.where(F.col("milliseconds").isNotNull())


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Every driver who set the race's fastest lap, with the first lap they set it on.

    Each driver's best lap is found by an aggregate first; the race's best is then a window over
    the race's few driver rows.
    """
    per_driver = _timed(laps).groupBy("race_id", "driver_id").agg(
        F.min_by("lap", F.struct("milliseconds", "lap")).alias("lap"),
        F.min("milliseconds").alias("milliseconds"),
    )
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    ranked = per_driver.withColumn("best", best)
    return ranked.where(F.col("milliseconds") == F.col("best")).select("race_id", "driver_id", "lap", "milliseconds")


def circuit_lap_records(laps: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """All-time lap record per circuit, its holders and the first race it was set in.

    Laps are first reduced to each driver's best per race (an aggregate that combines map-side);
    the per-circuit record and its holders both read that reduced table.
    """
    timed = _timed(laps).join(races.select("race_id", "circuit_id", "date"), "race_id")
    best = timed.groupBy("circuit_id", "race_id", "date", "driver_id").agg(F.min("milliseconds").alias("best"))
    record = best.groupBy("circuit_id").agg(F.min("best").alias("record_ms"))
    at_record = best.join(record, "circuit_id").where(F.col("best") == F.col("record_ms"))
    holders = at_record.groupBy("circuit_id", "record_ms").agg(
        F.countDistinct("driver_id").alias("holders"),
        F.min(F.struct("date", "race_id")).getField("race_id").alias("first_race_id"),
    )
    names = circuits.select("circuit_id", F.col("name").alias("circuit_name"))
    return holders.join(names, "circuit_id", "left").select(
        "circuit_id", "circuit_name", "record_ms", "holders", "first_race_id"
    )


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each qualifier's best session lap and its gap to the race's pole time.

    Session times ``m:ss.fff`` become milliseconds (any other text, empty included, gives no
    value); rows without any time are left out. The pole is a window minimum over one race's
    qualifiers, a bounded group.
    """
    best = F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3"))
    timed = qualifying.select("race_id", "driver_id", "qualifying_id", best.alias("best_ms")).where(
        F.col("best_ms").isNotNull()
    )
    with_pole = timed.withColumn("pole_ms", F.min("best_ms").over(Window.partitionBy("race_id")))
    gap = F.col("best_ms") - F.col("pole_ms")
    return with_pole.select(
        "race_id", "driver_id", "qualifying_id", F.col("best_ms").cast("int").alias("best_ms"),
        gap.cast("int").alias("gap_ms"), (F.lit(100.0) * gap / F.col("pole_ms")).alias("gap_pct"),
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.min("lap").alias("first_lap"),
    )


def pit_crew_medians(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Lower-median stop time per team and season."""
    stops = (
        _timed(pit_stops)
        .join(results.where(F.col("constructor_id").isNotNull()).select("race_id", "driver_id", "constructor_id"),
              ["race_id", "driver_id"])
        .join(races.select("race_id", "race_year"), "race_id")
    )
    return stops.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"),
        lower_median("milliseconds").cast("int").alias("median_ms"),
        F.min("milliseconds").alias("fastest_ms"),
    )


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Lap-to-lap position changes per race and driver, split into places gained and lost."""
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev_lap, prev_pos = F.lag("lap").over(w), F.lag("position").over(w)
    steps = laps.select(
        "race_id", "driver_id",
        F.when((prev_lap == F.col("lap") - 1) & prev_pos.isNotNull() & F.col("position").isNotNull(),
               prev_pos - F.col("position")).alias("change"),
    )
    return steps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_if(F.col("change") != 0).alias("changes"),
        F.coalesce(F.sum(F.when(F.col("change") > 0, F.col("change"))), F.lit(0)).cast("bigint").alias("gained"),
        F.coalesce(F.sum(F.when(F.col("change") < 0, -F.col("change"))), F.lit(0)).cast("bigint").alias("lost"),
    )


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Elapsed race time per driver and lap, and the gap to the fastest elapsed time at that lap.

    Two windows over small groups: a driver's race (running sum) and one lap of one race (the
    leader's elapsed time), so the lap rows are read once.
    """
    running = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    elapsed = _timed(laps).select(
        "race_id", "driver_id", "lap", F.sum(F.col("milliseconds").cast("bigint")).over(running).alias("elapsed_ms")
    )
    lead = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return elapsed.select("race_id", "driver_id", "lap", "elapsed_ms", (F.col("elapsed_ms") - lead).alias("gap_ms"))


def _stint_laps(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Lap rows with their ``stint``: one plus the driver's stop laps strictly before the lap.

    Stop laps and lap rows are merged into one ordered stream per driver's race; a running count
    of stop marks (which sort after the lap row of the same lap) numbers the stints.
    """
    marks = pit_stops.select("race_id", "driver_id", "lap").distinct().select(
        "race_id", "driver_id", "lap", F.lit(1).alias("is_stop"), F.lit(None).cast("int").alias("milliseconds")
    )
    rows = laps.select("race_id", "driver_id", "lap", F.lit(0).alias("is_stop"), "milliseconds")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap", "is_stop").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = rows.unionByName(marks).withColumn("stint", (F.sum("is_stop").over(w) + 1).cast("int"))
    return numbered.where(F.col("is_stop") == 0)


def tyre_stints(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops, with their laps and average lap time."""
    return _stint_laps(laps, pit_stops).groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("avg_ms"),
    )


def stint_pace_trend(laps: DataFrame, pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit, the change in lap time with every further lap of a stint, in milliseconds.

    A least-squares slope within stints: each lap is compared with its stint's means, so a fast car
    or a late stint does not tilt it. First laps and stop laps are left out. A stint adds up to five
    whole numbers, from which its squares and products around the means follow exactly.
    """
    stops = pit_stops.select("race_id", "driver_id", "lap").distinct()
    rows = _stint_laps(laps, pit_stops).where("lap != 1 and milliseconds is not null").join(stops, ["race_id", "driver_id", "lap"], "left_anti")
    x, y = F.col("lap").cast("long"), F.col("milliseconds").cast("long")
    stints = rows.groupBy("race_id", "driver_id", "stint").agg(
        F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    around = stints.select("race_id", "n", ((F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / F.col("n")).alias("xy"),
                           ((F.col("n") * F.col("xx") - F.col("x") * F.col("x")) / F.col("n")).alias("xx"))
    return around.join(races.select("race_id", "circuit_id"), "race_id").groupBy("circuit_id").agg(
        F.count("*").alias("stints"), F.sum("n").alias("laps"), F.try_divide(F.sum("xy"), F.sum("xx")).alias("ms_per_lap"))


def _race_lower_median(col: str) -> F.Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`) OVER (PARTITION BY race_id)")


def lap_time_outliers(laps: DataFrame, mads: int = OUTLIER_MADS) -> DataFrame:
    """Laps slower than the race's lower median plus ``mads`` lower-median absolute deviations.

    The median and the deviation are window aggregates over one race (its laps, a bounded
    group), so the lap rows are read and shuffled once.
    """
    timed = _timed(laps).select("race_id", "driver_id", "lap", "milliseconds")
    with_median = timed.withColumn("median_ms", _race_lower_median("milliseconds").cast("int"))
    dev = with_median.withColumn("dev", F.abs(F.col("milliseconds") - F.col("median_ms")))
    with_mad = dev.withColumn("mad_ms", _race_lower_median("dev").cast("int"))
    flagged = with_mad.where(F.col("milliseconds") > F.col("median_ms") + mads * F.col("mad_ms"))
    return flagged.select("race_id", "driver_id", "lap", "milliseconds", "median_ms", "mad_ms")


def clean_laps(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Timed laps that show a driver's pace: no first lap and no pit-stop laps."""
    stop_laps = pit_stops.select("race_id", "driver_id", "lap").distinct()
    return _timed(laps).where(F.col("lap") > 1).join(stop_laps, ["race_id", "driver_id", "lap"], "left_anti")


def race_pace_ranking(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Median clean-lap pace per driver and race, ranked."""
    pace = clean_laps(laps, pit_stops).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("clean_laps"),
        lower_median("milliseconds").cast("int").alias("pace_ms"),
    )
    return pace.withColumn("pace_rank", standing_rank(["race_id"], [F.col("pace_ms").asc()]))


def laps_led(laps: DataFrame, races: DataFrame) -> DataFrame:
    led = laps.where(F.col("position") == 1).join(races.select("race_id", "race_year"), "race_id")
    return led.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_led"),
        F.countDistinct("race_id").alias("races_led"),
    )


def lap_count_mismatch(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Race and driver pairs whose result lap count differs from the lap rows recorded.

    Only races with lap timing count; a pair seen in either input is compared.
    """
    recorded = laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("lap_rows"), F.max("lap").alias("max_lap")
    )
    timed_races = recorded.select("race_id").distinct()
    res = results.join(timed_races, "race_id", "left_semi").select(
        "race_id", "driver_id", F.col("laps").alias("result_laps"), F.lit(True).alias("_has_result")
    )
    both = res.join(recorded, ["race_id", "driver_id"], "full_outer").select(
        "race_id", "driver_id", "result_laps",
        F.coalesce("lap_rows", F.lit(0)).cast("bigint").alias("lap_rows"), "max_lap",
    )
    return both.where(F.col("result_laps").isNull() | (F.col("result_laps") != F.col("lap_rows")))


# Reference SQL (DuckDB) over the raw feed views.
FASTEST_LAP_PER_RACE_SQL = history_sql("""
SELECT l.race_id, l.driver_id, min(l.lap) AS lap, min(l.milliseconds) AS milliseconds
FROM cur_lap_times l JOIN (SELECT race_id, min(milliseconds) AS best FROM cur_lap_times GROUP BY race_id) b
  ON b.race_id = l.race_id AND l.milliseconds = b.best
GROUP BY l.race_id, l.driver_id
""")

CIRCUIT_LAP_RECORDS_SQL = history_sql("""
SELECT t.circuit_id, c.name AS circuit_name, t.record_ms, t.holders, t.first_race_id
FROM (SELECT l.circuit_id, min(l.milliseconds) AS record_ms, count(DISTINCT l.driver_id) AS holders,
             arg_min(l.race_id, (l.date, l.race_id)) AS first_race_id
      FROM (SELECT x.*, ra.circuit_id, ra.date FROM cur_lap_times x JOIN cur_races ra USING (race_id)
            WHERE x.milliseconds IS NOT NULL) l
      JOIN (SELECT ra.circuit_id, min(x.milliseconds) AS rec FROM cur_lap_times x JOIN cur_races ra USING (race_id)
            GROUP BY ra.circuit_id) m ON m.circuit_id = l.circuit_id AND l.milliseconds = m.rec
      GROUP BY l.circuit_id) t
LEFT JOIN cur_circuits c USING (circuit_id)
""")

PIT_STOP_SUMMARY_SQL = history_sql("""
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms, min(lap) AS first_lap
FROM cur_pit_stops GROUP BY ALL
""")

PIT_CREW_MEDIANS_SQL = history_sql("""
SELECT ra.race_year, r.constructor_id, count(*) AS stops,
       CAST(quantile_disc(p.milliseconds, 0.5) AS INTEGER) AS median_ms, min(p.milliseconds) AS fastest_ms
FROM cur_pit_stops p JOIN cur_results r USING (race_id, driver_id) JOIN cur_races ra USING (race_id)
WHERE p.milliseconds IS NOT NULL AND r.constructor_id IS NOT NULL
GROUP BY ALL
""")

LAP_POSITION_CHANGES_SQL = history_sql("""
SELECT race_id, driver_id, count(*) AS laps, count(*) FILTER (WHERE ch <> 0) AS changes,
       CAST(coalesce(sum(ch) FILTER (WHERE ch > 0), 0) AS BIGINT) AS gained,
       CAST(coalesce(sum(-ch) FILTER (WHERE ch < 0), 0) AS BIGINT) AS lost
FROM (SELECT race_id, driver_id,
             CASE WHEN lag(lap) OVER w = lap - 1 THEN lag(position) OVER w - position END AS ch
      FROM cur_lap_times WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap))
GROUP BY ALL
""")

GAP_TO_LEADER_SQL = history_sql("""
SELECT race_id, driver_id, lap, elapsed_ms, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM (SELECT race_id, driver_id, lap,
             CAST(sum(milliseconds) OVER (PARTITION BY race_id, driver_id ORDER BY lap
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS elapsed_ms
      FROM cur_lap_times WHERE milliseconds IS NOT NULL)
""")

TYRE_STINTS_SQL = history_sql("""
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS avg_ms
FROM (SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
             CAST(1 + (SELECT count(DISTINCT p.lap) FROM cur_pit_stops p
                       WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap < l.lap) AS INTEGER) AS stint
      FROM cur_lap_times l)
GROUP BY ALL
""")

LAP_TIME_OUTLIERS_SQL = history_sql("""
SELECT l.race_id, l.driver_id, l.lap, l.milliseconds, m.median_ms, d.mad_ms
FROM cur_lap_times l
JOIN (SELECT race_id, CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS median_ms
      FROM cur_lap_times WHERE milliseconds IS NOT NULL GROUP BY race_id) m USING (race_id)
JOIN (SELECT x.race_id, CAST(quantile_disc(abs(x.milliseconds - y.median_ms), 0.5) AS INTEGER) AS mad_ms
      FROM cur_lap_times x JOIN (SELECT race_id, quantile_disc(milliseconds, 0.5) AS median_ms FROM cur_lap_times
                                 WHERE milliseconds IS NOT NULL GROUP BY race_id) y USING (race_id)
      WHERE x.milliseconds IS NOT NULL GROUP BY x.race_id) d USING (race_id)
WHERE l.milliseconds > m.median_ms + 5 * d.mad_ms
""")

RACE_PACE_RANKING_SQL = history_sql("""
SELECT race_id, driver_id, clean_laps, pace_ms,
       CAST(rank() OVER (PARTITION BY race_id ORDER BY pace_ms) AS INTEGER) AS pace_rank
FROM (SELECT race_id, driver_id, count(*) AS clean_laps, CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS pace_ms
      FROM cur_lap_times l
      WHERE milliseconds IS NOT NULL AND lap > 1
        AND NOT EXISTS (SELECT 1 FROM cur_pit_stops p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id
                        AND p.lap = l.lap)
      GROUP BY ALL)
""")

LAPS_LED_SQL = history_sql("""
SELECT ra.race_year, l.driver_id, count(*) AS laps_led, count(DISTINCT l.race_id) AS races_led
FROM cur_lap_times l JOIN cur_races ra USING (race_id) WHERE l.position = 1 GROUP BY ALL
""")

LAP_COUNT_MISMATCH_SQL = history_sql("""
SELECT coalesce(r.race_id, l.race_id) AS race_id, coalesce(r.driver_id, l.driver_id) AS driver_id,
       r.laps AS result_laps, coalesce(l.lap_rows, 0) AS lap_rows, l.max_lap
FROM (SELECT * FROM cur_results WHERE race_id IN (SELECT race_id FROM cur_lap_times)) r
FULL OUTER JOIN (SELECT race_id, driver_id, count(*) AS lap_rows, max(lap) AS max_lap
                 FROM cur_lap_times GROUP BY ALL) l
  ON r.race_id = l.race_id AND r.driver_id = l.driver_id
WHERE r.laps IS NULL OR r.laps <> coalesce(l.lap_rows, 0)
""")

QUALIFYING_GAP_TO_POLE_SQL = history_sql(r"""
SELECT race_id, driver_id, qualifying_id, best_ms, gap_ms, 100.0 * gap_ms / pole_ms AS gap_pct
FROM (SELECT race_id, driver_id, qualifying_id, best_ms, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms,
             min(best_ms) OVER (PARTITION BY race_id) AS pole_ms
      FROM (SELECT race_id, driver_id, qualifying_id, CAST(least(
                     CASE WHEN regexp_full_match(q1, '(\d+):(\d{2})\.(\d{3})')
                          THEN CAST(regexp_extract(q1, '^(\d+):', 1) AS INTEGER) * 60000
                               + CAST(regexp_extract(q1, ':(\d{2})\.', 1) AS INTEGER) * 1000
                               + CAST(regexp_extract(q1, '\.(\d{3})$', 1) AS INTEGER) END,
                     CASE WHEN regexp_full_match(q2, '(\d+):(\d{2})\.(\d{3})')
                          THEN CAST(regexp_extract(q2, '^(\d+):', 1) AS INTEGER) * 60000
                               + CAST(regexp_extract(q2, ':(\d{2})\.', 1) AS INTEGER) * 1000
                               + CAST(regexp_extract(q2, '\.(\d{3})$', 1) AS INTEGER) END,
                     CASE WHEN regexp_full_match(q3, '(\d+):(\d{2})\.(\d{3})')
                          THEN CAST(regexp_extract(q3, '^(\d+):', 1) AS INTEGER) * 60000
                               + CAST(regexp_extract(q3, ':(\d{2})\.', 1) AS INTEGER) * 1000
                               + CAST(regexp_extract(q3, '\.(\d{3})$', 1) AS INTEGER) END) AS INTEGER) AS best_ms
            FROM cur_qualifying) t
      WHERE best_ms IS NOT NULL)
""")

STINT_PACE_TREND_SQL = history_sql("""
SELECT circuit_id, count(DISTINCT (race_id, driver_id, stint)) AS stints, count(*) AS laps,
       sum(x * y) / nullif(sum(x * x), 0) AS ms_per_lap
FROM (SELECT *, lap - avg(lap) OVER stint_laps AS x, milliseconds - avg(milliseconds) OVER stint_laps AS y
      FROM (SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
                   (SELECT count(DISTINCT p.lap) FROM cur_pit_stops p
                    WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap < l.lap) AS stint
            FROM cur_lap_times l
            WHERE l.lap <> 1 AND l.milliseconds IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM cur_pit_stops p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap))
      WINDOW stint_laps AS (PARTITION BY race_id, driver_id, stint))
JOIN cur_races USING (race_id)
GROUP BY circuit_id
""")
