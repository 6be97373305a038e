"""The processed layer as of the latest delivery, computed in one pass over the history.

Loading deliveries one by one (see :mod:`pitwall.plans.ingest`) and folding the whole history at
once give the same tables: snapshots keep the latest delivery, and keyed upserts keep, for every
key, the row of the latest delivery holding it. The one-pass form is a single shuffle on the key,
which is how a backfill or a from-scratch rebuild should run at scale; the delivery-by-delivery
form is the weekly path. Tests check that both agree.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.versions import fail_on_conflicts, first_per_key, latest_checked_version, latest_version
from pitwall.plans.conform import conform, processed_column_names
from pitwall.sources.feeds import DIMENSION_FEEDS, feed
from pitwall.sources.readers import FeedStore

# The processed key of each fact feed and the order that picks one row among a key's rows of
# one delivery: lowest result id for results; the other feeds only collapse exact repeats.
FACT_KEYS = {
    "results": ("race_id", "driver_id"),
    "pit_stops": ("race_id", "driver_id", "stop"),
    "lap_times": ("race_id", "driver_id", "lap"),
    "qualifying": ("qualifying_id", "race_id"),
}


def any_null(cols) -> Column:
    """True when any of ``cols`` is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def latest_date(df: DataFrame) -> str | None:
    """The newest ``file_date`` of a feed frame (one scalar; the scan reads one column)."""
    return df.agg(F.max("file_date")).first()[0]


def latest_snapshot(
    spark: SparkSession, store: FeedStore, name: str, load_time: _dt.datetime | None = None
) -> DataFrame:
    """A dimension as processed after the last delivery: the rows of its newest delivery."""
    d = latest_date(store.read_raw(spark, name).select("file_date"))
    return conform(store.read(spark, name, d), name, load_time=load_time)


def delivered_rows(spark: SparkSession, store: FeedStore, name: str, load_time: _dt.datetime | None = None) -> DataFrame:
    """Every delivery's rows of a fact feed with non-NULL key fields, conformed.

    Rows with a NULL key field are quarantined by the loader and never reach the table.
    """
    df = conform(store.read(spark, name), name, load_time=load_time)
    return df.where(~any_null(FACT_KEYS[name]))


def delivery_versions(
    spark: SparkSession, store: FeedStore, name: str, load_time: _dt.datetime | None = None
) -> DataFrame:
    """One row per key and delivery: what each delivery's run writes for that key.

    Results keep the lowest result id per race and driver; the other feeds collapse exact
    repeats and fail on two differing rows of one key in one delivery.
    """
    keys = list(FACT_KEYS[name])
    df = delivered_rows(spark, store, name, load_time)
    if name == "results":
        return first_per_key(df, keys + ["file_date"], [F.col("result_id")])
    payload = [c for c in processed_column_names(name) if c not in keys and c not in ("file_date", "ingestion_date")]
    checked = fail_on_conflicts(df, keys, payload, name)
    return first_per_key(checked, keys + ["file_date"], [F.lit(1)])


def current_table(
    spark: SparkSession, store: FeedStore, name: str, load_time: _dt.datetime | None = None
) -> DataFrame:
    """A processed table after loading every delivery in date order."""
    if feed(name).kind == "snapshot":
        return latest_snapshot(spark, store, name, load_time)
    keys = list(FACT_KEYS[name])
    df = delivered_rows(spark, store, name, load_time)
    if name == "results":
        return latest_version(df, keys, [F.col("result_id")])
    payload = [c for c in processed_column_names(name) if c not in keys and c not in ("file_date", "ingestion_date")]
    return latest_checked_version(df, keys, payload, name)


def snapshot_dates(spark: SparkSession, store: FeedStore, deliveries: DataFrame, names) -> DataFrame:
    """For each delivery, the date of the snapshot of each named dimension loaded at that time.

    A delivery without a dimension's file leaves the previous snapshot in place, so the snapshot
    is the newest one dated on or before the delivery. Output: ``file_date`` plus one
    ``<name>_date`` column per dimension. Every input row is one delivery date (a few per week),
    so the single ordered window runs over a calendar-sized input, never over data rows.
    """
    marks = deliveries.select("file_date", F.lit(None).cast("string").alias("feed"))
    for n in names:
        marks = marks.unionByName(store.read_raw(spark, n).select("file_date").distinct().withColumn("feed", F.lit(n)))
    # A snapshot dated on the delivery day sorts before the delivery's own mark.
    w = Window.orderBy("file_date", F.col("feed").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.last(F.when(F.col("feed") == n, F.col("file_date")), ignorenulls=True).over(w).alias(f"{n}_date")
            for n in names]
    return marks.select("file_date", "feed", *cols).where(F.col("feed").isNull()).drop("feed").distinct()


def all_deliveries(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Distinct delivery dates across the eight feeds."""
    return store.deliveries(spark)


__all__ = [
    "DIMENSION_FEEDS",
    "FACT_KEYS",
    "all_deliveries",
    "current_table",
    "delivered_rows",
    "delivery_versions",
    "latest_date",
    "latest_snapshot",
    "snapshot_dates",
]


# Reference SQL (DuckDB dialect) for the same tables, used by the tests to state what the
# one-pass history computes. Views take the raw feed names (circuits, races, ..., qualifying).
# The load time is fixed so that lineage timestamps compare.
FIXED_LOAD_TIME_SQL = "TIMESTAMP '2025-01-01 00:00:00'"

HISTORY_SQL_VIEWS = r"""
deliveries AS (
  SELECT DISTINCT file_date FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
),
p_circuits AS (
  SELECT circuitId AS circuit_id, NULLIF(circuitRef, '\N') AS circuit_ref, NULLIF(name, '\N') AS name,
         NULLIF(location, '\N') AS location, NULLIF(country, '\N') AS country, lat AS latitude,
         lng AS longitude, alt AS altitude, '' AS data_source, file_date
  FROM circuits
),
p_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, NULLIF(name, '\N') AS name,
         NULLIF(date, '\N') AS date, NULLIF(time, '\N') AS time, '' AS data_source, file_date,
         TRY_STRPTIME(NULLIF(date, '\N') || ' ' || NULLIF(time, '\N'), '%Y-%m-%d %H:%M:%S') AS race_timestamp
  FROM races
),
p_constructors AS (
  SELECT constructorId AS constructor_id, NULLIF(constructorRef, '\N') AS constructor_ref,
         NULLIF(name, '\N') AS name, NULLIF(nationality, '\N') AS nationality, '' AS data_source, file_date
  FROM constructors
),
p_drivers AS (
  SELECT driverId AS driver_id, NULLIF(driverRef, '\N') AS driver_ref, number, NULLIF(code, '\N') AS code,
         NULLIF(name.forename, '\N') || ' ' || NULLIF(name.surname, '\N') AS name, dob,
         NULLIF(nationality, '\N') AS nationality, '' AS data_source, file_date
  FROM drivers
),
p_results AS (
  SELECT resultId AS result_id, driverId AS driver_id, constructorId AS constructor_id, number, grid,
         position, NULLIF(positionText, '\N') AS position_text, positionOrder AS position_order,
         CASE WHEN points = floor(points) THEN CAST(points AS INTEGER) END AS points, laps,
         NULLIF(time, '\N') AS time, milliseconds, fastestLap AS fastest_lap, rank,
         NULLIF(fastestLapTime, '\N') AS fastest_lap_time, NULLIF(fastestLapSpeed, '\N') AS fastest_lap_speed,
         raceId AS race_id, '' AS data_source, file_date
  FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL
),
p_pit_stops AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, NULLIF(stop, '\N') AS stop, lap,
         NULLIF(time, '\N') AS time, NULLIF(duration, '\N') AS duration, milliseconds, '' AS data_source, file_date
  FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND NULLIF(stop, '\N') IS NOT NULL
),
p_lap_times AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, NULLIF(time, '\N') AS time, position,
         milliseconds, '' AS data_source, file_date
  FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
),
p_qualifying AS (
  SELECT DISTINCT qualifyId AS qualifying_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, NULLIF(q1, '\N') AS q1, NULLIF(q2, '\N') AS q2,
         NULLIF(q3, '\N') AS q3, '' AS data_source, file_date
  FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL
),
results_batch AS (
  SELECT * FROM p_results
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, file_date ORDER BY result_id) = 1
),
cur_results AS (
  SELECT * FROM results_batch
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1
),
cur_pit_stops AS (
  SELECT * FROM p_pit_stops
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, stop ORDER BY file_date DESC) = 1
),
cur_lap_times AS (
  SELECT * FROM p_lap_times
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY file_date DESC) = 1
),
cur_qualifying AS (
  SELECT * FROM p_qualifying
  QUALIFY row_number() OVER (PARTITION BY qualifying_id, race_id ORDER BY file_date DESC) = 1
),
cur_circuits AS (SELECT * FROM p_circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
cur_races AS (SELECT * FROM p_races WHERE file_date = (SELECT max(file_date) FROM races)),
cur_constructors AS (SELECT * FROM p_constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
cur_drivers AS (SELECT * FROM p_drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
asof_races AS (
  SELECT d.file_date AS as_of, max(x.file_date) AS snap FROM deliveries d
  JOIN (SELECT DISTINCT file_date FROM races) x ON x.file_date <= d.file_date GROUP BY 1
),
asof_circuits AS (
  SELECT d.file_date AS as_of, max(x.file_date) AS snap FROM deliveries d
  JOIN (SELECT DISTINCT file_date FROM circuits) x ON x.file_date <= d.file_date GROUP BY 1
),
asof_drivers AS (
  SELECT d.file_date AS as_of, max(x.file_date) AS snap FROM deliveries d
  JOIN (SELECT DISTINCT file_date FROM drivers) x ON x.file_date <= d.file_date GROUP BY 1
),
asof_constructors AS (
  SELECT d.file_date AS as_of, max(x.file_date) AS snap FROM deliveries d
  JOIN (SELECT DISTINCT file_date FROM constructors) x ON x.file_date <= d.file_date GROUP BY 1
),
v_races AS (SELECT a.as_of, r.* FROM asof_races a JOIN p_races r ON r.file_date = a.snap),
v_circuits AS (SELECT a.as_of, r.* FROM asof_circuits a JOIN p_circuits r ON r.file_date = a.snap),
v_drivers AS (SELECT a.as_of, r.* FROM asof_drivers a JOIN p_drivers r ON r.file_date = a.snap),
v_constructors AS (SELECT a.as_of, r.* FROM asof_constructors a JOIN p_constructors r ON r.file_date = a.snap),
final_race_results AS (
  SELECT b.file_date, b.race_id, r.race_year, r.name AS race_name, r.date AS race_date,
         c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, t.name AS team, b.grid, b.fastest_lap, r.time AS race_time,
         b.points, b.position, b.driver_id
  FROM results_batch b
  JOIN v_races r ON r.race_id = b.race_id AND r.as_of = b.file_date
  JOIN v_circuits c ON c.circuit_id = r.circuit_id AND c.as_of = b.file_date
  JOIN v_drivers d ON d.driver_id = b.driver_id AND d.as_of = b.file_date
  JOIN v_constructors t ON t.constructor_id = b.constructor_id AND t.as_of = b.file_date
  QUALIFY row_number() OVER (PARTITION BY b.race_id, b.driver_id ORDER BY b.file_date DESC) = 1
),
scored_batch AS (
  SELECT b.file_date, r.race_year, t.name AS team_name, b.driver_id, d.name AS driver_name, b.race_id,
         b.position, b.points, 11 - b.position AS calculated_points
  FROM results_batch b
  JOIN v_drivers d ON d.driver_id = b.driver_id AND d.as_of = b.file_date
  JOIN v_constructors t ON t.constructor_id = b.constructor_id AND t.as_of = b.file_date
  JOIN v_races r ON r.race_id = b.race_id AND r.as_of = b.file_date
  WHERE b.position BETWEEN 1 AND 10
),
final_calculated AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, f.points,
         l.calculated_points, l.loads
  FROM (SELECT * FROM scored_batch QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1) f
  JOIN (SELECT *, count(*) OVER (PARTITION BY driver_id, race_id) AS loads FROM scored_batch
        QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1) l
  USING (driver_id, race_id)
)
"""


def history_sql(body: str, extra_views: str = "") -> str:
    """A complete DuckDB statement: the history views, optional extra views, then ``body``."""
    views = HISTORY_SQL_VIEWS.strip()
    if extra_views.strip():
        views += ",\n" + extra_views.strip()
    return f"WITH {views}\n{body.strip()}"


CURRENT_RESULTS_SQL = history_sql(f"""
SELECT result_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points,
       laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed, race_id, data_source,
       file_date, {FIXED_LOAD_TIME_SQL} AS ingestion_date
FROM cur_results
""")

_LINEAGE_SQL = f"data_source, file_date, {FIXED_LOAD_TIME_SQL} AS ingestion_date"

CURRENT_PIT_STOPS_SQL = history_sql(f"""
SELECT race_id, driver_id, stop, lap, time, duration, milliseconds, {_LINEAGE_SQL} FROM cur_pit_stops
""")

CURRENT_LAP_TIMES_SQL = history_sql(f"""
SELECT race_id, driver_id, lap, time, position, milliseconds, {_LINEAGE_SQL} FROM cur_lap_times
""")

CURRENT_QUALIFYING_SQL = history_sql(f"""
SELECT qualifying_id, race_id, driver_id, constructor_id, number, position, q1, q2, q3, {_LINEAGE_SQL}
FROM cur_qualifying
""")

LATEST_CIRCUITS_SQL = history_sql(f"""
SELECT circuit_id, circuit_ref, name, location, country, latitude, longitude, altitude, {_LINEAGE_SQL}
FROM cur_circuits
""")

LATEST_RACES_SQL = history_sql(f"""
SELECT race_id, race_year, round, circuit_id, name, date, time, {_LINEAGE_SQL}, race_timestamp FROM cur_races
""")

LATEST_CONSTRUCTORS_SQL = history_sql(f"""
SELECT constructor_id, constructor_ref, name, nationality, {_LINEAGE_SQL} FROM cur_constructors
""")

LATEST_DRIVERS_SQL = history_sql(f"""
SELECT driver_id, driver_ref, number, code, name, dob, nationality, {_LINEAGE_SQL} FROM cur_drivers
""")

# Row counts of the twelve stored tables after every delivery was loaded in order.
TABLE_COUNTS_SQL = history_sql("""
SELECT 'circuits' AS table_name, count(*) AS rows FROM cur_circuits
UNION ALL SELECT 'races', count(*) FROM cur_races
UNION ALL SELECT 'constructors', count(*) FROM cur_constructors
UNION ALL SELECT 'drivers', count(*) FROM cur_drivers
UNION ALL SELECT 'results', count(*) FROM cur_results
UNION ALL SELECT 'pit_stops', count(*) FROM cur_pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM cur_lap_times
UNION ALL SELECT 'qualifying', count(*) FROM cur_qualifying
UNION ALL SELECT 'race_results', count(*) FROM final_race_results
UNION ALL SELECT 'driver_standings', count(*) FROM
  (SELECT DISTINCT race_year, driver_name, driver_nationality FROM final_race_results)
UNION ALL SELECT 'constructor_standings', count(*) FROM (SELECT DISTINCT race_year, team FROM final_race_results)
UNION ALL SELECT 'calculated_race_results', count(*) FROM final_calculated
""")

# Per-feed counts of loading the first delivery (which carries every feed).
FIRST_DELIVERY_COUNTS_SQL = history_sql("""
SELECT feed, rows_read, rows_loaded, rows_quarantined FROM (
  SELECT 1 AS o, 'circuits' AS feed, count(*) AS rows_read, count(DISTINCT circuitId) AS rows_loaded,
         CAST(0 AS BIGINT) AS rows_quarantined FROM circuits WHERE file_date = (SELECT min(file_date) FROM deliveries)
  UNION ALL SELECT 2, 'races', count(*), count(DISTINCT raceId), 0 FROM races
    WHERE file_date = (SELECT min(file_date) FROM deliveries)
  UNION ALL SELECT 3, 'constructors', count(*), count(DISTINCT constructorId), 0 FROM constructors
    WHERE file_date = (SELECT min(file_date) FROM deliveries)
  UNION ALL SELECT 4, 'drivers', count(*), count(DISTINCT driverId), 0 FROM drivers
    WHERE file_date = (SELECT min(file_date) FROM deliveries)
  UNION ALL SELECT 5, 'results', count(*), count(DISTINCT (raceId, driverId)) FILTER (WHERE raceId IS NOT NULL AND driverId IS NOT NULL),
    count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL) FROM results
    WHERE file_date = (SELECT min(file_date) FROM deliveries)
  UNION ALL SELECT 6, 'pit_stops', count(*),
    count(DISTINCT (raceId, driverId, stop)) FILTER (WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND NULLIF(stop, '\\N') IS NOT NULL),
    count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR NULLIF(stop, '\\N') IS NULL) FROM pit_stops
    WHERE file_date = (SELECT min(file_date) FROM deliveries)
  UNION ALL SELECT 7, 'lap_times', count(*),
    count(DISTINCT (raceId, driverId, lap)) FILTER (WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL),
    count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL) FROM lap_times
    WHERE file_date = (SELECT min(file_date) FROM deliveries)
  UNION ALL SELECT 8, 'qualifying', count(*),
    count(DISTINCT (qualifyId, raceId)) FILTER (WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL),
    count(*) FILTER (WHERE qualifyId IS NULL OR raceId IS NULL) FROM qualifying
    WHERE file_date = (SELECT min(file_date) FROM deliveries))
ORDER BY o
""")

# Processed results after removing the races named by the newest delivery with result rows.
DROP_NEWEST_DELIVERY_RACES_SQL = history_sql(f"""
SELECT result_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points,
       laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed, race_id, {_LINEAGE_SQL}
FROM cur_results
WHERE race_id NOT IN (SELECT raceId FROM results WHERE raceId IS NOT NULL
                      AND file_date = (SELECT max(file_date) FROM results))
""")
