"""The presentation layer: the wide race report, season standings and era-neutral scores.

Each report has a pure form (DataFrames in, DataFrame out) used three ways: per delivery by the
incremental jobs in :mod:`pitwall.plans.warehouse`, over the whole history in one pass by the
``*_history`` functions here, and as a from-scratch rebuild over the current processed tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators.ranking import points_then_wins, standing_rank
from pitwall.operators.versions import first_per_key
from pitwall.plans.conform import load_time_literal
from pitwall.plans.history import (
    FIXED_LOAD_TIME_SQL,
    current_table,
    delivery_versions,
    history_sql,
    snapshot_dates,
)
from pitwall.plans.conform import conform
from pitwall.sources.readers import FeedStore

RACE_RESULTS_COLUMNS = [
    "file_date", "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
    "position", "created_date",
]

CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "created_date", "updated_date",
]

# Finishing places that score in the era-neutral table: 1..10 score 10..1.
SCORED_PLACES = 10


def _snap(name: str, versioned: bool) -> list[str]:
    """Join column naming the snapshot of dimension ``name`` a versioned result row belongs to."""
    return [f"{name}_date"] if versioned else []


def _dated(name: str, versioned: bool) -> list:
    return [F.col("file_date").alias(f"{name}_date")] if versioned else []


def wide_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    created: _dt.datetime | None = None,
    versioned: bool = False,
) -> DataFrame:
    """One wide row per result with race, circuit, driver and team attributes.

    Inner joins on the four ids: a result missing any dimension row is dropped. ``race_time`` is
    the race's start time, not the driver's. With ``versioned``, the dimensions hold every
    delivered snapshot and each result carries ``<dimension>_date`` columns naming the snapshot
    loaded with its delivery (see :func:`pitwall.plans.history.snapshot_dates`).
    """
    v = versioned
    res = results.select(
        "file_date", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", "points", "position",
        *[f"{n}_date" for n in ("races", "circuits", "drivers", "constructors") if v],
    )
    r = races.select(
        "race_id", "circuit_id", "race_year", F.col("name").alias("race_name"),
        F.col("date").alias("race_date"), F.col("time").alias("race_time"), *_dated("races", v),
    )
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *_dated("circuits", v))
    d = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"), *_dated("drivers", v),
    )
    t = constructors.select("constructor_id", F.col("name").alias("team"), *_dated("constructors", v))
    out = (
        res.join(r, ["race_id", *_snap("races", v)])
        .join(c, ["circuit_id", *_snap("circuits", v)])
        .join(d, ["driver_id", *_snap("drivers", v)])
        .join(t, ["constructor_id", *_snap("constructors", v)])
    )
    cols = [c for c in RACE_RESULTS_COLUMNS if c != "created_date"]
    return out.select(*cols, load_time_literal(created).alias("created_date"), "driver_id")


def scored_results(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    versioned: bool = False,
) -> DataFrame:
    """Top-ten finishes with their era-neutral score (11 minus place), joined by id to drivers,
    teams and races (circuits take no part). Unclassified results (NULL place) never score."""
    v = versioned
    res = results.where(F.col("position").between(1, SCORED_PLACES)).select(
        "file_date", "race_id", "driver_id", "constructor_id", "position", "points",
        *[f"{n}_date" for n in ("races", "drivers", "constructors") if v],
    )
    out = (
        res.join(drivers.select("driver_id", F.col("name").alias("driver_name"), *_dated("drivers", v)),
                 ["driver_id", *_snap("drivers", v)])
        .join(constructors.select("constructor_id", F.col("name").alias("team_name"),
                                  *_dated("constructors", v)),
              ["constructor_id", *_snap("constructors", v)])
        .join(races.select("race_id", "race_year", *_dated("races", v)), ["race_id", *_snap("races", v)])
    )
    return out.select(
        "file_date", "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
        position_score(F.col("position"), SCORED_PLACES).alias("calculated_points"),
    )


def name_delivery_scores(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame, file_date: str,
    view: str = "race_result_updated",
) -> DataFrame:
    """Name one delivery's top-ten finishes as a session view for SQL; naming it again replaces it.

    Takes processed tables, stored or computed. The date is compared as a value.
    """
    batch = results.where(F.col("file_date") == F.lit(file_date))
    scored = scored_results(batch, races, drivers, constructors)
    scored.select(*[c for c in CALCULATED_COLUMNS if c not in ("created_date", "updated_date")]).createOrReplaceTempView(view)
    return results.sparkSession.table(view)


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per (season, driver name, nationality): points, wins and rank."""
    totals = race_results.groupBy("race_year", "driver_name", "driver_nationality").agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return totals.withColumn("rank", standing_rank(["race_year"], points_then_wins()))


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Season standings per (season, team) over all the team's cars."""
    totals = race_results.groupBy("team", "race_year").agg(
        F.count_if(F.col("position") == 1).alias("wins"),
        F.sum("points").alias("total_points"),
    )
    return totals.withColumn("rank", standing_rank(["race_year"], points_then_wins())).select(
        "team", "race_year", "wins", "total_points", "rank"
    )


def _versioned_inputs(spark: SparkSession, store: FeedStore, names, load_time) -> tuple[DataFrame, dict]:
    """Every delivery's result rows tagged with the snapshot dates loaded with them, and every
    delivered snapshot of the named dimensions.

    Only deliveries that carry result rows produce report rows, so the mapping is built for those
    dates alone; it is one row per delivery and joins the results as a broadcast.
    """
    deliveries = store.read_raw(spark, "results").select("file_date").distinct()
    mapping = snapshot_dates(spark, store, deliveries, names)
    batch = delivery_versions(spark, store, "results", load_time).join(mapping, "file_date")
    dims = {n: conform(store.read(spark, n), n, load_time=load_time) for n in names}
    return batch, dims


def delivered_race_results(spark: SparkSession, store: FeedStore, load_time: _dt.datetime | None = None) -> DataFrame:
    """The rows every delivery brings to the race report, with the snapshots loaded at that time."""
    batch, dims = _versioned_inputs(spark, store, ["races", "circuits", "drivers", "constructors"], load_time)
    return wide_results(batch, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], load_time, versioned=True)


def race_results_history(
    spark: SparkSession, store: FeedStore, load_time: _dt.datetime | None = None, with_key: bool = False
) -> DataFrame:
    """The race report after refreshing it for every delivery in date order, in one pass.

    Every delivery's result rows join the dimension snapshots loaded with that delivery; for
    each race and driver the newest delivery whose row survived the joins wins. Attributes stay
    as of each row's last load.
    """
    latest = first_per_key(delivered_race_results(spark, store, load_time), ["race_id", "driver_id"], [F.col("file_date").desc()])
    return latest.select(*RACE_RESULTS_COLUMNS, *(["driver_id"] if with_key else []))


def calculated_race_results_history(
    spark: SparkSession, store: FeedStore, load_time: _dt.datetime | None = None, with_origin: bool = False
) -> DataFrame:
    """The era-neutral scores after merging every delivery in date order, in one pass.

    A pair's first scored delivery fixes season, team, driver name and awarded points; its
    last scored delivery sets place and score. ``updated_date`` is set only for pairs matched
    again after their insert. A driver later demoted out of the top ten keeps the old row.
    """
    batch, dims = _versioned_inputs(spark, store, ["races", "drivers", "constructors"], load_time)
    scored = scored_results(batch, dims["races"], dims["drivers"], dims["constructors"], versioned=True)
    first = F.struct("race_year", "team_name", "driver_name", "points", "file_date")
    last = F.struct("position", "calculated_points")
    folded = scored.groupBy("driver_id", "race_id").agg(
        F.min_by(first, "file_date").alias("first"),
        F.max_by(last, "file_date").alias("last"),
        F.count(F.lit(1)).alias("loads"),
    )
    stamp = load_time_literal(load_time)
    return folded.select(
        "first.race_year", "first.team_name", "driver_id", "first.driver_name", "race_id",
        "last.position", "first.points", "last.calculated_points",
        stamp.alias("created_date"),
        F.when(F.col("loads") > 1, stamp).alias("updated_date"),
        *([F.col("first.file_date").alias("created_by")] if with_origin else []),
    )


def rebuild_race_results(spark: SparkSession, store: FeedStore, load_time: _dt.datetime | None = None) -> DataFrame:
    """The race report rebuilt from the current processed tables (latest attributes)."""
    t = {n: current_table(spark, store, n, load_time) for n in ["results", "races", "circuits", "drivers", "constructors"]}
    wide = wide_results(t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"], load_time)
    return wide.select(*RACE_RESULTS_COLUMNS)


def rebuild_calculated_race_results(
    spark: SparkSession, store: FeedStore, load_time: _dt.datetime | None = None
) -> DataFrame:
    """The scores rebuilt in one pass from the current processed tables; repairs stale points and
    rows of drivers demoted out of the top ten."""
    t = {n: current_table(spark, store, n, load_time) for n in ["results", "races", "drivers", "constructors"]}
    scored = scored_results(t["results"], t["races"], t["drivers"], t["constructors"])
    stamp = load_time_literal(load_time)
    return scored.select(
        *[c for c in CALCULATED_COLUMNS if c not in ("created_date", "updated_date")],
        stamp.alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date"),
    )


def rows_per_race(table: DataFrame) -> DataFrame:
    """Load audit: rows per race, highest race id first."""
    return table.groupBy("race_id").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("race_id").desc())


def race_classification(race_results: DataFrame, season: int, race_name: str) -> DataFrame:
    """The report rows of one named race in one season (exact name match)."""
    cols = [c for c in RACE_RESULTS_COLUMNS if c != "created_date"]
    return race_results.where((F.col("race_year") == season) & (F.col("race_name") == race_name)).select(*cols)


# Reference SQL (DuckDB) stating each report over the raw feed views; see history.history_sql.

RACE_RESULTS_SQL = history_sql(f"""
SELECT file_date, race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position,
       {FIXED_LOAD_TIME_SQL} AS created_date
FROM final_race_results
""")

DRIVER_STANDINGS_SQL = history_sql("""
SELECT race_year, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM (SELECT race_year, driver_name, driver_nationality, CAST(sum(points) AS BIGINT) AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM final_race_results GROUP BY ALL)
""")

CONSTRUCTOR_STANDINGS_SQL = history_sql("""
SELECT team, race_year, wins, total_points,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM (SELECT team, race_year, count(*) FILTER (WHERE position = 1) AS wins,
             CAST(sum(points) AS BIGINT) AS total_points
      FROM final_race_results GROUP BY ALL)
""")

CALCULATED_RACE_RESULTS_SQL = history_sql(f"""
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points,
       {FIXED_LOAD_TIME_SQL} AS created_date,
       CASE WHEN loads > 1 THEN {FIXED_LOAD_TIME_SQL} END AS updated_date
FROM final_calculated
""")

REBUILD_CALCULATED_RACE_RESULTS_SQL = history_sql(f"""
SELECT r.race_year, t.name AS team_name, b.driver_id, d.name AS driver_name, b.race_id, b.position, b.points,
       11 - b.position AS calculated_points, {FIXED_LOAD_TIME_SQL} AS created_date,
       CAST(NULL AS TIMESTAMP) AS updated_date
FROM cur_results b
JOIN cur_drivers d ON d.driver_id = b.driver_id
JOIN cur_constructors t ON t.constructor_id = b.constructor_id
JOIN cur_races r ON r.race_id = b.race_id
WHERE b.position BETWEEN 1 AND 10
""")

REBUILD_RACE_RESULTS_SQL = history_sql(f"""
SELECT b.file_date, b.race_id, r.race_year, r.name AS race_name, r.date AS race_date,
       c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
       d.nationality AS driver_nationality, t.name AS team, b.grid, b.fastest_lap, r.time AS race_time,
       b.points, b.position, {FIXED_LOAD_TIME_SQL} AS created_date
FROM cur_results b
JOIN cur_races r ON r.race_id = b.race_id
JOIN cur_circuits c ON c.circuit_id = r.circuit_id
JOIN cur_drivers d ON d.driver_id = b.driver_id
JOIN cur_constructors t ON t.constructor_id = b.constructor_id
""")

ROWS_PER_RACE_SQL = history_sql("""
SELECT race_id, count(*) AS rows FROM cur_results GROUP BY race_id ORDER BY race_id DESC
""")

ROWS_PER_RACE_QUALIFYING_SQL = history_sql("""
SELECT race_id, count(*) AS rows FROM cur_qualifying GROUP BY race_id ORDER BY race_id DESC
""")


def race_classification_sql(season: int, race_name: str) -> str:
    """Reference SQL for :func:`race_classification` with its parameters bound."""
    quoted = race_name.replace("'", "''")
    return history_sql(f"""
SELECT file_date, race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position
FROM final_race_results WHERE race_year = {int(season)} AND race_name = '{quoted}'
""")
