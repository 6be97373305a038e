"""Load audits and data-quality reports over the deliveries and the processed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import is_fractional
from pitwall.operators.versions import first_per_key
from pitwall.plans.history import any_null, history_sql
from pitwall.sources.feeds import DIMENSION_FEEDS, FACT_FEEDS, FEEDS, feed
from pitwall.sources.readers import FeedStore

QUARANTINE_REASONS = ("null_key", "unknown_race", "unknown_driver", "unknown_constructor", "fractional_points")
PROFILED_RESULT_COLUMNS = ("grid", "position", "position_order", "points", "laps", "milliseconds", "fastest_lap", "rank")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _known(dimension: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Distinct (id, delivery) pairs of a dimension, with a ``flag`` column set to true."""
    return dimension.select(F.col(id_col).alias(f"{flag}_id"), F.col("file_date").alias(f"{flag}_date")).distinct(
    ).withColumn(flag, F.lit(True))


def _flag_known(rows: DataFrame, known: DataFrame, id_col: str, flag: str) -> DataFrame:
    on = (F.col(id_col) == F.col(f"{flag}_id")) & (F.col("file_date") == F.col(f"{flag}_date"))
    return rows.join(known, on, "left").drop(f"{flag}_id", f"{flag}_date")


def quarantined_rows(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Every fact row that cannot be loaded cleanly, once per reason, with the row as JSON.

    Reasons: a NULL key field; a race, driver or team id absent from that delivery's snapshot
    (a NULL team id counts as unknown); fractional points. Exact repeats each count.
    """
    known_race = _known(store.read(spark, "races"), "raceId", "race_ok")
    known_driver = _known(store.read(spark, "drivers"), "driverId", "driver_ok")
    known_team = _known(store.read(spark, "constructors"), "constructorId", "team_ok")
    frames = []
    for name in FACT_FEEDS:
        fd = feed(name)
        flagged = _flag_known(store.read(spark, name), known_race, "raceId", "race_ok")
        flagged = _flag_known(flagged, known_driver, "driverId", "driver_ok")
        checks = [
            (any_null(fd.raw_key), "null_key"),
            (F.col("raceId").isNotNull() & F.col("race_ok").isNull(), "unknown_race"),
            (F.col("driverId").isNotNull() & F.col("driver_ok").isNull(), "unknown_driver"),
        ]
        if "constructorId" in fd.field_names:
            flagged = _flag_known(flagged, known_team, "constructorId", "team_ok")
            checks.append((F.col("team_ok").isNull(), "unknown_constructor"))
        if name == "results":
            checks.append((is_fractional(F.col("points")), "fractional_points"))
        reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())
        frames.append(
            flagged.select(
                F.lit(name).alias("feed"), "file_date", F.explode(reasons).alias("reason"),
                F.to_json(F.struct(*fd.field_names)).alias("row"),
            )
        )
    return _union_all(frames)


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Rows set aside per feed, delivery and reason."""
    return quarantined.groupBy("feed", "file_date", "reason").agg(F.count(F.lit(1)).alias("rows"))


def orphan_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Current results whose race, driver or team is missing from the latest snapshots."""
    flagged = (
        results.select("race_id", "driver_id", "constructor_id", "result_id")
        .join(races.select("race_id", F.lit(True).alias("_r")), "race_id", "left")
        .join(drivers.select("driver_id", F.lit(True).alias("_d")), "driver_id", "left")
        .join(constructors.select("constructor_id", F.lit(True).alias("_c")), "constructor_id", "left")
    )
    out = flagged.select(
        "race_id", "driver_id", "constructor_id", "result_id",
        F.col("_r").isNull().alias("no_race"), F.col("_d").isNull().alias("no_driver"),
        F.col("_c").isNull().alias("no_constructor"),
    )
    return out.where(F.col("no_race") | F.col("no_driver") | F.col("no_constructor"))


def due_dates(races: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each race's due delivery: the earliest delivery dated on or after the race.

    Distinct race dates and delivery dates are both bounded by the calendar, so the single
    ordered window runs over at most one row per day, never over race or fact rows; the result
    joins back to races on the date.
    """
    # A race mark sorts before a delivery mark of the same day, so that delivery counts.
    marks = races.select(F.col("date").alias("day"), F.lit(0).alias("_kind")).distinct().unionByName(
        deliveries.select(F.col("file_date").alias("day"), F.lit(1).alias("_kind"))
    )
    ahead = Window.orderBy("day", "_kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    nxt = F.first(F.when(F.col("_kind") == 1, F.col("day")), ignorenulls=True).over(ahead)
    by_day = marks.withColumn("due_date", nxt).where(F.col("_kind") == 0).select(F.col("day").alias("date"), "due_date")
    return races.select("race_id", "date").join(by_day, "date").select("race_id", "due_date")


def late_rows(spark: SparkSession, store: FeedStore, races: DataFrame) -> DataFrame:
    """Fact rows delivered after their race's due delivery, counted per feed, race and delivery."""
    due = due_dates(races, store.deliveries(spark))
    frames = []
    for name in FACT_FEEDS:
        # Counted before the join, which then takes a row per race and delivery, not one per lap.
        arrived = store.read_raw(spark, name).groupBy(F.col("raceId").alias("race_id"), "file_date").agg(F.count(F.lit(1)).alias("n"))
        late = arrived.join(due, "race_id").where(F.col("file_date") > F.col("due_date"))
        frames.append(
            late.groupBy("race_id", "file_date", "due_date").agg(F.sum("n").alias("rows"))
            .select(F.lit(name).alias("feed"), "race_id", "file_date", "due_date", "rows")
        )
    return _union_all(frames)


def result_corrections(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Results delivered in two or more deliveries: first and final version and whether they differ."""
    rows = store.read(spark, "results").where(~any_null(["raceId", "driverId"]))
    versions = first_per_key(rows, ["raceId", "driverId", "file_date"], [F.col("resultId")])
    v = F.struct("file_date", "position", "positionText", "positionOrder", "points", "resultId")
    agg = versions.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(v, "file_date").alias("a"),
        F.max_by(v, "file_date").alias("b"),
    ).where(F.col("versions") >= 2)
    same = reduce(
        lambda x, y: x & y,
        [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("position", "positionText", "positionOrder", "points")],
    )
    return agg.select(
        "race_id", "driver_id",
        F.col("a.file_date").alias("first_file_date"), F.col("b.file_date").alias("last_file_date"),
        "versions",
        F.col("a.position").alias("first_position"), F.col("b.position").alias("last_position"),
        F.col("a.resultId").alias("first_result_id"), F.col("b.resultId").alias("last_result_id"),
        (~same).alias("changed"),
    )


def dimension_changes(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Attribute changes of each dimension id between consecutive deliveries.

    A lag over each id's deliveries (one row per delivery) compares every field; the changed
    field names are sorted and joined by commas. Values compare as delivered, so a change between
    an empty field and a missing marker counts.
    """
    frames = []
    for name in DIMENSION_FEEDS:
        fd = FEEDS[name]
        id_col = fd.raw_key[0]
        fields = [f for f in fd.field_names if f != id_col]
        w = Window.partitionBy(id_col).orderBy("file_date")
        rows = store.read_raw(spark, name)
        prev = {f: F.lag(f).over(w) for f in fields}
        diff = F.filter(
            F.array(*[F.when(~F.col(f).eqNullSafe(prev[f]), F.lit(f)) for f in fields]), lambda x: x.isNotNull()
        )
        compared = rows.select(
            F.col(id_col).alias("id"), "file_date", F.lag("file_date").over(w).alias("previous_file_date"),
            F.array_join(F.array_sort(diff), ",").alias("changed_fields"),
        )
        frames.append(
            compared.where(F.col("previous_file_date").isNotNull() & (F.col("changed_fields") != ""))
            .select(F.lit(name).alias("table_name"), "id", "file_date", "previous_file_date", "changed_fields")
        )
    return _union_all(frames)


def delivery_audit(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Rows, distinct rows, exact repeats and races covered per feed and delivery."""
    frames = []
    for name in FEEDS:
        raw = store.read_raw(spark, name)
        races = F.countDistinct("raceId") if "raceId" in raw.columns else F.lit(None).cast("bigint")
        different = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
        counts = different.groupBy("file_date").agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), races.alias("races"))
        frames.append(counts.select(
            F.lit(name).alias("feed"), "file_date", "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "races"))
    return _union_all(frames)


def profile(table: DataFrame, columns=PROFILED_RESULT_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of numeric columns.

    One aggregation pass computes every statistic of every column; the wide row is then turned
    into one row per column.
    """
    stats = []
    for c in columns:
        x = F.col(c).cast("double")
        stats += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                  F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = table.agg(*stats)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns
    ])
    return wide.select(F.inline(rows))


def preview(table: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows for a quick look, in no defined order."""
    return table.limit(n)


# Reference SQL (DuckDB) over the raw feed views.
ORPHAN_RESULTS_SQL = history_sql("""
SELECT r.race_id, r.driver_id, r.constructor_id, r.result_id,
       ra.race_id IS NULL AS no_race, d.driver_id IS NULL AS no_driver, c.constructor_id IS NULL AS no_constructor
FROM cur_results r
LEFT JOIN cur_races ra USING (race_id) LEFT JOIN cur_drivers d USING (driver_id)
LEFT JOIN cur_constructors c ON c.constructor_id = r.constructor_id
WHERE ra.race_id IS NULL OR d.driver_id IS NULL OR c.constructor_id IS NULL
""")

LATE_ROWS_REPORT_SQL = history_sql("""
SELECT feed, race_id, file_date, due_date, count(*) AS rows
FROM (SELECT 'results' AS feed, raceId AS race_id, file_date FROM results
      UNION ALL SELECT 'pit_stops', raceId, file_date FROM pit_stops
      UNION ALL SELECT 'lap_times', raceId, file_date FROM lap_times
      UNION ALL SELECT 'qualifying', raceId, file_date FROM qualifying) f
JOIN (SELECT ra.race_id, (SELECT min(file_date) FROM deliveries d WHERE d.file_date >= ra.date) AS due_date
      FROM cur_races ra) due USING (race_id)
WHERE f.file_date > due.due_date
GROUP BY ALL
""")

RESULT_CORRECTIONS_SQL = history_sql("""
SELECT raceId AS race_id, driverId AS driver_id, min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       count(*) AS versions, arg_min(position, file_date) AS first_position, arg_max(position, file_date) AS last_position,
       arg_min(resultId, file_date) AS first_result_id, arg_max(resultId, file_date) AS last_result_id,
       NOT (arg_min(position, file_date) IS NOT DISTINCT FROM arg_max(position, file_date)
            AND arg_min(positionText, file_date) IS NOT DISTINCT FROM arg_max(positionText, file_date)
            AND arg_min(positionOrder, file_date) IS NOT DISTINCT FROM arg_max(positionOrder, file_date)
            AND arg_min(points, file_date) IS NOT DISTINCT FROM arg_max(points, file_date)) AS changed
FROM (SELECT raceId, driverId, file_date, resultId, position, NULLIF(positionText, '\\N') AS positionText,
             positionOrder, points
      FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) = 1)
GROUP BY ALL HAVING count(*) >= 2
""")

DELIVERY_AUDIT_SQL = history_sql("""
SELECT feed, file_date, count(*) AS rows, count(DISTINCT h) AS distinct_rows, count(*) - count(DISTINCT h) AS repeated,
       CASE WHEN feed IN ('circuits', 'constructors', 'drivers') THEN NULL ELSE count(DISTINCT race) END AS races
FROM (SELECT 'circuits' AS feed, file_date, hash(c) AS h, NULL::BIGINT AS race FROM circuits c
      UNION ALL SELECT 'races', file_date, hash(r), raceId FROM races r
      UNION ALL SELECT 'constructors', file_date, hash(t), NULL FROM constructors t
      UNION ALL SELECT 'drivers', file_date, hash(d), NULL FROM drivers d
      UNION ALL SELECT 'results', file_date, hash(x), raceId FROM results x
      UNION ALL SELECT 'pit_stops', file_date, hash(p), raceId FROM pit_stops p
      UNION ALL SELECT 'lap_times', file_date, hash(l), raceId FROM lap_times l
      UNION ALL SELECT 'qualifying', file_date, hash(q), raceId FROM qualifying q)
GROUP BY feed, file_date
""")

PROFILE_RESULTS_SQL = history_sql("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM cur_results"
    for c in PROFILED_RESULT_COLUMNS
))

QUARANTINE_REPORT_SQL = history_sql("""
SELECT feed, file_date, reason, count(*) AS rows FROM (
  SELECT 'results' AS feed, file_date, unnest(list_filter([
      CASE WHEN raceId IS NULL OR driverId IS NULL THEN 'null_key' END,
      CASE WHEN raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM races r WHERE r.raceId = x.raceId AND r.file_date = x.file_date) THEN 'unknown_race' END,
      CASE WHEN driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = x.driverId AND d.file_date = x.file_date) THEN 'unknown_driver' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM constructors c WHERE c.constructorId = x.constructorId AND c.file_date = x.file_date) THEN 'unknown_constructor' END,
      CASE WHEN points <> floor(points) THEN 'fractional_points' END], lambda r: r IS NOT NULL)) AS reason
  FROM results x
  UNION ALL
  SELECT 'qualifying', file_date, unnest(list_filter([
      CASE WHEN qualifyId IS NULL OR raceId IS NULL THEN 'null_key' END,
      CASE WHEN raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM races r WHERE r.raceId = x.raceId AND r.file_date = x.file_date) THEN 'unknown_race' END,
      CASE WHEN driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = x.driverId AND d.file_date = x.file_date) THEN 'unknown_driver' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM constructors c WHERE c.constructorId = x.constructorId AND c.file_date = x.file_date) THEN 'unknown_constructor' END
      ], lambda r: r IS NOT NULL))
  FROM qualifying x
  UNION ALL
  SELECT 'pit_stops', file_date, unnest(list_filter([
      CASE WHEN raceId IS NULL OR driverId IS NULL OR NULLIF(stop, '\\N') IS NULL THEN 'null_key' END,
      CASE WHEN raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM races r WHERE r.raceId = x.raceId AND r.file_date = x.file_date) THEN 'unknown_race' END,
      CASE WHEN driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = x.driverId AND d.file_date = x.file_date) THEN 'unknown_driver' END
      ], lambda r: r IS NOT NULL))
  FROM pit_stops x
  UNION ALL
  SELECT 'lap_times', file_date, unnest(list_filter([
      CASE WHEN raceId IS NULL OR driverId IS NULL OR lap IS NULL THEN 'null_key' END,
      CASE WHEN raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM races r WHERE r.raceId = x.raceId AND r.file_date = x.file_date) THEN 'unknown_race' END,
      CASE WHEN driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = x.driverId AND d.file_date = x.file_date) THEN 'unknown_driver' END
      ], lambda r: r IS NOT NULL))
  FROM lap_times x)
GROUP BY ALL
""")
