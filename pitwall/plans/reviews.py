"""Reviews around a load: what would stop it, what it changed, and where stored scores drifted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import is_fractional
from pitwall.operators.ranking import points_then_wins, standing_rank
from pitwall.operators.versions import latest_version
from pitwall.plans.conform import conform
from pitwall.plans.history import FACT_KEYS, any_null, history_sql
from pitwall.sources.feeds import FEEDS, feed
from pitwall.sources.readers import FeedStore

#: Two rows of one of these feeds may differ under one key: the load keeps the lowest result id.
RESOLVED_FEEDS = ("results",)
SCORE_COLUMNS = ("calculated_points", "driver_name", "points", "position", "race_year", "team_name")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---- before a load ---------------------------------------------------------------------------

def conflicting_rows(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Rows whose key has differing rows in the same delivery, with key and row as JSON.

    The smallest and largest row of a key differ exactly if any two do, so a key needs no list of
    its rows however often it repeats.
    """
    frames = []
    for name in FEEDS:
        fd = feed(name)
        keys = [*fd.raw_key, "file_date"]
        rows = store.read(spark, name).where(~any_null(fd.raw_key))
        whole = F.struct(*fd.field_names)
        differing = rows.groupBy(*keys).agg(F.min(whole).alias("a"), F.max(whole).alias("b")).where(~F.col("a").eqNullSafe(F.col("b")))
        frames.append(rows.join(differing.select(*keys), keys, "left_semi").select(
            F.lit(name).alias("feed"), "file_date", F.to_json(F.struct(*fd.raw_key)).alias("key"), F.to_json(whole).alias("row")))
    return _union_all(frames)


def delivery_preflight(spark: SparkSession, store: FeedStore, conflicts: DataFrame) -> DataFrame:
    """Whether each feed of each delivery is absent, blocked by contradicting rows, or ready.

    ``conflicts`` are the rows of :func:`conflicting_rows`, usually read from where they were written.
    """
    counts = _union_all([
        store.read(spark, n).groupBy("file_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(any_null(feed(n).raw_key)).alias("null_keys")
        ).withColumn("feed", F.lit(n))
        for n in FEEDS
    ])
    expected = store.deliveries(spark).select("file_date", F.explode(F.array(*[F.lit(n) for n in FEEDS])).alias("feed"))
    blocked = conflicts.groupBy("file_date", "feed").agg(F.countDistinct("key").alias("conflicting_keys"))
    found = expected.join(counts, ["file_date", "feed"], "left").join(blocked, ["file_date", "feed"], "left")
    found = found.na.fill(0, ["rows", "null_keys", "conflicting_keys"])
    status = (F.when(F.col("rows") == 0, "absent")
              .when((F.col("conflicting_keys") > 0) & ~F.col("feed").isin(*RESOLVED_FEEDS), "blocked").otherwise("ready"))
    return found.select("file_date", "feed", "rows", "null_keys", "conflicting_keys", status.alias("status"))


# ---- after a load ----------------------------------------------------------------------------

def standings_change_log(report_rows: DataFrame) -> DataFrame:
    """Per delivery, the standings rows that appeared, disappeared or changed points, wins or rank.

    ``report_rows`` holds the race report's rows of every delivery. A row counts from its delivery
    until the next one that carries the same race and driver, so each delivery adds and takes away
    points; running totals of those changes are the standings after each delivery, with no
    delivery's standings recomputed from the results. Ranks compare a season's drivers at every
    delivery that touched the season.
    """
    who = ["race_year", "driver_name", "driver_nationality"]
    sums = ["entries", "points", "counted", "wins"]
    until = F.lead("file_date").over(Window.partitionBy("race_id", "driver_id").orderBy("file_date"))
    steps = report_rows.withColumn("until", until).select(
        *who, "position", "points",
        F.explode(F.array(F.struct(F.col("file_date"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("file_date"), F.lit(-1).alias("sign")))).alias("step"),
    ).where("step.file_date is not null")
    sign = F.col("step.sign")
    changes = steps.groupBy(*who, F.col("step.file_date").alias("file_date")).agg(
        F.sum(sign).alias("entries"),
        F.sum(sign * F.coalesce("points", F.lit(0))).alias("points"),
        F.sum(sign * F.col("points").isNotNull().cast("int")).alias("counted"),
        F.sum(sign * F.coalesce(F.col("position") == 1, F.lit(False)).cast("int")).alias("wins"),
    )
    # One row per season with its deliveries, so that the join below meets one row a season.
    days = changes.groupBy(F.col("race_year").alias("season")).agg(F.collect_set("file_date").alias("days"))
    drivers = changes.groupBy(*who).agg(F.min("file_date").alias("since"))
    quiet = drivers.join(days, F.col("race_year").eqNullSafe(F.col("season"))).select(
        *who, F.explode(F.filter("days", lambda d: d >= F.col("since"))).alias("file_date"), *[F.lit(0).cast("long").alias(c) for c in sums])
    every = changes.unionByName(quiet).groupBy(*who, "file_date").agg(*[F.sum(c).alias(c) for c in sums])
    line = Window.partitionBy(*who).orderBy("file_date")
    totals = every.select(*who, "file_date", *[F.sum(c).over(line).alias(c) for c in sums])
    standing = totals.select(
        *who, "file_date", (F.col("entries") > 0).alias("listed"),
        F.when(F.col("counted") > 0, F.col("points")).alias("total_points"), "wins",
    ).withColumn("rank", standing_rank(["race_year", "file_date", "listed"], points_then_wins()))
    new = F.when(F.col("listed"), F.struct("total_points", "wins", "rank"))
    compared = standing.select(*who, "file_date", new.alias("new")).withColumn("old", F.lag("new").over(line))
    return compared.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "file_date", *who, F.col("old.total_points").alias("old_points"), F.col("new.total_points").alias("new_points"),
        F.col("old.wins").alias("old_wins"), F.col("new.wins").alias("new_wins"),
        F.col("old.rank").alias("old_rank"), F.col("new.rank").alias("new_rank"))


def scores_drift(merged: DataFrame, current: DataFrame) -> DataFrame:
    """Score rows that differ between the merged table and one rebuilt from today's results.

    ``surplus`` rows are only in the merged table, ``missing`` rows only in the rebuilt one, and
    ``stale`` rows differ in the columns named.
    """
    keys = ["driver_id", "race_id"]
    a = merged.select(*keys, F.struct(*SCORE_COLUMNS).alias("a"))
    b = current.select(*keys, F.struct(*SCORE_COLUMNS).alias("b"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in SCORE_COLUMNS]))
    kind = F.when(F.col("b").isNull(), "surplus").when(F.col("a").isNull(), "missing").otherwise("stale")
    return a.join(b, keys, "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).select(
        *keys, kind.alias("kind"),
        F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.array_join(changed, ",")).alias("changed_columns"),
        F.col("a.calculated_points").alias("merged_score"), F.col("b.calculated_points").alias("current_score"))


def lost_points_by_delivery(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Per delivery with results: points values that are stored as NULL for being fractional."""
    rows = store.read(spark, "results").where(~any_null(feed("results").raw_key))
    return rows.groupBy("file_date").agg(F.count_if(is_fractional("points")).alias("points_lost"))


def fractional_points_report(spark: SparkSession, store: FeedStore, races: DataFrame) -> DataFrame:
    """Per season and driver with fractional points: points awarded and stored, and both ranks."""
    awarded = conform(store.read(spark, "results"), "results", extra=[F.col("points").alias("awarded")])
    final = latest_version(awarded.where(~any_null(FACT_KEYS["results"])), FACT_KEYS["results"], [F.col("result_id")])
    rows = final.select("race_id", "driver_id", "awarded").join(races.select("race_id", "race_year"), "race_id")
    lost = is_fractional("awarded")
    totals = rows.groupBy("race_year", "driver_id").agg(
        F.count_if(lost).alias("races_hit"),
        F.coalesce(F.sum("awarded"), F.lit(0.0)).alias("awarded_points"),
        F.coalesce(F.sum(F.when(~lost, F.col("awarded"))), F.lit(0.0)).cast("long").alias("stored_points"),
    )
    ranked = totals.select(
        "*", standing_rank(["race_year"], [F.col("awarded_points").desc()]).alias("awarded_rank"),
        standing_rank(["race_year"], [F.col("stored_points").desc()]).alias("stored_rank"))
    return ranked.where("races_hit > 0")


# Reference SQL (DuckDB) over the raw feed views.
STANDINGS_CHANGE_LOG_SQL = history_sql("""
SELECT coalesce(n.file_date, o.next_date) AS file_date, coalesce(n.race_year, o.race_year) AS race_year,
       coalesce(n.driver_name, o.driver_name) AS driver_name,
       coalesce(n.driver_nationality, o.driver_nationality) AS driver_nationality,
       o.points AS old_points, n.points AS new_points, o.wins AS old_wins, n.wins AS new_wins,
       o.rank AS old_rank, n.rank AS new_rank
FROM standings n
FULL JOIN (SELECT * FROM standings WHERE next_date IS NOT NULL) o
  ON o.next_date = n.file_date AND o.race_year = n.race_year AND o.driver_name IS NOT DISTINCT FROM n.driver_name
     AND o.driver_nationality IS NOT DISTINCT FROM n.driver_nationality
WHERE o.points IS DISTINCT FROM n.points OR o.wins IS DISTINCT FROM n.wins OR o.rank IS DISTINCT FROM n.rank
""", """
report_rows AS (
  SELECT b.file_date, b.race_id, b.driver_id, r.race_year, d.name AS driver_name,
         d.nationality AS driver_nationality, b.points, b.position
  FROM results_batch b
  JOIN v_races r ON r.race_id = b.race_id AND r.as_of = b.file_date
  JOIN v_circuits c ON c.circuit_id = r.circuit_id AND c.as_of = b.file_date
  JOIN v_drivers d ON d.driver_id = b.driver_id AND d.as_of = b.file_date
  JOIN v_constructors t ON t.constructor_id = b.constructor_id AND t.as_of = b.file_date
),
result_days AS (
  SELECT file_date AS day, lead(file_date) OVER (ORDER BY file_date) AS next_date
  FROM (SELECT DISTINCT file_date FROM results)
),
standings AS (
  SELECT *, CAST(rank() OVER (PARTITION BY file_date, race_year ORDER BY points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
  FROM (SELECT day AS file_date, next_date, race_year, driver_name, driver_nationality,
               CAST(sum(points) AS BIGINT) AS points, count(*) FILTER (WHERE position = 1) AS wins
        FROM (SELECT * FROM result_days JOIN report_rows w ON w.file_date <= day
              QUALIFY row_number() OVER (PARTITION BY day, race_id, driver_id ORDER BY w.file_date DESC) = 1)
        GROUP BY ALL)
)
""")

SCORES_DRIFT_SQL = history_sql("""
SELECT driver_id, race_id, CASE WHEN c.race_id IS NULL THEN 'surplus' WHEN m.race_id IS NULL THEN 'missing' ELSE 'stale' END AS kind,
       CASE WHEN c.race_id IS NOT NULL AND m.race_id IS NOT NULL THEN concat_ws(',',
         CASE WHEN m.calculated_points IS DISTINCT FROM c.calculated_points THEN 'calculated_points' END,
         CASE WHEN m.driver_name IS DISTINCT FROM c.driver_name THEN 'driver_name' END,
         CASE WHEN m.points IS DISTINCT FROM c.points THEN 'points' END,
         CASE WHEN m.position IS DISTINCT FROM c.position THEN 'position' END,
         CASE WHEN m.race_year IS DISTINCT FROM c.race_year THEN 'race_year' END,
         CASE WHEN m.team_name IS DISTINCT FROM c.team_name THEN 'team_name' END) END AS changed_columns,
       m.calculated_points AS merged_score, c.calculated_points AS current_score
FROM final_calculated m FULL JOIN current_scores c USING (driver_id, race_id)
WHERE (m.race_year, m.team_name, m.driver_name, m.position, m.points, m.calculated_points)
      IS DISTINCT FROM (c.race_year, c.team_name, c.driver_name, c.position, c.points, c.calculated_points)
""", """
current_scores AS (
  SELECT r.race_year, t.name AS team_name, b.driver_id, d.name AS driver_name, b.race_id, b.position, b.points,
         11 - b.position AS calculated_points
  FROM cur_results b JOIN cur_drivers d ON d.driver_id = b.driver_id
  JOIN cur_constructors t ON t.constructor_id = b.constructor_id JOIN cur_races r ON r.race_id = b.race_id
  WHERE b.position BETWEEN 1 AND 10
)
""")

FRACTIONAL_POINTS_SQL = history_sql("""
SELECT * FROM (
  SELECT race_year, driver_id, races_hit, awarded_points, stored_points,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY awarded_points DESC) AS INTEGER) AS awarded_rank,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY stored_points DESC) AS INTEGER) AS stored_rank
  FROM (SELECT r.race_year, x.driverId AS driver_id, count(*) FILTER (WHERE x.points <> floor(x.points)) AS races_hit,
               coalesce(sum(x.points), 0) AS awarded_points,
               CAST(coalesce(sum(x.points) FILTER (WHERE x.points = floor(x.points)), 0) AS BIGINT) AS stored_points
        FROM cur_results b JOIN cur_races r USING (race_id)
        JOIN (SELECT DISTINCT raceId, driverId, resultId, file_date, points FROM results) x
          ON x.raceId = b.race_id AND x.driverId = b.driver_id AND x.resultId = b.result_id AND x.file_date = b.file_date
        GROUP BY ALL))
WHERE races_hit > 0
""")
