"""Season and career analytics over the current results.

Inputs are the processed tables after the last delivery: ``results`` (one row per race and
driver) and the latest ``races`` and ``drivers`` snapshots. Every query aggregates first and
joins small aggregates afterwards; per-group windows run over a driver's or team's season
(rounds), never over all result rows of a season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import standing_rank
from pitwall.plans.history import history_sql

# The points table of the current era, places 1 to 10.
DEFAULT_SCHEME = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def _with_season(results: DataFrame, races: DataFrame, *extra: str) -> DataFrame:
    return results.join(races.select("race_id", "race_year", *extra), "race_id")


def _points0() -> F.Column:
    return F.coalesce(F.col("points"), F.lit(0))


def _progression(results: DataFrame, races: DataFrame, entity: str) -> DataFrame:
    """Cumulative points and wins of every ``entity`` after each round of a season, with standing."""
    rows = _with_season(results, races, "round")
    per_round = rows.groupBy("race_year", "round", entity).agg(
        F.sum(_points0()).alias("pts"),
        F.count_if(F.col("position") == 1).alias("w"),
    )
    rounds = rows.select("race_year", "round").distinct()
    entrants = per_round.groupBy("race_year", entity).agg(F.min("round").alias("first_round"))
    grid = entrants.join(rounds, "race_year").where(F.col("round") >= F.col("first_round")).drop("first_round")
    filled = grid.join(per_round, ["race_year", "round", entity], "left")
    running = Window.partitionBy("race_year", entity).orderBy("round").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = filled.select(
        "race_year", "round", entity,
        F.sum(F.coalesce("pts", F.lit(0))).over(running).cast("bigint").alias("cumulative_points"),
        F.sum(F.coalesce("w", F.lit(0))).over(running).cast("bigint").alias("wins_so_far"),
    )
    return cum.withColumn(
        "standing",
        standing_rank(["race_year", "round"], [F.col("cumulative_points").desc(), F.col("wins_so_far").desc()]),
    )


def season_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    return _progression(results, races, "driver_id")


def title_deciding_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """When each season's title was out of everybody else's reach, and the champion's final lead.

    After the deciding round the champion is ahead of every other driver by more than a win
    (``DEFAULT_SCHEME``) in each race to come, whether or not that race has results yet. Tied drivers are
    all champions. The only driver of a season is champion from its first round on, without a lead.
    """
    standings = season_points_progression(results, races)
    last = standings.groupBy("race_year").agg(
        F.max("round").alias("round"), F.countDistinct("driver_id").alias("drivers"))
    champions = standings.join(last, ["race_year", "round"]).where(F.col("standing") == 1).select(
        "race_year", F.col("driver_id").alias("champion"), F.col("round").alias("last_round"), "drivers")
    own = F.col("driver_id").eqNullSafe(F.col("champion"))
    points = F.col("cumulative_points")
    duel = standings.join(champions, "race_year").groupBy("race_year", "champion", "last_round", "drivers", "round").agg(
        F.coalesce(F.max(F.when(own, points)), F.lit(0)).alias("points"),
        F.max(F.when(~own, points)).alias("raced"),
        F.count_if(~own).alias("others"),
    )
    # A driver yet to start the season stands at 0.
    best_other = F.when(F.col("others") < F.col("drivers") - 1, F.greatest("raced", F.lit(0))).otherwise(F.col("raced"))

    rounds = standings.select("race_year", "round").distinct()
    calendar = races.select("race_year", "race_id", F.col("round").alias("race_round")).distinct()
    to_come = rounds.join(calendar, "race_year").groupBy("race_year", "round").agg(
        F.count_if(F.col("race_round") > F.col("round")).alias("races_left"))
    out_of_reach = F.coalesce(F.col("points") - F.col("best_other") > DEFAULT_SCHEME[0] * F.col("races_left"), F.lit(True))
    final = F.col("round") == F.col("last_round")
    return duel.withColumn("best_other", best_other).join(to_come, ["race_year", "round"]).groupBy("race_year", "champion").agg(
        F.max(F.when(final, F.col("points"))).alias("points"),
        F.max(F.when(final, F.col("points") - F.col("best_other"))).alias("lead"),
        F.min(F.when(out_of_reach, F.col("round"))).alias("decided_round"),
        F.min_by("races_left", F.when(out_of_reach, F.col("round"))).alias("races_left"),
    ).withColumnRenamed("champion", "driver_id")


def constructor_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    return _progression(results.where(F.col("constructor_id").isNotNull()), races, "constructor_id")


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points and first and last season per driver id."""
    rows = results.join(races.select("race_id", "race_year"), "race_id", "left")
    career = rows.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum(_points0()).cast("bigint").alias("points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return career.join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "starts", "wins", "podiums", "points", "first_season", "last_season"
    )


def constructor_season_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_season(results.where(F.col("constructor_id").isNotNull()), races)
    return rows.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.count_if(F.col("position").isNull()).alias("unclassified"),
        F.sum(_points0()).cast("bigint").alias("points"),
    )


def positions_gained(results: DataFrame, races: DataFrame) -> DataFrame:
    """Places gained from grid to finish; pit-lane starts (grid 0) and non-finishers excluded."""
    rows = _with_season(results.where(F.col("position").isNotNull() & (F.col("grid") > 0)), races)
    gained = (F.col("grid") - F.col("position")).alias("gained")
    return rows.select("race_year", "driver_id", gained).groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("gained").cast("bigint").alias("total_gained"),
        F.max("gained").alias("best_gain"),
        F.min("gained").alias("worst_gain"),
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Head-to-head record of team-mates: rows of one race and team joined to each other.

    A team fields two or three cars in a race, so the join on (race, team) yields at most a
    handful of pairs per race; the pairs are the output itself.
    """
    cars = _with_season(results.where(F.col("constructor_id").isNotNull()), races).select(
        "race_id", "race_year", "constructor_id", "driver_id", "position_order"
    )
    a = cars.select("race_id", "race_year", "constructor_id", F.col("driver_id").alias("driver_a"),
                    F.col("position_order").alias("order_a"))
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                    F.col("position_order").alias("order_b"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.countDistinct("race_id").alias("races_together"),
        F.count_if(F.col("order_a") < F.col("order_b")).alias("a_ahead"),
        F.count_if(F.col("order_b") < F.col("order_a")).alias("b_ahead"),
    )


START = "struct<date:string,race_id:bigint>"


def _better(a_len, a_start, b_len, b_start):
    """The longer run, the earlier start on equal length (a run of 0 never wins)."""
    take_b = (b_len > a_len) | ((b_len == a_len) & (b_len > 0) & (b_start < a_start))
    return F.when(take_b, b_len).otherwise(a_len), F.when(take_b, b_start).otherwise(a_start)


def _fold_chunk(acc, c):
    """Fold one chunk summary (in date order) into (best run, run reaching the chunk's end)."""
    all_win = c["n"] == c["wins"]
    carried = acc["run_len"] > 0
    start_here = F.when(carried, acc["run_start"]).otherwise(c["prefix_start"])
    cross_len = acc["run_len"] + F.when(all_win, c["n"]).otherwise(F.coalesce(c["prefix_len"], F.lit(0)))
    best_len, best_start = _better(acc["best_len"], acc["best_start"], cross_len, start_here)
    inner_len = F.when(all_win, F.lit(0)).otherwise(F.coalesce(c["best_len"], F.lit(0)))
    best_len, best_start = _better(best_len, best_start, inner_len, c["best_start"])
    return F.struct(
        best_len.alias("best_len"), best_start.alias("best_start"),
        F.when(all_win, cross_len).otherwise(F.coalesce(c["suffix_len"], F.lit(0))).alias("run_len"),
        F.when(all_win, start_here).otherwise(c["suffix_start"]).alias("run_start"),
    )


def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per winner, the earliest one on ties.

    A driver's races are cut into chunks by the year of the race date (monotone with the race
    order). Within a chunk, gaps-and-islands finds the runs, and each chunk is summarised by
    its length, wins, opening run, closing run and longest inner run. The summaries of one
    driver -- one per year raced -- are then folded in order by a JVM ``aggregate``, joining
    runs across chunk boundaries. No task ever holds all of one driver's results.
    """
    rows = results.join(races.select("race_id", "date"), "race_id").select(
        "driver_id", "race_id", "date", F.substring("date", 1, 4).alias("chunk"),
        F.coalesce(F.col("position") == 1, F.lit(False)).alias("won"),
    )
    in_chunk = Window.partitionBy("driver_id", "chunk").orderBy("date", "race_id")
    by_outcome = Window.partitionBy("driver_id", "chunk", "won").orderBy("date", "race_id")
    numbered = rows.withColumn("rn", F.row_number().over(in_chunk)).withColumn(
        "island", F.col("rn") - F.row_number().over(by_outcome)
    )
    sizes = numbered.groupBy("driver_id", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("won").alias("wins")
    )
    runs = numbered.where("won").groupBy("driver_id", "chunk", "island").agg(
        F.count(F.lit(1)).alias("len"), F.min(F.struct("date", "race_id")).alias("start"),
        F.min("rn").alias("first_rn"), F.max("rn").alias("last_rn"),
    ).join(sizes, ["driver_id", "chunk"])
    edges = runs.groupBy("driver_id", "chunk").agg(
        F.max(F.when(F.col("first_rn") == 1, F.col("len"))).alias("prefix_len"),
        F.max(F.when(F.col("first_rn") == 1, F.col("start"))).alias("prefix_start"),
        F.max(F.when(F.col("last_rn") == F.col("n"), F.col("len"))).alias("suffix_len"),
        F.max(F.when(F.col("last_rn") == F.col("n"), F.col("start"))).alias("suffix_start"),
        F.min_by(F.struct("len", "start"), F.struct(-F.col("len"), F.col("start"))).alias("best"),
    )
    chunks = sizes.join(edges, ["driver_id", "chunk"], "left").select(
        "driver_id", "wins",
        F.struct("chunk", "n", "wins", "prefix_len", "prefix_start", "suffix_len", "suffix_start",
                 F.col("best.len").alias("best_len"), F.col("best.start").alias("best_start")).alias("c"),
    )
    per_driver = chunks.groupBy("driver_id").agg(
        F.sum("wins").alias("wins"), F.array_sort(F.collect_list("c")).alias("chunks")
    ).where(F.col("wins") > 0)
    none = F.lit(None).cast(START)
    init = F.struct(F.lit(0).cast("bigint").alias("best_len"), none.alias("best_start"),
                    F.lit(0).cast("bigint").alias("run_len"), none.alias("run_start"))
    folded = F.aggregate("chunks", init, _fold_chunk)
    return per_driver.select(
        "driver_id", F.col("wins").cast("bigint").alias("wins"),
        folded["best_len"].cast("bigint").alias("longest_streak"),
        folded["best_start"]["race_id"].alias("streak_start_race_id"),
    )


def driver_age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """First win (earliest date, then lowest race id) and the age in whole years on that day."""
    wins = results.where(F.col("position") == 1).join(races.select("race_id", "date"), "race_id")
    first = wins.groupBy("driver_id").agg(F.min(F.struct("date", "race_id")).alias("w"))
    first = first.select("driver_id", F.col("w.race_id").alias("first_win_race_id"),
                         F.to_date(F.col("w.date"), "yyyy-MM-dd").alias("first_win_date"))
    out = first.join(drivers.select("driver_id", "dob"), "driver_id", "left")
    d, b = F.col("first_win_date"), F.col("dob")
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    age = F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return out.select("driver_id", "first_win_race_id", "first_win_date", age.cast("int").alias("age_years"))


def retirement_rates(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_season(results.where(F.col("constructor_id").isNotNull()), races)
    agg = rows.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position").isNull()).alias("not_classified"),
    )
    return agg.withColumn("rate", F.col("not_classified") / F.col("entries"))


def season_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _with_season(results, races)
    per_driver = rows.groupBy("race_year", "driver_id").agg(F.sum(_points0()).cast("bigint").alias("points"))
    totals = per_driver.groupBy("race_year").agg(F.sum("points").cast("bigint").alias("season_total"))
    out = per_driver.join(totals, "race_year")
    share = F.when(F.col("season_total") != 0, F.col("points") / F.col("season_total"))
    return out.select("race_year", "driver_id", "points", "season_total", share.alias("share"))


def nationality_points(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    rows = _with_season(results, races).join(drivers.select("driver_id", "nationality"), "driver_id", "left")
    return rows.groupBy("race_year", "nationality").agg(
        F.countDistinct("driver_id").alias("drivers"),
        F.sum(_points0()).cast("bigint").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )


def rescored_standings(results: DataFrame, races: DataFrame, scheme: Sequence[int] = DEFAULT_SCHEME) -> DataFrame:
    """Season standings under one points table ``scheme`` (points for places 1..n)."""
    table = F.array(*[F.lit(int(p)) for p in scheme])
    pos = F.col("position")
    score = F.when(pos.between(1, len(scheme)), F.element_at(table, pos)).otherwise(0)
    rows = _with_season(results, races).withColumn("score", score)
    totals = rows.groupBy("race_year", "driver_id").agg(
        F.sum("score").cast("bigint").alias("points"),
        F.count_if(pos == 1).alias("wins"),
    )
    return totals.withColumn("rank", standing_rank(["race_year"], [F.col("points").desc(), F.col("wins").desc()]))


def qualifying_vs_race(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Average qualifying place against average finishing order, races with both."""
    q = qualifying.groupBy("race_id", "driver_id").agg(
        F.min_by("position", "qualifying_id").alias("q_position")
    ).where(F.col("q_position").isNotNull())
    rows = _with_season(q.join(results.select("race_id", "driver_id", "position_order"), ["race_id", "driver_id"]), races)
    return rows.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg("q_position").alias("avg_qualifying"),
        F.avg("position_order").alias("avg_finish"),
    )


# Reference SQL (DuckDB) over the raw feed views.
_R = "cur_results r JOIN cur_races ra USING (race_id)"

SEASON_POINTS_PROGRESSION_SQL = history_sql("""
SELECT race_year, round, driver_id, cumulative_points, wins_so_far,
       CAST(rank() OVER (PARTITION BY race_year, round ORDER BY cumulative_points DESC, wins_so_far DESC) AS INTEGER) AS standing
FROM (
  SELECT g.race_year, g.round, g.driver_id,
         CAST(sum(coalesce(p.pts, 0)) OVER w AS BIGINT) AS cumulative_points,
         CAST(sum(coalesce(p.w, 0)) OVER w AS BIGINT) AS wins_so_far
  FROM (SELECT e.race_year, k.round, e.driver_id FROM
          (SELECT race_year, driver_id, min(round) AS fr FROM per_round GROUP BY ALL) e
          JOIN (SELECT DISTINCT race_year, round FROM per_round) k ON k.race_year = e.race_year AND k.round >= e.fr) g
  LEFT JOIN per_round p USING (race_year, round, driver_id)
  WINDOW w AS (PARTITION BY g.race_year, g.driver_id ORDER BY g.round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
""", f"""
per_round AS (SELECT race_year, round, driver_id, sum(coalesce(points, 0)) AS pts,
                     count(*) FILTER (WHERE position = 1) AS w FROM {_R} GROUP BY ALL)
""")

TITLE_DECIDING_ROUND_SQL = f"""
WITH s AS ({SEASON_POINTS_PROGRESSION_SQL}),
rounds AS (SELECT DISTINCT race_year, round FROM s),
points AS (
  SELECT r.race_year, r.round, e.driver_id, coalesce(s.cumulative_points, 0) AS points
  FROM rounds r JOIN (SELECT DISTINCT race_year, driver_id FROM s) e USING (race_year)
  LEFT JOIN s USING (race_year, round, driver_id)),
to_come AS (
  SELECT race_year, r.round, count(c.raceId) AS races_left
  FROM rounds r LEFT JOIN (SELECT DISTINCT raceId, year, round FROM races WHERE file_date = (SELECT max(file_date) FROM races)) c
    ON c.year = r.race_year AND c.round > r.round GROUP BY ALL),
champions AS (
  SELECT race_year, driver_id, cumulative_points AS points, round AS last_round FROM s
  WHERE standing = 1 AND round = (SELECT max(round) FROM rounds r WHERE r.race_year = s.race_year)),
decided AS (
  SELECT c.race_year, c.driver_id, min(p.round) AS decided_round
  FROM champions c JOIN points p USING (race_year, driver_id) JOIN to_come t USING (race_year, round)
  WHERE NOT EXISTS (SELECT 1 FROM points o WHERE o.race_year = c.race_year AND o.round = p.round
                    AND o.driver_id <> c.driver_id AND p.points - o.points <= {DEFAULT_SCHEME[0]} * t.races_left)
  GROUP BY ALL)
SELECT c.race_year, c.driver_id, c.points,
       c.points - (SELECT max(o.points) FROM points o WHERE o.race_year = c.race_year AND o.round = c.last_round
                   AND o.driver_id <> c.driver_id) AS lead,
       d.decided_round, t.races_left
FROM champions c LEFT JOIN decided d USING (race_year, driver_id)
LEFT JOIN to_come t ON t.race_year = c.race_year AND t.round = d.decided_round
"""

CONSTRUCTOR_POINTS_PROGRESSION_SQL = history_sql("""
SELECT race_year, round, constructor_id, cumulative_points, wins_so_far,
       CAST(rank() OVER (PARTITION BY race_year, round ORDER BY cumulative_points DESC, wins_so_far DESC) AS INTEGER) AS standing
FROM (
  SELECT g.race_year, g.round, g.constructor_id,
         CAST(sum(coalesce(p.pts, 0)) OVER w AS BIGINT) AS cumulative_points,
         CAST(sum(coalesce(p.w, 0)) OVER w AS BIGINT) AS wins_so_far
  FROM (SELECT e.race_year, k.round, e.constructor_id FROM
          (SELECT race_year, constructor_id, min(round) AS fr FROM per_round GROUP BY ALL) e
          JOIN (SELECT DISTINCT race_year, round FROM per_round) k ON k.race_year = e.race_year AND k.round >= e.fr) g
  LEFT JOIN per_round p USING (race_year, round, constructor_id)
  WINDOW w AS (PARTITION BY g.race_year, g.constructor_id ORDER BY g.round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
""", f"""
per_round AS (SELECT race_year, round, constructor_id, sum(coalesce(points, 0)) AS pts,
                     count(*) FILTER (WHERE position = 1) AS w FROM {_R}
              WHERE constructor_id IS NOT NULL GROUP BY ALL)
""")

DRIVER_CAREER_SUMMARY_SQL = history_sql("""
SELECT c.driver_id, d.name AS driver_name, starts, wins, podiums, points, first_season, last_season
FROM (SELECT r.driver_id, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
             count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
             CAST(sum(coalesce(points, 0)) AS BIGINT) AS points,
             min(ra.race_year) AS first_season, max(ra.race_year) AS last_season
      FROM cur_results r LEFT JOIN cur_races ra USING (race_id) GROUP BY r.driver_id) c
LEFT JOIN cur_drivers d USING (driver_id)
""")

CONSTRUCTOR_SEASON_SUMMARY_SQL = history_sql(f"""
SELECT race_year, constructor_id, count(*) AS entries, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE position IS NULL) AS unclassified,
       CAST(sum(coalesce(points, 0)) AS BIGINT) AS points
FROM {_R} WHERE constructor_id IS NOT NULL GROUP BY ALL
""")

POSITIONS_GAINED_SQL = history_sql(f"""
SELECT race_year, driver_id, count(*) AS races, CAST(sum(grid - position) AS BIGINT) AS total_gained,
       max(grid - position) AS best_gain, min(grid - position) AS worst_gain
FROM {_R} WHERE position IS NOT NULL AND grid > 0 GROUP BY ALL
""")

TEAMMATE_HEAD_TO_HEAD_SQL = history_sql("""
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(DISTINCT a.race_id) AS races_together,
       count(*) FILTER (WHERE a.position_order < b.position_order) AS a_ahead,
       count(*) FILTER (WHERE b.position_order < a.position_order) AS b_ahead
FROM cars a JOIN cars b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
""", f"""
cars AS (SELECT race_id, race_year, constructor_id, driver_id, position_order FROM {_R}
         WHERE constructor_id IS NOT NULL)
""")

WIN_STREAKS_SQL = history_sql("""
SELECT driver_id, sum(len) AS wins, max(len) AS longest_streak,
       arg_min(start_race, (-len, start_date, start_race)) AS streak_start_race_id
FROM (SELECT driver_id, island, count(*) AS len, min(date) AS start_date,
             arg_min(race_id, (date, race_id)) AS start_race
      FROM (SELECT driver_id, race_id, date, won,
                   row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id)
                   - row_number() OVER (PARTITION BY driver_id, won ORDER BY date, race_id) AS island
            FROM (SELECT r.driver_id, r.race_id, ra.date, coalesce(r.position = 1, false) AS won
                  FROM cur_results r JOIN cur_races ra USING (race_id)))
      WHERE won GROUP BY driver_id, island)
GROUP BY driver_id
""")

DRIVER_AGE_AT_FIRST_WIN_SQL = history_sql("""
SELECT f.driver_id, f.race_id AS first_win_race_id, CAST(f.date AS DATE) AS first_win_date,
       CAST(date_part('year', CAST(f.date AS DATE)) - date_part('year', d.dob)
            - CASE WHEN (month(CAST(f.date AS DATE)), day(CAST(f.date AS DATE))) < (month(d.dob), day(d.dob))
                   THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM (SELECT r.driver_id, arg_min(r.race_id, (ra.date, r.race_id)) AS race_id, min(ra.date) AS date
      FROM cur_results r JOIN cur_races ra USING (race_id) WHERE r.position = 1 GROUP BY r.driver_id) f
LEFT JOIN cur_drivers d USING (driver_id)
""")

RETIREMENT_RATES_SQL = history_sql(f"""
SELECT race_year, constructor_id, count(*) AS entries, count(*) FILTER (WHERE position IS NULL) AS not_classified,
       (count(*) FILTER (WHERE position IS NULL)) / count(*) AS rate
FROM {_R} WHERE constructor_id IS NOT NULL GROUP BY ALL
""")

SEASON_POINTS_SHARE_SQL = history_sql(f"""
SELECT race_year, driver_id, points, season_total,
       CASE WHEN season_total <> 0 THEN points / season_total END AS share
FROM (SELECT race_year, driver_id, points, CAST(sum(points) OVER (PARTITION BY race_year) AS BIGINT) AS season_total
      FROM (SELECT race_year, driver_id, CAST(sum(coalesce(points, 0)) AS BIGINT) AS points
            FROM {_R} GROUP BY race_year, driver_id))
""")

NATIONALITY_POINTS_SQL = history_sql("""
SELECT ra.race_year, d.nationality, count(DISTINCT r.driver_id) AS drivers,
       CAST(sum(coalesce(r.points, 0)) AS BIGINT) AS points, count(*) FILTER (WHERE r.position = 1) AS wins
FROM cur_results r JOIN cur_races ra USING (race_id) LEFT JOIN cur_drivers d USING (driver_id)
GROUP BY ALL
""")

RESCORED_STANDINGS_SQL = history_sql(f"""
SELECT race_year, driver_id, points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY points DESC, wins DESC) AS INTEGER) AS rank
FROM (SELECT race_year, driver_id,
             CAST(sum(CASE WHEN position BETWEEN 1 AND 10
                           THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END) AS BIGINT) AS points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM {_R} GROUP BY ALL)
""")

QUALIFYING_VS_RACE_SQL = history_sql("""
SELECT ra.race_year, q.driver_id, count(*) AS races, avg(q.q_position) AS avg_qualifying,
       avg(r.position_order) AS avg_finish
FROM (SELECT race_id, driver_id, position AS q_position FROM cur_qualifying
      QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualifying_id) = 1) q
JOIN cur_results r USING (race_id, driver_id) JOIN cur_races ra USING (race_id)
WHERE q.q_position IS NOT NULL
GROUP BY ALL
""")
