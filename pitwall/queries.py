"""Named jobs over a feed archive: each takes ``(spark, feed_root)`` and returns a DataFrame.

``feed_root`` is a folder holding one Parquet dataset per feed (``circuits.parquet``, ...,
``qualifying.parquet``), every delivery in it with its ``file_date``. Tables "after the last
delivery" are computed from the whole history in one pass (see :mod:`pitwall.plans.history`);
jobs that maintain stored tables delivery by delivery live in :mod:`pitwall.plans.warehouse`.

Lineage timestamps use the session setting ``pitwall.load_time`` (ISO 8601, UTC) when present,
so a rerun can reproduce a load exactly; otherwise the current time.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import streaming as st
from pitwall.plans import audit as aud
from pitwall.plans import effects, laps, publishing, ratings
from pitwall.plans import reports as rep
from pitwall.plans import reviews as rev
from pitwall.plans import seasons as sea
from pitwall.plans import sketches as sk
from pitwall.plans import strategy
from pitwall.plans import warehouse as wh_
from pitwall.plans.history import current_table, latest_date
from pitwall.session import scratch_path
from pitwall.sources.readers import DeliveriesThrough, ParquetFeedStore

LOAD_TIME_SETTING = "pitwall.load_time"


def load_time_of(spark: SparkSession) -> _dt.datetime:
    """The run's load time: the ``pitwall.load_time`` setting, else now (UTC)."""
    text = spark.conf.get(LOAD_TIME_SETTING, None)
    if text:
        ts = _dt.datetime.fromisoformat(text)
        return ts if ts.tzinfo else ts.replace(tzinfo=_dt.timezone.utc)
    return _dt.datetime.now(_dt.timezone.utc)


def _store(feed_root: str) -> ParquetFeedStore:
    return ParquetFeedStore(feed_root)


# ---- presentation tables -------------------------------------------------------------------

def race_results(spark: SparkSession, feed_root: str) -> DataFrame:
    """The wide race report after every delivery was loaded and reported in date order."""
    return rep.race_results_history(spark, _store(feed_root), load_time_of(spark))


def calculated_race_results(spark: SparkSession, feed_root: str) -> DataFrame:
    """The era-neutral scores after every delivery was merged in date order."""
    return rep.calculated_race_results_history(spark, _store(feed_root), load_time_of(spark))


def driver_standings(spark: SparkSession, feed_root: str) -> DataFrame:
    """Season driver standings over the final race report."""
    return rep.driver_standings(race_results(spark, feed_root))


def constructor_standings(spark: SparkSession, feed_root: str) -> DataFrame:
    """Season team standings over the final race report."""
    return rep.constructor_standings(race_results(spark, feed_root))


def _rebuilt(spark: SparkSession, feed_root: str, name: str) -> DataFrame:
    wh = new_warehouse(spark)
    t = load_time_of(spark)
    wh_.backfill(wh, _store(feed_root), t, tables=["results", "races", "circuits", "drivers", "constructors"])
    wh_.rebuild_reports(wh, t, names=(name,))
    return wh.table("presentation", name)


def rebuild_race_results(spark: SparkSession, feed_root: str) -> DataFrame:
    """The race report replaced whole from the current processed tables (latest attributes)."""
    return _rebuilt(spark, feed_root, "race_results")


def rebuild_calculated_race_results(spark: SparkSession, feed_root: str) -> DataFrame:
    """The scores replaced whole from the current processed tables."""
    return _rebuilt(spark, feed_root, "calculated_race_results")


def rows_per_race(spark: SparkSession, feed_root: str) -> DataFrame:
    """Processed result rows per race, highest race id first."""
    return rep.rows_per_race(current_table(spark, _store(feed_root), "results"))


def rows_per_race_qualifying(spark: SparkSession, feed_root: str) -> DataFrame:
    """Processed qualifying rows per race, highest race id first."""
    return rep.rows_per_race(current_table(spark, _store(feed_root), "qualifying"))


def classified_race(race_report: DataFrame, season: int | None, race_name: str | None) -> tuple[int, str] | None:
    """Season and name of the race asked for; what is missing is the newest season that fits and
    then its first race (earliest date, then lowest race id). None if no race fits."""
    wanted = [F.lit(True)] + [F.col(c) == v for c, v in (("race_year", season), ("race_name", race_name)) if v is not None]
    fitting = race_report.where(reduce(lambda x, y: x & y, wanted))
    first = fitting.agg(F.min_by(F.struct("race_year", "race_name"), F.struct(-F.col("race_year"), "race_date", "race_id"))).first()[0]
    return first and (int(first["race_year"]), first["race_name"])


def race_classification(
    spark: SparkSession, feed_root: str, season: int | None = None, race_name: str | None = None
) -> DataFrame:
    """Report rows of one named race of one season (default: the newest season's first race)."""
    report = race_results(spark, feed_root)
    if season is None or race_name is None:
        season, race_name = classified_race(report, season, race_name) or (season, race_name)
    return rep.race_classification(report, season, race_name)


def delivery_scores_view(spark: SparkSession, feed_root: str, file_date: str | None = None) -> DataFrame:
    """Name one delivery's (default: the newest's) scored finishes ``race_result_updated`` for SQL."""
    store = _store(feed_root)
    d = file_date or latest_date(store.read_raw(spark, "results"))
    then = DeliveriesThrough(store, d)
    tables = [current_table(spark, then, n) for n in ("results", "races", "drivers", "constructors")]
    return rep.name_delivery_scores(*tables, file_date=d)


# ---- dominance -------------------------------------------------------------------------------


# ---- season and career analytics ---------------------------------------------------------------

def _current(spark: SparkSession, feed_root: str, *names: str) -> list[DataFrame]:
    store = _store(feed_root)
    t = load_time_of(spark)
    return [current_table(spark, store, n, t) for n in names]


def season_points_progression(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.season_points_progression(*_current(spark, feed_root, "results", "races"))


def title_deciding_round(spark: SparkSession, feed_root: str) -> DataFrame:
    """The round after which nobody could catch each season's champion any more."""
    return sea.title_deciding_round(*_current(spark, feed_root, "results", "races"))


def constructor_points_progression(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.constructor_points_progression(*_current(spark, feed_root, "results", "races"))


def driver_career_summary(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.driver_career_summary(*_current(spark, feed_root, "results", "races", "drivers"))


def constructor_season_summary(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.constructor_season_summary(*_current(spark, feed_root, "results", "races"))


def positions_gained(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.positions_gained(*_current(spark, feed_root, "results", "races"))


def teammate_head_to_head(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.teammate_head_to_head(*_current(spark, feed_root, "results", "races"))


def win_streaks(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.win_streaks(*_current(spark, feed_root, "results", "races"))


def driver_age_at_first_win(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.driver_age_at_first_win(*_current(spark, feed_root, "results", "races", "drivers"))


def retirement_rates(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.retirement_rates(*_current(spark, feed_root, "results", "races"))


def season_points_share(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.season_points_share(*_current(spark, feed_root, "results", "races"))


def nationality_points(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.nationality_points(*_current(spark, feed_root, "results", "races", "drivers"))


def rescored_standings(spark: SparkSession, feed_root: str, scheme=sea.DEFAULT_SCHEME) -> DataFrame:
    results, races = _current(spark, feed_root, "results", "races")
    return sea.rescored_standings(results, races, scheme)


def qualifying_vs_race(spark: SparkSession, feed_root: str) -> DataFrame:
    return sea.qualifying_vs_race(*_current(spark, feed_root, "qualifying", "results", "races"))


# ---- lap timing and pit stops ----------------------------------------------------------------

def fastest_lap_per_race(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.fastest_lap_per_race(*_current(spark, feed_root, "lap_times"))


def circuit_lap_records(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.circuit_lap_records(*_current(spark, feed_root, "lap_times", "races", "circuits"))


def pit_stop_summary(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.pit_stop_summary(*_current(spark, feed_root, "pit_stops"))


def pit_crew_medians(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.pit_crew_medians(*_current(spark, feed_root, "pit_stops", "results", "races"))


def lap_position_changes(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.lap_position_changes(*_current(spark, feed_root, "lap_times"))


def gap_to_leader(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.gap_to_leader(*_current(spark, feed_root, "lap_times"))


def tyre_stints(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.tyre_stints(*_current(spark, feed_root, "lap_times", "pit_stops"))


def stint_pace_trend(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.stint_pace_trend(*_current(spark, feed_root, "lap_times", "pit_stops", "races"))


def lap_time_outliers(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.lap_time_outliers(*_current(spark, feed_root, "lap_times"))


def race_pace_ranking(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.race_pace_ranking(*_current(spark, feed_root, "lap_times", "pit_stops"))


def race_survival(spark: SparkSession, feed_root: str) -> DataFrame:
    return strategy.race_survival(*_current(spark, feed_root, "results", "races"))


def race_pace_phases(spark: SparkSession, feed_root: str) -> DataFrame:
    return strategy.race_pace_phases(*_current(spark, feed_root, "lap_times", "pit_stops"))


def undercut_success(spark: SparkSession, feed_root: str) -> DataFrame:
    """Per circuit, how often stopping before the car directly ahead gained the place."""
    return strategy.undercut_success(*_current(spark, feed_root, "lap_times", "pit_stops", "races"))


def pit_stop_strategies(spark: SparkSession, feed_root: str) -> DataFrame:
    return strategy.pit_stop_strategies(*_current(spark, feed_root, "pit_stops", "races"))


def qualifying_gap_to_pole(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.qualifying_gap_to_pole(*_current(spark, feed_root, "qualifying"))


def laps_led(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.laps_led(*_current(spark, feed_root, "lap_times", "races"))


def lap_count_mismatch(spark: SparkSession, feed_root: str) -> DataFrame:
    return laps.lap_count_mismatch(*_current(spark, feed_root, "results", "lap_times"))


def approx_distinct_drivers_per_season(spark: SparkSession, feed_root: str) -> DataFrame:
    return sk.approx_distinct_drivers_per_season(*_current(spark, feed_root, "results", "races"))


def season_sketch_merge(spark: SparkSession, feed_root: str) -> DataFrame:
    """Approximate distinct drivers per season, from sketches stored delivery by delivery."""
    store, path = _store(feed_root), scratch_path(spark, "driver-sketches")
    for d in _feed_dates(spark, store, "results"):
        sk.refresh_delivery_sketches(spark, store, path, d)
    return sk.season_drivers_from_sketches(spark, path)


def lap_time_sketch_merge(spark: SparkSession, feed_root: str) -> DataFrame:
    """Typical and slow lap times per circuit, from one stored sketch per delivery."""
    store, path = _store(feed_root), scratch_path(spark, "lap-time-sketches")
    for d in _feed_dates(spark, store, "lap_times"):
        sk.refresh_lap_time_sketches(spark, store, path, d)
    return sk.circuit_lap_times_from_sketches(spark, path)


def approx_lap_time_quantiles(spark: SparkSession, feed_root: str) -> DataFrame:
    return sk.approx_lap_time_quantiles(*_current(spark, feed_root, "lap_times", "races"))


# ---- audits ----------------------------------------------------------------------------------

def quarantine_report(spark: SparkSession, feed_root: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows that cannot be loaded cleanly, per feed, delivery and reason.

    The offending rows are written, with their reasons, to ``quarantine_path`` (default: a new
    folder under the session's checkpoint folder) and the counts are read from that copy.
    """
    path = quarantine_path or scratch_path(spark, "quarantine")
    aud.quarantined_rows(spark, _store(feed_root)).write.mode("overwrite").partitionBy("feed").parquet(path)
    return aud.quarantine_report(spark.read.parquet(path)).select("feed", "file_date", "reason", "rows")


def delivery_preflight(spark: SparkSession, feed_root: str, review_path: str | None = None) -> DataFrame:
    """What would stop each delivery's load: missing feeds and rows that contradict each other.

    The contradicting rows are written to ``review_path`` (default: a new folder under the
    session's checkpoint folder).
    """
    path = review_path or scratch_path(spark, "conflicting-rows")
    rows = rev.conflicting_rows(spark, _store(feed_root))
    rows.write.mode("overwrite").parquet(path)
    return rev.delivery_preflight(spark, _store(feed_root), spark.read.schema(rows.schema).parquet(path))


def standings_change_log(spark: SparkSession, feed_root: str) -> DataFrame:
    """Every change that a delivery made to the season driver standings."""
    return rev.standings_change_log(rep.delivered_race_results(spark, _store(feed_root), load_time_of(spark)))


def scores_drift_report(spark: SparkSession, feed_root: str) -> DataFrame:
    """Where the merged scores no longer match the current processed tables."""
    current = rep.rebuild_calculated_race_results(spark, _store(feed_root), load_time_of(spark))
    return rev.scores_drift(calculated_race_results(spark, feed_root), current)


def fractional_points_report(spark: SparkSession, feed_root: str, deliveries_path: str | None = None) -> DataFrame:
    """Points lost because stored results hold whole numbers, and what that does to the ranking.

    How many values each delivery lost is written to ``deliveries_path`` (default: a new folder
    under the session's checkpoint folder).
    """
    store = _store(feed_root)
    path = deliveries_path or scratch_path(spark, "lost-points")
    rev.lost_points_by_delivery(spark, store).write.mode("overwrite").parquet(path)
    return rev.fractional_points_report(spark, store, *_current(spark, feed_root, "races"))


def orphan_results(spark: SparkSession, feed_root: str) -> DataFrame:
    return aud.orphan_results(*_current(spark, feed_root, "results", "races", "drivers", "constructors"))


def late_rows_report(spark: SparkSession, feed_root: str) -> DataFrame:
    (races,) = _current(spark, feed_root, "races")
    return aud.late_rows(spark, _store(feed_root), races)


def result_corrections(spark: SparkSession, feed_root: str) -> DataFrame:
    return aud.result_corrections(spark, _store(feed_root))


def dimension_changes(spark: SparkSession, feed_root: str) -> DataFrame:
    return aud.dimension_changes(spark, _store(feed_root))


def delivery_audit(spark: SparkSession, feed_root: str) -> DataFrame:
    return aud.delivery_audit(spark, _store(feed_root))


def profile_results(spark: SparkSession, feed_root: str) -> DataFrame:
    return aud.profile(*_current(spark, feed_root, "results"))


def preview_circuits(spark: SparkSession, feed_root: str, n: int = 10) -> DataFrame:
    return aud.preview(*_current(spark, feed_root, "circuits"), n=n)


# ---- stored tables, delivery by delivery -----------------------------------------------------

def new_warehouse(spark: SparkSession) -> wh_.Warehouse:
    """An empty warehouse in a new folder under the session's shared checkpoint folder."""
    return wh_.Warehouse(spark, scratch_path(spark, "warehouse"))


def _feed_dates(spark: SparkSession, store, name: str) -> list[str]:
    return sorted(r[0] for r in store.read_raw(spark, name).select("file_date").distinct().collect())


def _ingest_dimension(spark, feed_root, name, file_date, data_source) -> DataFrame:
    store = _store(feed_root)
    d = file_date or _feed_dates(spark, store, name)[-1]
    wh = new_warehouse(spark)
    wh_.ingest_snapshot(wh, store, name, d, data_source, load_time_of(spark))
    return wh.table("processed", name)


def ingest_circuits(spark: SparkSession, feed_root: str, file_date: str | None = None, data_source: str = "") -> DataFrame:
    """Load one circuits delivery (default: the newest) into a new processed circuits table."""
    return _ingest_dimension(spark, feed_root, "circuits", file_date, data_source)


def ingest_races(spark: SparkSession, feed_root: str, file_date: str | None = None, data_source: str = "") -> DataFrame:
    """Load one race calendar delivery (default: the newest), partitioned by season."""
    return _ingest_dimension(spark, feed_root, "races", file_date, data_source)


def ingest_constructors(spark: SparkSession, feed_root: str, file_date: str | None = None, data_source: str = "") -> DataFrame:
    """Load one constructors delivery (default: the newest)."""
    return _ingest_dimension(spark, feed_root, "constructors", file_date, data_source)


def ingest_drivers(spark: SparkSession, feed_root: str, file_date: str | None = None, data_source: str = "") -> DataFrame:
    """Load one drivers delivery (default: the newest) with a single full-name column."""
    return _ingest_dimension(spark, feed_root, "drivers", file_date, data_source)


def _ingest_fact_history(spark: SparkSession, feed_root: str, name: str, data_source: str) -> DataFrame:
    store = _store(feed_root)
    wh = new_warehouse(spark)
    t = load_time_of(spark)
    for d in _feed_dates(spark, store, name):
        wh_.ingest_fact(wh, store, name, d, data_source, t)
    return wh.table("processed", name)


def ingest_results(spark: SparkSession, feed_root: str, data_source: str = "") -> DataFrame:
    """Upsert every results delivery in date order into a new processed results table."""
    return _ingest_fact_history(spark, feed_root, "results", data_source)


def ingest_pit_stops(spark: SparkSession, feed_root: str, data_source: str = "") -> DataFrame:
    """Upsert every pit stop delivery in date order into a new processed pit_stops table."""
    return _ingest_fact_history(spark, feed_root, "pit_stops", data_source)


def ingest_lap_times(spark: SparkSession, feed_root: str, data_source: str = "") -> DataFrame:
    """Upsert every lap times delivery in date order into a new processed lap_times table."""
    return _ingest_fact_history(spark, feed_root, "lap_times", data_source)


def ingest_qualifying(spark: SparkSession, feed_root: str, data_source: str = "") -> DataFrame:
    """Upsert every qualifying delivery in date order into a new processed qualifying table."""
    return _ingest_fact_history(spark, feed_root, "qualifying", data_source)


def ingest_batch(
    spark: SparkSession, feed_root: str, file_date: str | None = None, data_source: str = "", feeds=None
) -> DataFrame:
    """Load all feeds of one delivery (default: the first, which carries every feed) into a new
    warehouse; one row of counts per feed."""
    store = _store(feed_root)
    d = file_date or min(wh_.delivery_feeds(spark, store))
    return wh_.ingest_batch(new_warehouse(spark), store, d, data_source, feeds, load_time_of(spark))


def load_history(spark: SparkSession, feed_root: str) -> DataFrame:
    """Reset a warehouse and load every delivery in date order with the reports after each."""
    return wh_.load_history(new_warehouse(spark), _store(feed_root), load_time_of(spark))


def rerun_delivery(spark: SparkSession, feed_root: str, file_date: str | None = None) -> DataFrame:
    """Load deliveries up to ``file_date`` (default: the newest), then load that delivery again;
    returns the processed results, which equal a single clean run's."""
    store = _store(feed_root)
    plan = wh_.delivery_feeds(spark, store)
    d = file_date or max(plan)
    wh = new_warehouse(spark)
    t = load_time_of(spark)
    wh_.backfill(wh, DeliveriesThrough(store, d, inclusive=False), t)
    wh_.ingest_batch(wh, store, d, feeds=plan[d], load_time=t)
    wh_.refresh_reports(wh, d, t)
    wh_.rerun_delivery(wh, store, d, t)
    return wh.table("processed", "results")


def publish_season_files(spark: SparkSession, feed_root: str, folder: str | None = None) -> DataFrame:
    """The race report and both standings as checked CSV files per season, for other applications.

    They go to ``folder`` (default: a new folder under the session's checkpoint folder).
    """
    wh = new_warehouse(spark)
    reports = ["race_results", "driver_standings", "constructor_standings"]
    wh_.backfill(wh, _store(feed_root), load_time_of(spark), tables=reports)
    return publishing.publish_seasons({n: wh.table("presentation", n).drop("created_date") for n in reports},
                                      folder or scratch_path(spark, "season-files"))


def drop_delivery_races(spark: SparkSession, feed_root: str, file_date: str | None = None) -> DataFrame:
    """Processed results after removing every race a delivery (default: the newest with result
    rows) names, ready for the delivery to be appended again."""
    store = _store(feed_root)
    d = file_date or _feed_dates(spark, store, "results")[-1]
    wh = new_warehouse(spark)
    wh_.backfill(wh, store, load_time_of(spark), tables=["results"])
    wh_.drop_delivery_races(wh, store, d)
    return wh.table("processed", "results")


# ---- streaming -------------------------------------------------------------------------------

def stream_ingest_results(spark: SparkSession, feed_root: str) -> DataFrame:
    """Processed results kept current by a results stream, one delivery at a time."""
    wh = new_warehouse(spark)
    st.run_to_end(st.ingest_results_stream(spark, _store(feed_root), wh, scratch_path(spark, "stream-results"),
                                           load_time=load_time_of(spark)))
    return wh.table("processed", "results")


def stream_live_positions(spark: SparkSession, feed_root: str) -> DataFrame:
    """The live timing board after the whole lap stream."""
    board = scratch_path(spark, "board")
    st.run_to_end(st.live_positions_stream(spark, _store(feed_root), board, scratch_path(spark, "stream-board")))
    return st.read_board(spark, board)


def stream_driver_standings(spark: SparkSession, feed_root: str) -> DataFrame:
    """Season driver standings kept current by the delivery stream."""
    wh = new_warehouse(spark)
    st.run_to_end(st.driver_standings_stream(spark, _store(feed_root), wh, scratch_path(spark, "stream-standings"),
                                             load_time_of(spark)))
    return wh.table("presentation", "driver_standings")


def stream_dedup_lap_times(spark: SparkSession, feed_root: str) -> DataFrame:
    """Each race-driver-lap passed on once, as first received by the lap stream."""
    out = scratch_path(spark, "passed-laps")
    st.run_to_end(st.dedup_lap_times_stream(spark, _store(feed_root), out, scratch_path(spark, "stream-dedup")))
    return st.read_passed_laps(spark, out)


def stream_late_row_alerts(spark: SparkSession, feed_root: str) -> DataFrame:
    """Late fact rows over the whole stream, judged by its newest races snapshot."""
    root = scratch_path(spark, "late-alerts")
    st.run_to_end(st.late_row_alerts_stream(spark, _store(feed_root), root, scratch_path(spark, "stream-late")))
    return st.late_rows(spark, root)


def stream_pit_stop_laps(spark: SparkSession, feed_root: str) -> DataFrame:
    """Every pit stop with the lap it was made on, matched while both feeds stream in."""
    out = scratch_path(spark, "pit-stop-laps")
    st.run_to_end(st.pit_stop_laps_stream(spark, _store(feed_root), out, scratch_path(spark, "stream-pit-stops")))
    return st.read_pit_stop_laps(spark, _store(feed_root), out)


# ---- ratings and forecasts -------------------------------------------------------------------

def driver_beat_rank(spark: SparkSession, feed_root: str) -> DataFrame:
    """PageRank of drivers over who finished ahead of whom."""
    return ratings.beat_rank(spark, *_current(spark, feed_root, "results", "races"))


def driver_and_car_effects(spark: SparkSession, feed_root: str) -> DataFrame:
    """How much of each driver's scores is the driver and how much the cars driven."""
    return effects.driver_and_car_effects(*_current(spark, feed_root, "results", "races"))
