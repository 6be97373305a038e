"""Reviews around a load, against their reference SQL and on small rows made up for the tests."""

from __future__ import annotations

import pytest

from pitwall import queries as q
from pitwall.plans import laps
from pitwall.plans import reviews as rev
from pitwall.plans import sketches as sk
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import FrameStore, ParquetFeedStore
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.standings_change_log, rev.STANDINGS_CHANGE_LOG_SQL),
    (q.scores_drift_report, rev.SCORES_DRIFT_SQL),
    (q.fractional_points_report, rev.FRACTIONAL_POINTS_SQL),
    (q.stint_pace_trend, laps.STINT_PACE_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_for(sf001), sql)


def test_change_log_adds_up_to_the_standings(spark, sf001):
    table = {}
    for r in sorted(q.standings_change_log(spark, sf001).collect(), key=lambda r: r["file_date"]):
        key = (r["race_year"], r["driver_name"], r["driver_nationality"])
        assert table.get(key, (None, None, None)) == (r["old_points"], r["old_wins"], r["old_rank"])
        table[key] = (r["new_points"], r["new_wins"], r["new_rank"])
    final = {tuple(r)[:3]: tuple(r)[3:] for r in q.driver_standings(spark, sf001).collect()}
    assert {k: v for k, v in table.items() if v[2] is not None} == final


def test_rebuilt_scores_do_not_drift(spark, sf001):
    rebuilt = q.rebuild_calculated_race_results(spark, sf001)
    assert rev.scores_drift(rebuilt, rebuilt).count() == 0


def test_preflight_tells_blocked_absent_and_ready(spark, scratch):
    def rows(name, values):
        schema = FEEDS[name].fields.simpleString()[7:-1] + ",file_date:string"
        names = [*FEEDS[name].field_names, "file_date"]
        return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], f"struct<{schema}>")

    day = {"file_date": "2024-01-01"}
    stop = {"raceId": 1, "driverId": 1, "stop": "1", "lap": 9, **day}
    result = {"resultId": 1, "raceId": 1, "driverId": 1, **day}
    made = {
        "pit_stops": [stop, {**stop, "lap": 10}, {**stop, "stop": None}],
        "lap_times": [{"raceId": 1, "driverId": 1, "lap": 1, **day}] * 2,
        "results": [result, {**result, "resultId": 2}],
    }
    store = FrameStore({n: rows(n, made.get(n, [])) for n in FEEDS})
    conflicts = rev.conflicting_rows(spark, store)
    assert {r["feed"] for r in conflicts.collect()} == {"pit_stops", "results"}
    found = {r["feed"]: tuple(r)[2:] for r in rev.delivery_preflight(spark, store, conflicts).collect()}
    assert len(found) == len(FEEDS)
    assert found["pit_stops"] == (3, 1, 1, "blocked")
    assert found["lap_times"] == (2, 0, 0, "ready")
    assert found["results"] == (2, 0, 1, "ready")
    assert found["drivers"] == (0, 0, 0, "absent")


def test_preflight_covers_every_feed_of_every_delivery(spark, sf001):
    rows = q.delivery_preflight(spark, sf001).collect()
    assert len(rows) == 8 * len({r["file_date"] for r in rows})


def test_sketches_count_drivers_once(spark, sf001, scratch):
    exact = dict(duck_for(sf001).execute(
        "SELECT r.year, count(DISTINCT x.driverId) FROM results x JOIN races r ON r.raceId = x.raceId AND r.file_date = x.file_date GROUP BY 1").fetchall())
    once = q.season_sketch_merge(spark, sf001).collect()
    assert {r["race_year"]: r["drivers"] for r in once} == exact
    store, path = ParquetFeedStore(sf001), f"{scratch}/sketches"
    day = max(r[0] for r in store.read_raw(spark, "results").select("file_date").distinct().collect())
    sk.refresh_delivery_sketches(spark, store, path, day)
    first = sk.season_drivers_from_sketches(spark, path).collect()
    sk.refresh_delivery_sketches(spark, store, path, day)
    assert sk.season_drivers_from_sketches(spark, path).collect() == first


def test_scores_view_takes_the_date_as_a_value(spark, sf001):
    newest = q.delivery_scores_view(spark, sf001)
    assert newest.count() == spark.sql("SELECT * FROM race_result_updated WHERE calculated_points = 11 - position").count() > 0
    assert q.delivery_scores_view(spark, sf001, "x' OR '1' = '1").count() == 0
    assert spark.table("race_result_updated").count() == 0
