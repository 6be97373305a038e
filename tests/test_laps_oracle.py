"""Lap timing and pit stop analytics against their reference SQL over a whole feed archive."""

from __future__ import annotations

import math

import pytest

from pitwall import queries as q
from pitwall.plans import laps
from pitwall.plans.history import HISTORY_SQL_VIEWS
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.fastest_lap_per_race, laps.FASTEST_LAP_PER_RACE_SQL),
    (q.circuit_lap_records, laps.CIRCUIT_LAP_RECORDS_SQL),
    (q.pit_stop_summary, laps.PIT_STOP_SUMMARY_SQL),
    (q.pit_crew_medians, laps.PIT_CREW_MEDIANS_SQL),
    (q.lap_position_changes, laps.LAP_POSITION_CHANGES_SQL),
    (q.gap_to_leader, laps.GAP_TO_LEADER_SQL),
    (q.tyre_stints, laps.TYRE_STINTS_SQL),
    (q.lap_time_outliers, laps.LAP_TIME_OUTLIERS_SQL),
    (q.race_pace_ranking, laps.RACE_PACE_RANKING_SQL),
    (q.laps_led, laps.LAPS_LED_SQL),
    (q.qualifying_gap_to_pole, laps.QUALIFYING_GAP_TO_POLE_SQL),
    (q.lap_count_mismatch, laps.LAP_COUNT_MISMATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), duck_for(sf01), sql)


def test_approx_distinct_drivers_within_bounds(spark, sf01):
    got = {r["race_year"]: r["drivers"] for r in q.approx_distinct_drivers_per_season(spark, sf01).collect()}
    con = duck_for(sf01)
    exact = dict(con.execute(
        "WITH " + HISTORY_SQL_VIEWS +
        " SELECT race_year, count(DISTINCT driver_id) FROM cur_results JOIN cur_races USING (race_id) GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys()
    for year, n in exact.items():
        if n < 100:
            assert got[year] == n
        else:
            assert abs(got[year] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf01):
    got = {r["circuit_id"]: r for r in q.approx_lap_time_quantiles(spark, sf01).collect()}
    con = duck_for(sf01)
    per_circuit = con.execute(
        "WITH " + HISTORY_SQL_VIEWS +
        " SELECT circuit_id, list(milliseconds ORDER BY milliseconds) FROM cur_lap_times"
        " JOIN cur_races USING (race_id) WHERE milliseconds IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(per_circuit) == len(got)
    for circuit, values in per_circuit:
        n = len(values)
        row = got[circuit]
        assert row["laps"] == n
        for value, p in ((row["p50_ms"], 0.5), (row["p90_ms"], 0.9)):
            target = math.ceil(p * n)
            # Ranks (1-based) the returned value occupies in the sorted list.
            lo = sum(1 for v in values if v < value) + 1
            hi = sum(1 for v in values if v <= value)
            assert lo <= hi, "value not in the circuit's laps"
            assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n


def test_conflicting_rows_of_one_delivery_stop_the_query(spark):
    import os

    from pitwall.plans.history import current_table
    from pitwall.sources import ParquetFeedStore

    odd = ParquetFeedStore(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    with pytest.raises(Exception, match="conflicting duplicate key in lap_times"):
        current_table(spark, odd, "lap_times").count()


def test_exact_repeats_are_not_conflicts(spark):
    from pitwall.operators.versions import latest_checked_version

    rows = spark.createDataFrame(
        [(1, 1, "2024-01-01", 90000, None), (1, 1, "2024-01-01", 90000, None), (1, 1, "2024-01-08", 91000, 2),
         (1, 2, "2024-01-01", 88000, 1)],
        "race_id bigint, lap int, file_date string, milliseconds int, position int",
    )
    got = sorted(tuple(r) for r in latest_checked_version(rows, ["race_id", "lap"], ["milliseconds", "position"], "t").collect())
    assert got == [(1, 1, "2024-01-08", 91000, 2), (1, 2, "2024-01-01", 88000, 1)]


def test_session_times_parse_only_minutes_seconds_millis(spark):
    from pitwall.plans.laps import qualifying_gap_to_pole

    # Invented qualifying rows: odd texts give no value; a row with no value is left out.
    rows = spark.createDataFrame(
        [(1, 10, 100, "1:23.456", "1:22.001", None), (1, 11, 101, "", "83.456", "1:30"),
         (1, 12, 102, "10:02.003", None, None), (2, 13, 103, "1:05.000", None, None)],
        "race_id bigint, driver_id bigint, qualifying_id bigint, q1 string, q2 string, q3 string",
    )
    got = {r["qualifying_id"]: (r["best_ms"], r["gap_ms"]) for r in qualifying_gap_to_pole(rows).collect()}
    assert got == {100: (82001, 0), 102: (602003, 520002), 103: (65000, 0)}
