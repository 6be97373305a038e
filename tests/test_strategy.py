"""Rankings, careers and race strategy against brute-force versions on made-up races."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from pitwall import queries as q
from pitwall.plans import seasons, sketches, strategy
from pitwall.session import scratch_path
from pitwall.sources import ParquetFeedStore
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def test_survival_equals_a_direct_computation(spark):
    chance = random.Random(4)
    rows = [(race, driver, chance.choice([None, 0, 3, 5, 5, 8]), chance.choice(["R", "1", "D", None])) for race in range(12) for driver in range(9)]
    circuit = {race: race % 3 for race in range(11)}  # the last race is not in the calendar
    want = {}
    for c in range(3):
        own = [(laps, text) for race, _, laps, text in rows if circuit.get(race) == c and laps is not None]
        running = 1.0
        for laps in sorted({x for x, _ in own}):
            at_risk, retired = sum(x >= laps for x, _ in own), sum((x, t) == (laps, "R") for x, t in own)
            running *= 1 - retired / at_risk
            want[c, laps] = (at_risk, retired, pytest.approx(running))
    found = strategy.race_survival(spark.createDataFrame(rows, "race_id long, driver_id long, laps int, position_text string"),
                                   spark.createDataFrame(list(circuit.items()), "race_id long, circuit_id long")).collect()
    assert {(r.circuit_id, r.laps): tuple(r)[2:] for r in found} == want


def _best_cuts(times):
    """Every way to cut the series, by total cost, then number of phases, then cuts."""
    n, noise = len(times), np.mean(np.diff(times) ** 2) / 2 if len(times) > 1 else 0
    ways = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(times, cuts)
            ways.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * noise * math.log(n) * len(parts), len(parts), [0, *cuts]))
    least = min(w[0] for w in ways)
    return min((w for w in ways if w[0] <= least * (1 + 1e-9) + 1e-9), key=lambda w: w[1:])[2]


def test_phases_equal_trying_every_cut():
    chance = np.random.default_rng(3)
    series = [np.array([5]), np.full(9, 90_000), np.array([1, 3, 1, 3]), np.array([0, 0, 9, 9, 0, 0])]
    for _ in range(150):
        n = chance.integers(2, 11)
        series.append(90_000 + np.repeat(chance.integers(0, 4, n) * 800, chance.integers(1, 5, n))[:n] + chance.integers(0, chance.choice([1, 3, 300]), n))
    for times in series:
        assert strategy.steady_phases(times.astype(np.int64)) == _best_cuts(times.astype(np.int64)), times


def test_phases_of_a_race(spark):
    laps = [(1, 1, lap, 1, 90_000 + (2000 if lap > 12 else 0) + lap % 2) for lap in range(1, 21)] + [(1, 2, 2, 1, 80_000)]
    found = strategy.race_pace_phases(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, position int, milliseconds int"),
                                      spark.createDataFrame([(1, 1, 12)], "race_id long, driver_id long, lap int"))
    rows = [tuple(r) for r in found.orderBy("driver_id", "phase").collect()]
    assert [r[:6] for r in rows] == [(1, 1, 1, 2, 11, 10), (1, 1, 2, 13, 20, 8), (1, 2, 1, 2, 2, 1)]
    assert rows[1][7] == pytest.approx(2000) and rows[0][7] is None


def test_strategies_equal_counting_every_subsequence(spark):
    chance = random.Random(8)
    stops = [(race, driver, lap) for race in range(30) for driver in range(6)
             for lap in chance.sample([3, 9, 10, 11, 18, 25, 31, 40], chance.choice([0, 1, 2, 2, 3, 5]))]
    stops += stops[:9] + [(0, 99, lap) for lap in range(1, 61)]
    support, entries = defaultdict(set), defaultdict(set)
    for race, driver in {s[:2] for s in stops}:
        windows = [(lap + 9) // 10 for lap in sorted({s[2] for s in stops if s[:2] == (race, driver)})]
        entries[race % 2].add((race, driver))
        for n in range(1, min(len(windows), 6) + 1):
            if driver == 99 and n > 2:
                continue  # an entry with a stop every lap; longer sequences of it are not common
            for pattern in set(itertools.combinations(windows, n)):
                support[race % 2, pattern].add((race, driver))
    want = {(c, "-".join(map(str, p))): (len(p), len(s), len(s) / len(entries[c])) for (c, p), s in support.items() if len(s) * 20 >= len(entries[c])}
    # The long entry also contains every common longer sequence that its windows allow.
    for (c, text), (n, count, _) in list(want.items()):
        if n > 2 and c == 0:
            want[c, text] = (n, count + 1, (count + 1) / len(entries[c]))
    found = strategy.pit_stop_strategies(spark.createDataFrame(stops, "race_id long, driver_id long, lap int"),
                                         spark.createDataFrame([(r, r % 2) for r in range(30)], "race_id long, circuit_id long")).collect()
    found = {(r.circuit_id, r.pattern): tuple(r)[2:] for r in found}
    assert {k: v for k, v in found.items() if k in want} == want
    assert all(v[1] * 20 >= len(entries[k[0]]) and v[0] > 2 and k[0] == 0 for k, v in found.items() if k not in want)


def test_lap_time_sketches(spark, sf01):
    store, path = ParquetFeedStore(sf01), scratch_path(spark, "lap-sketches")
    dates = sorted(r[0] for r in store.read_raw(spark, "lap_times").select("file_date").distinct().collect())
    dates = [dates[0], *dates[-3:]]
    for d in [*dates, dates[1]]:
        sketches.refresh_lap_time_sketches(spark, store, path, d)
    listed = ", ".join(f"'{d}'" for d in dates)
    exact = duck_for(sf01).execute(
        f"SELECT circuitId, count(DISTINCT file_date), list(milliseconds ORDER BY milliseconds) FROM (SELECT DISTINCT * FROM lap_times WHERE file_date IN ({listed})) l "
        "JOIN (SELECT raceId, file_date, circuitId FROM races) r USING (raceId, file_date) GROUP BY 1").fetchall()
    found = {r.circuit_id: r for r in sketches.circuit_lap_times_from_sketches(spark, path).collect()}
    assert len(found) == len(exact)
    for circuit, deliveries, times in exact:
        r, n = found[circuit], len(times)
        assert (r.deliveries, r.laps) == (deliveries, n)
        for share, value in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            low, high = np.searchsorted(times, value, "left") + 1, np.searchsorted(times, value, "right")
            assert value in times and low - 0.02 * n <= math.ceil(share * n) <= high + 0.02 * n


@pytest.mark.parametrize("query", [q.race_survival, q.race_pace_phases, q.pit_stop_strategies])
def test_queries_over_a_feed_archive(spark, sf01, query):
    assert query(spark, sf01).count() > 0


@pytest.mark.parametrize("query,sql", [(q.undercut_success, strategy.UNDERCUT_SUCCESS_SQL), (q.title_deciding_round, seasons.TITLE_DECIDING_ROUND_SQL)])
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), duck_for(sf01), sql)


def test_undercuts_of_one_race(spark):
    """Car 1 stops right behind car 2 and comes out ahead; car 3 tries the same on car 1 and fails."""
    places = {1: "2221113", 2: "1112222", 3: "3333331"}
    laps = [(1, car, lap, int(place)) for car, own in places.items() for lap, place in enumerate(own, 1)] + [(1, 4, 2, None)]
    stops = [(1, 1, 3), (1, 1, 3), (1, 2, 4), (1, 3, 2), (1, 4, 3), (1, 2, None)]
    found = strategy.undercut_success(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, position int"),
                                      spark.createDataFrame(stops, "race_id long, driver_id long, lap int"),
                                      spark.createDataFrame([(1, 7), (2, 7)], "race_id long, circuit_id long"))
    assert [tuple(r) for r in found.collect()] == [(7, 2, 1, 0.5)]


def test_titles_decided_early_late_and_never(spark):
    races = [(10 * year + n, year, n) for year in (1, 2, 3) for n in range(1, 5)]
    points = {(1, 1): [25, 25, 25, 0], (1, 2): [0, 10, 0, 25], (2, 1): [25, 0], (2, 2): [0, 25], (3, 5): [1]}
    results = [(10 * year + n, car, None, p) for (year, car), own in points.items() for n, p in enumerate(own, 1)]
    found = seasons.title_deciding_round(spark.createDataFrame(results, "race_id long, driver_id long, position int, points int"),
                                         spark.createDataFrame(races, "race_id long, race_year int, round int"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 75, 40, 3, 1), (2, 1, 25, 0, None, None), (2, 2, 25, 0, None, None), (3, 5, 1, None, 1, 3)]
