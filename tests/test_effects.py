"""Driver and car effects against a direct solution of the same least-squares problem."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall.plans.effects import driver_and_car_effects

RESULTS = "race_id long, driver_id long, constructor_id long, position int"


def _solved(rows, season):
    """The unique minimum, from one dense system over all drivers and cars."""
    known = [(r[1], (r[2], season[r[0]]), 11 - r[3] if r[3] and r[3] <= 10 else 0) for r in rows if r[2] is not None and r[0] in season]
    unknowns = {k: i for i, k in enumerate(dict.fromkeys([("d", d) for d, _, _ in known] + [("c", c) for _, c, _ in known]))}
    a = np.zeros((len(known), len(unknowns)))
    for i, (d, c, _) in enumerate(known):
        a[i, unknowns["d", d]] = a[i, unknowns["c", c]] = 1
    y = np.array([s for *_, s in known], float)
    x = np.linalg.solve(a.T @ a + np.eye(len(unknowns)), a.T @ (y - y.mean()))
    out = {}
    for driver in {d for d, _, _ in known}:
        own = [(c, s) for d, c, s in known if d == driver]
        out[driver] = (len(own), np.mean([s for _, s in own]), x[unknowns["d", driver]], np.mean([x[unknowns["c", c]] for c, _ in own]))
    return out


@pytest.mark.parametrize("races", [1, 40, 400])
def test_effects_equal_the_direct_solution(spark, races):
    chance = random.Random(races)
    season = {r: 2000 + r % 7 for r in range(races)}
    rows = []
    for race in [*season, 9999]:  # the last race is not in the calendar
        for place, driver in enumerate(chance.sample(range(1, 30), 12), 1):
            team = None if chance.random() < 0.02 else (driver + race % 7) % 9
            rows.append((race, 1 if place == 4 else driver + 1, team, place if place < 12 else None))
    want = _solved(rows, season)
    calendar = spark.createDataFrame(list(season.items()), "race_id long, race_year int")
    found = driver_and_car_effects(spark.createDataFrame(rows, RESULTS), calendar).collect()
    assert {r.driver_id for r in found} == set(want)
    for r in found:
        assert np.allclose(tuple(r)[1:], want[r.driver_id], atol=1e-3)


def test_effects_settle_when_the_first_error_is_very_large_beside_the_last(spark):
    # Made-up races. The allowed error is as far below the scores as the usual one is with millions of races.
    chance, season = random.Random(5), {r: 2000 + r % 7 for r in range(200)}
    rows = [(race, driver, (driver + race % 7) % 9, place) for race in season for place, driver in enumerate(chance.sample(range(1, 30), 12), 1)]
    calendar = spark.createDataFrame(list(season.items()), "race_id long, race_year int")
    want = _solved(rows, season)
    for r in driver_and_car_effects(spark.createDataFrame(rows, RESULTS), calendar, tolerance=1e-9).collect():
        assert np.allclose(tuple(r)[1:], want[r.driver_id], rtol=0, atol=1e-8)


def test_effects_of_no_races_and_of_a_bound_not_reached(spark):
    results = spark.createDataFrame([(1, 1, 1, 1), (1, 2, 2, 2), (2, 1, 2, 3)], RESULTS)
    calendar = spark.createDataFrame([(1, 2000), (2, 2000)], "race_id long, race_year int")
    assert driver_and_car_effects(results.limit(0), calendar).count() == 0
    with pytest.raises(ArithmeticError):
        driver_and_car_effects(results, calendar, tolerance=1e-30)
