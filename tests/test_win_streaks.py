"""Win streaks across year boundaries against a brute-force scan, on invented races."""

from __future__ import annotations

import random

import pytest

from pitwall.plans.seasons import win_streaks


def brute_force(races, results):
    date = {r: d for r, d in races}
    out = {}
    for driver in sorted({d for _, d, _ in results}):
        mine = sorted(((date[r], r, p) for r, d, p in results if d == driver))
        best, best_start, run, run_start, wins = 0, None, 0, None, 0
        for dt, race, pos in mine:
            if pos == 1:
                wins += 1
                run_start = (dt, race) if run == 0 else run_start
                run += 1
                if run > best or (run == best and run_start < best_start):
                    best, best_start = run, run_start
            else:
                run = 0
        if wins:
            out[driver] = (wins, best, best_start[1])
    return out


@pytest.mark.parametrize("seed", [1, 7, 11, 23, 42])
def test_streaks_spanning_years(spark, seed):
    rng = random.Random(seed)
    races, results = [], []
    race_id = 1
    for year in range(2000, 2008):
        for rnd in range(rng.randint(1, 6)):
            date = f"{year}-{rnd + 1:02d}-{rng.randint(1, 28):02d}"
            races.append((race_id, date))
            # Driver 1 wins most races, so its runs cross year boundaries; others win rarely.
            winner = 1 if rng.random() < 0.8 else rng.choice([2, 3])
            for driver in (1, 2, 3, 4):
                if driver == 4 and rng.random() < 0.5:
                    continue
                pos = 1 if driver == winner else rng.choice([2, 3, 5, None])
                results.append((race_id, driver, pos))
            race_id += 1
    # Two races on one day: the lower race id comes first.
    races.append((race_id, races[-1][1]))
    results.append((race_id, 1, 1))
    races_df = spark.createDataFrame(races, "race_id bigint, date string")
    results_df = spark.createDataFrame(results, "race_id bigint, driver_id bigint, position int")
    got = {r["driver_id"]: (r["wins"], r["longest_streak"], r["streak_start_race_id"])
           for r in win_streaks(results_df, races_df).collect()}
    assert got == brute_force(races, results)
