"""Link-analysis scores against a dense brute-force solution; forecasts against their baselines
on held-out 2024 rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pitwall import queries as q
from pitwall.plans.history import HISTORY_SQL_VIEWS
from tests.conftest import duck_for


def test_beat_rank_matches_dense_solution(spark, sf001):
    got = {r["driver_id"]: r["score"] for r in q.driver_beat_rank(spark, sf001).collect()}
    con = duck_for(sf001)
    rows = con.execute(
        "WITH " + HISTORY_SQL_VIEWS + " SELECT race_id, driver_id, position_order FROM cur_results"
        " WHERE race_id IN (SELECT race_id FROM cur_races)"
    ).fetchdf()
    drivers = sorted(rows["driver_id"].unique())
    idx = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))  # w[j, i]: races in which i finished ahead of j
    for _, race in rows.groupby("race_id"):
        for _, a in race.iterrows():
            for _, b in race.iterrows():
                if a["position_order"] < b["position_order"]:
                    w[idx[b["driver_id"]], idx[a["driver_id"]]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for j in range(n):
        m[:, j] = w[j] / out[j] if out[j] > 0 else 1.0 / n
    # score = 0.15/N + 0.85 * M score, solved exactly.
    score = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert set(got) == set(drivers)
    assert abs(sum(got.values()) - 1) < 1e-9
    for d in drivers:
        assert abs(got[d] - score[idx[d]]) <= 1e-6 * score[idx[d]]


def _labels(con) -> pd.DataFrame:
    return con.execute(
        "WITH " + HISTORY_SQL_VIEWS + " SELECT r.race_id, r.driver_id, ra.race_year,"
        " CAST(coalesce(r.position BETWEEN 1 AND 3, false) AS DOUBLE) AS y"
        " FROM cur_results r JOIN cur_races ra USING (race_id)"
    ).fetchdf()
