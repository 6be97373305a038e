"""Season and career analytics against their reference SQL over a whole feed archive."""

from __future__ import annotations

import pytest

from pitwall import queries as q
from pitwall.plans import seasons as sea
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.season_points_progression, sea.SEASON_POINTS_PROGRESSION_SQL),
    (q.constructor_points_progression, sea.CONSTRUCTOR_POINTS_PROGRESSION_SQL),
    (q.driver_career_summary, sea.DRIVER_CAREER_SUMMARY_SQL),
    (q.constructor_season_summary, sea.CONSTRUCTOR_SEASON_SUMMARY_SQL),
    (q.positions_gained, sea.POSITIONS_GAINED_SQL),
    (q.teammate_head_to_head, sea.TEAMMATE_HEAD_TO_HEAD_SQL),
    (q.win_streaks, sea.WIN_STREAKS_SQL),
    (q.driver_age_at_first_win, sea.DRIVER_AGE_AT_FIRST_WIN_SQL),
    (q.retirement_rates, sea.RETIREMENT_RATES_SQL),
    (q.season_points_share, sea.SEASON_POINTS_SHARE_SQL),
    (q.nationality_points, sea.NATIONALITY_POINTS_SQL),
    (q.rescored_standings, sea.RESCORED_STANDINGS_SQL),
    (q.qualifying_vs_race, sea.QUALIFYING_VS_RACE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), duck_for(sf01), sql)
