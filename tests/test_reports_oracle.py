"""Reports and dominance queries against their reference SQL over whole feed archives."""

from __future__ import annotations

import pytest

from pitwall import queries as q
from pitwall.plans import reports as rep
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("season", [None, 1975])
def test_race_classification(spark, sf01, season):
    """Without a race name, the earliest race of the season asked for, or of the newest one."""
    df = q.race_classification(spark, sf01, season)
    report = q.race_results(spark, sf01)
    first = min((r for r in report.select("race_year", "race_date", "race_id", "race_name").distinct().collect()
                 if season in (None, r.race_year)), key=lambda r: (-r.race_year, r.race_date, r.race_id))
    assert df.count() > 0
    assert_same_rows(df, duck_for(sf01), rep.race_classification_sql(first.race_year, first.race_name))


def test_race_classification_no_match(spark, sf001):
    assert q.race_classification(spark, sf001, 2024, "no such race").count() == 0
