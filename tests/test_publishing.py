"""Season files: exact round trips of awkward text, repeated runs and damage."""

from __future__ import annotations

import os

import pytest

from pitwall import queries as q
from pitwall.plans import publishing, reports as rep
from tests.compare import spark_rows
from tests.conftest import duck_for

COLUMNS = "race_year int, driver_name string, points int"
# Made-up names with everything that a text file could garble.
NAMES = ["plain", "", None, " outer spaces ", 'say "hi", ok', "two\nlines", "carriage\r\nreturn", "\r", "\n", "back\\slash", "\\", '\\"', '"', '""', "Žoë Ñandú 漢",
         ",", "#no comment", "null", "\\N", "\t", "a" * 5000, "'", " ", " "]


def _rows(found):
    return sorted(map(repr, map(tuple, found.collect())))


def test_text_comes_back_to_the_character(spark, scratch):
    rows = [(2000 + i % 3, name, i if i % 5 else None) for i, name in enumerate(NAMES)] + [(2001, "plain", 1)] * 3 + [(1999, None, None)]
    report = spark.createDataFrame(rows, COLUMNS).repartition(3)
    for _ in range(2):  # publishing again replaces the files
        found = {r.race_year: (r.rows, r.points) for r in publishing.publish_seasons({"race_results": report}, scratch).collect()}
    assert found == {y: (len(own), sum(p for p in own if p is not None) if any(p is not None for p in own) else None)
                     for y in (1999, 2000, 2001, 2002) for own in [[r[2] for r in rows if r[0] == y]]}
    assert _rows(publishing.read_seasons(report, f"{scratch}/race_results")) == sorted(map(repr, rows))


def test_a_season_that_differs_stops_the_job(spark, scratch):
    before = spark.createDataFrame([(2000, "a", 1), (2001, "b", 2)], COLUMNS)
    publishing.publish_seasons({"race_results": before}, scratch)
    with pytest.raises(publishing.PublishError, match="season 2001"):
        publishing.publish_seasons({"race_results": before.where("race_year = 2000")}, scratch)
    assert os.path.isdir(f"{scratch}/race_results/season=2001")


def test_no_rows(spark, scratch):
    assert publishing.publish_seasons({"race_results": spark.createDataFrame([], COLUMNS)}, scratch).count() == 0


def test_published_seasons_equal_the_reports(spark, sf001):
    want = []
    for name, sql, points in (("race_results", rep.RACE_RESULTS_SQL, "points"), ("driver_standings", rep.DRIVER_STANDINGS_SQL, "total_points"),
                              ("constructor_standings", rep.CONSTRUCTOR_STANDINGS_SQL, "total_points")):
        want += duck_for(sf001).execute(f"SELECT '{name}', race_year, count(*), CAST(sum({points}) AS BIGINT) FROM ({sql}) GROUP BY 2").fetchall()
    assert sorted(spark_rows(q.publish_season_files(spark, sf001))[1]) == sorted(want)
