"""Audits against their reference SQL, and checks of the non-SQL parts."""

from __future__ import annotations

import os

import pytest

from pitwall import queries as q
from pitwall.plans import audit as aud
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.orphan_results, aud.ORPHAN_RESULTS_SQL),
    (q.late_rows_report, aud.LATE_ROWS_REPORT_SQL),
    (q.result_corrections, aud.RESULT_CORRECTIONS_SQL),
    (q.delivery_audit, aud.DELIVERY_AUDIT_SQL),
    (q.profile_results, aud.PROFILE_RESULTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), duck_for(sf01), sql)


def test_quarantine_report_writes_rows(spark, sf01, scratch):
    path = os.path.join(scratch, "quarantine")
    df = q.quarantine_report(spark, sf01, path)
    assert_same_rows(df, duck_for(sf01), aud.QUARANTINE_REPORT_SQL)
    written = spark.read.parquet(path)
    assert set(written.columns) == {"feed", "file_date", "reason", "row"}
    assert written.count() == df.groupBy().sum("rows").first()[0]


def test_dimension_changes_lists_sorted_fields(spark, sf01):
    rows = q.dimension_changes(spark, sf01).collect()
    assert rows, "the archive holds renamed circuits and teams"
    for r in rows:
        names = r["changed_fields"].split(",")
        assert names == sorted(names)
        assert r["previous_file_date"] < r["file_date"]


def test_dimension_changes_brute_force(spark, sf001):
    got = {(r["table_name"], r["id"], r["file_date"]): r for r in q.dimension_changes(spark, sf001).collect()}
    con = duck_for(sf001)
    expected = {}
    for table, id_col in (("circuits", "circuitId"), ("races", "raceId"), ("constructors", "constructorId"),
                          ("drivers", "driverId")):
        cur = con.execute(f"SELECT * FROM {table} ORDER BY {id_col}, file_date")
        cols = [d[0] for d in cur.description]
        prev = {}
        for row in cur.fetchall():
            rec = dict(zip(cols, row))
            key = rec[id_col]
            if key in prev:
                changed = sorted(c for c in cols if c not in (id_col, "file_date") and prev[key][c] != rec[c])
                if changed:
                    expected[(table, key, rec["file_date"])] = (",".join(changed), prev[key]["file_date"])
            prev[key] = rec
    assert set(got) == set(expected)
    for k, (fields, previous) in expected.items():
        assert got[k]["changed_fields"] == fields
        assert got[k]["previous_file_date"] == previous


def test_preview_circuits(spark, sf001):
    rows = q.preview_circuits(spark, sf001, 5).collect()
    assert len(rows) == 5
    assert len({r["circuit_id"] for r in rows}) == 5
    assert len(q.preview_circuits(spark, sf001, 100000).collect()) == q._current(spark, sf001, "circuits")[0].count()


def test_late_rows_are_counted_before_they_meet_the_calendar(spark, sf001):
    plan = q.late_rows_report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    counts = [i for i, line in enumerate(plan) if "count(1) AS" in line]
    below = [next(line for line in plan[i + 1:] if "Project" not in line and "Filter" not in line) for i in counts]
    assert len(below) == 4 and all("Relation" in line for line in below)
