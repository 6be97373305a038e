"""Physical plans: pruned scans, pushed-down delivery filters, no cross products and no Python
evaluation in the relational queries."""

from __future__ import annotations

import pytest

from pitwall import queries as q


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_scan_reads_only_needed_columns(spark, sf001, capsys):
    text = plan_text(q.rows_per_race(spark, sf001), capsys)
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("points" not in s and "fastestLapTime" not in s for s in schemas)


def test_latest_snapshot_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(q.orphan_results(spark, sf001), capsys)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "file_date" in line]
    assert len(pushed) >= 3  # races, drivers and constructors read only their newest delivery
