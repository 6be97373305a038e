"""Shared fixtures: one local Spark session and DuckDB views over the feed archives."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pitwall.queries import LOAD_TIME_SETTING
from pitwall.session import build_session, ensure_checkpoint_dir

FEED_TABLES = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying"]
FIXED_LOAD_TIME = "2025-01-01T00:00:00+00:00"


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        "pitwall-tests",
        **{"spark.sql.shuffle.partitions": "8", LOAD_TIME_SETTING: FIXED_LOAD_TIME},
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="pitwall-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="pitwall-test-")


def duck_for(feed_root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_dir(), "sf0.01")
