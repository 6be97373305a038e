"""Streaming jobs: their final state against reference SQL, and restarts against a landing
folder that receives deliveries over time."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import queries as q
from pitwall.plans import audit as aud
from pitwall.plans import history as hist
from pitwall.plans import reports as rep
from pitwall.plans import warehouse as W
from pitwall.session import scratch_path
from pitwall.sources import LandingFolder, ParquetFeedStore
from pitwall.sources.feeds import feed
from pitwall.streaming import jobs as st
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def test_stream_ingest_results(spark, sf001):
    assert_same_rows(q.stream_ingest_results(spark, sf001), duck_for(sf001), hist.CURRENT_RESULTS_SQL)


def test_stream_live_positions(spark, sf001):
    assert_same_rows(q.stream_live_positions(spark, sf001), duck_for(sf001), st.LIVE_POSITIONS_SQL)


def test_stream_dedup_lap_times(spark, sf001):
    assert_same_rows(q.stream_dedup_lap_times(spark, sf001), duck_for(sf001), st.DEDUP_LAP_TIMES_SQL)


def test_stream_late_row_alerts(spark, sf001):
    assert_same_rows(q.stream_late_row_alerts(spark, sf001), duck_for(sf001), aud.LATE_ROWS_REPORT_SQL)


def test_stream_driver_standings(spark, sf001):
    assert_same_rows(q.stream_driver_standings(spark, sf001), duck_for(sf001), rep.DRIVER_STANDINGS_SQL)


def test_results_stream_survives_restarts(spark, sf001, scratch):
    """Deliveries land as JSON-lines files over time; the stream is stopped and started again
    between arrivals on one checkpoint, and ends exactly where a single batch load ends."""
    archive = ParquetFeedStore(sf001)
    landing = os.path.join(scratch, "landing")
    dates = sorted(r[0] for r in archive.read_raw(spark, "results").select("file_date").distinct().collect())
    wh = q.new_warehouse(spark)
    checkpoint = scratch_path(spark, "restart")
    store = LandingFolder(landing)
    for chunk in (dates[:2], dates[2:5], [], dates[5:]):
        for d in chunk:
            rows = archive.read_raw(spark, "results", d).drop("file_date")
            rows.coalesce(1).write.mode("overwrite").json(os.path.join(landing, d, "results.json"))
        st.run_to_end(st.ingest_results_stream(spark, store, wh, checkpoint, load_time=q.load_time_of(spark)))
    assert_same_rows(wh.table("processed", "results"), duck_for(sf001), hist.CURRENT_RESULTS_SQL)
    # Starting again with nothing new changes nothing.
    before = wh.table("processed", "results").count()
    st.run_to_end(st.ingest_results_stream(spark, store, wh, checkpoint, load_time=q.load_time_of(spark)))
    assert wh.table("processed", "results").count() == before
    assert isinstance(wh, W.Warehouse)


def test_late_rows_of_a_delivery_that_arrives_in_two_parts(spark, sf001, scratch):
    """A lap file split over two micro-batches counts as much as in one, and rows without a race are left out."""
    archive = ParquetFeedStore(sf001)
    landing = os.path.join(scratch, "feeds")
    names = [*st.LATE_FEEDS, "races"]
    parts = {n: archive.read_raw(spark, n).randomSplit([0.5, 0.5], 3) if n == "lap_times" else [archive.read_raw(spark, n)] for n in names}
    store, root, checkpoint = ParquetFeedStore(landing), scratch_path(spark, "late"), scratch_path(spark, "late-checkpoint")
    for turn in range(2):
        for n in names:
            if turn < len(parts[n]):
                parts[n][turn].write.mode("append").parquet(f"{landing}/{n}.parquet")
        st.run_to_end(st.late_row_alerts_stream(spark, store, root, checkpoint))
    assert_same_rows(st.late_rows(spark, root), duck_for(sf001), aud.LATE_ROWS_REPORT_SQL)


def test_stream_pit_stop_laps(spark, sf01):
    assert_same_rows(q.stream_pit_stop_laps(spark, sf01), duck_for(sf01), st.PIT_STOP_LAPS_SQL)


def _deliver(spark, store, name, rows, schema):
    """Add rows that hold some of a feed's fields as a new file."""
    full = T.StructType([*feed(name).fields.fields, T.StructField("file_date", T.StringType())])
    own = spark.createDataFrame(rows, schema)
    own.select(*[(F.col(f.name) if f.name in own.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in full]).coalesce(1).write.mode("append").parquet(store.path(name))


LAPS = "raceId long, driverId long, lap int, position int, milliseconds int, file_date string"


def test_board_over_restarts_keeps_few_partitions(spark, scratch):
    """Made-up laps: sent again, sent late, and of races whose ids are far apart."""
    store, board, checkpoint = ParquetFeedStore(os.path.join(scratch, "feeds")), scratch_path(spark, "board"), scratch_path(spark, "board-checkpoint")
    far = [(1000 * r, 1, 1, 1, 90, "2024-01-07") for r in range(2, 600)]
    for rows in ([(1, 1, 1, 4, 90, "2024-01-07"), (1, 1, 3, 3, 91, "2024-01-07"), (1, 2, 2, None, 92, "2024-01-07"), *far],
                 [(1, 1, 2, 1, 93, "2024-01-14"), (1, 1, 3, 2, None, "2024-01-14"), (1, None, 9, 1, 94, "2024-01-14")],
                 [(1, 2, 1, 5, 95, "2024-01-21"), (1, 2, 1, 5, 95, "2024-01-21")]):
        _deliver(spark, store, "lap_times", rows, LAPS)
        st.run_to_end(st.live_positions_stream(spark, store, board, checkpoint))
    found = st.read_board(spark, board)
    assert {tuple(r) for r in found.where("race_id = 1").collect()} == {(1, 1, 3, 2, None, 3), (1, 2, 2, None, 92, 2)}
    assert found.count() == len(far) + 2
    assert len([p for p in os.listdir(board) if p.startswith("race_group=")]) < 200


def test_passed_laps_are_in_few_files(spark, scratch):
    """Made-up laps of races whose ids are far apart."""
    store, out = ParquetFeedStore(os.path.join(scratch, "feeds")), scratch_path(spark, "passed")
    _deliver(spark, store, "lap_times", [(1000 * r, 1, 1, 1, 90, "2024-01-07") for r in range(600)], LAPS)
    st.run_to_end(st.dedup_lap_times_stream(spark, store, out, scratch_path(spark, "passed-checkpoint")))
    assert st.read_passed_laps(spark, out).count() == 600
    assert sum(len([f for f in files if f.endswith(".parquet")]) for _, _, files in os.walk(out)) < 200


def test_pit_stops_meet_their_laps_over_restarts(spark, scratch):
    """Made-up deliveries: laps before and after their stop, too far apart, repeated, and never sent."""
    stops = [(1, 1, "1", 5, 20, "2024-01-07"), (1, 2, "1", 6, 21, "2024-01-07"), (1, 2, "1", 6, 21, "2024-01-07"), (1, 3, "1", 7, 22, "2024-01-07"),
             (1, None, "1", 5, 23, "2024-01-07"), (1, 2, "1", 6, 25, "2024-01-28"), (2, 1, "1", 5, None, "2024-03-10"), (2, 9, "1", 5, 26, "2024-03-10")]
    laps = [(1, 1, 5, 90, "2024-01-07"), (1, 1, 5, 91, "2024-01-28"), (1, 2, 6, 92, "2024-01-28"), (1, 2, 6, 92, "2024-01-28"), (1, None, 5, 93, "2024-01-07"),
            (1, 3, 7, 94, "2024-01-29"), (2, 1, 5, 95, "2024-03-03"), (2, 8, 5, 96, "2024-03-10"), (2, 8, 5, 96, "2024-03-24")]
    shape = {"pit_stops": (stops, "raceId long, driverId long, stop string, lap int, milliseconds int, file_date string"),
             "lap_times": (laps, "raceId long, driverId long, lap int, milliseconds int, file_date string")}
    store, out, checkpoint = ParquetFeedStore(os.path.join(scratch, "feeds")), scratch_path(spark, "stops"), scratch_path(spark, "stops-checkpoint")
    for day in ["2024-01-07", "2024-01-28", "2024-01-29", "2024-03-03", "2024-03-10", "2024-03-24"]:
        for name, (rows, schema) in shape.items():
            full = T.StructType([*feed(name).fields.fields, T.StructField("file_date", T.StringType())])
            own = spark.createDataFrame([r for r in rows if r[-1] == day], schema)
            own.select(*[(F.col(f.name) if f.name in own.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in full]).coalesce(1).write.mode("append").parquet(store.path(name))
        st.run_to_end(st.pit_stop_laps_stream(spark, store, out, checkpoint))
    days = lambda a, b: abs((date.fromisoformat(a) - date.fromisoformat(b)).days)
    want = set()
    for race, driver, stop, lap, ms, day in stops:
        own = [(m, d) for r, w, n, m, d in laps if driver is not None and (r, w, n) == (race, driver, lap) and days(d, day) <= 21]
        want |= {(race, driver, stop, lap, ms, m, day, d) for m, d in own or [(None, None)]}
    found = [tuple(r) for r in st.read_pit_stop_laps(spark, store, out).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    # Stops of January were passed on without a lap by the stream itself, once no lap could come any more.
    passed = spark.read.parquet(out).where("lap_ms is null").collect()
    assert {(r.race_id, r.driver_id) for r in passed} == {(1, 3), (1, None)}
    # Of the rows that wait, those too old to find a partner are gone.
    left = spark.read.parquet(f"{checkpoint}/waiting/1").select("file_date").distinct().collect()
    assert {r[0] for r in left} == {"2024-03-03", "2024-03-10", "2024-03-24"}
