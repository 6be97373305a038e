"""The stored warehouse: delivery-by-delivery loading against its reference SQL and against the
one-pass history, reruns, partition behaviour and failure before writing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from pitwall import queries as q
from pitwall.plans import history as hist
from pitwall.plans import reports as rep
from pitwall.plans import warehouse as W
from pitwall.sources import DeliveriesThrough, ParquetFeedStore
from pitwall.sources.readers import FrameStore
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for

LOAD_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    """A warehouse after loading every delivery of the smallest archive in date order."""
    wh = q.new_warehouse(spark)
    counts = W.load_history(wh, ParquetFeedStore(sf001), LOAD_TIME)
    return wh, counts


def test_load_history_counts_match_reference_sql(loaded, sf001):
    _, counts = loaded
    assert_same_rows(counts, duck_for(sf001), hist.TABLE_COUNTS_SQL)


@pytest.mark.parametrize("layer,name,sql", [
    ("processed", "results", hist.CURRENT_RESULTS_SQL),
    ("processed", "pit_stops", hist.CURRENT_PIT_STOPS_SQL),
    ("processed", "lap_times", hist.CURRENT_LAP_TIMES_SQL),
    ("processed", "qualifying", hist.CURRENT_QUALIFYING_SQL),
    ("processed", "circuits", hist.LATEST_CIRCUITS_SQL),
    ("processed", "races", hist.LATEST_RACES_SQL),
    ("processed", "constructors", hist.LATEST_CONSTRUCTORS_SQL),
    ("processed", "drivers", hist.LATEST_DRIVERS_SQL),
    ("presentation", "race_results", rep.RACE_RESULTS_SQL),
    ("presentation", "driver_standings", rep.DRIVER_STANDINGS_SQL),
    ("presentation", "constructor_standings", rep.CONSTRUCTOR_STANDINGS_SQL),
    ("presentation", "calculated_race_results", rep.CALCULATED_RACE_RESULTS_SQL),
])
def test_loaded_tables_match_reference_sql(loaded, sf001, layer, name, sql):
    wh, _ = loaded
    assert_same_rows(wh.table(layer, name), duck_for(sf001), sql)


def test_one_pass_backfill_equals_delivery_by_delivery(loaded, spark, sf001):
    wh, _ = loaded
    other = q.new_warehouse(spark)
    W.backfill(other, ParquetFeedStore(sf001), LOAD_TIME)
    for layer, names in (("processed", W.FEEDS), ("presentation", W.PRESENTATION_TABLES)):
        for name in names:
            a, b = spark_rows(wh.table(layer, name)), spark_rows(other.table(layer, name))
            assert a[0] == b[0]
            assert sorted(map(repr, a[1])) == sorted(map(repr, b[1])), f"{layer}.{name} differs"


def test_rerun_of_last_delivery_changes_nothing(spark, sf001):
    store = ParquetFeedStore(sf001)
    plan = W.delivery_feeds(spark, store)
    last = max(plan)
    wh = q.new_warehouse(spark)
    W.backfill(wh, DeliveriesThrough(store, last, inclusive=False), LOAD_TIME)
    W.ingest_batch(wh, store, last, feeds=plan[last], load_time=LOAD_TIME)
    W.refresh_reports(wh, last, LOAD_TIME)
    before = {n: sorted(map(repr, spark_rows(wh.table(l, n))[1]))
              for l, names in (("processed", W.FEEDS), ("presentation", W.PRESENTATION_TABLES)) for n in names}
    found = W.rerun_delivery(wh, store, last, LOAD_TIME)
    assert found["results"] > 0
    after = {n: sorted(map(repr, spark_rows(wh.table(l, n))[1]))
             for l, names in (("processed", W.FEEDS), ("presentation", W.PRESENTATION_TABLES)) for n in names}
    assert before == after


def test_untouched_partitions_keep_their_files(spark, sf001):
    store = ParquetFeedStore(sf001)
    dates = sorted(r[0] for r in store.read_raw(spark, "results").select("file_date").distinct().collect())
    wh = W.Warehouse(spark, q.new_warehouse(spark).root, race_group_size=5)
    W.ingest_fact(wh, store, "results", dates[0], load_time=LOAD_TIME)
    root = wh.path("processed", "results")
    files_before = {p: sorted(os.listdir(os.path.join(root, p))) for p in os.listdir(root) if p.startswith("race_group=")}
    W.ingest_fact(wh, store, "results", dates[1], load_time=LOAD_TIME)
    files_after = {p: sorted(os.listdir(os.path.join(root, p))) for p in os.listdir(root) if p.startswith("race_group=")}
    touched = {f"race_group={g}" for g in
               (r[0] for r in store.read(spark, "results", dates[1]).selectExpr("floor(raceId / 5)").distinct().collect())}
    unchanged = [p for p in files_before if p not in touched]
    assert unchanged, "the second delivery should leave some race groups alone"
    for p in unchanged:
        assert files_before[p] == files_after[p]


def test_partitions_stay_few_however_many_races_there_are(spark):
    wh = q.new_warehouse(spark)
    groups = lambda races: spark.range(*races).withColumnRenamed("id", "race_id").select(wh.race_group()).distinct().count()
    assert groups((0, 10_000_000, 50)) < 300
    # A week's races are neighbours, so they share one or two partitions.
    assert groups((9_000_000, 9_010_000)) <= 2 and groups((0, 6_400)) > 32


def test_ingest_batch_counts_first_delivery(spark, sf001):
    assert_same_rows(q.ingest_batch(spark, sf001), duck_for(sf001), hist.FIRST_DELIVERY_COUNTS_SQL)


def test_ingest_batch_fails_before_writing_when_a_feed_is_missing(spark, sf001):
    store = ParquetFeedStore(sf001)
    plan = W.delivery_feeds(spark, store)
    date, feeds = next((d, f) for d, f in plan.items() if len(f) < 8)
    wh = q.new_warehouse(spark)
    with pytest.raises(W.MissingDeliveryError):
        W.ingest_batch(wh, store, date)
    assert not os.path.exists(wh.path("processed", "circuits"))
    with pytest.raises(ValueError):
        W.ingest_batch(wh, store, "2024-13-01")
    with pytest.raises(ValueError):
        W.ingest_batch(wh, store, date, feeds=["circuits", "weather"])


def test_drop_delivery_races(spark, sf001):
    assert_same_rows(q.drop_delivery_races(spark, sf001), duck_for(sf001), hist.DROP_NEWEST_DELIVERY_RACES_SQL)


def test_conflicting_keys_fail_before_writing(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    store = ParquetFeedStore(odd)
    wh = q.new_warehouse(spark)
    dates = sorted(r[0] for r in store.read_raw(spark, "lap_times").select("file_date").distinct().collect())
    with pytest.raises(Exception, match="duplicate"):
        for d in dates:
            W.ingest_fact(wh, store, "lap_times", d, load_time=LOAD_TIME)


def test_drop_then_append_restores_the_delivery(spark, sf001):
    store = ParquetFeedStore(sf001)
    last = sorted(r[0] for r in store.read_raw(spark, "results").select("file_date").distinct().collect())[-1]
    wh = q.new_warehouse(spark)
    W.backfill(wh, DeliveriesThrough(store, last, inclusive=False), LOAD_TIME, tables=["results"])
    W.ingest_fact(wh, store, "results", last, load_time=LOAD_TIME)
    loaded = sorted(map(repr, spark_rows(wh.table("processed", "results"))[1]))
    W.drop_delivery_races(wh, store, last)
    W.append_delivery(wh, store, last, LOAD_TIME)
    # Rows of the dropped races that came from earlier deliveries are gone for good; everything
    # else, and every row of the delivery itself, is back.
    after = spark_rows(wh.table("processed", "results"))[1]
    assert len(after) <= len(loaded)
    assert set(map(repr, after)) <= set(loaded)
    named = {r[0] for r in store.read_raw(spark, "results", last).select("raceId").distinct().collect()}
    mine = [r for r in wh.table("processed", "results").collect() if r["race_id"] in named]
    assert all(r["file_date"] == last for r in mine)


def test_layers_are_named_in_the_catalog(loaded, spark):
    wh, counts = loaded
    W.register_layers(wh, "proc_test", "pres_test")
    expected = {r["table_name"]: r["rows"] for r in counts.collect()}
    assert spark.table("proc_test.results").count() == expected["results"]
    assert spark.sql("SELECT count(*) FROM pres_test.driver_standings").first()[0] == expected["driver_standings"]


def _sorted(df):
    return sorted(map(repr, spark_rows(df)[1]))


@pytest.mark.parametrize("query,sql", [
    (q.ingest_circuits, hist.LATEST_CIRCUITS_SQL),
    (q.ingest_races, hist.LATEST_RACES_SQL),
    (q.ingest_constructors, hist.LATEST_CONSTRUCTORS_SQL),
    (q.ingest_drivers, hist.LATEST_DRIVERS_SQL),
    (q.ingest_results, hist.CURRENT_RESULTS_SQL),
    (q.ingest_qualifying, hist.CURRENT_QUALIFYING_SQL),
    (q.rerun_delivery, hist.CURRENT_RESULTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_named_warehouse_queries(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_for(sf001), sql)


def test_a_delivery_of_new_races_takes_few_jobs(spark, tmp_path):
    def qualifying(race_id, file_date, position=1):
        return (race_id, race_id, 1, 1, 44, position, "1:20.1", None, None, file_date)

    names = ["qualifyId", "raceId", "driverId", "constructorId", "number", "position", "q1", "q2", "q3", "file_date"]
    fields = {f.name: f for f in W.feed_schema("qualifying").fields}
    rows = [qualifying(1, "2024-03-03"), qualifying(2, "2024-03-10"), qualifying(2, "2024-03-10"),
            qualifying(3, "2024-03-17"), qualifying(3, "2024-03-17", position=2)]
    frame = spark.createDataFrame(rows, T.StructType([fields[n] for n in names]))
    wh, store = W.Warehouse(spark, str(tmp_path / "wh")), FrameStore({"qualifying": frame})
    W.ingest_fact(wh, store, "qualifying", "2024-03-03")

    group = f"load-{tmp_path.name}"
    spark.sparkContext.setJobGroup(group, "one delivery")
    try:
        load = W.ingest_fact(wh, store, "qualifying", "2024-03-10")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (load.rows_read, load.rows_loaded) == (2, 1)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) <= 8

    with pytest.raises(W.SourceKeyError):
        W.ingest_fact(wh, store, "qualifying", "2024-03-17")
    assert sorted(r.race_id for r in wh.table("processed", "qualifying").collect()) == [1, 2]
