"""Landing-folder readers and conforming on invented rows covering the feed's edge cases.

All names, places and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from pitwall.plans import warehouse as W
from pitwall.plans.conform import conform
from pitwall.queries import new_warehouse
from pitwall.sources import LandingFolder

LOAD_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture
def landing(scratch):
    root = os.path.join(scratch, "landing")
    d1, d2 = "2021-03-21", "2021-03-28"
    circuits = (
        "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
        '1,parque,"Parque, Norte",Valdéz,Ñuland,12.5,34.5,10,http://example.org/a\n'
        "2,ring,Örtring,Köln,Gerland,50.3,6.9,\\N,http://example.org/b\n"
    )
    write(f"{root}/{d1}/circuits.csv", circuits)
    write(f"{root}/{d2}/circuits.csv", circuits.replace("Parque, Norte", "Parque Sur"))
    write(f"{root}/{d2}/races.csv",
          "raceId,year,round,circuitId,name,date,time,url\n"
          "10,2021,1,1,Norte Grand Prix,2021-03-28,06:00:00,http://example.org/r\n"
          "11,2021,2,2,Ring Grand Prix,2021-04-18,\\N,http://example.org/s\n"
          "12,2021,3,2,Bad Time Grand Prix,2021-05-02,25:99:00,http://example.org/t\n")
    write(f"{root}/{d2}/constructors.json", "\n".join(json.dumps(x) for x in [
        {"constructorId": 1, "constructorRef": "alfa", "name": "Alfa", "nationality": "Nordic", "url": "u"},
        {"constructorId": 2, "constructorRef": "beta", "name": "Beta", "nationality": "Southern", "url": "u"},
    ]))
    write(f"{root}/{d2}/drivers.json", "\n".join(json.dumps(x) for x in [
        {"driverId": 1, "driverRef": "ana", "number": 71, "code": "ANA",
         "name": {"forename": "Ána", "surname": "Lúz"}, "dob": "1985-01-07", "nationality": "Nordic", "url": "u"},
        {"driverId": 2, "driverRef": "bo", "number": "\\N", "code": "\\N",
         "name": {"forename": "Bo", "surname": None}, "dob": "1990-02-30", "nationality": "Southern", "url": "u"},
    ]))
    write(f"{root}/{d2}/results.json", "\n".join(json.dumps(x) for x in [
        {"resultId": 100, "raceId": 10, "driverId": 1, "constructorId": 1, "number": 71, "grid": 3, "position": 1,
         "positionText": "1", "positionOrder": 1, "points": 25, "laps": 40, "time": "1:11:22.333",
         "milliseconds": 4282333, "fastestLap": 12, "rank": 2, "fastestLapTime": "1:41.234",
         "fastestLapSpeed": "181.2", "statusId": 1},
        {"resultId": 101, "raceId": 10, "driverId": 2, "constructorId": 2, "number": 5, "grid": 0,
         "position": "\\N", "positionText": "R", "positionOrder": 2, "points": 0.5, "laps": 3, "time": "\\N",
         "milliseconds": "\\N", "fastestLap": "\\N", "rank": 0, "fastestLapTime": "\\N",
         "fastestLapSpeed": "\\N", "statusId": 4},
        {"resultId": 99, "raceId": 10, "driverId": 2, "constructorId": 2, "number": 5, "grid": 0,
         "position": "\\N", "positionText": "R", "positionOrder": 2, "points": 0, "laps": 3, "time": "\\N",
         "milliseconds": "\\N", "fastestLap": "\\N", "rank": 0, "fastestLapTime": "\\N",
         "fastestLapSpeed": "\\N", "statusId": 4},
        {"resultId": 102, "raceId": None, "driverId": 3, "constructorId": 2, "positionText": "W",
         "positionOrder": 3, "points": 0},
    ]))
    write(f"{root}/{d2}/pit_stops.json", json.dumps([
        {"raceId": 10, "driverId": 1, "stop": "1", "lap": 20, "time": "17:05:23", "duration": "22.015",
         "milliseconds": 22015},
        {"raceId": 10, "driverId": 2, "stop": "1", "lap": 2, "time": "16:30:00", "duration": "1:02.345",
         "milliseconds": 62345},
    ], indent=2))
    # Lap splits are headerless and carry position before time.
    write(f"{root}/{d2}/lap_times/lap_times_split_1.csv", '10,1,1,1,"1:41.500",101500\n10,1,2,1,"1:37.250",97250\n')
    write(f"{root}/{d2}/lap_times/lap_times_split_2.csv", '10,2,1,2,"1:39.000",99000\n10,2,2,2,\\N,95000\n')
    write(f"{root}/{d2}/qualifying/qualifying_split_1.json", json.dumps([
        {"qualifyId": 7, "raceId": 10, "driverId": 1, "constructorId": 1, "number": 71, "position": 1,
         "q1": "1:29.000", "q2": "1:28.500", "q3": "1:28.100"},
    ], indent=2))
    write(f"{root}/{d2}/qualifying/qualifying_split_2.json", json.dumps([
        {"qualifyId": 8, "raceId": 10, "driverId": 2, "constructorId": 2, "number": 5, "position": 16,
         "q1": "", "q2": "\\N", "q3": "\\N"},
    ], indent=2))
    return root


def test_csv_keeps_quoted_commas_and_accents(spark, landing):
    store = LandingFolder(landing)
    rows = {r["circuitId"]: r for r in store.read(spark, "circuits", "2021-03-21").collect()}
    assert rows[1]["name"] == "Parque, Norte" and rows[1]["location"] == "Valdéz" and rows[1]["country"] == "Ñuland"
    assert rows[2]["alt"] is None and rows[2]["name"] == "Örtring"


def test_all_deliveries_read_in_one_scan(spark, landing):
    store = LandingFolder(landing)
    dates = sorted(r[0] for r in store.read_raw(spark, "circuits").select("file_date").distinct().collect())
    assert dates == ["2021-03-21", "2021-03-28"]


def test_race_timestamp_and_missing_time(spark, landing):
    races = conform(LandingFolder(landing).read(spark, "races", "2021-03-28"), "races", "feed", LOAD_TIME)
    rows = {r["race_id"]: r for r in races.collect()}
    assert rows[10]["race_timestamp"] == dt.datetime(2021, 3, 28, 6, 0)
    assert rows[11]["time"] is None and rows[11]["race_timestamp"] is None
    assert rows[12]["race_timestamp"] is None  # unparsable time: NULL, the load goes on
    assert rows[10]["data_source"] == "feed" and rows[10]["file_date"] == "2021-03-28"


def test_driver_name_and_missing_markers(spark, landing):
    drivers = conform(LandingFolder(landing).read(spark, "drivers", "2021-03-28"), "drivers")
    rows = {r["driver_id"]: r for r in drivers.collect()}
    assert rows[1]["name"] == "Ána Lúz" and rows[1]["dob"] == dt.date(1985, 1, 7)
    assert rows[2]["name"] is None and rows[2]["number"] is None and rows[2]["code"] is None
    assert rows[2]["dob"] is None  # 30 February does not parse


def test_lap_splits_bind_in_file_order(spark, landing):
    laps = conform(LandingFolder(landing).read(spark, "lap_times", "2021-03-28"), "lap_times")
    assert laps.columns[:6] == ["race_id", "driver_id", "lap", "time", "position", "milliseconds"]
    rows = {(r["driver_id"], r["lap"]): r for r in laps.collect()}
    assert len(rows) == 4
    assert rows[(1, 1)]["time"] == "1:41.500" and rows[(1, 1)]["position"] == 1
    assert rows[(2, 2)]["time"] is None and rows[(2, 2)]["milliseconds"] == 95000


def test_qualifying_key_and_empty_text(spark, landing):
    q = conform(LandingFolder(landing).read(spark, "qualifying", "2021-03-28"), "qualifying")
    rows = {r["qualifying_id"]: r for r in q.collect()}
    assert set(rows) == {7, 8}
    assert rows[8]["q1"] == "" and rows[8]["q2"] is None


def test_results_load_from_landing_folder(spark, landing):
    store = LandingFolder(landing)
    wh = new_warehouse(spark)
    load = W.ingest_fact(wh, store, "results", "2021-03-28", load_time=LOAD_TIME)
    assert (load.rows_read, load.rows_loaded, load.rows_quarantined, load.fractional_points) == (4, 2, 1, 1)
    rows = {r["driver_id"]: r for r in wh.table("processed", "results").collect()}
    assert rows[1]["points"] == 25 and rows[1]["position"] == 1
    # The lowest result id wins among rows of one race and driver.
    assert rows[2]["result_id"] == 99 and rows[2]["position"] is None and rows[2]["position_text"] == "R"
    assert rows[2]["rank"] == 0 and rows[2]["grid"] == 0
    quarantined = spark.read.parquet(wh.path("quarantine", "results")).collect()
    assert len(quarantined) == 1 and quarantined[0]["result_id"] == 102


def test_pit_stop_durations_stay_text(spark, landing):
    stops = conform(LandingFolder(landing).read(spark, "pit_stops", "2021-03-28"), "pit_stops").collect()
    assert sorted(r["duration"] for r in stops) == ["1:02.345", "22.015"]


def test_ingest_batch_from_landing_folder(spark, landing):
    wh = new_warehouse(spark)
    counts = {r["feed"]: r for r in W.ingest_batch(wh, LandingFolder(landing), "2021-03-28").collect()}
    assert counts["results"]["rows_quarantined"] == 1
    assert counts["lap_times"]["rows_loaded"] == 4
    assert counts["qualifying"]["rows_loaded"] == 2
    W.refresh_reports(wh, "2021-03-28", LOAD_TIME)
    report = {r["driver_name"]: r for r in wh.table("presentation", "race_results").collect()}
    # Driver 2 has no surname, so the name is NULL; the row is still reported.
    assert report["Ána Lúz"]["race_time"] == "06:00:00" and report["Ána Lúz"]["team"] == "Alfa"
    assert report[None]["position"] is None
    scores = wh.table("presentation", "calculated_race_results").collect()
    assert [(r["driver_id"], r["calculated_points"]) for r in scores] == [(1, 10)]


def test_landing_folder_with_missing_and_rejected_feeds(spark, landing):
    """One delivery holds circuits only, one everything, and one laps that contradict each other."""
    bad = "2021-04-18"
    write(f"{landing}/{bad}/results.json", json.dumps({"resultId": 110, "raceId": 11, "driverId": 1, "constructorId": 1, "position": 1,
                                                        "positionText": "1", "positionOrder": 1, "points": 25}))
    write(f"{landing}/{bad}/lap_times/split.csv", "11,1,1,1,1:40.000,100000\n11,1,1,2,1:41.000,101000\n")
    write(f"{landing}/{bad}/constructors.json", "")
    wh = new_warehouse(spark)
    told = {(r.file_date, r.feed): tuple(r)[2:] for r in W.load_landing(wh, LandingFolder(landing), LOAD_TIME).collect()}
    assert len(told) == 3 * 8
    loaded = {k: v[1:] for k, v in told.items() if v[0] == "loaded"}
    assert loaded == {
        ("2021-03-21", "circuits"): (2, 2, 0), ("2021-03-28", "circuits"): (2, 2, 0), ("2021-03-28", "races"): (3, 3, 0),
        ("2021-03-28", "constructors"): (2, 2, 0), ("2021-03-28", "drivers"): (2, 2, 0), ("2021-03-28", "results"): (4, 2, 1),
        ("2021-03-28", "pit_stops"): (2, 2, 0), ("2021-03-28", "lap_times"): (4, 4, 0), ("2021-03-28", "qualifying"): (2, 2, 0),
        (bad, "results"): (1, 1, 0),
    }
    assert told[bad, "lap_times"] == ("rejected", 2, 0, 0) and told[bad, "constructors"] == ("absent", 0, 0, 0)
    assert wh.table("processed", "lap_times").where("race_id = 11").count() == 0
    assert wh.table("presentation", "race_results").count() == 3 and wh.table("processed", "constructors").count() == 2


def test_landing_folder_without_a_feed_in_any_delivery(spark, scratch):
    write(f"{scratch}/2021-03-21/circuits.csv", 'circuitId,circuitRef,name,location,country,lat,lng,alt,url\n1,a,"Two ""big""\nlines, \\ ",b,c,1.5,2,3,u\n')
    wh = new_warehouse(spark)
    told = W.load_landing(wh, LandingFolder(scratch), LOAD_TIME).groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in told} == {"loaded": 1, "absent": 7}
    assert wh.table("processed", "circuits").first()["name"] == 'Two "big"\nlines, \\ '
    assert all(wh.table("processed", n).count() == 0 for n in W.FEEDS if n != "circuits")
    assert all(wh.table("presentation", n).count() == 0 for n in W.PRESENTATION_TABLES)
