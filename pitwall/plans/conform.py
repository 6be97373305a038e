"""Turn a feed frame (declared fields + ``file_date``) into processed-table columns.

One ``select`` per feed: snake_case names, spelled-out abbreviations, dropped ``url`` and
``statusId``, integer points, the flattened driver name, the parsed race start, and the lineage
columns ``data_source``, ``file_date`` and ``ingestion_date`` on every row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, race_timestamp, whole_points


def load_time_literal(load_time: _dt.datetime | None) -> Column:
    """One clock value per run, shared by every row the run writes."""
    ts = load_time or _dt.datetime.now(_dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def _lineage(data_source: str, load_time: _dt.datetime | None) -> list[Column]:
    return [
        F.lit(data_source).alias("data_source"),
        F.col("file_date"),
        load_time_literal(load_time).alias("ingestion_date"),
    ]


# Processed columns of each feed, in table order. ``data_source, file_date, ingestion_date``
# close every list except races, whose parsed start comes last.
# Each entry is a processed column name and the feed field it copies, or a function building the
# column expression (expressions are built lazily, when a session exists).
PROCESSED_COLUMNS: dict[str, list[tuple[str, object]]] = {
    "circuits": [
        ("circuit_id", "circuitId"),
        ("circuit_ref", "circuitRef"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("latitude", "lat"),
        ("longitude", "lng"),
        ("altitude", "alt"),
    ],
    "races": [
        ("race_id", "raceId"),
        ("race_year", "year"),
        ("round", "round"),
        ("circuit_id", "circuitId"),
        ("name", "name"),
        ("date", "date"),
        ("time", "time"),
    ],
    "constructors": [
        ("constructor_id", "constructorId"),
        ("constructor_ref", "constructorRef"),
        ("name", "name"),
        ("nationality", "nationality"),
    ],
    "drivers": [
        ("driver_id", "driverId"),
        ("driver_ref", "driverRef"),
        ("number", "number"),
        ("code", "code"),
        ("name", lambda: full_name(F.col("name.forename"), F.col("name.surname"))),
        ("dob", "dob"),
        ("nationality", "nationality"),
    ],
    "results": [
        ("result_id", "resultId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("position_text", "positionText"),
        ("position_order", "positionOrder"),
        ("points", lambda: whole_points(F.col("points"))),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastest_lap", "fastestLap"),
        ("rank", "rank"),
        ("fastest_lap_time", "fastestLapTime"),
        ("fastest_lap_speed", "fastestLapSpeed"),
        ("race_id", "raceId"),
    ],
    "pit_stops": [
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ],
    "lap_times": [
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("lap", "lap"),
        ("time", "time"),
        ("position", "position"),
        ("milliseconds", "milliseconds"),
    ],
    "qualifying": [
        ("qualifying_id", "qualifyId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ],
}

LINEAGE = ["data_source", "file_date", "ingestion_date"]


def _expr(source) -> Column:
    return F.col(source) if isinstance(source, str) else source()


def processed_column_names(feed: str) -> list[str]:
    names = [n for n, _ in PROCESSED_COLUMNS[feed]] + LINEAGE
    return names + ["race_timestamp"] if feed == "races" else names


def conform(
    df: DataFrame,
    feed: str,
    data_source: str = "",
    load_time: _dt.datetime | None = None,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Processed columns of ``feed`` from a declared feed frame, lineage stamped.

    ``extra`` columns (computed from the feed fields, e.g. load checks) are appended.
    """
    cols = [_expr(src).alias(name) for name, src in PROCESSED_COLUMNS[feed]] + _lineage(data_source, load_time)
    if feed == "races":
        cols.append(race_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"))
    return df.select(*cols, *(extra or []))
