"""Declared schemas and keys of the eight racing feeds.

Schemas are declared, never inferred. Field names are the provider's own; the processed tables
rename them to snake_case (see :mod:`pitwall.plans.conform`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    """One feed of a delivery.

    ``fields`` is the declared schema in file order (CSV binds by position, JSON and Parquet by
    name). ``raw_key`` names the fields that identify a row within one delivery; ``key`` names the
    processed table's merge key. ``file`` and ``layout`` describe the landing-folder form.
    """

    name: str
    kind: str  # "snapshot": redelivered whole, last load wins; "fact": rows for new races, upserted
    fields: T.StructType
    raw_key: tuple[str, ...]
    key: tuple[str, ...]
    file: str
    layout: str  # csv_header | csv_folder | json_lines | json_array | json_array_folder

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields.fields]


L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
NAME = T.StructType([T.StructField("forename", S), T.StructField("surname", S)])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in [
        Feed(
            "circuits", "snapshot",
            _schema(("circuitId", L), ("circuitRef", S), ("name", S), ("location", S), ("country", S),
                    ("lat", D), ("lng", D), ("alt", I), ("url", S)),
            ("circuitId",), ("circuit_id",), "circuits.csv", "csv_header",
        ),
        Feed(
            "races", "snapshot",
            _schema(("raceId", L), ("year", I), ("round", I), ("circuitId", L), ("name", S), ("date", S),
                    ("time", S), ("url", S)),
            ("raceId",), ("race_id",), "races.csv", "csv_header",
        ),
        Feed(
            "constructors", "snapshot",
            _schema(("constructorId", L), ("constructorRef", S), ("name", S), ("nationality", S), ("url", S)),
            ("constructorId",), ("constructor_id",), "constructors.json", "json_lines",
        ),
        Feed(
            "drivers", "snapshot",
            _schema(("driverId", L), ("driverRef", S), ("number", I), ("code", S), ("name", NAME),
                    ("dob", T.DateType()), ("nationality", S), ("url", S)),
            ("driverId",), ("driver_id",), "drivers.json", "json_lines",
        ),
        Feed(
            "results", "fact",
            _schema(("resultId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
                    ("grid", I), ("position", I), ("positionText", S), ("positionOrder", I), ("points", D),
                    ("laps", I), ("time", S), ("milliseconds", I), ("fastestLap", I), ("rank", I),
                    ("fastestLapTime", S), ("fastestLapSpeed", S), ("statusId", I)),
            ("raceId", "driverId"), ("race_id", "driver_id"), "results.json", "json_lines",
        ),
        Feed(
            "pit_stops", "fact",
            _schema(("raceId", L), ("driverId", L), ("stop", S), ("lap", I), ("time", S), ("duration", S),
                    ("milliseconds", I)),
            ("raceId", "driverId", "stop"), ("race_id", "driver_id", "stop"), "pit_stops.json", "json_array",
        ),
        Feed(
            # File order: position comes before time.
            "lap_times", "fact",
            _schema(("raceId", L), ("driverId", L), ("lap", I), ("position", I), ("time", S), ("milliseconds", I)),
            ("raceId", "driverId", "lap"), ("race_id", "driver_id", "lap"), "lap_times", "csv_folder",
        ),
        Feed(
            # The key field is qualifyId in the files; the processed column is qualifying_id.
            "qualifying", "fact",
            _schema(("qualifyId", L), ("raceId", L), ("driverId", L), ("constructorId", L), ("number", I),
                    ("position", I), ("q1", S), ("q2", S), ("q3", S)),
            ("qualifyId", "raceId"), ("qualifying_id", "race_id"), "qualifying", "json_array_folder",
        ),
    ]
}

DIMENSION_FEEDS = tuple(n for n, f in FEEDS.items() if f.kind == "snapshot")
FACT_FEEDS = tuple(n for n, f in FEEDS.items() if f.kind == "fact")


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None
