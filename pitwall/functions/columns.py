"""Scalar column expressions.

Every function returns a built-in Spark ``Column`` expression, so it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider writes this two-character text for a missing value.
MISSING = "\\N"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def missing_to_null(col: Column | str) -> Column:
    """The text ``\\N`` becomes NULL; every other value, the empty string included, is kept."""
    return F.nullif(_c(col), F.lit(MISSING))


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    return F.concat(_c(forename), F.lit(" "), _c(surname))


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Race start: ``date`` and ``time`` joined by a space and read as ``yyyy-MM-dd HH:mm:ss`` UTC.

    NULL when the time is missing or the text does not parse; it never fails the job. The zone is
    written into the text, so the result does not depend on the session time zone.
    """
    text = F.concat(_c(date), F.lit(" "), _c(time), F.lit(" +00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def whole_points(points: Column | str) -> Column:
    """Points as an integer; a fractional value becomes NULL (and is reported by the loader)."""
    p = _c(points)
    return F.when(p == F.floor(p), p.try_cast("int"))


def is_fractional(points: Column | str) -> Column:
    p = _c(points)
    return p.isNotNull() & (p != F.floor(p))


def position_score(position: Column | str, places: int = 10) -> Column:
    """Era-neutral score of a finish: ``places + 1 - position`` (10 for a win with 10 places)."""
    return F.lit(places + 1) - _c(position)


# A session lap time, minutes:seconds.thousandths, e.g. 1:23.456.
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"


def lap_time_ms(text: Column | str) -> Column:
    """``m:ss.fff`` as milliseconds (60000 m + 1000 ss + fff); NULL for any other text."""
    t = _c(text)
    ok = t.rlike(LAP_TIME_PATTERN)
    minutes = F.regexp_extract(t, LAP_TIME_PATTERN, 1).cast("int")
    seconds = F.regexp_extract(t, LAP_TIME_PATTERN, 2).cast("int")
    millis = F.regexp_extract(t, LAP_TIME_PATTERN, 3).cast("int")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)
