"""Exact order statistics as mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_median(col: str) -> Column:
    """The lower median: for an even count, the smaller of the two middle values.

    ``percentile_disc(0.5)`` is exactly that. It aggregates value counts, which combine map-side,
    so a hot group is pre-aggregated before the shuffle instead of being sorted in one task.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")

