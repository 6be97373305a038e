"""Standing ranks: shared places with gaps (1, 1, 3)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def standing_rank(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """``rank()`` within ``partition``: rows tied on every ``order`` column share the lowest
    place and the next place skips."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.rank().over(w)


def points_then_wins(points: str = "total_points", wins: str = "wins") -> list[Column]:
    """Championship order: points descending with NULL last, then wins descending."""
    return [F.col(points).desc_nulls_last(), F.col(wins).desc_nulls_last()]
