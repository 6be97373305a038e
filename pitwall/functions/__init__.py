"""Column expressions shared by pitwall's jobs; all run inside Spark's generated code."""

from pitwall.functions.columns import (
    full_name,
    lap_time_ms,
    missing_to_null,
    position_score,
    race_timestamp,
    whole_points,
)

__all__ = [
    "full_name",
    "lap_time_ms",
    "missing_to_null",
    "position_score",
    "race_timestamp",
    "whole_points",
]
