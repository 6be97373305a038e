"""Structured Streaming versions of the incremental jobs.

Deliveries arrive as files; every job reads its feeds with the file stream source, keeps its
progress in a checkpoint folder (a restart neither loses nor repeats a delivery), and applies
each micro-batch's deliveries in date order to keyed tables, so replaying a batch after a
failure is harmless.
"""

from pitwall.streaming.jobs import (
    dedup_lap_times_stream,
    driver_standings_stream,
    ingest_results_stream,
    late_row_alerts_stream,
    late_rows,
    live_positions_stream,
    pit_stop_laps_stream,
    read_board,
    read_passed_laps,
    read_pit_stop_laps,
    run_to_end,
)

__all__ = [
    "dedup_lap_times_stream",
    "driver_standings_stream",
    "ingest_results_stream",
    "late_row_alerts_stream",
    "late_rows",
    "live_positions_stream",
    "pit_stop_laps_stream",
    "read_board",
    "read_passed_laps",
    "read_pit_stop_laps",
    "run_to_end",
]
