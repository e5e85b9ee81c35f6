"""Relational building blocks, each a function of DataFrames to a DataFrame."""

from tripstream.operators.dropoffs import trip_canonical, trip_dropoffs
from tripstream.operators.lines import accepted_trips, classify_lines, line_rejects, parse_lines
from tripstream.operators.quality import file_quality
from tripstream.operators.lateness import flag_late, late_rows, late_rows_per_window, watermark_before
from tripstream.operators.windows import window_counts
from tripstream.operators.zones import ZoneGrid, assign_zone, cell_table, zone_catalog
from tripstream.operators.trends import dense_pairs, pair_counts, trend_report, trend_rows, trend_rows_lag
from tripstream.operators.actions import action_hourly_count, action_rejects, actions_typed
from tripstream.operators.words import word_count
from tripstream.operators.upsert import WindowCountTable

__all__ = [
    "trip_canonical",
    "trip_dropoffs",
    "accepted_trips",
    "classify_lines",
    "line_rejects",
    "parse_lines",
    "file_quality",
    "flag_late",
    "late_rows",
    "late_rows_per_window",
    "watermark_before",
    "window_counts",
    "assign_zone",
    "ZoneGrid",
    "cell_table",
    "zone_catalog",
    "dense_pairs",
    "pair_counts",
    "trend_report",
    "trend_rows",
    "trend_rows_lag",
    "action_hourly_count",
    "action_rejects",
    "actions_typed",
    "word_count",
    "WindowCountTable",
]
