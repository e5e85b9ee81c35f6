"""Readers for the feed tables (batch) and landed feed files (streams)."""

from tripstream.sources.tables import read_table, table_path
from tripstream.sources.feed import (
    action_log_stream,
    raw_line_stream,
    landed_trip_records,
    text_line_stream,
    trip_record_stream,
)

__all__ = [
    "read_table",
    "table_path",
    "action_log_stream",
    "raw_line_stream",
    "landed_trip_records",
    "text_line_stream",
    "trip_record_stream",
]
