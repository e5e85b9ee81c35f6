"""Action log: typed rows, quarantine of bad rows, hourly counts per action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Header rows read as data carry this action and no time.
HEADER_ACTION = "Action"


def _is_header():
    return (F.col("action") == HEADER_ACTION) & F.col("time").isNull()


def actions_typed(log: DataFrame) -> DataFrame:
    """``action, time, event_ts``: every row except header rows; ``event_ts``
    is ``time`` seconds after the epoch in UTC (null for a null time)."""
    return log.where(~F.coalesce(_is_header(), F.lit(False))).select(
        "action", "time", F.timestamp_seconds(F.col("time")).alias("event_ts")
    )


def action_rejects(log: DataFrame) -> DataFrame:
    """Quarantine: rows that are headers, have no time or no action, with the
    first reason that holds."""
    reason = (
        F.when(F.coalesce(_is_header(), F.lit(False)), F.lit("header"))
        .when(F.col("time").isNull(), F.lit("no_time"))
        .when(F.col("action").isNull(), F.lit("no_action"))
    )
    return log.select("action", "time", reason.alias("reason")).where(F.col("reason").isNotNull())


def action_hourly_count(typed: DataFrame, width: str = "1 hour") -> DataFrame:
    """Rows per exact action value (null is a key too) and window of their
    event time; rows without a time are left out.  Works on streams."""
    counted = (
        typed.where(F.col("event_ts").isNotNull())
        .groupBy("action", F.window("event_ts", width).alias("window"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.select(
        "action",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "count",
    )
