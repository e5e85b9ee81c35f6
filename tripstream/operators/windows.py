"""Tumbling-window counts, the same function for batch and streaming input.

Windows are ``[start, start + width)`` aligned to the epoch in UTC, so an
hourly window starts on a whole hour and a time on a boundary belongs to the
later window.  Rows with a null time are in no window.  The count is one hash
aggregation keyed by ``(window, keys...)`` with map-side partial aggregation:
a hot key (one taxi stand taking a tenth of all drop-offs) is collapsed to one
partial row per task before the shuffle, so it cannot skew the reducers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.functions import epoch_seconds, utc_text


def window_counts(
    df: DataFrame,
    ts: str,
    width: str,
    keys: Sequence[str] = (),
    count_name: str = "count",
) -> DataFrame:
    """Rows per window (and keys): ``window_start, window_end, *keys, count``.

    Works on a streaming frame too; put ``withWatermark(ts, ...)`` on ``df``
    first for append output.
    """
    counted = (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.window(F.col(ts), width).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        count_name,
    )


def hour_label(window_start: Column) -> Column:
    """Folder label of an hourly window: ``(hour + 1) * 360000``."""
    return (F.hour(window_start) + 1) * F.lit(360000)


def window_date(window_start: Column) -> Column:
    """UTC date of a window start, ``yyyy-MM-dd``."""
    return F.date_format(window_start, "yyyy-MM-dd")


def as_text_bounds(counts: DataFrame) -> DataFrame:
    """Window bounds written as ``yyyy-MM-dd HH:mm:ss`` text."""
    rest = [c for c in counts.columns if c not in ("window_start", "window_end")]
    return counts.select(
        utc_text(F.col("window_start")).alias("window_start"),
        utc_text(F.col("window_end")).alias("window_end"),
        *rest,
    )


def with_epoch(counts: DataFrame, name: str = "time") -> DataFrame:
    """Add the window start in epoch seconds."""
    return counts.withColumn(name, epoch_seconds(F.col("window_start")))
