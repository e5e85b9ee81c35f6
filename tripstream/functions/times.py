"""Time parsing and formatting.

Feed times are text ``yyyy-MM-dd HH:mm:ss`` in UTC, sometimes with ``T`` in
place of the space.  Anything else - empty, ``not-a-time``, hour 25, 31 April -
becomes null instead of failing the job (ANSI casts would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact shape of a feed time, with space or ``T`` between date and time.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"

#: Text layout of window bounds in the hourly reports.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def feed_time(text: Column) -> Column:
    """Parse a feed time as a UTC instant; null when malformed or impossible.

    The zone offset is appended to the text so the result does not depend on
    the session time zone; the cast rejects impossible dates.
    """
    return F.when(text.rlike(FEED_TIME_PATTERN), F.concat(text, F.lit("+00:00")).try_cast("timestamp"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, as bigint."""
    return F.unix_seconds(ts)


def floor_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded toward minus infinity."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def utc_text(ts: Column) -> Column:
    """Format an instant as ``yyyy-MM-dd HH:mm:ss``.

    Jobs pin the session time zone to UTC (``tripstream.session.use_utc``), so
    the text is the UTC wall clock.
    """
    return F.date_format(ts, TEXT_TIME_FORMAT)
