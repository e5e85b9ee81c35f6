"""Late rows against a sequential replay of the feed in file arrival order."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from tripstream.operators import lateness
from tripstream.plans import batch
from tripstream.sources import read_table

from helpers import spark_rows

_TIME = re.compile(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}")


def _feed_time(text):
    if text is None or not _TIME.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text[:10] + " " + text[11:], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _replay(records):
    """Read files one by one in (arrival, file_name) order, keeping the
    latest drop-off seen so far; a row is late when earlier than that minus
    30 minutes."""
    files = defaultdict(list)
    for r in records:
        files[r["file_name"]].append(r)
    order = sorted(files, key=lambda f: (min(r["arrived_at"] for r in files[f]), f))
    seen, late = None, []
    for f in order:
        times = [_feed_time(r["col_4"]) for r in files[f]]
        if seen is not None:
            mark = seen - dt.timedelta(minutes=30)
            late += [(f, r["arrived_at"], t, mark) for r, t in zip(files[f], times) if t is not None and t < mark]
        file_max = max((t for t in times if t is not None), default=None)
        if file_max is not None:
            seen = file_max if seen is None else max(seen, file_max)
    return sorted(late, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_late_rows_match_replay(spark, request, which):
    base = request.getfixturevalue(which)
    records = read_table(spark, base, "trip_records").select("file_name", "arrived_at", "col_4").collect()
    got = spark_rows(batch.late_rows(spark, base), ["file_name", "arrived_at", "dropoff_ts", "watermark"])
    assert got == _replay(records)


@pytest.mark.parametrize("bucket_seconds", [60, 86400 * 30])
def test_bucket_size_does_not_change_watermark(spark, odd, bucket_seconds):
    files = lateness.file_arrivals(read_table(spark, odd, "trip_records"))
    hourly = spark_rows(lateness.watermark_before(files))
    other = spark_rows(lateness.watermark_before(files, bucket_seconds))
    assert hourly == other


def test_per_window_sums(spark, odd):
    rows = batch.late_rows_per_window(spark, odd).collect()
    assert sum(r["late"] for r in rows) == batch.late_rows(spark, odd).where("dropoff_ts IS NOT NULL").count()
    assert sum(r["rows"] for r in rows) == batch.trip_dropoffs(spark, odd).where("dropoff_ts IS NOT NULL").count()
