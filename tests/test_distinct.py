"""Distinct records by span against an exact count."""

from __future__ import annotations

import datetime as dt

import pytest

from tripstream.operators import distinct
from tripstream.plans import batch
from tripstream.schema import FIELD_NAMES
from tripstream.sources import read_table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_any_span_is_counted_within_the_error(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    found = batch.trip_distinct_by_span(spark, base, f"{scratch}/hours").collect()
    other = distinct.distinct_by_span(spark.read.parquet(f"{scratch}/hours"), [5, 100]).collect()
    records = read_table(spark, base, "trip_records").collect()
    arrival = {}
    for r in records:
        arrival[r["file_name"]] = min(r["arrived_at"], arrival.get(r["file_name"], r["arrived_at"]))
    hours = {}
    for r in records:
        hour = arrival[r["file_name"]].replace(minute=0, second=0, microsecond=0)
        hours.setdefault(hour, []).append(tuple(r[c] for c in FIELD_NAMES))
    assert len(found) == 3 * len(hours) and len(other) == 2 * len(hours)
    for r in [*found, *other]:
        span = dt.timedelta(hours=r["span_hours"])
        rows = [row for hour, part in hours.items() if r["span_end"] - span <= hour < r["span_end"] for row in part]
        assert r["rows"] == len(rows)
        assert abs(r["records"] - len(set(rows))) <= max(2, 0.05 * len(set(rows)))


def test_no_records_have_no_spans(spark, small):
    none = read_table(spark, small, "trip_records").limit(0)
    assert distinct.distinct_by_span(distinct.hourly_summaries(none)).count() == 0
