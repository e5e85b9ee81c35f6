"""Ten-minute zone counts and trend alerts against a direct computation."""

from __future__ import annotations

import datetime as dt

from tripstream.operators import trends
from tripstream.plans import batch
from tripstream.sources import read_table

from helpers import spark_rows

TEN = dt.timedelta(minutes=10)


def test_trend_rows_from_counts(spark, small):
    counts = {(r["window_start"], r["zone_id"]): r["count"] for r in batch.zone_10min_polygon_count(spark, small).collect()}
    want = []
    for (start, zone), cur in counts.items():
        prev = counts.get((start - TEN, zone), 0)
        if zone != "others" and prev > 0 and cur >= 10 and cur >= 2 * prev:
            want.append((start, start + TEN, zone, cur, prev, cur / prev))
    got = spark_rows(batch.trend_rows(spark, small), ["window_start", "window_end", "zone_id", "cur", "prev", "ratio"])
    assert got == sorted(want, key=repr)
    assert spark_rows(batch.trend_rows_by_lag(spark, small), ["window_start", "zone_id", "cur", "prev"]) == sorted(
        [(w[0], w[2], w[3], w[4]) for w in want], key=repr
    )


def test_report_covers_every_zone_and_window(spark, small):
    report = batch.trending_arrivals(spark, small)
    rows = report.collect()
    zones = {r["zone_id"] for r in read_table(spark, small, "zones").collect()}
    windows = {r["window_start"] for r in batch.zone_10min_polygon_count(spark, small).collect()}
    assert {(r["window_start"], r["zone_id"]) for r in rows} == {(w, z) for w in windows for z in zones}
    counts = {(r["window_start"], r["zone_id"]): r["count"] for r in batch.zone_10min_polygon_count(spark, small).collect()}
    displays = {r["zone_id"]: r["display"] or r["zone_id"] for r in read_table(spark, small, "zones").collect()}
    for r in rows:
        start, zone = r["window_start"], r["zone_id"]
        cur, prev = counts.get((start, zone), 0), counts.get((start - TEN, zone), 0)
        assert (r["cur"], r["prev"]) == (cur, prev)
        assert r["time"] == int(start.replace(tzinfo=dt.timezone.utc).timestamp())
        assert r["line"] == f"({zone}, ({cur}, {r['time']}, {prev}))"
        trend = prev > 0 and cur >= 10 and cur >= 2 * prev
        assert r["is_trend"] == trend
        if trend:
            assert r["message"] == f"The number of arrivals to {displays[zone]} has doubled from {prev} to {cur} at {r['time']}!"
        else:
            assert r["message"] is None
    flagged = sorted(((r["window_start"], r["zone_id"]) for r in rows if r["is_trend"]), key=repr)
    assert flagged == spark_rows(batch.trend_rows(spark, small), ["window_start", "zone_id"])


def test_alerts_of_a_live_run_beside_those_of_all_records(spark):
    """Made-up arrivals: one alert stands, one is hidden and one raised by late records."""
    start = dt.datetime(2031, 4, 6, 8)
    late = start + dt.timedelta(hours=3)

    def arrivals(zone, window, n, watermark=None):
        return [(start + dt.timedelta(minutes=10 * window), zone, watermark)] * n

    rows = arrivals("a", 0, 5) + arrivals("a", 1, 10) + arrivals("a", 1, 2, start)
    rows += arrivals("b", 0, 5) + arrivals("b", 1, 9) + arrivals("b", 1, 3, late)
    rows += arrivals("c", 0, 5) + arrivals("c", 0, 5, late) + arrivals("c", 1, 12) + arrivals("others", 1, 50) + arrivals("others", 0, 5)
    zoned = spark.createDataFrame(rows, "dropoff_ts timestamp, zone_id string, watermark timestamp")
    found = {r["zone_id"]: tuple(r)[3:] for r in trends.alert_accuracy(zoned).collect()}
    assert found == {"a": (12, 5, 12, 5, "kept"), "b": (12, 5, 9, 5, "missed"), "c": (12, 10, 12, 5, "false")}


def test_kept_and_missed_alerts_are_those_of_all_records(spark, small):
    found = batch.trend_alert_accuracy(spark, small).where("outcome != 'false'")
    columns = ["window_start", "window_end", "zone_id", "cur", "prev"]
    assert spark_rows(found, columns) == spark_rows(batch.trend_rows(spark, small), columns)
