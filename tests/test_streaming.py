"""Streaming jobs over files landed by the test: closed windows emitted once,
late rows dropped and reported, restarts neither lose nor repeat counts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripstream.streaming import jobs
from tripstream.streaming.__main__ import main

from helpers import spark_rows

FIELDS = [f"col_{i}" for i in range(1, 23)]


def _land(folder: str, name: str, dropoffs: list[str], arrived: dt.datetime, order: int) -> None:
    """Write one made-up feed file of yellow records, modified in ``order``."""
    rows = {c: [None] * len(dropoffs) for c in FIELDS}
    rows["col_1"] = ["yellow"] * len(dropoffs)
    rows["col_4"] = list(dropoffs)
    rows["col_11"] = ["-73.99"] * len(dropoffs)
    rows["col_12"] = ["40.75"] * len(dropoffs)
    rows["file_name"] = [name] * len(dropoffs)
    rows["arrived_at"] = [arrived] * len(dropoffs)
    schema = pa.schema([(c, pa.string()) for c in FIELDS] + [("file_name", pa.string()), ("arrived_at", pa.timestamp("us", tz="UTC"))])
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.table(rows, schema=schema), path)
    stamp = 1_900_000_000 + order
    os.utime(path, (stamp, stamp))


def _t(h, m):
    return f"2031-04-06 {h:02d}:{m:02d}:00"


def test_hourly_stream_restart(spark, scratch):
    landing, ck, out = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out"
    os.makedirs(landing)
    arrived = dt.datetime(2031, 4, 6, tzinfo=dt.timezone.utc)
    _land(landing, "f1", [_t(0, 5), _t(0, 50), _t(1, 10)], arrived, 1)
    _land(landing, "f2", [_t(1, 20), _t(2, 0), _t(2, 40)], arrived, 2)
    _land(landing, "f3", [_t(2, 50)], arrived, 3)
    # By now the hour from 00:00 is closed and gone from the state, so 00:10
    # is dropped as late and reported.
    _land(landing, "f4", [_t(0, 10), _t(3, 10), _t(3, 45)], arrived, 4)
    first = jobs.hourly_count_stream(spark, landing, ck, out, max_files=1)
    assert first.input_rows == 10
    late = jobs.hourly_late_report(spark, landing, out, f"{scratch}/reports").first()
    assert (late["closed_rows"], late["emitted"], late["dropped"]) == (8, 7, 1)
    got = spark_rows(jobs.read_hourly_counts(spark, out))
    assert {r[0][11:13]: r[2] for r in got} == {"00": 2, "01": 2, "02": 3}
    assert got[0][:2] == ("2031-04-06 00:00:00", "2031-04-06 01:00:00")
    # A restart with one more file continues from the checkpoint.
    _land(landing, "f5", [_t(4, 0), _t(5, 30), _t(5, 40)], arrived, 5)
    second = jobs.hourly_count_stream(spark, landing, ck, out, max_files=1)
    assert second.input_rows == 3
    got = spark_rows(jobs.read_hourly_counts(spark, out))
    assert {r[0][11:13]: r[2] for r in got} == {"00": 2, "01": 2, "02": 3, "03": 2, "04": 1}
    folders = sorted(n for n in os.listdir(out) if not n.startswith(("_", ".")))
    assert folders


def test_dropoff_stream_keeps_every_row(spark, scratch):
    landing, ck, out = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out"
    os.makedirs(landing)
    arrived = dt.datetime(2031, 4, 6, tzinfo=dt.timezone.utc)
    _land(landing, "f1", [_t(0, 5), "not-a-time", None], arrived, 1)
    _land(landing, "f2", [_t(0, 5), _t(0, 5)], arrived, 2)
    report = jobs.dropoffs_stream(spark, landing, ck, out, max_files=1)
    assert report.input_rows == 5
    rows = spark_rows(jobs.read_dropoffs(spark, out), ["file_name", "dropoff_ts"])
    t = dt.datetime(2031, 4, 6, 0, 5)
    assert rows == sorted([("f1", t), ("f1", None), ("f1", None), ("f2", t), ("f2", t)], key=repr)


# Made-up zones: two squares side by side.
ZONES = [
    ("west", "West Side", 1, [(0.0, 0.0), (0.1, 0.0), (0.1, 0.1), (0.0, 0.1)]),
    ("east", None, 1, [(0.1, 0.0), (0.2, 0.0), (0.2, 0.1), (0.1, 0.1)]),
]


def _zones(spark, path: str) -> str:
    rows = [(z, d, p, [{"lon": a, "lat": b} for a, b in c]) for z, d, p, c in ZONES]
    kind = "zone_id string, display string, priority int, corners array<struct<lon:double,lat:double>>"
    spark.createDataFrame(rows, kind).write.parquet(path)
    return path


def _csv_line(minute: int, lon: float) -> str:
    fields = ["yellow", *[""] * 21]
    fields[3], fields[10], fields[11] = _t(minute // 60, minute % 60), str(lon), "0.05"
    return ",".join(fields)


def _land_csv(folder: str, minutes: range) -> None:
    """Feed files of ten minutes each: arrivals in the west double every window,
    with a header, junk and short lines between them."""
    for start in minutes:
        lines = [_csv_line(start, 0.05)] * (5 * 2 ** (start // 10 % 3)) + [_csv_line(start + 5, 0.15)]
        path = os.path.join(folder, f"part-{start:04d}.csv")
        with open(path, "w") as out:
            out.write("\n".join(["VendorID,time", *lines, "", "green,1", 'junk "']) + "\n")
        os.utime(path, (1_900_000_000 + start, 1_900_000_000 + start))


def _expected(last_minute: int) -> dict:
    """Zone counts now and before per ten-minute window that has closed."""
    count = {(m, "west"): 5 * 2 ** (m // 10 % 3) for m in range(0, last_minute, 10)}
    count |= {(m, "east"): 1 for m in range(0, last_minute, 10)}
    closed = (last_minute - 10 + 5 - 30) // 10 * 10
    return {
        (m, zone): (count[m, zone], count.get((m - 10, zone), 0)) for m in range(0, closed, 10) for zone in ("east", "west")
    }


@pytest.mark.parametrize("max_files", ["1", "4"])
def test_trend_job_over_csv_files_with_a_restart(spark, scratch, max_files):
    landing, out, zones = f"{scratch}/in", f"{scratch}/out", _zones(spark, f"{scratch}/zones")
    os.makedirs(landing)
    arguments = ["--input", landing, "--zones", zones, "--checkpoint", f"{scratch}/ck", "--output", out]
    for minutes in (range(0, 120, 10), range(120, 240, 10)):
        _land_csv(landing, minutes)
        main([*arguments, "--format", "csv", "--max-files", max_files])
        rows = jobs.read_trending_arrivals(spark, out).collect()
        day = dt.datetime(2031, 4, 6)
        found = {((r["window_start"] - day).seconds // 60, r["zone_id"]): (r["cur"], r["prev"]) for r in rows}
        assert len(rows) == len(found) and found == _expected(minutes.stop)
    for r in rows:
        with open(f"{out}/windows/time={r['time']}/{r['zone_id']}.txt") as lines:
            assert lines.read() == r["line"] + "\n"
    alerts = sorted(r["value"] for r in spark.read.text(f"{out}/alerts").select("value").collect())
    trends = {k: v for k, v in found.items() if v[1] and v[0] >= 10 and v[0] >= 2 * v[1]}
    assert trends and alerts == sorted(r["message"] for r in rows if r["is_trend"]) and len(alerts) == len(trends)
    assert any(a.startswith("The number of arrivals to West Side has doubled from 5 to 10 at ") for a in alerts)


def test_tables_can_be_read_before_a_window_closes(spark, scratch):
    landing, zones = f"{scratch}/in", _zones(spark, f"{scratch}/zones")
    os.makedirs(landing)
    _land(landing, "f1", [_t(0, 5)], dt.datetime(2031, 4, 6, tzinfo=dt.timezone.utc), 1)
    for name, job, read in (
        ("box", jobs.zone_box_stream, jobs.read_zone_box_counts),
        ("polygon", jobs.polygon_10min_stream, jobs.read_polygon_10min),
        ("trends", jobs.trend_rows_stream, jobs.read_trend_rows),
        ("report", jobs.trending_arrivals_stream, jobs.read_trending_arrivals),
    ):
        job(spark, landing, zones, f"{scratch}/ck-{name}", f"{scratch}/{name}")
        table = read(spark, f"{scratch}/{name}")
        assert table.count() == 0 and dict(table.dtypes).get("time", "bigint") == "bigint"


def test_four_late_rows_of_one_window_count_four(spark, scratch):
    landing, ck, out = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out"
    os.makedirs(landing)
    arrived = dt.datetime(2031, 4, 6, tzinfo=dt.timezone.utc)
    for k, times in enumerate([[_t(0, 5)], [_t(5, 0)], [_t(5, 1)], [_t(0, 6)] * 4 + [_t(5, 2)]]):
        _land(landing, f"f{k}", times, arrived + dt.timedelta(minutes=k), k)
    jobs.hourly_count_stream(spark, landing, ck, out, max_files=1)
    report = jobs.hourly_late_report(spark, landing, out, f"{scratch}/reports").first()
    assert report.asDict() == {"closed_rows": 5, "emitted": 1, "dropped": 4, "late_rows": 4}


def test_counts_have_no_more_state_parts_than_cores(spark, scratch):
    landing, ck, out, key = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out", "spark.sql.shuffle.partitions"
    os.makedirs(landing)
    arrived = dt.datetime(2031, 4, 6, tzinfo=dt.timezone.utc)
    _land(landing, "f1", [_t(0, 5), _t(0, 50), _t(2, 0)], arrived, 1)
    usual, cores = spark.conf.get(key), spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(cores + 3))
    try:
        jobs.hourly_count_stream(spark, landing, ck, out)
        assert spark.conf.get(key) == str(cores + 3)
    finally:
        spark.conf.set(key, usual)
    assert len([part for part in os.listdir(f"{ck}/state/0") if part.isdigit()]) == cores
    assert [row[2] for row in spark_rows(jobs.read_hourly_counts(spark, out))] == [2]
