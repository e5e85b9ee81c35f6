"""Reports, their files and their running tables against plain counts of the rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from tripstream.operators import lines
from tripstream.plans import batch
from tripstream.schema import FIELD_NAMES
from tripstream.sources import feed, read_table, table_path
from tripstream.streaming import jobs
from tripstream.streaming.__main__ import main

from helpers import spark_rows

HOUR, TEN_MINUTES = dt.timedelta(hours=1), dt.timedelta(minutes=10)


def _start(at: dt.datetime, width: dt.timedelta) -> dt.datetime:
    return at - (at - dt.datetime(1970, 1, 1)) % width


def _counted(rows, width, zone="zone_id"):
    """Rows with a time per (window, zone)."""
    return Counter((_start(r["dropoff_ts"], width), r[zone]) for r in rows if r["dropoff_ts"] and r[zone])


@pytest.fixture(scope="module")
def boxed(spark, data_root):
    return batch.trip_zone_box(spark, f"{data_root}/odd").collect()


@pytest.fixture(scope="module")
def inside(spark, data_root):
    return batch.trip_zone_polygon(spark, f"{data_root}/odd").collect()


def test_hourly_box_counts_and_their_lines(spark, odd, boxed):
    rows = batch.zone_hourly_box_count(spark, odd).collect()
    assert {(r["window_start"], r["zone_id"]): r["count"] for r in rows} == _counted(boxed, HOUR)
    assert all(r["window_end"] - r["window_start"] == HOUR and r["line"] == f"({r['zone_id']}, {r['count']})" for r in rows)


def test_ten_minute_polygon_counts(spark, odd, inside):
    rows = batch.zone_10min_polygon_count(spark, odd).collect()
    assert {(r["window_start"], r["zone_id"]): r["count"] for r in rows} == _counted(inside, TEN_MINUTES)
    assert all(r["time"] == (r["window_start"] - dt.datetime(1970, 1, 1)).total_seconds() for r in rows)


def test_box_beside_polygon_counts(spark, odd, boxed, inside):
    rows = batch.zone_box_vs_polygon_hourly(spark, odd).collect()
    polygon = {k: n for k, n in _counted(inside, HOUR).items() if k[1] != "others"}
    by_box = _counted(boxed, HOUR)
    found = {(r["window_start"], r["zone_id"]): (r["box_count"], r["polygon_count"]) for r in rows}
    assert found == {k: (by_box.get(k, 0), polygon.get(k, 0)) for k in by_box.keys() | polygon.keys()}


def _files(folder: str) -> dict[str, list[str]]:
    """The lines in each window folder below ``folder``."""
    found = {}
    for path, _, names in os.walk(folder):
        parts = [f"{path}/{name}" for name in names if name.startswith("part-")]
        if parts:
            found[os.path.relpath(path, folder)] = sorted(line for part in parts for line in open(part).read().splitlines())
    return found


def test_hourly_folders_are_named_by_date_and_hour(spark, odd, boxed, scratch):
    batch.write_zone_hourly_box_count(spark, odd, f"{scratch}/zones")
    want = {}
    for (start, zone_id), n in _counted(boxed, HOUR).items():
        want.setdefault(f"date={start:%Y-%m-%d}/hour_label={(start.hour + 1) * 360_000}", []).append(f"({zone_id}, {n})")
    assert _files(f"{scratch}/zones") == {folder: sorted(found) for folder, found in want.items()}
    for _ in range(2):  # a second run replaces the folders
        batch.write_trip_hourly_count(spark, odd, f"{scratch}/hours")
    starts = {r["window_start"]: r["count"] for r in batch.trip_hourly_count(spark, odd).collect()}
    hours = _files(f"{scratch}/hours")
    assert len(hours) == len(starts) and all(len(found) == 1 for found in hours.values())
    first = min(starts)
    folder = f"date={first[:10]}/hour_label={(int(first[11:13]) + 1) * 360_000}"
    assert f'"window_start":"{first}"' in hours[folder][0] and f'"count":{starts[first]}' in hours[folder][0]


def test_running_action_counts_are_a_view_that_can_be_sorted(spark, odd, scratch):
    log = read_table(spark, odd, "action_log").repartition(4)
    log.write.parquet(f"{scratch}/in")
    jobs.action_count_complete(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out", max_files=2)
    jobs.register_latest(spark, f"{scratch}/out", "action_counts")
    rows = spark.sql("SELECT * FROM action_counts ORDER BY window_start").collect()
    assert [r["window_start"] for r in rows] == sorted(r["window_start"] for r in rows)
    assert sorted(map(tuple, rows), key=repr) == spark_rows(batch.action_hourly_count(spark, odd))
    typed = Counter((r["action"], _start(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r["time"]), HOUR)) for r in log.collect() if r["time"] is not None)
    counts = {(r["action"], r["window_start"]): r["count"] for r in rows}
    assert counts == {key: typed[key] for key in counts} and sum(counts.values()) > 0


def test_raw_feed_files_read_at_once(spark, odd, scratch):
    """Files as they come, against the same lines split one by one."""
    table = read_table(spark, odd, "trip_lines").where("line not like '%\\n%'")
    names = [r["file_name"] for r in table.select("file_name").distinct().orderBy("file_name").limit(5).collect()]
    os.makedirs(f"{scratch}/in")
    for k, name in enumerate(names):
        found = sorted(table.where(table["file_name"] == name).distinct().collect(), key=lambda r: r["line_no"])
        with open(f"{scratch}/in/f{k}.csv", "w", newline="") as out:
            out.writelines(f"{r['line']}\n" for r in found)
    got = feed.landed_trip_records(spark, f"{scratch}/in", "csv")
    want = lines.parse_lines(table.where(table["file_name"].isin(names)).distinct())
    filled = " or ".join(f"{c} is not null" for c in FIELD_NAMES)
    assert spark_rows(got.where(filled), FIELD_NAMES) == spark_rows(want.where(filled), FIELD_NAMES)


def test_each_job_starts_from_the_command_line(spark, odd, scratch):
    read_table(spark, odd, "trip_records").repartition(2).write.parquet(f"{scratch}/in")
    common = ["--input", f"{scratch}/in", "--zones", table_path(odd, "zones")]
    for job, read in (("hours", jobs.read_hourly_counts), ("zones", jobs.read_zone_box_counts)):
        main([*common, "--job", job, "--checkpoint", f"{scratch}/{job}-ck", "--output", f"{scratch}/{job}"])
        assert read(spark, f"{scratch}/{job}").count() > 0
