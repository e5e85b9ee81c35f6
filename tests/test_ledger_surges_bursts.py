"""Streams that account for all records, gather evidence of surges and join bursts.

The feed is the small table's, dealt out over files in the order of their arrival.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripstream.operators.surges import score_windows
from tripstream.plans import batch
from tripstream.schema import TRIP_RECORD_SCHEMA
from tripstream.sources import read_table, table_path
from tripstream.streaming import jobs, ledger

from helpers import spark_rows

FILES = 12


@pytest.fixture(scope="module")
def landing(spark, data_root, tmp_path_factory):
    """The feed landed as files; ``more`` holds the later half of them."""
    folder = str(tmp_path_factory.mktemp("feed"))
    records = read_table(spark, f"{data_root}/sf0.001", "trip_records").select(*TRIP_RECORD_SCHEMA.fieldNames())
    records.repartitionByRange(FILES, "arrived_at", "file_name").write.parquet(f"{folder}/all")
    names = sorted(n for n in os.listdir(f"{folder}/all") if n.startswith("part"))
    for part in ("first", "more"):
        os.makedirs(f"{folder}/{part}")
    for k, name in enumerate(names):
        os.utime(f"{folder}/all/{name}", (1_900_000_000 + k,) * 2)
        if k < FILES // 2:
            os.link(f"{folder}/all/{name}", f"{folder}/first/{name}")
    return folder


def _in_two_runs(landing, job):
    """Run ``job`` on the first half of the files, then on all of them."""
    first = f"{landing}/{job.__name__}"
    os.makedirs(first)
    for name in os.listdir(f"{landing}/first"):
        os.link(f"{landing}/first/{name}", f"{first}/{name}")
    job(first)
    for name in os.listdir(f"{landing}/all"):
        if name.startswith("part") and not os.path.exists(f"{first}/{name}"):
            os.link(f"{landing}/all/{name}", f"{first}/{name}")
    job(first)


def test_ledger_accounts_for_every_record(spark, landing, small, scratch):
    def ledger_job(path):
        ledger.hourly_ledger_stream(spark, path, f"{scratch}/ck", f"{scratch}/out", max_files=2)

    _in_two_runs(landing, ledger_job)
    rows = ledger.hourly_ledger(spark, f"{landing}/all", f"{scratch}/ck", f"{scratch}/out").collect()
    assert all(r["emitted"] + r["open"] + r["late"] == r["rows"] for r in rows)
    counts = {r["window_start"]: r["count"] for r in batch.trip_hourly_count(spark, small).collect()}
    assert {f"{r['window_start']}": r["rows"] for r in rows} == counts
    assert sum(r["late"] for r in rows) == ledger.read_late_records(spark, f"{scratch}/out").count() > 0
    latest = batch.trip_dropoffs(spark, small).agg(F.max("dropoff_ts") - F.expr("INTERVAL 30 MINUTES")).first()[0]
    assert all((r["open"] == 0) if r["window_end"] <= latest else (r["open"] == r["rows"]) for r in rows)
    late = {r["window_start"]: r["late"] for r in batch.late_rows_per_window(spark, small).collect()}
    # Only records that come too late file by file can be set aside.
    assert all(r["late"] <= late[r["window_start"]] for r in rows)


def test_surges_follow_from_the_counts(spark, landing, small, scratch):
    def surge_job(path):
        jobs.surge_stream(spark, path, table_path(small, "zones"), f"{scratch}/ck", f"{scratch}/out", max_files=2)

    _in_two_runs(landing, surge_job)
    rows = sorted(jobs.read_surges(spark, f"{scratch}/out").collect(), key=lambda r: (r["zone_id"], r["window_start"]))
    assert len({(r["zone_id"], r["window_start"]) for r in rows}) == len(rows) > 1000
    past, score, zone = defaultdict(list), 0.0, None
    for r in rows:
        if r["zone_id"] != zone:
            past, score, zone = defaultdict(list), 0.0, r["zone_id"]
        start = r["window_start"]
        same = [n for day in range(1, 8) for n in past[start.toordinal() - day, start.hour]]
        expected = max(1.0, sum(same) / len(same)) if same else None
        assert r["expected"] == (None if expected is None else pytest.approx(expected))
        score = max(0.0, score + r["cur"] * math.log(2) - expected) if same else 0.0
        assert r["score"] == pytest.approx(score, abs=1e-9) and r["surge"] == (r["score"] >= 10)
        score = 0.0 if r["surge"] else r["score"]
        past[start.toordinal(), start.hour].append(r["cur"])
    trends = {(r["window_start"], r["zone_id"]): r["cur"] for r in batch.trending_arrivals(spark, small).collect()}
    assert all(r["cur"] <= trends[r["window_start"], r["zone_id"]] for r in rows)
    alerts = spark.read.text(f"{scratch}/out/alerts").count()
    assert alerts == sum(r["surge"] for r in rows)


def test_planted_surge_is_found_and_usual_days_are_quiet():
    usual = [(day * 86_400 + slot * 600, 6 + (day + slot) % 3) for day in range(14) for slot in range(144)]
    assert not any(surge for _, _, surge in score_windows(usual, 0.0, {}))
    surging = [(start, 3 * n if start // 600 % 144 in range(60, 66) and start > 86_400 * 13 else n) for start, n in usual]
    found = [start for (start, _), (_, _, surge) in zip(surging, score_windows(surging, 0.0, {}), strict=True) if surge]
    assert found and min(found) // 600 % 144 in (60, 61) and max(found) // 600 % 144 < 66


def test_bursts_equal_a_pass_in_time_order(spark, landing, small, scratch):
    def burst_job(path):
        jobs.burst_stream(spark, path, table_path(small, "zones"), f"{scratch}/ck", f"{scratch}/out", max_files=3)

    _in_two_runs(landing, burst_job)
    arrivals = batch.trip_zone_polygon(spark, small).where("dropoff_ts is not null and zone_id != 'others'")
    bursts = []
    for zone_id, at in sorted((r["zone_id"], r["dropoff_ts"]) for r in arrivals.collect()):
        if bursts and bursts[-1][0] == zone_id and (at - bursts[-1][2]).total_seconds() < 600:
            bursts[-1][2:] = at, bursts[-1][3] + 1
        else:
            bursts.append([zone_id, at, at, 1])
    assert spark_rows(jobs.read_latest(spark, f"{scratch}/out")) == sorted(map(tuple, bursts), key=repr)
