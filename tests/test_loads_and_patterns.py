"""Loads with control totals, lateness profile, arrival gaps and daily patterns
against plain Python, and the streams that keep records and words."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from tripstream.operators import action_load, feed_load, lines
from tripstream.plans import batch
from tripstream.sources import feed
from tripstream.streaming import jobs

from helpers import spark_rows

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _files(spark, base):
    """Per feed file, in arrival order: arrival, name and drop-off times."""
    arrived, times = {}, {}
    arrivals = spark.read.parquet(f"{base}/trip_records.parquet").select("file_name", "arrived_at").collect()
    for name, at in arrivals:
        arrived[name] = min(at, arrived.get(name, at))
    for r in batch.trip_dropoffs(spark, base).select("file_name", "dropoff_ts").collect():
        times.setdefault(r["file_name"], []).append(r["dropoff_ts"])
    return [(at, name, times[name]) for name, at in sorted(arrived.items(), key=lambda f: (f[1], f[0]))]


def test_arrival_gaps(spark, base):
    want, before = [], (None, None)
    for at, name, _ in _files(spark, base):
        gap = (at - before[0]).total_seconds() / 60 if before[0] else None
        want.append((name, at, before[1], gap))
        before = at, name
    assert spark_rows(batch.trip_file_arrival_gaps(spark, base)) == sorted(want, key=repr)


def test_delay_profile(spark, base):
    needs, latest = Counter(), None
    for _, _, times in _files(spark, base):
        times = [t for t in times if t]
        for t in times:
            behind = (latest - t).total_seconds() if latest else 0
            needs[max(0, -int(-behind // 60))] += 1
        latest = max([*times, latest] if latest else times, default=None)
    rows = batch.watermark_delay_profile(spark, base).collect()
    assert {r["delay_minutes"]: r["rows"] for r in rows} == needs
    for r in rows:
        late = sum(n for need, n in needs.items() if need > r["delay_minutes"])
        assert (r["late"], r["late_share"]) == (late, late / sum(needs.values()))
    assert sum(n for need, n in needs.items() if need > 30) == batch.late_rows(spark, base).count()


def test_surges_and_forecast(spark, base):
    counts = Counter()
    for r in batch.trip_zone_polygon(spark, base).where("dropoff_ts is not null").collect():
        counts[r["dropoff_ts"].replace(minute=0, second=0), r["zone_id"]] += 1
    heard = {start for start, _ in counts}

    def usual(start, zone):
        days = [start - 24 * k * HOUR for k in range(1, 8) if start - 24 * k * HOUR in heard]
        return len(days), sum(counts[d, zone] for d in days) / len(days) if days else None

    want = set()
    for (start, zone), n in list(counts.items()):
        if zone != "others":
            days, mean = usual(start, zone)
            want.add((start, start + HOUR, zone, n, days, mean, n / mean if mean else None))
    got = spark_rows(batch.zone_surge_vs_usual(spark, base))
    assert len(got) == len(want) and set(got) == want

    zones = [r[0] for r in spark.read.parquet(f"{base}/zones.parquet").select("zone_id").collect()]
    day = [max(heard) - k * HOUR for k in range(24)]
    want = [(start, zone, counts[start, zone], usual(start, zone)[1] or 0.0) for start in day for zone in zones]
    assert spark_rows(batch.zone_arrival_forecast(spark, base)) == sorted(want, key=repr)


def test_feed_load_replaces_the_rows_of_a_file(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/trip_lines.parquet")
    extra = spark.createDataFrame([("a.csv", 1, " "), ("a.csv", 2, "\r"), ("b.csv", 1, "fhv,1")], raw.schema)
    raw = raw.unionAll(extra)
    feed_load.load_feed(raw, scratch, 1)
    accepted, rejected = feed_load.read_accepted(spark, scratch), feed_load.read_quarantine(spark, scratch)
    assert spark_rows(rejected) == spark_rows(lines.line_rejects(raw))
    assert accepted.columns == ["line_no", *batch.trip_canonical(spark, small).columns]
    assert accepted.count() == lines.accepted_trips(raw).count()
    totals = feed_load.read_totals(spark, scratch).drop("part")
    first = {r[0]: r[1:] for r in totals.collect()}
    assert first["a.csv"] == (2, 2, 0, 0, 0, 0) and first["b.csv"] == (1, 0, 0, 1, 0, 0)
    assert all(sum(t[1:]) == t[0] for t in first.values())
    assert sum(t[2] for t in first.values()) == accepted.count()
    # The same files again change nothing; a corrected file replaces its own rows.
    feed_load.load_feed(raw, scratch, 2)
    feed_load.load_feed(spark.createDataFrame([("b.csv", 1, "")], raw.schema), scratch, 3)
    again = {r[0]: r[1:] for r in feed_load.read_totals(spark, scratch).drop("part").collect()}
    assert again == first | {"b.csv": (1, 1, 0, 0, 0, 0)}
    left = feed_load.read_quarantine(spark, scratch)
    assert left.count() == sum(sum(t[3:]) for t in again.values())


def test_action_log_files(spark, scratch):
    # Made-up log rows with text that a careless reader would change.
    log = [("Open", 10), ("", 20), (None, 30), (' "Öffnen", quickly ', 40), ("two\nlines", 50), ("a\\", 60), ("Action", None), ("x", None)]
    source, landing, out = f"{scratch}/log", f"{scratch}/in", f"{scratch}/out"
    os.makedirs(landing)
    for i, rows in enumerate((log[:4], log[4:])):
        with open(f"{landing}/{i}.csv", "w", newline="") as file:
            file.write("Action,Time\n")
            for action, time in rows:
                text = "" if action is None else '"' + action.replace('"', '""') + '"'
                file.write(f"{text},{'' if time is None else time}\n")
    files = feed.action_log_files(spark, landing)
    assert spark_rows(files) == sorted(log, key=repr)
    action_load.load_actions(files, source)
    jobs.action_load_stream(spark, landing, f"{scratch}/ck", out, max_files=1)
    for table in ("accepted", "quarantine"):
        read = [spark.read.parquet(f"{folder}/{table}").drop("part") for folder in (source, out)]
        assert spark_rows(read[0]) == spark_rows(read[1])
    second = dt.datetime(1970, 1, 1)
    want = [
        ("accepted", 5, second.replace(second=10), second.replace(minute=1)),
        ("header", 1, None, None),
        ("no_action", 1, second.replace(second=30), second.replace(second=30)),
        ("no_time", 1, None, None),
    ]
    assert spark_rows(action_load.action_load_totals(spark, out)) == want


@pytest.mark.parametrize("max_files", [1, 3])
def test_records_sent_again_are_kept_once(spark, scratch, max_files):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    os.makedirs(landing)
    files = [["a,1", "b,", "a,1"], ["c", "b"], ["a,1", "A,1", "a,1.0"], ["c,", "d", "A,1"]]
    first = {}
    for i, rows in enumerate(files):
        path = f"{landing}/f{i}.csv"
        with open(path, "w") as file:
            file.write("\n".join(rows) + "\n")
        os.utime(path, (1_900_000_000 + i, 1_900_000_000 + i))
        for row in rows:
            first.setdefault(row.rstrip(","), f"f{i}.csv")
        if i != 2:  # the third file arrives while the job is stopped
            jobs.dedup_stream(spark, landing, f"{scratch}/ck", out, max_files=max_files, fmt="csv")
    rows = jobs.read_first_seen(spark, out).collect()
    assert len(rows) == len(first)
    assert {",".join(filter(None, (r["col_1"], r["col_2"]))): r["file_name"] for r in rows} == first


def test_first_seen_records_are_remembered_on_disk(spark, scratch):
    row = ",".join(["yellow"] * 22)
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as file:
        file.write(f"{row}\n{row}\n")
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    jobs.dedup_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out", fmt="csv")
    assert jobs.read_first_seen(spark, f"{scratch}/out").count() == 1
    kept = [name for _, _, names in os.walk(f"{scratch}/ck/state") for name in names]
    assert any(name.endswith(".changelog") for name in kept)  # the heap's store writes .delta
    assert spark.conf.get(store) == before


def test_top_words(spark, scratch):
    landing, out, counts = f"{scratch}/in", f"{scratch}/out", Counter()
    os.makedirs(landing)
    for i, text in enumerate(["b a  b\r\nc\tc", "", "Å a b\nd", " a é"]):
        with open(f"{landing}/{i}.txt", "w", newline="") as file:
            file.write(text)
        counts.update(w for w in text.replace("\r", " ").replace("\n", " ").split(" ") if w)
        jobs.top_words_stream(spark, landing, f"{scratch}/ck", out, n=4)
    best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:4]
    want = [(i + 1, w, n, n / sum(counts.values())) for i, (w, n) in enumerate(best)]
    assert spark_rows(jobs.read_latest(spark, out)) == want
