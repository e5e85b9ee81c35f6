"""Nearest zones against a comparison with all zones, and the exact side of edges."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tripstream.functions import strictly_inside, whole_number
from tripstream.operators import nearest, zones
from tripstream.plans import batch
from tripstream.sources import read_table

ZONE_SCHEMA = "zone_id string, display string, priority int, corners array<struct<lon double, lat double>>"


def _distance(x, y, corners):
    """Metres from a point to the nearest edge of a zone."""
    scale = 111_320 * math.cos(math.radians(y))
    best = math.inf
    for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1]):
        ax, ay, bx, by = (ax - x) * scale, (ay - y) * 111_320, (bx - x) * scale, (by - y) * 111_320
        length = (bx - ax) ** 2 + (by - ay) ** 2
        t = min(max(-(ax * (bx - ax) + ay * (by - ay)) / length, 0), 1) if length else 0
        best = min(best, math.hypot(ax + t * (bx - ax), ay + t * (by - ay)))
    return best


def _agrees(rows, zone_rows):
    """Each row names the zone that a comparison with all zones gives."""
    known = {}
    for x, y, zone_id, metres in set(rows):
        found = [(_distance(x, y, corners), priority, name) for name, priority, corners in zone_rows if corners]
        least = min(found)[0]
        assert abs(metres - (0 if least < 0.001 else least)) < 1e-6 * max(1, least)
        known[x, y] = {name for d, _, name in found if d < least + 0.001 + 1e-6 * least}
        assert zone_id in known[x, y]
        if len(known[x, y]) > 1:
            assert zone_id == min(f[1:] for f in found if f[2] in known[x, y])[1]


def test_nearest_zone_of_the_whole_feed(spark, small, odd):
    for base in (small, odd):
        table = [(r["zone_id"], r["priority"], [tuple(c) for c in r["corners"]]) for r in read_table(spark, base, "zones").collect()]
        found = batch.trip_nearest_zone(spark, base)
        _agrees([tuple(r)[2:] for r in found.collect()], table)
        outside = batch.trip_zone_polygon(spark, base).where(F.col("zone_id") == zones.OTHERS)
        assert found.count() == outside.where(nearest.on_globe(F.col("dropoff_lon"), F.col("dropoff_lat"))).count()


def test_nearest_zone_anywhere_on_the_globe(spark):
    """Zones of very different sizes, points at the poles, far away and on outlines."""
    pick = random.Random(2)
    table = [("none", 0, []), ("dot", 3, [(5.0, 5.0)]), ("twin", 4, [(5.0, 5.0)]), ("wide", 9, [(-60.0, -30.0), (-20.0, -30.0), (-40.0, 20.0)])]
    for k in range(60):
        x, y, size = pick.uniform(-74.1, -73.9), pick.uniform(40.6, 40.9), pick.choice([0.0001, 0.003, 0.02])
        table.append((f"z{k}", k % 5, [(x, y), (x + size, y), (x + size / 2, y + size)]))
    points = [(pick.uniform(-180, 180), pick.uniform(-90, 90)) for _ in range(300)] + [(5.0, 5.0), (180.0, 90.0), (-180.0, -90.0), (0.0, 0.0)]
    points += [(pick.uniform(-74.2, -73.8), pick.uniform(40.5, 41)) for _ in range(700)] + [table[9][2][0]]
    catalog = spark.createDataFrame([(name, None, priority, corners) for name, priority, corners in table], ZONE_SCHEMA)
    frame = spark.createDataFrame([*points, (None, 1.0), (181.0, 0.0)], "dropoff_lon double, dropoff_lat double")
    rows = [tuple(r) for r in nearest.nearest_zone(frame, catalog).collect()]
    assert len(rows) == len(points)
    _agrees(rows, table)
    assert nearest.nearest_zone(frame, catalog.limit(0)).count() == 0


def test_points_beside_slanted_edges(spark):
    """The side of an edge is that of exact arithmetic, however close the point."""
    pick, rows, want = random.Random(3), [], []
    for k in range(60_000):
        (ax, ay), (bx, by), (cx, cy) = ring = [(pick.uniform(-75, -73), pick.uniform(40, 42)) for _ in range(3)]
        t = pick.random()
        x, y = ax + t * (bx - ax), ay + t * (by - ay)
        rows.append((k, x, y, [(*a, *b) for a, b in zip(ring, ring[1:] + ring[:1])]))
        exact = [tuple(map(Fraction, p)) for p in ring]
        sides = [(b[0] - a[0]) * (Fraction(y) - a[1]) - (Fraction(x) - a[0]) * (b[1] - a[1]) for a, b in zip(exact, exact[1:] + exact[:1])]
        want.append(all(s > 0 for s in sides) or all(s < 0 for s in sides))
    edges = "array<struct<ax double, ay double, bx double, by double>>"
    frame = spark.createDataFrame(rows, f"k long, x double, y double, edges {edges}")
    inside = frame.select("k", strictly_inside(F.col("x"), F.col("y"), F.col("edges")).alias("inside"))
    got = {r["k"]: r["inside"] for r in inside.collect()}
    assert [k for k, inside in enumerate(want) if got[k] != inside] == []
    assert 0 < sum(want) < len(want)


def test_whole_numbers_are_whole(spark):
    cases = {"2": 2, " 2.0 ": 2, "2.0000000001": None, "2.": 2, ".0": 0, "-3": -3, ".": None, "1e2": None, "99999999999": None, None: None}
    frame = spark.createDataFrame([(text,) for text in cases], "text string")
    assert [r[0] for r in frame.select(whole_number(F.col("text"))).collect()] == list(cases.values())


def test_shares_of_the_feed_add_up(spark, odd):
    rows = batch.zone_hourly_share_of_feed(spark, odd).collect()
    share, feed = {(r["window_start"], r["zone_id"]): r["share"] for r in rows}, {}
    for r in rows:
        feed[r["window_start"]] = feed.get(r["window_start"], 0) + r["count"]
    counts = {r["window_start"]: r["count"] for r in batch.trip_hourly_count(spark, odd).collect()}
    assert {f"{start}": n for start, n in feed.items()} == counts
    for r in rows:
        assert r["feed_count"] == feed[r["window_start"]] and r["share"] == r["count"] / r["feed_count"]
        before = r["window_start"] - (r["window_end"] - r["window_start"])
        assert r["prev_share"] == (share.get((before, r["zone_id"]), 0) if before in feed else None)
