"""Zone assignment against a brute-force test of every point against every
zone, done in exact rational arithmetic on the double values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tripstream.operators import zones
from tripstream.plans import batch
from tripstream.sources import read_table


def _box_contains(corners, x, y):
    xs = [c[0] for c in corners]
    ys = [c[1] for c in corners]
    return min(xs) <= x <= max(xs) and min(ys) <= y <= max(ys)


def _strictly_inside(corners, x, y):
    px, py = Fraction(x), Fraction(y)
    pts = [(Fraction(a), Fraction(b)) for a, b in corners]
    inside = False
    for i, (ax, ay) in enumerate(pts):
        bx, by = pts[(i + 1) % len(pts)]
        cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
        if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
            return False
        if (ay > py) != (by > py):
            x_at = ax + (py - ay) * (bx - ax) / (by - ay)
            if px < x_at:
                inside = not inside
    return inside


def _brute(zone_rows, x, y, rule):
    if x is None or y is None:
        return None if rule == "box" else zones.OTHERS
    # The exact interior test runs only where the box holds the point: a
    # polygon lies inside its box.
    in_box = [z for z in zone_rows if _box_contains(z["corners"], x, y)]
    if rule != "box":
        in_box = [z for z in in_box if _strictly_inside(z["corners"], x, y)]
    hits = sorted((z["priority"], z["zone_id"]) for z in in_box)
    if hits:
        return hits[0][1]
    return None if rule == "box" else zones.OTHERS


# Made-up zones: a square, a concave L shape overlapping it, a diamond (not
# axis-aligned) and a small stand inside the square with a better priority.
ZONES = [
    ("square", "Square", 5, [(0.0, 0.0), (0.02, 0.0), (0.02, 0.02), (0.0, 0.02)]),
    ("ell", None, 5, [(0.01, 0.01), (0.04, 0.01), (0.04, 0.02), (0.02, 0.02), (0.02, 0.04), (0.01, 0.04)]),
    ("diamond", "Diamond", 7, [(0.05, 0.0), (0.06, 0.01), (0.05, 0.02), (0.04, 0.01)]),
    ("stand", "Stand", 1, [(0.004, 0.004), (0.006, 0.004), (0.006, 0.006), (0.004, 0.006)]),
]
POINTS = [
    (0.001, 0.001),  # inside the square only
    (0.0, 0.0),  # square corner
    (0.01, 0.0),  # on the square's lower edge
    (0.015, 0.015),  # square and ell overlap
    (0.03, 0.015),  # inside the ell only
    (0.03, 0.03),  # in the ell's box but outside the concave ell
    (0.02, 0.03),  # on the ell's inner edge
    (0.05, 0.01),  # diamond centre
    (0.045, 0.0),  # in the diamond's box, outside the diamond
    (0.055, 0.005),  # on a slanted diamond edge
    (0.005, 0.005),  # the stand, inside the square
    (0.004, 0.005),  # the stand's edge, inside the square
    (0.2, 0.2),  # nowhere
    (None, 0.01),
    (0.01, None),
]


@pytest.fixture(scope="module")
def built(spark):
    zone_df = spark.createDataFrame(
        [(z, d, p, [{"lon": a, "lat": b} for a, b in c]) for z, d, p, c in ZONES],
        "zone_id string, display string, priority int, corners array<struct<lon:double,lat:double>>",
    )
    points = spark.createDataFrame(
        [(i, x, y) for i, (x, y) in enumerate(POINTS)], "i int, dropoff_lon double, dropoff_lat double"
    )
    rows = [{"zone_id": z, "priority": p, "corners": c} for z, _, p, c in ZONES]
    return zone_df, points, rows


@pytest.mark.parametrize("rule", ["box", "polygon"])
def test_built_points(built, rule):
    zone_df, points, rows = built
    got = {r["i"]: r["zone_id"] for r in zones.assign_zone(points, zone_df, rule).collect()}
    want = {i: _brute(rows, x, y, rule) for i, (x, y) in enumerate(POINTS)}
    assert got == want


@pytest.mark.parametrize("rule", ["box", "polygon"])
def test_fine_cells_agree(built, rule):
    zone_df, points, _ = built
    coarse = {r["i"]: r["zone_id"] for r in zones.assign_zone(points, zone_df, rule, cell_size=1.0).collect()}
    fine = {r["i"]: r["zone_id"] for r in zones.assign_zone(points, zone_df, rule, cell_size=0.001).collect()}
    assert coarse == fine


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("rule", ["box", "polygon"])
def test_table_points(spark, request, which, rule):
    base = request.getfixturevalue(which)
    zone_rows = [
        {"zone_id": r["zone_id"], "priority": r["priority"], "corners": [(c["lon"], c["lat"]) for c in r["corners"]]}
        for r in read_table(spark, base, "zones").collect()
    ]
    job = batch.trip_zone_box if rule == "box" else batch.trip_zone_polygon
    got = job(spark, base).select("dropoff_lon", "dropoff_lat", "zone_id").collect()
    assert len(got) == read_table(spark, base, "trip_records").count()
    want = {}
    for r in got:
        key = (r["dropoff_lon"], r["dropoff_lat"])
        if key not in want:
            want[key] = _brute(zone_rows, *key, rule)
        assert r["zone_id"] == want[key], r


def test_many_zones_and_corners(spark):
    """A grid of 1,100 squares, and a ring of 2,000 corners around them."""
    ring = [(0.5 + math.cos(k * math.pi / 1000), 0.2 + math.sin(k * math.pi / 1000)) for k in range(2000)]
    squares = [
        (f"z{i}-{j}", None, 1, [(i / 50, j / 50), (i / 50 + 0.01, j / 50), (i / 50 + 0.01, j / 50 + 0.01), (i / 50, j / 50 + 0.01)])
        for i in range(50)
        for j in range(22)
    ]
    rows = [(z, d, p, [{"lon": a, "lat": b} for a, b in c]) for z, d, p, c in [*squares, ("ring", None, 9, ring)]]
    zone_df = spark.createDataFrame(
        rows, "zone_id string, display string, priority int, corners array<struct<lon:double,lat:double>>"
    )
    points = [(0.005, 0.005), (0.985, 0.425), (0.015, 0.015), (0.5, 1.19), (0.5, 1.21), (-0.49, 0.2), (1.3, 0.9)]
    df = spark.createDataFrame(points, "dropoff_lon double, dropoff_lat double")
    found = {(r[0], r[1]): r[2] for r in zones.assign_zone(df, zone_df, "polygon").collect()}
    assert [found[p] for p in points] == ["z0-0", "z49-21", "ring", "ring", "others", "ring", "others"]


def test_polygon_inside_box(spark, small):
    both = zones.ZoneGrid.build(read_table(spark, small, "zones")).assign(
        batch.trip_dropoffs(spark, small), {"box_zone": "box", "polygon_zone": "polygon"}
    )
    bad = both.where((F.col("polygon_zone") != zones.OTHERS) & F.col("box_zone").isNull())
    assert bad.count() == 0


def test_catalog_closes_ring(spark, small):
    for r in batch.zone_catalog(spark, small).collect():
        edges = r["edges"]
        assert edges[-1]["bx"] == edges[0]["ax"] and edges[-1]["by"] == edges[0]["ay"]
        assert r["x0"] <= r["x1"] and r["y0"] <= r["y1"]


def test_flows_and_kinds_add_up_to_the_zone_counts(spark, odd):
    hourly = batch.zone_box_vs_polygon_hourly(spark, odd).where("polygon_count > 0").collect()
    want = {(r["window_start"], r["zone_id"]): r["polygon_count"] for r in hourly}
    flows, kinds = batch.zone_flow_hourly(spark, odd).collect(), batch.zone_hourly_polygon_by_kind(spark, odd).collect()
    into, by_kind = Counter(), Counter()
    for r in flows:
        if r["to_zone"] != zones.OTHERS:
            into[r["window_start"], r["to_zone"]] += r["trips"]
    for r in kinds:
        by_kind[r["window_start"], r["zone_id"]] += r["count"]
    assert into == want and by_kind == want
    count = {(r["window_start"], r["zone_id"], r["kind"]): r["count"] for r in kinds}
    hour = dt.timedelta(hours=1)
    assert all(r["prev"] == count.get((r["window_start"] - hour, r["zone_id"], r["kind"]), 0) for r in kinds)
