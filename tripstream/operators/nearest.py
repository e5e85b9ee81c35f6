"""The nearest zone of points that lie in none.

Zones are entered into grids of growing cells, in every cell within one cell's
width of their box.  For each small cell that holds points, a zone found in the
smallest grid around it gives an upper bound of the distance.  The grid whose cells
are at least that wide then names every zone that can be nearest to some point of
the small cell, and those farther than others surely are get left out.  Points are joined
with this list and measure their distance to the few zones on it.

So no point meets all zones, and no distance is too large: the cells of the last
grid are wider than the globe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.operators.zones import cell_size_for, zone_catalog
from tripstream.session import stored

#: Metres in a degree of latitude.
METRES = 111_320.0

#: Distances that differ by less are equal, in metres.
SAME = 0.001

#: How many times wider the cells of each grid are than those of the one before.
GROWTH = 4

#: Degrees that every pair of points is within.
GLOBE = 1000.0


def on_globe(lon: Column, lat: Column) -> Column:
    """Whether both coordinates are given and possible."""
    return F.coalesce(lon.between(-180, 180) & lat.between(-90, 90), F.lit(False))


def _cell(value: Column, size: Column) -> Column:
    return F.floor(value / size)


def _entries(catalog: DataFrame, sizes: Column) -> DataFrame:
    """(size, cx, cy) and ``zone`` for each cell of each grid near a zone."""

    def reached(low: str, high: str) -> Column:
        return F.explode(F.sequence(_cell(F.col(low) - F.col("size"), F.col("size")), _cell(F.col(high) + F.col("size"), F.col("size"))))

    zone = F.struct("priority", "zone_id", "x0", "x1", "y0", "y1", "edges").alias("zone")
    grids = catalog.select(zone, "x0", "x1", "y0", "y1", F.explode(sizes).alias("size"))
    return grids.withColumn("cx", reached("x0", "x1")).withColumn("cy", reached("y0", "y1")).select("size", "cx", "cy", "zone")


def _gap(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """The space between two ranges, 0 where they meet."""
    return F.greatest(other_low - high, low - other_high, F.lit(0.0))


def nearby_zones(cells: DataFrame, catalog: DataFrame, width: float) -> DataFrame:
    """For each of ``cells`` (px, py: cells of ``width`` degrees) the ``zones`` that
    can be nearest to one of its points."""
    steps = [width]
    while steps[-1] < GLOBE:
        steps.append(steps[-1] * GROWTH)
    sizes = F.array(*map(F.lit, steps))
    entries = stored(_entries(catalog, sizes), "near-zones")
    west, south = F.col("px") * width, F.col("py") * width
    # The least that a degree of longitude is worth in the cell, beside one of latitude.
    shrink = F.cos(F.radians(F.least(F.greatest(F.abs(south), F.abs(south + width)), F.lit(90.0))))
    placed = cells.select("px", "py", west.alias("west"), south.alias("south"), F.greatest(shrink, F.lit(0.0)).alias("shrink"))
    middle = {"cx": F.col("west") + width / 2, "cy": F.col("south") + width / 2}

    def at(size: Column) -> list[Column]:
        return [_cell(value, size).alias(name) for name, value in middle.items()]

    # Any zone bounds the distance; each cell of a grid offers one.
    corner = F.element_at("zone.edges", 1)
    offers = entries.groupBy("size", "cx", "cy").agg(F.min(F.struct(corner["ax"].alias("x"), corner["ay"].alias("y"))).alias("corner"))
    looks = placed.withColumn("size", F.explode(sizes)).select("*", *at(F.col("size")))
    across = F.abs(F.col("corner.x") - middle["cx"]) + width
    along = F.abs(F.col("corner.y") - middle["cy"]) + width
    bound = F.min(F.sqrt(across * across + along * along)).alias("bound")
    bounds = looks.join(offers, ["size", "cx", "cy"]).groupBy("px", "py", "west", "south", "shrink").agg(bound)

    needed = F.col("bound") / F.greatest("shrink", F.lit(1e-9))
    wide = F.coalesce(F.get(F.filter(sizes, lambda size: size >= needed), F.lit(0)), F.lit(steps[-1]))
    found = bounds.withColumn("size", wide).select("*", *at(F.col("size"))).join(entries, ["size", "cx", "cy"])
    gap_x = _gap(F.col("west"), F.col("west") + width, F.col("zone.x0"), F.col("zone.x1")) * F.col("shrink")
    gap_y = _gap(F.col("south"), F.col("south") + width, F.col("zone.y0"), F.col("zone.y1"))
    # All candidates together bound the distance better than the one zone did.
    first = F.element_at("zone.edges", 1)
    far_x, far_y = (F.abs(first[c] - middle[m]) + width for c, m in (("ax", "cx"), ("ay", "cy")))
    near = F.struct(F.hypot(gap_x, gap_y).alias("gap"), "zone")
    lists = found.groupBy("px", "py").agg(F.collect_list(near).alias("found"), F.min(F.hypot(far_x, far_y)).alias("bound"))
    zones = F.transform(F.filter("found", lambda one: one["gap"] <= F.col("bound")), lambda one: one["zone"])
    return lists.select("px", "py", zones.alias("zones"))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def distance_to_edge(lon: Column, lat: Column, scale: Column, e: Column) -> Column:
    """Metres from a point to an edge, on a plane where a degree of longitude has
    ``scale`` metres."""
    # The edge's start as seen from the point, and the way to its end.
    line = F.struct(
        ((e["ax"] - lon) * scale).alias("x"),
        ((e["ay"] - lat) * METRES).alias("y"),
        ((e["bx"] - e["ax"]) * scale).alias("dx"),
        ((e["by"] - e["ay"]) * METRES).alias("dy"),
    )

    def measure(line: Column) -> Column:
        length = line["dx"] * line["dx"] + line["dy"] * line["dy"]
        share = -(line["x"] * line["dx"] + line["y"] * line["dy"]) / F.when(length > 0, length)
        foot = F.coalesce(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
        return _named(foot, lambda t: F.hypot(line["x"] + t * line["dx"], line["y"] + t * line["dy"]))

    return _named(line, measure)


def nearest_zone(points: DataFrame, zones: DataFrame, lon: str = "dropoff_lon", lat: str = "dropoff_lat") -> DataFrame:
    """``points`` with the ``zone_id`` of the zone whose outline is nearest and the
    distance ``distance_m`` in metres, 0 below a millimetre.

    Zones less than a millimetre farther tie; the lowest priority wins, then the
    lowest zone_id.  Zones without corners are never nearest.  Points off the globe
    are left out; without any zone all are.
    """
    catalog = stored(zone_catalog(zones).where(F.size("edges") > 0), "outlines")
    width = cell_size_for(catalog)
    x, y = F.col(lon), F.col(lat)
    on = points.where(on_globe(x, y)).withColumn("px", F.floor(x / width)).withColumn("py", F.floor(y / width))
    near = nearby_zones(on.select("px", "py").distinct(), catalog, width)

    scale = F.col("scale")

    def to_first_corner(zone: Column) -> Column:
        corner = F.element_at(zone["edges"], 1)
        return F.hypot((corner["ax"] - x) * scale, (corner["ay"] - y) * METRES)

    def to_box(zone: Column) -> Column:
        return F.hypot(_gap(x, x, zone["x0"], zone["x1"]) * scale, _gap(y, y, zone["y0"], zone["y1"]) * METRES)

    def measured(zone: Column) -> Column:
        metres = F.array_min(F.transform(zone["edges"], lambda e: distance_to_edge(x, y, scale, e)))
        return F.struct(zone["priority"].alias("priority"), zone["zone_id"].alias("zone_id"), metres.alias("metres"))

    found = on.join(near, ["px", "py"]).withColumn("scale", F.cos(F.radians(y)) * METRES)
    found = found.withColumn("bound", F.array_min(F.transform("zones", to_first_corner)) + SAME)
    # Only zones whose box is near enough have their edges measured.
    close = F.filter("zones", lambda zone: to_box(zone) <= F.col("bound"))
    found = found.withColumn("zones", F.transform(close, measured))
    least = F.array_min("zones.metres")
    best = F.array_min(F.filter("zones", lambda zone: zone["metres"] < F.col("distance_m") + SAME))
    rows = found.withColumn("distance_m", least).withColumn("best", best)
    distance = F.when(F.col("distance_m") < SAME, 0.0).otherwise(F.col("distance_m"))
    return rows.select(*points.columns, F.col("best.zone_id").alias("zone_id"), distance.alias("distance_m"))
