"""Zones: catalog, and assignment of drop-off points to zones.

Two membership rules:

* box - the bounding box of the zone's corners, edges included; no match
  gives null;
* polygon - strict interior of the corner ring; no match gives ``others``.

Where several zones match, the lowest ``priority`` wins, ties going to the
lowest ``zone_id``.

Assignment is a grid-cell equi-join.  Each zone's box is cut into square
cells; the cell table holds, per cell, the zones whose box touches it, in win
order, each with only those edges that can decide a point of that cell.  A
point computes its cell and joins the cell table on it - one match per point,
so no row is duplicated and nothing has to be regrouped afterwards.  The exact
test then runs on the candidates of that one cell.  Spark broadcasts the cell
table when it is small in bytes, which a few thousand zones are; a hot
coordinate (one taxi stand taking a tenth of the drop-offs) then costs nothing
extra.  A larger table is joined by shuffle, where adaptive execution splits
skewed cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.functions import strictly_inside

#: Zone id given to points in no polygon.
OTHERS = "others"


def zone_catalog(zones: DataFrame) -> DataFrame:
    """Each zone's box and closed edge list, from its ordered corners."""
    corners = F.col("corners")
    nxt = F.concat(F.slice(corners, 2, F.greatest(F.size(corners) - 1, F.lit(0))), F.slice(corners, 1, 1))
    edges = F.zip_with(
        corners,
        nxt,
        lambda a, b: F.struct(
            a["lon"].alias("ax"), a["lat"].alias("ay"), b["lon"].alias("bx"), b["lat"].alias("by")
        ),
    )
    return zones.select(
        "zone_id",
        "display",
        "priority",
        F.array_min(F.transform(corners, lambda c: c["lon"])).alias("x0"),
        F.array_max(F.transform(corners, lambda c: c["lon"])).alias("x1"),
        F.array_min(F.transform(corners, lambda c: c["lat"])).alias("y0"),
        F.array_max(F.transform(corners, lambda c: c["lat"])).alias("y1"),
        edges.alias("edges"),
    )


def cell_size_for(catalog: DataFrame) -> float:
    """A quarter of the root mean square of the zones' longer sides, in
    degrees.  At this size the cell table has at most some 25 rows per zone,
    however large a single zone is."""
    side = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    return (catalog.agg(F.sqrt(F.avg(side * side))).first()[0] or 1.0) / 4


def _cell(value: Column, cell_size: float) -> Column:
    return F.floor(value / F.lit(cell_size))


def cell_table(catalog: DataFrame, cell_size: float) -> DataFrame:
    """Per grid cell ``(cx, cy)``: ``candidates``, the zones whose box touches
    the cell, in win order (priority, zone_id).

    Every point of a zone's box lies in one of the listed cells, because a
    coordinate's cell is monotone in the coordinate.  For the same reason an
    edge above, below or wholly left of a cell neither holds a point of the
    cell nor crosses the ray to the right of it, and is left out there.
    """

    def span(low: str, high: str) -> Column:
        return F.explode(F.sequence(_cell(F.col(low), cell_size), _cell(F.col(high), cell_size)))

    def in_band(e: Column) -> Column:
        low, high = F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])
        return F.col("cy").between(_cell(low, cell_size), _cell(high, cell_size))

    def not_left(e: Column) -> Column:
        return _cell(F.greatest(e["ax"], e["bx"]), cell_size) >= F.col("cx")

    # Bands of latitude first: each keeps few of a long ring's edges.
    bands = catalog.withColumn("cy", span("y0", "y1")).withColumn("edges", F.filter("edges", in_band))
    cells = bands.withColumn("cx", span("x0", "x1")).withColumn("edges", F.filter("edges", not_left))
    candidate = F.struct("priority", "zone_id", "x0", "x1", "y0", "y1", "edges")
    return cells.groupBy("cx", "cy").agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))


@dataclass(frozen=True)
class ZoneGrid:
    """A zone table prepared for assignment."""

    cells: DataFrame
    cell_size: float

    @classmethod
    def build(cls, zones: DataFrame, cell_size: float | None = None) -> ZoneGrid:
        catalog = zone_catalog(zones)
        size = cell_size or cell_size_for(catalog)
        return cls(cell_table(catalog, size).toDF("__cx", "__cy", "__zones"), size)

    def assign(
        self, df: DataFrame, rules: dict[str, str], lon: str = "dropoff_lon", lat: str = "dropoff_lat"
    ) -> DataFrame:
        """Add a zone column for each name of ``rules``, by the ``box`` rule
        (null when none) or the ``polygon`` rule (``others`` when none), all
        through one join."""
        x, y = F.col(lon), F.col(lat)
        keyed = df.withColumn("__cx", _cell(x, self.cell_size)).withColumn("__cy", _cell(y, self.cell_size))

        def in_box(z: Column) -> Column:
            return x.between(z["x0"], z["x1"]) & y.between(z["y0"], z["y1"])

        def in_polygon(z: Column) -> Column:
            return in_box(z) & strictly_inside(x, y, z["edges"])

        def zone(rule: str) -> Column:
            first = F.get(F.filter("__zones", in_box if rule == "box" else in_polygon), F.lit(0))["zone_id"]
            return first if rule == "box" else F.coalesce(first, F.lit(OTHERS))

        joined = keyed.join(self.cells, ["__cx", "__cy"], "left")
        return joined.select(*df.columns, *(zone(rule).alias(name) for name, rule in rules.items()))


def assign_zone(
    df: DataFrame,
    zones: DataFrame,
    rule: str,
    lon: str = "dropoff_lon",
    lat: str = "dropoff_lat",
    cell_size: float | None = None,
) -> DataFrame:
    """Add ``zone_id``, the zone of each point by the ``box`` or ``polygon`` rule."""
    return ZoneGrid.build(zones, cell_size).assign(df, {"zone_id": rule}, lon, lat)
