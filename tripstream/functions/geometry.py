"""Strict point-in-polygon test as a Spark expression.

A polygon is a closed ring of corners; it may be concave.  A point is inside
only when it lies strictly in the interior: points on an edge or at a corner
are outside.  The test is the crossing-number rule written without division:
for an edge ``a -> b`` and point ``p`` the sign of

    (bx - ax) * (py - ay) - (px - ax) * (by - ay)

tells on which side of the edge the point lies, 0 on its line.  An edge that
straddles the horizontal line through ``p`` crosses the ray to the right of
``p`` when that sign is the one of ``by - ay``.

The sign is exact on the double values.  Rounding can change it only where the
difference is tiny beside its two terms.  Only there is it worked out again, from
products and sums that keep their rounding errors as further numbers.  (Exact for
coordinates that are 0 or at least 1e-140 in size.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest rounding error of the difference, as a share of the sum of its terms' sizes.
ROUNDING = (3 + 16 * 2.0**-53) * 2.0**-53

#: Factor that splits a double into two halves of its digits.
SPLITTER = 2.0**27 + 1


def _exact_product(factors: Column) -> Column:
    """The product of ``a`` and ``b``, rounded, and its rounding error."""
    a, b = factors["a"], factors["b"]
    product = a * b
    a_high, b_high = (SPLITTER * x - (SPLITTER * x - x) for x in (a, b))
    a_low, b_low = a - a_high, b - b_high
    error = a_low * b_low - (((product - a_high * b_high) - a_low * b_high) - a_high * b_low)
    return F.array(product, error)


def _add_exactly(total: Column, number: Column) -> Column:
    """``number`` added to a total kept as doubles that don't overlap, smallest first."""

    def carry(done: Column, part: Column) -> Column:
        held = done["held"]
        summed = held + part
        taken = summed - held
        error = (held - (summed - taken)) + (part - taken)
        return F.struct(summed.alias("held"), F.concat(done["parts"], F.array(error)).alias("parts"))

    begin = F.struct(number.alias("held"), F.array().cast("array<double>").alias("parts"))
    return F.aggregate(total, begin, carry, lambda done: F.concat(done["parts"], F.array(done["held"])))


def _exact_side(lon: Column, lat: Column, e: Column) -> Column:
    """The difference multiplied out, of which the largest part has its sign."""
    pairs = [
        (e["bx"], lat), (-e["bx"], e["ay"]), (-e["ax"], lat),
        (-lon, e["by"]), (lon, e["ay"]), (e["ax"], e["by"]),
    ]
    factors = F.array(*(F.struct(a.alias("a"), b.alias("b")) for a, b in pairs))
    terms = F.flatten(F.transform(factors, _exact_product))
    total = F.aggregate(terms, F.array().cast("array<double>"), _add_exactly)
    return F.coalesce(F.try_element_at(F.filter(total, lambda part: part != 0), F.lit(-1)), F.lit(0.0))


def side_of_edge(lon: Column, lat: Column, e: Column) -> Column:
    """A number with the exact sign of the difference above."""
    left, right = (e["bx"] - e["ax"]) * (lat - e["ay"]), (lon - e["ax"]) * (e["by"] - e["ay"])
    certain = F.abs(left - right) > ROUNDING * (F.abs(left) + F.abs(right))
    return F.when(certain, left - right).when((left == 0) & (right == 0), 0.0).otherwise(_exact_side(lon, lat, e))


def strictly_inside(lon: Column, lat: Column, edges: Column) -> Column:
    """Point strictly inside the polygon with the given ``array<struct<ax, ay,
    bx, by>>``; false for null coordinates."""

    def judged(e: Column) -> Column:
        """1 if the edge crosses the ray to the right of the point, 2 if it holds the point."""
        straddles = (e["ay"] > lat) != (e["by"] > lat)

        def judge(side: Column) -> Column:
            crosses = straddles & F.when(e["by"] > e["ay"], side > 0).otherwise(side < 0)
            return F.when(side == 0, 2).when(crosses, 1).otherwise(0)

        # An array of one element names the side, so that it is worked out once.
        near = F.transform(F.array(side_of_edge(lon, lat, e)), judge)[0]
        return F.when(lon < F.least(e["ax"], e["bx"]), straddles.cast("int")).otherwise(near)

    def beside(e: Column) -> Column:
        """Edges at the point's height that don't lie wholly to its left."""
        level = lat.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
        return level & (lon <= F.greatest(e["ax"], e["bx"]))

    found = F.transform(F.filter(edges, beside), judged)
    inside = F.aggregate(found, F.lit(0), lambda n, one: F.when((n < 0) | (one == 2), -1).otherwise(n + one))
    return F.coalesce(inside % 2 == 1, F.lit(False))
