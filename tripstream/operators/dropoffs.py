"""Typed views of split feed records.

The feed mixes layouts in one 22-field schema, tagged by ``col_1``.  Only the
exact kinds ``yellow`` and ``green`` carry coordinates; every other kind
(other case, added spaces, other feeds) yields null coordinates.  These are
pure projections: no shuffle, no row dropped, fully pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.functions import decimal_number, feed_time, whole_number
from tripstream.schema import CANONICAL_FIELDS, GREEN, YELLOW


def routed(yellow_field: int | None, green_field: int | None) -> Column:
    """The raw text of a field whose position depends on the layout."""
    kind = F.col("col_1")
    expr = F.when(kind == YELLOW, F.col(f"col_{yellow_field}") if yellow_field else F.lit(None))
    return expr.when(kind == GREEN, F.col(f"col_{green_field}") if green_field else F.lit(None))


def dropoff_columns() -> list[Column]:
    """``kind, dropoff_ts, dropoff_lon, dropoff_lat`` from raw fields."""
    return [
        F.col("col_1").alias("kind"),
        feed_time(F.col("col_4")).alias("dropoff_ts"),
        decimal_number(routed(11, 9)).alias("dropoff_lon"),
        decimal_number(routed(12, 10)).alias("dropoff_lat"),
    ]


def trip_dropoffs(records: DataFrame) -> DataFrame:
    """One typed drop-off per feed record: file, kind, time and point."""
    return records.select(F.col("file_name"), *dropoff_columns())


def trip_canonical(records: DataFrame, *keep: str) -> DataFrame:
    """Yellow and green records on one typed schema with named fields, after
    the columns ``keep``.

    Records of any other kind are left out; unreadable values become null.
    """
    kind = F.col("col_1")
    cols = [*keep, "file_name", kind.alias("kind")]
    for name, typ, y, g in CANONICAL_FIELDS:
        raw = routed(y, g)
        if typ == "timestamp":
            value = feed_time(raw)
        elif typ == "double":
            value = decimal_number(raw)
        elif typ == "int":
            value = whole_number(raw)
        else:
            value = raw
        cols.append(value.alias(name))
    return records.where(kind.isin(YELLOW, GREEN)).select(*cols)
