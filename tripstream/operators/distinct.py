"""How many different records arrived within spans of hours.

Each hour of arrival is summarised once: its number of rows and a sketch of its
different records.  Sketches can be united, also where their hours overlap, so any
span is the union of two sketches whose hours number a power of two.  These are made
by doubling, and the records are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.operators.lateness import file_arrivals
from tripstream.schema import FIELD_NAMES
from tripstream.session import checkpoint

#: Spans reported, in hours.
SPANS = (1, 24, 168)

#: A sketch has two to the power of this many bytes; its standard error is then 0.8 percent.
SKETCH_BITS = 14


def hourly_summaries(records: DataFrame) -> DataFrame:
    """``hour`` (counted from 1970), ``rows`` and ``sketch`` for each hour in which
    files arrived.  A row arrives with its file; records are equal when all fields are."""
    hour = F.floor(F.unix_seconds("arrival") / 3600).alias("hour")
    files = file_arrivals(records).select("file_name", hour)
    # Nulls are passed over by the hash, so they are written as text that no field has.
    fields = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in FIELD_NAMES]
    rows = records.select("file_name", F.xxhash64(*fields).alias("record")).join(files, "file_name")
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("record", F.lit(SKETCH_BITS)).alias("sketch")
    )


def _united(a: str, b: str) -> Column:
    return F.coalesce(F.hll_union(a, b), F.col(a), F.col(b))


def _with_earlier(hours: DataFrame, table: DataFrame, back: int) -> DataFrame:
    """``hours`` with the sketch of ``table`` that ends ``back`` hours earlier as ``earlier``."""
    moved = table.select((F.col("hour") + back).alias("hour"), F.col("sketch").alias("earlier"))
    return hours.join(moved, "hour", "left")


def distinct_by_span(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For each hour with arrivals and each of ``spans``: the end of the hour
    ``span_end``, ``span_hours``, the ``rows`` that arrived in the span up to then and
    about how many different ``records`` they are."""
    ends = summaries.select("hour", "rows")
    first, last = ends.agg(F.min("hour"), F.max("hour")).first()
    spark, found = summaries.sparkSession, []
    every = spark.range(first or 0, (last or -1) + 1).withColumnRenamed("id", "hour")
    held, width = checkpoint(every.join(summaries.select("hour", "sketch"), "hour", "left")), 1
    for span in sorted(spans):
        while width * 2 <= span:
            held = checkpoint(_with_earlier(held, held, width).select("hour", _united("sketch", "earlier").alias("sketch")))
            width *= 2
        whole = _with_earlier(held, held, span - width).select("hour", _united("sketch", "earlier").alias("sketch"))
        reached = F.explode(F.sequence(F.col("hour"), F.col("hour") + span - 1)).alias("hour")
        rows = ends.select(reached, "rows").groupBy("hour").agg(F.sum("rows").alias("rows"))
        counted = ends.select("hour").join(rows, "hour").join(whole, "hour")
        found.append(
            counted.select(
                F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("span_end"),
                F.lit(span).alias("span_hours"),
                "rows",
                F.hll_sketch_estimate("sketch").alias("records"),
            )
        )
    union = found[0]
    for part in found[1:]:
        union = union.unionByName(part)
    return union
