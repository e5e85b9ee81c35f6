"""Per-file feed quality: size, defects and arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.functions import floor_seconds_between
from tripstream.operators.dropoffs import dropoff_columns
from tripstream.schema import GREEN, YELLOW


def file_quality(records: DataFrame) -> DataFrame:
    """One row per feed file: rows, defect counts, drop-off range, arrival and
    how many seconds after its last drop-off the file arrived.

    A single hash aggregation by ``file_name`` with map-side partial
    aggregation, so a file holding many rows costs no more shuffle than one.
    """
    typed = records.select("file_name", "arrived_at", *dropoff_columns())
    known = F.col("kind").isin(YELLOW, GREEN)
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~known).alias("unknown_kind"),
        F.count_if(F.col("dropoff_ts").isNull()).alias("bad_time"),
        F.count_if(known & (F.col("dropoff_lon").isNull() | F.col("dropoff_lat").isNull())).alias(
            "no_point"
        ),
        F.min("dropoff_ts").alias("min_dropoff"),
        F.max("dropoff_ts").alias("max_dropoff"),
        F.min(F.col("arrived_at").cast("timestamp")).alias("arrived_at"),
    )
    return per_file.select(
        "file_name",
        "rows",
        "unknown_kind",
        "bad_time",
        "no_point",
        "min_dropoff",
        "max_dropoff",
        "arrived_at",
        floor_seconds_between(F.col("arrived_at"), F.col("max_dropoff")).alias("lag_seconds"),
    )
