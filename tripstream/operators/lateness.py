"""Which feed rows an event-time watermark treats as late.

Files are read in arrival order ``(arrival, file_name)``, arrival being the
least ``arrived_at`` of a file's rows.  For a row of file ``f``, ``M`` is the
latest drop-off time over all rows of files strictly before ``f``; the row is
late when its time is earlier than ``M - delay``.

``M`` is an exclusive running maximum over the files in arrival order.  A
global window over all files would put every file into one task, so it is
computed as a two-level parallel prefix instead:

1. per file: arrival and latest drop-off (one aggregation of the rows);
2. per arrival bucket (an hour by default): running maximum over that bucket's
   files only (a window partitioned by bucket, so buckets run in parallel);
3. per bucket: its maximum, then the running maximum over earlier buckets.
   This last table has one row per bucket (hours of feed time), tiny next to
   the files, so ordering it in one task is cheap;
4. ``M = greatest(within-bucket, before-bucket)``.

The per-file table is joined back to the rows on ``file_name``; adaptive
execution turns that into a broadcast join when the file table is small at
run time, and splits a skewed file's partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstream.functions import feed_time

#: Delay of the watermark the feed jobs use.
WATERMARK_DELAY = "30 minutes"


def file_arrivals(records: DataFrame) -> DataFrame:
    """Per file: ``file_name, arrival, file_max`` (latest drop-off time)."""
    return records.groupBy("file_name").agg(
        F.min(F.col("arrived_at").cast("timestamp")).alias("arrival"),
        F.max(feed_time(F.col("col_4"))).alias("file_max"),
    )


def max_before(files: DataFrame, column: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``prior_max``: the greatest ``column`` over the files strictly before
    each one in ``(arrival, file_name)`` order (null when there is none)."""
    bucket = F.floor(F.unix_seconds(F.col("arrival")) / F.lit(bucket_seconds)).cast("bigint")
    files = files.withColumn("bucket", bucket)
    in_bucket = (
        Window.partitionBy("bucket")
        .orderBy("arrival", "file_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = files.withColumn("within_max", F.max(column).over(in_bucket))
    buckets = files.groupBy("bucket").agg(F.max(column).alias("bucket_max"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.select("bucket", F.max("bucket_max").over(earlier).alias("before_max"))
    joined = within.join(before, "bucket", "left").withColumn("prior_max", F.greatest("within_max", "before_max"))
    return joined.drop("bucket", "within_max", "before_max")


def watermark_before(files: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``prior_max``: latest drop-off over files strictly before each file."""
    return max_before(files, "file_max", bucket_seconds)


def flag_late(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Rows with ``dropoff_ts``, ``arrived_at`` (timestamp), ``watermark`` and
    ``is_late``; row multiplicity is kept."""
    files = watermark_before(file_arrivals(records)).select(
        "file_name", (F.col("prior_max") - F.expr(f"INTERVAL {delay}")).alias("watermark")
    )
    rows = records.select(
        "file_name",
        F.col("arrived_at").cast("timestamp").alias("arrived_at"),
        feed_time(F.col("col_4")).alias("dropoff_ts"),
    )
    flagged = rows.join(files, "file_name", "left")
    return flagged.withColumn(
        "is_late", F.coalesce(F.col("dropoff_ts") < F.col("watermark"), F.lit(False))
    )


def late_rows(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """One row per late feed row: ``file_name, arrived_at, dropoff_ts, watermark``."""
    return flag_late(records, delay).where("is_late").select(
        "file_name", "arrived_at", "dropoff_ts", "watermark"
    )


def late_rows_per_window(
    records: DataFrame, width: str = "1 hour", delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Per window holding a row with a time: all rows, late rows, late share."""
    flagged = flag_late(records, delay)
    counted = (
        flagged.where(F.col("dropoff_ts").isNotNull())
        .groupBy(F.window("dropoff_ts", width).alias("window"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_late").alias("late"))
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "rows",
        "late",
        (F.col("late") / F.col("rows")).alias("late_share"),
    )


def delay_profile(records: DataFrame) -> DataFrame:
    """For each delay in minutes that some row needs to be in time: how many rows
    need exactly it, and how many need more and so would be late under it."""
    behind = F.unix_seconds("watermark") - F.unix_seconds("dropoff_ts")
    need = F.greatest(F.lit(0), F.coalesce(F.ceil(behind / 60), F.lit(0))).cast("bigint")
    timed = flag_late(records, "0 minutes").where(F.col("dropoff_ts").isNotNull())
    counts = timed.groupBy(need.alias("delay_minutes")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per minute of delay, so ordering them in one task is cheap.
    longer = Window.orderBy(F.desc("delay_minutes")).rowsBetween(Window.unboundedPreceding, -1)
    late = F.coalesce(F.sum("rows").over(longer), F.lit(0))
    every = Window.orderBy(F.desc("delay_minutes")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select("delay_minutes", "rows", late.alias("late"), (late / F.sum("rows").over(every)).alias("late_share"))


def arrival_gaps(records: DataFrame) -> DataFrame:
    """Per file: its arrival, the file before it and the minutes between the two."""
    files = file_arrivals(records).select("file_name", "arrival", F.struct("arrival", "file_name").alias("place"))
    # The greatest place before a file is that of the file just before it.
    placed = max_before(files, "place")
    gap = (F.unix_micros("arrival") - F.unix_micros("prior_max.arrival")) / 60_000_000
    return placed.select("file_name", "arrival", F.col("prior_max.file_name").alias("prev_file"), gap.alias("gap_minutes"))


__all__ = [
    "WATERMARK_DELAY",
    "file_arrivals",
    "max_before",
    "watermark_before",
    "flag_late",
    "late_rows",
    "late_rows_per_window",
    "delay_profile",
    "arrival_gaps",
]
