"""An hourly count that accounts for every record.

A record is counted in its drop-off hour while that is open.  An hour is emitted
once, when the watermark passes its end; records that come later still are set
aside whole.  So each record is in an emitted hour, in an open one or in the late
table, and the report counts all three on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream import sinks
from tripstream.functions import feed_time
from tripstream.operators import dropoffs, windows
from tripstream.operators.lateness import WATERMARK_DELAY
from tripstream.schema import FIELD_NAMES
from tripstream.session import ensure_folder, use_utc
from tripstream.sources import feed
from tripstream.streaming.memory import Memory
from tripstream.streaming.runner import RunReport, run

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, count bigint"
#: Open hours beside the latest drop-off time so far, which a row without an hour holds too.
OPEN_SCHEMA = f"{COUNT_SCHEMA}, latest timestamp"
LATE_SCHEMA = ", ".join(f"{c} string" for c in (*FIELD_NAMES, "file_name"))


def settle(records: DataFrame, before: DataFrame, delay: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Records set aside as late, hours emitted and hours still open after one
    micro-batch, given the open hours ``before`` it."""
    spark = records.sparkSession
    known = before.agg(F.max("latest")).first()[0]
    rows = records.withColumn("dropoff_ts", feed_time(F.col("col_4"))).where(F.col("dropoff_ts").isNotNull())
    mark = F.lit(known).cast("timestamp") - F.expr(f"INTERVAL {delay}")
    is_late = F.coalesce(F.window("dropoff_ts", "1 hour")["end"] <= mark, F.lit(False))
    late = rows.withColumn("late", is_late).where("late").select(*FIELD_NAMES, "file_name")
    fresh = rows.withColumn("late", is_late).where(~F.col("late"))
    counts = windows.window_counts(fresh, "dropoff_ts", "1 hour").unionByName(before.where("count > 0").drop("latest"))
    summed = counts.groupBy("window_start", "window_end").agg(F.sum("count").alias("count"))
    newest = rows.agg(F.max("dropoff_ts")).first()[0]
    latest = F.greatest(F.lit(known).cast("timestamp"), F.lit(newest).cast("timestamp"))
    closed = F.coalesce(F.col("window_end") <= latest - F.expr(f"INTERVAL {delay}"), F.lit(False))
    nothing = spark.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in counts.dtypes))
    still = summed.where(~closed).unionByName(nothing).withColumn("latest", latest)
    return late, summed.where(closed), still


def hourly_ledger_stream(
    spark: SparkSession,
    input_path: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    delay: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    **kw,
) -> RunReport:
    """Write ``emitted`` hours and the ``late`` records, whole, as tables under
    ``output``.  Open hours are kept in the checkpoint folder."""
    use_utc(spark)
    memory = Memory(spark, f"{checkpoint}/open-hours", OPEN_SCHEMA)
    for table in ("emitted", "late"):
        ensure_folder(spark, f"{output}/{table}")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        late, emitted, still = settle(batch, memory.before(epoch_id), delay)
        sinks.write_part(late, f"{output}/late", epoch_id)
        sinks.write_part(emitted, f"{output}/emitted", epoch_id)
        memory.keep(still, epoch_id)
        batch.unpersist()

    records = feed.trip_record_stream(spark, input_path, max_files, fmt)
    return run(records.writeStream.foreachBatch(write), "trip_hourly_ledger", checkpoint, **kw)


def read_late_records(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(LATE_SCHEMA).parquet(f"{output}/late").select(*FIELD_NAMES, "file_name")


def hourly_ledger(spark: SparkSession, input_path: str, checkpoint: str, output: str, fmt: str = "parquet") -> DataFrame:
    """Per hour with any record: all landed ``rows``, and those ``emitted``, still
    ``open`` and set aside as ``late``, each counted where it lies."""
    use_utc(spark)
    landed = dropoffs.trip_dropoffs(feed.landed_trip_records(spark, input_path, fmt))
    late = read_late_records(spark, output).withColumn("dropoff_ts", feed_time(F.col("col_4")))
    emitted = spark.read.schema(COUNT_SCHEMA).parquet(f"{output}/emitted").drop("part")
    still = Memory(spark, f"{checkpoint}/open-hours", OPEN_SCHEMA).before().where("count > 0").drop("latest")
    figures = {
        "rows": windows.window_counts(landed, "dropoff_ts", "1 hour"),
        "emitted": emitted,
        "open": still,
        "late": windows.window_counts(late, "dropoff_ts", "1 hour"),
    }
    parts = [table.withColumn("figure", F.lit(name)) for name, table in figures.items()]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    sums = [F.coalesce(F.sum(F.when(F.col("figure") == name, F.col("count"))), F.lit(0)).alias(name) for name in figures]
    return every.groupBy("window_start", "window_end").agg(*sums)
