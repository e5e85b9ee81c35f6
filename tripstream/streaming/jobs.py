"""Streaming jobs over landed feed files.

Every job takes the input folder, a checkpoint folder and an output folder
(plus the zone table where zones are needed), builds its query from the same
operators as the batch reports, and runs it with :func:`runner.run`.  All
memory between micro-batches - open windows, running counts, the previous
window's arrivals - is Spark state kept in the checkpoint, so a stop and
restart neither loses nor repeats anything.  Windowed jobs use a 30-minute
event-time watermark and append output: each window is emitted once, when it
closes.  Result tables have one folder per micro-batch and reports one per
window, so a micro-batch replayed after a failure rewrites its folders instead
of adding to them.  Each job has a ``read_*`` twin that reads its table back,
also while no window has closed yet.

Jobs over trip records read Parquet tables or, with ``fmt="csv"``, the feed's
raw CSV files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripstream import sinks
from tripstream.operators import action_load, actions, dropoffs, lateness, lines, surges, trends, windows, words, zones
from tripstream.operators.lateness import WATERMARK_DELAY
from tripstream.schema import FIELD_NAMES
from tripstream.session import checkpoint as checkpoint_table
from tripstream.session import STATE_ON_DISK, ensure_folder, settings, use_utc
from tripstream.sources import feed
from tripstream.streaming.memory import Memory
from tripstream.streaming.runner import RunReport, run

DROPOFF_SCHEMA = "file_name string, kind string, dropoff_ts timestamp, dropoff_lon double, dropoff_lat double"
HOURLY_SCHEMA = "window_start string, window_end string, count bigint"
ZONE_HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, zone_id string, count bigint, line string"
ZONE_10MIN_SCHEMA = "window_start timestamp, window_end timestamp, time bigint, zone_id string, count bigint"
TREND_REPORT_SCHEMA = (
    "window_start timestamp, time bigint, zone_id string, cur bigint, prev bigint, is_trend boolean, line string,"
    " message string"
)
FIRST_SEEN_SCHEMA = ", ".join(f"{c} string" for c in (*FIELD_NAMES, "file_name")) + ", arrival timestamp"
SURGE_SCHEMA = (
    "window_start timestamp, window_end timestamp, zone_id string, cur bigint, expected double, score double, surge boolean"
)
TREND_ROW_SCHEMA = (
    "window_start timestamp, window_end timestamp, zone_id string, cur bigint, prev bigint, ratio double"
)


def _dropoff_stream(spark: SparkSession, input_path: str, max_files: int | None, fmt: str) -> DataFrame:
    use_utc(spark)
    return dropoffs.trip_dropoffs(feed.trip_record_stream(spark, input_path, max_files, fmt))


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    columns = [part.split()[0] for part in schema.split(", ")]
    return spark.read.schema(schema).parquet(path).select(*columns)


def _run_counts(spark: SparkSession, writer: DataStreamWriter, name: str, checkpoint: str, **kw) -> RunReport:
    """Run a job that keeps counts as its state.

    Every micro-batch has a task and a file for each part of the state, however
    little that holds.  Counts are few, so a new state has at most a part for each core.
    """
    key = "spark.sql.shuffle.partitions"
    parts = min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism)
    with settings(spark, {key: str(parts)}):
        return run(writer, name, checkpoint, **kw)


# --- typed and raw tables ---------------------------------------------------


def dropoffs_stream(
    spark: SparkSession, input_path: str, checkpoint: str, output: str, max_files: int | None = None, fmt: str = "parquet", **kw
) -> RunReport:
    """Append every feed record, typed, to a Parquet drop-off table; no
    window, no watermark, nothing dropped.  The file sink's own log makes
    each batch visible exactly once."""
    stream = _dropoff_stream(spark, input_path, max_files, fmt)
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", output)
    return run(writer, "trip_dropoffs", checkpoint, **kw)


def read_dropoffs(spark: SparkSession, output: str) -> DataFrame:
    return _read_table(spark, output, DROPOFF_SCHEMA)


def feed_ingest_stream(
    spark: SparkSession, input_path: str, checkpoint: str, output: str, max_files: int | None = None, **kw
) -> RunReport:
    """Split raw feed lines into the 22 positional text fields and append
    them, with file name and line number, to a raw trip table."""
    use_utc(spark)
    parsed = lines.parse_lines(feed.raw_line_stream(spark, input_path, max_files))
    writer = parsed.writeStream.format("parquet").outputMode("append").option("path", output)
    return run(writer, "trip_feed_ingest", checkpoint, **kw)


def read_feed_table(spark: SparkSession, output: str) -> DataFrame:
    return _read_table(spark, output, "file_name string, line_no int, " + ", ".join(f"{c} string" for c in FIELD_NAMES))


def dedup_stream(
    spark: SparkSession, input_path: str, checkpoint: str, output: str, max_files: int | None = None, fmt: str = "parquet", **kw
) -> RunReport:
    """Append each record (all 22 fields equal, null equal to null) to a trip
    table once, with the first file that holds it and that file's arrival.

    Records may be sent again at any time, so all of them stay in the state,
    which therefore lies on disk.
    """
    use_utc(spark)
    records = feed.trip_record_stream(spark, input_path, max_files, fmt).withColumn("batch_time", F.current_timestamp())
    # Spark sorts records to group them; by a number first, that seldom compares their texts.
    seen = records.groupBy(F.xxhash64(*FIELD_NAMES).alias("hash"), *FIELD_NAMES).agg(
        F.min(F.struct("arrived_at", "file_name")).alias("first"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )
    ensure_folder(spark, output)

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Spark gives every record of this batch; those also in an earlier one are known.
        new = batch.where(F.col("first_batch") == F.col("last_batch"))
        rows = new.select(*FIELD_NAMES, "first.file_name", F.col("first.arrived_at").alias("arrival"))
        sinks.write_part(rows, output, epoch_id)

    with settings(spark, STATE_ON_DISK):
        return run(seen.writeStream.outputMode("update").foreachBatch(write), "trip_dedup", checkpoint, **kw)


def read_first_seen(spark: SparkSession, output: str) -> DataFrame:
    return _read_table(spark, output, FIRST_SEEN_SCHEMA)


# --- hourly counts ------------------------------------------------------------


def hourly_count_stream(
    spark: SparkSession,
    input_path: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    delay: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    **kw,
) -> RunReport:
    """Hourly feed row counts; each closed hour written once as its own JSON
    folder labelled by date and ``(hour + 1) * 360000``."""
    stream = _dropoff_stream(spark, input_path, max_files, fmt).withWatermark("dropoff_ts", delay)
    counts = windows.window_counts(stream, "dropoff_ts", "1 hour")
    ensure_folder(spark, output)

    def write(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_hourly_json(windows.as_text_bounds(batch), output)

    writer = counts.writeStream.outputMode("append").foreachBatch(write)
    return _run_counts(spark, writer, "trip_hourly_count", checkpoint, **kw)


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).json(output).select("window_start", "window_end", "count")


def hourly_late_report(
    spark: SparkSession, input_path: str, output: str, reports: str, delay: str = WATERMARK_DELAY, fmt: str = "parquet"
) -> DataFrame:
    """How many rows a finished run of :func:`hourly_count_stream` dropped as
    late: the landed rows of all closed hours (``closed_rows``) less those it
    ``emitted``.  ``late_rows`` counts the rows that the watermark makes late
    file by file.  Spark's own metric counts groups of rows, not rows.  Each
    report is added to the table at ``reports``.
    """
    use_utc(spark)
    records = feed.landed_trip_records(spark, input_path, fmt)
    counts = checkpoint_table(windows.window_counts(lateness.flag_late(records, delay), "dropoff_ts", "1 hour", ["is_late"]))
    latest = dropoffs.trip_dropoffs(records).agg((F.max("dropoff_ts") - F.expr(f"INTERVAL {delay}")).alias("t")).first()["t"]
    rows = F.col("count")
    figures = counts.agg(
        F.coalesce(F.sum(F.when(F.col("window_end") <= F.lit(latest), rows)), F.lit(0)).alias("closed_rows"),
        F.coalesce(F.sum(F.when(F.col("is_late"), rows)), F.lit(0)).alias("late_rows"),
    ).first()
    emitted = read_hourly_counts(spark, output).agg(F.sum("count")).first()[0] or 0
    row = (figures["closed_rows"], emitted, figures["closed_rows"] - emitted, figures["late_rows"])
    report = spark.createDataFrame([row], "closed_rows bigint, emitted bigint, dropped bigint, late_rows bigint")
    report.write.mode("append").parquet(reports)
    return report


def zone_box_stream(
    spark: SparkSession,
    input_path: str,
    zones_path: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    delay: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    **kw,
) -> RunReport:
    """Hourly drop-offs per zone by bounding box; each closed hour written
    once as text lines ``(zone, count)`` in its own folder (``lines/``), and
    as rows of a table (``table/``)."""
    grid = zones.ZoneGrid.build(spark.read.parquet(zones_path))
    stream = _dropoff_stream(spark, input_path, max_files, fmt).withWatermark("dropoff_ts", delay)
    zoned = grid.assign(stream, {"zone_id": "box"}).where(F.col("zone_id").isNotNull())
    counts = windows.window_counts(zoned, "dropoff_ts", "1 hour", ["zone_id"]).withColumn(
        "line", F.format_string("(%s, %d)", F.col("zone_id"), F.col("count"))
    )
    ensure_folder(spark, f"{output}/table")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            sinks.write_hourly_lines(batch, f"{output}/lines")
            sinks.write_part(batch, f"{output}/table", epoch_id)
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("append").foreachBatch(write)
    return _run_counts(spark, writer, "zone_hourly_box_count", checkpoint, **kw)


def read_zone_box_counts(spark: SparkSession, output: str) -> DataFrame:
    return _read_table(spark, f"{output}/table", ZONE_HOURLY_SCHEMA)


def polygon_10min_stream(
    spark: SparkSession,
    input_path: str,
    zones_path: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    delay: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    **kw,
) -> RunReport:
    """Ten-minute drop-offs per polygon zone (``others`` included); each
    closed window written once."""
    grid = zones.ZoneGrid.build(spark.read.parquet(zones_path))
    stream = _dropoff_stream(spark, input_path, max_files, fmt).withWatermark("dropoff_ts", delay)
    zoned = grid.assign(stream, {"zone_id": "polygon"})
    counts = windows.with_epoch(windows.window_counts(zoned, "dropoff_ts", "10 minutes", ["zone_id"]))
    ensure_folder(spark, f"{output}/table")

    def write(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_part(batch, f"{output}/table", epoch_id)

    writer = counts.writeStream.outputMode("append").foreachBatch(write)
    return _run_counts(spark, writer, "zone_10min_polygon_count", checkpoint, **kw)


def read_polygon_10min(spark: SparkSession, output: str) -> DataFrame:
    return _read_table(spark, f"{output}/table", ZONE_10MIN_SCHEMA)


# --- trends -----------------------------------------------------------------------


def _pair_stream(spark, input_path, zones_path, max_files, delay, fmt):
    zones_df = spark.read.parquet(zones_path)
    grid = zones.ZoneGrid.build(zones_df)
    stream = _dropoff_stream(spark, input_path, max_files, fmt).withWatermark("dropoff_ts", delay)
    zoned = grid.assign(stream, {"zone_id": "polygon"}).select("dropoff_ts", "zone_id")
    return zones_df, trends.pair_counts(zoned)


def trending_arrivals_stream(
    spark: SparkSession,
    input_path: str,
    zones_path: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    delay: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    **kw,
) -> RunReport:
    """The trend job: per closed ten-minute window and zone, arrivals now and
    in the previous window, from one sliding-window aggregation whose state
    lives in the checkpoint.  Writes, once per closed window:

    * ``windows/time=<epoch>/<zone>.txt`` - the zone's line
      ``(zone, (cur, time, prev))``;
    * ``alerts`` - one alert message per trend row;
    * ``table`` - the report rows.
    """
    zones_df, pairs = _pair_stream(spark, input_path, zones_path, max_files, delay, fmt)
    ensure_folder(spark, f"{output}/table")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        sinks.write_part(trends.trend_report(trends.dense_pairs(batch, zones_df)), f"{output}/table", epoch_id)
        batch.unpersist()
        report = spark.read.schema(TREND_REPORT_SCHEMA).parquet(f"{output}/table/part={epoch_id}")
        sinks.write_window_zone_lines(report, f"{output}/windows")
        sinks.write_part(sinks.alert_messages(report), f"{output}/alerts", epoch_id, "text")

    writer = pairs.writeStream.outputMode("append").foreachBatch(write)
    return _run_counts(spark, writer, "trending_arrivals", checkpoint, **kw)


def read_trending_arrivals(spark: SparkSession, output: str) -> DataFrame:
    return _read_table(spark, f"{output}/table", TREND_REPORT_SCHEMA)


def trend_rows_stream(
    spark: SparkSession,
    input_path: str,
    zones_path: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    delay: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    **kw,
) -> RunReport:
    """Alert table of doubled ten-minute arrivals, each trend row written
    once when its window closes."""
    _, pairs = _pair_stream(spark, input_path, zones_path, max_files, delay, fmt)
    ensure_folder(spark, f"{output}/table")

    def write(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_part(trends.trend_rows(batch), f"{output}/table", epoch_id)

    writer = pairs.writeStream.outputMode("append").foreachBatch(write)
    return _run_counts(spark, writer, "trend_rows", checkpoint, **kw)


def read_trend_rows(spark: SparkSession, output: str) -> DataFrame:
    return _read_table(spark, f"{output}/table", TREND_ROW_SCHEMA)


def surge_stream(
    spark: SparkSession,
    input_path: str,
    zones_path: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    delay: str = WATERMARK_DELAY,
    fmt: str = "parquet",
    **kw,
) -> RunReport:
    """Ten-minute arrivals per zone scored against its usual ones as windows close
    (see :mod:`tripstream.operators.surges`): all rows in ``table``, and one text line
    for each surge in ``alerts``.  What is usual is kept in the checkpoint folder."""
    zones_df, pairs = _pair_stream(spark, input_path, zones_path, max_files, delay, fmt)
    memory = Memory(spark, f"{checkpoint}/usual-arrivals", surges.MEMORY_SCHEMA)
    ensure_folder(spark, f"{output}/table")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        scored = surges.score_surges(trends.dense_pairs(batch, zones_df), memory.before(epoch_id)).persist()
        sinks.write_part(scored.drop("hours"), f"{output}/table", epoch_id)
        text = F.format_string("Arrivals at %s surge at %d!", "zone_id", F.unix_seconds("window_start"))
        sinks.write_part(scored.where("surge").select(text.alias("value")), f"{output}/alerts", epoch_id, "text")
        known = surges.new_memory(scored)
        if not known.isEmpty():
            memory.keep(known, epoch_id)
        scored.unpersist()
        batch.unpersist()

    writer = pairs.writeStream.outputMode("append").foreachBatch(write)
    return _run_counts(spark, writer, "zone_surges", checkpoint, **kw)


def read_surges(spark: SparkSession, output: str) -> DataFrame:
    return _read_table(spark, f"{output}/table", SURGE_SCHEMA)


# --- running, fully restated results ---------------------------------------------


def _restated(result: DataFrame, output: str, report: Callable[[DataFrame], DataFrame] = lambda whole: whole):
    """foreachBatch writer for complete output: each update is written whole,
    as ``report`` makes it, as the next version folder ``v<epoch>``; a replayed
    epoch rewrites its own folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        report(batch).write.mode("overwrite").parquet(f"{output}/v{epoch_id:012d}")
        batch.unpersist()

    return result.writeStream.outputMode("complete").foreachBatch(write)


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete version written by a restating job."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [
        s.getPath().getName()
        for s in fs.listStatus(path)
        if s.isDirectory()
        and s.getPath().getName().startswith("v")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    if not done:
        raise FileNotFoundError(f"no complete version under {output}")
    return spark.read.parquet(f"{output}/{max(done)}")


def action_count_complete(
    spark: SparkSession, input_path: str, checkpoint: str, output: str, max_files: int | None = None, fmt: str = "parquet", **kw
) -> RunReport:
    """Running hourly count per action over the action log read as a stream,
    no watermark (every row counts whenever it arrives), the whole table
    restated after each update."""
    use_utc(spark)
    typed = actions.actions_typed(feed.action_log_stream(spark, input_path, max_files, fmt))
    counts = actions.action_hourly_count(typed)
    return run(_restated(counts, output), "action_hourly_count", checkpoint, **kw)


def burst_stream(
    spark: SparkSession,
    input_path: str,
    zones_path: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    pause_seconds: int = 600,
    fmt: str = "parquet",
    **kw,
) -> RunReport:
    """Bursts of arrivals per zone: those less than ``pause_seconds`` apart belong
    together.  No watermark, so every record counts however late it comes; it may
    join two bursts.  The table is restated whole after each update."""
    grid = zones.ZoneGrid.build(spark.read.parquet(zones_path))
    arrivals = _dropoff_stream(spark, input_path, max_files, fmt).where(F.col("dropoff_ts").isNotNull())
    zoned = grid.assign(arrivals, {"zone_id": "polygon"}).where(F.col("zone_id") != zones.OTHERS)
    # Spark joins sessions that touch; a pause of exactly the given length parts them.
    gap = f"{pause_seconds * 1_000_000 - 1} microseconds"
    bursts = zoned.groupBy("zone_id", F.session_window("dropoff_ts", gap)).agg(
        F.min("dropoff_ts").alias("burst_start"), F.max("dropoff_ts").alias("burst_end"), F.count(F.lit(1)).alias("arrivals")
    )
    columns = ["zone_id", "burst_start", "burst_end", "arrivals"]
    return _run_counts(spark, _restated(bursts.select(*columns), output), "zone_bursts", checkpoint, **kw)


def register_latest(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Expose the newest version as the temporary view ``name``."""
    df = read_latest(spark, output)
    df.createOrReplaceTempView(name)
    return df


def word_count_stream(
    spark: SparkSession, input_path: str, checkpoint: str, output: str, max_files: int | None = None, fmt: str = "parquet", **kw
) -> RunReport:
    """Running word count over text lines read as a stream, restated whole
    after each update."""
    use_utc(spark)
    counts = words.word_count(feed.text_line_stream(spark, input_path, max_files, fmt))
    return run(_restated(counts, output), "word_count", checkpoint, **kw)


def top_words_stream(
    spark: SparkSession, input_path: str, checkpoint: str, output: str, max_files: int | None = None, n: int = 100, **kw
) -> RunReport:
    """The ``n`` most frequent words of all plain text files read so far,
    ranked anew after each update."""
    use_utc(spark)
    counts = words.text_words(feed.text_line_stream(spark, input_path, max_files, "text"))
    return run(_restated(counts, output, lambda whole: words.top_words(whole, n)), "top_words", checkpoint, **kw)


def action_load_stream(
    spark: SparkSession, input_path: str, checkpoint: str, output: str, max_files: int | None = None, **kw
) -> RunReport:
    """Load the action log's CSV files as they arrive into the tables
    ``accepted`` and ``quarantine`` (see :func:`action_load.load_actions`)."""
    use_utc(spark)
    for table in ("accepted", "quarantine"):
        ensure_folder(spark, f"{output}/{table}")
    log = feed.action_log_stream(spark, input_path, max_files, "csv")

    def write(batch: DataFrame, epoch_id: int) -> None:
        action_load.load_actions(batch, output, epoch_id)

    return run(log.writeStream.foreachBatch(write), "action_load", checkpoint, **kw)
