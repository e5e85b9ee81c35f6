"""Batch reports over the feed tables.

Each function reads only the columns it needs: Catalyst prunes the Parquet
scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream import sinks
from tripstream.operators import (
    actions,
    daily_pattern,
    distinct,
    dropoffs,
    feed_load,
    lateness,
    lines,
    nearest,
    quality,
    trends,
    windows,
    words,
    zones,
)
from tripstream.session import checkpoint, run_dir, use_utc
from tripstream.sources import read_table


def _records(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "trip_records")


def _zone_grid(spark: SparkSession, base: str) -> zones.ZoneGrid:
    return zones.ZoneGrid.build(read_table(spark, base, "zones"))


def _zoned(spark: SparkSession, base: str, rule: str) -> DataFrame:
    return _zone_grid(spark, base).assign(_dropoffs(spark, base), {"zone_id": rule})


def _dropoffs(spark: SparkSession, base: str) -> DataFrame:
    return dropoffs.trip_dropoffs(_records(spark, base))


# --- typed feed ----------------------------------------------------------


def trip_dropoffs(spark: SparkSession, base: str) -> DataFrame:
    """Typed kind, drop-off time and point of every feed record."""
    return _dropoffs(spark, base)


def trip_canonical(spark: SparkSession, base: str) -> DataFrame:
    """Yellow and green records on one named, typed trip schema."""
    return dropoffs.trip_canonical(_records(spark, base))


def trip_line_parse(spark: SparkSession, base: str) -> DataFrame:
    """Raw feed lines split into the 22 positional text fields."""
    use_utc(spark)
    return lines.parse_lines(read_table(spark, base, "trip_lines"))


def trip_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw feed lines that cannot yield a located drop-off, with the reason."""
    use_utc(spark)
    return lines.line_rejects(read_table(spark, base, "trip_lines"))


def trip_line_accepted(spark: SparkSession, base: str) -> DataFrame:
    """Raw feed lines that passed validation, as typed drop-offs."""
    use_utc(spark)
    return lines.accepted_trips(read_table(spark, base, "trip_lines"))


def trip_feed_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw feed lines into an accepted and a quarantine table; gives
    the control totals per file."""
    use_utc(spark)
    output = run_dir(spark, "feed")
    feed_load.load_feed(read_table(spark, base, "trip_lines"), output, load=1)
    return feed_load.read_totals(spark, output).drop("part")


def trip_file_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per feed file: rows, defects, drop-off range and arrival delay."""
    return quality.file_quality(_records(spark, base))


# --- lateness -------------------------------------------------------------


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows a 30-minute watermark drops when files are read in arrival order."""
    return lateness.late_rows(_records(spark, base))


def late_rows_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of drop-off: all rows, late rows and the late share."""
    return lateness.late_rows_per_window(_records(spark, base))


def watermark_delay_profile(spark: SparkSession, base: str) -> DataFrame:
    """For each watermark delay in minutes, how many rows would come too late."""
    return lateness.delay_profile(_records(spark, base))


def trip_distinct_by_span(spark: SparkSession, base: str, summaries_path: str | None = None) -> DataFrame:
    """How many rows, and how many different records, arrived in the last hour, day
    and week before each hour's end, despite files sent again.  The hourly summaries
    are kept as a table at ``summaries_path``, by default in the shared work folder,
    and answer other spans too (``distinct.distinct_by_span``)."""
    path = summaries_path or run_dir(spark, "hourly-summaries")
    distinct.hourly_summaries(_records(spark, base)).write.mode("overwrite").parquet(path)
    return distinct.distinct_by_span(spark.read.parquet(path))


def trip_file_arrival_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Minutes between consecutive feed files in arrival order."""
    return lateness.arrival_gaps(_records(spark, base))


# --- hourly counts ------------------------------------------------------------


def trip_hourly_count(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows per one-hour drop-off window, bounds as text."""
    counts = windows.window_counts(_dropoffs(spark, base), "dropoff_ts", "1 hour")
    return windows.as_text_bounds(counts)


def write_trip_hourly_count(spark: SparkSession, base: str, output: str) -> None:
    """Write the hourly count as one JSON folder per window; a re-run
    replaces the folders it writes."""
    sinks.write_hourly_json(trip_hourly_count(spark, base), output)


def trip_hourly_by_kind(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows per one-hour drop-off window and raw kind value."""
    return windows.window_counts(_dropoffs(spark, base), "dropoff_ts", "1 hour", ["kind"])


# --- zones ---------------------------------------------------------------------


def zone_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Each zone's bounding box and closed edge list."""
    return zones.zone_catalog(read_table(spark, base, "zones"))


def trip_zone_box(spark: SparkSession, base: str) -> DataFrame:
    """Each record's drop-off point with its zone by bounding box (or null)."""
    zoned = _zoned(spark, base, "box")
    return zoned.select("file_name", "dropoff_ts", "dropoff_lon", "dropoff_lat", "zone_id")


def trip_zone_polygon(spark: SparkSession, base: str) -> DataFrame:
    """Each record's drop-off point with its zone by strict polygon interior,
    ``others`` when none."""
    zoned = _zoned(spark, base, "polygon")
    return zoned.select("file_name", "dropoff_ts", "dropoff_lon", "dropoff_lat", "zone_id")


def trip_nearest_zone(spark: SparkSession, base: str) -> DataFrame:
    """Each drop-off that lies in no zone with the zone whose outline is nearest,
    and the distance: passengers get out at the kerb."""
    outside = _zoned(spark, base, "polygon").where(F.col("zone_id") == zones.OTHERS)
    points = outside.select("file_name", "dropoff_ts", "dropoff_lon", "dropoff_lat")
    return nearest.nearest_zone(points, read_table(spark, base, "zones"))


def zone_hourly_box_count(spark: SparkSession, base: str) -> DataFrame:
    """Drop-offs per hour and zone by bounding box, with the output line."""
    zoned = _zoned(spark, base, "box")
    counts = windows.window_counts(zoned.where(F.col("zone_id").isNotNull()), "dropoff_ts", "1 hour", ["zone_id"])
    return counts.withColumn("line", F.format_string("(%s, %d)", F.col("zone_id"), F.col("count")))


def write_zone_hourly_box_count(spark: SparkSession, base: str, output: str) -> None:
    """Write the zone counts as one text folder per hour, a line per zone."""
    sinks.write_hourly_lines(zone_hourly_box_count(spark, base), output)


def zone_box_vs_polygon_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per hour and zone: drop-offs counted by box and by polygon interior."""
    d = _dropoffs(spark, base).where(F.col("dropoff_ts").isNotNull())
    both = _zone_grid(spark, base).assign(d, {"box_zone": "box", "polygon_zone": "polygon"})
    # One row per (point, rule) that names a zone; 'others' is not a zone here.
    tagged = both.select(
        "dropoff_ts",
        F.explode(
            F.array(
                F.struct(F.col("box_zone").alias("zone_id"), F.lit(1).alias("b"), F.lit(0).alias("p")),
                F.struct(
                    F.when(F.col("polygon_zone") != zones.OTHERS, F.col("polygon_zone")).alias("zone_id"),
                    F.lit(0).alias("b"),
                    F.lit(1).alias("p"),
                ),
            )
        ).alias("t"),
    ).where(F.col("t.zone_id").isNotNull())
    counted = tagged.groupBy(F.window("dropoff_ts", "1 hour").alias("window"), F.col("t.zone_id").alias("zone_id")).agg(
        F.sum("t.b").cast("bigint").alias("box_count"), F.sum("t.p").cast("bigint").alias("polygon_count")
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "zone_id",
        "box_count",
        "polygon_count",
    )


def zone_hourly_polygon_by_kind(spark: SparkSession, base: str) -> DataFrame:
    """Polygon drop-offs per hour, zone and record layout, beside the hour
    before, to see which feed drives a zone's trend."""
    zoned = _zoned(spark, base, "polygon").where(F.col("zone_id") != zones.OTHERS)
    counts = checkpoint(windows.window_counts(zoned, "dropoff_ts", "1 hour", ["zone_id", "kind"]))
    before = counts.select(F.col("window_end").alias("window_start"), "zone_id", "kind", F.col("count").alias("prev"))
    joined = counts.join(before, ["window_start", "zone_id", "kind"], "left")
    prev = F.coalesce("prev", F.lit(0)).alias("prev")
    return joined.select("window_start", "window_end", "zone_id", "kind", "count", prev)


def _zone_hours(spark: SparkSession, base: str) -> DataFrame:
    """Drop-offs per hour and polygon zone, ``others`` included."""
    return checkpoint(windows.window_counts(_zoned(spark, base, "polygon"), "dropoff_ts", "1 hour", ["zone_id"]))


def zone_surge_vs_usual(spark: SparkSession, base: str) -> DataFrame:
    """Each zone's hourly arrivals beside its mean at that clock hour over the
    seven days before, to tell surges from daily rush hours."""
    return daily_pattern.surge_vs_usual(_zone_hours(spark, base))


def zone_hourly_share_of_feed(spark: SparkSession, base: str) -> DataFrame:
    """Each zone's share of all drop-offs per hour, beside its share the hour
    before, to tell a local surge from a busier feed."""
    return daily_pattern.share_of_feed(_zone_hours(spark, base))


def zone_arrival_forecast(spark: SparkSession, base: str, pattern_path: str | None = None) -> DataFrame:
    """Every zone's arrivals in each of the feed's last 24 hours, beside what the
    days before let expect.  The learned pattern is kept as a table at
    ``pattern_path``, by default in the shared work folder, for later forecasts."""
    counts = _zone_hours(spark, base)
    last = counts.agg(F.max("window_start")).first()[0]
    if last is None:
        return spark.createDataFrame([], "window_start timestamp, zone_id string, actual bigint, forecast double")
    first = F.lit(last) - F.expr("INTERVAL 23 HOURS")
    pattern_path = pattern_path or run_dir(spark, "zone-pattern")
    daily_pattern.learn_pattern(counts, first).write.mode("overwrite").parquet(pattern_path)
    pattern = spark.read.parquet(pattern_path)
    forecast = daily_pattern.forecast_day(pattern, read_table(spark, base, "zones"), first)
    actual = F.coalesce("count", F.lit(0)).alias("actual")
    return forecast.join(counts, ["window_start", "zone_id"], "left").select("window_start", "zone_id", actual, "forecast")


def zone_flow_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Trips and their mean minutes between pickup and drop-off zones per hour
    of drop-off, to see where a zone's arrivals come from."""
    trips = trip_canonical(spark, base).where(F.col("dropoff_ts").isNotNull())
    grid = _zone_grid(spark, base)
    placed = grid.assign(trips, {"from_zone": "polygon"}, "pickup_lon", "pickup_lat")
    placed = grid.assign(placed, {"to_zone": "polygon"})
    minutes = (F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")) / 60_000_000
    flows = placed.groupBy(F.window("dropoff_ts", "1 hour").alias("w"), "from_zone", "to_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(minutes).alias("avg_minutes")
    )
    return flows.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "from_zone",
        "to_zone",
        "trips",
        "avg_minutes",
    )


def zone_10min_polygon_count(spark: SparkSession, base: str) -> DataFrame:
    """Drop-offs per ten-minute window and polygon zone, ``others`` included."""
    zoned = _zoned(spark, base, "polygon")
    counts = windows.window_counts(zoned, "dropoff_ts", "10 minutes", ["zone_id"])
    return windows.with_epoch(counts).select("window_start", "window_end", "time", "zone_id", "count")


# --- trends ------------------------------------------------------------------


def _polygon_pairs(spark: SparkSession, base: str):
    zoned = _zoned(spark, base, "polygon")
    return trends.pair_counts(zoned.select("dropoff_ts", "zone_id"))


def trending_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per present ten-minute window and zone: arrivals now and before, trend
    flag, output line and alert message."""
    pairs = checkpoint(_polygon_pairs(spark, base))
    return trends.trend_report(trends.dense_pairs(pairs, read_table(spark, base, "zones")))


def write_trending_arrivals(spark: SparkSession, base: str, output: str) -> None:
    """Write one folder per window with one line file per zone, and alerts."""
    report = trending_arrivals(spark, base).persist()
    try:
        sinks.write_window_zone_lines(report, f"{output}/windows")
        sinks.write_part(sinks.alert_messages(report), f"{output}/alerts", "all", "text")
    finally:
        report.unpersist()


def trend_rows(spark: SparkSession, base: str) -> DataFrame:
    """Zone and ten-minute windows whose arrivals at least doubled and reached ten."""
    return trends.trend_rows(_polygon_pairs(spark, base))


def trend_alert_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Doubled-arrivals alerts of a live run against those of the full data, to see
    which ones late records hide or falsely raise."""
    files = lateness.watermark_before(lateness.file_arrivals(_records(spark, base)))
    watermark = F.col("prior_max") - F.expr(f"INTERVAL {lateness.WATERMARK_DELAY}")
    zoned = _zoned(spark, base, "polygon").join(files.select("file_name", watermark.alias("watermark")), "file_name")
    return trends.alert_accuracy(zoned)


def trend_rows_by_lag(spark: SparkSession, base: str) -> DataFrame:
    """The alert table computed with ``lag`` over per-window counts."""
    counts = zone_10min_polygon_count(spark, base)
    return trends.trend_rows_lag(counts)


# --- action log and text ----------------------------------------------------------


def action_log_typed(spark: SparkSession, base: str) -> DataFrame:
    """Action log rows with an event time, header rows skipped."""
    use_utc(spark)
    return actions.actions_typed(read_table(spark, base, "action_log"))


def action_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Action log rows set aside: headers, no time, no action."""
    use_utc(spark)
    return actions.action_rejects(read_table(spark, base, "action_log"))


def action_hourly_count(spark: SparkSession, base: str) -> DataFrame:
    """Action log rows per exact action value and hour."""
    return actions.action_hourly_count(action_log_typed(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Words (pieces between single spaces) and their counts."""
    use_utc(spark)
    return words.word_count(read_table(spark, base, "text_lines"))


# --- merging -------------------------------------------------------------------


def hourly_counts_ts(records: DataFrame) -> DataFrame:
    """Hourly drop-off counts with timestamp bounds, from feed records."""
    return windows.window_counts(dropoffs.trip_dropoffs(records), "dropoff_ts", "1 hour")


# --- SQL statements of the results -------------------------------------------------
#
# DuckDB SQL over the tables registered as views under their names, stating
# what some of the jobs above return.  The tests run them beside the jobs.

#: Typed drop-off of every record (as ``trip_dropoffs``).
TRIP_DROPOFFS_SQL = r"""
WITH t AS (
  SELECT file_name, col_1, col_4,
         CASE WHEN col_1 = 'yellow' THEN col_11 WHEN col_1 = 'green' THEN col_9 END AS lon_text,
         CASE WHEN col_1 = 'yellow' THEN col_12 WHEN col_1 = 'green' THEN col_10 END AS lat_text
  FROM trip_records
), s AS (
  SELECT *,
         regexp_replace(lon_text, '^\s+|\s+$', '', 'g') AS lon_s,
         regexp_replace(lat_text, '^\s+|\s+$', '', 'g') AS lat_s
  FROM t
)
SELECT file_name,
       col_1 AS kind,
       CASE WHEN regexp_full_match(col_4, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN try_strptime(regexp_replace(col_4, '^(.{10})T', '\1 '), '%Y-%m-%d %H:%M:%S') END AS dropoff_ts,
       CASE WHEN regexp_full_match(lon_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lon_s AS DOUBLE) END AS dropoff_lon,
       CASE WHEN regexp_full_match(lat_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lat_s AS DOUBLE) END AS dropoff_lat
FROM s
"""

#: Records per one-hour drop-off window, bounds as text (as ``trip_hourly_count``).
TRIP_HOURLY_COUNT_SQL = f"""
WITH d AS ({TRIP_DROPOFFS_SQL})
SELECT strftime(date_trunc('hour', dropoff_ts), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(date_trunc('hour', dropoff_ts) + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS window_end,
       count(*) AS count
FROM d WHERE dropoff_ts IS NOT NULL
GROUP BY 1, 2
"""

#: Records per one-hour drop-off window and raw kind (as ``trip_hourly_by_kind``).
TRIP_HOURLY_BY_KIND_SQL = f"""
WITH d AS ({TRIP_DROPOFFS_SQL})
SELECT date_trunc('hour', dropoff_ts) AS window_start,
       date_trunc('hour', dropoff_ts) + INTERVAL 1 HOUR AS window_end,
       kind,
       count(*) AS count
FROM d WHERE dropoff_ts IS NOT NULL
GROUP BY 1, 2, 3
"""

#: Action log rows with their event time, headers skipped (as ``action_log_typed``).
ACTION_LOG_TYPED_SQL = """
SELECT action, time,
       CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(time) AS TIMESTAMP) AS event_ts
FROM action_log
WHERE NOT coalesce(action = 'Action' AND time IS NULL, false)
"""

#: Action log rows per action and hour (as ``action_hourly_count``).
ACTION_HOURLY_COUNT_SQL = f"""
WITH a AS ({ACTION_LOG_TYPED_SQL})
SELECT action,
       date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count
FROM a WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3
"""

#: Pieces between single spaces and their counts (as ``word_count``).
WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines WHERE value IS NOT NULL)
GROUP BY word
"""
