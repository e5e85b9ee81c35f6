"""Hourly arrivals per zone against the same clock hour on the days before.

Input is a table of hourly counts per zone with a row for every hour and zone
that has arrivals, ``others`` included: an hour without any row is one in which
the feed was silent, and it counts for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstream.operators.zones import OTHERS

#: Days looked back.
DAYS = 7


def _clock_hour(start: Column) -> Column:
    return F.pmod(F.unix_seconds(start), F.lit(86_400))


def surge_vs_usual(counts: DataFrame, days: int = DAYS) -> DataFrame:
    """Each zone's hourly count with ``usual``, its mean at that clock hour over
    the ``days`` days before, and the ratio of the two."""
    day = F.floor(F.unix_seconds("window_start") / 86_400)
    hour = _clock_hour(F.col("window_start"))
    heard = counts.select("window_start").distinct()
    before = Window.partitionBy(hour).orderBy(day).rangeBetween(-days, -1)
    heard = heard.select("window_start", F.count(F.lit(1)).over(before).cast("int").alias("days"))
    zone_before = Window.partitionBy("zone_id", hour).orderBy(day).rangeBetween(-days, -1)
    rows = counts.where(F.col("zone_id") != OTHERS).withColumn("earlier", F.sum("count").over(zone_before))
    usual = F.when(F.col("days") > 0, F.coalesce("earlier", F.lit(0)) / F.col("days"))
    return (
        rows.join(heard, "window_start")
        .select("window_start", "window_end", "zone_id", "count", "days", usual.alias("usual"))
        .withColumn("ratio", F.when(F.col("usual") > 0, F.col("count") / F.col("usual")))
    )


def learn_pattern(counts: DataFrame, until: Column, days: int = DAYS) -> DataFrame:
    """Expected arrivals per zone and clock hour (seconds after midnight),
    learned from the ``days`` days before ``until``."""
    start = F.col("window_start")
    seen = counts.where((start < until) & (start >= until - F.make_dt_interval(F.lit(days))))
    seen = seen.withColumn("clock_hour", _clock_hour(start))
    heard = seen.groupBy("clock_hour").agg(F.count_distinct("window_start").alias("days"))
    sums = seen.where(F.col("zone_id") != OTHERS).groupBy("zone_id", "clock_hour").agg(F.sum("count").alias("n"))
    return sums.join(heard, "clock_hour").select("zone_id", "clock_hour", (F.col("n") / F.col("days")).alias("expected"))


def forecast_day(pattern: DataFrame, zones: DataFrame, first: Column) -> DataFrame:
    """``window_start, zone_id, forecast`` for the 24 hours from ``first`` and every zone."""
    hours = F.explode(F.sequence(first, first + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR")))
    grid = zones.select("zone_id", hours.alias("window_start")).withColumn("clock_hour", _clock_hour(F.col("window_start")))
    known = grid.join(pattern, ["zone_id", "clock_hour"], "left")
    return known.select("window_start", "zone_id", F.coalesce("expected", F.lit(0.0)).alias("forecast"))


def share_of_feed(counts: DataFrame) -> DataFrame:
    """Each zone's hourly count beside the whole feed's, its ``share`` of that and
    ``prev_share``, its share the hour before: 0 if only others had arrivals then,
    null if there were none at all."""
    feed = counts.groupBy("window_start").agg(F.sum("count").alias("feed_count"))
    shares = counts.join(feed, "window_start").withColumn("share", F.col("count") / F.col("feed_count"))
    hour_later = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_start")
    before = shares.select(hour_later, "zone_id", F.col("share").alias("zone_before"))
    heard = feed.select(hour_later, F.lit(0.0).alias("heard"))
    rows = shares.join(before, ["window_start", "zone_id"], "left").join(heard, "window_start", "left")
    columns = ["window_start", "window_end", "zone_id", "count", "feed_count", "share"]
    return rows.select(*columns, F.coalesce("zone_before", "heard").alias("prev_share"))
