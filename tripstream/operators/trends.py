"""Current versus previous window per zone, and the doubled-arrivals trend.

Streams refuse ``lag`` over a window of rows, and keeping the previous
window's counts outside Spark loses them on restart.  Instead every event is
counted in a window of twice the width sliding by one width,
``[s, s + 2w)``: events at or after the middle ``m = s + w`` are the current
window's, the others the previous window's.  One aggregation therefore yields
``cur`` and ``prev`` side by side; in a stream its state is checkpointed and
evicted by the watermark, and the pair window closes exactly when the current
window does.  The same function runs in batch; :func:`trend_rows_lag` is the
``lag`` formulation, kept as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstream.functions import epoch_seconds
from tripstream.operators.zones import OTHERS

#: Width of a trend window.
TREND_WIDTH_MINUTES = 10
#: A trend needs at least this many arrivals in the current window ...
MIN_COUNT = 10
#: ... and at least this multiple of the previous window's arrivals.
MIN_RATIO = 2


def pair_counts(zoned: DataFrame, width_minutes: int = TREND_WIDTH_MINUTES, ts: str = "dropoff_ts") -> DataFrame:
    """Sparse ``(window_start, window_end, zone_id, cur, prev)`` for every
    window and zone where either count is above zero.

    ``zoned`` needs ``ts`` and ``zone_id``; on a stream, put the watermark on
    it first.
    """
    width = f"{width_minutes} minutes"
    pair = F.window(F.col(ts), f"{2 * width_minutes} minutes", width)
    counted = (
        zoned.where(F.col(ts).isNotNull())
        .select(pair.alias("pair"), ts, "zone_id")
        .groupBy("pair", "zone_id")
        .agg(
            F.count_if(F.col(ts) >= F.col("pair.start") + F.expr(f"INTERVAL {width}")).alias("cur"),
            F.count_if(F.col(ts) < F.col("pair.start") + F.expr(f"INTERVAL {width}")).alias("prev"),
        )
    )
    return counted.select(
        (F.col("pair.start") + F.expr(f"INTERVAL {width}")).alias("window_start"),
        F.col("pair.end").alias("window_end"),
        "zone_id",
        "cur",
        "prev",
    )


def is_trend(cur: Column, prev: Column, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO) -> Column:
    """Doubled arrivals: ``prev > 0``, ``cur >= min_count``, ``cur >= ratio * prev``.

    A window after an empty window is never a trend.
    """
    return (prev > 0) & (cur >= min_count) & (cur >= F.lit(min_ratio) * prev)


def dense_pairs(pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """For every present window (one with any current arrival, ``others``
    included) one row per zone of ``zones``, zeros filled in, with the zone's
    ``display`` name (its id when it has none).

    ``pairs`` is read twice, so keep it first.
    """
    windows = pairs.where("cur > 0").select("window_start", "window_end").distinct()
    names = zones.select("zone_id", F.coalesce("display", "zone_id").alias("display"))
    # The report has a row for each window and zone, so all of them are laid out.
    every = windows.crossJoin(names)
    counted = every.join(pairs.drop("window_end"), ["window_start", "zone_id"], "left")
    return counted.select(
        "window_start",
        "window_end",
        "zone_id",
        "display",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cur", "prev")),
    )


def trend_report(dense: DataFrame, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Dense pairs with ``time``, ``is_trend``, output ``line`` and alert
    ``message`` (null unless a trend)."""
    trend = is_trend(F.col("cur"), F.col("prev"), min_count, min_ratio)
    time = epoch_seconds(F.col("window_start"))
    text = "The number of arrivals to %s has doubled from %d to %d at %d!"
    return dense.select(
        "window_start",
        time.alias("time"),
        "zone_id",
        "cur",
        "prev",
        trend.alias("is_trend"),
        F.format_string("(%s, (%d, %d, %d))", "zone_id", "cur", time, "prev").alias("line"),
        F.when(trend, F.format_string(text, "display", "prev", "cur", time)).alias("message"),
    )


def trend_rows(pairs: DataFrame, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO, others: str = OTHERS) -> DataFrame:
    """Alert table from sparse pairs: ``window_start, window_end, zone_id,
    cur, prev, ratio`` for trend rows of real zones."""
    # One expression over keys and counts, so the zone test is not pushed
    # below the aggregation (where it would assign zones a second time).
    keep = F.when(F.col("zone_id") != others, is_trend(F.col("cur"), F.col("prev"), min_count, min_ratio))
    return pairs.where(F.coalesce(keep, F.lit(False))).select(
        "window_start",
        "window_end",
        "zone_id",
        F.col("cur").cast("bigint").alias("cur"),
        F.col("prev").cast("bigint").alias("prev"),
        (F.col("cur") / F.col("prev")).alias("ratio"),
    )


def trend_rows_lag(
    counts: DataFrame,
    width_minutes: int = TREND_WIDTH_MINUTES,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_RATIO,
    others: str = OTHERS,
) -> DataFrame:
    """The same alert table from per-window counts with ``lag`` (batch only).

    ``counts`` has ``window_start, window_end, zone_id, count``; the previous
    row of a zone counts only when it is exactly one width earlier.
    """
    by_zone = Window.partitionBy("zone_id").orderBy("window_start")
    prev_start = F.lag("window_start").over(by_zone)
    prev_count = F.lag("count").over(by_zone)
    adjacent = prev_start == F.col("window_start") - F.expr(f"INTERVAL {width_minutes} minutes")
    withprev = counts.select(
        "window_start",
        "window_end",
        "zone_id",
        F.col("count").alias("cur"),
        F.when(adjacent, prev_count).otherwise(F.lit(0)).alias("prev"),
    )
    keep = F.when(F.col("zone_id") != others, is_trend(F.col("cur"), F.col("prev"), min_count, min_ratio))
    return withprev.where(F.coalesce(keep, F.lit(False))).select(
        "window_start",
        "window_end",
        "zone_id",
        "cur",
        "prev",
        (F.col("cur") / F.col("prev")).alias("ratio"),
    )


def alert_accuracy(
    zoned: DataFrame,
    width_minutes: int = TREND_WIDTH_MINUTES,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_RATIO,
    others: str = OTHERS,
) -> DataFrame:
    """Trends of all records beside those of the records that a live run still counts.

    ``zoned`` has ``dropoff_ts``, ``zone_id`` and the ``watermark`` when the record
    came (null before the first).  A record is on time while its window ends after
    that.  One row for each trend either way, with the ``outcome`` kept, missed (late
    records hide it) or false (only their lack makes it).
    """
    width = F.expr(f"INTERVAL {width_minutes} minutes")
    window = F.window("dropoff_ts", f"{width_minutes} minutes")
    rows = zoned.where(F.col("dropoff_ts").isNotNull() & (F.col("zone_id") != others)).withColumn("window", window)
    on_time = F.coalesce(F.col("window.end") > F.col("watermark"), F.lit(True))
    counts = rows.groupBy("window", "zone_id").agg(F.count(F.lit(1)).alias("cur"), F.count_if(on_time).alias("live_cur"))
    names, none = ["cur", "prev", "live_cur", "live_prev"], F.lit(0).cast("bigint")

    def side(start: str, *values: Column | str) -> Column:
        named = (F.col(v).alias(n) if isinstance(v, str) else v.alias(n) for n, v in zip(names, values, strict=True))
        return F.struct(F.col(start).alias("window_start"), *named)

    # Each window's counts also stand beside those of the next one.
    own, next_one = side("window.start", "cur", none, "live_cur", none), side("window.end", none, "cur", none, "live_cur")
    sides = F.explode(F.array(own, next_one))
    pairs = counts.select("zone_id", sides.alias("side")).groupBy("zone_id", "side.window_start")
    both = pairs.agg(*(F.sum(f"side.{name}").cast("bigint").alias(name) for name in names))
    full, live = (is_trend(F.col(f"{a}cur"), F.col(f"{a}prev"), min_count, min_ratio) for a in ("", "live_"))
    outcome = F.when(full & live, "kept").when(full, "missed").when(live, "false")
    found = both.withColumn("outcome", outcome).where(F.col("outcome").isNotNull())
    return found.select("window_start", (F.col("window_start") + width).alias("window_end"), "zone_id", *names, "outcome")
