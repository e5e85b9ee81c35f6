"""Surges by evidence gathered over successive windows.

A zone's arrivals are weighed against what the same clock hour brought on the days
before.  Every window adds to a score by how much better doubled arrivals explain
its count than usual ones (the log likelihood ratio of two Poisson rates), and the
score never falls below 0.  A surge is reported when it reaches ``LIMIT``; then it
starts anew.  Busy and quiet zones thus need no thresholds of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Score at which a surge is reported.
LIMIT = 10.0

#: Days looked back for what is usual.
DAYS = 7

HOUR, DAY = 3600, 24

#: What is known of a zone: its score, and arrivals and windows of each past hour,
#: numbered from 1970.
MEMORY_SCHEMA = "zone_id string, score double, hours array<struct<hour: bigint, arrivals: bigint, windows: bigint>>"
SCORED_SCHEMA = (
    "zone_id string, window_start timestamp, window_end timestamp, cur bigint, score double,"
    " hours array<struct<hour: bigint, arrivals: bigint, windows: bigint>>, expected double, surge boolean"
)


def score_windows(rows: Iterable[tuple[int, int]], score: float, hours: dict[int, list[int]]) -> list[tuple]:
    """(expected, score, surge) for each (start in epoch seconds, arrivals) of a
    zone in time order; ``hours`` gains what they add."""
    found = []
    for start, arrivals in rows:
        hour = start // HOUR
        past = [hours[at] for at in range(hour - DAYS * DAY, hour, DAY) if at in hours]
        expected = max(1.0, sum(n for n, _ in past) / sum(n for _, n in past)) if past else None
        score = 0.0 if expected is None else max(0.0, score + arrivals * math.log(2) - expected)
        surge = score >= LIMIT
        found.append((expected, score, surge))
        score = 0.0 if surge else score
        sums = hours.setdefault(hour, [0, 0])
        sums[0] += arrivals
        sums[1] += 1
    return found


def score_surges(counts: DataFrame, memory: DataFrame) -> DataFrame:
    """New windows of each zone (window_start, window_end, zone_id, cur) scored on
    from ``memory``.  The last row of a zone has its new memory in ``hours``."""

    def score(zone: pd.DataFrame) -> pd.DataFrame:
        zone = zone.sort_values("window_start", ignore_index=True)
        known, before = zone["hours"].iat[0], zone["score"].iat[0]
        hours = {h["hour"]: [h["arrivals"], h["windows"]] for h in (known if known is not None else [])}
        scored = score_windows(zip(zone["start"], zone["cur"], strict=True), 0.0 if np.isnan(before) else before, hours)
        zone[["expected", "score", "surge"]] = pd.DataFrame(scored, index=zone.index)
        since = zone["start"].iat[-1] // HOUR - DAYS * DAY
        kept = [{"hour": h, "arrivals": a, "windows": w} for h, (a, w) in sorted(hours.items()) if h >= since]
        zone["hours"] = [None] * (len(zone) - 1) + [kept]
        return zone.drop(columns="start")

    start = F.unix_seconds("window_start").alias("start")
    rows = counts.join(memory, "zone_id", "left").select(
        "zone_id", "window_start", "window_end", start, "cur", F.col("score").cast("double").alias("score"), "hours"
    )
    return rows.groupBy("zone_id").applyInPandas(score, SCORED_SCHEMA)


def new_memory(scored: DataFrame) -> DataFrame:
    """The memory that ``score_surges`` leaves; a surge has reset the score."""
    return scored.where(F.col("hours").isNotNull()).select(
        "zone_id", F.when(F.col("surge"), 0.0).otherwise(F.col("score")).alias("score"), "hours"
    )
