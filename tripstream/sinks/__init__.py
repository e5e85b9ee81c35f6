"""Idempotent per-window folder writers.

Every writer overwrites only the window folders present in the frame it is
given (dynamic partition overwrite), so writing the same windows again - a
re-run of a batch job or a replayed micro-batch - replaces their folders
instead of adding to them, and other windows are untouched.  Rows are
clustered by their folder keys first so each folder gets one file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.operators.windows import hour_label, window_date
from tripstream.session import ensure_folder


def write_folders(df: DataFrame, path: str, keys: Sequence[str], fmt: str) -> None:
    """Write ``df`` as one folder per distinct ``keys`` value, replacing only
    those folders."""
    # With a stated number adaptive execution does not merge small partitions,
    # so folders are written by many tasks at once.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(tasks, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .format(fmt)
        .save(path)
    )


def with_hour_folder(df: DataFrame, start: str = "window_start") -> DataFrame:
    """Add the folder keys of an hourly window: ``date`` and
    ``hour_label = (hour + 1) * 360000``."""
    ts = F.col(start).cast("timestamp")
    return df.withColumn("date", window_date(ts)).withColumn("hour_label", hour_label(ts))


def write_hourly_json(counts: DataFrame, path: str) -> None:
    """Hourly counts, one JSON folder per window labelled by date and hour."""
    write_folders(with_hour_folder(counts), path, ["date", "hour_label"], "json")


def write_hourly_lines(counts: DataFrame, path: str) -> None:
    """Hourly zone counts as text lines ``(zone, count)``, one folder per
    window labelled by date and hour."""
    framed = with_hour_folder(counts).select("date", "hour_label", "line")
    write_folders(framed, path, ["date", "hour_label"], "text")


def write_window_zone_lines(report: DataFrame, path: str) -> None:
    """Trend lines: one folder per window (epoch ``time``), one file per zone.

    Each file holds one short line, so tasks write them straight to their
    final names instead of through Spark's commit protocol, whose renames
    would take most of the time.  A repeated task or batch writes the same
    files again.
    """

    address = ensure_folder(report.sparkSession, path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(address)
        made: set[str] = set()
        for batch in batches:
            for time, zone_id, line in batch.itertuples(index=False):
                folder = f"{root}/time={time}"
                if folder not in made:
                    store.create_dir(folder)
                    made.add(folder)
                with store.open_output_stream(f"{folder}/{quote(zone_id, safe='')}.txt") as out:
                    out.write(f"{line}\n".encode())
            yield pd.DataFrame({"files": [len(batch)]})

    report.select("time", "zone_id", "line").mapInPandas(write, "files long").agg(F.sum("files")).collect()


def write_part(df: DataFrame, path: str, part: int | str, fmt: str = "parquet") -> None:
    """``df`` as the folder ``part`` of the table at ``path``; writing the same
    part again replaces it, others are untouched."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/part={part}")


def alert_messages(report: DataFrame) -> DataFrame:
    """The messages of trend rows, one text line each."""
    return report.where(F.col("message").isNotNull()).select(F.col("message").alias("value"))
