"""The window count table: merges add up, a batch id applies once."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tripstream.operators.upsert import SCHEMA, WindowCountTable
from tripstream.plans import batch
from tripstream.sources import read_table

from helpers import spark_rows


def _h(hour):
    return dt.datetime(2031, 4, 6, hour)


def test_merge_sums_and_inserts(spark, scratch):
    table = WindowCountTable(spark, f"{scratch}/counts")
    assert table.read().count() == 0
    existing = spark.createDataFrame([(_h(1), _h(2), 5), (_h(2), _h(3), 1)], SCHEMA)
    new = spark.createDataFrame([(_h(2), _h(3), 4), (_h(3), _h(4), 2)], SCHEMA)
    table.merge(existing, "a")
    table.merge(new, "b")
    table.merge(new, "b")
    table.merge(spark.createDataFrame([], SCHEMA), "empty")
    assert spark_rows(table.read()) == [(_h(1), _h(2), 5), (_h(2), _h(3), 5), (_h(3), _h(4), 2)]


def test_repeated_or_failed_merges_change_nothing(spark, scratch):
    table = WindowCountTable(spark, f"{scratch}/counts")
    five, seven = (spark.createDataFrame([(_h(1), _h(2), n)], SCHEMA) for n in (5, 7))
    breaks = seven.withColumn("count", F.raise_error(F.lit("lost")).cast("bigint"))
    with pytest.raises(Exception, match="lost"):
        table.merge(breaks, "a")
    assert table.read().count() == 0
    assert table.merge(five, "a")
    assert not table.merge(seven, "a") and not table.merge(breaks, "a")
    assert spark_rows(table.read()) == [(_h(1), _h(2), 5)]


def test_writers_of_different_batches_lose_nothing(spark, scratch):
    batches = [spark.createDataFrame([(_h(1), _h(2), n)], SCHEMA) for n in range(1, 7)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda k: WindowCountTable(spark, f"{scratch}/counts").merge(batches[k], f"b/{k}"), range(6)))
    assert spark_rows(WindowCountTable(spark, f"{scratch}/counts").read()) == [(_h(1), _h(2), 21)]


def test_split_merge_equals_whole(spark, odd, scratch):
    records = read_table(spark, odd, "trip_records")
    first = records.where(F.col("arrived_at") < F.lit("2031-04-09").cast("timestamp"))
    rest = records.where(F.col("arrived_at") >= F.lit("2031-04-09").cast("timestamp"))
    table = WindowCountTable(spark, f"{scratch}/counts")
    table.merge(batch.hourly_counts_ts(first), "first")
    table.merge(batch.hourly_counts_ts(rest), "rest")
    assert spark_rows(table.read()) == spark_rows(batch.hourly_counts_ts(records))
