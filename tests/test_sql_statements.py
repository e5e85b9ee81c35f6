"""Batch jobs against the DuckDB SQL that states their result, on the small
tables and on the odd tables (nulls, repeats, malformed values)."""

from __future__ import annotations

import duckdb
import pytest

from tripstream.plans import batch

from helpers import rows_of, spark_rows

CASES = [
    (batch.trip_dropoffs, batch.TRIP_DROPOFFS_SQL),
    (batch.trip_hourly_count, batch.TRIP_HOURLY_COUNT_SQL),
    (batch.trip_hourly_by_kind, batch.TRIP_HOURLY_BY_KIND_SQL),
    (batch.action_log_typed, batch.ACTION_LOG_TYPED_SQL),
    (batch.action_hourly_count, batch.ACTION_HOURLY_COUNT_SQL),
    (batch.word_count, batch.WORD_COUNT_SQL),
]
TABLES = ["trip_records", "action_log", "text_lines"]


def _duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = job(spark, base)
    want = _duck(base).execute(sql).df()
    assert spark_rows(got) == rows_of(want, got.columns)


def test_hourly_counts_sum_to_timed_rows(spark, odd):
    from pyspark.sql import functions as F

    total = batch.trip_hourly_count(spark, odd).agg(F.sum("count")).first()[0]
    timed = batch.trip_dropoffs(spark, odd).where("dropoff_ts IS NOT NULL").count()
    assert total == timed
