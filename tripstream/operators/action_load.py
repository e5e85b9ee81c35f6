"""Loading the action log into an accepted and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.operators.actions import action_rejects, actions_typed
from tripstream.sinks import write_part

ACCEPTED = "action string, time bigint, event_ts timestamp"
REJECTED = "action string, time bigint, reason string"

#: What can become of a row.
OUTCOMES = ("accepted", "header", "no_time", "no_action")


def load_actions(log: DataFrame, output: str, part: int | str = "all") -> None:
    """Write the typed rows of ``log`` to the table ``accepted`` under ``output``
    and the others, with the reason, to ``quarantine``.  Writing the same part
    again replaces it."""
    accepted = actions_typed(log).where(F.col("time").isNotNull() & F.col("action").isNotNull())
    write_part(accepted, f"{output}/accepted", part)
    write_part(action_rejects(log), f"{output}/quarantine", part)


def action_load_totals(spark: SparkSession, output: str) -> DataFrame:
    """Rows and time range of the tables of :func:`load_actions`: one row per
    outcome, ``accepted`` or the reason, also where it has no rows."""
    accepted = spark.read.schema(ACCEPTED).parquet(f"{output}/accepted").select(F.lit("accepted").alias("outcome"), "event_ts")
    rejected = spark.read.schema(REJECTED).parquet(f"{output}/quarantine")
    rejected = rejected.select("reason", F.timestamp_seconds("time"))
    counted = accepted.unionAll(rejected).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return outcomes.join(counted, "outcome", "left").na.fill({"rows": 0})
