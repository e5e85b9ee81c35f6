"""Loading raw feed lines into an accepted and a quarantine table.

Each load writes its rows into a folder of its own in both tables and then, as
its last step, the control totals of its files.  Readers take the rows of a
file from the latest load that lists it, so loading a file again replaces its
rows without rewriting others, and a load that failed half-way shows nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.functions import is_blank, strip_one_cr
from tripstream.operators.dropoffs import trip_canonical
from tripstream.operators.lines import classify_lines, line_rejects
from tripstream.session import ensure_folder
from tripstream.sinks import write_part

REASONS = ("unknown_kind", "bad_time", "bad_point")

TOTALS = "file_name string, lines bigint, blank bigint, accepted bigint, " + ", ".join(f"{r} bigint" for r in REASONS)
QUARANTINE = "file_name string, line_no int, reason string, line string"


def _totals(lines: DataFrame, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Lines per file and outcome; the outcomes are counted in the written tables."""
    every = lines.select("file_name", F.when(is_blank(strip_one_cr(F.col("line"))), "blank").alias("outcome"), F.lit(1).alias("n"))
    judged = accepted.select("file_name", F.lit("accepted").alias("outcome"), F.lit(0).alias("n")).unionAll(
        rejected.select("file_name", "reason", F.lit(0))
    )
    outcomes = [F.count_if(F.col("outcome") == o).alias(o) for o in ("blank", "accepted", *REASONS)]
    return every.unionAll(judged).groupBy("file_name").agg(F.sum("n").alias("lines"), *outcomes)


def load_feed(lines: DataFrame, output: str, load: int) -> None:
    """Load ``lines`` (file_name, line_no, line; whole files) as number ``load``.

    A later load has a higher number; the same number again repeats a failed one.
    """
    spark = lines.sparkSession
    accepted, rejected = f"{output}/accepted", f"{output}/quarantine"
    typed = trip_canonical(classify_lines(lines).where(F.col("reason").isNull()), "line_no")
    write_part(typed, accepted, load)
    write_part(line_rejects(lines), rejected, load)
    ensure_folder(spark, f"{output}/files")
    written = [spark.read.schema(s).parquet(f"{path}/part={load}") for s, path in ((typed.schema, accepted), (QUARANTINE, rejected))]
    write_part(_totals(lines, *written), f"{output}/files", load)


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Control totals of every file, those of its latest load, with its number ``part``."""
    totals = spark.read.schema(f"{TOTALS}, part bigint").parquet(f"{output}/files")
    columns = [c for c in totals.columns if c != "file_name"]
    latest = totals.groupBy("file_name").agg(F.max(F.struct("part", *columns[:-1])).alias("t"))
    return latest.select("file_name", *(F.col(f"t.{c}").alias(c) for c in columns))


def _current(rows: DataFrame, output: str) -> DataFrame:
    files = read_totals(rows.sparkSession, output).select("file_name", "part")
    return rows.join(files, ["file_name", "part"], "left_semi").select(*(c for c in rows.columns if c != "part"))


def read_accepted(spark: SparkSession, output: str) -> DataFrame:
    """The accepted trips of all files."""
    return _current(spark.read.parquet(f"{output}/accepted"), output)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The rejected lines of all files, with the reason."""
    return _current(spark.read.schema(f"{QUARANTINE}, part bigint").parquet(f"{output}/quarantine"), output)
