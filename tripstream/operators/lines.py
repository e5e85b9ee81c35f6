"""Raw feed lines: split into positional fields, and validation.

Input rows are ``(file_name, line_no, line)``.  One trailing carriage return
is removed; lines that are then empty or only spaces give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.functions import field_columns, is_blank, split_fields, strip_one_cr
from tripstream.operators.dropoffs import dropoff_columns
from tripstream.schema import FIELD_NAMES, GREEN, YELLOW


def _non_blank(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", strip_one_cr(F.col("line")).alias("line")).where(
        ~is_blank(F.col("line"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each non-blank line as ``file_name, line_no, col_1 .. col_22``.

    Further fields are dropped, missing ones are null.
    """
    fields = _non_blank(lines).select("file_name", "line_no", split_fields(F.col("line")).alias("f"))
    return fields.select(
        "file_name",
        "line_no",
        *field_columns(F.col("f"), FIELD_NAMES),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their fields, typed drop-off and the first failed
    check as ``reason`` (null when the line is accepted).

    Checks in order: ``unknown_kind`` (kind not exactly yellow or green),
    ``bad_time`` (no readable drop-off time), ``bad_point`` (a drop-off
    coordinate unreadable).
    """
    # Exploding a single element keeps the split in one place: a filter on the
    # fields is not moved below it, where the line would be split again.
    split = _non_blank(lines).select(
        "file_name", "line_no", "line", F.explode(F.array(split_fields(F.col("line")))).alias("f")
    )
    fields = split.select(
        "file_name",
        "line_no",
        "line",
        *field_columns(F.col("f"), FIELD_NAMES),
    )
    typed = fields.select("file_name", "line_no", "line", *fields.columns[3:], *dropoff_columns())
    reason = (
        F.when(~F.coalesce(F.col("kind").isin(YELLOW, GREEN), F.lit(False)), F.lit("unknown_kind"))
        .when(F.col("dropoff_ts").isNull(), F.lit("bad_time"))
        .when(F.col("dropoff_lon").isNull() | F.col("dropoff_lat").isNull(), F.lit("bad_point"))
    )
    return typed.withColumn("reason", reason)


def line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine table: one row per rejected line with its reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line"
    )


def accepted_trips(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed drop-offs (the complement of the rejects)."""
    return classify_lines(lines).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "kind", "dropoff_ts", "dropoff_lon", "dropoff_lat"
    )
