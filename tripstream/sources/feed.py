"""Landed feed files read as batch or as streams, always with a declared schema.

Streams take files oldest first, so they see them in arrival order, and
``max_files`` bounds a micro-batch.  Results of the jobs do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstream.functions import field_columns, is_blank, split_fields, strip_one_cr
from tripstream.schema import ACTION_LOG_SCHEMA, FIELD_NAMES, TEXT_LINE_SCHEMA, TRIP_LINE_SCHEMA, TRIP_RECORD_SCHEMA


#: Stands for a quoted empty field while an action log is read: Spark gives null
#: both for it and for a field with nothing in it, unless told otherwise.
EMPTY = "\x00"

#: Action logs have a header line, and doubled quotes inside quoted fields, which
#: may hold line ends.
ACTION_CSV = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "emptyValue": EMPTY}


def _stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None, fmt: str, **options
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false").options(**options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(path)


def split_csv_records(lines: DataFrame) -> DataFrame:
    """Feed records from the lines of ragged CSV files (read as text): short
    lines get null trailing fields, extra fields are dropped, blank lines give
    no record.  File name and arrival are those of the file itself."""
    line = strip_one_cr(F.col("value"))
    split = lines.where(~is_blank(line)).select(
        F.explode(F.array(split_fields(line))).alias("f"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
    return split.select(*field_columns(F.col("f"), FIELD_NAMES), "file_name", "arrived_at")


def trip_record_stream(spark: SparkSession, path: str, max_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Feed records (22 text fields, ``file_name``, ``arrived_at``) landed
    under ``path`` as Parquet tables or, with ``fmt="csv"``, as raw CSV files."""
    if fmt == "csv":
        return split_csv_records(_stream(spark, path, TEXT_LINE_SCHEMA, max_files, "text", lineSep="\n"))
    return _stream(spark, path, TRIP_RECORD_SCHEMA, max_files, fmt).select(*TRIP_RECORD_SCHEMA.fieldNames())


def landed_trip_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch twin of :func:`trip_record_stream`."""
    if fmt == "csv":
        return split_csv_records(spark.read.text(path, lineSep="\n"))
    return spark.read.schema(TRIP_RECORD_SCHEMA).format(fmt).load(path).select(*TRIP_RECORD_SCHEMA.fieldNames())


def raw_line_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Raw feed lines ``(file_name, line_no, line)`` landed as Parquet files."""
    return _stream(spark, path, TRIP_LINE_SCHEMA, max_files, "parquet")


def action_log_stream(spark: SparkSession, path: str, max_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Action log rows ``(action, time)`` landed as Parquet tables or, with
    ``fmt="csv"``, as CSV files that each begin with a header line."""
    if fmt == "csv":
        return _with_empty_text(_stream(spark, path, ACTION_LOG_SCHEMA, max_files, fmt, **ACTION_CSV))
    return _stream(spark, path, ACTION_LOG_SCHEMA, max_files, fmt)


def action_log_files(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the action log's CSV files under ``path``."""
    return _with_empty_text(spark.read.schema(ACTION_LOG_SCHEMA).options(**ACTION_CSV).csv(path))


def _with_empty_text(log: DataFrame) -> DataFrame:
    return log.withColumn("action", F.when(F.col("action") == EMPTY, "").otherwise(F.col("action")))


def text_line_stream(spark: SparkSession, path: str, max_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Free text lines ``(value)`` landed as Parquet or, with ``fmt="text"``,
    as plain text files."""
    return _stream(spark, path, TEXT_LINE_SCHEMA, max_files, fmt)
