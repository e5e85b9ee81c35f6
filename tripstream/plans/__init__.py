"""Batch jobs: each reads the tables under a base folder and returns one report.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
tables (``trip_records.parquet``, ``zones.parquet`` ...).  Jobs that write
report folders take an output path as well.
"""

from tripstream.plans import batch

__all__ = ["batch"]
