"""A window count table to which batches of counts are added.

Each batch is a folder of its own, named by the batch id, and the table is the
sum over all of them: windows in several batches add up, others pass through.
A folder counts once it is marked as merged, after its last file is written.  A
merge that fails half-way therefore leaves the table as it was, an id merged
before is skipped, and writers of different batches don't meet.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.session import ensure_folder

SCHEMA = "window_start timestamp, window_end timestamp, count bigint"

#: File that marks a batch folder as merged.
MERGED = "_MERGED"


class WindowCountTable:
    """A window count table updated batch by batch, each batch at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        ensure_folder(spark, self.path)
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._store = self._new_path(self.path).getFileSystem(conf)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Add the counts of ``batch``; false if this id has been merged before,
        which changes nothing, whatever the counts."""
        folder = f"{self.path}/batch={quote(batch_id, safe='')}"
        mark = self._new_path(f"{folder}/{MERGED}")
        if self._store.exists(mark):
            return False
        # What a failed merge of this id has left is replaced.
        batch.select("window_start", "window_end", "count").write.mode("overwrite").parquet(folder)
        self._store.create(mark, True).close()
        return True

    def read(self) -> DataFrame:
        """One row per window; none before the first merge."""
        marks = self._store.globStatus(self._new_path(f"{self.path}/batch=*/{MERGED}"))
        folders = [mark.getPath().getParent().toString() for mark in marks]
        if not folders:
            return self.spark.createDataFrame([], SCHEMA)
        rows = self.spark.read.schema(SCHEMA).parquet(*folders)
        return rows.groupBy("window_start", "window_end").agg(F.sum("count").alias("count"))
