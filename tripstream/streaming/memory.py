"""What a foreachBatch job remembers between micro-batches.

Each micro-batch leaves what the next one needs as a table of its own in the
job's checkpoint folder.  A micro-batch that is replayed after a failure reads
again what it read the first time, and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstream.session import ensure_folder
from tripstream.sinks import write_part


class Memory:
    """Tables of ``schema``, one a micro-batch, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        ensure_folder(spark, path)

    def _epochs(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{self.path}/part=*/_SUCCESS")
        store = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [int(mark.getPath().getParent().getName().partition("=")[2]) for mark in store.globStatus(done)]

    def before(self, epoch: float = float("inf")) -> DataFrame:
        """What the last micro-batch before ``epoch`` left; nothing if there is none."""
        earlier = [done for done in self._epochs() if done < epoch]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/part={max(earlier)}")

    def keep(self, table: DataFrame, epoch: int) -> None:
        write_part(table, self.path, epoch)
