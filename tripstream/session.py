"""Session settings the jobs rely on, and the shared work folder.

The library never creates a session; jobs receive one.  All times in the feed
are UTC, so the jobs pin the session time zone to UTC before they read
anything (text timestamps and ``timestamp_ntz`` columns are then read as UTC
instants).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


#: State kept on the executors' disks, in a fixed amount of memory, instead of on their
#: heaps; a micro-batch adds only its changes to the checkpoint.
_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for queries started inside the block, put back after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  When the session names none, a run in
    local mode gets a fresh local folder, recorded in the session so that later
    calls agree; on a cluster that is an error, because a machine's own folder
    is not seen by the others.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    if configured:
        return configured.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tripstream-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(os.path.join(local, "rdd"))
    return local


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, its lineage cut."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Make the folder ``path`` unless it exists, so that it can be read while it
    is empty.  Returns its full address.

    Spark takes a path without a scheme as one of its default filesystem, other
    libraries as one of the machine's own disk.  With the full address both mean
    the same folder.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(folder)
    address = store.resolvePath(folder).toUri()
    return f"file://{address.getRawPath()}" if address.getScheme() == "file" else address.toString()


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet into the shared folder and read back.

    Unlike :func:`checkpoint` this gives the planner the table's real size, so
    it can tell whether a later join may broadcast it.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
