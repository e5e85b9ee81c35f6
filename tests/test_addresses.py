"""Files written beside Spark's own lie in the same store as those."""

from __future__ import annotations

import os
import tempfile

import pytest

from tripstream.session import ensure_folder
from tripstream.sinks import write_window_zone_lines


@pytest.fixture(scope="module")
def other_store(spark):
    """A folder that the session's default filesystem, not the machine's own root, calls ``/shared``."""
    scratch = tempfile.mkdtemp(prefix="tripstream-store-")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.default.link./shared", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs:///")
    yield scratch
    conf.set("fs.defaultFS", before)


def test_address_is_that_of_the_default_store(spark, other_store):
    assert ensure_folder(spark, "/shared/a b") == f"file://{other_store}/a%20b"
    assert os.path.isdir(f"{other_store}/a b")


def test_zone_lines_lie_where_spark_writes(spark, other_store):
    report = spark.createDataFrame([(60, "hq/east", "(hq/east, 1)")], "time long, zone_id string, line string")
    write_window_zone_lines(report, "/shared/out")
    assert [r["value"] for r in spark.read.text("/shared/out/time=60").collect()] == ["(hq/east, 1)"]
    assert os.listdir(f"{other_store}/out/time=60") == ["hq%2Feast.txt"]
