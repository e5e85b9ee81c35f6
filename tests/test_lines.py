"""Raw line splitting against Python's csv reader, and the quarantine as the
exact complement of the accepted lines."""

from __future__ import annotations

import csv

import pytest

from tripstream.operators import lines
from tripstream.plans import batch
from tripstream.sources import read_table

from helpers import spark_rows

FIELDS = 22


def _expected(rows):
    out = []
    for file_name, line_no, line in rows:
        if line.endswith("\r"):
            line = line[:-1]
        if line.strip(" ") == "":
            continue
        fields = next(csv.reader([line]))[:FIELDS]
        fields = [f if f != "" else None for f in fields] + [None] * (FIELDS - len(fields))
        out.append((file_name, line_no, *fields))
    return sorted(out, key=repr)


# Made-up feed lines with the defects the parser must handle.
LINES = [
    "yellow,2,2031-04-06 00:01:00,2031-04-06 00:09:00,1,1.5,-73.99,40.75,1,N,-73.98,40.76,1,7.5,0.5,0.5,1,0,0.3,9.8",
    "green,2,2031-04-06 00:01:00,2031-04-06T00:09:00,N,1,-73.9,40.7,-73.95,40.72,1,2.0,8,0,0.5,0,0,,0.3,8.8,1,1\r",
    'yellow,"1,5",x,"say ""hi""",,,',
    "",
    "   ",
    "\r",
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime",
    " Yellow,1,a,b",
    "yellow," + ",".join(str(i) for i in range(30)),
    "\x01\x02junk\x7f",
]


def test_built_lines(spark):
    rows = [("raw-made-up.csv", i + 1, line) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    assert spark_rows(lines.parse_lines(df)) == _expected(rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_table_lines(spark, request, which):
    base = request.getfixturevalue(which)
    raw = read_table(spark, base, "trip_lines").select("file_name", "line_no", "line").collect()
    want = _expected([(r["file_name"], r["line_no"], r["line"]) for r in raw])
    assert spark_rows(batch.trip_line_parse(spark, base)) == want


def test_rejects_and_accepted_split_the_lines(spark, odd):
    parsed = batch.trip_line_parse(spark, odd).select("file_name", "line_no")
    rejected = batch.trip_line_rejects(spark, odd).select("file_name", "line_no")
    accepted = batch.trip_line_accepted(spark, odd).select("file_name", "line_no")
    assert sorted(spark_rows(rejected) + spark_rows(accepted), key=repr) == spark_rows(parsed)


def test_very_long_quoted_fields(spark):
    plain, doubled = "a,b" * 40_000, 'say ""x"", ' * 10_000
    rows = [("f", 1, f'yellow,"{plain}",z'), ("f", 2, f'yellow,"{doubled}",z')]
    found = lines.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()
    assert {r["line_no"]: (r["col_2"], r["col_3"]) for r in found} == {
        1: (plain, "z"),
        2: (doubled.replace('""', '"'), "z"),
    }
