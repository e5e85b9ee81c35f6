"""Command line for the streaming jobs over feed files.

    python -m tripstream.streaming [--job trends|hours|zones] --input DIR --zones PATH --checkpoint DIR
        --output DIR [--format parquet|csv] [--max-files N] [--continuous SECONDS]

``trends`` reports ten-minute arrivals per zone that have doubled, ``hours`` counts
trips per hour and ``zones`` trips per hour and zone.  Without ``--continuous`` a job
processes the files that have landed in ``--input`` and stops; a later run with the
same checkpoint continues where it left off.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripstream.streaming import jobs

JOBS = {"trends": jobs.trending_arrivals_stream, "hours": jobs.hourly_count_stream, "zones": jobs.zone_box_stream}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Streaming jobs over trip feed files")
    parser.add_argument("--job", choices=list(JOBS), default="trends", help="what to report")
    parser.add_argument("--input", required=True, help="folder of landed feed files")
    parser.add_argument("--zones", help="zone table (Parquet); not needed for hours")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="split records or raw CSV files")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--continuous", type=float, default=None, help="run this many seconds with a 1 minute trigger")
    args = parser.parse_args(argv)
    if args.job != "hours" and not args.zones:
        parser.error(f"--job {args.job} needs --zones")
    spark = SparkSession.builder.appName(f"trip-{args.job}").getOrCreate()
    kw = {}
    if args.continuous:
        kw = {"trigger": {"processingTime": "1 minute"}, "timeout_seconds": args.continuous}
    paths = [args.input, *([] if args.job == "hours" else [args.zones]), args.checkpoint, args.output]
    report = JOBS[args.job](spark, *paths, max_files=args.max_files, fmt=args.format, **kw)
    print(f"batches={report.batches} rows={report.input_rows}")


if __name__ == "__main__":
    main()
