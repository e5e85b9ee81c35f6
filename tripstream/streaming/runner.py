"""Starting a streaming query and reporting what it did.

Jobs default to ``availableNow``: process every file present at start in
micro-batches of the configured size, emit what the watermark allows, and
stop - the same code then runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Seconds between looks at the progress.  Spark keeps the last 100 reports.
LOOK_SECONDS = 2


@dataclass
class RunReport:
    """What one run of a streaming query did."""

    name: str
    batches: int = 0
    input_rows: int = 0
    seen: str = ""

    def add(self, query: StreamingQuery) -> None:
        """Add up the progress since the last look."""
        for progress in query.recentProgress:
            if progress.timestamp > self.seen:
                self.seen = progress.timestamp
                self.batches += 1
                self.input_rows += int(progress.numInputRows or 0)


def run(
    writer: DataStreamWriter,
    name: str,
    checkpoint: str,
    trigger: dict | None = None,
    timeout_seconds: float | None = None,
) -> RunReport:
    """Start ``writer`` with its checkpoint and wait for it.

    ``trigger`` defaults to ``{"availableNow": True}``, which ends by itself;
    it is an error if it has not within ``timeout_seconds``.  With another
    trigger the query runs for that time, a minute by default, and is stopped.
    """
    trigger = trigger or {"availableNow": True}
    ends = "availableNow" in trigger or "once" in trigger
    until = time.monotonic() + (timeout_seconds or (float("inf") if ends else 60))
    report = RunReport(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        while not query.awaitTermination(LOOK_SECONDS):
            report.add(query)
            if time.monotonic() > until:
                if ends:
                    raise TimeoutError(f"{name} has not read all files within {timeout_seconds} s")
                break
    finally:
        query.stop()
    report.add(query)
    return report
