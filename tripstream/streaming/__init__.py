"""Structured Streaming jobs: checkpointed, watermarked, idempotent output."""

from tripstream.streaming.runner import RunReport, run
from tripstream.streaming import jobs, ledger

__all__ = ["RunReport", "run", "jobs", "ledger"]
