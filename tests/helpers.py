"""Comparing result tables as multisets of plain Python rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _plain(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_plain(v) for v in r) for r in frame[columns].itertuples(index=False)]
    return sorted(rows, key=repr)


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    out = [tuple(_plain(r[c]) for c in columns) for r in df.collect()]
    return sorted(out, key=repr)
