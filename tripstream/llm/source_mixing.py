"""Mixing sources to target weights by iterative proportional fitting.

Spark adds up the tokens per cell (source, language, topic).  The cells'
sampling probabilities are then scaled to the target of each source, each
language and each topic in turn until all three agree, and documents are
sampled by the probability of their cell.

Every source and language has a target of its own.  A cell table of up to
``HELD_CELLS`` rows is fitted in memory, a larger one in the same way by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.session import checkpoint

DIMENSIONS = ("source", "lang", "topic")

#: Most cells that are fitted in the driver's memory.
HELD_CELLS = 100_000

#: Values larger than the mean keep this power of their excess over it.
TEMPER = 0.7

#: Fitting ends when every target is met within this share, or after so many rounds.
TOLERANCE = 0.005
MAX_ROUNDS = 200

#: Text marks that put a document into a topic, the first topic that fits.
TOPIC_MARKS = {
    "legal": ("license", "copyright", "rights reserved"),
    "contact": ("@", "phone", "+1 "),
    "code": ("token =", "function", "http"),
}
OTHER_TOPIC = "general"

#: Name of the cell value for null.
UNKNOWN = "unknown"


def topic_of(text: Column) -> Column:
    """The first topic of ``TOPIC_MARKS`` with a mark in the text."""
    topic, lower = F.lit(OTHER_TOPIC), F.lower(text)
    for name, marks in reversed(TOPIC_MARKS.items()):
        found = F.lit(False)
        for mark in marks:
            found = found | F.contains(lower, F.lit(mark))
        topic = F.when(found, name).otherwise(topic)
    return topic


def token_count(text: Column) -> Column:
    """Words between white space, as the token weight of a text; at least 1."""
    return F.size(F.split(F.coalesce(text, F.lit("")), r"\s+")).cast("long")


def tempered_targets(cells: pd.DataFrame, temper: float = TEMPER) -> dict[str, pd.Series]:
    """Per dimension the target tokens of each value: values up to the mean
    size keep all their tokens, larger ones fewer the larger they are.  All
    dimensions are scaled to the same total, so no target exceeds its supply."""
    targets = {}
    for name in DIMENSIONS:
        supply = cells.groupby(name)["tokens"].sum()
        targets[name] = supply * np.minimum(1.0, (supply.mean() / supply) ** (1 - temper))
    least = min(target.sum() for target in targets.values())
    return {name: target * (least / target.sum()) for name, target in targets.items()}


def fit_cells(cells: pd.DataFrame, targets: dict[str, pd.Series]) -> np.ndarray:
    """The sampling probability of each row of ``cells`` (the dimensions and
    their ``tokens``) at which every dimension's expected tokens meet
    ``targets``.

    Targets that contradict each other can't all be met; fitting then stops
    after ``MAX_ROUNDS`` with the last probabilities.
    """
    weight = np.ones(len(cells))
    for _ in range(MAX_ROUNDS):
        off = 0.0
        for name, target in targets.items():
            reached = (cells["tokens"] * np.minimum(weight, 1.0)).groupby(cells[name]).sum()
            ratio = target / reached
            weight *= cells[name].map(ratio).to_numpy()
            off = max(off, (ratio - 1).abs().max())
        if off <= TOLERANCE:
            break
    return np.minimum(weight, 1.0)


def _spread_targets(cells: DataFrame, temper: float) -> dict[str, DataFrame]:
    """``tempered_targets`` as tables of each dimension's values and ``target``."""
    targets, totals = {}, {}
    for name in DIMENSIONS:
        supply = checkpoint(cells.groupBy(name).agg(F.sum("tokens").alias("supply")))
        mean = supply.agg(F.avg("supply")).first()[0]
        kept = F.least(F.lit(1.0), F.pow(F.lit(mean) / F.col("supply"), F.lit(1 - temper)))
        targets[name] = supply.select(name, (F.col("supply") * kept).alias("target"))
        totals[name] = targets[name].agg(F.sum("target")).first()[0]
    least = min(totals.values())
    return {
        name: target.withColumn("target", F.col("target") * (least / totals[name])) for name, target in targets.items()
    }


def _fit_spread(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with the ``probability`` that ``fit_cells`` gives them."""
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(MAX_ROUNDS):
        cells = cells.withColumn("off", F.lit(0.0))
        for name, target in targets.items():
            reached = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.least("weight", F.lit(1.0))).alias("reached"))
            ratio = reached.join(target, name).select(name, (F.col("target") / F.col("reached")).alias("ratio"))
            cells = cells.join(ratio, name).select(
                *DIMENSIONS,
                "tokens",
                (F.col("weight") * F.col("ratio")).alias("weight"),
                F.greatest("off", F.abs(F.col("ratio") - 1)).alias("off"),
            )
        cells = checkpoint(cells)
        if cells.agg(F.max("off")).first()[0] <= TOLERANCE:
            break
    return cells.select(*DIMENSIONS, F.least("weight", F.lit(1.0)).alias("probability"))


def cell_chances(cells: DataFrame, temper: float = TEMPER, held_cells: int = HELD_CELLS) -> DataFrame:
    """The sampling ``probability`` of each cell (the dimensions and their ``tokens``)."""
    if cells.count() > held_cells:
        return _fit_spread(cells, _spread_targets(cells, temper))
    held = cells.toPandas()
    held["probability"] = fit_cells(held, tempered_targets(held, temper)) if len(held) else 0.0
    schema = ", ".join(f"{name} string" for name in DIMENSIONS) + ", probability double"
    rows = held[[*DIMENSIONS, "probability"]].values.tolist()
    return F.broadcast(cells.sparkSession.createDataFrame(rows, schema))


def sample_mixture(docs: DataFrame, temper: float = TEMPER, seed: int = 0) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, source, lang) as the
    struct ``doc``, with the ``source``, ``lang`` and ``topic`` they are mixed
    by, their ``tokens``, the ``probability`` of their cell and whether they
    are ``sampled``.

    A null source or lang is a value of its own, a null text has one token.
    The draw depends on doc_id and text only, so repeated rows share their fate
    and a rerun samples the same documents.  An empty table gives no rows.
    """
    value = {c: F.coalesce(F.col(f"doc.{c}").cast("string"), F.lit(UNKNOWN)) for c in ("source", "lang")}
    text = F.col("doc.text")
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        value["source"].alias("source"),
        value["lang"].alias("lang"),
        F.coalesce(topic_of(text), F.lit(OTHER_TOPIC)).alias("topic"),
        token_count(text).alias("tokens"),
    )
    cells = checkpoint(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), F.lit(1 << 40)) / float(1 << 40)
    mixed = rows.join(cell_chances(cells, temper), list(DIMENSIONS))
    return mixed.withColumn("sampled", draw < F.col("probability"))
