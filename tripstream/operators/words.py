"""Word counts over text lines (batch or stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstream.functions import split_words


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, count``: pieces between single spaces, compared exactly.

    Null lines add nothing.  Frequent words are pre-aggregated map-side, so a
    word that makes up a large share of the text does not skew the shuffle.
    """
    words = lines.where(F.col(column).isNotNull()).select(
        F.explode(split_words(F.col(column))).alias("word")
    )
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def text_words(lines: DataFrame) -> DataFrame:
    """``word, count`` of the non-empty pieces between spaces and line ends."""
    pieces = lines.select(F.explode(F.split("value", "[ \\n\\r]")).alias("word")).where("word != ''")
    return pieces.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, equal counts by word, each with its share
    of all words counted."""
    total = counts.agg(F.sum("count").alias("total"))
    first = counts.orderBy(F.desc("count"), "word").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "word"))
    return first.join(total).select(rank.alias("rank"), "word", "count", (F.col("count") / F.col("total")).alias("share"))
