"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Columns that no operator asks for, named like ones they might use themselves.
CLASHING = {"words": "'w'", "digest": "1", "label": "2.5", "score": "null", "doc": "'d'", "tokens": "7", "found_id": "3"}

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll lagoon meadow nook orchard pond".split()

#: Texts with which every operator must cope.
ODD_TEXTS = [None, "", " ", "\n\t ", "word", "é ß 漢字 \U0001f600", "a\x00b", "x" * 50_000, "na na " * 20_000]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """One row per text, some without lang or source, with the clashing columns."""
    rows = [
        (k, text, [None, "en", "fr"][k % 3], [None, "web", "book", "web"][k % 4], len(text or ""))
        for k, text in enumerate(texts, first_id)
    ]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *(f"{v} AS {k}" for k, v in CLASHING.items()))


def with_odd_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a row repeated and one without any value."""
    nothing = docs.selectExpr(*(f"cast(null AS {kind}) AS {name}" for name, kind in docs.dtypes)).limit(1)
    return docs.unionByName(docs.filter("doc_id = 3")).unionByName(nothing)
