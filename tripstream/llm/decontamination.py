"""Benchmark passages inside training documents, edited copies included.

Documents are aligned with test items by Smith-Waterman over words, so changed,
missing and added words only lower the score.  What is aligned with what follows
from rare seeds.  A seed is a pair of neighbouring words of an item, and an
alignment of the least score must leave a known number of an item's pairs
standing.  So all but that number, less one, are seeds: those that are rarest in
the documents.  Every copy then holds at least one, and other text hardly any.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.session import stored

#: Alignment points for an equal word, a changed one and one left out or added.
MATCH, CHANGED, GAP = 1.0, -0.5, -0.5

#: Least alignment score as a share of the item's words.
MIN_SCORE = 0.5

#: Characters of test items searched for at once; this bounds what is broadcast.
BLOCK_CHARS = 8_000_000

#: Passages that a task hands on at once.
BATCH_PASSAGES = 10_000

_WORD = re.compile(r"\w+")


def _added(length: int, min_score: float) -> int:
    """Most words that a copy can have on top of the ``length`` words of its item."""
    return math.floor((1 - min_score) * length * MATCH / -GAP + 1e-9)


def _needed(length: int, min_score: float) -> int:
    """How many of the pairs of an item of ``length`` words each copy must hold."""
    # A word changed or left out costs this many points and two pairs; no edit costs more pairs a point.
    lost = 2 * (1 - min_score) * length * MATCH / (MATCH - max(CHANGED, GAP))
    return math.ceil(length - 1 - lost - 1e-9)


def _item_pairs(items: list[np.ndarray], base: int, min_score: float) -> pd.DataFrame:
    """The different pairs of each item: ``pair``, ``item``, how many ``times`` it
    stands there, from which ``first`` to which ``last`` word, and how many of the
    item's pairs are ``needed`` in a copy.  Of items too short for pairs, single words."""
    parts = []
    for k, words in enumerate(items):
        needed, pairs = _needed(len(words), min_score), words[:-1] * base + words[1:]
        if needed < 1:
            needed, pairs = max(1, math.ceil(min_score * len(words) - 1e-9)), words
        kinds, first, times = np.unique(pairs, return_index=True, return_counts=True)
        last = len(pairs) - 1 - np.unique(pairs[::-1], return_index=True)[1]
        parts.append(np.column_stack([kinds, np.full_like(kinds, k), times, first, last, np.full_like(kinds, needed)]))
    return pd.DataFrame(np.concatenate(parts), columns=["pair", "item", "times", "first", "last", "needed"])


def rarest_seeds(pairs: pd.DataFrame, found: pd.Series) -> pd.DataFrame:
    """The rows of ``pairs`` without each item's most frequent ones, as many as a
    copy can do without.  ``found`` tells how often a pair stands in the documents."""
    pairs = pairs.assign(found=pairs["pair"].map(found).fillna(0))
    pairs = pairs.sort_values(["item", "found", "pair"], ascending=[True, False, True])
    return pairs[pairs.groupby("item")["times"].cumsum() >= pairs["needed"]]


class _Search:
    """Finds the given pairs in texts, also with one more word between the two."""

    def __init__(self, numbers: dict[str, int], pairs: np.ndarray):
        self.numbers, self.base, self.pairs = numbers, len(numbers) + 1, np.unique(pairs)

    def words_of(self, text: str) -> np.ndarray:
        """The text's words as numbers, 0 for words in no item."""
        words = _WORD.findall(text.lower())
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pairs start, and their places in ``pairs``."""
        at = np.flatnonzero(words)
        found = [(at, words[at])] if self.pairs[0] < self.base else []
        for step in (1, 2):
            here = at[: np.searchsorted(at, len(words) - step)]
            here = here[words[here + step] > 0]
            found.append((here, words[here] * self.base + words[here + step]))
        at, pairs = (np.concatenate(parts) for parts in zip(*found, strict=True))
        slot = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = self.pairs[slot] == pairs
        return at[known], slot[known]


def _count_pairs(docs: DataFrame, search: _Search) -> pd.Series:
    """How often each pair stands in the texts of ``docs``; pairs never found are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(search)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = shared.value
        total = np.zeros(len(search.pairs), np.int64)
        for batch in batches:
            slots = [search.places(search.words_of(text))[1] for text in batch["text"] if text]
            if slots:
                total += np.bincount(np.concatenate(slots), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"pair": search.pairs[seen], "found": total[seen]})

    counts = docs.select("text").mapInPandas(count, "pair long, found long")
    # At most one row for each pair of a block of items.
    rows = counts.groupBy("pair").agg(F.sum("found").alias("found")).toPandas()
    return rows.set_index("pair")["found"]


def _seeded_passages(docs: DataFrame, search: _Search, seeds: pd.DataFrame) -> DataFrame:
    """The passage around each seed in ``docs``, wide enough for a copy of any item
    that has the seed: ``pair``, ``start`` and the ``words`` as numbers."""
    wide = seeds.groupby("pair").agg({"before": "max", "after": "max"})  # in the order of search.pairs
    shared = docs.sparkSession.sparkContext.broadcast((search, wide["before"].to_numpy(), wide["after"].to_numpy()))
    columns = ["doc_id", "text_id", "pair", "start", "words"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search, before, after = shared.value
        rows = []
        for batch in batches:
            for doc_id, text_id, text in zip(batch["doc_id"], batch["text_id"], batch["text"], strict=True):
                words = search.words_of(text)
                at, slot = search.places(words)
                starts, ends = np.maximum(at - before[slot], 0), at + after[slot]
                for pair, start, end in zip(search.pairs[slot].tolist(), starts.tolist(), ends.tolist(), strict=True):
                    rows.append((doc_id, text_id, pair, start, words[start:end]))
                    if len(rows) == BATCH_PASSAGES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    # As text, a missing doc_id doesn't turn the others into floating-point numbers.
    texts = docs.filter("text is not null").select(
        F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text"
    )
    return texts.mapInPandas(cut, "doc_id string, text_id long, pair long, start long, words array<long>")


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """The best Smith-Waterman score of ``item`` in ``words`` and the place
    just behind the aligned part."""
    steps = -GAP * np.arange(len(item) + 1)
    row, best, end = np.zeros(len(item) + 1), 0.0, 0
    for at, word in enumerate(words):
        fresh = np.zeros_like(row)
        fresh[1:] = np.maximum(row[:-1] + np.where(item == word, MATCH, CHANGED), row[1:] + GAP)
        # Words of the item left out: the best earlier cell less a gap for each step.
        row = np.maximum(np.maximum.accumulate(np.maximum(fresh, 0) + steps) - steps, 0)
        if row.max() > best:
            best, end = float(row.max()), at + 1
    return best, end


def _joined(rows: pd.DataFrame) -> Iterator[tuple]:
    """((doc_id, text_id, item), start, words, item's words); passages of a
    document that overlap and are meant for the same item become one."""
    held = None
    rows = rows.sort_values(["text_id", "doc_id", "item", "start"])
    for *key, start, words, own in rows.itertuples(index=False, name=None):
        if held and held[0] == key and start <= held[1] + len(held[2]):
            more = words[held[1] + len(held[2]) - start :]
            held = key, held[1], np.concatenate([held[2], more]), own
            continue
        if held:
            yield held
        held = key, start, words, own
    if held:
        yield held


def _can_hold(own: list[int], words: list[int], min_score: float) -> bool:
    """Whether ``words`` have as many words and pairs of the item as a copy must have."""
    present = set(words)
    if sum(word in present for word in own) < min_score * len(own):
        return False
    near = {*zip(words, words[1:]), *zip(words, words[2:])}
    return sum(pair in near for pair in zip(own, own[1:])) >= _needed(len(own), min_score)


def _align(passages: DataFrame, min_score: float) -> DataFrame:
    """The best copy of the item in each passage, where there is one."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = []
            for (doc_id, _, item), start, words, own in _joined(batch):
                if not _can_hold(own.tolist(), words.tolist(), min_score):
                    continue
                score, end = alignment(own, words)
                if score >= min_score * len(own):
                    reach = len(own) + _added(len(own), min_score)
                    length = alignment(own[::-1], words[max(0, end - reach) : end][::-1])[1]
                    hits.append((doc_id, item, score / len(own), start + end - length, start + end))
            if hits:
                yield pd.DataFrame(hits)

    rows = passages.select("doc_id", "text_id", "item", "start", "words", "item_words")
    return rows.mapInPandas(align, "doc_id string, item long, score double, start_word long, end_word long")


def _search_block(docs: DataFrame, block: list[tuple], item_type: str, min_score: float) -> DataFrame | None:
    """Copies in ``docs`` of the items of ``block`` (item_id, text)."""
    spark, numbers, ids, items = docs.sparkSession, {}, [], []
    for item_id, text in block:
        words = _WORD.findall(text.lower())
        if words:
            ids.append(item_id)
            items.append(np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64))
    if not items:
        return None
    pairs = _item_pairs(items, len(numbers) + 1, min_score)
    seeds = rarest_seeds(pairs, _count_pairs(docs, _Search(numbers, pairs["pair"].to_numpy())))
    lengths = np.array([len(words) for words in items])[seeds["item"]]
    added = np.array([_added(len(words), min_score) for words in items])[seeds["item"]]
    seeds = seeds.assign(before=seeds["last"] + added, after=lengths + added - seeds["first"])
    passages = _seeded_passages(docs, _Search(numbers, seeds["pair"].to_numpy()), seeds)
    # Both tables are as small as the block of items.
    owners = spark.createDataFrame(seeds[["pair", "item"]].values.tolist(), "pair long, item long")
    rows = [(k, item_id, words.tolist()) for k, (item_id, words) in enumerate(zip(ids, items, strict=True))]
    texts = F.broadcast(spark.createDataFrame(rows, f"item long, item_id {item_type}, item_words array<long>"))
    found = _align(passages.join(F.broadcast(owners), "pair").join(texts, "item"), min_score)
    return found.join(texts.select("item", "item_id"), "item").drop("item")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row for each doc_id of ``docs`` (doc_id, text) and item_id of
    ``benchmark`` (item_id, text) copied there, with its best copy: ``score`` (1
    for an unchanged copy) and the copy's words from ``start_word`` up to
    ``end_word``.

    Words are compared in lower case, without punctuation.  Null texts and
    texts without words match nothing.  Rows that share a doc_id, or have none,
    are reported together, as are items that share an item_id.  Items are
    searched for in blocks of ``BLOCK_CHARS`` characters, two passes over the
    documents each (one counts pairs, one searches), so their number is free.
    """
    doc_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id string, item_id {item_type}, score double, start_word long, end_word long"
    found, block, size = docs.sparkSession.createDataFrame([], schema), [], 0

    def with_block(found: DataFrame) -> DataFrame:
        hits = _search_block(docs, block, item_type, min_score)
        return found if hits is None else found.unionByName(hits)

    for row in benchmark.filter("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            found, block, size = with_block(found), [], 0
    best = F.max(F.struct("score", (-F.col("start_word")).alias("back"), "start_word", "end_word")).alias("best")
    return (
        with_block(found)
        .groupBy(F.col("doc_id").cast(doc_type).alias("doc_id"), "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.score", "best.start_word", "best.end_word")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` in which no test item is found; all columns stay.
    Rows that share a doc_id share their fate; rows without one stay."""
    found = stored(find_benchmark_passages(docs, benchmark, min_score).select("doc_id").distinct(), "contaminated")
    return docs.join(found, docs["doc_id"] == found["doc_id"], "left_anti")
