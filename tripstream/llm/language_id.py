"""Language identification with interpolated Kneser-Ney character models.

Texts are read as lower-case letters with one space between words.  Spark counts
the character n-grams of each language over all training rows, and smooths the
counts of each language in a task of its own.  The model keeps all n-grams seen as
sorted numbers and beside them each language's smoothed log probability, so it
grows with the corpus.  The language with the lowest cross-entropy per character
wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.session import checkpoint

#: Longest n-gram.
ORDER = 4

#: Share taken from each seen n-gram for the unseen ones.
DISCOUNT = 0.75

#: Share of training texts whose cross-entropy lies below the rejection bound.
ACCEPTED_SHARE = 0.995

#: Prediction for a text without any letter.
UNDETERMINED = "und"

#: Longest piece of text turned into numbers at once.
PIECE = 1 << 14

#: N-grams that a task counts before it passes them on.
HELD_GRAMS = 1 << 21

#: Text within the Latin blocks is read with a plain pattern, other text with Unicode's
#: letters and the marks that belong to them.
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")
_NOT_LATIN_LETTERS = re.compile("[^A-Za-zªµºÀ-ÖØ-öø-\u024f]+")
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")


def _letters(text: str | None) -> str:
    """The text's lower-case words between single spaces; empty without a letter."""
    if _BEYOND_LATIN.search(text or ""):
        words = _NOT_LETTERS.sub(" ", text).strip().lower() if _LETTER.search(text) else ""
    else:
        words = _NOT_LATIN_LETTERS.sub(" ", text or "").strip().lower()
    return f" {words} " if words else ""


def _grams(text: str) -> np.ndarray:
    """The packed n-grams, 16 bits a character, that end at each character
    from the second on; those at the start are shorter."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) & np.uint64(0xFFFF)
    packed = chars.copy()
    for back in range(1, ORDER):
        packed[back:] |= chars[:-back] << np.uint64(16 * back) if back < len(chars) else np.uint64(0)
    return packed[1:]


def _parts(letters: str) -> Iterator[np.ndarray]:
    """The packed n-grams of a text, piece by piece."""
    for at in range(0, len(letters) - 1, PIECE):
        start = max(0, at + 1 - ORDER)
        yield _grams(letters[start : at + PIECE + 1])[at - start :]


def _summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once, with the sum of its counts."""
    kinds, place = np.unique(grams, return_inverse=True)
    return kinds, np.bincount(place, n, len(kinds)).astype(np.int64)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of n-grams by language."""
    read: dict[str, list[np.ndarray]] = {}
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    size = 0

    def add_up() -> None:
        for lang, parts in read.items():
            grams, n = np.unique(np.concatenate(parts), return_counts=True)
            known = sums.get(lang, (grams[:0], n[:0]))
            sums[lang] = _summed(np.append(known[0], grams), np.append(known[1], n))
        read.clear()

    def flush() -> Iterator[pd.DataFrame]:
        for lang, (grams, n) in sums.items():
            yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})
        sums.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            for part in _parts(_letters(text)):
                read.setdefault(lang, []).append(part)
                size += len(part)
                if size > HELD_GRAMS:
                    add_up()
                    size = 0
                    if sum(len(grams) for grams, _ in sums.values()) > HELD_GRAMS:
                        yield from flush()
    add_up()
    yield from flush()


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value beside each wanted key in sorted ``keys``, else 0."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def kneser_ney(wanted: np.ndarray, grams: np.ndarray, counts: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Interpolated Kneser-Ney probability of each wanted n-gram's last
    character after the others, from sorted distinct ``grams`` and their counts.

    Below the highest order a count is the number of different characters seen
    in front of the shorter n-gram.
    """
    if order == 0:
        return np.full(len(wanted), 1 / 0x10000)
    shorter = np.uint64((1 << 16 * (order - 1)) - 1)
    lower = kneser_ney(wanted & shorter, *np.unique(grams & shorter, return_counts=True), order - 1)
    contexts, place = np.unique(grams >> np.uint64(16), return_inverse=True)
    totals, kinds = np.bincount(place, counts), np.bincount(place)
    total = _lookup(contexts, totals, wanted >> np.uint64(16))
    kept = np.maximum(_lookup(grams, counts, wanted) - DISCOUNT, 0)
    rest = DISCOUNT * _lookup(contexts, kinds, wanted >> np.uint64(16)) * lower
    return np.where(total > 0, (kept + rest) / np.maximum(total, 1), lower)


@dataclass(frozen=True)
class LanguageModel:
    """``grams``: all n-grams seen, sorted; ``costs``: per n-gram and language the
    bits its last character takes, with a last row for n-grams never seen in any."""

    languages: list[str]
    grams: np.ndarray
    costs: np.ndarray

    def entropies(self, text: str | None) -> tuple[np.ndarray | None, int]:
        """Bits per character in each language, None without a letter; characters read."""
        letters = _letters(text)
        if not letters or not self.languages:
            return None, 0
        total = np.zeros(len(self.languages))
        for grams in _parts(letters):
            row = np.searchsorted(self.grams, grams)
            row[self.grams[np.minimum(row, len(self.grams) - 1)] != grams] = len(self.grams)
            total += self.costs[row].sum(axis=0)
        return total / (len(letters) - 1), len(letters) - 1


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` (text, lang) with a lang.

    The driver receives what scoring needs: each n-gram once, and per language one
    number for each of them.
    """
    spark = docs.sparkSession
    parts = docs.filter("lang is not null").select("lang", "text").mapInPandas(_counts, "lang string, gram long, n long")
    counts = checkpoint(parts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    grams = np.sort(counts.select("gram").distinct().toPandas()["gram"].to_numpy(np.int64).view(np.uint64))
    wanted = spark.sparkContext.broadcast(grams)

    def smooth(own: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(own["gram"].to_numpy().view(np.uint64))
        seen, n = own["gram"].to_numpy().view(np.uint64)[order], own["n"].to_numpy()[order]
        costs = -np.log2(kneser_ney(wanted.value, seen, n)).astype(np.float32)
        return pd.DataFrame({"lang": [own["lang"].iat[0]], "costs": [costs.tobytes()]})

    rows = sorted(counts.groupBy("lang").applyInPandas(smooth, "lang string, costs binary").collect())
    wanted.unpersist()
    costs = np.full((len(grams) + 1, len(rows)), 16, np.float32)
    for k, row in enumerate(rows):
        costs[:-1, k] = np.frombuffer(row["costs"], np.float32)
    return LanguageModel([row["lang"] for row in rows], grams, costs)


def identify_language(docs: DataFrame, trains: Column) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): ``lang_pred``, ``score`` (0 to
    1), ``entropy`` (bits per character) and ``rejected``.

    Models are learned from the rows for which ``trains`` holds and lang is
    not null.  ``lang_pred`` is the learned language with the lowest entropy,
    the alphabetically first of equal ones; ``und`` for a text that is null or
    has no letter, and for every text when nothing was learned.  A text is
    rejected when its entropy lies above that of ``ACCEPTED_SHARE`` of the
    training texts with the same prediction, or when it is ``und``.  Repeated
    rows count each time.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(docs.filter(trains)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                bits, chars = model.value.entropies(text)
                if bits is None:
                    found.append((UNDETERMINED, 0.0, None))
                    continue
                best = int(bits.argmin())
                odds = np.exp2((bits[best] - bits) * chars / ORDER)
                found.append((model.value.languages[best], 1 / odds.sum(), bits[best]))
            rest = pd.DataFrame(found, columns=["lang_pred", "score", "entropy"], index=batch.index)
            yield pd.concat([batch[["doc_id", "trains"]], rest], axis=1)

    rows = docs.select("doc_id", F.coalesce(trains, F.lit(False)).alias("trains"), "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInPandas(score, f"doc_id {doc_id}, trains boolean, lang_pred string, score double, entropy double")
    scored = checkpoint(scored)
    bound = F.percentile_approx("entropy", ACCEPTED_SHARE, 10_000).alias("bound")
    bounds = scored.filter("trains and entropy is not null").groupBy("lang_pred").agg(bound)
    judged = scored.join(F.broadcast(bounds), "lang_pred", "left")  # one row a language
    rejected = F.coalesce(F.col("entropy") > F.col("bound"), F.col("entropy").isNull())
    return judged.select("doc_id", "lang_pred", "score", "entropy", rejected.alias("rejected"))
