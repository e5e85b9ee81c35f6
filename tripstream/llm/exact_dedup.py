"""Exact duplicates by two-pass Bloom filtering.

The first pass sets bits for every text digest in two filters: bits hit once,
and bits hit again.  A digest that occurs twice has all its bits in the second
filter, so a digest missing there is certainly single: those rows pass straight
through.  Only the possibly repeated rows are shuffled and grouped exactly.

A filter has up to ``max_filter_bytes``.  Where the rows need more, the digests are
cut into ranges, each with a filter of its own, so filters never fill up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.session import checkpoint

#: Bits set per digest, each taken from its own 8 bytes of the digest.
HASHES = 3

#: Filter bits per row, before rounding up to a power of two.
BITS_PER_ROW = 16

#: Bytes of a filter part, the unit in which filters are merged.
PART_BYTES = 1 << 13


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of white space as one space; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


def _bits(digests: pd.Series, n_bits: int) -> np.ndarray:
    """Bit positions of each digest, one row per digest."""
    words = np.frombuffer(b"".join(digests), "<u8").reshape(len(digests), 4)
    return words[:, :HASHES] & np.uint64(n_bits - 1)


def _put(bits: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bits, positions >> np.uint64(3), np.uint8(1) << (positions & np.uint64(7)).astype(np.uint8))


def _has(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bits[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8)) & 1 == 1


def repeat_filter(digests: DataFrame, max_filter_bytes: int = 1 << 27) -> tuple[np.ndarray, int]:
    """The filter of bits that at least two rows of ``digests`` (column
    ``digest``) set, and its size in bits."""
    wanted = max(1 << 16, BITS_PER_ROW * digests.count())
    n_bits = min(1 << (wanted - 1).bit_length(), max_filter_bytes * 8)
    size = n_bits // 8

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            positions, counts = np.unique(_bits(batch["digest"], n_bits), return_counts=True)
            _put(again, positions[(counts > 1) | _has(once, positions)])
            _put(once, positions)
        for part in np.flatnonzero(once.reshape(-1, PART_BYTES).any(axis=1)):
            cut = slice(part * PART_BYTES, (part + 1) * PART_BYTES)
            packed = [[zlib.compress(bits[cut].tobytes(), 1)] for bits in (once, again)]
            yield pd.DataFrame({"part": [part], "once": packed[0], "again": packed[1]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, *packed in batch.itertuples(index=False):
                once, again = (np.frombuffer(zlib.decompress(x), np.uint8) for x in packed)
                if part in parts:
                    had_once, had_again = parts[part]
                    once, again = once | had_once, again | had_again | (once & had_once)
                parts[part] = once, again
        for part, (_, again) in parts.items():
            if again.any():
                yield pd.DataFrame({"part": [part], "again": [again.tobytes()]})

    filled = digests.select("digest").mapInPandas(fill, "part long, once binary, again binary")
    merged = filled.repartition("part").mapInPandas(merge, "part long, again binary")
    bits = np.zeros(size, np.uint8)
    for row in merged.collect():
        bits[row["part"] * PART_BYTES : (row["part"] + 1) * PART_BYTES] = np.frombuffer(row["again"], np.uint8)
    return bits, n_bits


def exact_duplicates(docs: DataFrame, max_filter_bytes: int = 1 << 27) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``keep_id``, the smallest doc_id
    with an equal text, ``group_size``, ``kept`` and the text's ``digest``.

    Texts are equal when they are identical after :func:`text_digest`'s
    handling of white space; a null text equals an empty one.  Rows that share
    the smallest doc_id of their group are all kept.  A row without doc_id is
    kept only where its whole group has none.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = checkpoint(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    ranges = max(1, -(-BITS_PER_ROW * rows.count() // (max_filter_bytes * 8)))

    def mark(part: DataFrame) -> DataFrame:
        bits, n_bits = repeat_filter(part, max_filter_bytes)
        shared = spark.sparkContext.broadcast(bits)

        @F.pandas_udf("boolean")
        def may_repeat(digest: pd.Series) -> pd.Series:
            return pd.Series(_has(shared.value, _bits(digest, n_bits)).all(axis=1))

        return part.withColumn("may_repeat", may_repeat("digest"))

    # The last four bytes of a digest choose its range; the filters use the ones before.
    place = F.conv(F.hex(F.substring("digest", 29, 4)), 16, 10).cast("long") % ranges
    marked = mark(rows.filter(place == 0) if ranges > 1 else rows)
    for k in range(1, ranges):
        marked = marked.unionByName(mark(rows.filter(place == k)))
    single = marked.filter(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    again = marked.filter("may_repeat").select("doc_id", "digest")
    # Kept on its own, so that the join below can split the rows of one very common text.
    groups = checkpoint(
        again.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    repeated = again.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return single.unionByName(repeated).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
