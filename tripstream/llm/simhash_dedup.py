"""Near duplicates by SimHash fingerprints and anchor-point covering.

Two fingerprints that differ in at most three bits differ in at most one bit
in their lower or in their upper half.  For each half the anchors are the
words of the Hamming code of length 31, of which one lies within one bit of
every value (the covering radius).  Each fingerprint is copied to every anchor
within two bits, covering radius plus the half's threshold, so two linked
fingerprints always meet at an anchor, where they are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstream.llm.components import connected_components
from tripstream.session import checkpoint, stored

#: Words per shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 3
MAX_BITS = 3

HASH_SEED = 42

#: Length of the Hamming code whose words are the anchors of each half.
CODE_BITS = 31

#: Up to this size all pairs at an anchor are compared in one sweep.
SMALL_ANCHOR = 8


def fingerprint_of(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text: a bit is set if it is set in
    over half of the shingles' hashes.  A text without words gives zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest, seed, total = xxhash.xxh64_intdigest, HASH_SEED, len(words) - shingle_words + 1
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of each row."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint"))


def _anchor_masks() -> np.ndarray:
    """Row s: the changes of at most two bits that lead from a value with
    syndrome s to a code word; zero repeats where there are fewer."""
    masks = np.zeros((CODE_BITS + 1, (CODE_BITS + 1) // 2), np.int64)
    for s in range(1, CODE_BITS + 1):
        pairs = [1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, CODE_BITS + 1) if i < i ^ s]
        masks[s] = [1 << (s - 1), *pairs]
    return masks


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Per value the xor of the numbers, from 1, of its set bits."""
    out = np.zeros(values.shape, np.int64)
    for bit in range(CODE_BITS):
        out ^= np.where(values >> bit & 1, bit + 1, 0)
    return out


def anchors_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (row, anchor) for 64-bit ``values``, anchors of the two halves numbered apart."""
    masks, rows, anchors = _anchor_masks(), [], []
    for half in (0, 1):
        part = (values >> (32 * half)) & ((1 << CODE_BITS) - 1)
        syndromes = _syndromes(part)
        near = part[:, None] ^ masks[syndromes]
        wanted = np.ones(near.shape, bool)
        wanted[syndromes == 0, 1:] = False
        rows.append(np.nonzero(wanted)[0])
        anchors.append(near[wanted] | half << CODE_BITS)
    return np.concatenate(rows), np.concatenate(anchors)


def _spanning_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of one anchor reachable from each
    other, one fewer than there are members: each found member looks only for
    those not yet found, so a dense group is exhausted after a few looks."""
    while len(prints) > 1:
        queue = [(prints[0], ids[0])]
        prints, ids = prints[1:], ids[1:]
        while queue and len(prints):
            value, doc = queue.pop()
            near = np.bitwise_count(prints ^ value) <= max_bits
            if near.any():
                yield np.full(near.sum(), doc), ids[near]
                queue.extend(zip(prints[near], ids[near], strict=True))
                prints, ids = prints[~near], ids[~near]


def _whole_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows, sorted by anchor, cut only between anchors."""
    held: list[pd.DataFrame] = []
    for batch in (b for b in batches if len(b)):
        anchors = batch["anchor"].to_numpy()
        last = anchors == anchors[-1]
        if held and (not last.all() or held[0]["anchor"].iloc[0] != anchors[0]):
            yield pd.concat([*held, batch[~last]])
            held = []
        elif not last.all():
            yield batch[~last]
        held.append(batch[last])
    if held:
        yield pd.concat(held)


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links between the fingerprints of each anchor."""
    for batch in _whole_anchors(batches):
        anchors, ids = batch["anchor"].to_numpy(), batch["rep"].to_numpy()
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        sizes = np.diff(np.r_[starts, len(anchors)])
        small = np.repeat(sizes <= SMALL_ANCHOR, sizes)
        found = []
        for step in range(1, SMALL_ANCHOR):
            met = (anchors[step:] == anchors[:-step]) & small[step:]
            met &= np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits
            found.append((ids[:-step][met], ids[step:][met]))
        for k in np.flatnonzero(sizes > SMALL_ANCHOR):
            cut = slice(starts[k], starts[k] + sizes[k])
            found.extend(_spanning_links(prints[cut], ids[cut], max_bits))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its ``fingerprint`` (signed long) and
    ``component_id``, the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, itself included.

    Texts that are null or without words have fingerprint zero and are linked
    like any other.  Rows with equal fingerprints, repeated rows among them,
    share a component.  A row without doc_id gets the component of its
    fingerprint, null where no row of it has a doc_id.  Only distinct
    fingerprints are compared, so the size of a group of copies costs nothing.
    """
    return link_fingerprints(fingerprints(docs, shingle_words), max_bits)


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` (doc_id, fingerprint) with the ``component_id`` of each row."""
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover differences of at most 3 bits")
    rows = checkpoint(prints)
    distinct = checkpoint(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, anchor = anchors_of(batch["fingerprint"].to_numpy())
            yield pd.DataFrame({"anchor": anchor, **{c: batch[c].to_numpy()[row] for c in ("fingerprint", "rep")}})

    copies = distinct.filter("rep is not null").mapInPandas(spread, "anchor long, fingerprint long, rep long")
    met = copies.repartition("anchor").sortWithinPartitions("anchor")
    links = met.mapInPandas(lambda batches: _links(batches, max_bits), "a long, b long")
    roots = connected_components(links)
    joined = distinct.join(roots, F.col("rep") == F.col("node"), "left")
    components = checkpoint(joined.select("fingerprint", F.coalesce("root", "rep").alias("component_id")))
    return rows.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without those whose component holds a smaller
    doc_id; all columns stay.  Rows without doc_id stay."""
    groups = simhash_groups(docs, shingle_words, max_bits)
    dropped = stored(groups.filter("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
