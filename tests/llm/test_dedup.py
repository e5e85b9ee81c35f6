"""Exact and near duplicates against plain versions, also with tiny filters,
chains of links, repeated rows and rows without any value."""

from __future__ import annotations

import random

import numpy as np
import pytest

from made_up import CLASHING, ODD_TEXTS, documents, prose, with_odd_rows
from plain import equal_texts, fingerprint, linked
from tripstream.llm.exact_dedup import exact_duplicates
from tripstream.llm.simhash_dedup import drop_near_duplicates, link_fingerprints, simhash_groups

TEXTS = [*ODD_TEXTS, *(prose(k // 3, 40) for k in range(60)), "a  b", "a\tb", "a b", "A b", *["same"] * 50]


@pytest.mark.parametrize("filter_bytes", [1 << 13, 1 << 27])
def test_exact_duplicates_match_plain_grouping(spark, filter_bytes):
    found = exact_duplicates(documents(spark, TEXTS), filter_bytes).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["digest"].hex()) for r in found} == equal_texts(
        list(enumerate(TEXTS))
    )
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)


def test_exact_duplicates_over_several_ranges_of_digests(spark):
    """More rows than one small filter serves."""
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('text ', id % 9000) AS text")
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_duplicates(docs, 1 << 13).collect()}
    assert found == {k: (k % 9000, 1 + (k % 9000 < 3000)) for k in range(12_000)}


def test_exact_duplicates_keep_repeated_and_empty_rows(spark):
    rows = exact_duplicates(with_odd_rows(documents(spark, ["one", "two", "three", "four"]))).collect()
    assert len(rows) == 6
    assert [r["group_size"] for r in rows if r["doc_id"] == 3] == [2, 2]
    assert all(r["kept"] for r in rows)
    assert exact_duplicates(documents(spark, TEXTS[:1]).limit(0)).count() == 0


def test_fingerprints_match_plain_version(spark):
    found = {r["doc_id"]: r for r in simhash_groups(documents(spark, TEXTS)).collect()}
    prints = {k: fingerprint(text) for k, text in enumerate(TEXTS)}
    assert {k: r["fingerprint"] % (1 << 64) for k, r in found.items()} == prints
    assert {k: r["component_id"] for k, r in found.items()} == linked(prints)


def test_links_match_comparison_of_all_pairs(spark):
    pick, values = random.Random(1), []
    for _ in range(60):  # chains in which neighbours differ by 0 to 5 bits
        value = pick.getrandbits(64)
        for _ in range(pick.choice([1, 2, 5, 30])):
            values.append(value)
            for bit in pick.sample(range(64), pick.randrange(6)):
                value ^= 1 << bit
    pick.shuffle(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    found = link_fingerprints(spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == linked(dict(enumerate(values)))


def test_near_duplicates_leave_one_document_with_all_columns(spark):
    docs = with_odd_rows(documents(spark, ["first text here", "x y z", "x y z", "other words", "x  y z"]))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and set(CLASHING) <= set(kept.columns)
    assert sorted(r["doc_id"] for r in kept.filter("doc_id >= 0").collect()) == [0, 1, 3, 3]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
