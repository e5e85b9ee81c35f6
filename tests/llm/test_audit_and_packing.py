"""Source audit against a plain version, packed sequences against the tokenizer."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from made_up import ODD_TEXTS, documents, prose, with_odd_rows
from plain import UPPER_TO_LOWER
from tripstream.llm import sequence_packing, source_divergence
from tripstream.llm.queries import packed_sequences, source_divergences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def audited(rows, least_docs=30, top_terms=50):
    """The source audit of (text, lang, source) rows, term by term."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, held in docs.items():
        kept = [term for term, n in held.items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own = {source: counts for (of, source), counts in groups.items() if of == lang}
        share, usual = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(share[s][t] - usual[t], t) for t in kept if own[s][t] and share[s][t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda f: (-f[0], f[1].encode()))[: None if part == "pair" else top_terms]
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_source_audit_of_whole_tables(spark, small, odd):
    for base in (small, odd):
        docs = spark.read.parquet(f"{base}/documents.parquet").select("text", "lang", "source")
        assert sorted(map(tuple, source_divergences(spark, base).collect())) == audited(map(tuple, docs.collect()))


def test_source_audit_over_many_cells(spark, monkeypatch):
    """Blocks of one source or a few terms give what one cell gives."""
    texts = [prose(k, 60) for k in range(60)] + ODD_TEXTS
    docs = with_odd_rows(documents(spark, texts))
    want = audited(map(tuple, docs.select("text", "lang", "source").collect()), 3, 5)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 1)
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 40)
    assert sorted(map(tuple, source_divergence.audit_sources(docs, 3, 5).collect())) == want
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def test_sources_without_common_terms_do_not_differ(spark):
    rows = source_divergence.audit_sources(documents(spark, ["a b", "c", None, "d"])).collect()
    assert {r["part"] for r in rows} <= {"pair"} and {r["value"] for r in rows} <= {0}


TEXTS = [
    *ODD_TEXTS,
    "<|endoftext|> a<|endoftext|>b",
    "don't, X9,. 'll we'll! The.Next x_y a1b2",
    "café Σας ΣΑΣ İi Straße ÀÉ,\n ﬁn µm ªº",
    " a  b\r\n c d\x1ce\x85f",
]


def test_pieces_hold_the_ids_of_whole_texts(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = sequence_packing.pack_documents(documents(spark, TEXTS), TOKENIZER, capacity=512).collect()
    for k, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == ids
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 512))
        assert all(r["length"] == 512 for r in pieces[:-1])


def _sequences(rows):
    """The total length of each sequence, after a look for gaps and overlaps."""
    found = defaultdict(list)
    for r in rows:
        found[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in found.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
    return [sum(length for _, length in places) for places in found.values()]


@pytest.mark.parametrize("task_pieces", [100_000, 25])
def test_sequences_are_few_and_have_no_gaps(spark, monkeypatch, task_pieces):
    """Also when some dozen tasks pack a few pieces each and merge what is left."""
    monkeypatch.setattr(sequence_packing, "TASK_PIECES", task_pieces)
    docs = documents(spark, [prose(k, 1 + k * k % 211) for k in range(500)])
    filled = _sequences(sequence_packing.pack_documents(docs, TOKENIZER, capacity=1024).collect())
    assert max(filled) <= 1024
    assert len(filled) <= 1.03 * sum(filled) / 1024 + 1


def test_half_empty_sequences_of_all_tasks_meet(spark):
    bins = spark.range(100).selectExpr("id AS bin", "cast(10 AS long) AS length", "id AS task")
    places = sequence_packing.merge_bins(bins, 100, 100)
    filled = Counter(into for into, _ in places.values())
    assert len(places) >= 88 and max(filled.values()) == 9
    assert all(offset % 10 == 0 and 0 < offset < 100 for _, offset in places.values())
    assert len(set(places.values())) == len(places) and not set(places) & set(filled)


def test_packing_takes_odd_and_missing_rows(spark):
    docs = with_odd_rows(documents(spark, ["a", "b", "c", "d"]))
    rows = sequence_packing.pack_documents(docs, TOKENIZER).collect()
    assert len(rows) == 6 and len(_sequences(rows)) == 1
    assert sequence_packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_packed_table_has_every_document(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = packed_sequences(spark, odd)
    assert rows.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert rows.filter("piece = 0").count() == docs.count()
    _sequences(rows.collect())
