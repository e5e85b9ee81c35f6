"""Token records and web archives: exact round trips, damage is noticed."""

from __future__ import annotations

import gzip
import os

import numpy as np
import pytest

from made_up import ODD_TEXTS, documents, prose, with_odd_rows
from plain import archived
from tripstream.llm.token_records import frame, load_tokenizer, read_token_records, unframe, write_token_records
from tripstream.llm.web_archive import chunked, read_records, reassemble, unchunked, write_archives

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = [*ODD_TEXTS, " two  spaces   three ", "don't, X9,. 'll we'll! ...", "<|endoftext|>", " a  b\r\n c", prose(1, 3000)]


def test_records_hold_the_ids_of_whole_texts(spark, scratch):
    rows = read_token_records(spark, write_token_records(documents(spark, TEXTS), f"{scratch}/t", TOKENIZER)).collect()
    tokenizer, start = load_tokenizer(TOKENIZER), 0
    for row, text in zip(sorted(rows, key=lambda r: r["doc_id"]), TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["start"] == start
        start += len(ids)


def test_records_take_odd_and_missing_rows(spark, scratch):
    docs = with_odd_rows(documents(spark, ["a", "b", "c", "d"]))
    rows = read_token_records(spark, write_token_records(docs, f"{scratch}/odd", TOKENIZER)).collect()
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: r["start"])] == [None, 0, 1, 2, 3, 3]
    assert read_token_records(spark, write_token_records(docs.limit(0), f"{scratch}/none", TOKENIZER)).count() == 0


def test_special_names_are_tokens_on_request(spark, scratch):
    texts = ["a <|endoftext|> b", "x<|endoftext|>  <|endoftext|>"]
    for special in (False, True):
        folder = write_token_records(documents(spark, texts), f"{scratch}/{special}", TOKENIZER, special_names=special)
        tokenizer = load_tokenizer(TOKENIZER, special)
        for row in read_token_records(spark, folder).collect():
            ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
            assert np.frombuffer(row["ids"], "<u4").tolist() == [*ids, 0]
            assert (50256 in ids) == special


def test_damaged_record_is_noticed():
    record = frame(b"some ids")
    assert unframe(record) == b"some ids"
    for at in (0, 9, 14, len(record) - 1):
        with pytest.raises(ValueError):
            unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])


def _pages(spark, htmls):
    return spark.createDataFrame(
        [(k, f"http://example.org/{k} é", html, "x") for k, html in enumerate(htmls)],
        "page_id long, url string, html string, digest string",
    )


def test_archives_give_back_every_payload(spark, scratch):
    htmls = [*ODD_TEXTS, "<p>same</p>", "<p>same</p>", "<p>same</p>", "\r\n\r\nWARC/1.1\r\n", prose(3, 9000)]
    rows = reassemble(read_records(spark, write_archives(_pages(spark, htmls), f"{scratch}/w", segment_bytes=1000)))
    found = {r["page_id"]: r for r in rows.collect()}
    want = archived(list(enumerate(htmls)))
    assert {k: (r["payload_bytes"], r["digest"], r["type"], r["refers_to"]) for k, r in found.items()} == want
    assert all(r["payload"] == (htmls[k] or "").encode() for k, r in found.items() if r["type"] == "response")


def test_archives_from_elsewhere_are_read(spark, scratch):
    """Headers of the same names may hold anything there."""
    folder = write_archives(_pages(spark, ["<p>a</p>", "<p>b</p>"]), f"{scratch}/w")
    for name in (name for name in os.listdir(folder) if name.endswith(".warc.gz")):
        with gzip.open(f"{folder}/{name}") as archive:
            data = archive.read().replace(b"X-Page-ID: 0", b"X-Crawler: abc\r\nX-Page-ID: page 0")
        with gzip.open(f"{folder}/{name}", "wb") as archive:
            archive.write(data)
    pages = [r["page_id"] for r in reassemble(read_records(spark, folder)).collect()]
    assert sorted(pages, key=str) == [1, None]


def test_missing_segment_is_noticed(spark, scratch):
    records = read_records(spark, write_archives(_pages(spark, [prose(4, 900)]), f"{scratch}/w", segment_bytes=1000))
    with pytest.raises(Exception, match="not complete"):
        reassemble(records.filter("segment != 2")).collect()


def test_archives_take_odd_and_missing_rows(spark, scratch):
    pages = _pages(spark, ["a", "b"])
    odd = pages.unionByName(pages).unionByName(pages.selectExpr(*(f"cast(null AS {t}) AS {c}" for c, t in pages.dtypes)))
    rows = reassemble(read_records(spark, write_archives(odd, f"{scratch}/odd"))).collect()
    assert len(rows) == 6 and {r["type"] for r in rows if r["page_id"] is not None} == {"response"}
    assert reassemble(read_records(spark, write_archives(pages.limit(0), f"{scratch}/none"))).count() == 0


def test_chunks_round_trip():
    for payload in (b"", b"a", b"\r\n0\r\n\r\n", b"ab" * 20_000):
        assert unchunked(chunked(payload)) == payload
    with pytest.raises(ValueError):
        unchunked(chunked(b"some payload")[:-9])
