"""Web pages as WARC archives, and their reassembly from segmented records.

Writing: a payload that several pages share is stored once, the other pages
revisit it.  Responses use chunked transfer framing; one that is longer than a
segment is cut into continuation records.  Records are compressed one by one, as
is usual.  Reading: continuation records are
grouped by the identifier of their first record, put in order of their segment
number, checked against the total length, and their chunks decoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.session import checkpoint, ensure_folder

#: Longest block of a record, and longest chunk of a response.
SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024

#: Date of every record; pages carry none of their own.
RECORD_DATE = "1970-01-01T00:00:00Z"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

#: What a revisit record says about the payload it leaves out.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Header fields that hold whole numbers here; archives from elsewhere may use their names for anything.
NUMBERS = ("warc-segment-number", "warc-segment-total-length", "x-page-id", "x-refers-to-page-id", "x-payload-length")
_WHOLE = re.compile("-?[0-9]{1,18}")

MANIFEST = "path string, records long"
RECORD = (
    "origin string, segment int, total long, page_id long, type string, refers_to long,"
    " digest string, payload_bytes long, block binary"
)


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    cuts = (payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(cut), cut) for cut in cuts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; ValueError if it is cut off or damaged."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size, at = int(body[at:line].split(b";")[0], 16), line + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("chunk is damaged")
        parts.append(body[at : at + size])
        at += size + 2


def _record(kind: str, identifier: str, fields: dict[str, object], block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{identifier}>", "WARC-Date": RECORD_DATE, **fields}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _address(url: str | None) -> str | None:
    return quote(url or "", safe=":/?#[]@!$&'()*+,;=%~") or None


def _page_records(page, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    payload = page.html or b""
    identifier = f"urn:uuid:{uuid.uuid4()}"
    fields = {
        "WARC-Target-URI": _address(page.url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "X-Page-ID": None if pd.isna(page.page_id) else int(page.page_id),
        "X-Payload-Length": len(payload),
    }
    if not pd.isna(page.refers_to):
        refers = {
            "WARC-Profile": SAME_PAYLOAD,
            "WARC-Refers-To-Target-URI": _address(page.refers_url),
            "WARC-Refers-To-Date": RECORD_DATE,
            "X-Refers-To-Page-ID": int(page.refers_to),
        }
        yield _record("revisit", identifier, fields | refers, b"")
        return
    block = _HTTP + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record("response", identifier, fields, block)
        return
    yield _record("response", identifier, fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        part = {"WARC-Segment-Origin-ID": f"<{identifier}>", "WARC-Segment-Number": number}
        if at + segment_bytes >= len(block):
            part["WARC-Segment-Total-Length"] = len(block)
        yield _record("continuation", f"urn:uuid:{uuid.uuid4()}", part, block[at : at + segment_bytes])


def write_archives(pages: DataFrame, folder: str, min_shared: int = 0, segment_bytes: int = SEGMENT_BYTES) -> str:
    """Write every row of ``pages`` (page_id, url, html) into WARC files in
    ``folder``, listed in its ``manifest`` (Parquet).

    Of the pages with equal payloads of at least ``min_shared`` bytes the one
    with the largest page_id is the response, the others revisit it; rows that
    repeat that page_id are responses too.  A null html is an empty payload.
    A page without page_id is a response, unless another page has its payload.
    """
    address = ensure_folder(pages.sparkSession, folder)
    html = F.encode(F.coalesce(F.col("html"), F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    digest = F.when(F.length("html") >= min_shared, F.sha1("html"))
    rows = rows.withColumn("digest", digest)
    keys = rows.filter("digest is not null").groupBy("digest")
    first = F.max(F.struct("page_id", F.col("url").alias("refers_url"))).alias("first")
    shared = checkpoint(keys.agg(first, F.count(F.lit(1)).alias("n")).filter("n > 1"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first.page_id"))
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"), "first.refers_url")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to, at = fs.FileSystem.from_uri(address)
        path, count = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
        with to.open_output_stream(f"{at}/{path}", compression=None, buffer_size=1 << 20) as out:
            for batch in batches:
                for page in batch.itertuples(index=False):
                    for record in _page_records(page, segment_bytes):
                        out.write(gzip.compress(record, 1))
                        count += 1
        yield pd.DataFrame({"path": [path], "records": [count]})

    rows.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return folder


def _parse(data) -> Iterator[tuple]:
    """The records of an open archive, as in ``RECORD``."""
    while version := data.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("no record begins here")
        head = {}
        while line := data.readline().strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = data.read(int(head["content-length"]))
        data.read(4)
        number = {k: int(head[k]) for k in NUMBERS if _WHOLE.fullmatch(head.get(k, ""))}
        yield (
            head.get("warc-segment-origin-id", head["warc-record-id"]),
            number.get("warc-segment-number"),
            number.get("warc-segment-total-length"),
            number.get("x-page-id"),
            head["warc-type"],
            number.get("x-refers-to-page-id"),
            head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            number.get("x-payload-length"),
            block,
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, one row each."""
    columns, address = [part.split()[0] for part in RECORD.split(",")], ensure_folder(spark, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(address)
        for path in (p for batch in batches for p in batch["path"]):
            held = []
            with store.open_input_file(f"{root}/{path}") as raw, gzip.open(raw) as data:
                for record in _parse(_Lines(data)):
                    held.append(record)
                    if len(held) == 500:
                        yield pd.DataFrame(held, columns=columns)
                        held = []
            if held:
                yield pd.DataFrame(held, columns=columns)

    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # With a stated number adaptive execution leaves a task for each archive.
    return shards.repartition(max(1, shards.count())).mapInPandas(read, RECORD)


class _Lines:
    """Reads lines and blocks from a file in large pieces."""

    def __init__(self, raw, piece: int = 1 << 20):
        self.raw, self.piece, self.held, self.at = raw, piece, b"", 0

    def _fill(self, size: int) -> bool:
        more = self.raw.read(max(size, self.piece))
        self.held, self.at = self.held[self.at :] + more, 0
        return bool(more)

    def readline(self) -> bytes:
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self._fill(0):
                end = len(self.held) - 1
                break
        line, self.at = self.held[self.at : end + 1], end + 1
        return line

    def read(self, size: int) -> bytes:
        while len(self.held) - self.at < size:
            if not self._fill(size):
                raise ValueError("archive is cut off")
        data, self.at = self.held[self.at : self.at + size], self.at + size
        return data


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def reassemble(records: DataFrame) -> DataFrame:
    """One row per page of ``records``: page_id, ``type``, ``refers_to``,
    ``payload_bytes``, ``digest`` and ``payload`` (null for a revisit, whose
    figures are those it was recorded with).

    Only segmented responses are shuffled.  A response whose segments are not
    complete, or whose payload differs from its digest, ends the job with an
    error.  Records of other types are left out.
    """
    out = "page_id long, type string, refers_to long, payload_bytes long, digest string, payload binary"
    columns = [part.split()[0] for part in out.split(", ")]

    def page(parts: list) -> tuple:
        first, block = parts[0], b"".join(p.block for p in parts)
        if first.type == "revisit":
            return first.page_id, first.type, first.refers_to, first.payload_bytes, first.digest, None
        if len(parts) > 1 or first.segment == 1:
            numbers = [int(p.segment) for p in parts]
            if numbers != list(range(1, len(parts) + 1)) or parts[-1].total != len(block):
                raise ValueError(f"segments of {first.origin} are not complete")
        payload = _payload(block)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if first.digest not in (None, digest):
            raise ValueError(f"payload of {first.origin} is damaged")
        return first.page_id, first.type, first.refers_to, len(payload), digest, payload

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list = []
        for batch in batches:
            done = []
            for record in batch.itertuples(index=False):
                if parts and record.origin != parts[0].origin:
                    done.append(page(parts))
                    parts = []
                parts.append(record)
            if done:
                yield pd.DataFrame(done, columns=columns)
        if parts:
            yield pd.DataFrame([page(parts)], columns=columns)

    used = records.filter(F.col("type").isin("response", "revisit", "continuation"))
    whole = used.filter("segment is null").mapInPandas(join, out)
    cut = used.filter("segment is not null").repartition("origin").sortWithinPartitions("origin", "segment")
    return whole.unionByName(cut.mapInPandas(join, out))
