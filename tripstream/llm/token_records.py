"""Token ids as length-delimited binary records with an offset index.

A shard ``<name>.tokens`` is a row of records:

    length of the data       8 bytes, little-endian
    checksum of those bytes  4 bytes
    data                     token ids, little-endian, 2 or 4 bytes each
    checksum of the data     4 bytes

A checksum is the CRC-32 of the bytes, masked (rotated by 15 bits plus a
constant) so that a checksum over data holding checksums stays sound.  Beside
each shard ``<name>.index`` has one fixed-size entry per record (``INDEX``), so
that readers can fetch records in any order.  Shards follow each other in
ascending doc_id order; ``manifest`` (Parquet) lists those that are complete,
so files left by a failed task attempt are never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstream.session import ensure_folder

#: Id that ends each document.
END_ID = 0

#: An index entry; the doc_id of a row that has none is the smallest long.
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])
NO_ID = np.iinfo(np.int64).min

MASK_DELTA = 0xA282EAD8

#: Words remembered by a Python worker; their encodings take some 100 bytes each.
MAX_WORDS = 1_000_000

#: Letters, then an ASCII character that is none, and the rest.
LETTERS_AND_TAIL = re.compile(r"([^\W\d_]+)([\0-@\[-`{-\x7f].*)", re.DOTALL)

#: Short words of Latin letters.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]{1,64}")

#: The characters by which byte-level vocabularies write the bytes 0 to 255:
#: visible Latin-1 characters as themselves, the others from 256 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_CHARS = "".join(chr(b if b in _VISIBLE else 256 + _HIDDEN.index(b)) for b in range(256))

SPACE_AFTER_SPACE = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S) ")

MANIFEST = "shard long, path string, records long, tokens long, id_bytes int"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def unframe(record: bytes) -> bytes:
    """The data of one record; ValueError if a length or checksum is wrong."""
    size, crc = struct.unpack_from("<QI", record)
    if crc != masked_crc(record[:8]) or len(record) != size + 16:
        raise ValueError("record length is damaged")
    data = record[12:-4]
    if struct.unpack("<I", record[-4:])[0] != masked_crc(data):
        raise ValueError("record data is damaged")
    return data


class WordEncoder(dict):
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins a space to the text before it, so a text can
    be cut in front of each space that follows a visible character, and the
    ids of its pieces joined.  Keys are the pieces without that space.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self.tokenizer, self.model, self.id_type = tokenizer, tokenizer.model, id_type
        self.code = np.dtype(id_type).char
        self.tails: dict[str, bytes] = {}

    def _ids(self, piece: str) -> bytes:
        ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def _tail(self, tail: str) -> bytes:
        ids = self.tails.get(tail)
        if ids is None:
            ids = self._ids(tail)
            if len(tail) <= 64:
                self.tails[tail] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        # Letters and what follows them are encoded apart in any case.
        parts = LETTERS_AND_TAIL.fullmatch(word)
        if parts and parts[1].isalpha():
            seen = parts[1] in self
            ids = self[parts[1]] + self._tail(parts[2])
            # Most words that are new here never come again.
            if seen and len(word) <= 64:
                self[word] = ids
            return ids
        if LATIN.fullmatch(word):
            # The tokenizer keeps a space and letters together, so its model can take them at once.
            letters = (" " + word).encode().decode("latin-1").translate(BYTE_CHARS)
            numbers = [token.id for token in self.model.tokenize(letters)]
            ids = struct.pack(f"<{len(numbers)}{self.code}", *numbers)
        else:
            ids = self._ids(" " + word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) + len(self.tails) > MAX_WORDS:
            self.clear()
            self.tails.clear()
        # Nearly all texts have single spaces only, which a plain split cuts faster.
        odd = text[:1] == " " or SPACE_AFTER_SPACE.search(text)
        first, *words = CUT.split(text) if odd else text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def load_tokenizer(path: str, special_names: bool = False) -> Tokenizer:
    """A tokenizer that takes the names of special tokens in a text as ordinary
    text or, with ``special_names``, as those tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special_names
    return tokenizer


@lru_cache(maxsize=1)
def load_encoder(path: str, special_names: bool) -> WordEncoder:
    """The encoder of a Python worker.  Spark reuses its workers, so words that
    one task has encoded are known to the next."""
    tokenizer = load_tokenizer(path, special_names)
    return WordEncoder(tokenizer, "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, special_names: bool = False
) -> str:
    """Encode every text of ``docs`` (doc_id, text), end it with ``end_id`` and
    write the shards, their indexes and the manifest into ``folder``.

    A null or empty text is a record of the end id alone.  Rows without doc_id
    come first; rows that share one follow each other in any order.  An empty
    table gives an empty manifest.  ``tokenizer_path`` must exist on every
    executor.  A text that holds the name of a special token can't smuggle it in,
    unless ``special_names`` allows that.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    address = ensure_folder(docs.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(tokenizer_path, special_names)
        end = np.array([end_id], encoder.id_type).tobytes()
        shard = TaskContext.get().partitionId()
        path, index, offset = f"{shard:06d}-{uuid.uuid4().hex}", [], 0
        to, at = fs.FileSystem.from_uri(address)
        with to.open_output_stream(f"{at}/{path}.tokens") as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    data = encoder.encode(text or "") + end
                    index.append((doc_id, offset, len(data) // len(end)))
                    offset += out.write(frame(data))
        entries = np.array(index, INDEX)
        with to.open_output_stream(f"{at}/{path}.index") as out:
            out.write(entries.tobytes())
        yield pd.DataFrame([(shard, path, len(entries), entries["n_tokens"].sum(), len(end))])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return folder


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per record of ``folder`` its doc_id, ``start`` (ids in all records before
    it) and ``ids`` (little-endian, 4 bytes each), with checksums verified."""

    address = ensure_folder(spark, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(address)
        for batch in batches:
            for shard in batch.itertuples():
                with store.open_input_stream(f"{root}/{shard.path}.index") as data:
                    entries = np.frombuffer(data.read(), INDEX)
                starts = shard.start + np.cumsum(entries["n_tokens"]) - entries["n_tokens"]
                with store.open_input_stream(f"{root}/{shard.path}.tokens") as data:
                    for at in range(0, len(entries), 1000):
                        part = entries[at : at + 1000]
                        ids = [unframe(data.read(n * shard.id_bytes + 16)) for n in part["n_tokens"].tolist()]
                        if shard.id_bytes == 2:
                            ids = [np.frombuffer(x, "<u2").astype("<u4").tobytes() for x in ids]
                        yield pd.DataFrame({"doc_id": part["doc_id"], "start": starts[at : at + 1000], "ids": ids})

    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per shard, so the running total over all of them is small.
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.withColumn("start", F.coalesce(before, F.lit(0)))
    # With a stated number adaptive execution leaves a task for each shard.
    records = placed.repartition(max(1, shards.count())).mapInPandas(read, "doc_id long, start long, ids binary")
    return records.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
