"""Documents packed into training sequences of a fixed length.

Packing is hierarchical.  Every task packs its own pieces best-fit, largest
first, into sequences.  Nearly full ones are final.  Of the others at most one a
task is half empty; all the rest are too full for each other.  So the next round
merges only the half-empty ones of several tasks, as items, best-fit into each
other and into the others' room, and so on up a tree until one is left.

A merge moves a whole sequence behind another.  There are fewer merges than first
tasks, and a task passes on a bounded number of sequences, however many it has.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstream.llm.token_records import BYTE_CHARS
from tripstream.session import checkpoint, run_dir

#: Tokens in a sequence.
CAPACITY = 4096

#: Id that ends each document.
END_ID = 1

#: A sequence with this share of its tokens is not merged any more.
NEARLY_FULL = 0.999

#: About so many pieces are packed by one task; fewer would leave more gaps.
TASK_PIECES = 100_000

#: Tasks whose sequences are merged by one task of the next round.
FAN_IN = 16

#: Bits of a sequence's number below that of the task that began it.
TASK_BITS = 40

#: Pieces of text remembered by a Python worker.
MAX_PIECES = 1_000_000

#: Rows handed on at once.
BATCH_ROWS = 2000

_LATIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([^A-Za-z'\u0080-\U0010ffff]*)")


class PieceEncoder(dict):
    """Encodes texts with a tokenizer that drops white space, so that a text can
    be cut at its spaces; what stands between them is encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def _word(self, letters: str) -> list[int]:
        """The ids of Latin letters, which the tokenizer lower-cases and keeps together."""
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_CHARS)
        return [token.id for token in self.model.tokenize(letters)]

    def __missing__(self, piece: str) -> bytes:
        parts = _LATIN.fullmatch(piece) if len(piece) <= 64 else None
        if parts and parts[2]:
            word, tail = parts.groups()
            seen = word in self
            ids = self[word] + self[tail]
            # Most words that are new here never come again.
            if seen:
                self[piece] = ids
            return ids
        numbers = self._word(piece) if parts else self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = struct.pack(f"<{len(numbers)}I", *numbers)
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each, little-endian."""
        if len(self) > MAX_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def load_encoder(path: str) -> PieceEncoder:
    """The encoder of a Python worker, which Spark reuses for further tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path)


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every row of ``docs`` (doc_id, text): their number ``piece``
    from 0, ``start`` (ids of the document before it), ``length``, the ``ids``
    (four bytes each, little-endian) and their CRC-32.  Only documents longer than
    ``capacity`` have more than one piece."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, piece int, start long, length long, ids binary, ids_crc32 long"
    names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = load_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        rows = []
        for batch in batches:
            for row, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), capacity * 4)):
                    part = ids[at : at + capacity * 4]
                    rows.append((row, k, at // 4, len(part) // 4, part, zlib.crc32(part)))
                if len(rows) >= BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", "text").mapInPandas(cut, schema)


class OpenBins:
    """Bins that still have room, by the room they have."""

    def __init__(self, capacity: int):
        self.capacity, self.rooms = capacity, 0
        self.bins: dict[int, list[int]] = {}

    def put(self, room: int, bin_id: int) -> None:
        if room:
            self.bins.setdefault(room, []).append(bin_id)
            self.rooms |= 1 << room

    def fit(self, length: int) -> tuple[int, int] | None:
        """Take ``length`` from the bin with the least sufficient room: its id and
        the place there; None if no bin has enough."""
        enough = self.rooms >> length
        if not enough:
            return None
        room = length + (enough & -enough).bit_length() - 1
        bin_id = self.bins[room].pop()
        if not self.bins[room]:
            self.rooms ^= 1 << room
        self.put(room - length, bin_id)
        return bin_id, self.capacity - room


def _pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Each ``row`` of ``pieces`` (row, length) with its ``bin`` and ``offset``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, new = OpenBins(capacity), TaskContext.get().partitionId() << TASK_BITS
        for batch in batches:
            found = []
            for length in batch["length"].tolist():
                place = bins.fit(length)
                if place is None:
                    place, new = (new, 0), new + 1
                    bins.put(capacity - length, place[0])
                found.append(place)
            yield batch.assign(bin=[b for b, _ in found], offset=[o for _, o in found])

    tasks = max(1, -(-pieces.count() // TASK_PIECES))
    # Dealt out by row, so that every task has pieces of all lengths to fill gaps with.
    dealt = pieces.repartition(tasks, "row").sortWithinPartitions(F.desc("length"), "row")
    return dealt.mapInPandas(pack, "row long, length long, bin long, offset long")


def _merge(bins: pd.DataFrame, capacity: int, last: bool) -> pd.DataFrame:
    """Merge the bins (bin, length) of one task: a row with ``into`` and ``offset``
    for each bin put behind another, and one without for each passed on, none if
    this is the ``last`` merge."""
    open_bins, moved, length = OpenBins(capacity), [], {}
    for bin_id, filled in bins.sort_values(["length", "bin"], ascending=[False, True])[["bin", "length"]].itertuples(index=False):
        place = open_bins.fit(filled)
        if place:
            moved.append((bin_id, filled, *place))
            length[place[0]] = place[1] + filled
        else:
            open_bins.put(capacity - filled, bin_id)
            length[bin_id] = filled
    kept = pd.DataFrame(length.items(), columns=["bin", "length"])
    # A later task has at most FAN_IN bins that still fit into others.
    kept = kept.groupby("length").head(0 if last else FAN_IN).assign(into=None, offset=None)
    return pd.concat([pd.DataFrame(moved, columns=kept.columns), kept]).astype({"into": "Int64", "offset": "Int64"})


def merge_bins(bins: DataFrame, tasks: int, capacity: int) -> dict[int, tuple[int, int]]:
    """Merge ``bins`` (bin, length, task) up a tree: for each bin put behind
    another the id of the one it ends up in, and its place there.

    At most one bin a task is half empty, so this has fewer entries than tasks.
    """
    moves: list[tuple[int, int, int]] = []
    bins = bins.filter(F.col("length") < int(capacity * NEARLY_FULL))
    fullest = F.row_number().over(Window.partitionBy("task", "length").orderBy("bin"))
    bins = bins.withColumn("same", fullest).filter(F.col("same") <= FAN_IN).drop("same")
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        last = tasks == 1

        def merge(part: pd.DataFrame) -> pd.DataFrame:
            return _merge(part, capacity, last).assign(task=part["task"].iat[0])

        joined = bins.withColumn("task", F.floor(F.col("task") / FAN_IN))
        schema = "bin long, length long, into long, offset long, task long"
        merged = checkpoint(joined.groupBy("task").applyInPandas(merge, schema))
        moves += [tuple(row) for row in merged.filter("into is not null").select("bin", "into", "offset").collect()]
        bins = merged.filter("into is null").select("bin", "length", "task")
    places: dict[int, tuple[int, int]] = {}
    for bin_id, into, offset in reversed(moves):
        last, before = places.get(into, (into, 0))
        places[bin_id] = last, before + offset
    return places


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Pack the token ids of all rows of ``docs`` (doc_id, text) into sequences of
    at most ``capacity`` ids: the pieces of ``cut_documents`` with their
    ``sequence_id`` and ``offset`` there.  The pieces of a sequence follow each
    other without gaps.

    A null or empty text is its end id alone.  Repeated rows are packed each time.
    An empty table gives no rows.  ``tokenizer_path`` must exist on every executor.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "pieces")
    cut = cut_documents(docs, tokenizer_path, end_id, capacity).withColumn("row", F.monotonically_increasing_id())
    cut.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.schema(cut.schema).parquet(folder)
    placed = checkpoint(_pack(pieces.select("row", "length"), capacity))
    task = F.shiftright("bin", TASK_BITS)
    bins = placed.groupBy("bin").agg(F.sum("length").alias("length")).withColumn("task", task)
    tasks = (placed.agg(F.max(task)).first()[0] or 0) + 1
    moved = [(bin_id, *place) for bin_id, place in merge_bins(bins, tasks, capacity).items()]
    moves = F.broadcast(spark.createDataFrame(moved, "bin long, into long, before long"))  # fewer rows than tasks
    places = placed.join(moves, "bin", "left").select(
        "row",
        F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("before", F.lit(0))).alias("offset"),
    )
    return pieces.join(places, "row").drop("row")
