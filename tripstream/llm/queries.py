"""The operators of this package applied to the tables under a base folder.

Every function takes a session and the folder and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstream.llm.decontamination import find_benchmark_passages
from tripstream.llm.exact_dedup import exact_duplicates
from tripstream.llm.language_id import identify_language
from tripstream.llm.license_scan import scan_licenses
from tripstream.llm.personal_data import KINDS, find_personal_data
from tripstream.llm.quality import score_quality
from tripstream.llm.sequence_packing import pack_documents
from tripstream.llm.simhash_dedup import simhash_groups
from tripstream.llm.source_divergence import audit_sources
from tripstream.llm.source_mixing import sample_mixture
from tripstream.llm.token_records import read_token_records, write_token_records
from tripstream.llm.web_archive import read_records, reassemble, write_archives
from tripstream.session import run_dir
from tripstream.sources.tables import table_path

#: Tokenizer files of the token records and of packed sequences, in the folder
#: named by TOKENIZER_DIR.
TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def good_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labelled documents; good are those of high quality that are not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    return _table(spark, base, "labels").select("doc_id", good.alias("good"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its mixing cell, sampling probability and draw."""
    mixed = sample_mixture(_table(spark, base, "documents"))
    return mixed.select("doc.doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and templates per document."""
    found = scan_licenses(_table(spark, base, "documents"))
    starts = F.flatten(F.array("phrase_starts.*"))
    labels = F.array_distinct(F.concat("phrase_labels", F.transform("templates", lambda hit: hit["label"])))
    return found.withColumn("starts", starts).select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort("phrase_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        "score",
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; a third of them, chosen by a
    checksum of doc_id, is held out from learning."""
    docs = _table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_language(docs, ~F.coalesce(held_out, F.lit(False)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with equal texts."""
    found = exact_duplicates(_table(spark, base, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def _listed(kinds: tuple[str, ...]) -> Column:
    """kind:start:end of all spans of ``kinds``, comma-joined."""

    def of(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(of, kinds)), ",")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Spans of personal data and secrets per document."""
    found = find_personal_data(_table(spark, base, "documents"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(_listed(KINDS[:4]), 256).alias("base_sha256"),
        _listed(KINDS).alias("spans"),
    )


def token_records(spark: SparkSession, base: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from
    the record files written for them."""
    docs = _table(spark, base, "documents")
    folder = write_token_records(docs, run_dir(spark, "tokens"), tokenizer_path(), special_names=True)
    return token_digests(spark, folder)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    records = read_token_records(spark, folder)
    n_tokens = (F.length("ids") / 4).cast("long")
    return records.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as read back from the WARC archives written for all pages."""
    folder = write_archives(_table(spark, base, "pages"), run_dir(spark, "archives"))
    pages = reassemble(read_records(spark, folder))
    return pages.select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to"
    )


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, edited copies included."""
    return find_benchmark_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(_table(spark, base, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of every document from text, metadata and both."""
    scored = score_quality(_table(spark, base, "documents"), good_labels(spark, base))
    return scored.select("doc.doc_id", "score", "text_view_score", "metadata_view_score", "accepted")


def source_divergences(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return audit_sources(_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document, in pieces where it is long, in the training
    sequences packed from all documents."""
    return pack_documents(_table(spark, base, "documents"), tokenizer_path(PACKING_TOKENIZER)).drop("ids")
