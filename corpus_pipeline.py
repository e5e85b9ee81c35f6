"""From raw documents to token records: the training-data pipeline.

Each stage takes a session, the documents its predecessor kept and the folder
of the other tables.  ``run`` writes every stage's result as Parquet into the
shared work folder and hands it to the next one, so a failed stage is repeated
alone.  All stages but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstream.llm.decontamination import drop_contaminated
from tripstream.llm.quality import score_quality
from tripstream.llm.queries import good_labels, token_digests, tokenizer_path
from tripstream.llm.simhash_dedup import drop_near_duplicates
from tripstream.llm.source_mixing import sample_mixture
from tripstream.llm.token_records import write_token_records
from tripstream.session import run_dir
from tripstream.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return score_quality(docs, good_labels(spark, base)).filter("accepted").select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(table_path(base, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sample documents towards the target weights of sources, languages and topics."""
    return sample_mixture(docs).filter("sampled").select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the token records and list each document's place in them."""
    return token_digests(spark, write_token_records(docs, run_dir(spark, "tokens"), tokenizer_path()))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``base``."""
    docs, folder = spark.read.parquet(table_path(base, "documents")), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
