"""Corpus pipeline: language and quality filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.

Every stage processes whole texts, passes other columns through and returns empty output for empty
input. The first two stages drop null and empty texts; later stages keep them and encode them as
zero tokens. Rows with the same id are deduplicated in the near-duplicate stage. Rows with a null id
are neither deduplicated nor decontaminated. The last stage overwrites ``token_ids`` and
``n_tokens``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.llm.bpe import BytePairCodec, with_token_ids
from kerbwatt.llm.decontamination import drop_contaminated
from kerbwatt.llm.language import filter_by_language, train_language_model
from kerbwatt.llm.near_duplicates import drop_near_duplicates
from kerbwatt.llm.quality import filter_by_quality, train_quality_model
from kerbwatt.llm.tables import read_documents, read_table
from kerbwatt.llm.vocabulary import read_ranks
from kerbwatt.runtime import new_scratch_path
from kerbwatt.sources.paths import find_last_match


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Rows with a null ``lang`` are classified but excluded from training. If all labels are null, a
    warning is logged and every text containing a letter is kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a weakly supervised classifier labels as prose."""
    return filter_by_quality(docs, train_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE token ids. The encoding is lossless."""
    return with_token_ids(docs, BytePairCodec(read_ranks())).drop("text")


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("byte_pair_encoding", encode),
]


def load_completed_stage(
    spark: SparkSession, location: str, name: str
) -> DataFrame | None:
    """Load a stage's output from ``location``, or return None if no attempt completed."""
    marker = find_last_match(spark, f"{location}/{name}", "*/_SUCCESS")
    return marker and spark.read.parquet(marker.removesuffix("/_SUCCESS"))


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the filtered, tokenized result.

    Each stage attempt is checkpointed as Parquet in a new directory under ``<location>/<name>`` and
    read back from there. Rerunning with the same location skips completed stages, so use a separate
    location for different input. The default is a new path in the shared scratch directory.
    """
    location = location or new_scratch_path(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if load_completed_stage(spark, location, name) is None:
            writer = stage(spark, docs, sf_dir).write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.parquet(f"{location}/{name}/{uuid.uuid4().hex}")
        docs = load_completed_stage(spark, location, name)
    return docs
