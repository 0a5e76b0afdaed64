"""Queries that run each operator with production parameters on a corpus directory's full tables."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.llm.alignment import TokenizerPair
from kerbwatt.llm.bpe import BytePairCodec, with_round_trip
from kerbwatt.llm.centroids import cluster_vectors
from kerbwatt.llm.chat import audit_windows, format_conversations
from kerbwatt.llm.class_model import score_texts, train_class_model
from kerbwatt.llm.decontamination import benchmark_matches, contamination_report
from kerbwatt.llm.exact_duplicates import exact_duplicate_groups
from kerbwatt.llm.language import train_language_model, with_language
from kerbwatt.llm.link_counts import count_links, link_scores
from kerbwatt.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from kerbwatt.llm.neighbours import build_index, nearest_neighbours
from kerbwatt.llm.quality import train_quality_model, with_quality
from kerbwatt.llm.tables import in_fold, read_documents, read_table
from kerbwatt.llm.token_counts import WordPieceCounter, token_counts, with_token_counts
from kerbwatt.llm.toxicity import train_toxicity_model, with_toxicity
from kerbwatt.llm.vocabulary import read_ranks


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding out 20% of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 5, 0)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return with_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    documents = read_documents(spark, data_dir)
    matches = benchmark_matches(documents, read_table(spark, data_dir, "benchmark"))
    return contamination_report(documents, matches)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained with one of seven folds held out."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 7, 2)
    model = train_class_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 5, 0)
    model = train_language_model(documents.filter(~held_out))
    return with_language(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count each document's words and greedy word pieces using a rank file's vocabulary."""
    counter = WordPieceCounter.from_ranks(read_ranks(ranks_path))
    counts = with_token_counts(read_documents(spark, data_dir), counter)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at a shingle similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    digests = with_round_trip(
        read_documents(spark, data_dir), BytePairCodec(read_ranks(ranks_path))
    )
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def chat_digests(conversations: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Format conversations into windows sized in word pieces and return round-trip digests."""
    spark = conversations.sparkSession
    counter = WordPieceCounter.from_ranks(read_ranks(ranks_path))
    windows = format_conversations(
        conversations, lambda turn: token_counts(spark, counter, turn)["n_tokens"]
    )
    return audit_windows(windows)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised model; ``predicted`` is 1 for good."""
    documents = read_documents(spark, data_dir)
    return with_quality(documents, train_quality_model(documents)).select(
        "doc_id",
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, ignoring ASCII case."""
    groups = exact_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    byte_level: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score links by corpus frequency."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    documents = read_documents(spark, data_dir)
    counts = count_links(documents, TokenizerPair.read(byte_level, pieces))
    metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    scores = link_scores(documents, counts, describe=hash_groups)
    return scores.select("doc_id", *metric_cols, F.col("groups").alias("groups_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of 16 clusters and add its centroid's digest."""
    clustering = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), dimensions=64
    )
    texts = (",".join(map(str, centroid)) for centroid in clustering.centroids)
    digests = F.lit([sha256(text.encode()).hexdigest() for text in texts]).cast(
        "array<string>"
    )
    return clustering.with_inertia().withColumn(
        "centroid_sha256", F.get(digests, "cluster")
    )
