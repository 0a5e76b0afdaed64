"""Exact deduplication using a three-stage salted aggregation to avoid skew from frequent texts.

Each task first aggregates its own duplicates. The partial results are merged by digest and salt,
and then across salts. Every stage groups by both content and digest, so a hash collision never
merges different texts. Only built-in DataFrame functions are used.

Most texts are unique and need no comparison. A first pass finds the duplicate digests, so only
their texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm.tables import filter_by_ids, with_bitmap_flag
from kerbwatt.operators.joins import lookup, repeated_keys
from kerbwatt.runtime import materialize

TextTransform = Callable[[Column], Column]

# Spread the join of a group to its members over this many slices, one per bit of a long bitmask.
_NUM_SLICES = 64


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def sha256(content: Column) -> Column:
    """Return the 32-byte binary SHA-256 digest of a text."""
    return F.unhex(F.sha2(content, 256))


def _merged(groups: DataFrame, *salt_cols: Column) -> DataFrame:
    return groups.groupBy("digest", "content", *salt_cols).agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.bit_or("slices").alias("slices"),
    )


def group_by_content(texts: DataFrame, salts: int) -> DataFrame:
    """Group by ``digest`` and ``content``, returning one row per group and non-empty ``slice``.

    Rows in a partition share one salt, so partial aggregation emits one row per text. A text found
    in every partition is then merged by up to ``salts`` tasks, and the final stage receives at
    most that many rows for it.
    """
    singleton_groups = texts.selectExpr(
        "digest",
        "content",
        "doc_id AS keep_id",
        "1L AS group_size",
        "shiftleft(1L, slice) AS slices",
    )
    salted_groups = _merged(
        singleton_groups.withColumn("salt", F.spark_partition_id() % salts), "salt"
    )
    used_slices_expr = (
        f"filter(sequence(0, {_NUM_SLICES - 1}), slice -> getbit(slices, slice) = 1)"
    )
    return (
        _merged(salted_groups)
        .withColumn("slice", F.explode(F.expr(used_slices_expr)))
        .drop("slices")
    )


def _null_out_unique_content(texts: DataFrame, doc_digests: DataFrame) -> DataFrame:
    """Set ``content`` to null for rows whose digest is known to be unique."""
    probe = F.xxhash64("digest").alias("probe")
    duplicate_hashes = materialize(
        repeated_keys(doc_digests.select(probe), ["probe"]).select("probe")
    )
    flagged = with_bitmap_flag(
        texts.select("*", probe), duplicate_hashes, "probe", "may_repeat"
    )
    return flagged.withColumn("content", F.when(F.col("may_repeat"), F.col("content")))


def exact_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: TextTransform = ascii_lower,
    digest: TextTransform = sha256,
    salts: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row.

    Texts are duplicates if they are identical after ``normalise``, and each group keeps its largest
    id. Texts of any length are compared in full, and null is treated as empty. Repeated rows are
    each counted and returned. Rows with a null id are counted too, but are kept only if every id in
    their group is null. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        F.col(key).alias("doc_id"),
        normalise(F.coalesce(text, F.lit(""))).alias("content"),
        F.pmod(F.hash(key), F.lit(_NUM_SLICES)).alias("slice"),
    ).withColumn("digest", digest(F.col("content")))
    doc_digests = materialize(texts.drop("content"))
    groups = materialize(
        group_by_content(_null_out_unique_content(texts, doc_digests), salts).drop(
            "content"
        )
    )
    assignments = lookup(doc_digests, groups, ["digest", "slice"])

    # Detect hash collisions. Each slice carries its group's full size, so a digest has multiple
    # groups if its row count exceeds the largest group size.
    max_group_sizes = groups.groupBy("digest").agg(F.max("group_size").alias("largest"))
    digest_counts = repeated_keys(doc_digests, ["digest"]).join(
        max_group_sizes, "digest"
    )
    collisions = materialize(digest_counts.filter("largest < n").select("digest"))
    if not collisions.isEmpty():
        colliding_texts = lookup(texts, collisions, ["digest"], "left_semi")
        by_content = lookup(
            colliding_texts,
            group_by_content(colliding_texts, salts),
            ["digest", "content", "slice"],
        )
        by_digest = lookup(assignments, collisions, ["digest"], "left_anti")
        assignments = by_digest.unionByName(by_content.drop("content"))
    return assignments.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: TextTransform = ascii_lower,
) -> DataFrame:
    """Deduplicate documents by normalised text, preserving all columns.

    Rows are filtered by integer id, so rows with a null id are retained, as are all rows that
    share a kept id.
    """
    groups = exact_duplicate_groups(documents, key, text, normalise)
    ids_to_drop = (
        groups.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("NOT kept")
    )
    return filter_by_ids(
        documents, materialize(ids_to_drop.select("doc_id")), key, "left_anti"
    )
