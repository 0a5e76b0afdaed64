"""Helpers to read, filter and sample corpus tables while avoiding shuffles of their text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.operators.joins import repeated_keys
from kerbwatt.runtime import materialize

# A hash table of this many 64-bit ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000

# A 64 MB bitmap. The size is prime so that evenly spaced ids do not collide on a few bits.
SIEVE_BITS = 2**29 - 3
_BITMAP_BITS = 1 << 15
_BITS_PER_HASH = 64

# Shuffling a table of up to this size costs less than leaving cores idle.
_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file so that all cores are used."""
    documents = read_table(spark, data_dir, "documents")
    files = documents.inputFiles()
    if len(files) != 1:
        return documents
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    size = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )
    if size > _SMALL_TABLE_BYTES:
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Return a predicate for one fold of a deterministic CRC-32 split. Null keys match no fold."""
    return (F.crc32(F.col(key).cast("string")) % n_folds).eqNullSafe(fold)


def _build_bitmap_filter(
    ids: DataFrame, key: str, n_bits: int
) -> tuple[DataFrame, Column]:
    """Build a broadcast bitmap of ids modulo ``n_bits`` and the join condition that probes it."""
    position = F.pmod(F.col(key).cast("long"), F.lit(n_bits)).cast("int")
    page = F.floor(position / _BITMAP_BITS)
    bit = position % _BITMAP_BITS
    bitmap = ids.dropna().groupBy(page).agg(F.bitmap_construct_agg(bit))
    bitmap = F.broadcast(materialize(bitmap.toDF(f"{key}_page", f"{key}_bits")))
    byte = F.substring(bitmap[f"{key}_bits"], F.shiftright(bit, 3) + 1, 1)
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1
    return bitmap, (page == bitmap[f"{key}_page"]) & is_set


def _split_by_bitmap(
    rows: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches without shuffling them."""
    bitmap, condition = _build_bitmap_filter(ids, key, SIEVE_BITS)
    return rows.join(bitmap, condition, "left_semi"), rows.join(
        bitmap, condition, "left_anti"
    )


def with_bitmap_flag(
    rows: DataFrame, hashes: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a flag ``name`` for rows whose ``key`` is in ``hashes``. False positives are possible.

    Does not shuffle ``rows``. Runs a count on ``hashes`` and broadcasts at most ``SIEVE_BITS`` bits.
    """
    n_bits = min(_BITS_PER_HASH * hashes.count() + 1, SIEVE_BITS)
    bitmap, condition = _build_bitmap_filter(hashes.toDF(key), key, n_bits)
    is_match = F.isnotnull(bitmap[f"{key}_page"])
    return rows.join(bitmap, condition, "left").select(rows["*"], is_match.alias(name))


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` is in the single-column ``ids``, or drop them with ``left_anti``.

    Runs a count on ``ids``, so it should be materialised or cheap to compute. Up to
    ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling wide rows. Larger sets use a
    sort-merge join, with a bitmap prefilter that keeps most non-matching rows out of the shuffle
    unless the id count exceeds ``SIEVE_BITS``. The result is always exact.
    """
    ids, n_ids = ids.toDF(key), ids.count()
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in rows.columns]

    def join_ids(df: DataFrame, strategy: str) -> DataFrame:
        return df.join(ids.hint(strategy), key, how).select(*quoted_cols)

    if n_ids <= MAX_BROADCAST_IDS:
        return join_ids(rows, "broadcast")
    if n_ids > SIEVE_BITS:
        return join_ids(rows, "merge")
    candidates, unmatched = _split_by_bitmap(rows, ids, key)
    filtered = join_ids(candidates, "merge")
    return filtered.union(unmatched) if how == "left_anti" else filtered


def has_duplicate_ids(rows: DataFrame, key: str) -> bool:
    """Check for duplicate non-null ids. Reads only the key column, so full rows are not shuffled."""
    return not repeated_keys(rows.filter(F.isnotnull(key)), [key]).isEmpty()


def deduplicate_by_id(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Return one (``doc_id``, ``text``) row per non-null id, keeping the maximum text."""
    rows = documents.select(
        F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    rows = rows.filter("doc_id IS NOT NULL")
    if not has_duplicate_ids(rows, "doc_id"):
        return rows
    return rows.groupBy("doc_id").agg(F.max("text").alias("text"))


def bounded_sample(rows: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample rows with at most ``max_rows`` distinct texts totalling at most ``max_bytes``.

    Sampling is by text hash, so it is independent of partitioning and not biased towards
    duplicated texts. Texts are never truncated; any larger than 1/16 of ``max_bytes`` is skipped.
    Identical rows are deduplicated.
    """
    text_hash = F.xxhash64("text")
    size = F.octet_length("text")
    eligible = rows.filter(size <= max_bytes // 16)
    candidates = eligible.select(text_hash.alias("draw"), size.alias("size")).distinct()
    candidates = candidates.orderBy("draw").limit(max_rows).toArrow()
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    if not len(hashes):
        return rows.limit(0)
    return eligible.filter(text_hash <= int(hashes[-1])).distinct()
