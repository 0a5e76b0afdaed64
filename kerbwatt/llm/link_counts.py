"""Document frequencies of alignment links between the tokens of two tokenizers, A and B.

The distinct token id pairs are indexed by a minimal perfect hash, so counts can be stored as dense
vectors and summed with a tree reduction. A second pass realigns the documents and looks up the
counts of their links.

Pairs are sharded by A token id, so no task holds all pairs and each shard can compute the maximum
count per A id locally. Each tree node has a bounded fan-in, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm.alignment import BLOCK_BYTES, ID_BITS, AlignedBlock, TokenizerPair
from kerbwatt.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_ints,
    unpack_ints,
)
from kerbwatt.llm.perfect_hash import PerfectHash
from kerbwatt.llm.tasks import (
    Columns,
    batch_builder,
    map_text_blocks,
    broadcast_model,
    make_text_udf,
)
from kerbwatt.operators.joins import lookup
from kerbwatt.runtime import materialize

# A task flushes its partial counts once it has buffered this many pairs.
_MAX_BUFFERED_PAIRS = 2_000_000

# Broadcast threshold. This many pairs take about 70 MB per worker.
MAX_BROADCAST_PAIRS = 4_000_000

_KEY_BITS = 2 * ID_BITS
_SIZES_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string"


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _group_by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty shard and the indices of its keys."""
    shard_ids = (keys >> ID_BITS) % shards
    indices_by_shard = np.split(
        np.argsort(shard_ids, kind="stable"), np.cumsum(np.bincount(shard_ids))
    )
    return (
        (shard, indices)
        for shard, indices in enumerate(indices_by_shard)
        if len(indices)
    )


def _pack_set(sorted_keys: np.ndarray) -> bytes:
    return pack_ints(np.diff(sorted_keys, prepend=0))


def _unpack_set(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_ints(packed))


def _union_packed_sets(sets: Iterable[bytes]) -> bytes:
    keys = np.sort(np.concatenate([*map(_unpack_set, sets)]))
    return _pack_set(keys[np.diff(keys, prepend=-1) > 0])


def _sum_packed_vectors(vectors: Iterable[bytes]) -> bytes:
    return pack_ints(sum(map(unpack_ints, vectors)))


def _text_links(block: AlignedBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed (text index, pair key) of every link, and its index in the block."""
    indices, offsets = block.gather(block.links.bounds)
    return (
        offsets_to_row_indices(offsets) << _KEY_BITS | block.links.keys[indices],
        indices,
    )


def _document_counts(block: AlignedBlock) -> tuple[np.ndarray, np.ndarray]:
    composite_keys = np.sort(_text_links(block)[0])
    distinct_keys = composite_keys[np.diff(composite_keys, prepend=-1) > 0]
    return np.unique(distinct_keys % (1 << _KEY_BITS), return_counts=True)


def _partial_link_counts(
    texts: DataFrame, tokenizers: Broadcast[TokenizerPair], shards: int
) -> DataFrame:
    """Return linked ``pairs`` and their ``documents`` counts by partition (``node``) and ``shard``."""

    def emit_shard_rows(keys: np.ndarray, counts: np.ndarray) -> Iterator[Columns]:
        for shard, indices in _group_by_shard(keys, shards):
            pairs = _pack_set(keys[indices])
            documents = pack_ints(counts[indices])
            yield {"shard": [shard], "pairs": [pairs], "documents": [documents]}

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = empty = np.zeros((2, 0), np.int64)
        for block in blocks:
            block_counts = _document_counts(
                AlignedBlock(block["text"], tokenizers.value)
            )
            buffer = _sum_by_key(*map(np.concatenate, zip(buffer, block_counts)))
            if len(buffer[0]) >= _MAX_BUFFERED_PAIRS:
                yield from emit_shard_rows(*buffer)
                buffer = empty
        yield from emit_shard_rows(*buffer)

    schema = "shard int, pairs binary, documents binary"
    partial_counts = map_text_blocks(texts, count_partition, schema, BLOCK_BYTES)
    return materialize(
        partial_counts.withColumn("node", F.spark_partition_id().cast("long"))
    )


def _tree_reduce(
    nodes: DataFrame,
    value: str,
    merge: Callable[[Sequence[bytes]], bytes],
    n_nodes: int,
    fan_in: int,
) -> DataFrame:
    """Tree-reduce the values to one per shard. Node ids must be less than ``n_nodes``."""
    merged = F.udf(merge, "binary", useArrow=True)(F.collect_list(value)).alias(value)
    parents = nodes.groupBy("shard", F.expr(f"node div {fan_in} AS node")).agg(merged)
    if n_nodes <= fan_in:
        return parents.drop("node")
    return _tree_reduce(parents, value, merge, -(-n_nodes // fan_in), fan_in)


def _build_packed_hash(pairs: bytes) -> tuple[int, bytes, bytes, bytes]:
    pair_hash = PerfectHash.of(_unpack_set(pairs))
    return (
        len(pair_hash),
        pack_ints(pair_hash.sizes),
        pair_hash.bits.tobytes(),
        pack_ints(pair_hash.keys),
    )


def _unpack_hash(row: Mapping[str, bytes]) -> PerfectHash:
    return PerfectHash(
        unpack_ints(row["sizes"]),
        np.frombuffer(row["bits"], "<u8"),
        unpack_ints(row["keys"]),
    )


def _to_dense_counts(tallies: pa.Table, hashes: pa.Table) -> pa.Table:
    """Sum partial counts from one shard into a dense vector indexed by perfect hash slot."""
    pair_hash = _unpack_hash(hashes.to_pylist()[0])
    vector = np.zeros(len(pair_hash), np.int64)
    for row in tallies.to_pylist():
        slots = pair_hash.slots(_unpack_set(row["pairs"]))
        if slots.min() < 0:
            raise LookupError("a counted pair is missing from the perfect hash")
        vector[slots] += unpack_ints(row["documents"])
    return hashes.select(["shard", "node"]).append_column(
        "counts", [[pack_ints(vector)]]
    )


class _Shard(NamedTuple):
    """A shard's perfect hash and, per slot, the pair's count and whether it is the max for its A id."""

    pairs: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, row: Mapping[str, bytes]) -> _Shard:
        pair_hash = _unpack_hash(row)
        counts = unpack_ints(row["counts"])
        a_ids, a_indices = np.unique(pair_hash.keys >> ID_BITS, return_inverse=True)
        max_counts = np.zeros_like(a_ids)
        np.maximum.at(max_counts, a_indices, counts)
        return cls(pair_hash, counts, counts == max_counts[a_indices])


@dataclass(frozen=True)
class LinkCounts:
    """Link counts for a corpus. ``table`` has one row per shard, with its hash and count vector."""

    tokenizers: Broadcast[TokenizerPair]
    table: DataFrame
    shards: int
    n_pairs: int

    def pairs(self) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``n_documents`` and ``is_best`` for each linked pair.

        The ``is_best`` pairs form the mapping for transferring embeddings or logits from A to B.
        """
        schema = "a_id long, b_id long, n_documents long, is_best boolean"
        build_batch = batch_builder(schema)

        def unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                _Shard.of(row) for batch in batches for row in batch.to_pylist()
            ):
                a_id, b_id = np.divmod(shard.pairs.keys, 1 << ID_BITS)
                stats = {"n_documents": shard.counts, "is_best": shard.is_best}
                yield build_batch({"a_id": a_id, "b_id": b_id, **stats})

        return self.table.mapInArrow(unpack_pairs, schema)


def count_links(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    text: str = "text",
    shards: int = 32,
    fan_in: int = 32,
) -> LinkCounts:
    """Count the documents in which each token id pair is linked, without sampling or truncation.

    Duplicate rows are counted separately. Texts that are null, empty or do not round-trip through
    tokenization contribute no pairs, and empty input yields none. Other columns are ignored.
    """
    if shards < 1 or fan_in < 2:
        raise ValueError("counting needs a shard or more, and a fan-in of two or more")
    tokenizers_bc = broadcast_model(documents.sparkSession, tokenizers)
    partial_counts = _partial_link_counts(
        documents.select(F.col(text).alias("text")), tokenizers_bc, shards
    )
    n_partitions = partial_counts.rdd.getNumPartitions()

    distinct_pairs = _tree_reduce(
        partial_counts, "pairs", _union_packed_sets, n_partitions, fan_in
    )
    hash_udf = F.udf(
        _build_packed_hash,
        "n_pairs long, sizes binary, bits binary, keys binary",
        useArrow=True,
    )
    hashes = distinct_pairs.select("shard", hash_udf("pairs").alias("hash")).select(
        "shard", "hash.*"
    )
    hashes = materialize(hashes)

    n_leaves = max(-(-n_partitions // fan_in), 1)
    counts_by_leaf = partial_counts.withColumn(
        "node", F.expr(f"node div {fan_in}")
    ).groupBy("shard", "node")
    replicated_hashes = hashes.withColumn(
        "node", F.expr(f"explode(sequence(0L, {n_leaves - 1}L))")
    )
    vectors = counts_by_leaf.cogroup(
        replicated_hashes.groupBy("shard", "node")
    ).applyInArrow(_to_dense_counts, "shard int, node long, counts binary")
    totals = _tree_reduce(vectors, "counts", _sum_packed_vectors, n_leaves, fan_in)
    table = materialize(hashes.join(totals.hint("merge"), "shard"))
    return LinkCounts(
        tokenizers_bc, table, shards, table.agg(F.sum("n_pairs")).first()[0] or 0
    )


def _sizes(block: AlignedBlock) -> Columns:
    return {
        "n_a": block.sums(np.diff(block.a.by_word)),
        "n_b": block.sums(np.diff(block.b.by_word)),
        "n_groups": block.sums(np.diff(block.groups_by_word)),
        "n_links": block.sums(block.links.weights, block.links.bounds),
        "groups": block.group_texts(),
    }


def _broadcast_score_udf(counts: LinkCounts) -> Callable[[str], Column]:
    """Build a UDF that aligns a text and looks up its links in the broadcast shards."""
    shards_by_id = {
        row["shard"]: _Shard.of(row) for row in counts.table.toArrow().to_pylist()
    }
    shards_bc = broadcast_model(counts.table.sparkSession, shards_by_id)
    tokenizers = counts.tokenizers
    n_shards = counts.shards

    def score(texts: pa.Array) -> Columns:
        block = AlignedBlock(texts, tokenizers.value)
        keys, weights, offsets = block.links
        encoded = pa.array(keys).dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy()
        pair_indices = encoded.indices.to_numpy()
        pair_counts, is_best = np.zeros((2, len(distinct_keys)), np.int64)
        for shard_id, indices in _group_by_shard(distinct_keys, n_shards):
            if shard := shards_bc.value.get(shard_id):
                slots = shard.pairs.slots(distinct_keys[indices])
                pair_counts[indices] = shard.counts[slots] * (slots >= 0)
                is_best[indices] = shard.is_best[slots] * (slots >= 0)
        return {
            **_sizes(block),
            "n_best": block.sums(weights * is_best[pair_indices], offsets),
            "count_sum": block.sums(weights * pair_counts[pair_indices], offsets),
        }

    return make_text_udf(
        score, f"{_SIZES_SCHEMA}, n_best long, count_sum long", BLOCK_BYTES
    )


def _list_links_udf(tokenizers: Broadcast[TokenizerPair]) -> Callable[[str], Column]:
    """Build a UDF that aligns a text and returns its distinct link ``keys`` and ``weights``."""

    def list_links(texts: pa.Array) -> Columns:
        block = AlignedBlock(texts, tokenizers.value)
        composite_keys, indices = _text_links(block)
        composite_keys, weights = _sum_by_key(
            composite_keys, block.links.weights[indices]
        )
        text_indices, keys = np.divmod(composite_keys, 1 << _KEY_BITS)
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        links = {
            "keys": to_list_array(keys, offsets),
            "weights": to_list_array(weights, offsets),
        }
        return {**_sizes(block), **links}

    return make_text_udf(
        list_links,
        f"{_SIZES_SCHEMA}, keys array<long>, weights array<long>",
        BLOCK_BYTES,
    )


def _score_by_join(aligned: DataFrame, counts: LinkCounts) -> DataFrame:
    rows = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = rows.selectExpr("row", "inline(arrays_zip(keys, weights)) AS (key, weight)")
    pairs = counts.pairs().withColumn(
        "key", F.expr(f"shiftleft(a_id, {ID_BITS}) | b_id")
    )
    agg_exprs = {
        "n_best": "sum(if(is_best, weight, 0))",
        "count_sum": "sum(weight * n_documents)",
    }
    totals = lookup(links, pairs.hint("merge"), ["key"], "inner").groupBy("row")
    totals = totals.agg(*(F.expr(sql).alias(name) for name, sql in agg_exprs.items()))
    scored = rows.drop("keys", "weights").join(totals, "row", "left")
    return scored.fillna(0, list(agg_exprs)).drop("row")


def link_scores(
    documents: DataFrame,
    counts: LinkCounts,
    key: str = "doc_id",
    text: str = "text",
    describe: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Realign each full text and score its links by their frequency in the counted corpus.

    Each output row has ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``, ``n_best`` and ``count_sum``. ``n_best`` is the
    number of links whose pair has the highest count for its A id, including ties. ``count_sum`` is
    the sum of the counts of all links. Unseen pairs contribute zero.

    Texts that are null, empty or do not round-trip through tokenization get zeros and empty groups.
    Duplicate rows and rows with a null id are preserved, other columns are ignored, and empty input
    gives an empty result.

    Up to ``MAX_BROADCAST_PAIRS`` pairs are broadcast, so scoring is map-only. Larger tables use a
    join. ``describe`` transforms ``groups``, which is longer than the text, into the output value.
    """
    use_broadcast = counts.n_pairs <= MAX_BROADCAST_PAIRS
    align_udf = (
        _broadcast_score_udf(counts)
        if use_broadcast
        else _list_links_udf(counts.tokenizers)
    )
    aligned = (
        documents.select(F.col(key).alias("doc_id"), align_udf(text).alias("aligned"))
        .select("doc_id", "aligned.*")
        .withColumn("groups", describe(F.col("groups")))
    )
    return aligned if use_broadcast else _score_by_join(aligned, counts)
