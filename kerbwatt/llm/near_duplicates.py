"""Near-duplicate detection using MinHash, LSH banding and exact Jaccard verification.

Two documents are candidates if they share an LSH bucket. A bucket may hold a third of the corpus,
so every candidate pair is resolved without enumerating the pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket selects a hub: the member with the largest total bucket size, which in a set of
   variants is the original. All buckets with the same hub form a candidate group.
3. Each member is verified against its hub. Members that match the same hub form one cluster
   (``family``) and need no comparison with each other. This resolves most groups.
4. In the remaining groups, a member outside the largest cluster (an ``outsider``) is pruned if too
   few of its shingles occur in other clusters. This exact bound removes candidates that only share
   boilerplate.
5. A skewed group with many remaining outsiders, such as pages from one template, is partitioned
   into cells by prefix filtering on the members' rarest differences from the hub. Members that
   could match share a cell.
6. Outsiders are compared with the other members of their cell in tiles of bounded size. Each tile
   emits only enough edges to connect its matching clusters.

Only candidates have their texts reread, and step 3 reduces those to differences from a hub.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm import arrays, sketches
from kerbwatt.llm.components import connected_components
from kerbwatt.llm.prefix_cells import split_skewed_groups
from kerbwatt.llm.tables import has_duplicate_ids, deduplicate_by_id, filter_by_ids
from kerbwatt.llm.tasks import Columns, batch_builder, make_text_udf, with_struct_fields
from kerbwatt.llm.texts import TextBlock
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.ordering import keep_first
from kerbwatt.runtime import materialize

Counts = TypeVar("Counts", Column, np.ndarray)

# Fixed overhead per document when sizing a tile, measured in shingles.
_SHINGLES_PER_ROW = 1024
_MATRIX_COLUMNS = 2048
# Splitting replicates every member several times, so it only helps above this many tiles per side.
_SKEW_THRESHOLD_TILES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Each text is represented by its distinct shingles of ``shingle_words`` words, after ASCII
    lowercasing and splitting on ASCII whitespace. Two texts match if the Jaccard similarity of
    their sets is at least ``threshold``. ``miss_rate`` is the LSH false negative rate at the
    threshold, and is far lower for more similar pairs. A tile has about ``tile_rows`` rows per side.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def reached(self, overlap: Counts, size_sum: Counts) -> Counts:
        """Check the Jaccard threshold in integer arithmetic, given the overlap and summed set sizes."""
        numerator, denominator = self._ratio
        return overlap * denominator >= (size_sum - overlap) * numerator

    def slack(self, size: Column, min_size: Column) -> Column:
        """Return how many of a set's shingles can be absent from a match of at least ``min_size``."""
        numerator, denominator = self._ratio
        min_size_bound = (denominator * size - numerator * min_size) / (
            numerator + denominator
        )
        return F.floor(
            F.least(size * (denominator - numerator) / denominator, min_size_bound)
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct 64-bit shingle hashes of each text, and the row offsets."""
        words = TextBlock(pc.ascii_lower(texts)).spaced_words()
        return arrays.unique_per_row(*words.shingles(self.shingle_words))

    def sign(self, texts: pa.Array) -> Columns:
        """Compute the size, 128-bit digest and LSH buckets of each text's shingle set."""
        shingles, offsets = self.sets(texts)
        n_bands = sketches.bands_needed(self.threshold, self.band_rows, self.miss_rate)
        signatures = sketches.minhash_sketches(
            shingles, offsets, n_bands * self.band_rows
        )
        keys = sketches.band_keys(signatures, self.band_rows)
        return {
            "n_shingles": np.diff(offsets),
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "buckets": arrays.to_list_array(
                keys.ravel(), np.arange(len(offsets)) * n_bands
            ),
        }

    def contrast(self, texts: pa.Array, hub_texts: pa.Array) -> Columns:
        """Compute each text's set size and its added and missing shingles relative to its hub."""
        hubs = hub_texts.dictionary_encode()
        (shingles, offsets), (hub_shingles, hub_offsets) = self.sets(texts), self.sets(
            hubs.dictionary
        )
        hub_sets = np.split(hub_shingles, hub_offsets[1:-1])
        pairs = list(zip(np.split(shingles, offsets[1:-1]), hubs.indices.to_pylist()))
        return {
            "size": np.diff(offsets),
            "added": _sets_to_list_array(
                [_sorted_difference(doc_set, hub_sets[hub]) for doc_set, hub in pairs]
            ),
            "missing": _sets_to_list_array(
                [_sorted_difference(hub_sets[hub], doc_set) for doc_set, hub in pairs]
            ),
        }


def _sorted_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[right.take(np.searchsorted(right, left), mode="clip") != left]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    offsets = arrays.sizes_to_offsets(np.array([len(shingles) for shingles in sets]))
    return arrays.to_list_array(np.concatenate(sets).view(np.int64), offsets)


def _sort_merge_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a table that grows with the corpus, avoiding a broadcast and splitting skewed keys."""
    return lookup(rows, table.hint("merge"), keys, how)


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return ``hub``, its total bucket size (``pull``) and ``doc_id`` for each non-hub group member."""
    bucket = F.explode("buckets").alias("bucket")
    doc_buckets = representatives.select("doc_id", bucket)
    shared_buckets = doc_buckets.groupBy("bucket").count().filter("count > 1")
    candidates = _sort_merge_join(doc_buckets, shared_buckets, "bucket").groupBy(
        "doc_id"
    )
    candidates = materialize(
        candidates.agg(
            F.sum("count").alias("pull"), F.collect_list("bucket").alias("buckets")
        )
    )
    members = candidates.select("doc_id", "pull", bucket)
    hubs = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("pull"), "doc_id")).alias("best")
    )
    hubs = hubs.selectExpr("bucket", "best.doc_id AS hub", "-best.col1 AS pull")
    groups = _sort_merge_join(members.drop("pull"), hubs, "bucket").filter(
        "doc_id != hub"
    )
    return materialize(groups.select("hub", "pull", "doc_id").distinct())


def _compare_with_hubs(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add each member's ``size``, its differences from the hub, and a ``linked`` match flag."""
    ids = materialize(groups.select(F.explode(F.array("hub", "doc_id"))).distinct())
    candidate_texts = materialize(filter_by_ids(texts, ids, "doc_id"))
    hub_texts = filter_by_ids(
        candidate_texts.toDF("hub", "hub_text"), groups.select("hub").distinct(), "hub"
    )
    pairs = _sort_merge_join(
        _sort_merge_join(groups, candidate_texts, "doc_id"), hub_texts, "hub"
    )
    diff_udf = make_text_udf(
        config.contrast, "size long, added array<long>, missing array<long>"
    )
    members = with_struct_fields(pairs, diff_udf("text", "hub_text")).drop(
        "text", "hub_text"
    )
    overlap = F.col("size") - F.size("added")
    is_match = config.reached(overlap, F.col("size") + overlap + F.size("missing"))
    return materialize(members.withColumn("linked", is_match))


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep groups with multiple clusters, flagging members outside the largest as ``outsider``."""
    best_hub = F.max_by("hub", F.when(F.col("linked"), F.struct("pull", "hub")))
    clusters = members.groupBy("doc_id").agg(
        F.coalesce(best_hub, "doc_id").alias("family")
    )
    members = _sort_merge_join(members.drop("pull", "linked"), clusters, "doc_id")
    group_stats = members.groupBy("hub", "family").count().groupBy("hub")
    group_stats = group_stats.agg(
        F.max_by("family", F.struct("count", "family")).alias("largest"),
        F.count("*").alias("n"),
    )
    unresolved = _sort_merge_join(members, group_stats.filter("n > 1").drop("n"), "hub")
    return materialize(
        unresolved.withColumn("outsider", F.expr("family != largest")).drop("largest")
    )


def _prune_candidates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop outsiders that cannot match any member of another cluster in their group.

    A shingle absent from both the hub and all other clusters cannot contribute to a cross-cluster
    overlap. This gives an upper bound on the overlap, and the group's smallest member gives a lower
    bound on the size of the other set.
    """
    added = members.select(
        "hub", "doc_id", "family", "outsider", F.explode("added").alias("key")
    )
    # Hash collisions between groups are safe because they only loosen the bound.
    added = added.withColumn("key", F.xxhash64("key", "hub"))
    cross_cluster = added.groupBy("key").agg(
        (F.min("family") != F.max("family")).alias("crossing")
    )
    cross_cluster = cross_cluster.filter("crossing").select("key")
    shared = _sort_merge_join(
        added.filter("outsider"), cross_cluster, "key", how="left_semi"
    )
    shared = shared.groupBy("hub", "doc_id").agg(F.count("*").alias("n_shared"))
    min_sizes = members.groupBy("hub").agg(F.min("size").alias("smallest"))
    outsiders = _sort_merge_join(
        members.filter("outsider"), shared, "hub", "doc_id", how="left"
    )
    max_overlap = F.col("size") - F.size("added") + F.zeroifnull("n_shared")
    can_match = config.reached(
        max_overlap, F.col("size") + F.greatest(max_overlap, "smallest")
    )
    outsiders = (
        _sort_merge_join(outsiders, min_sizes, "hub")
        .filter(can_match)
        .select(*members.columns)
    )
    return materialize(outsiders).unionByName(members.filter("NOT outsider"))


def _assign_cells(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add a ``cell`` column. Each group is a single cell unless it has too many outsiders."""
    agg_exprs = F.count_if("outsider").alias("outsiders"), F.min("size").alias(
        "smallest"
    )
    group_stats = members.groupBy("hub").agg(*agg_exprs)
    skewed_groups = materialize(
        group_stats.filter(
            F.col("outsiders") > _SKEW_THRESHOLD_TILES * config.tile_rows
        )
    )
    unsplit = members.withColumn("cell", F.col("hub"))
    if skewed_groups.isEmpty():
        return unsplit
    sets = _sort_merge_join(members, skewed_groups, "hub").select(
        F.col("hub").alias("crowd"),
        "doc_id",
        "outsider",
        F.col("added").alias("elements"),
        config.slack(F.col("size"), F.col("smallest")).alias("slack"),
    )
    cells = materialize(
        split_skewed_groups(sets, config.tile_rows).withColumnRenamed("crowd", "hub")
    )
    split = _sort_merge_join(members, cells, "hub", "doc_id")
    return _sort_merge_join(unsplit, skewed_groups, "hub", how="left_anti").unionByName(
        split
    )


def _tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate members so that each outsider shares a tile with every other member of its cell."""
    weight = (F.size("added") + F.size("missing")) / _SHINGLES_PER_ROW + 1

    def count_chunks(condition: str) -> Column:
        return F.ceil(F.sum(F.when(F.expr(condition), weight).otherwise(0)) / tile_rows)

    chunk_counts = members.groupBy("hub", "cell").agg(
        count_chunks("outsider").alias("outer"),
        count_chunks("NOT outsider").alias("inner"),
    )
    id_hash = F.xxhash64("doc_id")
    outer = F.col("outer")
    inner = F.col("inner")
    outsider = F.col("outsider")
    chunk = F.when(outsider, F.pmod(id_hash, outer)).otherwise(
        outer + F.pmod(id_hash, inner)
    )
    partner_chunks = F.sequence(
        F.lit(0), F.when(outsider, outer + inner).otherwise(outer) - 1
    )
    replicated = _sort_merge_join(
        members, chunk_counts.filter(outer > 0), "hub", "cell"
    )
    replicated = replicated.select(
        "*", chunk.alias("chunk"), F.explode(partner_chunks).alias("partner")
    )
    return replicated.selectExpr(
        "hub",
        "cell",
        "least(chunk, partner) AS low",
        "greatest(chunk, partner) AS high",
        "chunk",
        "family",
        "size",
        "concat(added, missing) AS changes",
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    sides = [arrays.from_list_array(left), arrays.from_list_array(right)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    entries = []
    for values, offsets in sides:
        is_shared = np.isin(values, shared)
        entries.append(
            (
                arrays.offsets_to_row_indices(offsets)[is_shared],
                np.searchsorted(shared, values[is_shared]),
            )
        )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _MATRIX_COLUMNS):
        width = min(len(shared) - start, _MATRIX_COLUMNS)
        matrices = [np.zeros((height, width), np.float32) for height in counts.shape]
        for matrix, (rows, columns) in zip(matrices, entries):
            in_block = (columns >= start) & (columns < start + width)
            matrix[rows[in_block], columns[in_block] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def _spanning_links(a: np.ndarray, b: np.ndarray) -> Columns:
    """Reduce the edges to a forest with the same components, with one edge per non-root node."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = nodes[roots] != nodes
    return {"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]}


def _verify_links_in_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges between clusters, verified by the exact Jaccard similarity of their members."""
    build_batch = batch_builder("a long, b long")

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.field("chunk") == pc.field(side)) for side in ("low", "high")
        )
        left_changes = left["changes"].combine_chunks()
        right_changes = right["changes"].combine_chunks()
        # The symmetric difference of two sets equals that of their differences from the hub.
        distances = np.add.outer(
            left_changes.value_lengths(), right_changes.value_lengths()
        )
        distances = distances - 2 * _intersection_sizes(left_changes, right_changes)
        size_sums = np.add.outer(left["size"], right["size"])
        rows, columns = np.nonzero(
            config.reached((size_sums - distances) // 2, size_sums)
        )
        endpoints = left["family"].to_numpy()[rows], right["family"].to_numpy()[columns]
        return pa.table(build_batch(_spanning_links(*endpoints)))

    tiles = _tiles(_assign_cells(members, config), config.tile_rows)
    return tiles.groupBy("hub", "cell", "low", "high").applyInArrow(
        verify_tile, "a long, b long"
    )


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the document's connected component, and only that document
    is kept. Texts are never truncated, and one with too few words becomes a single shingle. Texts
    that are null or have no words never match. Rows with a null id are excluded, duplicate ids are
    deduplicated by keeping the maximum text, and other columns are ignored. Empty input gives an
    empty result.
    """
    texts = deduplicate_by_id(documents, key, text)
    signature_udf = make_text_udf(
        config.sign, "n_shingles long, digest binary, buckets array<long>"
    )
    signatures = materialize(
        with_struct_fields(texts, signature_udf("text")).drop("text")
    )
    min_ids = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    min_ids = materialize(min_ids)

    representative_ids = min_ids.select(F.col("node").alias("doc_id"))
    representatives = _sort_merge_join(
        signatures, representative_ids, "doc_id", how="left_semi"
    )
    members = _compare_with_hubs(
        _build_candidate_groups(representatives), texts, config
    )
    cluster_edges = _verify_links_in_tiles(
        _prune_candidates(_filter_unresolved_groups(members), config), config
    )
    roots = connected_components(
        members.filter("linked").select("hub", "doc_id").union(cluster_edges)
    )

    digest_components = _sort_merge_join(min_ids, roots, "node", how="left")
    return _sort_merge_join(
        signatures, digest_components, "digest", how="left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, node, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop near duplicates, keeping the row with the minimum id in each component unchanged.

    For duplicate ids, one row with the maximum text is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(documents, config, key, text)
    dropped_ids = materialize(groups.filter("NOT kept").select("doc_id"))
    filtered = filter_by_ids(documents, dropped_ids, key, "left_anti")
    if not has_duplicate_ids(documents, key):
        return filtered
    rows = filtered.select(key, text, F.struct("*")).toDF("key", "text", "row")
    deduplicated = keep_first(rows.filter("key IS NOT NULL"), ["key"], [F.desc("text")])
    return deduplicated.union(rows.filter("key IS NULL")).select("row.*")
