"""Approximate nearest neighbour search by inner product over a sharded HNSW index.

Vectors are hash-partitioned by id into shards of bounded size, so clustered or duplicate vectors
cannot skew a shard. The index is a DataFrame with one row of flat arrays per shard, and can be
stored as Parquet. A search runs each bounded block of queries on every shard and merges the results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kerbwatt.llm import arrays
from kerbwatt.llm.hnsw import HnswGraph
from kerbwatt.llm.tasks import Columns, batch_builder
from kerbwatt.operators.joins import lookup
from kerbwatt.runtime import materialize

# Node i represents copies[i] identical vectors, whose ids are stored contiguously in ids.
INDEX_SCHEMA = (
    "dimensions int, shard long, points array<double>, copies array<int>, ids array<long>, "
    "layer_sizes array<int>, layers array<array<int>>"
)
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"

# The beam width scales linearly with shard size above this many nodes.
_BEAM_NODES = 8192
_PROBES, _PROBE_RECALL = 64, 0.95


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    df = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    all_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    df = df.filter(f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)")
    return df.withColumn("dimensions", F.size("vector"))


def _partition_vectors(
    df: DataFrame, partition_col: str, n_partitions: Column
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition by id within each dimensionality. Return the rows and all partition ids."""
    partition_counts = materialize(
        df.groupBy("dimensions").agg(n_partitions.alias("parts"))
    )
    joined = lookup(df, partition_counts, ["dimensions"], "inner")
    return (
        joined.withColumn(partition_col, F.pmod(F.xxhash64("id"), "parts")).drop(
            "parts"
        ),
        partition_counts.select(
            "dimensions",
            F.explode(F.expr("sequence(0, parts - 1)")).alias(partition_col),
        ),
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with an explicit partition count so AQE does not coalesce small but expensive groups."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return arrays.from_list_array(rows["vector"].combine_chunks())[0].reshape(
        len(rows), -1
    )


def _index_shard(rows: pa.Table, links: int, beam_width: int) -> Columns:
    points, nodes = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    # A fixed seed makes the random insertion order, and so each node's level, deterministic.
    insertion_order = np.random.default_rng(0).permutation(len(points))
    nodes, ids = np.unique(
        [np.argsort(insertion_order)[nodes], rows["id"].to_numpy()], axis=1
    )
    graph = HnswGraph.build(points[insertion_order], links, beam_width)
    return {
        "dimensions": [points.shape[1]],
        "shard": [rows["shard"][0].as_py()],
        "points": [graph.points.ravel()],
        "copies": [np.bincount(nodes).astype(np.int32)],
        "ids": [np.ascontiguousarray(ids)],
        "layer_sizes": [[len(layer) for layer in graph.layers]],
        "layers": [[layer.ravel() for layer in graph.layers]],
    }


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    links: int = 16,
    beam_width: int = 64,
    min_shards: int = 12,
    shard_values: int = 1 << 22,
) -> DataFrame:
    """Build a sharded HNSW index of all valid vectors, as a DataFrame with ``INDEX_SCHEMA``.

    A vector is invalid if its id is null, or if it is null, empty, all zeros, or contains a null or
    non-finite value. Each dimensionality is sharded separately, and a shard holds at most about
    ``shard_values`` vector components and graph links. Duplicate rows are indexed once, and other
    columns are ignored.
    """
    total_values = F.sum(F.col("dimensions") + 2 * links)
    n_shards = F.greatest(F.ceil(total_values / shard_values), F.lit(min_shards))
    sharded, _ = _partition_vectors(
        _filter_valid_vectors(vectors, key, vector), "shard", n_shards
    )
    build_batch = batch_builder(INDEX_SCHEMA)
    return _repartition_and_group(sharded, "dimensions", "shard").applyInArrow(
        lambda shard: pa.table(build_batch(_index_shard(shard, links, beam_width))),
        INDEX_SCHEMA,
    )


def _tune_beam_width(
    graph: HnswGraph, sample_queries: np.ndarray, k: int, beam_width: int
) -> int:
    """Scale the beam width to the graph size, then double it until sample recall@k meets the target."""
    n_nodes = len(graph.points)
    beam_width = max(beam_width, k, beam_width * n_nodes // _BEAM_NODES)
    if beam_width >= n_nodes:
        return n_nodes
    exact_scores = sample_queries @ graph.points.T
    # Measure recall by score so that tied nodes are interchangeable.
    kth_scores = np.array([[np.partition(scores, -k)[-k]] for scores in exact_scores])
    while beam_width < n_nodes:
        scores = np.take_along_axis(
            exact_scores, graph.search(sample_queries, beam_width), 1
        )
        if (
            np.minimum((scores >= kth_scores).sum(axis=1), k).mean()
            >= _PROBE_RECALL * k
        ):
            return beam_width
        beam_width *= 2
    return n_nodes


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> Columns:
    if not len(shard) or not len(queries):
        return {"query_id": [], "vec_id": [], "score": []}
    fields = {
        name: shard[name][0].values for name in ("points", "copies", "ids", "layers")
    }
    vectors = _to_matrix(queries)
    id_counts = fields["copies"].to_numpy()
    ids = fields["ids"].to_numpy()
    layers = zip(fields["layers"], shard["layer_sizes"][0].as_py())
    graph = HnswGraph(
        fields["points"].to_numpy().reshape(len(id_counts), -1),
        [layer.values.to_numpy().reshape(size, -1) for layer, size in layers],
    )
    results = {"query_id": [], "vec_id": [], "score": []}
    offsets = arrays.sizes_to_offsets(id_counts)
    sample_order = np.lexsort(
        (*vectors.T, arrays.mix64(queries["id"].to_numpy().view(np.uint64)))
    )
    nearest = graph.search(
        vectors,
        _tune_beam_width(graph, vectors[sample_order[:_PROBES]], k + 1, beam_width),
    )
    for query_id, vector, nodes in zip(queries["id"].to_pylist(), vectors, nearest):
        nodes = nodes[nodes >= 0]
        # Sum sequentially so that identical vectors get the same score in every shard.
        scores = np.cumsum(graph.points[nodes] * vector, axis=1)[:, -1]
        counts = np.minimum(id_counts[nodes], k + 1)
        candidate_ids = ids[arrays.concat_ranges(offsets[nodes], counts)]
        scores = np.repeat(scores, counts)
        order = np.lexsort((candidate_ids, -scores))
        top_k = order[candidate_ids[order] != query_id][:k]
        for name, values in zip(
            results,
            (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k]),
        ):
            results[name].append(values)
    return {name: np.concatenate(values) for name, values in results.items()}


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    beam_width: int = 96,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact inner product ``score``.

    Each valid query gets its approximate ``k`` nearest neighbours of the same dimensionality, or
    all of them if there are fewer, excluding its own id. Ties are broken by ascending id. Duplicate
    queries are searched once, and different queries with the same id share one ranking. An empty
    index or query set gives an empty result.

    ``beam_width`` is the minimum search width. It is scaled with shard size, then increased until
    a sample of each query block reaches 95% recall against brute-force search of that shard.
    """
    index = materialize(index)
    n_blocks = F.ceil(F.count("*") / block_rows)
    query_rows, all_blocks = _partition_vectors(
        _filter_valid_vectors(queries, key, vector).distinct(), "block", n_blocks
    )
    max_shard_ids = index.groupBy("dimensions").agg(F.max("shard").alias("last"))
    shard_queries = lookup(query_rows, max_shard_ids, ["dimensions"], "inner")
    shard_queries = shard_queries.withColumn(
        "shard", F.explode(F.expr("sequence(0, last)"))
    )
    keys = "dimensions", "shard", "block"
    replicated_index = lookup(index, all_blocks, ["dimensions"], "inner")

    build_batch = batch_builder(_SEARCH_RESULT_SCHEMA)
    cogrouped = _repartition_and_group(replicated_index, *keys).cogroup(
        _repartition_and_group(shard_queries, *keys)
    )
    candidates = cogrouped.applyInArrow(
        lambda shard, block: pa.table(
            build_batch(_search_shard(shard, block, k, beam_width))
        ),
        _SEARCH_RESULT_SCHEMA,
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
