"""Lloyd's k-means in exact integer arithmetic, with vectors partitioned by row and dimension.

Each task holds tiles from one column block and needs only that slice of the centroids. Partial
distances are summed by key, cluster assignments are joined back to the tiles, and each column block
then updates its own centroid slice. After the initial partitioning, only distances, labels and sums
are shuffled, and no key holds more than one tile, regardless of cluster skew.
"""

from __future__ import annotations

import io
import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm.tasks import batch_builder, broadcast_model
from kerbwatt.runtime import create_local_dataframe, materialize

# Approximate maximum number of tasks whose partial sums are merged by one reducer.
_FAN_IN = 256

_MAX_LONG = 2**63 - 1

_as_python_integers = np.frompyfunc(int, 1, 1)

# One matrix of Python integers per column block, with one row per centroid.
Slices = list[np.ndarray]


@dataclass(frozen=True)
class KMeansConfig:
    """Configuration for k-means clustering.

    Attributes:
        clusters: Number of centroids.
        iterations: Maximum number of centroid updates before the final assignment. Iteration
            stops early once no centroid changes, as further updates would have no effect.
        scale: Quantisation factor. A component ``x`` becomes the integer ``floor(scale * x)``.
        seed: Initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``.
        block_columns: Columns per tile. Affects the execution plan but not the result.
        block_rows: Maximum rows per tile. Affects the execution plan but not the result.
    """

    clusters: int = 16
    iterations: int = 3
    scale: float = 64
    seed: int = 1
    block_columns: int = 16
    block_rows: int = 4_096

    def __post_init__(self) -> None:
        if min(self.clusters, self.block_columns, self.block_rows) < 1:
            raise ValueError("clusters and the sides of a tile must number one or more")


class KMeansResult(NamedTuple):
    """The ``centroids`` in order, and each vector's ``vec_id``, ``cluster`` and ``distance``."""

    centroids: list[list[int]]
    members: DataFrame

    def with_inertia(self) -> DataFrame:
        """Return the members with per-cluster ``cluster_inertia`` and overall ``inertia``.

        Inertia is the sum of squared distances, or null if that overflows a long.
        """
        sum_sql = "if(count({0}) = count(*), try_sum({0}), NULL)"
        grouped = self.members.groupBy("cluster")
        sums = materialize(
            grouped.agg(F.expr(sum_sql.format("distance")).alias("cluster_inertia"))
        )
        inertia = sums.selectExpr(sum_sql.format("cluster_inertia")).scalar()
        return self.members.join(F.broadcast(sums), "cluster").select(
            *self.members.columns, "cluster_inertia", inertia.alias("inertia")
        )


def _narrowed(whole: np.ndarray) -> np.ndarray:
    """Downcast integer-valued doubles to the smallest integer type, if guaranteed to be exact."""
    max_abs = int(np.abs(whole).max(initial=0))
    return whole.astype(np.min_scalar_type(-max_abs - 1)) if max_abs < 2**53 else whole


def _to_exact_dtype(*matrices: np.ndarray, limit: int) -> list[np.ndarray]:
    """Cast to doubles if no magnitude exceeds ``limit``, else to arbitrary-precision integers."""
    if all(np.abs(matrix).max(initial=0) <= limit for matrix in matrices):
        return [matrix.astype(np.float64) for matrix in matrices]
    return [_as_python_integers(matrix) for matrix in matrices]


def _partial_distances(
    tile: np.ndarray, centroids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute squared distances from each row to each centroid over the tile's columns only."""
    tile, centroids = _to_exact_dtype(
        tile, centroids, limit=math.isqrt(2**50 // dimensions)
    )
    distances = (
        (tile * tile).sum(1)[:, None] - 2 * tile @ centroids.T + (centroids**2).sum(1)
    )
    return distances if distances.dtype == object else _narrowed(distances)


def _add_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dtype = object if object in (left.dtype, right.dtype) else np.int64
    return left.astype(dtype) + right.astype(dtype)


def _cluster_sums(tile: np.ndarray, labels: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the column sums for each cluster, with its row count as the last column."""
    (augmented,) = _to_exact_dtype(
        np.insert(tile, tile.shape[1], 1, axis=1), limit=2**52 // len(tile)
    )
    is_member = (labels == np.arange(n_clusters)[:, None]).astype(augmented.dtype)
    return _as_python_integers(is_member @ augmented)


def _update_centroids(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    totals, counts = sums[:, :-1], sums[:, -1:]
    return np.where(counts > 0, totals // np.maximum(counts, 1), centroids)


def _build_row_blocks(points: DataFrame, block_rows: int) -> DataFrame:
    """Pack vectors into blocks of ``ids`` and ``matrix``, materialised for consistent retries."""
    schema = "ids array<long>, matrix binary"
    build_batch = batch_builder(schema)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                rows = batch[start : start + block_rows]
                buf = io.BytesIO()
                quantised = np.floor(rows["scaled"].flatten().to_numpy()).reshape(
                    len(rows), -1
                )
                np.save(buf, _narrowed(quantised))
                yield build_batch(
                    {"ids": [rows["vec_id"].to_pylist()], "matrix": [buf.getvalue()]}
                )

    return materialize(points.mapInArrow(pack_blocks, schema))


class _Tiles:
    """The vectors as an RDD of tiles keyed by ``row_block * width + column_block``.

    The partition count is a multiple of ``width``, so hash partitioning gives each task tiles from
    a single column block.
    """

    def __init__(self, blocks: RDD, dimensions: int, column_splits: range) -> None:
        self.dimensions = dimensions
        self.width = width = len(column_splits) + 1
        parallelism = max(blocks.getNumPartitions(), blocks.context.defaultParallelism)
        self.tasks = -(-parallelism // width) * width

        def split_block(block: tuple[int, bytes]) -> Iterator[tuple[int, np.ndarray]]:
            tiles = np.hsplit(np.load(io.BytesIO(block[1])), column_splits)
            return enumerate(map(np.ascontiguousarray, tiles), start=block[0] * width)

        self.tiles = blocks.flatMap(split_block).partitionBy(self.tasks)

    def nearest(self, slices: Broadcast[Slices]) -> RDD:
        """Return each row's nearest centroid and squared distance, keyed by row block.

        Ties go to the lowest centroid index.
        """
        width, dimensions = self.width, self.dimensions

        def compute_distances(tile: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
            row_block, col_block = divmod(tile[0], width)
            return row_block, _partial_distances(
                tile[1], slices.value[col_block], dimensions
            )

        distances = self.tiles.map(compute_distances).reduceByKey(
            _add_distances, self.tasks
        )
        return distances.mapValues(
            lambda whole: (_narrowed(whole.argmin(1)), whole.min(1))
        )

    def moved(self, slices: Broadcast[Slices]) -> Slices:
        """Run one iteration and return the new centroid slices, each computed by its own shard."""
        width = self.width
        n_salts = -(-self.tasks // self.width // _FAN_IN)

        def replicate_labels(
            block: tuple[int, tuple],
        ) -> Iterator[tuple[int, np.ndarray]]:
            row_block, (labels, _) = block
            return (
                (row_block * width + col_block, labels) for col_block in range(width)
            )

        def sum_by_cluster(labelled_tile: tuple[int, tuple]) -> tuple[int, np.ndarray]:
            tile_id, (tile, labels) = labelled_tile
            return tile_id % (n_salts * width), _cluster_sums(
                tile, labels, len(slices.value[0])
            )

        def update_slice(shard: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
            return shard[0], _update_centroids(slices.value[shard[0]], shard[1])

        labels = self.nearest(slices).flatMap(replicate_labels).partitionBy(self.tasks)
        sums = self.tiles.join(labels, self.tasks).map(sum_by_cluster)
        if n_salts > 1:
            salted_sums = sums.reduceByKey(operator.add, n_salts * width)
            sums = salted_sums.map(lambda kv: (kv[0] % width, kv[1]))
        updated = sums.reduceByKey(operator.add, width).map(update_slice).collectAsMap()
        return [
            updated.get(col_block, current)
            for col_block, current in enumerate(slices.value)
        ]


def _cluster_assignments(
    block: tuple[list[int], tuple[np.ndarray, np.ndarray]],
) -> tuple[list, list, list]:
    ids, (labels, distances) = block
    nullable_distances = [
        dist if dist <= _MAX_LONG else None for dist in distances.tolist()
    ]
    return ids, labels.tolist(), nullable_distances


def _init_centroids(points: DataFrame, config: KMeansConfig) -> list[list[int]]:
    id_hash = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sample = (
        points.orderBy(id_hash.asc_nulls_last(), "scaled")
        .limit(config.clusters)
        .collect()
    )
    return [[math.floor(x) for x in row.scaled] for row in sample]


def cluster_vectors(
    df: DataFrame,
    dimensions: int,
    config: KMeansConfig = KMeansConfig(),
    key: str = "vec_id",
    vector_col: str = "embedding",
    start: Sequence[Sequence[int]] | None = None,
) -> KMeansResult:
    """Cluster all vectors that have ``dimensions`` components, each finite after scaling.

    Other vectors, including nulls, are filtered out. Distances are squared, and ties go to the
    lowest centroid index. Each centroid is updated to the floor of its cluster's mean, or left
    unchanged if the cluster is empty. Arithmetic is exact at any magnitude, so the result does not
    depend on partitioning; a distance that overflows a long is reported as null.

    Duplicate rows are each counted and returned. Rows with a null id are chosen last as initial
    centroids. Fewer vectors than clusters yields fewer centroids, and no vectors yields an empty
    result. Other columns are ignored. Only the centroids, ``clusters * dimensions`` integers, are
    collected to the driver.

    Pass the centroids of an earlier run as ``start`` to warm-start from them. This resumes that run
    exactly or, with zero iterations, assigns new vectors to its clusters.
    """
    if start is not None and {len(centroid) for centroid in start} != {dimensions}:
        raise ValueError(f"start from one or more centroids of {dimensions} components")
    spark = df.sparkSession
    scaled = F.transform(
        F.col(vector_col).cast("array<double>"), lambda x: x * float(config.scale)
    )
    points = df.select(
        F.col(key).cast("long").alias("vec_id"), scaled.alias("scaled")
    ).filter(
        f"size(scaled) = {dimensions} AND forall(scaled, x -> abs(x) < double('inf'))"
    )
    initial_centroids = _init_centroids(points, config) if start is None else start
    if len(initial_centroids) == 0:
        return KMeansResult(
            [],
            create_local_dataframe(
                spark, [], "vec_id long, cluster int, distance long"
            ),
        )

    column_splits = range(config.block_columns, dimensions, config.block_columns)
    slices = np.hsplit(
        _as_python_integers(np.array(initial_centroids, object)), column_splits
    )
    blocks = _build_row_blocks(points, config.block_rows).rdd.zipWithUniqueId()
    tiles = _Tiles(
        blocks.map(lambda block: (block[1], block[0].matrix)), dimensions, column_splits
    )
    for _ in range(config.iterations):
        previous_slices = slices
        slices = tiles.moved(broadcast_model(spark, slices))
        if all(map(np.array_equal, previous_slices, slices)):
            break

    ids = blocks.map(lambda block: (block[1], block[0].ids)).partitionBy(tiles.tasks)
    assignments = (
        ids.join(tiles.nearest(broadcast_model(spark, slices)), tiles.tasks)
        .values()
        .map(_cluster_assignments)
    )
    schema = "vec_id array<long>, cluster array<int>, distance array<long>"
    assignments_df = materialize(
        spark.createDataFrame(assignments, schema, verifySchema=False)
    )
    members = assignments_df.select(F.inline(F.arrays_zip(*assignments_df.columns)))
    return KMeansResult(np.hstack(slices).tolist(), members)
