"""Tests for dimension-sharded k-means against a Python reference. All vectors are synthetic."""

import math
import random
from hashlib import sha256

import pytest

from kerbwatt.llm import centroids, queries, specs
from kerbwatt.llm.centroids import KMeansConfig, cluster_vectors
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.corpora import run_sql, stored

INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0] * 4,
    [1.0] * 6,
    *([x, 0, 0, 0, 0] for x in (None, math.nan, -math.inf)),
]


def make_vectors(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'extra' AS cluster", "0 AS scaled").repartition(3)


def reference_lloyd(rows, config):
    def sampling_key(point):
        return (
            point[0] is None,
            sha256(f"{config.seed}:{point[0]}".encode()).hexdigest(),
        )

    def assign_clusters():
        for key, point in points:
            sq_distances = [
                sum((x - y) ** 2 for x, y in zip(point, centre)) for centre in centres
            ]
            yield key, sq_distances.index(min(sq_distances)), min(sq_distances)

    points = [
        (key, [math.floor(config.scale * x) for x in vector]) for key, vector in rows
    ]
    centres = [
        point for _, point in sorted(points, key=sampling_key)[: config.clusters]
    ]
    for _ in range(config.iterations):
        labels = [cluster for _, cluster, _ in assign_clusters()]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centres[cluster] = [sum(axis) // len(members) for axis in zip(*members)]
    return centres, [
        (*row[:2], row[2] if row[2] < 2**63 else None) for row in assign_clusters()
    ]


def assert_matches_reference_lloyd(spark, rows, config):
    result = cluster_vectors(
        make_vectors(spark, rows + list(enumerate(INVALID_EMBEDDINGS, 9_000))),
        5,
        config,
    )
    centres, members = reference_lloyd(rows, config)
    assert result.centroids == centres
    assert sorted(collect_sorted_rows(result.members), key=repr) == sorted(
        members, key=repr
    )
    return result


@pytest.mark.parametrize(("block_columns", "fan_in"), [(2, 1), (5, 256)])
def test_handles_ties_duplicates_and_skew_in_any_tiling(
    spark, monkeypatch, block_columns, fan_in
):
    monkeypatch.setattr(centroids, "_FAN_IN", fan_in)
    rng = random.Random(1)
    rows = [
        (key, [rng.randint(-5, 5) / 2 * (key % 3) for _ in range(5)])
        for key in range(300)
    ]
    rows += [rows[7], (None, [1.0] * 5)]
    config = KMeansConfig(
        9, iterations=2, scale=1, block_columns=block_columns, block_rows=16
    )
    assert_matches_reference_lloyd(spark, rows, config)


def test_large_components_are_clustered_exactly(spark):
    rng = random.Random(2)
    magnitudes = [1, 3e5, 1e7, 1e14, 3e38] * 8
    rows = [
        (key, [rng.uniform(-x, x) for _ in range(5)])
        for key, x in enumerate(magnitudes)
    ]
    result = assert_matches_reference_lloyd(
        spark, rows, KMeansConfig(6, 1, block_columns=2, block_rows=1)
    )
    assert collect_sorted_rows(result.with_inertia().select("inertia").distinct()) == [
        (None,)
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_vectors_than_clusters(spark, count):
    rows = [(key, [float(key)] * 5) for key in range(count)]
    result = assert_matches_reference_lloyd(spark, rows, KMeansConfig(iterations=1))
    assert (
        collect_sorted_rows(result.with_inertia(), "cluster_inertia", "inertia")
        == [(0, 0)] * count
    )


def test_clustering_resumes_from_centroids_and_stops_on_convergence(spark, monkeypatch):
    rows = [(key, [float(key**2)] * 5) for key in range(12)]
    history = [
        reference_lloyd(rows, KMeansConfig(2, iterations))[0]
        for iterations in range(20)
    ]
    original_update = centroids._Tiles.moved
    updates = []

    def record_update(tiles, slices):
        updates.append(original_update(tiles, slices))
        return updates[-1]

    monkeypatch.setattr(centroids._Tiles, "moved", record_update)
    result = cluster_vectors(
        make_vectors(spark, rows), 5, KMeansConfig(2, 49), start=history[1]
    )
    assert (result.centroids, collect_sorted_rows(result.members)) == reference_lloyd(
        rows, KMeansConfig(2, 50)
    )
    assert len(updates) == history.index(result.centroids)


def test_new_vectors_are_assigned_to_given_centroids(spark):
    initial = [[0] * 5, [128] * 5, [2**70 + 1] * 5]
    rows = [(1, [0.0] * 5), (2, [1.0] * 5), (3, [1.5] * 5), (4, None)]
    result = cluster_vectors(
        make_vectors(spark, rows), 5, KMeansConfig(iterations=0), start=initial
    )
    assert collect_sorted_rows(result.members) == [
        (1, 0, 0),
        (2, 0, 5 * 64**2),
        (3, 1, 5 * 32**2),
    ]
    empty_result = cluster_vectors(make_vectors(spark, []), 5, start=initial)
    assert (
        empty_result.centroids == result.centroids == initial
        and empty_result.members.isEmpty()
    )
    for invalid_centroids in ([], [[0] * 4]):
        with pytest.raises(ValueError, match="5 components"):
            cluster_vectors(make_vectors(spark, rows), 5, start=invalid_centroids)


def test_embedding_clusters_query_matches_sql_spec(spark, corpus):
    expected = run_sql(
        specs.EMBEDDING_CLUSTERS, embeddings=stored(corpus, "embeddings")
    )
    assert_tables_equal(queries.embedding_clusters(spark, corpus).toArrow(), expected)


def test_embedding_clusters_query_handles_empty_input(spark, tmp_path):
    make_vectors(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []
