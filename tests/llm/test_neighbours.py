"""Tests for approximate nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from kerbwatt.llm import queries, specs
from kerbwatt.llm.hnsw import HnswGraph
from kerbwatt.llm.neighbours import build_index, nearest_neighbours
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import run_sql, stored


def make_vectors(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")


@pytest.mark.parametrize("shape", ["even", "uneven lengths", "tight clusters"])
def test_hnsw_recall_when_graph_is_much_larger_than_beam_width(shape):
    rng = np.random.default_rng(15)
    vectors = rng.normal(size=(3_000, 32))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (3_000, 1))
    if shape == "tight clusters":
        vectors = vectors * 0.01 + rng.normal(size=(20, 32))[rng.integers(0, 20, 3_000)]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = HnswGraph.build(vectors, links=16, beam=64)
    assert [len(layer) for layer in graph.layers] == [3_000, 187, 11]
    actual = graph.search(vectors[::10], beam=64)[:, :10]
    expected = np.argsort(-vectors[::10] @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                len(set(approx_ids) & set(exact_ids)) / 10
                for approx_ids, exact_ids in zip(actual, expected)
            ]
        )
        >= 0.9
    )


def test_persisted_index_handles_edge_cases_and_ties(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (2, [3.0, 5.0]), (3, [-1.0, 0.0]), (4, [1.0]), (5, [2.0])]
    rows += [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    rows += [(vec_id, [2.0, vec_id % 2]) for vec_id in range(100, 400)]
    df = make_vectors(spark, rows).selectExpr(
        "*", "'extra' AS shard", "'extra' AS score"
    )
    build_index(df, min_shards=3).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert collect_sorted_rows(
        nearest_neighbours(index_df, df.where("vec_id NOT BETWEEN 101 AND 399"), 3)
    ) == [
        (query_id, rank, vec_id, score)
        for query_id, neighbours in {
            1: {2: 3, 100: 2, 101: 2},
            2: {101: 11, 103: 11, 105: 11},
            3: {1: -1, 100: -2, 101: -2},
            4: {5: 2},
            5: {4: 2},
            100: {2: 6, 101: 4, 102: 4},
        }.items()
        for rank, (vec_id, score) in enumerate(neighbours.items(), 1)
    ]
    assert nearest_neighbours(index_df, df.limit(0), 3).collect() == []
    assert nearest_neighbours(build_index(df.limit(0)), df, 3).collect() == []


def test_shards_and_blocks_stay_bounded_under_data_skew(spark):
    df = make_vectors(
        spark,
        [(vec_id, [1.0, vec_id if vec_id % 3 else 0.0]) for vec_id in range(600)] * 2,
    )
    index_df = build_index(df, links=4, min_shards=1, shard_values=2_000)
    assert max(len(shard.ids) for shard in index_df.collect()) < 300
    neighbours_df = nearest_neighbours(
        index_df, df.where("vec_id % 3 = 1"), 2, block_rows=150
    )
    assert set(
        collect_sorted_rows(neighbours_df.where("query_id != 598"), "rank", "vec_id")
    ) == {(1, 599), (2, 598)}
    assert neighbours_df.count() == 400


@pytest.mark.parametrize(
    ("size", "links", "shards"),
    [(6_000, 4, 1), (24_000, 16, 3)],
    ids=["sparse graph", "merged"],
)
def test_recall_when_shards_are_much_larger_than_beam_width(spark, size, links, shards):
    vectors = np.random.default_rng(16).normal(size=(size, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_vectors(spark, enumerate(vectors.tolist()))
    index_df = build_index(df, links=links, min_shards=shards)
    neighbours_df = nearest_neighbours(index_df, df.where("vec_id < 200"), 20)
    exact_neighbours = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, 1:21].tolist()
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in enumerate(exact_neighbours)
        for vec_id in vec_ids
    }
    assert len(
        expected & set(collect_sorted_rows(neighbours_df, "query_id", "vec_id"))
    ) >= 0.9 * len(expected)


def test_recall_on_stored_embeddings(spark, corpus):
    expected = run_sql(
        specs.EXACT_NEAREST_EMBEDDINGS, embeddings=stored(corpus, "embeddings")
    )
    actual = queries.nearest_embeddings(spark, corpus).toPandas()
    matched = actual.merge(
        expected.to_pandas(), on=["query_id", "vec_id"], validate="1:1"
    )
    assert len(actual) == len(expected) and len(matched) >= 0.99 * len(expected)
    assert np.allclose(matched.score_x, matched.score_y, rtol=1e-12, atol=0)
