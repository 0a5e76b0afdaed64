"""Tests for near-duplicate grouping against an all-pairs comparison. All texts are synthetic."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from kerbwatt.llm import near_duplicates, queries, sketches, specs
from kerbwatt.llm.arrays import sizes_to_offsets
from kerbwatt.llm.components import connected_components
from kerbwatt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from kerbwatt.llm.prefix_cells import split_skewed_groups
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    run_sql,
    stored,
    words,
)


@pytest.mark.parametrize("size", [3, 30, 3_000])
def test_minhash_sketches_are_dense_and_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, (300, size), np.uint64)
    pairs = np.hstack([hashes[:, : size * 2 // 3], hashes[:, size // 3 :]])
    signatures = sketches.minhash_sketches(
        pairs.ravel(), sizes_to_offsets([size * 2 // 3] * 600), 128
    )
    assert (signatures < 2**63).all()
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() <= 1.15 * np.sqrt(2 / 9 / 128)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 100),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    expected = [(node, 0) for node in range(1, 40)]
    expected += [(node, 100) for node in [*range(101, 400), 900]]
    assert collect_sorted_rows(components_df) == expected


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = words(rng, 1)[0]
    return edited


def test_variant_chain_and_boilerplate_groups_match_brute_force(spark):
    rng = random.Random(6)
    original, boilerplate, revision = (words(rng, count) for count in (200, 60, 150))
    variants = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(150)]
    variants += [apply_random_edits(rng, variant, 2) for variant in variants[:60]]
    chain = [revision := apply_random_edits(rng, revision, 2) for _ in range(30)]
    boilerplate_docs = [
        boilerplate + words(rng, rng.randrange(1, 25)) for _ in range(120)
    ]
    texts = [" ".join(tokens) for tokens in variants + chain + boilerplate_docs]
    rng.shuffle(texts)
    df = make_documents(spark, texts)
    groups_df = near_duplicate_groups(
        df, SimilarityConfig(threshold=0.85, tile_rows=16)
    )
    expected = run_sql(specs.NEAR_DUPLICATE_GROUPS, documents=df.toArrow())
    assert_tables_equal(groups_df.toArrow(), expected)


def test_boilerplate_candidates_are_pruned_before_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(7)
    original_tiles = near_duplicates._tiles
    tile_row_counts = []
    boilerplate = words(rng, 70)
    texts = [" ".join(boilerplate + words(rng, 30)) for _ in range(600)]

    def spy_on_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    assert (
        near_duplicate_groups(make_documents(spark, texts)).where("NOT kept").isEmpty()
    )
    assert tile_row_counts == [0]


def test_templated_page_groups_match_brute_force(spark):
    rng = random.Random(9)
    template = words(rng, 100)
    slot_values = [words(rng, 7) for _ in range(7)]
    pages = [list(template) for _ in range(500)]
    for page in pages:
        page[8:90:12] = map(rng.choice, slot_values)
    df = make_documents(spark, map(" ".join, pages))
    actual = near_duplicate_groups(
        df, SimilarityConfig(threshold=0.85, tile_rows=16)
    ).toArrow()
    assert_tables_equal(
        actual, run_sql(specs.NEAR_DUPLICATE_GROUPS, documents=df.toArrow())
    )
    assert not all(actual["kept"].to_pylist())


def test_splitting_skewed_groups_colocates_similar_sets_and_reduces_replication(spark):
    values = np.random.default_rng(10).integers(0, 12, (40_000, 12))
    shingles = (5 * (values + 12 * np.arange(12)))[:, :, None] + np.arange(5)
    sets = pd.DataFrame(
        {"elements": list(shingles.reshape(-1, 60)), "slack": 24, "outsider": True}
    )
    sets = sets.assign(doc_id=sets.index, crowd=(sets.index >= 8_000).astype(int))
    cells = (
        split_skewed_groups(spark.createDataFrame(pa.table(sets)), tile_rows=128)
        .toArrow()
        .to_pandas()
    )

    small_group_cells = cells[cells.crowd == 0].groupby("doc_id").cell.agg(set)
    for left_id in range(8_000):
        for right_id in np.flatnonzero(
            (values[:left_id] != values[left_id]).sum(axis=1) <= 4
        ):
            assert small_group_cells[left_id] & small_group_cells[right_id]
    cell_sizes = cells.groupby(["crowd", "cell"]).size()
    replication = (cell_sizes * np.ceil(cell_sizes / 128)).groupby("crowd").sum() / [
        8_000,
        32_000,
    ]
    # Without splitting, each set would be replicated to 63 tiles (small group) or 250 (large group).
    assert replication[0] < 25 and replication[1] < 2 * replication[0], replication


def test_threshold_is_exact_and_case_folding_is_ascii_only(spark):
    tokens = words(random.Random(8), 104)
    texts = [" ".join(tokens), "\t".join(tokens[:84]).upper(), " ".join(tokens[21:])]
    texts += ["É a", "é a", "É  A"]
    actual = collect_sorted_rows(near_duplicate_groups(make_documents(spark, texts)))
    assert [row[1:3] for row in actual] == [
        (100, 0),
        (80, 0),
        (79, 2),
        (1, 3),
        (1, 4),
        (1, 3),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents(spark, "kept", "component_id", "digest", "a.b")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
    ]
    assert near_duplicate_groups(df.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql(
        specs.NEAR_DUPLICATE_GROUPS, documents=stored(corpus, "documents")
    )
    assert_tables_equal(queries.near_duplicates(spark, corpus).toArrow(), expected)
