"""Tests for filtering rows by ID, below and above the broadcast limit. All rows are synthetic."""

import pytest

from kerbwatt.llm import tables
from kerbwatt.llm.near_duplicates import drop_near_duplicates
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import get_executed_plan, collect_sorted_rows

KEYS = [
    None,
    7,
    7,
    -(2**63),
    2**63 - 1,
    *range(-50, 50),
    *range(0, 2**40, 2**31 + 12_345),
]
FILTER_KEYS = [None, 7, 7, 10**15, -(2**63), 8 + tables.SIEVE_BITS, *KEYS[5::3]]


@pytest.mark.parametrize(
    ("broadcast_ids", "sieve_bits"),
    [(1_000, 0), (0, tables.SIEVE_BITS), (0, 251), (0, 0)],
)
def test_all_join_strategies_return_same_rows(
    spark, monkeypatch, broadcast_ids, sieve_bits
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", broadcast_ids)
    monkeypatch.setattr(tables, "SIEVE_BITS", sieve_bits)
    df = create_local_dataframe(spark, enumerate(KEYS), "n int, id long")
    df = df.selectExpr("*", "'' AS id_page", "0 AS id_bits", "1 AS `a.b`")
    ids_df = create_local_dataframe(spark, zip(FILTER_KEYS), "chosen long")
    for how, keep_matches in [("left_semi", True), ("left_anti", False)]:
        filtered_df = tables.filter_by_ids(df, ids_df, "id", how)
        expected = [
            (n,)
            for n, key in enumerate(KEYS)
            if (key in FILTER_KEYS[1:]) == keep_matches
        ]
        assert (filtered_df.columns, collect_sorted_rows(filtered_df, "n")) == (
            df.columns,
            expected,
        )


def test_bitmap_prefilter_avoids_shuffling_unmatched_rows(spark):
    candidates_df, unmatched_df = tables._split_by_bitmap(
        spark.range(100_000), spark.range(0, 100_000, 50), "id"
    )
    assert (candidates_df.count(), unmatched_df.count()) == (2_000, 98_000)
    assert "Exchange hashpartitioning" not in get_executed_plan(unmatched_df)


def test_near_duplicate_results_are_unchanged_above_broadcast_limit(
    spark, corpus, monkeypatch
):
    df = tables.read_table(spark, corpus, "documents")
    expected = collect_sorted_rows(drop_near_duplicates(df), "doc_id")
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", 0)
    assert collect_sorted_rows(drop_near_duplicates(df), "doc_id") == expected
    assert len(expected) < df.count()
