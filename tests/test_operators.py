"""Tests for DataFrame operators, using known examples and brute-force reference results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from kerbwatt.operators import columns, grids, joins, keys, ordering, reshape
from kerbwatt.operators.screening import DataQualityError, ValidationPipeline
from kerbwatt.runtime import create_local_dataframe
from tests.building import grid
from tests.comparing import get_final_plan, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    rows = [(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, None)]
    return create_local_dataframe(spark, rows, "key int, value string")


def test_lookup_matches_null_keys_only_when_enabled(spark, pairs):
    lookup_df = create_local_dataframe(
        spark, [(2, "two"), (None, "none")], "key int, label string"
    )
    joined_df = joins.lookup(pairs, lookup_df, ["key"], "inner")
    assert collect_sorted_rows(joined_df) == [(2, "b", "two"), (2, "c", "two")]
    assert (
        joins.lookup(pairs, lookup_df, ["key"], "inner", match_nulls=True).count() == 4
    )
    assert joins.lookup(pairs, lookup_df, ["key"]).count() == 6


def test_unique_and_duplicate_rows_are_complements(pairs):
    assert collect_sorted_rows(joins.unique_rows(pairs, ["key"])) == [
        (1, "a"),
        (3, None),
    ]
    assert collect_sorted_rows(joins.duplicate_rows(pairs, ["key"]), "value") == list(
        zip("bcde")
    )


def test_collapse_by_key_returns_null_values_for_ambiguous_key(pairs):
    assert (2, 2, None) in collect_sorted_rows(
        joins.collapse_by_key(pairs, ["key"], "n")
    )


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    old_df = create_local_dataframe(spark, [(1, "x"), (1, "x")], "a int, b string")
    new_df = create_local_dataframe(spark, [(True, 2)], "c boolean, a int")
    assert collect_sorted_rows(columns.union_by_name([old_df, new_df])) == [
        (1, "x", None),
        (1, "x", None),
        (2, None, True),
    ]


def test_require_columns_reports_missing_columns():
    with pytest.raises(
        columns.MissingColumnsError, match=r"feed lacks the columns \['mes'\]"
    ):
        columns.require_columns(["ANO"], ["ano", "mes"], "feed")


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_forward_fill_is_independent_of_block_size(spark, monkeypatch, block_rows):
    monkeypatch.setattr(grids, "BLOCK_ROWS", block_rows)
    rng, rows, expected = random.Random(1), [], []
    for sheet in "abc":
        last_value = None
        for position in sorted(rng.sample(range(400), 120)):
            value = f"{sheet}{position}" if rng.random() < 0.05 else None
            last_value = value or last_value
            rows.append((sheet, position, value))
            expected.append((sheet, position, last_value))
    rng.shuffle(rows)
    df = create_local_dataframe(
        spark, rows, "file_name string, row_idx bigint, value string"
    )
    filled_df = grids.forward_fill(grids.assign_blocks(df), "value").drop("block")
    assert collect_sorted_rows(filled_df) == expected


def test_keep_first_treats_null_as_a_key(pairs):
    deduplicated_df = ordering.keep_first(pairs, ["key"], [F.desc("value")])
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "e"),
        (1, "a"),
        (2, "c"),
        (3, None),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_contiguous_and_ordered_across_partitions(spark):
    values = random.Random(2).sample(range(10_000), 500)
    df = create_local_dataframe(spark, zip(values), "value int")
    numbered_df = ordering.with_row_numbers(df, ["value"], "n")
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted(values), start=1))
    assert ordering.with_row_numbers(df.limit(0), ["value"], "n").isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_accumulate_across_partitions(spark):
    amounts = random.Random(3).choices([None, -2, 1, 5], k=300)
    df = create_local_dataframe(
        spark, enumerate(amounts), "position int, amount bigint"
    )
    totals_df = ordering.with_running_totals(df, ["position"], {"total": "amount"})
    expected = accumulate(amount or 0 for amount in amounts)
    assert collect_sorted_rows(totals_df, "position", "total") == list(
        enumerate(expected)
    )


@pytest.mark.usefixtures("many_partitions")
def test_ties_get_same_rank_within_each_group(spark):
    rng = random.Random(4)
    rows = [
        (
            row_id,
            rng.choice("xy"),
            rng.choice([None, 7.0, 7.0, float(rng.randrange(40))]),
        )
        for row_id in range(300)
    ]
    df = create_local_dataframe(spark, rows, "number int, side string, value double")
    ranked_df = ordering.with_ranks(df, F.col("value"), "rank", within=["side"])

    def compute_expected_rank(side, value):
        return 1 + sum(s == side and v is not None and v > value for _, s, v in rows)

    assert collect_sorted_rows(ranked_df) == [
        (n, s, v, None if v is None else compute_expected_rank(s, v))
        for n, s, v in rows
    ]


def test_unpivot_series_keeps_values_and_flags_aligned(spark):
    schema = "id int, d1 string, v1 string, d2 string, v2 string"
    df = create_local_dataframe(spark, [(1, "5", "V", None, "N")] * 2, schema)
    unpivoted_df = reshape.unpivot_series(
        df, {"value": ["d1", "d2"], "flag": ["v1", "v2"]}, "day"
    )
    assert (
        collect_sorted_rows(unpivoted_df)
        == [(1, 1, "5", "V")] * 2 + [(1, 2, None, "N")] * 2
    )


def test_explode_range_handles_large_ranges_and_max_bigint(spark):
    max_bigint = 2**63 - 1
    bounds = [(1, 10_000), (5, 3), (None, 4), (max_bigint - 1, max_bigint)]
    df = create_local_dataframe(spark, bounds, "low bigint, high bigint")
    exploded_df = reshape.explode_range(df, F.col("low"), F.col("high"), "n")
    assert collect_sorted_rows(exploded_df, "n") == list(
        zip([*range(1, 10_001), max_bigint - 1, max_bigint])
    )


def test_two_row_headers_assign_column_name_to_every_cell(spark, monkeypatch):
    monkeypatch.setattr(grids, "BLOCK_ROWS", 1)
    sheets_df = grid(
        spark,
        full={
            0: ["x", "Total", None, " Alquiler", "", None],
            1: ["y", "Total", "<45", "Total", "<45"],
            2: list("abcdefg"),
        },
        headless={2: ["a", None, "c"]},
    )
    named_cells = collect_sorted_rows(
        grids.promote_headers(sheets_df, 0, ["ID"]),
        "file_name",
        "col_idx",
        "column_name",
    )
    full_sheet_columns = [
        "ID",
        "Total__Total",
        "<45",
        "Alquiler__Total",
        "<45_1",
        "",
        "_1",
    ]
    assert [name for *_, name in named_cells] == [*full_sheet_columns, "ID", "_1"]


def test_validation_accounts_for_every_row(pairs):
    pipeline = (
        ValidationPipeline(pairs)
        .shared()
        .require({"no key": F.col("key") > 0, "no value": F.isnotnull("value")})
        .require_unique(["key"], "repeated")
        .report("survivor", lambda df: df)
    )
    audit = pipeline.audit()
    assert (
        collect_sorted_rows(audit.rows)
        == collect_sorted_rows(pipeline.rows)
        == [(1, "a")]
    )
    assert collect_sorted_rows(audit.findings) == [
        ("quarantined", "no key", '{"key":null,"value":"d"}'),
        ("quarantined", "no key", '{"key":null,"value":"e"}'),
        ("quarantined", "no value", '{"key":3,"value":null}'),
        ("quarantined", "repeated", '{"key":2,"value":"b"}'),
        ("quarantined", "repeated", '{"key":2,"value":"c"}'),
        ("reported", "survivor", '{"key":1,"value":"a"}'),
    ]
    with pytest.raises(DataQualityError, match=r"pairs: 2 quarantined \(no key\)"):
        audit.raise_if_quarantined("pairs")


def test_warning_does_not_fail_strict_run(pairs):
    ValidationPipeline(pairs).report(
        "noted", lambda df: df
    ).audit().raise_if_quarantined("pairs")


def test_unique_key_audit_counts_nulls_and_duplicates(pairs):
    tables = {"pairs": pairs, "empty": pairs.limit(0)}
    unique_keys = [
        keys.UniqueKey("pairs", "single", ("key",)),
        keys.UniqueKey("pairs", "both", ("key", "value")),
        keys.UniqueKey("empty", "single", ("key",)),
    ]
    assert collect_sorted_rows(
        keys.summarise_keys(keys.count_key_values(tables, unique_keys))
    ) == [
        ("empty", "single", 0, 0, 0, 0, True),
        ("pairs", "both", 6, 3, 0, 0, False),
        ("pairs", "single", 6, 2, 1, 1, False),
    ]


def test_null_foreign_key_is_not_counted_as_orphan(pairs):
    tables = {
        "child": pairs,
        "parent": pairs.filter("key = 1").union(pairs.filter("key = 1")),
    }
    foreign_keys = [keys.ForeignKey("child", "key", "parent", "key")]
    summary_df = keys.summarise_foreign_keys(
        keys.count_foreign_values(tables, foreign_keys)
    )
    assert collect_sorted_rows(summary_df) == [("child", "key", 6, 2, 3, 2, False)]
    assert collect_sorted_rows(
        keys.find_key_violations(tables, [], foreign_keys), "key_value"
    ) == [("2",), ("3",)]


def test_foreign_key_checks_scan_table_once(spark):
    tables = {
        "fact": spark.range(1_000).selectExpr("id % 10 AS zone", "id % 12 AS month"),
        "known": create_local_dataframe(spark, [(0,)], "id long"),
    }
    foreign_keys = [
        keys.ForeignKey("fact", name, "known", "id") for name in ("zone", "month")
    ]
    assert (
        get_final_plan(keys.count_foreign_values(tables, foreign_keys)).count(
            "Range (0, 1000"
        )
        == 1
    )


def test_shared_scan_counts_nulls_and_duplicates_per_foreign_key(pairs):
    tables = {
        "twice": pairs.union(pairs),
        "empty": pairs.limit(0),
        "known": pairs.filter("key = 2"),
    }
    foreign_keys = [
        keys.ForeignKey(table, name, "known", name)
        for name in pairs.columns
        for table in ("twice", "empty")
    ]
    assert collect_sorted_rows(
        keys.summarise_foreign_keys(keys.count_foreign_values(tables, foreign_keys))
    ) == [
        ("empty", "key", 0, 0, 0, 0, True),
        ("empty", "value", 0, 0, 0, 0, True),
        ("twice", "key", 12, 4, 4, 2, False),
        ("twice", "value", 12, 2, 6, 3, False),
    ]


def test_surrogate_ids_are_contiguous_and_independent_of_partitioning(spark):
    natural_keys = [
        (key, part)
        for key in (None, -(2**63), *range(-5_000, 15_000, 7))
        for part in "ab"
    ]
    df = create_local_dataframe(spark, natural_keys, "key long, part string")
    coalesced_rows, repartitioned_rows = (
        collect_sorted_rows(
            ordering.with_surrogate_ids(input_df, ["key", "part"], "id")
        )
        for input_df in (df.coalesce(1), df.repartition(5))
    )
    assert coalesced_rows == repartitioned_rows
    assert [row[0] for row in coalesced_rows] == list(range(1, len(natural_keys) + 1))
    assert {row[1:] for row in coalesced_rows} == set(natural_keys)
    assert ordering.with_surrogate_ids(df.limit(0), ["key"], "id").isEmpty()
