"""Test diffs between table versions and between warehouse releases."""

import math
import random
from collections import Counter
from itertools import zip_longest

import pytest
from pyspark.sql import functions as F

from kerbwatt import cli
from kerbwatt.operators.columns import MissingColumnsError
from kerbwatt.operators.differences import count_differences, diff_tables
from kerbwatt.plans.audits.changes import ReleaseChanges
from kerbwatt.plans.gold import star
from kerbwatt.runtime import create_local_dataframe
from kerbwatt.sources.warehouse import Warehouse
from tests.comparing import get_final_plan, collect_sorted_rows


def test_diff_counts_match_reference_with_null_and_duplicate_keys(spark):
    rng, keys = random.Random(5), [None, *range(60)]

    def make_random_rows(count):
        column_values = keys, [None, 1, 2], [None, "x"]
        return [tuple(map(rng.choice, column_values)) for _ in range(count)]

    def get_unmatched_rows(rows, other_rows, key):
        row_counts = (Counter(rows) - Counter(other_rows)).items()
        counts_for_key = [(row, count) for row, count in row_counts if row[0] == key]
        return sorted(
            counts_for_key,
            key=lambda item: [(value is not None, value) for value in item[0]],
        )

    common_rows = make_random_rows(200)
    expected = Counter()
    before = common_rows + make_random_rows(120)
    after = common_rows + make_random_rows(120)
    for key in keys:
        unmatched = get_unmatched_rows(before, after, key), get_unmatched_rows(
            after, before, key
        )
        for (old, n_old), (new, n_new) in zip_longest(*unmatched, fillvalue=((), 0)):
            expected["added", None] += max(n_new - n_old, 0)
            expected["removed", None] += max(n_old - n_new, 0)
            for column in [
                None,
                *(name for name, a, b in zip("kab", old, new) if a != b),
            ]:
                expected["changed", column] += min(n_old, n_new)

    dfs = (
        create_local_dataframe(spark, rows, "k int, a int, b string")
        for rows in (before, after)
    )
    actual = count_differences(diff_tables(*dfs, ["k"])).collect()
    assert {(change, column): count for change, column, count in actual} == expected
    assert len(expected) == 5


def test_diff_compares_doubles_with_tolerance(spark):
    equal = [
        (0.3, 0.1 + 0.2),
        (1e12, 1e12 + 1e-3),
        (0.0, 1e-17),
        (math.nan,) * 2,
        (None, None),
    ]
    unequal = [
        (1.0, 1.00001),
        (None, 0.0),
        (math.inf, 1.0),
        (math.nan, 1.0),
        (math.inf, -math.inf),
    ]
    versions = zip(*equal, *unequal)
    dfs = (
        create_local_dataframe(spark, enumerate(values), "k int, x double")
        for values in versions
    )
    assert collect_sorted_rows(diff_tables(*dfs, ["k"]), "key.k") == [
        (k,) for k in range(5, 10)
    ]


def test_diff_handles_schema_evolution_and_arbitrary_column_names(spark):
    old_schema = "key int, before int, `a.b` string, gone string"
    before_df = create_local_dataframe(
        spark, [(1, 7, "7", "x"), (2, 7, "n/a", None)], old_schema
    )
    new_schema = "key bigint, before double, `a.b` int, columns boolean"
    after_df = create_local_dataframe(
        spark, [(1, 7.0, 7, None), (2, 7.5, 7, True)], new_schema
    )
    assert collect_sorted_rows(
        diff_tables(before_df, after_df, ["key"]), "key.key", "columns"
    ) == [
        (1, ["gone"]),
        (2, ["before", "a.b", "columns"]),
    ]
    with pytest.raises(MissingColumnsError, match="later version"):
        diff_tables(before_df, after_df, ["gone"])


def test_release_diff_uses_natural_keys_without_shuffle(spark, tmp_path, capsys):
    location = str(tmp_path)
    table_name = star.TRAFFIC.name
    warehouse = Warehouse(spark, location, "comparing")
    with pytest.raises(FileNotFoundError, match="no release"):
        ReleaseChanges(spark, location)
    for start_id, changed_id in (0, -1), (2, 50):
        traffic_df = spark.range(start_id, 100 + 2 * start_id).selectExpr(
            f"id - {start_id} + 1 AS id_fact_trafico",
            "id AS fk_cod_bar",
            "202501 AS fk_id_tiempo",
            f"if(id = {changed_id}, 9e3, 1e3) AS trafico_medio_laborable",
        )
        warehouse.replace(table_name, traffic_df, star.TRAFFIC.layout(buckets=4))

    changes = ReleaseChanges(spark, location)
    assert collect_sorted_rows(changes.summary()) == [
        (table_name, "added", None, 4),
        (table_name, "changed", None, 1),
        (table_name, "changed", "trafico_medio_laborable", 1),
        (table_name, "removed", None, 2),
    ]
    assert "Exchange" not in get_final_plan(changes.rows(table_name))
    initial_load = ReleaseChanges(spark, location, after=1)
    assert collect_sorted_rows(initial_load.summary()) == [
        (table_name, "added", None, 100)
    ]

    warehouse.restore(1)
    summary_df = ReleaseChanges(spark, location, before=1).summary()
    assert summary_df.isEmpty() and not summary_df.inputFiles()
    cli.main(["diff", location, table_name])
    assert "9000.0" in capsys.readouterr().out


def test_release_diff_splits_large_buckets_across_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "comparing_large")
    table_name = star.TRAFFIC.name
    for version in 1, 2:
        traffic_df = spark.range(300_000).selectExpr(
            "id + 1 AS id_fact_trafico",
            "id AS fk_cod_bar",
            "202501 AS fk_id_tiempo",
            f"{version}e3 AS trafico_medio_laborable",
        )
        warehouse.replace(table_name, traffic_df, star.TRAFFIC.layout(buckets=2))

    diff_df = ReleaseChanges(spark, warehouse.location).rows(table_name)
    partition_counts_df = diff_df.groupBy(F.spark_partition_id()).sum("changed")
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 55_000
