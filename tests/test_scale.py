"""Query plan tests for properties that only matter at data volumes too large to test."""

import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbwatt import cli, runtime
from kerbwatt.operators import grids, joins
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.ordering import (
    keep_first,
    with_row_numbers,
    with_running_totals,
)
from kerbwatt.operators.proximity import with_nearest_distance
from kerbwatt.operators.reshape import explode_range
from kerbwatt.plans.analysis.geocoding import clean_address_points
from kerbwatt.plans.silver import layer
from kerbwatt.plans.silver.layer import Silver
from tests.building import grid
from tests.comparing import (
    assert_meets_spec,
    get_executed_plan,
    get_final_plan,
    collect_sorted_rows,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
JIT_METHOD_BYTES = 8_000


@pytest.fixture
def one_hot_key(spark):
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def test_lookup_uses_skew_join_between_aggregations(one_hot_key, configure):
    configure(
        NO_AUTO_BROADCAST_CONF
        | {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    lookup_df = one_hot_key.groupBy("key").agg(F.max("id").alias("top"))
    joined_df = lookup(one_hot_key, lookup_df, ["key"]).groupBy("key").sum("id", "top")
    assert "skew=true" in get_final_plan(joined_df)


def test_keep_first_applies_group_limit_before_shuffle(one_hot_key):
    plan = get_final_plan(keep_first(one_hot_key, ["key"], ["id"]))
    assert re.search(r"(?s)Exchange hashpartitioning.*WindowGroupLimit .*Partial", plan)


def test_global_ordering_avoids_single_partition(one_hot_key):
    for result_df in (
        with_row_numbers(one_hot_key, ["key", "id"], "n"),
        with_running_totals(one_hot_key, ["key", "id"], {"total": "id"}),
    ):
        assert "SinglePartition" not in get_final_plan(result_df)


@pytest.mark.parametrize("name", layer.TABLES)
def test_silver_plans_avoid_forced_broadcasts_and_python_udfs(
    spark, small_city, configure, name
):
    configure(NO_AUTO_BROADCAST_CONF)
    plan = get_executed_plan(Silver(spark, small_city)[name])
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize(("name", "spec"), [(layer.HOUSING, "silver_housing")])
def test_multi_block_files_match_spec(spark, city, monkeypatch, configure, name, spec):
    configure(NO_AUTO_BROADCAST_CONF)
    monkeypatch.setattr(grids, "BLOCK_ROWS", 3)
    assert_meets_spec(Silver(spark, city)[name], spec, city)


def test_register_pushes_down_filter_and_aggregates_before_cleaning(spark, small_city):
    plan = get_final_plan(
        Silver(spark, small_city)[layer.FLEET].select("cod_barrio", "vehiculos_eco")
    )
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert "EqualTo(file_year,2025)" in before_first_shuffle
    assert "partial_sum" in before_first_shuffle
    assert "RLIKE(cod_barrio" not in before_first_shuffle
    assert "tipo_carburante" not in before_first_shuffle


@pytest.mark.parametrize(
    "name", ["clean_register", "fleet_mix", "daily_readings", "station_data_capture"]
)
def test_codegen_for_largest_scans_stays_within_jit_limit(
    spark, small_city, configure, capsys, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    cli.discover_queries()[name](spark, small_city).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_METHOD_BYTES


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record the DataFrames that are checkpointed during a test."""
    df_class, dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or checkpoint(df)
    )
    return dfs


@pytest.mark.parametrize("name", ["charger_payback", "top_zones_year"])
def test_scoring_scans_register_once_and_skips_air_readings(
    spark, small_city, checkpointed, name
):
    result_df = cli.discover_queries()[name](spark, small_city)
    scanned = [
        Path(path).stem for df in (*checkpointed, result_df) for path in df.inputFiles()
    ]
    tables = ("vehicle_register", "zone_geography", "air_readings")
    assert [scanned.count(table) for table in tables] == [1, 1, 0]


def test_key_audits_do_not_compute_measures(spark, small_city, checkpointed):
    cli.discover_queries()["check_foreign_keys"](spark, small_city)
    assert not [
        name for df in checkpointed for name, dtype in df.dtypes if dtype == "double"
    ]


def get_physical_plans(dfs):
    return [df._jdf.queryExecution().executedPlan().toString() for df in dfs]


@pytest.mark.parametrize(("name", "n_numbered"), [("foreign", 0), ("primary", 6)])
def test_key_audits_skip_fact_sorts_and_generate_ids_only_when_read(
    spark, small_city, checkpointed, name, n_numbered
):
    cli.discover_queries()[f"check_{name}_keys"](spark, small_city)
    assert sum("_bucket" in df.columns for df in checkpointed) == n_numbered
    assert not any(
        "rangepartitioning" in plan for plan in get_physical_plans(checkpointed)
    )


def test_headers_and_findings_share_one_scan_of_indicator_sheets(
    spark, small_city, checkpointed
):
    audit = Silver(spark, small_city).sheet_sections().audit()
    plans = [
        df._jdf.queryExecution().sparkPlan().toString()
        for df in (*checkpointed, *audit)
    ]
    assert [plan.count("FileScan") for plan in plans] == [1, 2, 0]


@pytest.mark.parametrize("block_rows", [1, 5, 100])
def test_grid_index_preserves_files_blocks_and_headers(spark, monkeypatch, block_rows):
    monkeypatch.setattr(grids, "BLOCK_ROWS", block_rows)
    sheets_df = grid(
        spark,
        whole={row: [f"cell {row}", None] for row in range(-2, 12)},
        only_header={4: ["upper"], 5: None},
        headless={0: [], 9: ["cell"]},
        unplaced={None: ["cell"]},
    )
    null_name_df = sheets_df.withColumn("file_name", F.lit(None).cast("string"))
    dirty_df = (
        sheets_df.union(sheets_df)
        .union(null_name_df)
        .union(grid(spark, whole={4: ["rival"]}))
    )

    def collect_blocks_and_headers(df):
        blocks_df = grids.assign_blocks(df).select("file_name", "block").distinct()
        headers_df = grids.extract_two_row_headers(df, 4).select(
            "file_name", F.to_json("header")
        )
        return collect_sorted_rows(blocks_df), collect_sorted_rows(headers_df)

    for grid_df in dirty_df, dirty_df.limit(0):
        index_df = grids.build_grid_index(grid_df, 4)
        assert collect_blocks_and_headers(index_df) == collect_blocks_and_headers(
            grid_df
        )
        assert index_df.filter("row_idx NOT IN (4, 5) AND cells IS NOT NULL").isEmpty()


def test_java_reflection_runs_only_on_deduplicated_addresses(
    spark, small_city, checkpointed
):
    points_df = clean_address_points(Silver(spark, small_city).raw["address_points"])
    assert "java_method" not in get_executed_plan(points_df)
    (normalization_plan,) = get_physical_plans(checkpointed)
    assert "java_method" not in normalization_plan.rpartition("Exchange")[2]


def test_cube_refinement_has_no_shuffle_between_join_and_window(spark, checkpointed):
    points_with_outlier_df = spark.range(2_000).selectExpr(
        "if(id = 0, 1, id / 1e5) AS lat", "0D AS lon"
    )
    with_nearest_distance(points_with_outlier_df, points_with_outlier_df, "metres")
    _, *refinement_plans = (
        plan for plan in get_physical_plans(checkpointed) if "Window" in plan
    )
    assert refinement_plans
    for plan in refinement_plans:
        assert "Exchange" not in plan[plan.index("Window") : plan.index("Join")]


def test_nearest_distance_uses_skew_join_for_repeated_coordinates(
    one_hot_key, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    points_df = one_hot_key.selectExpr(
        "40 + key % 300 / 1e3 AS lat", "key / 3e5 AS lon"
    )
    plan = get_final_plan(
        with_nearest_distance(
            points_df, points_df.filter("lon % 0.001 < 1e-5"), "metres"
        )
    )
    assert re.search(r"SortMergeJoin\(skew=true\) \[place", plan)
    assert not re.search(r"hashpartitioning\(.*\blat#|Broadcast", plan)


def test_broadcast_if_small_respects_size_threshold(one_hot_key, monkeypatch):
    lookup_df = one_hot_key.selectExpr("id AS key", "-id AS value")
    assert "BroadcastHashJoin" in get_final_plan(
        lookup(one_hot_key, joins.broadcast_if_small(lookup_df), ["key"])
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    assert "Broadcast" not in get_final_plan(
        lookup(one_hot_key, joins.broadcast_if_small(lookup_df), ["key"])
    )


def test_site_filter_is_pushed_down_to_scan(spark, small_city):
    plan = get_final_plan(
        Silver(spark, small_city)[layer.CHARGERS].filter("row_id = 5")
    )
    assert "EqualTo(row_id,5)" in plan


def test_explode_range_distributes_large_range_across_partitions(spark):
    exploded_df = explode_range(spark.range(1), F.lit(1), F.lit(2_000_000), "n")
    sizes = [
        size
        for _, size in exploded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 2_000_000 > 4 * max(sizes)


def stub_session_without_checkpoint_dir(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    session = stub_session_without_checkpoint_dir(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(stub_session_without_checkpoint_dir("yarn", {}))
