"""Tests for the warehouse, raw table and delivery table readers and writers."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from kerbwatt.operators.columns import MissingColumnsError
from kerbwatt.runtime import create_local_dataframe
from kerbwatt.sources.deliveries import AppendTable, KeyedTable
from kerbwatt.sources.layout import Layout
from kerbwatt.sources.raw import RawTables, required_columns
from kerbwatt.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_rows

CODE_NAME_SCHEMA = "code bigint, name string"


def test_replace_overwrites_schema_and_nulls_non_finite_values(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "replacing")
    warehouse.replace(
        "scores", create_local_dataframe(spark, [(1, "old")], CODE_NAME_SCHEMA)
    )
    scores_df = create_local_dataframe(
        spark, zip([1.5, math.inf, math.nan]), "score double"
    )
    warehouse.replace("scores", scores_df)
    assert collect_sorted_rows(spark.sql("SELECT * FROM replacing.scores")) == [
        (None,),
        (None,),
        (1.5,),
    ]


@pytest.mark.parametrize("rows", [[(1, "Sol")], []])
def test_table_is_readable_without_original_catalog(spark, tmp_path, rows):
    layout = Layout(folders=("name",))
    Warehouse(spark, str(tmp_path)).replace(
        "zones", create_local_dataframe(spark, rows, CODE_NAME_SCHEMA), layout
    )
    assert (
        collect_sorted_rows(Warehouse(spark, str(tmp_path), "another_session")["zones"])
        == rows
    )


def test_raw_table_allows_only_optional_columns_to_be_missing(spark, tmp_path):
    raw = RawTables(spark, str(tmp_path))
    required_values = {name: F.lit("1") for name in required_columns("air_stations")}
    for table in ("air_stations", "belt_weights"):
        spark.range(1).withColumns(required_values).write.parquet(raw.path(table))
    assert collect_sorted_rows(raw["air_stations"], "estacion", "lat") == [("1", None)]
    with pytest.raises(MissingColumnsError, match="peso_area"):
        raw.verify(["belt_weights"])


@pytest.mark.usefixtures("many_partitions")
def test_layout_partitions_by_year_and_clusters_by_zone(spark, tmp_path):
    df = spark.range(4_000).selectExpr("2022 + id % 2 AS year", "hash(id) AS zone")
    stored_df = Warehouse(spark, str(tmp_path)).replace(
        "laid_out", df, Layout(("year",), ("zone",))
    )
    ranges_df = stored_df.groupBy("year", F.input_file_name()).agg(
        F.min("zone"), F.max("zone")
    )
    bounds = [
        (year, bound)
        for year, *min_max in collect_sorted_rows(ranges_df.drop(ranges_df.columns[1]))
        for bound in min_max
    ]
    assert len(bounds) >= 16
    assert bounds == sorted(bounds)
    assert len(list(tmp_path.glob("tables/laid_out/*/year=2023"))) == 1


def make_failing_dataframe(spark):
    return spark.range(4).selectExpr(
        "id AS code", "if(id = 3, raise_error('stop'), 'x') AS name"
    )


def test_delivery_table_path_is_not_treated_as_glob(spark, tmp_path):
    for name in ("sites 1", "sites [12]", "sites *"):
        for _ in range(2):
            table = AppendTable(spark, str(tmp_path / name), CODE_NAME_SCHEMA)
            table.append(
                "monday", create_local_dataframe(spark, [(1, name)], CODE_NAME_SCHEMA)
            )
        assert collect_sorted_rows(table.read()) == [(1, name)]


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), CODE_NAME_SCHEMA)
    with pytest.raises(Exception, match="stop"):
        table.append("monday", make_failing_dataframe(spark))
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(
            "monday", create_local_dataframe(spark, [(1, "Sol")], CODE_NAME_SCHEMA)
        )
    assert collect_sorted_rows(table.read()) == [(1, "Sol")]
    with pytest.raises(ValueError, match="name deliveries"):
        table.append("../elsewhere", table.read())


def test_keyed_table_returns_latest_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), CODE_NAME_SCHEMA, ["code"], snapshot_every=3
    )
    expected = {}
    for day in range(8):
        changes = {day % 5 or None: f"day {day}", 10 + day: None}
        table.upsert(
            f"day-{day}",
            create_local_dataframe(spark, changes.items(), CODE_NAME_SCHEMA),
        )
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    null_key_df = create_local_dataframe(spark, [(None, None)], CODE_NAME_SCHEMA)
    assert collect_sorted_rows(table.read(keys_of=null_key_df)) == [(None, "day 5")]


def test_point_lookup_uses_data_skipping(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = KeyedTable(spark, str(tmp_path), CODE_NAME_SCHEMA, ["code"])
    table.upsert("all", spark.range(800_000).selectExpr("id AS code", "'old' AS name"))
    configure({"spark.sql.adaptive.enabled": "false"})
    result_df = table.read(
        keys_of=create_local_dataframe(spark, [(7, None)], CODE_NAME_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(7, "old")]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 800_000 / 20
