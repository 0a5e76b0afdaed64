"""Tests for warehouse releases, write metrics and key lookups on stored fact tables."""

import re
import shutil
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from kerbwatt.operators import keys
from kerbwatt.operators.screening import ValidationPipeline
from kerbwatt.plans.gold import star
from kerbwatt.plans.gold.access import StoredFacts
from kerbwatt.runtime import create_local_dataframe
from kerbwatt.sources.releases import Release
from kerbwatt.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_rows, count_scanned_rows

FACT_TABLES = [table for table in star.TABLES if table.links]
SUM_VIEW_SQL = "SELECT a.n + b.n AS n FROM {a} AS a JOIN {b} AS b USING (id)"


def load(warehouse, value):
    df = warehouse.spark.range(1).withColumn("n", F.lit(value))
    with warehouse.release() as draft:
        draft.replace("a", df)
        draft.replace("b", df)
        draft.publish_view("both", SUM_VIEW_SQL)


def seen(spark, location, release=None):
    reader = Warehouse(spark, str(location), "reading", release)
    return [reader.by_name(name).first().n for name in ("a", "b", "both")]


def test_release_is_atomic_for_readers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "releasing")
    load(warehouse, 1)
    snapshot_reader = Warehouse(spark, str(tmp_path))
    with pytest.raises(InterruptedError), warehouse.release() as draft:
        load(draft, 2)
        assert draft.by_name("both").first().n == 4
        assert seen(spark, tmp_path) == [1, 1, 2]
        raise InterruptedError
    assert seen(spark, tmp_path) == [1, 1, 2]
    assert collect_sorted_rows(spark.table("releasing.both")) == [(2,)]

    load(warehouse, 3)
    assert seen(spark, tmp_path) == [3, 3, 6]
    assert collect_sorted_rows(snapshot_reader.by_name("both")) == [(2,)]
    warehouse.replace("a", warehouse["a"].withColumn("n", F.col("n") * 10))
    assert collect_sorted_rows(spark.table("releasing.both")) == [(33,)]


def test_failed_initial_load_publishes_nothing(spark, tmp_path):
    failing_df = spark.range(4).selectExpr("if(id = 3, raise_error('stop'), id) AS n")
    with pytest.raises(Exception, match="stop"), Warehouse(
        spark, str(tmp_path)
    ).release() as draft:
        draft.replace("a", spark.range(1))
        draft.replace("b", failing_df)
    # Simulate the partial file left by a job killed while writing its release manifest.
    (tmp_path / "releases").mkdir()
    (tmp_path / "releases" / "000000001.json.0.draft").write_text('{"numb')
    reader = Warehouse(spark, str(tmp_path))
    assert "a" not in reader and reader.contents.number == 0
    with pytest.raises(FileNotFoundError, match="no a has been published"):
        reader.by_name("a")
    load(reader, 1)
    assert seen(spark, tmp_path) == [1, 1, 2]


def test_previous_release_can_be_read_restored_and_relocated(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "here"), "restoring")
    for value in (1, 2):
        load(warehouse, value)
    assert seen(spark, warehouse.location, release=1) == [1, 1, 2]
    second_release_paths = sorted(warehouse.path(name) for name in "ab")
    warehouse.restore(1)
    assert collect_sorted_rows(spark.table("restoring.both")) == [(2,)]
    assert (warehouse.unused_folders(keep=1), warehouse.unused_folders(keep=2)) == (
        second_release_paths,
        [],
    )
    assert seen(spark, shutil.copytree(tmp_path / "here", tmp_path / "over there")) == [
        1,
        1,
        2,
    ]
    with pytest.raises(FileNotFoundError, match="no release 9"):
        warehouse.restore(9)
    with pytest.raises(FileExistsError):
        Release(number=2).write(spark, warehouse.location)


def test_restore_drops_catalog_entries_missing_from_release(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "shrinking")
    warehouse.replace("a", spark.range(3))
    load(warehouse, 2)
    warehouse.restore(1)
    tables_df = spark.sql("SHOW TABLES IN shrinking").filter("NOT isTemporary")
    assert collect_sorted_rows(tables_df, "tableName") == [("a",)]
    assert not spark.catalog.tableExists("both")
    warehouse.restore(2)
    assert collect_sorted_rows(spark.table("shrinking.both")) == [(4,)]


def test_copy_with_glob_characters_in_path_does_not_list_original_folders(
    spark, tmp_path
):
    original = Warehouse(spark, str(tmp_path / "city1"), "original")
    original.replace("a", spark.range(1))
    copied = Warehouse(
        spark, str(shutil.copytree(tmp_path / "city1", tmp_path / "city[1]"))
    )
    original.replace("a", spark.range(2))
    assert copied.unused_folders(keep=1) == []
    assert copied["a"].count() == 1 and "/city1/" not in copied["a"].inputFiles()[0]


def test_unversioned_table_is_read_until_replaced_and_its_files_are_preserved(
    spark, tmp_path
):
    spark.sql("CREATE NAMESPACE plain")
    spark.range(2).write.saveAsTable("plain.a", path=str(tmp_path / "a"))
    warehouse = Warehouse(spark, str(tmp_path), "plain")
    assert warehouse["a"].count() == warehouse.by_name("a").count() == 2
    warehouse.replace("a", spark.range(5))
    assert spark.table("plain.a").count() == 5
    assert spark.read.parquet(str(tmp_path / "a")).count() == 2


def test_write_metrics_are_collected_without_extra_jobs(spark):
    rules = {"is odd": F.expr("id % 2 = 0"), "is large": F.expr("id < 9000")}
    audit = ValidationPipeline(spark.range(10_000)).require(rules).audit()
    warehouse = Warehouse(spark)
    spark.sparkContext.setJobGroup("counted load", "")
    try:
        warehouse.load(
            "numbers", audit, measures={"round": F.expr("count_if(id % 100 = 0)")}
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted load")) == 2
    )
    reader = Warehouse(spark, warehouse.location)
    assert reader.figures("numbers") == {"rows": 4_500, "round": 90}
    assert reader.figures("quarantine_numbers") == {
        "rows": 5_500,
        "quarantined (is odd)": 5_000,
        "quarantined (is large)": 500,
    }


def test_checksum_accepts_only_contiguous_ids_from_one_to_n(spark):
    values = [None, -(2**63), -1, 0, 1, 2, 3, 4, 5, 2**63 - 1]
    cases = [
        ids
        for size in range(1, 6)
        for ids in combinations_with_replacement(values, size)
    ]
    rows = [
        (case_index, value) for case_index, ids in enumerate(cases) for value in ids
    ]
    results = create_local_dataframe(spark, rows, "number int, id bigint").groupBy(
        "number"
    )
    results = results.agg(keys.is_contiguous_sequence("id"))
    accepted_cases = [
        cases[case_index]
        for case_index, is_contiguous in collect_sorted_rows(results)
        if is_contiguous
    ]
    assert accepted_cases == [tuple(range(1, size + 1)) for size in range(1, 6)]


def test_skewed_zone_is_split_across_write_tasks_and_key_lookup_skips_most_pages(
    spark, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"})
    sites_df = spark.range(0, 3_000_000, numPartitions=16).selectExpr(
        "id AS id_fact_recarga", "if(id % 2 = 0, 14, id % 1000) AS fk_cod_bar"
    )
    warehouse = Warehouse(spark)
    stored_df = warehouse.replace(
        star.CHARGERS.name, sites_df, star.CHARGERS.layout(buckets=4)
    )
    assert (
        stored_df.filter("fk_cod_bar = 14")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 2
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        count_scanned_rows(StoredFacts(warehouse).row(star.CHARGERS.name, 777_777))
        < 3_000_000 / 5
    )


def test_monthly_fact_write_uses_more_tasks_than_buckets_without_extra_files(spark):
    monthly_df = spark.range(4_800).selectExpr(
        "id AS id_fact_trafico",
        "id div 12 AS fk_cod_bar",
        "int(202501 + id % 12) AS fk_id_tiempo",
    )
    stored_df = Warehouse(spark).replace(
        star.TRAFFIC.name, monthly_df, star.TRAFFIC.layout(buckets=2)
    )
    task_ids = [re.search(r"/part-(\d+)", path)[1] for path in stored_df.inputFiles()]
    assert len(task_ids) == 2 * 12 and len(set(task_ids)) > 2
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(monthly_df)
    assert stored_df.filter("fk_cod_bar = 14").count() == 12


def test_bucket_count_doubles_as_zone_count_grows():
    assert [
        star.zone_bucket_count(zone_count)
        for zone_count in (0, 10**6, 3 * 10**6, 10**9)
    ] == [4, 4, 8, 2048]
