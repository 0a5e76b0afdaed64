"""Tests for full and incremental loads: stored output, failure handling and idempotency."""

import logging

import pyarrow.parquet as pq
import pytest

from kerbwatt.operators.columns import MissingColumnsError
from kerbwatt.operators.screening import DataQualityError
from kerbwatt.plans.audits.queries import quarantine_summary
from kerbwatt.plans.gold import star
from kerbwatt.plans.gold.queries import fact_scores, fact_traffic
from kerbwatt.plans.jobs import increments
from kerbwatt.plans.silver import layer, queries
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.settings import Settings
from kerbwatt.sources.warehouse import Warehouse
from tests.comparing import assert_meets_spec


def test_strict_load_fails_before_writing(spark, city, tmp_path):
    with pytest.raises(DataQualityError, match=layer.HOUSING):
        queries.silver_housing(spark, city, str(tmp_path), Settings(strict=True))
    assert not any(tmp_path.iterdir())


def test_load_exceeding_tolerance_is_not_published(spark, small_city, city, tmp_path):
    queries.dim_chargers(
        spark, small_city, str(tmp_path), Settings(tolerances={"has_power": 0.9})
    )
    with pytest.raises(DataQualityError, match="rows fail zone_matched"):
        queries.dim_chargers(
            spark, city, str(tmp_path), Settings(tolerances={"zone_matched": 0})
        )
    with pytest.raises(ValueError, match="no expectations"):
        queries.dim_chargers(
            spark, city, str(tmp_path), Settings(tolerances={"misspelt": 0})
        )
    assert_meets_spec(
        Warehouse(spark, str(tmp_path))[layer.CHARGERS], "dim_chargers", small_city
    )


@pytest.mark.parametrize("load", [queries.silver_traffic, fact_traffic])
def test_load_exceeding_max_row_loss_is_not_published(
    spark, small_city, city, tmp_path, load
):
    load(spark, city, str(tmp_path), Settings(max_loss=0))
    with pytest.raises(DataQualityError, match="may lose 50.0%"):
        load(spark, small_city, str(tmp_path), Settings(max_loss=0.5))
    assert Warehouse(spark, str(tmp_path)).contents.number == 1


def test_load_adds_no2_score_column_to_legacy_table(spark, small_city, tmp_path):
    legacy_df = spark.range(3).selectExpr(
        "id AS id_fact", "50D AS scoring_final_prioridad"
    )
    Warehouse(spark, str(tmp_path)).replace(star.SCORES.name, legacy_df)
    assert_meets_spec(
        fact_scores(spark, small_city, str(tmp_path)), "fact_scores", small_city
    )


def test_register_merge_is_idempotent_and_skips_missing_files(
    spark, rough_city, empty_city, tmp_path
):
    def merge(data_dir, file_year):
        return increments.merge_register_file(spark, data_dir, str(tmp_path), file_year)

    assert merge(empty_city, 2025).isEmpty()
    for data_dir in (rough_city, rough_city, empty_city):
        assert_meets_spec(merge(data_dir, 2025), "merged_fleet_totals", rough_city)
    for file_year in (2023, 2026):
        unchanged_df = merge(rough_city, file_year).filter("merge_action = 'kept'")
        assert_meets_spec(unchanged_df.drop("merge_action"), "fleet_totals", rough_city)


def test_site_upsert_handles_overlapping_duplicate_and_late_batches(
    spark, rough_city, tmp_path
):
    sites_df = Silver(spark, rough_city)[layer.CHARGERS]
    store = increments.SiteStore(spark, str(tmp_path))
    store.upsert("new", sites_df.filter("row_id > 600"))
    store.upsert("old", sites_df.filter("row_id <= 600"))
    assert (
        store.quarantine.read().count()
        == sites_df.filter("id_punto IS NULL").count()
        > 0
    )
    store.upsert("new", sites_df.filter("row_id > 600"))
    store.upsert("resent", sites_df.filter("row_id BETWEEN 300 AND 800"))
    assert_meets_spec(store.sites.read(), "current_sites", rough_city)
