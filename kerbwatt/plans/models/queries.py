"""Model queries that run on raw tables or a loaded warehouse. Results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.plans.gold.layer import Gold
from kerbwatt.plans.models import estimates
from kerbwatt.plans.models.segments import segment_zones
from kerbwatt.settings import DEFAULTS, Settings


def adoption_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each zone's low-emission share to identify zones where adoption is lagging."""
    return estimates.expected_adoption(Gold.open(spark, data_dir, settings).scorecard)


def no2_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly NO2 for all zones, most of which have no monitoring station."""
    gold = Gold.open(spark, data_dir, settings)
    return estimates.estimated_no2(
        gold.zone_months([estimates.NO2_LABEL, *estimates.NO2_FEATURES])
    )


def zone_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster zones with similar scoring profiles to support per-segment planning."""
    return segment_zones(Gold.open(spark, data_dir, settings).scorecard, segments)
