"""Gold jobs that run on raw tables or a loaded warehouse.

Jobs that accept a ``location`` overwrite their table there (a scratch directory by default) and
return the stored table. Key violations are logged and written to a separate table; the offending
rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.plans.gold import star
from kerbwatt.plans.gold.facts import MONTH, ZONE
from kerbwatt.plans.gold.layer import Gold
from kerbwatt.plans.gold.payback import ranked_sql
from kerbwatt.plans.gold.scoring import SCORE, SCORE_WITH_NO2
from kerbwatt.settings import DEFAULTS, Settings
from kerbwatt.sources.warehouse import Warehouse


def _store(table: star.StarTable, gold: Gold, location: str | None) -> DataFrame:
    return star.store_fact(gold, Warehouse(gold.spark, location), table)


def fact_zone_month(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the wide fact: all indicators per zone and month of the scoring year."""
    return _store(star.WIDE, Gold.open(spark, data_dir, settings), location)


def fact_chargers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the charging site fact, retaining duplicate and unmatched sites."""
    return _store(star.CHARGERS, Gold.open(spark, data_dir, settings), location)


def fact_demography(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the per-zone fact of income, age structure and housing tenure."""
    return _store(star.DEMOGRAPHY, Gold.open(spark, data_dir, settings), location)


def fact_fleet_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the yearly fleet fact for zones present in the geography dimension."""
    return _store(star.FLEET_HISTORY, Gold.open(spark, data_dir, settings), location)


def fact_air_quality(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the monthly NO2 fact."""
    return _store(star.AIR_QUALITY, Gold.open(spark, data_dir, settings), location)


def fact_traffic(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the monthly traffic fact."""
    return _store(star.TRAFFIC, Gold.open(spark, data_dir, settings), location)


def fact_scores(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write both priority scores per zone and month, and the wide fact whose keys they share.

    The schema is overwritten too, so an older table without the NO2 score gains that column.
    """
    return _store(star.SCORES, Gold.open(spark, data_dir, settings), location)


def fleet_forecast(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the low-emission fleet forecast per zone for each year up to the horizon."""
    forecast_df = Gold.open(spark, data_dir, settings).forecast()
    return Warehouse(spark, location).replace(star.FORECAST, forecast_df)


def priority_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the charger priority score (0 to 100) per zone and month from six criteria."""
    return Gold.open(spark, data_dir, settings).scored_months.select(ZONE, MONTH, SCORE)


def priority_score_no2(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each zone and month with NO2 as a seventh criterion, which favours polluted zones."""
    scored_df = Gold.open(spark, data_dir, settings).with_no2.scored_months
    return scored_df.select(ZONE, MONTH, SCORE_WITH_NO2)


def zone_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the yearly zone scorecard and register it as the temp view ``v_scoring_barrio``."""
    scorecard_df = Gold.open(spark, data_dir, settings).with_no2.scorecard
    scorecard_df.createOrReplaceTempView(star.SCORECARD_VIEW)
    return scorecard_df


def charger_payback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute charger payback per zone and register it as the temp view ``v_modelo_economico``.

    Model assumptions come from ``settings.economics``.
    """
    payback_df = spark.sql(
        ranked_sql("{model}"), model=Gold.open(spark, data_dir, settings).payback
    )
    payback_df.createOrReplaceTempView(star.PAYBACK_VIEW)
    return payback_df
