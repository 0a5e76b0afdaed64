"""Silver-layer jobs that read a directory of raw tables.

Jobs that accept a ``location`` write there, defaulting to a scratch directory. They write their
audit findings as ``quarantine_<name>`` and, for dimension and silver tables, the table itself.
With ``settings.strict``, they fail before writing if any row would be quarantined. All jobs fail
if a raw table or one of its required columns is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.plans.silver import (
    air,
    chargers,
    demography,
    fleet,
    housing,
    layer,
    traffic,
)
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.plans.silver.sections import parse_section_assignments
from kerbwatt.runtime import repartition_small_scan
from kerbwatt.settings import DEFAULTS, Settings
from kerbwatt.sources.raw import RawTables
from kerbwatt.sources.warehouse import Warehouse


def _store(name: str, silver: Silver, location: str | None) -> DataFrame:
    return silver.store(Warehouse(silver.spark, location), [name])[name]


def dim_geography(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the zone dimension: integer codes, area, share of the city and join keys."""
    return _store(layer.GEOGRAPHY, Silver(spark, data_dir, settings), location)


def charger_unit_powers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse each charging unit's power rating from its site description."""
    units = chargers.unit_powers(
        repartition_small_scan(RawTables(spark, data_dir)["charging_sites"], "row_id")
    )
    return Warehouse(spark, location).admit(
        "charger_unit_powers", units, settings.strict
    )


def dim_chargers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the charging sites with zone codes and power. Unmatched names are only reported."""
    return _store(layer.CHARGERS, Silver(spark, data_dir, settings), location)


def clean_register(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the vehicle register row by row: typed codes, known zones, category flags and age."""
    return fleet.clean_register(
        RawTables(spark, data_dir)["vehicle_register"], settings.age_year
    )


def dim_fleet(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the scoring year's fleet per zone: totals by label and fuel, shares and mean age."""
    return _store(layer.FLEET, Silver(spark, data_dir, settings), location)


def dim_fleet_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the low-emission fleet per zone and year, and log which years were loaded."""
    history = _store(layer.FLEET_HISTORY, Silver(spark, data_dir, settings), location)
    fleet.log_years(history)
    return history


def promote_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each housing report cell with the column name from its two-row header."""
    return housing.label_cells_with_headers(RawTables(spark, data_dir)["housing_grid"])


def housing_tenure_rows(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the zone rows and their five dwelling counts from the housing reports."""
    tenure_rows = housing.parse_tenure_rows(RawTables(spark, data_dir)["housing_grid"])
    return Warehouse(spark, location).admit(
        "housing_tenure_rows", tenure_rows, settings.strict
    )


def silver_housing(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one validated row per zone: rented, owned and other shares of primary residences."""
    return _store(layer.HOUSING, Silver(spark, data_dir, settings), location)


def expand_section_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each zone's section ranges into one row per section, with its district."""
    return parse_section_assignments(RawTables(spark, data_dir)["section_outline_grid"])


def section_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map census sections to zones, using manual patches for those missing from the outline."""
    return Silver(spark, data_dir, settings).bridge()


def section_indicators(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the demographic sheets and return one row per census section, with its zone."""
    indicators = (
        Silver(spark, data_dir, settings)
        .sections()
        .transform(demography.section_columns)
    )
    return Warehouse(spark, location).admit(
        "section_indicators", indicators, settings.strict
    )


def discover_numeric_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify fully numeric demographic columns and count non-numeric values in the rest."""
    sections = Silver(spark, data_dir, settings).sections().rows
    return demography.profile_indicators(demography.indicator_totals(sections))


def weighted_indicators(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute density-weighted zone means of numeric demographic columns and report the rest."""
    silver = Silver(spark, data_dir, settings)
    weighted_means = demography.weighted_indicators(
        silver.sections().rows, silver.raw["zone_list"]
    )
    return Warehouse(spark, location).admit(
        "weighted_indicators", weighted_means, settings.strict
    )


def daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the 31 value and flag pairs of every air reading into valid daily rows."""
    return air.daily_readings(RawTables(spark, data_dir)["air_readings"])


def station_month_no2(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean NO2 and the number of valid days per station and month."""
    return air.station_month_no2(
        RawTables(spark, data_dir)["air_readings"], settings.air_years
    )


def active_stations(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the active air-quality stations with their zone and the site ID of their readings."""
    stations = Silver(spark, data_dir, settings).stations()
    return Warehouse(spark, location).admit(
        "active_stations", stations, settings.strict
    )


def silver_air_quality(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write monthly NO2 per zone, computed from the valid daily readings of active stations."""
    return _store(layer.AIR_QUALITY, Silver(spark, data_dir, settings), location)


def belt_traffic_months(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the traffic report into monthly traffic inside and outside the ring road."""
    monthly_traffic = traffic.parse_monthly_belt_traffic(
        RawTables(spark, data_dir)["traffic_report"]
    )
    return Warehouse(spark, location).admit(
        "belt_traffic_months", monthly_traffic, settings.strict
    )


def silver_traffic(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the scoring year's ring-road traffic, allocated to zones by area weight."""
    return _store(layer.TRAFFIC, Silver(spark, data_dir, settings), location)
