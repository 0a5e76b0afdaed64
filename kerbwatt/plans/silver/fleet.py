"""Clean the vehicle tax register (by far the largest input) and aggregate it by zone and year."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import total, weighted_sums
from kerbwatt.functions.numbers import parse_integer
from kerbwatt.functions.text import contains_any, trim_if_needed
from kerbwatt.operators.columns import (
    alias_columns,
    with_constants,
    with_columns_no_pushdown,
)

log = logging.getLogger(__name__)

SOURCE = "Padrón de vehículos - Ayuntamiento de Madrid"

ZONE_YEAR = ("cod_barrio", "cod_distrito", "barrio", "distrito", "ejercicio")

# Sentinel values the register uses when a vehicle's zone is unknown.
_UNKNOWN_CODE = 0
_UNKNOWN_NAME = "--"

# Each flag is set if its column contains any of the keywords. Flags may overlap.
_FLAG_KEYWORDS = {
    "flag_cero": ("clasificacion_ambiental", ["CERO"]),
    "flag_eco": ("clasificacion_ambiental", ["ECO"]),
    "flag_eco_cero": ("clasificacion_ambiental", ["CERO", "ECO"]),
    "flag_turismo": ("tipo_vehiculo", ["TURISMO"]),
    "flag_electrico": ("tipo_carburante", ["ELÉCTRICO", "ELECTRICO"]),
    "flag_hibrido": ("tipo_carburante", ["HÍBRIDO", "HIBRIDO"]),
    "flag_phev": ("tipo_carburante", ["ENCHUFABLE", "PHEV"]),
}

# Maps each count column to the flag it filters on; None counts all vehicles.
_COUNT_FLAGS = {
    "total_vehiculos": None,
    "total_turismos": "flag_turismo",
    "vehiculos_cero": "flag_cero",
    "vehiculos_eco": "flag_eco",
    "vehiculos_eco_cero": "flag_eco_cero",
    "vehiculos_electricos": "flag_electrico",
    "vehiculos_hibridos": "flag_hibrido",
    "vehiculos_phev": "flag_phev",
}

HISTORY_COUNTS = (
    "total_vehiculos",
    "vehiculos_eco",
    "vehiculos_cero",
    "vehiculos_eco_cero",
    "vehiculos_electricos",
)
_HISTORY_SHARES = ("eco", "cero", "electricos")
HISTORY_COLUMNS = (
    *ZONE_YEAR,
    *HISTORY_COUNTS,
    *(f"pct_{category}" for category in _HISTORY_SHARES),
)
HISTORY_SCHEMA = ", ".join(
    [
        "cod_barrio bigint, cod_distrito bigint, barrio string, distrito string, ejercicio int",
        *(f"{name} bigint" for name in HISTORY_COUNTS),
        *(f"pct_{category} double" for category in _HISTORY_SHARES),
    ]
)
_CATEGORIES = ("tipo_vehiculo", "clasificacion_ambiental", "tipo_carburante")


def add_count_and_category_flags(register: DataFrame) -> DataFrame:
    """Parse each row's vehicle count and add the category flags."""
    flags = {name: contains_any(*rule) for name, rule in _FLAG_KEYWORDS.items()}
    return register.withColumns({"contador": parse_integer("contador"), **flags})


def add_vehicle_age(register: DataFrame, reference_year: int) -> DataFrame:
    """Add ``edad_vehiculo``, which is null if the registration year is 0 or unparseable."""
    registration_year = F.nullif(parse_integer("ano_matriculacion"), F.lit(0))
    return register.withColumn(
        "edad_vehiculo", F.try_subtract(F.lit(reference_year), registration_year)
    )


def normalize_category(column_name: str) -> Column:
    """Trim and uppercase a name or category column."""
    return F.upper(trim_if_needed(column_name))


def normalized_key_columns() -> dict[str, Column]:
    """Return the zone and year key expressions, with parsed codes and normalized names."""
    return {
        "cod_barrio": parse_integer("cod_barrio"),
        "cod_distrito": parse_integer("cod_distrito"),
        "barrio": normalize_category("barrio"),
        "distrito": normalize_category("distrito"),
        "ejercicio": parse_integer("ejercicio", "int"),
    }


def has_zone(get_column: Callable[[str], Column]) -> Column:
    """Check whether a row has a known zone. ``get_column(name)`` supplies the cleaned columns."""
    has_known_codes = (get_column("cod_barrio") != _UNKNOWN_CODE) & (
        get_column("cod_distrito") != _UNKNOWN_CODE
    )
    return has_known_codes & ~get_column("barrio").eqNullSafe(_UNKNOWN_NAME)


def clean_and_filter_zones(df: DataFrame) -> DataFrame:
    """Normalize the zone and year columns and drop rows with an unknown zone."""
    return with_columns_no_pushdown(df, normalized_key_columns()).filter(
        has_zone(F.col)
    )


def clean_register(register: DataFrame, reference_year: int) -> DataFrame:
    """Return the register rows with a known zone, with parsed codes, category flags and age."""
    # Use a separate projection from the flags, or the generated method is too large to JIT-compile.
    vehicles = with_columns_no_pushdown(
        clean_and_filter_zones(register),
        {name: normalize_category(name) for name in _CATEGORIES},
    )
    return add_vehicle_age(
        add_count_and_category_flags(vehicles), reference_year
    ).select(
        "file_year",
        "ejercicio",
        "cod_distrito",
        "distrito",
        "cod_barrio",
        "barrio",
        *_CATEGORIES,
        "contador",
        "edad_vehiculo",
        *_FLAG_KEYWORDS,
    )


def vehicle_count_aggregates(names: Sequence[str]) -> dict[str, Column]:
    """Return the named count aggregates for rows from :func:`add_count_and_category_flags`."""
    return {name: total("contador", where=_COUNT_FLAGS[name]) for name in names}


def add_vehicle_shares(
    counts: DataFrame, categories: Sequence[str] = _HISTORY_SHARES
) -> DataFrame:
    """Add each category's share of all vehicles; null when the total is zero."""
    return counts.withColumns(
        {
            f"pct_{category}": F.try_divide(f"vehiculos_{category}", "total_vehiculos")
            for category in categories
        }
    )


def aggregate_register(register: DataFrame, reference_year: int) -> DataFrame:
    """Pre-aggregate all sums needed by the fleet tables, per yearly file, zone and tax year.

    Rows are grouped by their raw keys before normalization, so the five key columns are parsed
    once per group rather than once per row. Groups with equal normalized keys are merged downstream.
    """
    vehicles = add_vehicle_age(add_count_and_category_flags(register), reference_year)
    age_sum, known_age_count = weighted_sums("edad_vehiculo", "contador")
    aggregates = {
        **vehicle_count_aggregates(_COUNT_FLAGS),
        "years": age_sum,
        "aged": known_age_count,
    }
    totals_by_raw_key = vehicles.groupBy("file_year", *ZONE_YEAR).agg(
        *alias_columns(aggregates)
    )
    return clean_and_filter_zones(totals_by_raw_key).filter("ejercicio IS NOT NULL")


def _sum_by_zone_year(totals: DataFrame, names: Sequence[str]) -> DataFrame:
    return totals.groupBy(*ZONE_YEAR).agg(
        *alias_columns({name: f"sum({name})" for name in names})
    )


def build_fleet_dimension(totals: DataFrame, file_year: int) -> DataFrame:
    """Aggregate one yearly file by zone: counts by emissions label and fuel, shares and mean age."""
    file_totals = totals.filter(F.col("file_year") == file_year)
    zones = _sum_by_zone_year(file_totals, [*_COUNT_FLAGS, "years", "aged"])
    return with_constants(
        add_vehicle_shares(zones, ("cero", "eco", "eco_cero", "electricos"))
        .withColumn("antiguedad_media", F.try_divide("years", "aged"))
        .drop("years", "aged"),
        nivel_geografico="barrio",
        fuente=SOURCE,
    )


def aggregate_fleet_history(totals: DataFrame) -> DataFrame:
    """Sum total and low-emission vehicle counts per zone and tax year across all source files."""
    return _sum_by_zone_year(totals, HISTORY_COUNTS)


def fleet_history(totals: DataFrame) -> DataFrame:
    """Return :func:`aggregate_fleet_history` with low-emission shares and the source column."""
    return with_constants(
        add_vehicle_shares(aggregate_fleet_history(totals)), fuente=SOURCE
    )


def log_years(history: DataFrame) -> None:
    """Log the years that a fleet history covers."""
    years = history.agg(F.sort_array(F.collect_set("ejercicio"))).first()[0]
    log.info("the fleet history covers the years %s", years)
