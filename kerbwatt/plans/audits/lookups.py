"""Silver lookup audits: unmatched values and duplicate keys that would cause join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.names import no_punct
from kerbwatt.functions.numbers import parse_integer
from kerbwatt.operators.columns import union_by_name, with_columns_no_pushdown
from kerbwatt.operators.joins import lookup, repeated_keys
from kerbwatt.plans.silver import air, demography, housing
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.runtime import run_concurrently, materialize


def _count_unmatched(
    name: str, df: DataFrame, district_expr: str, item_expr: str
) -> DataFrame:
    return (
        df.selectExpr(
            f"'{name}' AS lookup_name",
            f"string({district_expr}) AS district",
            f"string({item_expr}) AS item",
        )
        .groupBy("lookup_name", "district", "item")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def unmatched_lookups(silver: Silver) -> DataFrame:
    """Count unmatched rows per lookup, district and item."""
    raw = silver.raw

    def count_unmatched_chargers() -> DataFrame:
        sites = silver.chargers().rows.filter("cod_bar IS NULL")
        return _count_unmatched("chargers", sites, "distrito", "barrio")

    def count_unmatched_housing() -> DataFrame:
        tenure_rows = housing.parse_tenure_rows(raw["housing_grid"]).rows
        keyed_rows = housing.add_name_join_keys(tenure_rows, "distrito", "barrio")
        zone_lookup = housing.build_zone_name_lookup(raw["zone_list"])
        unmatched = lookup(keyed_rows, zone_lookup, housing.NAME_JOIN_KEYS, "left_anti")
        return _count_unmatched("housing", unmatched, "distrito", "barrio")

    def count_unmatched_sections() -> DataFrame:
        joined = demography.with_zone(silver.sheet_sections().rows, silver.bridge())
        sections = materialize(
            joined.select("distrito_id", "seccion_id", "nombre_barrio")
        )
        missing_zone = sections.filter("nombre_barrio IS NULL")
        matched = sections.filter("nombre_barrio IS NOT NULL")
        missing_code = demography.sections_without_zone_code(matched, raw["zone_list"])
        return union_by_name(
            [
                _count_unmatched("sections", missing_zone, "distrito_id", "seccion_id"),
                _count_unmatched(
                    "demography", missing_code, "distrito_id", "nombre_barrio"
                ),
            ]
        )

    def count_unmatched_stations() -> DataFrame:
        run_date = silver.settings.run_date
        stations = air.match_stations(
            raw["air_stations"], raw["air_readings"], run_date
        )
        return _count_unmatched(
            "stations", stations.filter(F.isnull(air.SITE)), "NULL", "estacion"
        )

    audits = [
        count_unmatched_chargers,
        count_unmatched_housing,
        count_unmatched_sections,
        count_unmatched_stations,
    ]
    return union_by_name(run_concurrently(silver.spark, audits))


def duplicate_join_keys(silver: Silver) -> DataFrame:
    """Return join keys that should be unique but are duplicated, with their count ``n``."""
    raw = silver.raw
    tenure_rows = housing.parse_tenure_rows(raw["housing_grid"]).rows
    zone_codes = raw["zone_list"].select(
        no_punct("nombre").alias("name"), parse_integer("cod_bar")
    )
    active_stations = with_columns_no_pushdown(
        air.filter_active(raw["air_stations"]), {"estacion": parse_integer("estacion")}
    )
    checks = {
        "zone_pair": (
            housing.add_name_join_keys(raw["zone_list"], "nomdis", "nombre"),
            housing.NAME_JOIN_KEYS,
        ),
        "housing_pair": (
            housing.add_name_join_keys(tenure_rows, "distrito", "barrio"),
            housing.NAME_JOIN_KEYS,
        ),
        "zone_name": (zone_codes.toDF("name", "code").dropna().distinct(), ["name"]),
        "station_site": (
            air.station_sites(raw["air_readings"]).distinct(),
            ["estacion"],
        ),
        "active_station": (active_stations, ["estacion"]),
    }
    join_keys = union_by_name(
        df.dropna(subset=list(keys)).select(
            F.lit(name).alias("check_name"), F.concat_ws("|", *keys).alias("join_key")
        )
        for name, (df, keys) in checks.items()
    )
    return repeated_keys(join_keys, join_keys.columns)
