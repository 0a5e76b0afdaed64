"""Dwellings by tenure. Renters can rarely install a charger, so they rely on public charging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.names import spaced_hyphen, tight_hyphen
from kerbwatt.functions.numbers import parse_grouped_integer, parse_integer
from kerbwatt.functions.text import SPACE, strip_prefix, replace_literal
from kerbwatt.operators import grids
from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.joins import collapse_by_key
from kerbwatt.operators.screening import ValidationPipeline

# Provenance metadata added to every row.
CENSUS_YEAR = 2021
SOURCE = "Ayuntamiento de Madrid (CSEBD) - Viviendas por régimen de tenencia y superficie útil"
METHOD = "directo_desde_CSEBD_barrio"

# Maps each count column to its upper header; the lower header is always "Total".
_TENURE_LABELS = {
    "viv_total": "Total",
    "viv_no_principal": "No aplicable por ser vivienda no principal",
    "viv_propiedad": "Propiedad",
    "viv_alquiler": "Alquiler",
    "viv_otro": "Otro régimen de tenencia",
}
_UPPER_HEADER_ROW = 5
_LEADING_COLUMNS = ("FECHA_REF", "DISTRITO_TXT", "BARRIO_TXT")
_DISTRICT_CODE = r"[0-9]{2,}+\."
_ZONE_CODE = rf"[0-9]{{3,}}+\.{SPACE}"

NAME_JOIN_KEYS = ("district_key", "zone_key")
SHARE_TOLERANCE = 1e-6


def label_cells_with_headers(housing_grid: DataFrame) -> DataFrame:
    """Return every non-empty data cell with its column name, including floor-area classes."""
    return grids.promote_headers(housing_grid, _UPPER_HEADER_ROW, _LEADING_COLUMNS)


def parse_tenure_rows(housing_grid: DataFrame) -> ValidationPipeline:
    """Parse the five dwelling counts per zone row, quarantining files that lack a required column."""

    def extract_tenure_label(label: Column, position: Column) -> Column:
        is_total = (position >= len(_LEADING_COLUMNS)) & (label["lower"] == "Total")
        return F.when(is_total, replace_literal(label["upper"], "  ", " "))

    required_labels = F.lit(list(_TENURE_LABELS.values()))
    headers = (
        grids.extract_two_row_headers(housing_grid, _UPPER_HEADER_ROW)
        .select("file_name", F.transform("header", extract_tenure_label).alias("names"))
        .withColumn("missing", F.array_except(required_labels, "names"))
    )
    zone_rows = grids.assign_blocks(housing_grid).filter(
        (F.col("row_idx") > _UPPER_HEADER_ROW + 1)
        & grids.cell(2).rlike(rf"\A{_ZONE_CODE}")
    )
    complete_headers = headers.filter("size(missing) = 0")
    cells = {
        name: grids.get_cell_by_header(label) for name, label in _TENURE_LABELS.items()
    }
    parsed_rows = (
        grids.with_headers(zone_rows, complete_headers, housing_grid, "inner")
        .withColumns(cells)
        .select(
            "file_name",
            "row_idx",
            strip_prefix(grids.cell(1), _DISTRICT_CODE).alias("distrito"),
            strip_prefix(grids.cell(2), _ZONE_CODE).alias("barrio"),
            *(parse_grouped_integer(name).alias(name) for name in cells),
        )
    )

    def find_incomplete_files(_: DataFrame) -> DataFrame:
        files = (
            housing_grid.select("file_name")
            .distinct()
            .join(headers, "file_name", "left")
        )
        missing_labels = F.coalesce("missing", required_labels).alias("missing")
        return files.select("file_name", missing_labels).filter("size(missing) > 0")

    return ValidationPipeline(parsed_rows).quarantine(
        "file lacks a required column", find_incomplete_files
    )


def add_name_join_keys(rows: DataFrame, district: str, zone: str) -> DataFrame:
    """Add normalized district and zone names as keys for joining the reports to the zone list."""
    return rows.withColumns(
        dict(zip(NAME_JOIN_KEYS, (tight_hyphen(district), spaced_hyphen(zone))))
    )


def add_tenure_shares(rows: DataFrame) -> DataFrame:
    """Add the primary residence count, its shares by tenure, and the non-primary dwelling share."""
    shares = {
        f"pct_{tenure}_principal": F.try_divide(f"viv_{tenure}", "viv_principal")
        for tenure in ("alquiler", "propiedad", "otro")
    }
    return (
        rows.withColumn(
            "viv_principal", F.try_subtract("viv_total", "viv_no_principal")
        )
        .withColumns(shares)
        .withColumns(
            {
                "pct_no_principal_total": F.try_divide("viv_no_principal", "viv_total"),
                "pct_suma_principal": F.expr(" + ".join(shares)),
            }
        )
    )


def shares_sum_to_one() -> Column:
    """Check that the three tenure shares sum to 1 within tolerance; false if any is null."""
    return F.coalesce(
        F.abs(F.col("pct_suma_principal") - 1) < SHARE_TOLERANCE, F.lit(False)
    )


def build_zone_name_lookup(zone_list: DataFrame) -> DataFrame:
    """Return each name pair's row count (``listed``) and, if unique, its zone's codes and names."""
    zones = add_name_join_keys(zone_list, "nomdis", "nombre").select(
        *NAME_JOIN_KEYS,
        parse_integer("cod_bar").alias("cod_bar"),
        parse_integer("coddis").alias("cod_dis"),
        F.col("nombre").alias("nombre_barrio"),
        F.col("nomdis").alias("nombre_distrito"),
    )
    return collapse_by_key(zones, NAME_JOIN_KEYS, "listed")


def _compare_row_counts(rows: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Return a single row with the ``housing_rows`` and ``listed_zones`` counts."""
    combined = union_by_name(
        [rows.selectExpr("true AS housing"), zone_list.selectExpr("false AS housing")]
    )
    return combined.selectExpr(
        "count_if(housing) AS housing_rows", "count_if(NOT housing) AS listed_zones"
    )


def build_housing_by_zone(
    housing_grid: DataFrame, zone_list: DataFrame, run_date: date
) -> ValidationPipeline:
    """Return one row per zone that matches the zone list one-to-one and whose shares sum to 1."""
    zone_lookup = build_zone_name_lookup(zone_list).hint("merge")

    def find_row_count_shortfall(rows: DataFrame) -> DataFrame:
        return _compare_row_counts(rows, zone_list).filter(
            "housing_rows < listed_zones"
        )

    return (
        parse_tenure_rows(housing_grid)
        .transform(add_name_join_keys, "distrito", "barrio")
        .shared()
        .require({"district name is missing": F.isnotnull("distrito")})
        .require_unique(NAME_JOIN_KEYS, "zone is reported more than once")
        .transform(
            lambda rows: add_tenure_shares(
                rows.join(zone_lookup, list(NAME_JOIN_KEYS), "left")
            )
        )
        .shared()
        .require(
            {
                "names are not in the zone list": F.isnotnull("listed"),
                "names are in the zone list more than once": F.col("listed") == 1,
                "tenure shares do not add up to 1": shares_sum_to_one(),
                "unreadable zone code": F.isnotnull("cod_bar"),
            }
        )
        .require_unique(["cod_bar"], "repeated zone code")
        .report("fewer rows than listed zones", find_row_count_shortfall)
        .transform(_select_output_columns, run_date)
    )


def _select_output_columns(zones: DataFrame, run_date: date) -> DataFrame:
    return zones.select(
        "cod_bar",
        "cod_dis",
        "nombre_barrio",
        "nombre_distrito",
        F.lit(CENSUS_YEAR).alias("anio_ref"),
        "viv_total",
        "viv_no_principal",
        "viv_principal",
        "viv_propiedad",
        "viv_alquiler",
        "viv_otro",
        "pct_alquiler_principal",
        "pct_propiedad_principal",
        "pct_otro_principal",
        "pct_no_principal_total",
        "pct_suma_principal",
        F.lit(SOURCE).alias("fuente"),
        F.lit(run_date).alias("fecha_carga"),
        F.lit("barrio").alias("nivel_geografico_origen"),
        F.lit(METHOD).alias("metodo_asignacion"),
    )
