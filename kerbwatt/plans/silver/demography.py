"""Income and age structure, published per census section and rolled up to zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import zero_filled_mean
from kerbwatt.functions.names import no_punct, header_to_identifier
from kerbwatt.functions.numbers import parse_integer, parse_number
from kerbwatt.functions.text import SPACE, extract_prefix, matches
from kerbwatt.operators import grids
from kerbwatt.operators.columns import alias_columns, with_columns_no_pushdown
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.ordering import keep_first
from kerbwatt.operators.screening import ValidationPipeline
from kerbwatt.runtime import materialize

WEIGHT = "densidad_habitantes_ha"
INCOME = "media"
MEASURES = (
    INCOME,
    "indice_de_juventud",
    "indice_de_envejecimiento",
    "indice_de_dependencia",
    "proporcion_de_juventud",
    "proporcion_de_envejecimiento",
)

ZONE_COLUMNS = ("clave_barrio_dem", "coddis", "nombre_barrio", "cod_barrio")

_UPPER_HEADER_ROW = 4
# Positions of the district, section and spacer columns.
_UNMEASURED_POSITIONS = (0, 1, 5)
_ZONE = ("coddis", "nombre_barrio")


def _sheet_headers(indicator_grid: DataFrame) -> DataFrame:
    """Return each file's SQL-safe column ``names``, with null for non-indicator columns."""

    def to_column_name(label: Column, position: Column) -> Column:
        text = F.coalesce(label["lower"], label["upper"])
        return F.when(
            ~position.isin(*_UNMEASURED_POSITIONS), header_to_identifier(text)
        )

    headers = grids.extract_two_row_headers(indicator_grid, _UPPER_HEADER_ROW)
    return headers.select(
        "file_name", F.transform("header", to_column_name).alias("names")
    )


def sheet_sections(indicator_grid: DataFrame, income_header: str) -> ValidationPipeline:
    """Return the first sheet row per section, with its parsed measures and all column names."""
    rows = grids.assign_blocks(indicator_grid).withColumns(
        {
            "distrito_id": extract_prefix(grids.cell(0), "[0-9]{2,}+"),
            "seccion_id": grids.cell(1),
        }
    )
    sections = grids.forward_fill(rows, "distrito_id").filter(
        matches("seccion_id", "[0-9]{3}")
    )
    grid_index = grids.build_grid_index(indicator_grid, _UPPER_HEADER_ROW)
    headers = _sheet_headers(grid_index)
    # Use a sort-merge join: headers grow with the files, and checkpoint size estimates are unreliable.
    labeled_sections = grids.with_headers(
        sections, headers.hint("merge"), grid_index, "left"
    )
    source_headers = {name: name for name in (WEIGHT, *MEASURES)} | {
        INCOME: income_header
    }
    cells = {
        name: grids.get_cell_by_header(header)
        for name, header in source_headers.items()
    }
    # A section without a district is keyed by its number alone, so it never matches the bridge table.
    keyed_sections = labeled_sections.withColumns(
        {"nexo": F.concat_ws("_", "distrito_id", "seccion_id"), **cells}
    )
    parsed_sections = keyed_sections.withColumns(
        {name: parse_number(name) for name in cells}
    )

    def find_files_without_weight(_: DataFrame) -> DataFrame:
        headers_with_weight = headers.filter(F.array_contains("names", WEIGHT))
        files = grid_index.select("file_name").distinct()
        return files.join(headers_with_weight, "file_name", "left_anti")

    deduplicated = keep_first(parsed_sections, ["nexo"], ["file_name", "row_idx"])
    return ValidationPipeline(deduplicated).report(
        "file lacks the density column", find_files_without_weight
    )


def with_zone(sections: DataFrame, bridge: DataFrame) -> DataFrame:
    """Add district and zone names from the bridge table; null for unmatched sections."""
    # Both sides are already sorted by section. Without the hint, Spark would estimate the bridge's
    # size from the unexpanded outline and could broadcast far more data than estimated.
    zones = bridge.select("nexo", "distrito_nombre", "nombre_barrio").hint("merge")
    return sections.join(zones, "nexo", "left")


def validate_section_zones(
    sections: ValidationPipeline, bridge: DataFrame
) -> ValidationPipeline:
    """Join sections to their zones and quarantine those without a district or zone."""
    rules = {
        "section has no district": F.isnotnull("distrito_id"),
        "section is in no zone": F.isnotnull("nombre_barrio"),
    }
    return sections.transform(with_zone, bridge).shared().require(rules)


def section_columns(sections: DataFrame) -> DataFrame:
    """Select the output columns from the result of :func:`validate_section_zones`."""
    return sections.select(
        "distrito_id",
        "distrito_nombre",
        "nombre_barrio",
        "seccion_id",
        "nexo",
        WEIGHT,
        *MEASURES,
    )


def with_zone_code(df: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Look up ``cod_barrio`` by zone name only; null unless the name matches exactly one code."""
    min_code, max_code = F.min("code"), F.max("code")
    code_lookup = (
        zone_list.select(
            no_punct("nombre").alias("zone_key"), parse_integer("cod_bar").alias("code")
        )
        .groupBy("zone_key")
        .agg(F.when(min_code == max_code, min_code).alias("cod_barrio"))
    )
    keyed_rows = df.withColumn("zone_key", no_punct("nombre_barrio"))
    return lookup(keyed_rows, code_lookup, ["zone_key"]).drop("zone_key")


def _group_by_zone(df: DataFrame, *extra_keys: str) -> GroupedData:
    district = F.col("distrito_id").try_cast("bigint").alias("coddis")
    return df.groupBy(district, "nombre_barrio", *extra_keys)


def _aggregate_by_zone(
    sections: DataFrame, zone_list: DataFrame, aggregates: list[Column]
) -> DataFrame:
    """Aggregate by zone before the code lookup to shrink the join (about 20 sections per zone)."""
    zones = _group_by_zone(sections).agg(*aggregates)
    return with_zone_code(zones, zone_list).filter("cod_barrio IS NOT NULL")


def sections_without_zone_code(sections: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Return the sections whose zone name matches no parseable code, or more than one."""
    return with_zone_code(sections, zone_list).filter("cod_barrio IS NULL")


def demography_by_zone(
    sections: ValidationPipeline, zone_list: DataFrame
) -> ValidationPipeline:
    """Average the six section measures per zone, weighted by population density."""
    means = [zero_filled_mean(name, WEIGHT).alias(name) for name in MEASURES]
    key_expr = "concat(coddis, '_', cod_barrio) AS clave_barrio_dem"
    return (
        sections.transform(section_columns)
        .quarantine(
            "zone name fits no single code",
            lambda df: sections_without_zone_code(df, zone_list),
        )
        .transform(_aggregate_by_zone, zone_list, means)
        .transform(
            lambda zones: zones.selectExpr(key_expr, *_ZONE, "cod_barrio", *MEASURES)
        )
    )


def indicator_totals(sections: DataFrame) -> DataFrame:
    """Compute cell counts, sums and weighted sums per zone and sheet column.

    Unnamed columns and repeats of an earlier column name are grouped under a null ``indicator``.
    """
    is_first_occurrence = "name != '' AND array_position(names, name) = position + 1"
    cells = sections.selectExpr(
        "*", "posexplode_outer(names) AS (position, name)"
    ).withColumns(
        {
            "indicator": F.expr(f"if({is_first_occurrence}, name, NULL)"),
            "text": F.get("cells", "position"),
        }
    )
    parsed_columns = {
        "filled": ~matches("text", f"{SPACE}*+"),
        "value": parse_number("text"),
    }
    return (
        with_columns_no_pushdown(cells, parsed_columns)
        .groupBy("distrito_id", "nombre_barrio", "indicator")
        .agg(
            F.count_if("filled").alias("filled"),
            F.count("value").alias("readable"),
            F.sum("value").alias("plain_sum"),
            F.sum(F.col("value") * F.col(WEIGHT)).alias("weighted_sum"),
        )
    )


def profile_indicators(totals: DataFrame) -> DataFrame:
    """Count the non-blank and the non-numeric cells per indicator in :func:`indicator_totals`."""
    return (
        totals.filter("indicator IS NOT NULL")
        .groupBy("indicator")
        .agg(
            *alias_columns(
                {
                    "filled_cells": "sum(filled)",
                    "unreadable_cells": "sum(filled - readable)",
                }
            )
        )
        .withColumn("is_numeric", F.col("unreadable_cells") == 0)
    )


def weighted_indicators(
    sections: DataFrame, zone_list: DataFrame
) -> ValidationPipeline:
    """Compute density-weighted means of all fully numeric columns, one row per zone and column.

    Columns are discovered from the sheets, so new ones need no code change. Columns with any
    unparseable cell are excluded and reported.
    """
    totals = materialize(indicator_totals(sections))
    profile = profile_indicators(totals)
    numeric_indicators = profile.filter(
        F.col("is_numeric") & (F.col("indicator") != WEIGHT)
    )

    zone_weight = F.sum(F.when(F.col("indicator") == WEIGHT, F.col("plain_sum"))).alias(
        "weight"
    )
    sums = _group_by_zone(totals, "indicator").agg(
        F.sum("weighted_sum").alias("weighted_sum")
    )
    weighted_mean = F.coalesce(F.try_divide("weighted_sum", "weight"), F.lit(0.0))
    # Every zone gets every numeric indicator, including those missing from its own sheets.
    means = (
        _aggregate_by_zone(totals, zone_list, [zone_weight])
        .withColumn(
            "wanted", numeric_indicators.agg(F.collect_list("indicator")).scalar()
        )
        .withColumn("indicator", F.explode("wanted"))
        .join(sums.hint("merge"), [*_ZONE, "indicator"], "left")
        .select(*_ZONE, "cod_barrio", "indicator", weighted_mean.alias("weighted_mean"))
    )
    non_numeric_indicators = profile.filter("NOT is_numeric")
    return ValidationPipeline(means).report(
        "indicator is not numeric", lambda _: non_numeric_indicators
    )


def with_indicator_columns(zones: DataFrame, means: DataFrame) -> DataFrame:
    """Pivot the :func:`weighted_indicators` missing from ``zones`` and add them as columns.

    Only the indicator names (sheet headers) are collected to the driver. ``means`` is read twice.
    """
    new_indicators = means.filter(~F.col("indicator").isin(zones.columns))
    pivoted = new_indicators.groupBy(*_ZONE).pivot("indicator").max("weighted_mean")
    return lookup(zones, pivoted, _ZONE, match_nulls=True)
