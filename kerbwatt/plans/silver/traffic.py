"""Allocate weekday traffic, reported for inside and outside the ring road, to zones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.numbers import parse_grouped_number, parse_integer, parse_number
from kerbwatt.functions.periods import month_number, period_key
from kerbwatt.functions.text import matches, trimmed
from kerbwatt.operators.columns import with_columns_no_pushdown
from kerbwatt.operators.grids import cell, get_cell_by_header
from kerbwatt.operators.screening import ValidationPipeline

INTERIOR = "Interior_M40"
EXTERIOR = "Exterior_M40"
BELTS = (INTERIOR, EXTERIOR)

# Report layout: the header line number, the two required columns and the yearly average label.
_HEADER_LINE = 4
_WHOLE_CITY = "Conjunto"
_OUTER_BELT = "Exterior a M-40"
_AVERAGE_LABEL = "promedio"


def parse_monthly_belt_traffic(report: DataFrame) -> ValidationPipeline:
    """Parse each monthly report line into two rows: the outer belt and the rest of the city."""
    lines = report.select("line_no", F.split("line_text", ";").alias("cells"))
    header = lines.filter(F.col("line_no") == _HEADER_LINE).select(
        F.transform("cells", trimmed)
    )
    (column_names,) = header.first() or ([""],)
    is_average = F.lower(trimmed(cell(1))).eqNullSafe(_AVERAGE_LABEL)
    data_lines = with_columns_no_pushdown(
        lines.filter(
            (F.col("line_no") > _HEADER_LINE)
            & matches(cell(0), "[0-9]{4}")
            & ~is_average
        ),
        {"ano": cell(0).cast("int"), "mes": month_number(cell(1))},
    )
    has_required_columns = F.lit(
        _WHOLE_CITY in column_names and _OUTER_BELT in column_names
    )
    return (
        ValidationPipeline(data_lines.withColumn("names", F.lit(column_names)))
        .require(
            {
                f"header lacks '{_WHOLE_CITY}' or '{_OUTER_BELT}'": has_required_columns,
                "label is neither a month nor the average": F.isnotnull("mes"),
            }
        )
        .transform(_unpivot_belts)
    )


def _unpivot_belts(lines: DataFrame) -> DataFrame:
    city_traffic, outer_traffic = (
        parse_grouped_number(get_cell_by_header(name))
        for name in (_WHOLE_CITY, _OUTER_BELT)
    )
    return lines.withColumns(
        {
            "id_tiempo": period_key("ano", "mes"),
            INTERIOR: city_traffic - outer_traffic,
            EXTERIOR: outer_traffic,
        }
    ).unpivot(
        ["line_no", "id_tiempo", "ano", "mes"], list(BELTS), "cinturon", "trafico"
    )


def _sums_by_belt(column: str) -> list[Column]:
    return [
        F.expr(f"sum({column}) FILTER (WHERE cinturon = '{belt}') AS {column}_{belt}")
        for belt in BELTS
    ]


def _allocate_traffic_to_zones(
    traffic: DataFrame, weights: DataFrame, year: int, run_date: date
) -> DataFrame:
    """Weight each belt's monthly traffic by the zone's area share in that belt.

    Using the belt as a join key would cause skew, with half of all rows under one key. Instead,
    aggregate the weights to one row per zone and collect the year's traffic into a single array
    of at most twelve months.
    """
    monthly_traffic = (
        traffic.filter(F.col("ano") == year)
        .groupBy("id_tiempo", "ano", "mes")
        .agg(*_sums_by_belt("trafico"))
        .agg(F.collect_list(F.struct("*")))
    )
    zone_columns = ("cod_dis", "nombre_barrio", "nombre_distrito")
    belt_count_sql = " + ".join(f"max(bigint(cinturon = '{belt}'))" for belt in BELTS)
    zone_weights = (
        weights.filter(F.col("cinturon").isin(*BELTS))
        .dropna(subset=["cod_bar", *zone_columns])
        .groupBy("cod_bar")
        .agg(
            *(F.min(name).alias(name) for name in zone_columns),
            *_sums_by_belt("peso_area"),
            F.expr(belt_count_sql).alias("n_cinturones"),
        )
    )
    weighted_traffic_sql = " + ".join(
        f"coalesce(peso_area_{belt} * trafico_{belt}, 0)" for belt in BELTS
    )
    return (
        zone_weights.withColumn("months", monthly_traffic.scalar())
        .select("*", F.inline("months"))
        .select(
            "cod_bar",
            *zone_columns,
            "id_tiempo",
            F.expr(weighted_traffic_sql).alias("trafico_medio_laborable"),
            "n_cinturones",
            "ano",
            "mes",
            F.lit(run_date).alias("fecha_carga"),
        )
    )


def build_traffic_by_zone(
    report: DataFrame, belt_weights: DataFrame, year: int, run_date: date
) -> ValidationPipeline:
    """Compute mean weekday traffic per zone and month of ``year``, without normalizing weights."""
    weights = with_columns_no_pushdown(
        belt_weights.withColumnsRenamed(
            {"cod_bar": "cod_bar_txt", "cod_dis": "cod_dis_txt"}
        ),
        {
            "cod_bar": parse_integer("cod_bar_txt"),
            "cod_dis": parse_integer("cod_dis_txt"),
            "peso_area": parse_number("peso_area"),
        },
    )
    return (
        parse_monthly_belt_traffic(report)
        .transform(_allocate_traffic_to_zones, weights, year, run_date)
        .quarantine(
            "belt weight has an unreadable code",
            lambda _: weights.filter("cod_bar IS NULL OR cod_dis IS NULL"),
        )
    )
