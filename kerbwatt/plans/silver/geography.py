"""Build the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.names import ascii_lower
from kerbwatt.functions.numbers import parse_decimal_comma, parse_integer
from kerbwatt.functions.text import zero_pad
from kerbwatt.operators.columns import with_columns_no_pushdown
from kerbwatt.operators.screening import ValidationPipeline


def build_zone_dimension(zone_geography: DataFrame) -> ValidationPipeline:
    """Return one row per mapped zone, with its area and join keys.

    Rows with an unparseable code are quarantined first, then all rows that share a zone code.
    """
    parsed_zones = with_columns_no_pushdown(
        zone_geography.withColumnRenamed("cod_bar", "cod_bar_txt"),
        {"cod_bar": parse_integer("cod_bar_txt"), "cod_dis": parse_integer("coddis")},
    )
    return (
        ValidationPipeline(parsed_zones)
        .require(
            {"unreadable code": F.expr("cod_bar IS NOT NULL AND cod_dis IS NOT NULL")}
        )
        .require_unique(["cod_bar"], "repeated zone code")
        .transform(_select_zone_attributes)
    )


def _select_zone_attributes(zones: DataFrame) -> DataFrame:
    zones = zones.withColumn("area_m2", parse_decimal_comma("area"))
    area = F.col("area_m2")
    city_area = zones.agg(F.sum(area)).scalar()
    zone_code = zero_pad("cod_bar", 3)
    zone_name = ascii_lower("nombre")
    return zones.select(
        F.concat(F.lit("BARRIO_"), zone_code).alias("id_geografia"),
        "cod_bar",
        "cod_dis",
        F.col("cod_dis_tx").alias("cod_dis_txt"),
        F.col("nombre").alias("nombre_barrio"),
        F.col("nomdis").alias("nombre_distrito"),
        parse_integer("num_bar").alias("num_bar"),
        area,
        (area / 1_000_000).alias("area_km2"),
        (area / 10_000).alias("area_ha"),
        F.try_divide(area, city_area).alias("pct_area_madrid"),
        zone_name.alias("nombre_barrio_norm"),
        ascii_lower("nomdis").alias("nombre_distrito_norm"),
        F.concat(zone_name, F.lit("_"), "cod_dis").alias("key_join_nombre"),
        F.concat(zero_pad("cod_dis", 2), F.lit("_"), zone_code).alias(
            "key_distrito_barrio"
        ),
    )
