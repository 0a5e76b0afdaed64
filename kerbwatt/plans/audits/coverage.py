"""Completeness metrics for the wide fact table. Nulls count as missing; zeros do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.plans.gold.facts import MONTH, ZONE

# Maps each output column to the indicator whose non-null values it counts.
OVERALL_COUNTS = {
    "con_eco": "vehiculos_eco",
    "con_cero": "vehiculos_cero",
    "con_alquiler": "pct_alquiler_principal",
    "con_renta": "renta_media_hogar",
    "con_trafico": "trafico_medio_laborable",
    "con_no2": "no2_media_mes_barrio",
    "con_recarga": "num_puntos_recarga",
    "con_juventud": "indice_juventud",
    "con_envejecimiento": "indice_envejecimiento",
    "con_electricos": "vehiculos_electricos",
    "con_pct_electricos": "pct_electricos",
}
MONTHLY_COUNTS = {
    "barrios_con_no2": "no2_media_mes_barrio",
    "barrios_con_trafico": "trafico_medio_laborable",
    "barrios_con_vehiculos": "vehiculos_electricos",
    "barrios_con_renta": "renta_media_hogar",
}


def overall_coverage(zone_months: DataFrame) -> DataFrame:
    """Return one row with the total row count and the non-null count of each indicator."""
    non_null_counts = (
        F.count(indicator).alias(name) for name, indicator in OVERALL_COUNTS.items()
    )
    return zone_months.agg(F.count(F.lit(1)).alias("total"), *non_null_counts)


def monthly_coverage(zone_months: DataFrame) -> DataFrame:
    """Return the distinct zone count and the non-null count of each main indicator per month."""
    non_null_counts = (
        F.count(indicator).alias(name) for name, indicator in MONTHLY_COUNTS.items()
    )
    return (
        zone_months.groupBy(MONTH, "anio", "mes")
        .agg(F.count_distinct(ZONE).alias("barrios_con_dato"), *non_null_counts)
        .orderBy(MONTH)
    )


def summarise_extent(zone_months: DataFrame) -> DataFrame:
    """Return one row with the row count, first and last month, and distinct zone count."""
    return zone_months.agg(
        F.count(F.lit(1)).alias("total_filas"),
        F.min(MONTH).alias("primer_mes"),
        F.max(MONTH).alias("ultimo_mes"),
        F.count_distinct(ZONE).alias("total_barrios"),
    )
