"""Fleet composition, year-over-year growth and forecast backtesting."""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import total, weighted_sums
from kerbwatt.operators.columns import alias_columns, with_columns_no_pushdown
from kerbwatt.plans.gold.facts import ZONE
from kerbwatt.plans.gold.forecast import trend_sums, trend_value
from kerbwatt.plans.silver import fleet

# The trend must reduce the naive baseline's error by more than this (in vehicles) to be better.
_MIN_IMPROVEMENT = 0.001


def yearly_growth(yearly_fleet_df: DataFrame) -> DataFrame:
    """Add each zone's low-emission fleet share and growth over the previous calendar year."""
    zone_window = Window.partitionBy(ZONE).orderBy("anio")
    is_consecutive_year = F.lag("anio").over(zone_window) + 1 == F.col("anio")
    previous_count = F.when(
        is_consecutive_year, F.lag("vehiculos_eco_cero").over(zone_window)
    )
    increase = F.col("vehiculos_eco_cero") - previous_count
    return yearly_fleet_df.withColumns(
        {
            "pct_eco_cero": F.try_divide("vehiculos_eco_cero", "total_vehiculos"),
            "incremento": increase,
            "crecimiento": F.try_divide(increase, previous_count),
        }
    )


def composition(register_df: DataFrame, age_year: int) -> DataFrame:
    """Compute yearly vehicle counts and mean age by district, type and label, with all subtotals.

    ``nivel`` is the grouping ID: 4, 2 and 1 mark district, type and label as rolled up. The register
    is pre-aggregated on raw values, so cleaning and the eight grouping sets process far fewer rows.
    """
    emission_label = F.expr(
        "CASE WHEN flag_cero THEN 'CERO' WHEN flag_eco THEN 'ECO' ELSE 'RESTO' END"
    )
    age_sum, age_count = weighted_sums("edad_vehiculo", "contador")
    keys = fleet.normalized_key_columns()
    preaggregated_df = (
        fleet.add_vehicle_age(
            fleet.add_count_and_category_flags(
                register_df.filter(fleet.has_zone(keys.get))
            ),
            age_year,
        )
        .groupBy(
            "ejercicio",
            "cod_distrito",
            "tipo_vehiculo",
            emission_label.alias("etiqueta"),
        )
        .agg(
            *alias_columns(
                {"vehiculos": total("contador"), "years": age_sum, "aged": age_count}
            )
        )
    )
    dimensions = ("cod_distrito", "tipo_vehiculo", "etiqueta")
    subsets = chain.from_iterable(
        combinations(dimensions, size) for size in range(len(dimensions) + 1)
    )
    cleaned_keys = {name: keys[name] for name in ("ejercicio", "cod_distrito")}
    return (
        with_columns_no_pushdown(
            preaggregated_df,
            {
                **cleaned_keys,
                "tipo_vehiculo": fleet.normalize_category("tipo_vehiculo"),
            },
        )
        .filter("ejercicio IS NOT NULL")
        .groupingSets(
            [("ejercicio", *subset) for subset in subsets], "ejercicio", *dimensions
        )
        .agg(
            F.grouping_id().cast("int").alias("nivel"),
            F.sum("vehiculos").alias("vehiculos"),
            F.try_divide(F.sum("years"), F.sum("aged")).alias("antiguedad_media"),
        )
        .select("ejercicio", "nivel", *dimensions, "vehiculos", "antiguedad_media")
    )


def backtest(yearly_fleet_df: DataFrame, first_year: int, test_year: int) -> DataFrame:
    """Forecast ``test_year`` from earlier years and compare it with a naive last-value baseline."""
    vehicles = F.col("vehiculos_eco_cero")
    year = F.col("anio")
    naive_error, trend_error = (
        F.abs(F.col(prediction_col) - F.col("observado"))
        for prediction_col in ("prediccion_ingenua", "prediccion")
    )
    return (
        yearly_fleet_df.filter(year.between(first_year, test_year))
        .groupBy(ZONE)
        .agg(
            trend_sums(first_year, test_year - 1),
            F.max(F.when(year == test_year, vehicles)).alias("observado"),
            F.max_by(vehicles, F.when(year < test_year, year)).alias(
                "prediccion_ingenua"
            ),
        )
        .dropna(subset=["observado", "prediccion_ingenua"])
        .select(
            ZONE,
            F.col("trend.n").cast("int").alias("n_anios"),
            "observado",
            trend_value(str(test_year)).alias("prediccion"),
            "prediccion_ingenua",
        )
        .withColumn("mejora", naive_error - trend_error > _MIN_IMPROVEMENT)
    )
