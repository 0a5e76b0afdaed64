"""Low-emission fleet forecast using a linear regression per zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.plans.gold.facts import ZONE
from kerbwatt.settings import Settings

FORECAST = "vehiculos_eco_cero_prediccion"


def yearly_fleet(fleet_history: DataFrame) -> DataFrame:
    """Sum total and low-emission vehicles per zone and year, across zone name spellings."""
    count_cols = ("total_vehiculos", "vehiculos_eco_cero")
    return fleet_history.groupBy(ZONE, "anio").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def trend_sums(first_year: int, last_year: int) -> Column:
    """Aggregate :func:`yearly_fleet` rows in the given year range into least-squares sums.

    Years are offset from ``first_year``, so all sums are small integers that doubles represent
    exactly. A forecast then needs only one division, so exact .5 results have no rounding error.
    """
    x = f"double(anio - {first_year}L)"
    y = "double(vehiculos_eco_cero)"
    terms = {"n": "1D", "x": x, "xx": f"{x} * {x}", "y": y, "xy": f"{x} * {y}"}
    year_filter = f"FILTER (WHERE anio BETWEEN {first_year} AND {last_year})"
    sums = ", ".join(
        f"sum({term}) {year_filter} AS {name}" for name, term in terms.items()
    )
    return F.expr(f"struct({first_year} AS origin, {sums})").alias("trend")


def trend_value(year_expr: str) -> Column:
    """Evaluate the ``trend`` line for a year, floored at 0. A single-year fit is constant."""
    intercept_numerator = "trend.y * trend.xx - trend.x * trend.xy"
    slope_numerator = "trend.n * trend.xy - trend.x * trend.y"
    denominator = "trend.n * trend.xx - trend.x * trend.x"
    prediction = f"try_divide({intercept_numerator} + ({slope_numerator}) * ({year_expr} - trend.origin), {denominator})"
    return F.expr(f"greatest(coalesce({prediction}, trend.y), 0D)")


def fleet_forecast(yearly_counts: DataFrame, settings: Settings) -> DataFrame:
    """Forecast the fleet of each zone with history, one row per year up to the horizon.

    Years without data are excluded from the fit.
    """
    return (
        yearly_counts.filter(F.col("anio").between(settings.first_year, settings.year))
        .groupBy(ZONE)
        .agg(trend_sums(settings.first_year, settings.year))
        .selectExpr(
            "*",
            f"explode(sequence({settings.year + 1}, {settings.horizon_year})) AS anio",
        )
        .select(ZONE, "anio", trend_value("anio").alias(FORECAST))
    )
