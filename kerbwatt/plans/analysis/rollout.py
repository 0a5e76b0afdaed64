"""Rollout planning: supply gaps, scenarios, budget phases, charger allocation and totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.apportion import apportion_highest_averages
from kerbwatt.operators.ordering import with_running_totals
from kerbwatt.plans.gold.facts import DISTRICT, ZONE, rename_to_star_keys
from kerbwatt.plans.gold.forecast import FORECAST
from kerbwatt.runtime import materialize
from kerbwatt.settings import Economics

# Demand below this threshold (kW) is treated as zero when computing coverage.
_NEGLIGIBLE_KW = 1e-6


def supply_gap(
    forecast: DataFrame, housing: DataFrame, chargers: DataFrame, economics: Economics
) -> DataFrame:
    """Compute public charging demand, installed power and deficit per zone and forecast year."""
    rental_shares = rename_to_star_keys(housing).select(ZONE, "pct_alquiler_principal")
    supply = (
        rename_to_star_keys(chargers)
        .groupBy(ZONE)
        .agg(F.sum("potencia_total_kw").alias("kw"))
    )
    renter_vehicles = F.col(FORECAST) * F.col("pct_alquiler_principal")
    required_kw = renter_vehicles * economics.coverage * economics.kw_per_vehicle
    installed_kw = F.coalesce("kw", F.lit(0.0))
    return (
        forecast.join(rental_shares, ZONE, "left")
        .join(supply, ZONE, "left")
        .select(
            ZONE,
            "anio",
            required_kw.alias("kw_necesarios"),
            installed_kw.alias("kw_instalados"),
            (required_kw - F.least(required_kw, installed_kw)).alias("kw_deficit"),
            F.when(required_kw >= _NEGLIGIBLE_KW, installed_kw / required_kw).alias(
                "cobertura"
            ),
        )
    )


def scenario_grid(
    base: Economics,
    prices: Sequence[float],
    costs: Sequence[float],
    coverages: Sequence[float],
) -> list[Economics]:
    """Return a copy of ``base`` for each combination of selling price, energy cost and coverage."""
    return [
        replace(base, price_per_kwh=price, cost_per_kwh=cost, coverage=coverage)
        for price, cost, coverage in product(prices, costs, coverages)
    ]


def scenario_outcomes(paybacks: DataFrame) -> DataFrame:
    """Select the scenario parameters and financial results for each zone and scenario."""
    return paybacks.selectExpr(
        ZONE,
        "scenario.price_per_kwh AS precio_kwh",
        "scenario.cost_per_kwh AS coste_kwh",
        "scenario.coverage AS factor_cobertura",
        "puntos",
        "inversion_total",
        "margen_anual",
        "break_even_anios",
    )


def budget_phases(payback: DataFrame, phase_budget: float) -> DataFrame:
    """Rank scored zones, adding running totals and the phase in which each is fully funded."""
    if phase_budget <= 0:
        raise ValueError("the budget of a phase must be above 0")
    cumulative_cols = {
        "puntos_acumulados": "puntos",
        "inversion_acumulada": "inversion_total",
        "margen_acumulado": "margen_anual",
    }
    zones = payback.filter("scoring IS NOT NULL").select(
        ZONE, "scoring", *cumulative_cols.values()
    )
    ranked = with_running_totals(
        zones, [F.desc("scoring"), ZONE], {"puesto": F.lit(1), **cumulative_cols}
    )
    phase = F.ceil(F.col("inversion_acumulada") / phase_budget).alias("fase")
    return ranked.select(
        "puesto", ZONE, "scoring", "inversion_total", *cumulative_cols, phase
    )


def share_out_chargers(
    payback: DataFrame, scorecard: DataFrame, chargers_per_zone: int
) -> DataFrame:
    """Allocate a fixed number of chargers across zones using the highest averages method.

    Zones are weighted by score times required chargers. The divisor accounts for both existing
    and already allocated chargers.
    """
    existing = scorecard.selectExpr(
        ZONE, "bigint(round(num_puntos_recarga)) AS existentes"
    )
    zones = materialize(payback.select(ZONE, "scoring", "puntos").join(existing, ZONE))
    return apportion_highest_averages(
        zones,
        key=ZONE,
        weight=F.col("scoring") * F.col("puntos"),
        held=F.col("existentes"),
        cap=F.col("puntos"),
        stock=chargers_per_zone * zones.count(),
        name="asignados",
    ).drop("scoring")


def district_totals(payback: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Roll up score, demand, chargers and investment to district and city level."""
    payback_cols = ("puntos", "inversion_total", "margen_anual")
    sums = [
        F.sum(name).alias(name)
        for name in ("demanda_ev", "num_puntos_recarga", *payback_cols)
    ]
    totals = (
        scorecard.join(payback.select(ZONE, *payback_cols), ZONE, "left")
        .rollup(DISTRICT)
        .agg(
            F.when(F.grouping(DISTRICT) == 0, "distrito")
            .otherwise("ciudad")
            .alias("nivel"),
            F.count(F.lit(1)).alias("n_barrios"),
            F.avg("scoring_final").alias("scoring_medio"),
            *sums,
        )
        .withColumn("break_even_anios", F.try_divide("inversion_total", "margen_anual"))
    )
    return totals.select("nivel", *(name for name in totals.columns if name != "nivel"))
