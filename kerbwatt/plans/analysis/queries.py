"""Read-only analytical queries on raw tables or a loaded warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.operators.columns import union_by_name
from kerbwatt.plans.analysis import (
    air_monitoring,
    dashboard,
    fleet_trends,
    geocoding,
    rankings,
    rollout,
    sites,
)
from kerbwatt.plans.gold.layer import Gold
from kerbwatt.plans.silver.layer import CHARGERS, HOUSING, Silver
from kerbwatt.runtime import materialize, repartition_small_scan
from kerbwatt.settings import DEFAULTS, Settings
from kerbwatt.sources.raw import RawTables


def top_zones_year(
    spark: SparkSession, data_dir: str, k: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the zones with the highest yearly priority score."""
    return rankings.top_zones_by_yearly_score(
        Gold.open(spark, data_dir, settings).scorecard, k
    )


def top_zones_month(
    spark: SparkSession,
    data_dir: str,
    month: int = 1,
    k: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the top zones for one month, showing the score with and without NO2."""
    scored_months_df = Gold.open(spark, data_dir, settings).with_no2.scored_months
    return rankings.top_zones_by_monthly_score(scored_months_df, month, k)


def top_zones_rented(
    spark: SparkSession, data_dir: str, k: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the zones with the highest share of rented homes, which most need public charging."""
    gold = Gold.open(spark, data_dir, settings)
    return rankings.top_zones_by_rental_share(
        gold.zone_months(rankings.RENTAL_MEASURES), k
    )


def top_zones_per_district(
    spark: SparkSession, data_dir: str, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the top zones in each district with their investment and payback."""
    gold = Gold.open(spark, data_dir, settings)
    return rankings.best_per_district(gold.payback, gold.scorecard, k)


def score_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each zone's yearly score into per-criterion contributions."""
    scored_months_df = Gold.open(spark, data_dir, settings).scored_months
    return rankings.score_contributions(scored_months_df, settings.weights)


def score_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how each zone's yearly score and rank change when one criterion's weight is doubled."""
    scored_months_df = Gold.open(spark, data_dir, settings).scored_months
    return rankings.weight_sensitivity(scored_months_df, settings.weights)


def no2_rank_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each zone's yearly rank with and without the NO2 criterion."""
    return rankings.no2_effect(
        Gold.open(spark, data_dir, settings).with_no2.scored_months
    )


def pareto_zones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the zones that are Pareto-optimal across all six criteria, independent of weights."""
    return rankings.pareto_optimal_zones(Gold.open(spark, data_dir, settings).scorecard)


def criteria_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the correlations between scoring criteria across zones."""
    return rankings.criteria_correlations(
        Gold.open(spark, data_dir, settings).with_no2.scorecard
    )


def charger_supply_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each zone's forecast demand for public charging power with its installed capacity."""
    gold = Gold.open(spark, data_dir, settings)
    housing_df = gold.silver[HOUSING]
    chargers_df = gold.silver[CHARGERS]
    return rollout.supply_gap(
        gold.forecast(), housing_df, chargers_df, settings.economics
    )


def payback_scenarios(
    spark: SparkSession,
    data_dir: str,
    prices: Sequence[float] = (0.35, 0.45, 0.55),
    costs: Sequence[float] = (0.15, 0.30),
    coverages: Sequence[float] = (0.25, 0.5, 0.75),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute each zone's payback under a grid of prices, energy costs and coverage factors."""
    scenarios = rollout.scenario_grid(settings.economics, prices, costs, coverages)
    gold = Gold.open(spark, data_dir, settings)
    return rollout.scenario_outcomes(gold.payback_under(scenarios))


def budget_rollout(
    spark: SparkSession,
    data_dir: str,
    phase_budget: float = 5_000_000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Order the zones by priority and assign budget phases by cumulative investment."""
    return rollout.budget_phases(
        Gold.open(spark, data_dir, settings).payback, phase_budget
    )


def allocate_chargers(
    spark: SparkSession,
    data_dir: str,
    stock_per_zone: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Allocate a limited stock of new chargers to zones by score, need and existing supply."""
    gold = Gold.open(spark, data_dir, settings)
    return rollout.share_out_chargers(gold.payback, gold.scorecard, stock_per_zone)


def district_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up score, demand, chargers and investment to district and city level."""
    gold = Gold.open(spark, data_dir, settings)
    return rollout.district_totals(gold.payback, gold.scorecard)


def dashboard_extracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Precompute the priority, investment, monthly and fleet panels at every geographic level."""
    gold = Gold.open(spark, data_dir, settings).with_no2
    payback_df = gold.payback
    fleet_df = union_by_name([gold.yearly_fleet, gold.forecast()])
    return dashboard.build_extracts(
        gold.scored_months, gold.scorecard, payback_df, fleet_df, settings.year
    )


def fleet_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the year-over-year growth of each zone's low-emission fleet."""
    return fleet_trends.yearly_growth(Gold.open(spark, data_dir, settings).yearly_fleet)


def fleet_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break each year's fleet down by district, vehicle type and emission label, with subtotals."""
    register_df = RawTables(spark, data_dir)["vehicle_register"]
    return fleet_trends.composition(register_df, settings.age_year)


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the fleet forecast on the scored year against a naive last-value baseline."""
    yearly_fleet_df = Gold.open(spark, data_dir, settings).yearly_fleet
    return fleet_trends.backtest(yearly_fleet_df, settings.first_year, settings.year)


def operator_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show each operator's sites, units and share of installed charging power per district."""
    return sites.market_shares(Silver(spark, data_dir, settings)[CHARGERS])


def suggest_name_corrections(
    spark: SparkSession,
    data_dir: str,
    max_edits: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fuzzy-match unmatched charger zones to the zone list to keep name corrections up to date."""
    silver = Silver(spark, data_dir, settings)
    return sites.name_suggestions(silver[CHARGERS], silver.raw["zone_list"], max_edits)


def _geocode_chargers(silver: Silver) -> tuple[DataFrame, DataFrame]:
    points_df = materialize(
        geocoding.clean_address_points(
            repartition_small_scan(silver.raw["address_points"], "point_id")
        )
    )
    return (
        geocoding.geocode(silver[CHARGERS], silver.raw["zone_list"], points_df),
        points_df,
    )


def geocode_charging_sites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Geocode each charging site against the street directory at the best available precision."""
    geocoded_df, _ = _geocode_chargers(Silver(spark, data_dir, settings))
    return geocoded_df


def charger_access(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 200,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize per zone the distance from addresses to the nearest charging site in any zone."""
    return geocoding.access_by_zone(
        *_geocode_chargers(Silver(spark, data_dir, settings)), radius_m
    )


def propose_charger_sites(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 100,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Propose new sites in each zone until every address has one within walking distance."""
    return geocoding.proposed_sites(
        *_geocode_chargers(Silver(spark, data_dir, settings)), radius_m
    )


def station_data_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness and outages per station, pollutant and year."""
    return air_monitoring.data_capture(RawTables(spark, data_dir)["air_readings"])


def approx_no2_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles of daily NO2 per district and year."""
    silver = Silver(spark, data_dir, settings)
    return air_monitoring.no2_quantiles(
        silver.raw["air_readings"], silver.stations().rows
    )
