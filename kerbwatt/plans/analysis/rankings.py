"""Zone rankings and their sensitivity to the scoring criteria and weights."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import has_variance
from kerbwatt.functions.numbers import remove_float_noise, round_half_up
from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.ordering import top_k, top_k_per_key, with_ranks
from kerbwatt.operators.skyline import skyline
from kerbwatt.plans.gold import scoring
from kerbwatt.plans.gold.facts import DISTRICT, ZONE, ZONE_NAMES
from kerbwatt.plans.gold.scoring import CRITERIA, SCORE, SCORE_WITH_NO2
from kerbwatt.runtime import create_local_dataframe

RENTAL_MEASURES = ("pct_alquiler_principal", "viv_alquiler", "num_puntos_recarga")

_BASE_SCENARIO = "base"
_PARETO_DECIMALS = 6


def _ranking_order(score_col: str) -> list[Column]:
    """Sort by descending score, then zone code. Nulls sort first so missing data stays visible."""
    return [remove_float_noise(score_col).desc_nulls_first(), F.col(ZONE)]


def top_zones_by_yearly_score(scorecard: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` zones with the highest yearly score."""
    return top_k(scorecard, _ranking_order("scoring_final"), k, "puesto").select(
        "puesto", ZONE, *ZONE_NAMES, round_half_up("scoring_final", 2).alias("scoring")
    )


def top_zones_by_monthly_score(
    monthly_scores: DataFrame, month: int, k: int
) -> DataFrame:
    """Return the ``k`` highest-scoring zones in a month, including their score with NO2."""
    scores = monthly_scores.filter(F.col("mes") == month)
    return top_k(scores, _ranking_order(SCORE), k, "puesto").select(
        "puesto",
        ZONE,
        *ZONE_NAMES,
        round_half_up(SCORE, 2).alias("scoring"),
        round_half_up(SCORE_WITH_NO2, 2).alias("scoring_no2"),
    )


def top_zones_by_rental_share(zone_months: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` zones with the highest share of rented homes."""
    zones = zone_months.filter("mes = 1 AND pct_alquiler_principal IS NOT NULL")
    top_zones = top_k(zones, [F.desc("pct_alquiler_principal"), ZONE], k, "puesto")
    return top_zones.select("puesto", ZONE, *ZONE_NAMES, *RENTAL_MEASURES)


def best_per_district(payback: DataFrame, scorecard: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` scored zones per district, with investment figures where available."""
    scored_zones = scorecard.filter("scoring_final IS NOT NULL")
    payback_cols = ("puntos", "inversion_total", "break_even_anios")
    return (
        top_k_per_key(
            scored_zones, [DISTRICT], _ranking_order("scoring_final"), k, "puesto"
        )
        .join(payback.select(ZONE, *payback_cols), ZONE, "left")
        .select(
            DISTRICT, "puesto", ZONE, "nombre_barrio", "scoring_final", *payback_cols
        )
    )


def score_contributions(
    monthly_scores: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Return the yearly score contribution and number of months with data per zone and criterion."""
    contributions = (
        F.struct(
            F.lit(name).alias("criterio"),
            F.avg(contribution).alias("aportacion"),
            F.count(name).alias("meses_con_dato"),
        )
        for name, contribution in scoring.score_parts(weights).items()
    )
    zones = monthly_scores.groupBy(ZONE).agg(F.array(*contributions).alias("parts"))
    return zones.select(ZONE, F.inline("parts"))


def _rank_scenarios(yearly_scores: DataFrame, id_cols: list[str]) -> DataFrame:
    """Unpivot the score columns to one row per zone and scenario, ranked within each scenario."""
    scores = yearly_scores.unpivot(id_cols, None, "scenario", "scoring")
    return with_ranks(
        scores, remove_float_noise("scoring"), "puesto", within=["scenario"]
    )


def weight_sensitivity(
    monthly_scores: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Return yearly zone scores and ranks for the base weights and each weight doubled in turn."""
    scenarios = {_BASE_SCENARIO: weights} | {
        name: {**weights, name: 2 * weights.get(name, 1)} for name, *_ in CRITERIA
    }
    yearly_scores = monthly_scores.groupBy(ZONE).agg(
        *(
            F.avg(scoring.score(weighting)).alias(name)
            for name, weighting in scenarios.items()
        )
    )
    base_rank = F.max(F.when(F.col("scenario") == _BASE_SCENARIO, F.col("puesto")))
    rank_change = base_rank.over(Window.partitionBy(ZONE)) - F.col("puesto")
    return _rank_scenarios(yearly_scores, [ZONE]).withColumn("cambio", rank_change)


def no2_effect(monthly_scores: DataFrame) -> DataFrame:
    """Return each zone's yearly score and rank with and without NO2, and its rank gain from NO2."""
    yearly_scores = monthly_scores.groupBy(ZONE).agg(
        F.count(scoring.NO2.value).alias("meses_con_no2"),
        F.avg(SCORE).alias("plain"),
        F.avg(SCORE_WITH_NO2).alias("no2"),
    )
    return (
        _rank_scenarios(yearly_scores, [ZONE, "meses_con_no2"])
        .groupBy(ZONE, "meses_con_no2")
        .agg(
            *(
                F.expr(
                    f"max({name}) FILTER (WHERE scenario = '{scenario}') AS {name}{suffix}"
                )
                for name in ("scoring", "puesto")
                for scenario, suffix in (("plain", ""), ("no2", "_no2"))
            )
        )
        .select(ZONE, "scoring", "scoring_no2", "meses_con_no2", "puesto", "puesto_no2")
        .withColumn("cambio", F.col("puesto") - F.col("puesto_no2"))
    )


def pareto_optimal_zones(scorecard: DataFrame) -> DataFrame:
    """Return the Pareto-optimal (non-dominated) zones among those with all six criteria."""
    objectives = [
        F.round(
            F.col(criterion.yearly) * (1 if criterion.benefit else -1), _PARETO_DECIMALS
        )
        for criterion in CRITERIA
    ]
    zones = scorecard.select(
        ZONE, *(criterion.yearly for criterion in CRITERIA), "scoring_final"
    )
    return skyline(zones, objectives)


def criteria_correlations(scorecard: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of criteria over zones with both values."""
    pairs = list(
        combinations(sorted(criterion.yearly for criterion in scoring.ALL_CRITERIA), 2)
    )
    stack_args = ", ".join(f"'{a}', '{b}', {a}, {b}" for a, b in pairs)
    observations = scorecard.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (criterio_a, criterio_b, a, b)"
    ).dropna()
    # Add a null placeholder row per pair so pairs with no observations still appear in the output.
    all_pairs = create_local_dataframe(
        scorecard.sparkSession, pairs, "criterio_a string, criterio_b string"
    )

    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    clamped_pearson = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    return (
        union_by_name([observations, all_pairs])
        .groupBy("criterio_a", "criterio_b")
        .agg(
            F.count("a").alias("n_barrios"),
            F.when(has_variance("a") & has_variance("b"), clamped_pearson).alias(
                "correlacion"
            ),
        )
    )
