"""Priority scoring: how much a zone needs new chargers, from 0 to 100.

Each criterion is min-max scaled within its month, and the score is their weighted mean. A
criterion that is null for a zone, or constant across zones, is excluded from the mean rather than
imputed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.scaling import min_max_scale
from kerbwatt.plans.gold.facts import DISTRICT, MONTH, ZONE, ZONE_NAMES

SCORE = "scoring_final_prioridad"
SCORE_WITH_NO2 = "scoring_con_no2"


class Criterion(NamedTuple):
    """A criterion that contributes to the priority score.

    Attributes:
        name: Key in the score weights.
        value: SQL expression for the monthly value in the wide fact.
        yearly: Scorecard column that holds the yearly mean.
        benefit: True if a higher value raises the score, False if it lowers it.
    """

    name: str
    value: str
    yearly: str
    benefit: bool = True


CRITERIA = (
    Criterion("demanda", "vehiculos_eco + vehiculos_cero", "demanda_ev"),
    Criterion("alquiler", "pct_alquiler_principal", "pct_alquiler"),
    Criterion("renta", "renta_media_hogar", "renta_media"),
    Criterion("trafico", "trafico_medio_laborable", "trafico_medio"),
    Criterion("juventud", "indice_juventud", "indice_juventud"),
    Criterion(
        "recarga",
        "coalesce(num_puntos_recarga, 0)",
        "num_puntos_recarga",
        benefit=False,
    ),
)
NO2 = Criterion("no2", "no2_media_mes_barrio", "no2_medio")
ALL_CRITERIA = (*CRITERIA, NO2)

# Wide fact measures required by the scores and the scorecard.
INPUTS = (
    "vehiculos_eco",
    "vehiculos_cero",
    "vehiculos_electricos",
    "total_vehiculos",
    "pct_alquiler_principal",
    "renta_media_hogar",
    "trafico_medio_laborable",
    "indice_juventud",
    "num_puntos_recarga",
    "no2_media_mes_barrio",
)


def _weighted_terms(
    weights: Mapping[str, float], criteria: Sequence[Criterion]
) -> tuple[dict[str, str], str]:
    """Return SQL for each criterion's weighted term and the total weight of non-null criteria."""
    valid_names = [criterion.name for criterion in ALL_CRITERIA]
    for name, weight in weights.items():
        if name not in valid_names or not 0 <= weight < math.inf:
            raise ValueError(
                f"bad weight {name}={weight}: weigh any of {valid_names} with 0 or more"
            )

    terms, weight_exprs = {}, []
    for criterion in criteria:
        weight = f"{float(weights.get(criterion.name, 1))!r}D"
        value_expr = criterion.name if criterion.benefit else f"(1 - {criterion.name})"
        terms[criterion.name] = f"coalesce({weight} * {value_expr}, 0)"
        weight_exprs.append(f"if({criterion.name} IS NULL, 0, {weight})")
    return terms, " + ".join(weight_exprs)


def score(
    weights: Mapping[str, float], criteria: Sequence[Criterion] = CRITERIA
) -> Column:
    """Return the score expression for :func:`with_scores` rows. Missing weights default to 1."""
    terms, total_weight = _weighted_terms(weights, criteria)
    return F.expr(f"100 * try_divide({' + '.join(terms.values())}, {total_weight})")


def score_parts(weights: Mapping[str, float]) -> dict[str, Column]:
    """Return each criterion's contribution to :func:`score`, in points."""
    terms, total_weight = _weighted_terms(weights, CRITERIA)
    return {
        name: F.expr(f"100 * try_divide({term}, {total_weight})")
        for name, term in terms.items()
    }


def with_scores(
    zone_months_df: DataFrame,
    weights: Mapping[str, float],
    criteria: Sequence[Criterion] = ALL_CRITERIA,
) -> DataFrame:
    """Add a scaled column per criterion, the score, and the NO2 score if NO2 is in ``criteria``.

    ``zone_months_df`` is read twice and should be stored or materialized.
    """
    criterion_cols = {
        criterion.name: F.expr(f"double({criterion.value})") for criterion in criteria
    }
    score_cols = {SCORE: score(weights)}
    if NO2 in criteria:
        score_cols[SCORE_WITH_NO2] = score(weights, criteria)
    return min_max_scale(
        zone_months_df.withColumns(criterion_cols), list(criterion_cols), MONTH
    ).withColumns(score_cols)


def score_fact(wide_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return both scores per zone and month, reusing the wide fact's surrogate keys."""
    return with_scores(wide_df, weights).select(
        "id_fact", ZONE, DISTRICT, MONTH, "anio", "mes", SCORE, SCORE_WITH_NO2
    )


def scorecard_sql(
    scored_months: str, criteria: Sequence[Criterion] = ALL_CRITERIA
) -> str:
    """Build SQL for the yearly mean of the score and its inputs per zone from a table or subquery.

    Returns SQL text so that DataFrames and the published catalog view share one definition.
    """
    monthly_exprs = {
        "scoring_final": SCORE,
        **{criterion.yearly: criterion.value for criterion in criteria},
        "vehiculos_electricos": "vehiculos_electricos",
        "total_vehiculos": "total_vehiculos",
    }
    group_cols = ", ".join((ZONE, *ZONE_NAMES, DISTRICT))
    avg_exprs = ", ".join(
        f"avg({expr}) AS {name}" for name, expr in monthly_exprs.items()
    )
    return (
        f"SELECT {group_cols}, {avg_exprs} FROM {scored_months} GROUP BY {group_cols}"
    )
