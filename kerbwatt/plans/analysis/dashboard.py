"""Dashboard indicators, pre-aggregated into one long-format table that a BI tool can filter."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.columns import alias_columns, union_by_name
from kerbwatt.plans.gold.facts import DISTRICT, MONTH, ZONE
from kerbwatt.plans.gold.forecast import FORECAST
from kerbwatt.plans.gold.scoring import SCORE, SCORE_WITH_NO2

# Indicators for each panel, as aggregate expressions that are valid at every geographic level.
_PRIORITY_INDICATORS = {
    "n_barrios": "count(*)",
    "scoring": "avg(scoring_final)",
    "demanda_ev": "sum(demanda_ev)",
    "puntos_existentes": "sum(num_puntos_recarga)",
    "vehiculos_por_punto": "try_divide(sum(demanda_ev), sum(num_puntos_recarga))",
}
_INVESTMENT_INDICATORS = {
    "puntos_nuevos": "sum(puntos)",
    "inversion": "sum(inversion_total)",
    "margen": "sum(margen_anual)",
    "anios_retorno": "try_divide(sum(inversion_total), sum(margen_anual))",
}
_MONTHLY_INDICATORS = {
    "scoring": f"avg({SCORE})",
    "scoring_no2": f"avg({SCORE_WITH_NO2})",
    "no2": "avg(no2_media_mes_barrio)",
    "trafico_laborable": "avg(trafico_medio_laborable)",
}
_FLEET_INDICATORS = {
    "eco_cero_observado": "sum(vehiculos_eco_cero)",
    "pct_eco_cero": "try_divide(sum(vehiculos_eco_cero), sum(total_vehiculos))",
    "eco_cero_previsto": f"sum({FORECAST})",
}


def _build_panel(
    panel_name: str, df: DataFrame, period_expr: str, indicators: Mapping[str, str]
) -> DataFrame:
    level_expr = f"elt(1 + grouping({ZONE}) + grouping({DISTRICT}), 'barrio', 'distrito', 'ciudad')"
    agg_exprs = {indicator: f"double({sql})" for indicator, sql in indicators.items()}
    keys = ("periodo", DISTRICT, ZONE)
    return (
        df.withColumn("periodo", F.expr(period_expr))
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(
            *alias_columns(
                {"panel": f"'{panel_name}'", "nivel": level_expr, **agg_exprs}
            )
        )
        .unpivot(
            ["panel", "nivel", DISTRICT, ZONE, "periodo"], None, "indicador", "valor"
        )
        .filter("valor IS NOT NULL")
    )


def build_extracts(
    scored_months_df: DataFrame,
    scorecard_df: DataFrame,
    payback_df: DataFrame,
    fleet_by_year_df: DataFrame,
    year: int,
) -> DataFrame:
    """Return one row per panel, area (zone, district or city), period and non-null indicator.

    ``fleet_by_year_df`` is the union of the yearly fleet and its forecast. ``periodo`` is a year,
    or ``yyyymm`` in the monthly panel.
    """
    zone_districts_df = scorecard_df.select(ZONE, DISTRICT)
    return union_by_name(
        [
            _build_panel("prioridad", scorecard_df, str(year), _PRIORITY_INDICATORS),
            _build_panel(
                "inversion",
                payback_df.join(zone_districts_df, ZONE),
                str(year),
                _INVESTMENT_INDICATORS,
            ),
            _build_panel("mensual", scored_months_df, MONTH, _MONTHLY_INDICATORS),
            _build_panel(
                "parque",
                fleet_by_year_df.join(zone_districts_df, ZONE),
                "anio",
                _FLEET_INDICATORS,
            ),
        ]
    )
