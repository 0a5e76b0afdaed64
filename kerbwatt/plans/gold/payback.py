"""Economic model: required chargers per zone, their cost and the payback period in years.

The charger count is derived from the share of the forecast fleet that relies on public charging,
which is proportional to the share of rented homes. Utilization is derived from the zone's score.
The model is written in SQL so that DataFrames and the published catalog view share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from kerbwatt.functions.numbers import DENOISE_DECIMALS
from kerbwatt.plans.gold.forecast import FORECAST
from kerbwatt.settings import Economics

# Daily sessions per charger at zone scores of 0 and 100, respectively.
_MIN_DAILY_SESSIONS = 2
_MAX_DAILY_SESSIONS = 6
_DAYS_PER_YEAR = 365


def _round_float_error(expr: str) -> str:
    return f"round({expr}, {DENOISE_DECIMALS})"


def _round_for_display(expr: str, decimals: int) -> str:
    return f"round({_round_float_error(expr)}, {decimals})"


def _struct_literal(economics: Economics) -> str:
    fields = (
        f"{float(value)!r}D AS {name}" for name, value in asdict(economics).items()
    )
    return f"struct({', '.join(fields)})"


def payback_sql(
    scorecard_table: str,
    forecast_table: str,
    horizon_year: int,
    scenarios: Sequence[Economics],
) -> str:
    """Build SQL returning one row per ``scenario`` and zone with a ``horizon_year`` forecast."""
    return f"""
        SELECT fk_cod_bar, nombre_barrio, nombre_distrito, scenario,
               {_round_for_display("scoring_final", 3)} AS scoring,
               {_round_for_display("vehicles", 0)} AS ve_{horizon_year},
               {_round_for_display("100 * public_share", 1)} AS pct_publica,
               chargers AS puntos,
               {_round_for_display("sessions", 1)} AS recargas_dia,
               chargers * scenario.install_cost AS inversion_total,
               {_round_for_display("chargers * charger_margin", 0)} AS margen_anual,
               {_round_for_display("try_divide(scenario.install_cost, charger_margin)", 2)} AS break_even_anios
        FROM (
            SELECT *,
                   {FORECAST} AS vehicles,
                   pct_alquiler * scenario.coverage AS public_share,
                   vehicles * public_share * scenario.kw_per_vehicle AS needed_kw,
                   greatest(ceil({_round_float_error("needed_kw / scenario.charger_kw")}), 1) AS chargers,
                   {_MIN_DAILY_SESSIONS} + {_MAX_DAILY_SESSIONS - _MIN_DAILY_SESSIONS} * scoring_final / 100
                       AS sessions,
                   sessions * scenario.session_kwh * {_DAYS_PER_YEAR} AS yearly_kwh,
                   yearly_kwh * (scenario.price_per_kwh - scenario.cost_per_kwh)
                       - scenario.yearly_cost AS computed_margin,
                   if({_round_float_error("computed_margin")} = 0, 0D, computed_margin) AS charger_margin
            FROM {scorecard_table} JOIN {forecast_table} USING (fk_cod_bar)
            LATERAL VIEW explode(array({", ".join(map(_struct_literal, scenarios))})) AS scenario
            WHERE anio = {horizon_year}
        )
    """


def ranked_sql(payback_table: str) -> str:
    """Build the published query for one scenario, sorted by descending score with nulls first."""
    return f"SELECT * EXCEPT (scenario) FROM {payback_table} ORDER BY scoring DESC NULLS FIRST, fk_cod_bar"
