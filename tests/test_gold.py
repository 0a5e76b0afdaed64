"""Tests for scoring, forecasting and payback on small handwritten inputs."""

import pytest

from kerbwatt.plans.gold import scoring
from kerbwatt.plans.gold.forecast import FORECAST, fleet_forecast
from kerbwatt.plans.gold.payback import payback_sql, ranked_sql
from kerbwatt.runtime import create_local_dataframe
from kerbwatt.settings import DEFAULTS, Economics
from tests.comparing import collect_sorted_rows


def compute_scores(spark, zones, weights=None):
    rows = [
        (code, zone.get("month", 202501), *map(zone.get, scoring.INPUTS))
        for code, zone in enumerate(zones)
    ]
    measures_ddl = ", ".join(f"{name} double" for name in scoring.INPUTS)
    df = create_local_dataframe(
        spark, rows, f"code int, fk_id_tiempo int, {measures_ddl}"
    )
    scored_df = scoring.with_scores(df, weights or {})
    return [
        row[1:]
        for row in collect_sorted_rows(
            scored_df, "code", scoring.SCORE, scoring.SCORE_WITH_NO2
        )
    ]


THREE_ZONES = [
    {"renta_media_hogar": 0, "num_puntos_recarga": 4, "indice_juventud": 9},
    {"renta_media_hogar": 5, "indice_juventud": 9, "no2_media_mes_barrio": 20},
    {"renta_media_hogar": 10, "num_puntos_recarga": 2, "no2_media_mes_barrio": 40},
]


def test_scores_exclude_null_and_constant_criteria(spark):
    assert compute_scores(spark, THREE_ZONES) == [
        (0, 0),
        (75, 50),
        (75, pytest.approx(250 / 3)),
    ]


def test_scores_apply_custom_weights(spark):
    assert [
        base_score for base_score, _ in compute_scores(spark, THREE_ZONES, {"renta": 3})
    ] == [0, 62.5, 87.5]


def test_score_is_null_when_month_has_single_zone(spark):
    single_zone = {"month": 202502, "renta_media_hogar": 1_000}
    assert compute_scores(spark, [*THREE_ZONES, single_zone]) == [
        *compute_scores(spark, THREE_ZONES),
        (None, None),
    ]


@pytest.mark.parametrize(
    "weights", [{"precio": 1}, {"renta": -1}, {"renta": float("nan")}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="bad weight"):
        scoring.score(weights)


def test_forecast_fits_linear_trend_per_zone(spark):
    cases = {
        1: ({2022: 100, 2023: 120, 2024: 140, 2025: 160, 2019: 9_999}, [180, 200, 220]),
        2: ({2023: 7}, [7, 7, 7]),
        3: ({2022: 30, 2024: 18}, [6, 0, 0]),
        4: ({2023: 0, 2025: 1}, [1.5, 2, 2.5]),
        5: ({2026: 50}, []),
    }
    rows = [
        (zone, *entry)
        for zone, (history, _) in cases.items()
        for entry in history.items()
    ]
    yearly_df = create_local_dataframe(
        spark, rows, "fk_cod_bar bigint, anio int, vehiculos_eco_cero bigint"
    )
    assert collect_sorted_rows(fleet_forecast(yearly_df, DEFAULTS)) == [
        (zone, year, vehicles)
        for zone, (_, expected) in cases.items()
        for year, vehicles in enumerate(expected, start=2026)
    ]


def payback(spark, zones, economics):
    df = create_local_dataframe(
        spark,
        [(code, "zone", "district", 2028, *zone) for code, zone in enumerate(zones)],
        "fk_cod_bar bigint, nombre_barrio string, nombre_distrito string, anio int, "
        f"scoring_final double, pct_alquiler double, {FORECAST} double",
    )
    payback_query = payback_sql("{scorecard}", "{forecast}", 2028, [economics])
    return spark.sql(
        ranked_sql(f"({payback_query})"),
        scorecard=df.drop("anio", FORECAST),
        forecast=df.select("fk_cod_bar", "anio", FORECAST),
    ).collect()


def test_payback_matches_examples_and_sorts_null_scores_first(spark):
    zones = [
        (50, 0.3, 1000),
        (0, 0.2, 0),
        (100, None, 500),
        (None, 0.3, 1000),
        (50, 0.55, 400),
    ]
    assert [row[3:] for row in payback(spark, zones, Economics())] == [
        (None, 1000, 15.0, 18, None, 180_000, None, None),
        (100, 500, None, 1, 6.0, 10_000, 8_924, 1.12),
        (50, 1000, 15.0, 18, 4.0, 180_000, 102_283, 1.76),
        (50, 400, 27.5, 13, 4.0, 130_000, 73_871, 1.76),
        (0, 0, 10.0, 1, 2.0, 10_000, 2_441, 4.10),
    ]


@pytest.mark.parametrize(
    ("economics", "margin", "years"),
    [
        (Economics(yearly_cost=3241.2), 0, None),
        (Economics(price_per_kwh=0.15), -800, -12.5),
    ],
)
def test_payback_at_break_even_and_at_a_loss(spark, economics, margin, years):
    assert payback(spark, [(0, 0.2, 0)], economics)[0][-2:] == (margin, years)


@pytest.mark.parametrize("change", [{"charger_kw": 0}, {"coverage": -1}])
def test_rejects_invalid_economics(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        Economics(**change)
