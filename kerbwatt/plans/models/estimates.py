"""Out-of-fold regression estimates: each zone is predicted by a model fitted on other zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.numbers import remove_float_noise
from kerbwatt.operators.regression import with_out_of_fold_predictions
from kerbwatt.operators.scaling import standardize
from kerbwatt.plans.gold.facts import MONTH, ZONE
from kerbwatt.runtime import materialize

ADOPTION_FEATURES = ("renta_media", "indice_juventud", "pct_alquiler", "trafico_medio")
NO2_FEATURES = ("trafico_medio_laborable", "pct_alquiler_principal")
NO2_LABEL = "no2_media_mes_barrio"


def _clip(value: Column, low: float, high: float | None = None) -> Column:
    """Clip ``value`` to the bounds, preserving nulls (unlike ``greatest`` and ``least``)."""
    return F.when(value < low, low).when(value > F.lit(high), high).otherwise(value)


def expected_adoption(scorecard: DataFrame) -> DataFrame:
    """Return each zone's observed low-emission share and the share predicted from income, age,
    tenure and traffic. A share well below the prediction indicates lagging adoption.
    """
    observed_share = F.expr(
        "if(total_vehiculos > 0, demanda_ev / total_vehiculos, NULL)"
    )
    features_df = standardize(
        scorecard.withColumn("pct_observado", observed_share), ADOPTION_FEATURES
    )
    predictions_df = with_out_of_fold_predictions(
        features_df, "pct_observado", ADOPTION_FEATURES, ZONE, "fit"
    )
    expected_share = _clip(remove_float_noise("fit"), 0.0, 1.0)
    return predictions_df.select(
        ZONE, "pct_observado", expected_share.alias("pct_esperado")
    )


def estimated_no2(zone_months: DataFrame) -> DataFrame:
    """Return observed NO2 and its estimate from traffic, tenure and season, per zone and month."""
    months_df = materialize(
        zone_months.select(ZONE, MONTH, "mes", NO2_LABEL, *NO2_FEATURES)
    )
    features_df = standardize(months_df, NO2_FEATURES)
    return with_out_of_fold_predictions(
        features_df, NO2_LABEL, NO2_FEATURES, ZONE, "fit", season="mes"
    ).select(
        ZONE,
        MONTH,
        F.col(NO2_LABEL).alias("no2_observado"),
        _clip(remove_float_noise("fit"), 0.0).alias("no2_estimado"),
    )
