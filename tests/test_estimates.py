"""Test accuracy bounds for models and approximations that have no exact expected output."""

import bisect

import numpy as np
import pandas as pd
import pytest

from kerbwatt.plans.analysis.queries import approx_no2_quantiles
from kerbwatt.plans.models import estimates, queries, segments
from tests.comparing import run_spec, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("shared_gold")


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def in_sample_rmse(pdf, label, features, intercepts):
    """Return the in-sample RMSE of a least-squares model fitted on all rows."""
    design = np.column_stack([intercepts, pdf[features].fillna(pdf[features].mean())])
    design = design / np.abs(design).max(axis=0)
    return rmse(design @ np.linalg.lstsq(design, pdf[label])[0] - pdf[label])


def test_out_of_fold_adoption_rmse_is_close_to_in_sample_baseline(spark, city):
    zones = run_spec("zone_scorecard", city).to_pandas()
    zones = zones.merge(
        queries.adoption_model(spark, city).toPandas(), "left", validate="1:1"
    )
    assert zones.pct_esperado.between(0, 1).all()
    labelled = zones[zones.total_vehiculos > 0]
    assert np.allclose(
        labelled.pct_observado, labelled.demanda_ev / labelled.total_vehiculos
    )
    features = list(estimates.ADOPTION_FEATURES)
    baseline = in_sample_rmse(
        labelled, "pct_observado", features, np.ones(len(labelled))
    )
    assert rmse(labelled.pct_esperado - labelled.pct_observado) <= 1.15 * baseline


def test_out_of_fold_no2_rmse_is_close_to_in_sample_baseline(spark, city):
    zone_months = run_spec("fact_zone_month", city).to_pandas()
    zone_months = zone_months.merge(
        queries.no2_estimate(spark, city).toPandas(), "left", validate="1:1"
    )
    assert (zone_months.no2_estimado >= 0).all()
    labelled = zone_months.dropna(subset=estimates.NO2_LABEL)
    assert list(labelled.no2_observado) == pytest.approx(
        list(labelled[estimates.NO2_LABEL])
    )
    features = list(estimates.NO2_FEATURES)
    baseline = in_sample_rmse(
        labelled, "no2_observado", features, pd.get_dummies(labelled.mes)
    )
    assert rmse(labelled.no2_estimado - labelled.no2_observado) <= 1.2 * baseline


def test_models_stay_accurate_on_heavy_tailed_features(spark):
    rng = np.random.default_rng(1)
    feature_cols = [*estimates.ADOPTION_FEATURES, *estimates.NO2_FEATURES]
    zones = pd.DataFrame(
        rng.lognormal(0, 1, (500, len(feature_cols))), columns=feature_cols
    )
    zones = zones.assign(
        fk_cod_bar=zones.index, fk_id_tiempo=202501, mes=1, total_vehiculos=100.0
    )
    zones["demanda_ev"] = 5 + zones.renta_media + rng.normal(0, 0.3, 500)
    zones[estimates.NO2_LABEL] = (
        20 + zones.trafico_medio_laborable + rng.normal(0, 0.3, 500)
    )
    for model, features, label_col, prediction_col in [
        (
            estimates.expected_adoption,
            estimates.ADOPTION_FEATURES,
            "pct_observado",
            "pct_esperado",
        ),
        (
            estimates.estimated_no2,
            estimates.NO2_FEATURES,
            "no2_observado",
            "no2_estimado",
        ),
    ]:
        predictions = zones.merge(model(spark.createDataFrame(zones)).toPandas())
        baseline = in_sample_rmse(predictions, label_col, list(features), np.ones(500))
        assert (
            rmse(predictions[prediction_col] - predictions[label_col]) <= 1.1 * baseline
        )


def test_zone_labels_do_not_leak_into_own_no2_estimate(spark, city):
    zone_months_df = spark.createDataFrame(run_spec("fact_zone_month", city))
    zone = zone_months_df.dropna(subset=estimates.NO2_LABEL).first().fk_cod_bar
    is_target_zone = zone_months_df.fk_cod_bar == zone
    perturbed_df = zone_months_df.withColumn(
        estimates.NO2_LABEL,
        zone_months_df[estimates.NO2_LABEL] + 1_000 * is_target_zone.cast("int"),
    )
    before, after = (
        collect_sorted_rows(
            estimates.estimated_no2(df).where(f"fk_cod_bar = {zone}"), "no2_estimado"
        )
        for df in (zone_months_df, perturbed_df)
    )
    assert np.ravel(after) == pytest.approx(np.ravel(before))


def best_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segments_converge_close_to_best_kmeans_cost(spark, rough_city):
    zones = run_spec("zone_scorecard", rough_city).to_pandas()
    zones = zones.merge(
        queries.zone_segments(spark, rough_city).toPandas(), "left", validate="1:1"
    )
    features = zones[list(segments.PROFILE_FEATURES)]
    scaled_features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled_features.groupby(zones.segmento).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]

    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(zones.distancia) == pytest.approx(
        distances[zones.index, zones.segmento - 1]
    )
    assert (distances.argmin(axis=1) + 1 == zones.segmento).mean() >= 0.99
    assert (zones.distancia**2).sum() <= 1.1 * best_kmeans_cost(
        scaled_features.to_numpy(), 5
    )


def test_no2_quantiles_are_within_rank_error_bound(spark, rough_city):
    values_by_group = {
        (row["cod_dis"], row["ano"]): row["sorted_values"]
        for row in run_spec("district_no2_values", rough_city).to_pylist()
    }
    quantiles = collect_sorted_rows(approx_no2_quantiles(spark, rough_city))
    assert [row[:2] for row in quantiles] == sorted(values_by_group)
    for district, year, count, *approx_values, max_value in quantiles:
        values = values_by_group[district, year]
        assert (count, max_value) == (len(values), values[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), approx_values):
            min_rank = values.index(estimate) + 1
            max_rank = bisect.bisect(values, estimate)
            tolerance = 0.005 * count + 1
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
