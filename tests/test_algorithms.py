"""Test the distributed algorithms against naive single-machine reference implementations."""

import random
from fractions import Fraction
from functools import cache
from string import ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbwatt.operators.apportion import apportion_highest_averages
from kerbwatt.operators.clustering import k_means
from kerbwatt.operators.fuzzy import candidate_pairs, match_nearest_names
from kerbwatt.operators.proximity import (
    EARTH_RADIUS_M,
    PAIRS_PER_POINT,
    find_candidate_cube_pairs,
    with_cartesian_coordinates,
    with_nearest_distance,
)
from kerbwatt.operators.regression import with_out_of_fold_predictions
from kerbwatt.operators.scaling import standardize
from kerbwatt.operators.skyline import skyline
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import collect_sorted_rows


def reference_apportionment(claims, stock):
    allocations = {key: 0 for key, *_ in claims}
    for _ in range(stock):
        priorities = [
            (-round(Fraction(weight) / (existing + allocations[key] + 1), 9), key)
            for key, weight, existing, cap in claims
            if weight is not None and allocations[key] < cap
        ]
        if priorities:
            allocations[min(priorities)[1]] += 1
    return sorted(allocations.items())


def apportion(spark, claims, stock):
    df = create_local_dataframe(
        spark, claims, "key int, weight double, held bigint, cap bigint"
    )
    columns = (F.col(name) for name in ("weight", "held", "cap"))
    return collect_sorted_rows(
        apportion_highest_averages(df, "key", *columns, stock, "given"), "key", "given"
    )


@pytest.mark.parametrize("stock", [0, 1, 37, 120, 215, 1_000])
def test_apportionment_matches_sequential_reference(spark, stock):
    rng = random.Random(5)
    claims = [
        (key, rng.choice([None, 0.0, 60.0, 120.0, rng.uniform(0, 500)]), existing, cap)
        for key in range(50)
        for existing, cap in [(rng.randrange(4), rng.randint(1, 10))]
    ]
    assert apportion(spark, claims, stock) == reference_apportionment(claims, stock)


def test_apportionment_handles_large_stock_without_enumerating_units(spark):
    claims = [(1, 3e9, 0, 10**12), (2, 1e9, 0, 10**12)]
    assert apportion(spark, claims, 4 * 10**8) == [(1, 3 * 10**8), (2, 10**8)]


@pytest.mark.parametrize("max_rivals", [25, 10_000])
def test_skyline_matches_pairwise_reference(spark, max_rivals):
    rng = random.Random(6)
    points = [
        (a, b, 18 - a - b + rng.randrange(3)) for a in range(9) for b in range(9)
    ] * 2
    points += [(None, 99, 99), (0, 0, 0)]
    rows = [(key, *point) for key, point in enumerate(points)]
    df = create_local_dataframe(spark, rows, "key int, a int, b int, c int")
    skyline_df = skyline(df, [F.col(name) for name in "abc"], max_rivals)

    valid_points = [point for point in points if None not in point]

    def is_dominated(point):
        return any(
            other != point and all(map(int.__ge__, other, point))
            for other in valid_points
        )

    assert collect_sorted_rows(skyline_df) == [
        row for row in rows if row[1:] in valid_points and not is_dominated(row[1:])
    ]


@cache
def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    return min(
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_nearest_names_match_brute_force_reference(spark, monkeypatch, max_edits):
    # Lower the length threshold so both variant and segment signatures are exercised.
    monkeypatch.setattr("kerbwatt.operators.fuzzy._VARIANT_LENGTH", 5)
    rng = random.Random(7)

    def make_random_names(count):
        return {
            (
                rng.choice(["north", "south", None]),
                "".join(rng.choices("abcñ ", k=length)),
            )
            for length in rng.choices(range(13), k=count)
        }

    query_names = make_random_names(250)
    reference_names = make_random_names(120)
    schema = "district string, name string"
    matches_df = match_nearest_names(
        create_local_dataframe(spark, query_names, schema),
        create_local_dataframe(spark, [*reference_names, ("north", None)], schema),
        "district",
        "name",
        max_edits,
    )

    def find_nearest(district, name):
        candidates = [
            other
            for other_district, other in reference_names
            if district and other_district == district
        ]
        scored_candidates = [
            (edit_distance(name, other), other) for other in candidates
        ]
        return min(
            (match for match in scored_candidates if match[0] <= max_edits),
            default=(None, None),
        )

    assert {
        row[:2]: (row.distance, row.suggestion) for row in matches_df.collect()
    } == {pair: find_nearest(*pair) for pair in query_names}


def test_common_prefix_does_not_produce_quadratic_candidate_pairs(spark):
    rng, size = random.Random(9), 1_000
    reference_names = [
        f"COLONIA {''.join(rng.choices(ascii_uppercase, k=8))}" for _ in range(size)
    ]
    query_names = [f"{name[:8]}?{name[9:12]}{name[13:]}!" for name in reference_names]
    schema = "district int, name string"
    dfs = (
        create_local_dataframe(spark, zip([1] * size, names), schema)
        for names in (query_names, reference_names)
    )
    pairs = candidate_pairs(*dfs, edits=3).toPandas()
    assert set(zip(query_names, reference_names)) <= set(
        zip(pairs.name, pairs.suggestion)
    )
    assert len(set(zip(pairs.name, pairs.suggestion))) < 2 * size
    # A true match shares several signatures, so the row count is a small multiple of the name count.
    assert len(pairs) < 25 * size
    assert pairs.signature.value_counts().max() < len(pairs) / 100


def test_finds_nearest_site_at_any_distance(spark):
    rng = np.random.default_rng(10)
    cluster_specs = [
        ((40, -3), 0.002),
        ((40.5, -3), 0.1),
        ((0, 179.99), 0.001),
        ((89.5, 0), 0.1),
    ]
    points = np.vstack(
        [rng.normal(centre, stddev, (150, 2)) for centre, stddev in cluster_specs]
        + [(-60, 20)]
    )
    sites = np.vstack(
        [rng.normal((40, -3), 0.01, (200, 2)), (0, -179.99), (89, 180), points[0]]
    )
    schema = "lat double, lon double"
    dfs = [
        create_local_dataframe(spark, rows.tolist(), schema) for rows in (points, sites)
    ]
    actual = np.array(collect_sorted_rows(with_nearest_distance(*dfs, "metres")))

    points_rad = np.radians(actual[:, None, :2])
    sites_rad = np.radians(sites)
    lat_term, lon_term = np.moveaxis(np.sin((points_rad - sites_rad) / 2) ** 2, 2, 0)
    haversines = (
        lat_term + np.cos(points_rad[..., 0]) * np.cos(sites_rad[:, 0]) * lon_term
    )
    expected = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversines.min(axis=1)))
    assert len(actual) == len(points) and actual[:, 2] == pytest.approx(
        expected, abs=1e-6
    )


def test_nearest_distance_preserves_duplicates_and_rows_without_coordinates(spark):
    nan = float("nan")
    rows = [("a", 0.0, 1.0), ("a", 0.0, 1.0), (None, 0.0, 1.0), ("b", 0.0, -180.0)]
    rows += [("c", None, 1.0), ("d", 0.0, None), ("e", nan, 1.0), (None, None, None)]
    points_df = spark.createDataFrame(rows, "x string, lat double, lon double")
    sites_df = create_local_dataframe(
        spark, [(0.0, 0.0), (0.0, 0.0), (None, 1.0)], "lat double, lon double"
    )
    result_df = with_nearest_distance(points_df, sites_df, "metres")
    assert result_df.columns == ["x", "lat", "lon", "metres"]
    one_degree_m, antipodal_m = (
        pytest.approx(EARTH_RADIUS_M * np.radians(n)) for n in (1, 180)
    )
    expected_distances = [
        (None, one_degree_m),
        ("a", one_degree_m),
        ("a", one_degree_m),
        ("b", antipodal_m),
    ]
    expected_nulls = [(name, None) for name in "cde"]
    assert collect_sorted_rows(result_df, "x", "metres") == [
        (None, None),
        *expected_distances,
        *expected_nulls,
    ]

    for left_df, right_df in (points_df, sites_df.limit(0)), (
        points_df.where("lat IS NULL"),
        sites_df,
    ):
        unmatched_df = with_nearest_distance(left_df, right_df, "metres")
        assert (
            collect_sorted_rows(unmatched_df, "metres") == [(None,)] * left_df.count()
        )


def test_duplicate_coordinates_do_not_trigger_cube_splitting(spark):
    hotspot_df = spark.range(5_000_000).selectExpr("40D AS lat", "0D AS lon")
    other_points_df = spark.range(100).selectExpr("41 + id / 1e5 AS lat", "0D AS lon")
    sites_df = create_local_dataframe(
        spark, [(40.0, 0.0), (41.0, 0.0)], "lat double, lon double"
    )
    _, edge_length = find_candidate_cube_pairs(
        with_cartesian_coordinates(hotspot_df.union(other_points_df)),
        with_cartesian_coordinates(sites_df),
        5_000_102,
        100_000,
    )
    assert edge_length > 1_000


def test_dense_cubes_are_split_until_pair_count_is_linear(spark):
    size = 20_000
    dfs = (
        with_cartesian_coordinates(
            spark.range(size).selectExpr(
                f"40 + rand({n}) / 5e3 lat", f"rand({-n}) / 5e3 lon"
            )
        )
        for n in (1, 20)
    )
    pairs_df, edge_length = find_candidate_cube_pairs(
        *dfs, points=2 * size, extent=5_000
    )
    assert pairs_df.agg(F.sum("work")).first()[0] <= PAIRS_PER_POINT * 2 * size
    assert edge_length < 1


def test_standardize_maps_nulls_and_constants_to_zero(spark):
    rows = [(1.0, 0.3, None), (3.0, 0.1 + 0.2, None), (None, 0.3, None)]
    df = create_local_dataframe(spark, rows, "a double, b double, c double")
    assert collect_sorted_rows(standardize(df, "abc")) == [
        (-1, 0, 0),
        (0, 0, 0),
        (1, 0, 0),
    ]


def collect_predictions(spark, rows):
    df = create_local_dataframe(
        spark, rows, "zone bigint, month int, x double, y double"
    )
    predictions_df = with_out_of_fold_predictions(
        df, "y", ["x"], "zone", "fit", season="month"
    )
    return {(row.zone, row.month): row.fit for row in predictions_df.collect()}


def test_cross_fitting_recovers_linear_model_without_label_leakage(spark):
    labelled = [
        (z, m, z / 50 - 2, 3 * (z / 50 - 2) + m) for z in range(200) for m in (1, 2)
    ]
    unlabelled = [(500, 1, 1.0, None), (500, 3, 0.0, None)]
    predictions = collect_predictions(spark, labelled + unlabelled)
    assert [predictions[zone, month] for zone, month, *_ in labelled] == pytest.approx(
        [y for *_, y in labelled], abs=0.02
    )
    assert (predictions[500, 1], predictions[500, 3]) == pytest.approx(
        (4, 1.5), abs=0.02
    )

    perturbed = collect_predictions(
        spark, [(z, m, x, 1e6 if z == 7 else y) for z, m, x, y in labelled]
    )
    assert perturbed[7, 1] == pytest.approx(predictions[7, 1], rel=1e-12)
    assert sum(abs(perturbed[key] - predictions[key]) > 1 for key in perturbed) > 300


def clusters(spark, points, k, partitions=1):
    df = create_local_dataframe(
        spark, enumerate(points.tolist()), "key int, point array<double>"
    )
    features_df = df.selectExpr("key", "point[0] AS x", "point[1] AS y").repartition(
        partitions
    )
    result = collect_sorted_rows(
        k_means(features_df, "key", ["x", "y"], k), "key", "cluster", "distance"
    )
    return np.array([row[1] for row in result]), np.array([row[2] for row in result])


def test_k_means_finds_small_outlier_cluster_regardless_of_partitioning(spark):
    rng = np.random.default_rng(8)
    cluster_sizes = {(-1, 0): 2_000, (1, 0): 2_000, (0, 30): 3}
    points = np.vstack(
        [rng.normal(centre, 0.2, (size, 2)) for centre, size in cluster_sizes.items()]
    )
    labels, distances = clusters(spark, points, 3)
    assert sorted(np.bincount(labels)[1:]) == [3, 2_000, 2_000]
    centroids = np.array([points[labels == label].mean(axis=0) for label in (1, 2, 3)])
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels - 1], axis=1)
    )
    assert (clusters(spark, points, 3, partitions=5)[0] == labels).all()


def test_k_means_with_fewer_distinct_points_than_clusters(spark):
    labels, distances = clusters(
        spark, np.array([[0.0, 1.0], [0.0, 1.0], [2.0, 0.0]]), 5
    )
    assert labels[0] == labels[1] != labels[2]
    assert not distances.any()


def test_k_means_warns_when_not_converged(spark, caplog):
    df = spark.range(400).selectExpr("id", "pow(id / 200, 2) AS x")
    k_means(df, "id", ["x"], 4, max_passes=1)
    assert "unsettled after 1 passes" in caplog.text
