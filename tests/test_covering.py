"""Test greedy set cover and charger site proposals against a sequential reference."""

import numpy as np
import pandas as pd
import pytest

from kerbwatt.operators import covering
from kerbwatt.operators.proximity import EARTH_RADIUS_M
from kerbwatt.plans.analysis.queries import propose_charger_sites
from tests.comparing import run_spec, collect_sorted_rows


def haversine_metres(origins, targets):
    origins = np.radians(np.array(origins, float))[:, None]
    targets = np.radians(np.array(targets, float))
    lat_term, lon_term = np.moveaxis(np.sin((origins - targets) / 2) ** 2, 2, 0)
    haversines = lat_term + np.cos(origins[..., 0]) * np.cos(targets[:, 0]) * lon_term
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversines))


def reference_greedy_cover(points, radius):
    for group, members in points.sort_values("id").groupby("group"):
        within_radius = (
            haversine_metres(members[["lat", "lon"]], members[["lat", "lon"]]) <= radius
        )
        is_uncovered = members.is_open.to_numpy().copy()
        step = 0
        while is_uncovered.any():
            gains = within_radius[:, is_uncovered].sum(axis=1)
            is_uncovered = is_uncovered & ~within_radius[gains.argmax()]
            step = step + 1
            total_covered = members.is_open.sum() - is_uncovered.sum()
            yield group, step, members.id.iloc[
                gains.argmax()
            ], gains.max(), total_covered


@pytest.mark.parametrize(
    ("tile_spots", "radius"), [(100, 40), (10_000, 40), (10_000, 0)]
)
def test_tiled_greedy_cover_matches_sequential_reference(
    spark, monkeypatch, tile_spots, radius
):
    monkeypatch.setattr(covering, "TILE_SPOTS", tile_spots)
    rng = np.random.default_rng(4)
    random_points = rng.uniform((40, -3), (40.003, -2.96), (1_500, 2))
    evenly_spaced_points = [(40.001, -3 + i / 4_000) for i in range(300)]
    antimeridian_points = [(0, 179.9999), (0, -179.9999)]
    points = pd.DataFrame(
        [
            *random_points,
            *random_points[:200],
            *evenly_spaced_points,
            *antimeridian_points,
        ],
        columns=["lat", "lon"],
    )
    points["group"] = [1] * 1_700 + [2] * 300 + [3] * 2
    points["id"] = [*rng.permutation(1_700), *range(1_700, 2_002)]
    points["is_open"] = (points.group > 1) | (rng.random(len(points)) < 0.8)
    selected_df = covering.greedy_cover(spark.createDataFrame(points), radius)
    expected = list(reference_greedy_cover(points, radius))
    assert (
        collect_sorted_rows(selected_df, "group", "turn", "id", "gain", "total")
        == expected
    )


def test_proposed_sites_match_sequential_reference(spark, rough_city):
    listings = (
        run_spec("geocode_charging_sites", rough_city)
        .to_pandas()
        .dropna(subset="id_punto")
    )
    sites = listings.sort_values("row_id").groupby("id_punto").tail(1)
    sites = sites[sites.precision.isin(["portal", "calle"])][["latitud", "longitud"]]
    column_mapping = {"zone": "group", "point_id": "id", "north": "lat", "east": "lon"}
    points = (
        run_spec("located_entrances", rough_city)
        .to_pandas()
        .rename(columns=column_mapping)
    )
    points["is_open"] = (
        haversine_metres(points[["lat", "lon"]], sites).min(axis=1) > 100
    )
    uncovered_by_zone = points.groupby("group").is_open
    points_by_id = points.set_index("id")
    point_counts = uncovered_by_zone.size()
    uncovered_counts = uncovered_by_zone.sum()

    actual = collect_sorted_rows(propose_charger_sites(spark, rough_city))
    expected = list(reference_greedy_cover(points, 100))
    assert len(actual) == len(expected) > 100
    for row, (zone, step, point_id, gain, total_covered) in zip(actual, expected):
        coverage = 1 - (uncovered_counts[zone] - total_covered) / point_counts[zone]
        assert row == pytest.approx(
            (
                zone,
                step,
                point_id,
                points_by_id.lat[point_id],
                points_by_id.lon[point_id],
                gain,
                coverage,
            )
        )


def test_proposes_no_sites_without_addresses(spark, empty_city):
    assert propose_charger_sites(spark, empty_city).isEmpty()
