"""Nearest-neighbour distance from each place to a site, with no radius limit or cross join.

Places and sites are indexed in nested 3D cubes, which avoids special cases at the poles and the
date line. From coarse to fine, each place cube prunes the site cubes that cannot hold a nearest
site: those whose minimum distance exceeds another's maximum distance. The cubes start at the
extent of the data and are subdivided until comparing their points is cheap enough.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbwatt.functions.numbers import finite_or_null
from kerbwatt.functions.text import quote_identifier
from kerbwatt.runtime import (
    run_concurrently,
    materialize_with_metrics,
    repartition_for_fanout,
)

EARTH_RADIUS_M = 6_371_000
AXES = "xyz"

# Comparison limits at which subdivision stops: the average per point and the maximum per place cube.
PAIRS_PER_POINT, _PAIRS_PER_CUBE = 64, 1 << 22


def with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z``, in metres from the Earth's centre, for ``lat`` and ``lon``."""
    return points.selectExpr(
        "*",
        f"{EARTH_RADIUS_M} * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{EARTH_RADIUS_M} * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{EARTH_RADIUS_M} * sin(radians(lat)) AS z",
    )


def chord_length(metres: float) -> float:
    """Convert a great-circle distance to the straight-line distance through the Earth."""
    return 2 * EARTH_RADIUS_M * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def _cube_id_sql(edge: float) -> str:
    """Build SQL for the id of a point's cube. Edge lengths are powers of two, so the cubes nest.

    Hash collisions only merge the cubes' candidates, so they cannot drop a nearest site.
    """
    return f"xxhash64({', '.join(f'floor({axis} * {1 / edge!r}D)' for axis in AXES)})"


def _squared_distance_sql(axis_template: str) -> str:
    """Build SQL for a squared distance from a template for the distance along axis ``{0}``."""
    return " + ".join(f"pow({axis_template.format(axis)}, 2)" for axis in AXES)


def _max_over_axes_sql(axis_template: str) -> str:
    return f"greatest({', '.join(axis_template.format(axis) for axis in AXES)})"


def _compute_bounding_boxes(
    points: DataFrame, side: str, parent_edge: float, child_edge: float
) -> DataFrame:
    """Return each child cube's id, parent cube id, point count and bounding box."""
    cube_ids = F.expr(f"{_cube_id_sql(parent_edge)} AS {side}"), F.expr(
        f"{_cube_id_sql(child_edge)} AS inner_{side}"
    )
    bounds = (
        f"{bound}({axis}) AS {side}_{bound}_{axis}"
        for axis in AXES
        for bound in ("min", "max")
    )
    return points.groupBy(*cube_ids).agg(
        F.expr(f"count(*) AS {side}s"), *map(F.expr, bounds)
    )


def _refine_cube_pairs(
    pairs: DataFrame, place_boxes: DataFrame, site_boxes: DataFrame
) -> DataFrame:
    """Expand cube pairs into child cube pairs, pruning those that cannot hold a nearest site.

    Each pair has its number of point comparisons in ``work``, and its ``extent``. Its place cube
    has ``places`` points and ``cube_sites`` candidate sites in total; ``reach`` is an upper bound on
    the squared distance from any of those places to its nearest site. Child cubes are compared
    within their parent cube's task, so pruned pairs are never shuffled.
    """
    min_dist_sq = _squared_distance_sql(
        "greatest(0, site_min_{0} - place_max_{0}, place_min_{0} - site_max_{0})"
    )
    max_dist_sq = _squared_distance_sql(
        "greatest(site_max_{0} - place_min_{0}, place_max_{0} - site_min_{0})"
    )
    extent = _max_over_axes_sql(
        "place_max_{0} - place_min_{0}, site_max_{0} - site_min_{0}"
    )
    distance_exprs = min_dist_sq, max_dist_sq, extent
    candidates = pairs.select("place", "site", "reach").join(
        site_boxes.hint("merge"), "site"
    )
    child_pairs = (
        repartition_for_fanout(candidates, "place")
        .join(repartition_for_fanout(place_boxes, "place").hint("merge"), "place")
        .filter(f"{min_dist_sq} <= reach")
        .selectExpr(
            "place", "inner_place", "inner_site", "places", "sites", *distance_exprs
        )
        .toDF(
            "outer", "place", "site", "places", "sites", "closest", "farthest", "extent"
        )
    )
    place_window = Window.partitionBy("outer", "place")
    viable_pairs = child_pairs.withColumn(
        "reach", F.min("farthest").over(place_window)
    ).filter("closest <= reach")
    return viable_pairs.withColumn(
        "cube_sites", F.sum("sites").over(place_window)
    ).selectExpr(
        "place",
        "site",
        "1D * places * sites AS work",
        "extent",
        "places",
        "cube_sites",
        "reach",
    )


def find_candidate_cube_pairs(
    place_points: DataFrame, site_points: DataFrame, points: int, extent: float
) -> tuple[DataFrame, float]:
    """Return the cube pairs whose points must be compared, and the edge length of those cubes."""
    root_id = "xxhash64(0L, 0L, 0L)"
    root_pair = (
        f"{root_id} AS place",
        f"{root_id} AS site",
        "double('Infinity') AS reach",
    )
    pairs = place_points.sparkSession.range(1).selectExpr(*root_pair)
    # A dense cube with few sites needs no subdivision: its places can be distributed across tasks.
    max_cube_work = F.expr(
        f"max(if(cube_sites > {PAIRS_PER_POINT}, 1D * places * cube_sites, 0))"
    )
    metric_exprs = {
        "work": F.sum("work"),
        "most": max_cube_work,
        "extent": F.max("extent"),
    }
    edge, split_factor = math.inf, 16
    while True:
        parent_edge = edge
        edge = min(edge, 2.0 ** math.ceil(math.log2(extent or 1))) / split_factor
        boxes = _compute_bounding_boxes(
            place_points, "place", parent_edge, edge
        ), _compute_bounding_boxes(site_points, "site", parent_edge, edge)
        pairs, metrics = materialize_with_metrics(
            _refine_cube_pairs(pairs, *boxes), **metric_exprs
        )
        within_budget = (
            metrics["work"] <= PAIRS_PER_POINT * points
            and metrics["most"] <= _PAIRS_PER_CUBE
        )
        # Below a micrometre, doubles can no longer distinguish positions on Earth.
        if within_budget or metrics["extent"] < 1e-6:
            return pairs, edge
        extent, split_factor = metrics["extent"], 4


def with_nearest_distance(
    places: DataFrame, sites: DataFrame, output_col: str
) -> DataFrame:
    """Add the great-circle distance in metres to the nearest site, or null if there is none.

    Both inputs have ``lat`` and ``lon`` in degrees. All columns of ``places`` go through the
    shuffles instead of being joined back, so select only the required ones first.
    """
    passthrough = {
        f"_carried_{index}": column for index, column in enumerate(places.columns)
    }
    alias_exprs = (
        f"{quote_identifier(column)} AS {alias}"
        for alias, column in passthrough.items()
    )
    indexed_places = with_cartesian_coordinates(
        places.selectExpr("lat", "lon", *alias_exprs)
    ).select(
        F.monotonically_increasing_id().alias("row"),
        *(finite_or_null(axis).alias(axis) for axis in AXES),
        *passthrough,
    )
    sides = indexed_places, with_cartesian_coordinates(
        sites.select("lat", "lon").dropna().distinct()
    )
    metric_exprs = {
        "points": F.count("x"),
        "extent": F.expr(_max_over_axes_sql("max({0}) - min({0})")),
    }
    (place_points, place_metrics), (site_points, site_metrics) = run_concurrently(
        places.sparkSession,
        [partial(materialize_with_metrics, df, **metric_exprs) for df in sides],
    )
    if not place_metrics["points"] or not site_metrics["points"]:
        return places.withColumn(output_col, F.lit(None).cast("double"))
    num_points = place_metrics["points"] + site_metrics["points"]
    extent = max(place_metrics["extent"], site_metrics["extent"])
    pairs, edge = find_candidate_cube_pairs(
        place_points.filter("x IS NOT NULL"), site_points, num_points, extent
    )

    candidates = site_points.selectExpr(
        f"{_cube_id_sql(edge)} AS site", "struct(x, y, z) AS target"
    )
    candidates = pairs.join(candidates.hint("merge"), "site")
    sine = (
        f"sqrt(min({_squared_distance_sql('{0} - target.{0}')})) / 2 / {EARTH_RADIUS_M}"
    )
    arc_length = F.expr(f"2 * {EARTH_RADIUS_M} * asin(if({sine} > 1, 1, {sine}))")
    # Group by row id only, without the cube id, so Spark can split a skewed cube across tasks.
    return (
        place_points.selectExpr("*", f"{_cube_id_sql(edge)} AS place")
        .join(candidates.hint("merge"), "place", "left")
        .groupBy("row")
        .agg(
            *(F.any_value(alias).alias(alias) for alias in passthrough),
            arc_length.alias("arc"),
        )
        .select(*passthrough, "arc")
        .toDF(*places.columns, output_col)
    )
