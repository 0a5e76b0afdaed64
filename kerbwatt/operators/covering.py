"""Parallel greedy set cover of geographic points, with the same result as the sequential version.

Marginal gains never increase. A candidate that outranks all candidates sharing an uncovered point
with it will therefore be selected at its current gain, regardless of other selections, and the
selection order can be recovered from the gains afterwards. Small groups are solved in one step.
Large groups are partitioned into cubic tiles, each of which makes the selections it can verify
locally. The grid is then shifted and the process repeats until every point is covered.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.ordering import with_running_totals
from kerbwatt.operators.proximity import AXES, chord_length, with_cartesian_coordinates
from kerbwatt.runtime import (
    materialize,
    materialize_with_metrics,
    repartition_for_fanout,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Groups with more distinct locations than this are partitioned into tiles.
TILE_SPOTS = 20_000

# Margin and edge are in radii. Competing candidates lie within 2 and the points they cover within
# 3, so a tile cannot decide candidates within that margin of its boundary. Four shifts of a quarter
# edge put every point in a tile's interior at least once.
_MARGIN, _EDGE, _SHIFTS = 3.01, 32, 4

_POINT_SCHEMA = (
    "group bigint, id bigint, lat double, lon double, open bigint, gain bigint"
)


def _solve_tile(tile: pa.Table, radius: float) -> pa.Table:
    """Return a tile's selected locations with their ``gain``, plus those still undecided."""
    points = np.column_stack([tile[axis].to_numpy() for axis in AXES])
    coords = points[:, np.ptp(points, axis=0).argmax()]
    order = np.argsort(coords)
    tile, points, coords = tile.take(order), points[order], coords[order]
    starts = coords.searchsorted(coords - radius)
    ends = coords.searchsorted(coords + radius, "right")
    uncovered = tile["open"].to_numpy().copy()
    is_interior = tile["is_clear"].to_numpy()

    def find_uncovered_neighbours(index: int) -> np.ndarray:
        candidates = starts[index] + np.flatnonzero(
            uncovered[starts[index] : ends[index]]
        )
        return candidates[
            ((points[candidates] - points[index]) ** 2).sum(axis=1) <= radius**2
        ]

    id_ranks = pc.rank(tile["id"]).to_pylist()
    queue = [
        (-int(uncovered[find_uncovered_neighbours(index)].sum()), rank, index)
        for index, rank in enumerate(id_ranks)
    ]
    queue = sorted(entry for entry in queue if entry[0])
    gains = np.zeros_like(uncovered)
    contested = np.zeros(len(uncovered), bool)
    undecided = ~is_interior
    while queue:
        neg_cached_gain, rank, index = heapq.heappop(queue)
        neighbours = find_uncovered_neighbours(index)
        gain = int(uncovered[neighbours].sum())
        if 0 < gain < -neg_cached_gain:
            heapq.heappush(queue, (-gain, rank, index))
        elif is_interior[index] and not contested[neighbours].any():
            gains[index], uncovered[neighbours] = gain, 0
        else:
            contested[neighbours] = undecided[index] = True
    locations = tile.select(["group", "id", "lat", "lon"]).append_column(
        "open", [uncovered]
    )
    return locations.append_column("gain", [gains]).filter(undecided | (gains > 0))


def _assign_tiles(locations: DataFrame, radius: float, step: int) -> DataFrame:
    """Add ``tile`` and the interior flag ``is_clear``, dropping groups that are fully covered."""
    group_stats = locations.groupBy("group").agg(
        F.expr("count(*) AS spots"), F.expr("sum(open) AS waiting")
    )
    edge = _EDGE * max(radius, 1.0)
    shift = step % _SHIFTS / _SHIFTS
    grid_coords = [f"({axis} / {edge!r}D + {shift}D)" for axis in AXES]
    tile_index = ", ".join(f"floor({coord})" for coord in grid_coords)
    is_interior = " AND ".join(
        f"abs(pmod({coord}, 1) - 0.5) < {0.5 - _MARGIN / _EDGE}"
        for coord in grid_coords
    )
    locations = with_cartesian_coordinates(locations)
    return lookup(
        locations, group_stats.filter("waiting > 0"), ["group"], "inner"
    ).selectExpr(
        *locations.columns,
        f"if(spots > {TILE_SPOTS}, string(array({tile_index})), '') AS tile",
        f"spots <= {TILE_SPOTS} OR {is_interior} AS is_clear",
    )


def greedy_cover(points: DataFrame, radius_m: float) -> DataFrame:
    """Select points until every open point is within ``radius_m`` of one selected in its group.

    ``points`` has an integer ``group``, a unique integer ``id``, ``lat``, ``lon`` and ``is_open``
    (needs coverage). Each step selects the point, open or not, that covers the most uncovered
    points; ties go to the lowest id. Returns the selected points with their 1-based selection
    order (``turn``), marginal ``gain`` and cumulative gain (``total``).
    """
    if not radius_m >= 0:
        raise ValueError(f"the radius must be 0 metres or more, not {radius_m}")
    chord_radius = chord_length(radius_m)
    selections = []
    by_location = points.groupBy("group", "lat", "lon")
    locations = by_location.agg(
        F.min("id").alias("id"), F.count_if("is_open").alias("open")
    )
    locations = materialize(locations)
    for step in count():
        tiles = repartition_for_fanout(
            _assign_tiles(locations, chord_radius, step), "group", "tile"
        ).groupBy("group", "tile")
        solved = tiles.applyInArrow(
            lambda tile: _solve_tile(tile, chord_radius), _POINT_SCHEMA
        )
        locations, metrics = materialize_with_metrics(solved, waiting=F.sum("open"))
        selections.append(locations.filter("gain > 0").drop("open"))
        if not metrics["waiting"]:
            break

    order = ["group", F.desc("gain"), "id"]
    ranked = with_running_totals(
        union_by_name(selections), order, {"turn": F.lit(1), "total": "gain"}
    )
    group_offsets = F.expr("min(turn) - 1 AS turn_before"), F.expr(
        "min(total - gain) AS total_before"
    )
    return (
        lookup(ranked, ranked.groupBy("group").agg(*group_offsets), ["group"])
        .withColumns(
            {name: F.expr(f"{name} - {name}_before") for name in ("turn", "total")}
        )
        .drop("turn_before", "total_before")
    )
