"""K-means whose outcome depends on the rows alone, not on how they are partitioned.

MLlib seeds its centres from per-partition random draws and takes no starting centres, so a
change in file sizes would regroup the same rows. Here the draws are hashes of the row keys. All
restarts share each pass over the rows, and only their centres are ever collected.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.numbers import TRUSTED_DECIMALS
from kerbwatt.operators.columns import with_parsed

log = logging.getLogger(__name__)

# A restart is settled once no more than this share of the rows would change cluster.
_SETTLED_SHARE = 0.01

_Points = list[list[float]]


class _Grouping(NamedTuple):
    """The rows split by their nearest of ``centres``, with the means and cost of that split."""

    centres: _Points
    means: _Points
    cost: float = 0.0
    moved: float = 1.0


def _per_restart(rows: DataFrame, groupings: Mapping[int, _Grouping]) -> DataFrame:
    """Each row once per ``_restart``, with that one's ``_centres`` and ``_means``.

    As one constant, the coordinates stay out of the generated code, which all passes then share.
    """
    listed = [
        {"_restart": restart, "_centres": grouping.centres, "_means": grouping.means}
        for restart, grouping in groupings.items()
    ]
    points = "array<array<double>>"
    schema = f"array<struct<_restart int, _centres {points}, _means {points}>>"
    return rows.select("*", F.inline(F.from_json(F.lit(json.dumps(listed)), schema)))


def _distances(features: Sequence[str], points: str, count: int) -> Column:
    """A row's squared distance to each of the points in a column."""

    def squared(point: int) -> str:
        gaps = (
            f"`{name}` - {points}[{point}][{axis}]"
            for axis, name in enumerate(features)
        )
        return " + ".join(f"pow({gap}, 2)" for gap in gaps)

    return F.expr(f"array({', '.join(map(squared, range(count)))})")


def _nearest(distances: Column | str) -> Column:
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _seed(
    rows: DataFrame, key: str, features: Sequence[str], k: int, restarts: int
) -> dict[int, _Grouping]:
    """K-means++: each further centre wins a race of exponential draws over its squared distance."""
    seeds = {restart: _Grouping([], []) for restart in range(restarts)}
    for chosen in range(k):
        odds = (
            F.array_min(_distances(features, "_centres", chosen))
            if chosen
            else F.lit(1.0)
        )
        uniform = (
            F.pmod(F.xxhash64(key, "_restart", F.lit(chosen)), F.lit(2**52)) + 1
        ) / 2**52
        winner = F.min_by(F.array(*features), F.try_divide(-F.log(uniform), odds))
        drawn = _per_restart(rows, seeds).groupBy("_restart").agg(winner).collect()
        if not drawn or any(point is None for _, point in drawn):
            break
        for restart, point in drawn:
            centres = [*seeds[restart].centres, point]
            seeds[restart] = _Grouping(centres, centres)
    return seeds


def _regroup(
    rows: DataFrame, features: Sequence[str], groupings: Mapping[int, _Grouping], k: int
) -> dict[int, _Grouping]:
    """Split the rows by each grouping's means. A split with an empty cluster is left out."""
    distances = {name: _distances(features, name, k) for name in ("_centres", "_means")}
    measured = with_parsed(_per_restart(rows.select(*features), groupings), distances)
    summary = measured.groupBy("_restart", _nearest("_means")).agg(
        F.array(*map(F.avg, features)).alias("mean"),
        sum(map(F.var_pop, features)).alias("variance"),
        F.count(F.lit(1)).alias("size"),
        F.count_if(_nearest("_means") != _nearest("_centres")).alias("moved"),
    )
    clusters = defaultdict(list)
    for row in sorted(summary.collect()):
        clusters[row["_restart"]].append(row)
    total = sum(row["size"] for row in clusters[min(clusters)])
    return {
        restart: _Grouping(
            groupings[restart].means,
            [row["mean"] for row in found],
            round(
                sum(row["variance"] * row["size"] for row in found) / total,
                TRUSTED_DECIMALS,
            ),
            sum(row["moved"] for row in found) / total,
        )
        for restart, found in clusters.items()
        if len(found) == k
    }


def k_means(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    restarts: int = 16,
    max_passes: int = 100,
) -> DataFrame:
    """Add each row's ``cluster``, from 1 to ``k``, and its ``distance`` to that cluster's mean.

    Features must be non-null and standardized, and ``rows`` materialized. Every restart is seeded,
    refined and costed on all rows. A warning is logged if any is unsettled after ``max_passes``.
    """
    seeds = _seed(rows, key, features, k, restarts)
    k = len(seeds[0].centres)
    if not k:
        return rows.withColumns({"cluster": F.lit(1), "distance": F.lit(0.0)})
    groupings = moving = _regroup(rows, features, seeds, k)
    for _ in range(max_passes):
        regrouped = _regroup(rows, features, moving, k)
        moving = {
            restart: new
            for restart, new in regrouped.items()
            if new.moved > _SETTLED_SHARE
        }
        groupings = groupings | moving
        if not moving:
            break
    else:
        log.warning(
            "k-means: %d restarts are unsettled after %d passes",
            len(moving),
            max_passes,
        )

    best = min(groupings.values(), key=lambda grouping: grouping.cost)
    cluster = _nearest(_distances(features, "_centres", k))
    distance = F.sqrt(F.element_at(_distances(features, "_means", k), cluster))
    placed = _per_restart(rows, {0: best}).withColumns(
        {"cluster": cluster, "distance": distance}
    )
    return placed.drop("_restart", "_centres", "_means")
