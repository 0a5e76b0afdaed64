"""Skyline (Pareto front) operator: select the rows that no other row dominates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.joins import lookup
from kerbwatt.runtime import (
    materialize,
    repartition_for_fanout,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Approximate number of score vectors compared pairwise in one task.
MAX_BLOCK_SIZE = 50_000
_COMPARISON_BATCH_SIZE = 64


def _drop_dominated(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Drop points dominated by any of ``others``, trying high rank sums first to prune early."""
    rank_sums = others.argsort(axis=0).argsort(axis=0).sum(axis=1)
    others = others[np.argsort(-rank_sums)]
    for start in range(0, len(others), _COMPARISON_BATCH_SIZE):
        batch = others[start : start + _COMPARISON_BATCH_SIZE, None, :]
        dominates = (batch >= points).all(axis=2) & (batch > points).any(axis=2)
        points = points[~dominates.any(axis=0)]
    return points


def _batch_to_points(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([values.to_numpy() for values in batch.columns])


def _points_to_batch(points: np.ndarray, names: Sequence[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(points.T), list(names))


def _compute_local_skyline(
    batches: Iterator[pa.RecordBatch], names: Sequence[str], max_rivals: int
) -> Iterator[pa.RecordBatch]:
    front = np.empty((0, len(names)))
    for batch in batches:
        candidates = _drop_dominated(np.unique(_batch_to_points(batch), axis=0), front)
        candidates = _drop_dominated(candidates, candidates)
        front = np.unique(
            np.vstack([_drop_dominated(front, candidates), candidates]), axis=0
        )
        if len(front) > max_rivals:
            yield _points_to_batch(front, names)
            front = front[:0]
    yield _points_to_batch(front, names)


def _drop_dominated_in_block(
    block: pa.Table, other_block: pa.Table, names: Sequence[str]
) -> pa.Table:
    points, others = (
        _batch_to_points(table.select(names)) for table in (block, other_block)
    )
    return pa.table(_points_to_batch(_drop_dominated(points, others), names))


def _compute_global_skyline(candidates_df: DataFrame, n_blocks: int) -> DataFrame:
    """Compare all pairs of hash blocks and return the distinct non-dominated candidates."""
    names = candidates_df.columns
    block_id = F.pmod(F.xxhash64(*names), F.lit(n_blocks)).cast("int")
    replicated_df = candidates_df.distinct().select(
        "*", block_id, F.expr(f"explode(sequence(0, {n_blocks - 1}))")
    )
    left_groups, right_groups = (
        repartition_for_fanout(
            replicated_df.toDF(*names, *block_cols), "host", "guest"
        ).groupBy("host", "guest")
        for block_cols in (("host", "guest"), ("guest", "host"))
    )
    non_dominated_df = left_groups.cogroup(right_groups).applyInArrow(
        lambda block, other_block: _drop_dominated_in_block(block, other_block, names),
        candidates_df.schema,
    )
    return (
        non_dominated_df.groupBy(*names)
        .count()
        .filter(F.col("count") == n_blocks)
        .drop("count")
    )


def skyline(
    df: DataFrame, scores: Sequence[Column], max_rivals: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return the rows for which no other row is at least as high on all scores and higher on one.

    Rows with a null score are excluded. ``df`` is read twice and should be materialized.

    Each task first computes a local skyline. The remaining score vectors are repartitioned into
    blocks of about ``max_rivals`` and pruned again for as long as each pass halves the block count.
    Blocks are compared pairwise only if the last pass still used more than one partition.
    """
    names = [f"_score{i}" for i in range(len(scores))]
    scored_df = df.withColumns(
        {name: score.cast("double") for name, score in zip(names, scores)}
    )
    local_skyline_fn = partial(
        _compute_local_skyline, names=names, max_rivals=max_rivals
    )

    def prune_partitions(candidates_df: DataFrame) -> tuple[DataFrame, int]:
        pruned_df = materialize(
            candidates_df.mapInArrow(local_skyline_fn, candidates_df.schema)
        )
        return pruned_df, max(math.ceil(pruned_df.count() / max_rivals), 1)

    front_df, n_blocks = prune_partitions(scored_df.select(*names).dropna())
    while True:
        n_partitions = n_blocks
        front_df, n_blocks = prune_partitions(
            front_df.repartition(n_partitions, *names)
        )
        if n_blocks > n_partitions / 2:
            break
    if n_partitions > 1:
        front_df = _compute_global_skyline(front_df, n_blocks)
    return lookup(scored_df, front_df, names, "left_semi").drop(*names)
