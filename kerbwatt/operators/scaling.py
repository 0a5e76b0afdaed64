"""Feature scaling: min-max normalization and standardization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import has_variance


def min_max_scale(df: DataFrame, names: Sequence[str], period_col: str) -> DataFrame:
    """Min-max scale the given columns to [0, 1] within each period.

    A column that is constant in a period, up to floating-point error, is null for that period. The
    bounds have one row per period regardless of data volume, so they are safe to broadcast.
    ``df`` is read twice and should be stored or materialized.
    """
    spans = {
        name: F.when(has_variance(name), F.max(name) - F.min(name)) for name in names
    }
    bounds_df = df.groupBy(period_col).agg(
        *(F.min(name).alias(f"_low_{name}") for name in names),
        *(span.alias(f"_span_{name}") for name, span in spans.items()),
    )
    scaled_cols = {
        name: F.expr(f"try_divide(`{name}` - `_low_{name}`, `_span_{name}`)")
        for name in names
    }
    return (
        df.join(F.broadcast(bounds_df), period_col)
        .withColumns(scaled_cols)
        .select(*df.columns)
    )


def standardize(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the given columns with z-scores, using the population standard deviation.

    Nulls and constant columns become 0. ``df`` is read twice and should be materialized.
    """
    stats = df.agg(
        *(
            F.struct(F.avg(name), F.when(has_variance(name), F.stddev_pop(name)))
            for name in names
        )
    ).first()
    return df.withColumns(
        {
            name: F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
            for name, (mean, stddev) in zip(names, stats)
        }
    )
