"""Aggregates expressed as plain sums to allow partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatt.functions.text import ColumnOrName, column, cache_expression


@cache_expression
def total(value: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``. An empty sum is 0, not null."""
    filtered_value = value if where is None else F.when(column(where), column(value))
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def weighted_sums(value: ColumnOrName, weight: ColumnOrName) -> tuple[Column, Column]:
    """Return the numerator and denominator of the weighted mean over non-null values.

    They are returned separately so they can be rolled up to a coarser grain before dividing.
    """
    value = column(value).cast("double")
    weight = column(weight)
    return F.sum(value * weight), F.sum(F.when(F.isnotnull(value), weight))


@cache_expression
def zero_filled_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean with null values and weights as 0, or 0 if the total weight is 0."""
    mean = F.try_divide(F.sum(column(value) * column(weight)), F.sum(weight))
    return F.coalesce(mean, F.lit(0.0))


def has_variance(value: ColumnOrName) -> Column:
    """Check whether values differ by more than floating-point error, using a relative tolerance."""
    min_value, max_value = F.min(value), F.max(value)
    return (
        max_value - min_value > F.greatest(F.abs(min_value), F.abs(max_value)) * 1e-13
    )


def count_by_label(label: Column, max_labels: int = 256) -> Column:
    """Return a map of label to row count, for use where ``groupBy`` is unavailable.

    The underlying sketch is exact for up to ``max_labels`` distinct labels.
    """
    counts = F.call_function(
        "approx_top_k", label, F.lit(max_labels), F.lit(max_labels)
    )
    return F.map_from_entries(counts)
