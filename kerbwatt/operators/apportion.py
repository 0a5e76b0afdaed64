"""Apportion a stock of identical items using the highest-averages method."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.numbers import DENOISE_DECIMALS
from kerbwatt.operators.ordering import with_running_totals

_TICKS_PER_UNIT = 10.0**DENOISE_DECIMALS
_PROBES_PER_PASS = 128


def _count_quotients_at_least(threshold: Column) -> Column:
    """Count a row's quotients that are at least ``threshold`` after rounding to integer ticks."""
    max_divisor = F.col("_weight") * _TICKS_PER_UNIT / (threshold - 0.5)
    capped_count = F.floor(F.least(max_divisor - F.col("_held"), "_cap"))
    return F.when(threshold > 0, F.greatest(capped_count, F.lit(0))).otherwise(
        F.col("_cap")
    )


def _log_spaced_thresholds(low: float, high: float) -> list[float]:
    """Return log-spaced integer thresholds strictly between ``low`` and ``high``."""
    ratio = (high + 1) / (low + 1)
    factors = (
        ratio ** (step / _PROBES_PER_PASS) for step in range(1, _PROBES_PER_PASS)
    )
    thresholds = {float(round((low + 1) * factor - 1)) for factor in factors}
    return sorted(threshold for threshold in thresholds if low < threshold < high)


def apportion_highest_averages(
    df: DataFrame,
    key: str,
    weight: Column,
    held: Column,
    cap: Column,
    stock: int,
    name: str,
) -> DataFrame:
    """Add column ``name`` with each row's allocation of ``stock`` items, assigned one at a time.

    Each item goes to the row with the highest ``weight / (held + received + 1)`` among those that
    have a non-null weight and have received fewer than ``cap``; ties go to the lower ``key``.
    Weights must be non-negative.

    A row's quotients never increase, so the quotient of the last item determines the result. This
    cutoff is found with a few aggregations over ``df``, which should be materialized. Neither the
    number of passes nor the number of rows depends on ``stock``.
    """
    candidates = df.withColumns(
        {
            "_weight": F.coalesce(weight, F.lit(0.0)),
            "_held": held,
            "_cap": F.when(F.isnotnull(weight), cap).otherwise(0),
        }
    )
    max_weight, demand = candidates.agg(F.max("_weight"), F.sum("_cap")).first()

    # Invariant: ``demand`` quotients are >= ``low``, and fewer than ``stock`` are >= ``high``.
    low = 0.0
    high = float(math.ceil((max_weight or 0) * _TICKS_PER_UNIT) * 2 + 1)
    demand, n_guaranteed = demand or 0, 0
    while demand > stock and (thresholds := _log_spaced_thresholds(low, high)):
        exploded = candidates.withColumn("_level", F.explode(F.lit(thresholds)))
        counts = exploded.groupBy("_level").agg(
            F.sum(_count_quotients_at_least(F.col("_level")))
        )
        for threshold, n_quotients in sorted(counts.collect()):
            if n_quotients < stock:
                high, n_guaranteed = threshold, n_quotients
                break
            low, demand = threshold, n_quotients

    allocation = _count_quotients_at_least(F.lit(low))
    if demand > stock:
        above_cutoff = _count_quotients_at_least(F.lit(high))
        tied = allocation - above_cutoff
        candidates = with_running_totals(candidates, [key], {"_queued": tied})
        remaining = F.lit(stock - n_guaranteed) - (F.col("_queued") - tied)
        allocation = above_cutoff + F.greatest(F.least(tied, remaining), F.lit(0))
    return candidates.select(*df.columns, allocation.cast("bigint").alias(name))
