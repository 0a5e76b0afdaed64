"""Operators that depend on row order, without sorting a whole table or group in one task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatt.functions.text import ColumnOrName
from kerbwatt.operators.joins import lookup
from kerbwatt.runtime import (
    create_local_dataframe,
    materialize,
    materialize_with_metrics,
)

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

# A prime, so that evenly spaced keys still fill every bucket.
ID_BUCKETS = 4_093


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``rank_col``. Each task emits at most ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this pattern with a partial window group limit, so each task shuffles at most ``k``
    rows per key, regardless of how many it holds.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Null is treated as a regular key value."""
    return top_k_per_key(df, keys, order_by, 1, "_place").drop("_place")


def _compute_range_offsets(
    partitioned_df: DataFrame,
    amounts: Mapping[str, ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """For each ``_range`` partition of a sorted table, sum every amount over the preceding ones.

    The result has one row per shuffle partition and group, regardless of table size, so it is
    safe to collect and broadcast.
    """
    sums = [F.sum(amount).alias(f"_before_{name}") for name, amount in amounts.items()]
    range_totals = partitioned_df.groupBy("_range", *within).agg(*sums)
    num_keys = 1 + len(within)
    running_totals = defaultdict(lambda: [0] * len(amounts))
    offsets = []
    for row in sorted(range_totals.collect(), key=lambda row: row["_range"]):
        group = row[1:num_keys]
        offsets.append((*row[:num_keys], *running_totals[group]))
        running_totals[group] = [
            acc + (value or 0)
            for acc, value in zip(running_totals[group], row[num_keys:])
        ]
    return F.broadcast(
        create_local_dataframe(
            partitioned_df.sparkSession, offsets, range_totals.schema.toDDL()
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Prepend ``output_col``, which numbers the rows 1 to N in the given order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    count of the preceding partitions. The partitions are checkpointed first, so a task retry
    cannot change the numbering.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), "_position": position})
    )
    return partitioned_df.join(
        _compute_range_offsets(partitioned_df, {"rows": F.lit(1)}), "_range"
    ).selectExpr(
        f"_before_rows + _position + 1 AS `{output_col}`",
        *(f"`{column}`" for column in df.columns),
    )


def with_surrogate_ids(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Prepend ``output_col`` with deterministic surrogate ids from 1 to N.

    ``keys`` must uniquely identify a row. The first key must be an integer with few rows per value;
    its value modulo ``ID_BUCKETS`` assigns the bucket. A row's id is its row number in its bucket
    plus the row count of the preceding buckets. There is no sampling or global sort, so the input
    is computed once, and the ids do not depend on how it is partitioned.
    """
    window = Window.partitionBy("_bucket").orderBy(*keys)
    bucketed_df = df.withColumn(
        "_bucket", F.expr(f"pmod(coalesce(`{keys[0]}`, 0L), {ID_BUCKETS})")
    )
    window_columns = {
        "_place": F.row_number().over(window),
        "_more": F.lead("_bucket").over(window),
    }
    bucket_size = F.when(F.isnull("_more"), F.array("_bucket", "_place"))
    numbered_df, metrics = materialize_with_metrics(
        bucketed_df.withColumns(window_columns), sizes=F.collect_set(bucket_size)
    )
    sizes = dict(sorted(metrics["sizes"]))
    offset_rows = zip(sizes, accumulate(sizes.values(), initial=0))
    offsets = F.broadcast(
        create_local_dataframe(
            df.sparkSession, offset_rows, "_bucket long, _before long"
        )
    )
    return numbered_df.join(offsets, "_bucket").selectExpr(
        f"_before + _place AS `{output_col}`", *(f"`{column}`" for column in df.columns)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, under each name in ``amounts``.

    ``order_by`` must be unique. Null amounts count as zero. Totals restart for each value of the
    ``within`` columns, which should have low cardinality, such as the scenarios of a report.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = ["_range", *within]
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(f"_before_{name}")
        + F.coalesce(F.sum(amount).over(window), F.lit(0))
        for name, amount in amounts.items()
    }
    return (
        lookup(
            partitioned_df,
            _compute_range_offsets(partitioned_df, amounts, within),
            partition_keys,
            match_nulls=True,
        )
        .withColumns(totals)
        .drop("_range", *(f"_before_{name}" for name in amounts))
    )


def with_ranks(
    df: DataFrame, value: Column, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by descending ``value``. Ties share a rank and leave gaps; nulls are unranked.

    Equal values are aggregated before sorting, so a large tie costs only one row.
    """
    values_df = materialize(df.withColumn("_value", value))
    keys = [*within, "_value"]
    value_counts = (
        values_df.filter("_value IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_ties"))
    )
    cumulative_counts = with_running_totals(
        value_counts, [F.desc("_value")], {"_reached": "_ties"}, within
    )
    ranks = cumulative_counts.select(
        *keys, F.expr("_reached - _ties + 1").alias(output_col)
    )
    return lookup(values_df, ranks, keys, match_nulls=True).drop("_value")
