"""Lookup joins and key-uniqueness operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.columns import alias_columns
from kerbwatt.runtime import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a lookup table and hint a broadcast join if it is small, else a sort-merge join.

    Adaptive query execution makes the same choice, but only after shuffling the larger side too.
    """
    materialized_df, metrics = materialize_with_metrics(
        table, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return materialized_df.hint(
        "broadcast" if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES else "merge"
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with one row per key.

    No broadcast is forced, as lookup tables grow with the city. Spark broadcasts the table if its
    measured size is small, and otherwise splits the shuffle partition of a hot key across tasks.
    This skew handling only applies if both sides come directly from a shuffle and no later step
    relies on their partitioning, which rules out a table just grouped by the join key. Null-safe
    equality is planned on derived keys, so it always gets its own shuffles.
    """
    if not match_nulls:
        table = table.dropna(subset=list(keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.expr(f"`{key}` <=> `{alias}`") for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def collapse_by_key(rows: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return one row per key, with its row count in ``count_col``.

    Non-key columns keep their values for unique keys and are null for duplicate keys, so an
    ambiguous key can never resolve to an arbitrary row.
    """
    value_columns = (name for name in rows.columns if name not in keys)
    value_exprs = {
        name: f"if(count(*) = 1, max(`{name}`), NULL)" for name in value_columns
    }
    return rows.groupBy(*keys).agg(
        *alias_columns({count_col: "count(*)", **value_exprs})
    )


def unique_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    return collapse_by_key(rows, keys, "_rows").filter("_rows = 1").drop("_rows")


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts in ``n``."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def duplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key: the complement of :func:`unique_rows`."""
    return lookup(rows, repeated_keys(rows, keys), keys, "left_semi", match_nulls=True)
