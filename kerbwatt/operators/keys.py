"""Primary and foreign key audits. Files enforce no constraints, so queries validate them instead.

Any number of keys are checked together, in one shuffle with one row per distinct value. Surrogate
ids would send every row through that shuffle, so a checksum first verifies those that form a
contiguous sequence from 1 to N. Only ids that fail the checksum are counted value by value.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import total
from kerbwatt.functions.text import quote_identifier
from kerbwatt.operators.columns import union_by_name
from kerbwatt.runtime import create_local_dataframe

_SUMMARY_SCHEMA = (
    "table_name string, key_kind string, row_count bigint, null_rows bigint, "
    "repeated_keys bigint, surplus_rows bigint, passed boolean"
)


class UniqueKey(NamedTuple):
    """Columns that should uniquely identify a row. ``kind`` distinguishes a table's keys."""

    table: str
    kind: str
    columns: tuple[str, ...]


class ForeignKey(NamedTuple):
    """A column whose non-null values should all exist in a column of the parent table."""

    table: str
    column: str
    parent: str
    parent_column: str


def _key_text(columns: Sequence[str]) -> Column:
    """Concatenate the key columns into a ``|``-delimited string; null if any of them is null."""
    return F.expr(" || '|' || ".join(f"string(`{name}`)" for name in columns))


def _value_counts(
    tables: Mapping[str, DataFrame],
    scans: Collection[tuple[str, Mapping[str, Sequence[str]]]],
    label_col: str,
) -> DataFrame:
    """Count rows as ``n`` per table, label and ``key_value``. Every key gets a row for null.

    Each scan pairs a table with the keys to read from it in one pass, mapping label to columns.
    """
    value_dfs = [
        tables[table]
        .select(*(_key_text(columns).alias(name) for name, columns in keys.items()))
        .unpivot([], None, label_col, "key_value")
        .select(F.lit(table).alias("table_name"), "*", F.lit(1).alias("n"))
        for table, keys in scans
    ]
    null_keys = create_local_dataframe(
        value_dfs[0].sparkSession,
        [(table, name, None, 0) for table, keys in scans for name in keys],
        f"table_name string, {label_col} string, key_value string, n int",
    )
    grouped = union_by_name([*value_dfs, null_keys]).groupBy(
        "table_name", label_col, "key_value"
    )
    return grouped.agg(F.sum("n").alias("n"))


def count_key_values(
    tables: Mapping[str, DataFrame], keys: Sequence[UniqueKey]
) -> DataFrame:
    """Count rows as ``n`` per ``table_name``, ``key_kind`` and ``key_value``.

    ``offends`` flags null and duplicate key values.
    """
    # Scan each key separately: with one value per row, two keys would double a task's state.
    scans = [(key.table, {key.kind: key.columns}) for key in keys]
    counts = _value_counts(tables, scans, "key_kind")
    return counts.withColumn("offends", F.expr("n > if(key_value IS NULL, 0, 1)"))


def summarise_keys(value_counts: DataFrame) -> DataFrame:
    """Summarise :func:`count_key_values` per key: null rows, duplicates and pass/fail status."""
    is_duplicate = F.expr("key_value IS NOT NULL AND n > 1")
    return value_counts.groupBy("table_name", "key_kind").agg(
        total("n").alias("row_count"),
        total("n", where=F.isnull("key_value")).alias("null_rows"),
        F.count_if(is_duplicate).alias("repeated_keys"),
        total(F.col("n") - 1, where=is_duplicate).alias("surplus_rows"),
        (~F.bool_or("offends")).alias("passed"),
    )


def is_contiguous_sequence(column: str) -> Column:
    """Return an aggregate that checks whether an integer column of N rows holds exactly 1 to N.

    The checksum XORs the hashes of each id and its predecessor. All hashes except those of 0 and N
    cancel out if and only if no id is missing. The false positive probability is 1 in 2 ** 64. The
    aggregation state is two numbers, so it can be computed while the table is written.
    """
    id_sql = f"bigint({quote_identifier(column)})"
    checksum = f"bit_xor(xxhash64({id_sql}) ^ xxhash64(try_subtract({id_sql}, 1)))"
    return F.expr(f"coalesce({checksum}, 0) = (xxhash64(count(*)) ^ xxhash64(0L))")


def find_contiguous_keys(
    tables: Mapping[str, DataFrame], surrogate_keys: Sequence[UniqueKey]
) -> dict[UniqueKey, int]:
    """Return the single-column integer keys that run from 1 to N, mapped to their row counts."""
    if not surrogate_keys:
        return {}
    checks_df = union_by_name(
        tables[key.table]
        .agg(F.lit(index), F.count(F.lit(1)), is_contiguous_sequence(*key.columns))
        .toDF("place", "row_count", "is_numbered")
        for index, key in enumerate(surrogate_keys)
    )
    return {
        surrogate_keys[index]: row_count
        for index, row_count, passed in checks_df.collect()
        if passed
    }


def audit_unique_keys(
    tables: Mapping[str, DataFrame],
    keys: Sequence[UniqueKey],
    surrogate_keys: Sequence[UniqueKey],
) -> DataFrame:
    """Return the :func:`summarise_keys` report, with a fast path for 1 to N ``surrogate_keys``."""
    contiguous_keys = find_contiguous_keys(tables, surrogate_keys)
    spark = tables[keys[0].table].sparkSession
    summary_rows = [
        (key.table, key.kind, row_count, 0, 0, 0, True)
        for key, row_count in contiguous_keys.items()
    ]
    reports = [create_local_dataframe(spark, summary_rows, _SUMMARY_SCHEMA)]
    if remaining_keys := [key for key in keys if key not in contiguous_keys]:
        reports.append(summarise_keys(count_key_values(tables, remaining_keys)))
    return union_by_name(reports)


def count_foreign_values(
    tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count rows as ``n`` per ``table_name``, ``column_name`` and ``key_value``.

    ``offends`` flags orphaned values. A null references nothing, so it is not a violation. All keys
    of a table share one scan.
    """
    scans = {}
    for key in keys:
        scans.setdefault(key.table, {})[key.column] = [key.column]
    counts = _value_counts(tables, scans.items(), "column_name")
    parents = sorted({(key.parent, key.parent_column) for key in keys})
    relationships = create_local_dataframe(
        counts.sparkSession,
        [
            (key.table, key.column, parents.index((key.parent, key.parent_column)))
            for key in keys
        ],
        "table_name string, column_name string, parent int",
    )
    parent_values = union_by_name(
        tables[table]
        .select(F.lit(index), _key_text([column]), F.lit(True))
        .toDF("parent", "key_value", "known")
        for index, (table, column) in enumerate(parents)
    )
    return (
        counts.join(F.broadcast(relationships), ["table_name", "column_name"])
        .join(parent_values.distinct(), ["parent", "key_value"], "left")
        .selectExpr(
            *counts.columns, "key_value IS NOT NULL AND known IS NULL AS offends"
        )
    )


def summarise_foreign_keys(value_counts: DataFrame) -> DataFrame:
    """Summarise :func:`count_foreign_values` per key: null rows, orphans and pass/fail status."""
    return value_counts.groupBy("table_name", "column_name").agg(
        total("n").alias("row_count"),
        total("n", where=F.isnull("key_value")).alias("null_rows"),
        total("n", where="offends").alias("orphan_rows"),
        F.count_if("offends").alias("orphan_keys"),
        (~F.bool_or("offends")).alias("passed"),
    )


def find_key_violations(
    tables: Mapping[str, DataFrame],
    unique_keys: Sequence[UniqueKey],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Return all key violations: ``table_name``, ``key_name``, ``key_value``, ``row_count``."""
    counts = []
    if unique_keys:
        counts.append(
            count_key_values(tables, unique_keys).withColumnRenamed(
                "key_kind", "key_name"
            )
        )
    if foreign_keys:
        foreign_counts = count_foreign_values(tables, foreign_keys)
        counts.append(foreign_counts.withColumnRenamed("column_name", "key_name"))
    violations = union_by_name(counts).filter("offends")
    return violations.selectExpr(
        "table_name", "key_name", "key_value", "n AS row_count"
    )
