"""Row-level and column-level diffs between two versions of a table.

No join is used. Both versions are unioned and identical rows cancel out in one aggregation, so
duplicates are combined before any shuffle and only differing rows are sorted. Versions bucketed
identically on a key column are compared bucket by bucket, with no shuffle. Each task then holds a
whole bucket, so versions with large buckets are better repartitioned to an explicit task count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from kerbwatt.functions.text import sql_literal, quote_identifier
from kerbwatt.operators.columns import require_columns, union_by_name

# Relative tolerance, well above the variation that row order causes in sums of doubles.
FLOAT_TOLERANCE = 1e-9

_CHANGE_TYPES = ("added", "removed", "changed")


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union both versions by name, with a ``_sign`` of -1 for ``before`` and 1 for ``after``."""
    string_casts = {
        old.name: F.col(quote_identifier(old.name)).cast("string")
        for old in before.schema
        for new in after.schema
        if old.name == new.name
        and old.simpleString() != new.simpleString()
        and not all(isinstance(field.dataType, NumericType) for field in (old, new))
    }
    sides = (before, -1), (after, 1)
    return union_by_name(
        df.withColumns(string_casts | {"_sign": F.lit(sign)}) for df, sign in sides
    )


def _name_if_changed(field: StructField, tolerance: float) -> str:
    old, new = (
        f"{side}.{quote_identifier(field.name)}" for side in ("before", "after")
    )
    is_equal = f"{old} <=> {new}"
    if isinstance(field.dataType, DoubleType | FloatType):
        relative_diff = (
            f"try_divide(abs({old} - {new}), greatest(abs({old}), abs({new}), 1))"
        )
        is_equal = f"{is_equal} OR {relative_diff} <= {tolerance!r}"
    return f"if({is_equal}, NULL, {sql_literal(field.name)})"


def diff_tables(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    tolerance: float = FLOAT_TOLERANCE,
    tasks: int | None = None,
) -> DataFrame:
    """Return the differing rows as ``key``, ``before`` and ``after`` structs, with change details.

    ``columns`` lists the changed columns. ``added``, ``removed`` and ``changed`` are row counts,
    since one output row represents all duplicates of a row. Keys are compared null-safely. For a
    duplicate key, identical rows cancel out first and the rest are paired in sort order. A column
    missing from one version is null there, and one whose type changed is compared as a string
    unless both types are numeric. Doubles are equal within ``tolerance`` times the larger
    magnitude, or times 1 if both magnitudes are below 1.

    If ``tasks`` is set, rows are first repartitioned by key into that many partitions, which is
    the only shuffle.
    """
    for label, df in ("the earlier version", before), ("the later version", after):
        require_columns(df.columns, keys, label)
    signed_df = _union_with_sign(before, after)
    keys = list(map(quote_identifier, keys))
    if tasks:
        signed_df = signed_df.repartition(tasks, *keys)
    schema = signed_df.drop("_sign").schema
    columns = list(map(quote_identifier, schema.names))
    # Spark only detects that both sides of a union share their bucketing if the columns are renamed.
    aliases = [f"_{index}" for index in range(len(columns))]
    net_counts = (
        signed_df.select(*columns, "_sign")
        .toDF(*aliases, "_sign")
        .groupBy(*aliases)
        .sum("_sign")
    )
    unmatched_df = net_counts.toDF(*schema.names, "_net").filter("_net != 0")

    is_new = F.col("_net") > 0
    row = F.struct(*columns)
    row_count = F.abs("_net")
    window = (
        Window.partitionBy(*keys)
        .orderBy(*columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pair_index = F.when(is_new, F.count_if(is_new).over(window))
    pair_index = pair_index.otherwise(F.count_if(~is_new).over(window))
    sides = {"before": ~is_new, "after": is_new}
    paired_df = (
        unmatched_df.withColumn("_turn", pair_index)
        .groupBy(*keys, "_turn")
        .agg(
            *(
                F.max(F.when(flag, row)).alias(f"_{side}")
                for side, flag in sides.items()
            ),
            *(
                F.sum(row_count * flag.cast("int")).alias(f"_n_{side}")
                for side, flag in sides.items()
            ),
        )
        .select(F.struct(*keys), "_before", "_after", "_n_before", "_n_after")
        .toDF("key", "before", "after", "n_before", "n_after")
    )
    change_checks = ", ".join(_name_if_changed(field, tolerance) for field in schema)
    changed_columns = f"if(n_before > 0 AND n_after > 0, array_compact(array({change_checks})), array())"
    return paired_df.selectExpr(
        "key",
        "before",
        "after",
        f"{changed_columns} AS columns",
        "greatest(n_after - n_before, 0) AS added",
        "greatest(n_before - n_after, 0) AS removed",
        "if(size(columns) > 0, least(n_before, n_after), 0) AS changed",
    ).filter("added + removed + changed > 0")


def count_differences(diff_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``change`` type that occurs and per changed ``column_name``."""

    def struct_sql(change: str, column: str = "string(NULL)") -> str:
        return f"struct('{change}' AS change, {column} AS column_name, {change} AS n)"

    row_changes = f"array({', '.join(map(struct_sql, _CHANGE_TYPES))})"
    column_changes = f"transform(columns, name -> {struct_sql('changed', 'name')})"
    changes_df = diff_df.selectExpr(
        f"inline(concat({row_changes}, {column_changes}))"
    ).filter("n > 0")
    return changes_df.groupBy("change", "column_name").agg(
        F.sum("n").alias("row_count")
    )
