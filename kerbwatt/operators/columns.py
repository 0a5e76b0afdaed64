"""Column-level DataFrame operators. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kerbwatt.functions.numbers import finite_or_null


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing (case-insensitive)."""
    present = [name.lower() for name in columns]
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the columns {missing}; it has {present}"
        )


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression to its key in the mapping."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns used in later filters or joins, blocking predicate pushdown.

    With ``withColumns``, the optimizer inlines the expression into every such filter and pushes it
    down to the scan, even below an aggregation meant to reduce the row count first. Filters on the
    output of a single-row generator are not pushed down, so each value is computed once.
    """
    generator = F.explode(F.array(F.struct(*alias_columns(columns)))).alias("_parsed")
    excluded = ", ".join(
        ["_parsed", *(f"`{name}`" for name in df.columns if name in columns)]
    )
    return df.select("*", generator).selectExpr(f"* EXCEPT ({excluded})", "_parsed.*")


def with_constants(df: DataFrame, **constants: object) -> DataFrame:
    """Add literal columns, such as the source or load date."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    return df.withColumns({name: finite_or_null(name) for name in double_cols})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
