"""Operators that unpivot or explode each row into multiple rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from kerbwatt.functions.text import array_of
from kerbwatt.runtime import repartition_for_fanout

RANGE_STEP = 4_096


def unpivot_series(
    df: DataFrame, series: Mapping[str, Sequence[str]], index_col: str
) -> DataFrame:
    """Unpivot parallel column groups into one row per position, with a 1-based ``index_col``.

    ``{"value": ["d01", "d02"], "flag": ["v01", "v02"]}`` gives two rows with a ``value`` and a
    ``flag``. Values are paired within each row, so duplicate input rows cause no join fan-out.
    """
    first_series, *other_series = series
    source_cols = {col for cols in series.values() for col in cols}
    id_cols = [f"`{name}`" for name in df.columns if name not in source_cols]
    # The arrays are never empty; posexplode_outer avoids a filter that would build them twice.
    return (
        df.withColumns({name: array_of(cols) for name, cols in series.items()})
        .selectExpr("*", f"posexplode_outer(`{first_series}`) AS (_position, _value)")
        .selectExpr(
            *id_cols,
            f"_position + 1 AS `{index_col}`",
            f"_value AS `{first_series}`",
            *(f"`{name}`[_position] AS `{name}`" for name in other_series),
        )
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer in ``[start, end]``, or none if the bounds are reversed or null.

    The range is split into chunks and repartitioned, so even a huge range caused by a typo
    produces neither an oversized array nor a skewed task.
    """
    chunk_starts_expr = f"explode(if(_first <= _last, sequence(_first, _last, {RANGE_STEP}), NULL)) AS _at"
    chunks_df = df.withColumns({"_first": start, "_last": end}).selectExpr(
        "*", chunk_starts_expr
    )
    values_expr = f"explode(sequence(_at, _at + least(_last - _at, {RANGE_STEP - 1}))) AS `{output_col}`"
    return (
        repartition_for_fanout(chunks_df, *chunks_df.columns)
        .selectExpr("*", values_expr)
        .drop("_first", "_last", "_at")
    )
