"""Parsing of report grids: spreadsheet rows stored as ``(file_name, row_idx, cells)``.

Every file has its own header, and there may be millions of files. Headers are therefore joined
to the rows as data; they never become the schema of a DataFrame.

File sizes can be heavily skewed, so the unit of work is a block of a file's rows. The context a
block needs from the rest of its file (the header and the preceding heading) is joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatt.functions.text import empty_to_null, sql_literal, trimmed
from kerbwatt.runtime import materialize

BLOCK_ROWS = 8_192
_BLOCK_KEYS = ["file_name", "block"]


def cell(position: int) -> Column:
    """Return the cell at a zero-based position, or null if the row is too short."""
    return F.expr(f"get(cells, {position})")


def get_cell_by_header(name: str) -> Column:
    """Return the cell for the first occurrence of ``name`` in ``names``, or null if absent."""
    return F.expr(f"get(cells, int(array_position(names, {sql_literal(name)}) - 1))")


def assign_blocks(grid: DataFrame) -> DataFrame:
    """Add each row's ``block`` number within its file."""
    return grid.withColumn("block", F.expr(f"row_idx div {BLOCK_ROWS}"))


def forward_fill(blocked_df: DataFrame, name: str) -> DataFrame:
    """Fill nulls in column ``name`` with the previous non-null value in the same file.

    Blocks are filled independently. Only the last value of each is carried over to later blocks.
    """
    last_value = F.expr(
        f"max_by(`{name}`, if(`{name}` IS NULL, NULL, row_idx)) AS _carried"
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = (
        blocked_df.groupBy(_BLOCK_KEYS)
        .agg(last_value)
        .withColumn(
            "_carried", F.last("_carried", ignorenulls=True).over(preceding_blocks)
        )
        .filter("_carried IS NOT NULL")
    )
    block_window = (
        Window.partitionBy(_BLOCK_KEYS)
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked_df.withColumn(name, F.last(name, ignorenulls=True).over(block_window))
        .join(carryover_df, _BLOCK_KEYS, "left")
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_carried")
    )


def build_grid_index(grid: DataFrame, upper_row: int) -> DataFrame:
    """Materialize a grid's header rows plus one other row per block, with null cells.

    The index lets callers find the grid's files, blocks and headers without rescanning it.
    """
    is_header = F.col("row_idx").isin(upper_row, upper_row + 1)
    header = {"header_row": F.col("row_idx"), "cells": F.col("cells")}
    return materialize(
        assign_blocks(grid)
        .groupBy(
            *_BLOCK_KEYS,
            *(F.when(is_header, value).alias(name) for name, value in header.items()),
        )
        .agg(F.min("row_idx").alias("row_idx"))
        .select("file_name", "row_idx", "cells")
    )


def with_headers(
    blocked_df: DataFrame, headers: DataFrame, grid: DataFrame, how: str
) -> DataFrame:
    """Join rows of ``grid`` to their file's ``headers`` row, replicated per block to avoid skew."""
    block_headers = (
        assign_blocks(grid).select(_BLOCK_KEYS).distinct().join(headers, "file_name")
    )
    return blocked_df.join(block_headers, _BLOCK_KEYS, how).drop("block")


def extract_two_row_headers(grid: DataFrame, upper_row: int) -> DataFrame:
    """Return each file's ``header``: the trimmed ``upper`` and ``lower`` label of every column.

    Blank labels are null. The lower header is the row after ``upper_row``.
    """

    def get_labels(row_idx: int) -> Column:
        return F.expr(f"coalesce(max(if(row_idx = {row_idx}, cells, NULL)), array())")

    def pair_labels(upper: Column, lower: Column) -> Column:
        return F.struct(
            empty_to_null(trimmed(upper)).alias("upper"),
            empty_to_null(trimmed(lower)).alias("lower"),
        )

    return (
        grid.filter(F.col("row_idx").isin(upper_row, upper_row + 1))
        .groupBy("file_name")
        .agg(
            get_labels(upper_row).alias("upper"),
            get_labels(upper_row + 1).alias("lower"),
        )
        .select("file_name", F.zip_with("upper", "lower", pair_labels).alias("header"))
    )


def _suffix_duplicate_name(name: Column, prior_occurrences: Column) -> Column:
    return F.concat_ws("_", name, F.nullif(prior_occurrences, F.lit(0)))


def promote_headers(
    grid: DataFrame, upper_row: int, leading_names: Sequence[str]
) -> DataFrame:
    """Return one row per non-null cell below a two-row header, with its column name.

    A name is ``upper__lower``, or whichever label is present. The first columns use
    ``leading_names`` instead. Duplicate names in a file are suffixed ``_1``, ``_2`` and so on.
    """
    leading = F.lit(list(leading_names)).cast("array<string>")
    remaining_labels = F.slice("header", len(leading_names) + 1, F.size("header"))
    combined_names = F.transform(
        remaining_labels,
        lambda label: F.concat_ws("__", label["upper"], label["lower"]),
    )

    def count_occurrences(name: Column, names: Column) -> Column:
        return F.size(F.filter(names, lambda other: other == name))

    names = F.col("names")
    headers = (
        extract_two_row_headers(grid, upper_row)
        .withColumn("names", F.concat(leading, combined_names))
        .select(
            "file_name",
            F.transform(
                names,
                lambda name, i: _suffix_duplicate_name(
                    name, count_occurrences(name, F.slice(names, 1, i))
                ),
            ).alias("names"),
            count_occurrences(F.lit(""), names).alias("unnamed"),
        )
    )

    # Cells to the right of the header continue the numbering of its unnamed columns.
    known_names = F.coalesce(names, leading)
    overflow_name = _suffix_duplicate_name(
        F.lit(""), F.expr("coalesce(unnamed, 0) + col_idx") - F.size(known_names)
    )
    body_df = assign_blocks(grid.filter(F.col("row_idx") > upper_row + 1))
    return (
        with_headers(body_df, headers, grid, "left")
        .select("*", F.posexplode("cells").alias("col_idx", "cell_text"))
        .filter("cell_text IS NOT NULL")
        .withColumn(
            "column_name", F.coalesce(F.get(known_names, "col_idx"), overflow_name)
        )
        .select("file_name", "row_idx", "col_idx", "column_name", "cell_text")
    )
