"""Parsers for numeric strings. Invalid input returns null and never raises an error.

Spark's casts alone are insufficient: they accept ``1d``, ``NaN`` and ``inf`` as doubles and reject
``3.0`` as an integer. Each parser first tries a fast-path pattern that matches nearly all values,
so only unusual values incur the cost of trimming and range checks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatt.functions.text import (
    SPACE,
    ColumnOrName,
    column,
    matches,
    replace_literal,
    cache_expression,
    trimmed,
)

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Digits beyond this many decimal places are treated as floating-point error from summation order.
DENOISE_DECIMALS = 9


@cache_expression
def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    return F.nanvl(column(value) % math.inf, F.lit(None))


def _parse_double(text: Column) -> Column:
    is_number = matches(text, f"{SPACE}*+{_NUMBER_PATTERN}{SPACE}*+")
    return F.when(is_number, trimmed(text).cast("double"))


@cache_expression
def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    text = column(text)
    fast_path = F.when(matches(text, r"[0-9]{1,18}+\.?+[0-9]*+"), text.cast("double"))
    return F.coalesce(fast_path, finite_or_null(_parse_double(text)))


@cache_expression
def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer value that fits ``data_type``: ``011`` -> 11, ``3.0`` -> 3."""
    text = column(text)
    number = _parse_double(text)
    is_plain_integer = matches(text, "-?+[0-9]++")
    # Zero can have any exponent, including one outside the decimal type's range.
    is_zero = matches(text, "[^1-9eE]*+(?s:[eE].*+)?+")
    # Parse the exact value as a decimal, since a double would lose precision.
    decimal_text = trimmed(text).try_cast("decimal(38,18)").cast("string")
    digits = F.regexp_extract(decimal_text, r"\A(-?[1-9][0-9]*+)\.0++\z", 1)
    integer_text = F.when(is_zero, "0").otherwise(digits)
    return (
        F.when(is_plain_integer, text)
        .when(number % 1 == 0, integer_text)
        .try_cast(data_type)
    )


@cache_expression
def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a number with a decimal comma or point: ``12,5`` -> 12.5."""
    return parse_number(replace_literal(text, ",", "."))


@cache_expression
def parse_grouped_number(text: ColumnOrName) -> Column:
    """Parse a number with dots as thousands separators: ``1.234,5`` -> 1234.5."""
    return parse_decimal_comma(replace_literal(text, "."))


@cache_expression
def parse_grouped_integer(text: ColumnOrName) -> Column:
    """Parse an integer with dots as thousands separators: ``1.200`` -> 1200."""
    return parse_integer(replace_literal(replace_literal(text, "."), ",", "."))


def remove_float_noise(value: ColumnOrName) -> Column:
    """Round off floating-point error so that equivalent results compare as equal."""
    return F.round(value, DENOISE_DECIMALS)


def round_half_up(value: ColumnOrName, decimals: int) -> Column:
    """Round ties away from zero, including values just short of a tie from floating-point error."""
    return F.round(remove_float_noise(value), decimals)
