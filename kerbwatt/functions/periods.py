"""Conversions for ``yyyymm`` period keys and Spanish month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatt.functions.text import ColumnOrName, column, recode, trimmed

# Month names as spelled in the published reports and the calendar dimension.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def period_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Build a ``yyyymm`` key, or null on overflow. The month is not validated."""
    return F.try_add(F.try_multiply(year, F.lit(100)), month)


def period_year(key: ColumnOrName) -> Column:
    """Extract the year from a ``yyyymm`` key."""
    return (column(key) / 100).cast("int")


def period_month(key: ColumnOrName) -> Column:
    """Extract the month from a ``yyyymm`` key."""
    return column(key) % 100


def month_name(month: ColumnOrName) -> Column:
    """Map a month number (1 to 12) to its Spanish name."""
    return recode(month, dict(enumerate(MONTH_NAMES, start=1)))


def month_number(name: ColumnOrName) -> Column:
    """Map a Spanish month name to its number, ignoring case and padding; null if unrecognized."""
    month_numbers = {
        month.lower(): number for number, month in enumerate(MONTH_NAMES, start=1)
    }
    return recode(F.lower(trimmed(name)), month_numbers)
