"""Column expressions for trimming, searching, splitting and recoding strings."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Regex matching any Unicode whitespace character.
SPACE = r"\p{IsWhite_Space}"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def cache_expression(function: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder to save JVM calls. Column arguments bypass the cache."""
    cached_function = lru_cache(maxsize=256)(function)

    @wraps(function)
    def wrapper(*args: object, **kwargs: object) -> Column:
        is_cacheable = not any(
            isinstance(arg, Column) for arg in (*args, *kwargs.values())
        )
        return (cached_function if is_cacheable else function)(*args, **kwargs)

    return wrapper


def quote_identifier(name: str) -> str:
    """Quote and escape a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Quote a SQL string literal, escaping ``${...}`` to prevent variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def array_of(names: Iterable[str]) -> Column:
    """Combine the named columns into an array column."""
    return F.expr(f"array({', '.join(map(quote_identifier, names))})")


def string_literal_array(values: Iterable[str]) -> Column:
    """Build an array of string literals, avoiding the per-element JVM calls of ``lit``."""
    return F.expr(f"array({', '.join(map(sql_literal, values))})::array<string>")


@cache_expression
def trimmed(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that ``trim`` leaves."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


@cache_expression
def trim_if_needed(name: str) -> Column:
    """Apply :func:`trimmed` with a fast path for large tables.

    Values that start and end with printable, non-space ASCII are returned unchanged.
    """
    printable = "BETWEEN X'21' AND X'7E'"
    checks = (
        f"substring(binary(`{name}`), {position}, 1) {printable}"
        for position in (1, -1)
    )
    return F.when(F.expr(" AND ".join(checks)), F.col(name)).otherwise(trimmed(name))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def replace_literal(text: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal substring."""
    return F.replace(text, F.lit(old), F.lit(new))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def extract_prefix(text: ColumnOrName, pattern: str) -> Column:
    """Return the prefix that matches the pattern, or null if there is no match."""
    return F.regexp_substr(text, F.lit(rf"\A(?:{pattern})"))


def strip_prefix(text: ColumnOrName, pattern: str) -> Column:
    """Remove a matching prefix, if any, and trim the result: ``01. Centro`` -> ``Centro``."""
    return trimmed(F.regexp_replace(text, rf"\A(?:{pattern})", ""))


def first_token(text: ColumnOrName, separator: str) -> Column:
    """Return the trimmed text before the first separator, or null if it is empty."""
    return empty_to_null(trimmed(F.substring_index(text, separator, 1)))


def contains_any(name: str, keywords: Iterable[str]) -> Column:
    """Check whether the uppercased column contains any uppercase keyword; false for null."""
    predicate = " OR ".join(
        f"contains(upper({quote_identifier(name)}), {sql_literal(word)})"
        for word in keywords
    )
    return F.expr(f"coalesce({predicate}, false)")


def recode(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up values by exact match in a small constant mapping; unmapped values become null."""
    if not mapping:
        return F.lit(None)
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), value)


def zero_pad(code: ColumnOrName, width: int) -> Column:
    """Zero-pad a code to at least ``width`` digits. Unlike ``lpad``, this never truncates."""
    return F.when(F.isnotnull(code), F.format_string(f"%0{width}d", code))
