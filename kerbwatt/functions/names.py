"""Normalization of case, accents and whitespace in place names and column headers.

Publishers punctuate compound names differently, so each source has its own normalizer.
All normalizers preserve nulls.

Accents are stripped with a translation table for Latin text and with ICU otherwise. Spark calls ICU
by reflection, which disables code generation for the expression even if the call is never reached.
``latin_only`` omits the ICU call and is only correct where :func:`is_latin` is true;
``operators.folding`` uses this for large tables.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatt.functions.text import (
    SPACE,
    ColumnOrName,
    matches,
    replace_literal,
    cache_expression,
    trimmed,
)

# A leading byte-order mark (BOM), and its mojibake after being decoded as Latin-1 and re-encoded.
BYTE_ORDER_MARK = r"\A\x{FEFF}"
_BOM_MOJIBAKE = "ï»¿"

# Spark SQL has no Unicode normalization function, but Spark 4 ships the ICU library.
_NORMALIZER = "com.ibm.icu.text.Normalizer"

# Inclusive code point ranges: European Latin letters, combining accents, dashes and quotes.
_LATIN_RANGES = ((0x0000, 0x017F), (0x0300, 0x0328), (0x2010, 0x201F))


def _strip_combining_marks(character: str, form: str) -> str:
    decomposed = unicodedata.normalize(form, character)
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


_LATIN_CHARS = [
    chr(point) for first, last in _LATIN_RANGES for point in range(first, last + 1)
]
_TRANSLATABLE = {
    character
    for character in _LATIN_CHARS
    if len(_strip_combining_marks(character, "NFKD")) <= 1
}


@cache
def _build_translation_table(form: str) -> tuple[str, str]:
    """Build the ``translate`` arguments. Characters to delete have no replacement and come last."""
    replacements = {
        char: stripped
        for char in _TRANSLATABLE
        if (stripped := _strip_combining_marks(char, form)) != char
    }
    source_chars = sorted(replacements, key=lambda char: (not replacements[char], char))
    return "".join(source_chars), "".join(map(replacements.get, source_chars))


@cache
def _latin_pattern() -> str:
    ranges = "".join(rf"\u{first:04X}-\u{last:04X}" for first, last in _LATIN_RANGES)
    case_variants = {char: char + char.upper() + char.lower() for char in _LATIN_CHARS}
    excluded = "".join(
        char
        for char in _LATIN_CHARS
        if not _TRANSLATABLE.issuperset(case_variants[char])
    )
    return f"[{ranges}&&[^{excluded}]]*+"


@cache_expression
def is_latin(text: ColumnOrName) -> Column:
    """Check whether the translation table covers every character, in upper and lower case."""
    return matches(text, _latin_pattern())


def _strip_accents(
    source: ColumnOrName, text: Column, form: str, latin_only: bool = False
) -> Column:
    """Apply NFD or NFKD and strip accents from ``text``, a trimmed or case-converted ``source``."""
    latin_result = F.translate(text, *_build_translation_table(form))
    ascii_fast_path = F.when(F.octet_length(source) == F.length(source), text)
    if latin_only:
        return ascii_fast_path.otherwise(latin_result)
    decomposed = F.java_method(
        F.lit(_NORMALIZER), F.lit("decompose"), text, F.lit(form == "NFKD")
    )
    icu_result = F.regexp_replace(decomposed, r"\p{Mn}", "")
    return ascii_fast_path.when(~is_latin(source), icu_result).otherwise(latin_result)


def _collapse_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, f"{SPACE}+", " ")


def _folded(name: ColumnOrName, latin_only: bool, form: str = "NFD") -> Column:
    return _strip_accents(name, F.upper(trimmed(name)), form, latin_only)


@cache_expression
def basic(name: ColumnOrName, latin_only: bool = False) -> Column:
    """Uppercase, strip accents and collapse spaces: ``Peñalta  Nº 1`` -> ``PENALTA No 1``."""
    return _collapse_whitespace(_folded(name, latin_only, "NFKD"))


@cache_expression
def tight_hyphen(name: ColumnOrName, latin_only: bool = False) -> Column:
    """Normalize and remove spaces around hyphens: ``Vega - El Soto`` -> ``VEGA-EL SOTO``."""
    return F.regexp_replace(
        _collapse_whitespace(_folded(name, latin_only)), " ?- ?", "-"
    )


@cache_expression
def spaced_hyphen(name: ColumnOrName, latin_only: bool = False) -> Column:
    """Normalize commas and hyphens to a spaced hyphen: ``Alto, Casco`` -> ``ALTO - CASCO``."""
    return F.trim(
        _collapse_whitespace(F.regexp_replace(_folded(name, latin_only), "[,-]", " - "))
    )


@cache_expression
def no_punct(name: ColumnOrName, latin_only: bool = False) -> Column:
    """Normalize and remove commas and hyphens: ``Alto - Casco`` -> ``ALTO CASCO``."""
    return F.trim(
        _collapse_whitespace(F.regexp_replace(_folded(name, latin_only), "[,-]", ""))
    )


@cache_expression
def ascii_lower(name: ColumnOrName, latin_only: bool = False) -> Column:
    """Convert to lowercase ASCII, keeping inner spaces: ``Peñalta Nº 1`` -> ``penalta no 1``."""
    unaccented = _strip_accents(name, trimmed(F.lower(name)), "NFKD", latin_only)
    return F.regexp_replace(unaccented, r"\P{ASCII}", "")


NAME_FORMS = (basic, tight_hyphen, spaced_hyphen, no_punct, ascii_lower)


def normalize_header(header: ColumnOrName) -> Column:
    """Trim and lowercase a file header, removing accents and BOM artifacts."""
    without_bom = F.regexp_replace(header, f"{BYTE_ORDER_MARK}|{_BOM_MOJIBAKE}", "")
    return F.lower(trimmed(_strip_accents(header, without_bom, "NFD")))


def header_to_identifier(header: ColumnOrName) -> Column:
    """Convert a header to an identifier that needs no quoting: ``% Jóvenes`` -> ``pct_jovenes``."""
    snake_case = F.regexp_replace(
        replace_literal(normalize_header(header), "%", "pct"), "[^a-z0-9]+", "_"
    )
    return F.regexp_replace(F.btrim(snake_case, F.lit("_")), r"\A(?=[0-9])", "col_")
