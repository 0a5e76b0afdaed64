"""Tests for column functions, using known examples and pure-Python reference implementations."""

import math
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbwatt.functions import aggregates, names, numbers, periods, text
from kerbwatt.operators.folding import with_normalized_names
from kerbwatt.runtime import create_local_dataframe
from tests.building import evaluate_column_function
from tests.comparing import collect_sorted_rows

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

SPACES = " \t\n\xa0\x85\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{LINE SEPARATOR}"
LETTERS = "aZ1,-.ñÉüßºª½ŁőǆİΆёが한\N{LATIN SMALL LIGATURE FI}\N{COMBINING ACUTE ACCENT}"


def text_lists(alphabet, max_size):
    return st.lists(st.text(alphabet, max_size=max_size), min_size=60, max_size=60)


def strip_accents(name, form):
    decomposed = unicodedata.normalize(form, name.strip().upper())
    return re.sub(
        r"\s+", " ", "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
    )


@pytest.mark.parametrize(
    ("form", "name", "wanted"),
    [
        (names.basic, " Los \xa0 Tejarínes\t", "LOS TEJARINES"),
        (names.basic, "Peñalta Nº 1", "PENALTA No 1"),
        (names.tight_hyphen, "Vega - El Soto", "VEGA-EL SOTO"),
        (names.spaced_hyphen, "Alto,Casco-Histórico-", "ALTO - CASCO - HISTORICO -"),
        (names.no_punct, "Alto - Casco, Vega-El Nº", "ALTO CASCO VEGAEL Nº"),
        (names.ascii_lower, " Peñalta  Nº 1 €", "penalta  no 1 "),
        (names.normalize_header, "ï»¿ AÑO_Matriculación ", "ano_matriculacion"),
        (
            names.header_to_identifier,
            "Densidad (Habitantes / Ha.)",
            "densidad_habitantes_ha",
        ),
        (names.header_to_identifier, "% Jóvenes", "pct_jovenes"),
        (names.header_to_identifier, "65 y más", "col_65_y_mas"),
    ],
)
def test_name_normalization_examples(spark, form, name, wanted):
    assert evaluate_column_function(spark, form, [name, "", None]) == [wanted, "", None]


@few_large_examples
@given(text_lists(LETTERS + SPACES, 12))
def test_name_normalization_matches_unicodedata_across_scripts(spark, raw_names):
    assert evaluate_column_function(spark, names.basic, raw_names) == [
        strip_accents(name, "NFKD") for name in raw_names
    ]
    assert evaluate_column_function(spark, names.no_punct, raw_names) == [
        " ".join(re.sub("[,-]", "", strip_accents(name, "NFD")).split())
        for name in raw_names
    ]
    assert evaluate_column_function(spark, names.ascii_lower, raw_names) == [
        "".join(
            filter(str.isascii, unicodedata.normalize("NFKD", name.lower().strip()))
        )
        for name in raw_names
    ]


@pytest.mark.parametrize("form", names.NAME_FORMS)
def test_latin_table_and_non_latin_lookup_match_icu(spark, monkeypatch, form):
    code_points = [*range(0x500), *range(0x2000, 0x2030)]
    raw_names = [
        None,
        "",
        *(f"a{chr(code_point)}z {chr(code_point)}" for code_point in code_points),
        "Peñalta Nº ½",
    ]
    df = create_local_dataframe(spark, zip(raw_names), "name string")
    assert 400 < df.filter(names.is_latin("name")).count() < 500
    actual = collect_sorted_rows(
        with_normalized_names(df, form, key="name").withColumn("in_place", form("name"))
    )
    monkeypatch.setattr(names, "is_latin", F.isnull)
    icu_col = form(F.col("name"))
    assert actual == collect_sorted_rows(df.select("name", icu_col, icu_col))


@few_large_examples
@given(text_lists("aé~!" + SPACES, 6))
def test_trim_functions_strip_unicode_whitespace(spark, values):
    expected = [value.strip() for value in values] + [None]
    assert evaluate_column_function(spark, text.trimmed, [*values, None]) == expected
    assert (
        evaluate_column_function(spark, text.trim_if_needed, [*values, None])
        == expected
    )


def test_number_parsing_examples(spark):
    cases = {
        "011": (11.0, 11, 11.0, 11.0),
        "\xa03.0\t": (3.0, 3, 3.0, 30.0),
        "-1e3": (-1000.0, -1000, -1000.0, -1000.0),
        "+.5": (0.5, None, 0.5, 5.0),
        "12,5": (None, None, 12.5, 12.5),
        "1.234,5": (None, None, None, 1234.5),
        "9007199254740993": (2.0**53, 2**53 + 1, 2.0**53, 2.0**53),
        "9223372036854775808": (2.0**63, None, 2.0**63, 2.0**63),
        " 9223372036854775808": (2.0**63, None, 2.0**63, 2.0**63),
    }
    invalid_inputs = [
        "",
        "-",
        "..",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1e999",
        "1 2",
        "٣",
        "\x011",
        None,
    ]
    cases |= dict.fromkeys(invalid_inputs, (None,) * 4)
    parsers = (
        numbers.parse_number,
        numbers.parse_integer,
        numbers.parse_decimal_comma,
        numbers.parse_grouped_number,
    )
    results = zip(
        *(evaluate_column_function(spark, parser, cases) for parser in parsers)
    )
    assert dict(zip(cases, results)) == cases


@few_large_examples
@given(text_lists("0179.-+e \xa0", 6))
def test_parse_number_matches_python_float(spark, values):
    def parse_finite_float(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    assert evaluate_column_function(spark, numbers.parse_number, values) == list(
        map(parse_finite_float, values)
    )


def test_parse_integer_returns_null_on_overflow(spark):
    values = ["2147483647", "2147483648", "3e9"]
    as_int = evaluate_column_function(
        spark, lambda column: numbers.parse_integer(column, "int"), values
    )
    assert as_int == [2147483647, None, None]


def test_parse_integer_is_exact_beyond_double_precision(spark):
    cases = {
        " 9007199254740993": 2**53 + 1,
        "+9007199254740993.0": 2**53 + 1,
        "9007199254740993.5": None,
        "9223372036854775807 ": 2**63 - 1,
        "9223372036854775808 ": None,
        "-9.223372036854775808e18": -(2**63),
        "0e-999999999": 0,
        "0e99": 0,
        " -0.00E+400": 0,
        "00.5e1": 5,
        "100e-2": 1,
        "1e-30": None,
        "1e-999": None,
        "5.": 5,
    }
    assert evaluate_column_function(spark, numbers.parse_integer, cases) == list(
        cases.values()
    )


def test_finite_or_null_replaces_nan_and_infinity(spark):
    values = [-1.5, 1e308, math.inf, -math.inf, math.nan, None]
    assert (
        evaluate_column_function(spark, numbers.finite_or_null, values, "double")
        == [-1.5, 1e308] + [None] * 4
    )


def test_rounds_half_away_from_zero_despite_float_error(spark):
    values = [1.005, 1.0049999999999997, -1.005, 1.0049]
    rounded = evaluate_column_function(
        spark, lambda column: numbers.round_half_up(column, 2), values, "double"
    )
    assert rounded == [1.01, 1.01, -1.01, 1.0]


def test_zero_pad_does_not_truncate(spark):
    padded = evaluate_column_function(
        spark, lambda column: text.zero_pad(column, 3), [7, 1234, None], "bigint"
    )
    assert padded == ["007", "1234", None]


def test_first_token(spark):
    values = [" 61 _8_8", "61", "_8", " ", None]
    tokens = evaluate_column_function(
        spark, lambda column: text.first_token(column, "_"), values
    )
    assert tokens == ["61", "61", None, None, None]


def test_contains_any_matches_substrings_case_insensitively(spark):
    fuels = ["híbrido eléctrico", "NO RECONOCIDA", "gas", None]
    actual = evaluate_column_function(
        spark, lambda column: text.contains_any(column, ["ELÉCTRICO", "ECO"]), fuels
    )
    assert actual == [True, True, False, False]


def test_month_number_and_period_key(spark):
    labels = [" Enero ", "DICIEMBRE", "promedio", None]
    assert evaluate_column_function(spark, periods.month_number, labels) == [
        1,
        12,
        None,
        None,
    ]
    months = [2, 13, 2**31 - 1]
    keys = evaluate_column_function(
        spark, lambda column: periods.period_key(F.lit(2025), column), months, "int"
    )
    assert keys == [202502, 202513, None]


def test_weighted_means_differ_in_null_handling(spark):
    rows = [
        ("a", 10.0, 1.0),
        ("a", 20.0, 3.0),
        ("a", None, 4.0),
        ("b", 5.0, 0.0),
        ("c", 5.0, None),
    ]
    means_df = (
        create_local_dataframe(spark, rows, "zone string, value double, weight double")
        .groupBy("zone")
        .agg(
            F.try_divide(*aggregates.weighted_sums("value", "weight")),
            aggregates.zero_filled_mean("value", "weight"),
            aggregates.total("weight", where=F.col("value") > 15),
        )
    )
    assert sorted(means_df.collect()) == [
        ("a", 17.5, 8.75, 3),
        ("b", None, 0, 0),
        ("c", None, 0, 0),
    ]
