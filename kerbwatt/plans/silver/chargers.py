"""Public charging sites: match zones by name and parse power ratings from free text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.names import basic
from kerbwatt.functions.numbers import parse_integer
from kerbwatt.functions.text import SPACE, recode, replace_literal, trimmed
from kerbwatt.operators.columns import with_columns_no_pushdown
from kerbwatt.operators.joins import collapse_by_key, lookup
from kerbwatt.operators.reshape import explode_range
from kerbwatt.operators.screening import ValidationPipeline

SOURCE = "Ayuntamiento de Madrid"
ADDRESS_SUFFIX = "Madrid, Spain"

# Match ratings in a lowercased description: "2 equipos de 7.4 kw" (allowing typos) or just "50 kw".
_DIGITS = "[0-9](?<![0-9][0-9])[0-9]*+"
_RATING = rf"({_DIGITS}(?:\.[0-9]++)?){SPACE}*+kw"
_COUNTED_RATING = rf"({_DIGITS}){SPACE}*+equipos?n?{SPACE}*+(?:de{SPACE}*+)?{_RATING}"

# Fast chargers have an auxiliary AC socket of this power, which is not the unit's rating.
_AUXILIARY_KW = 22.0

# Size limit for a site's JSON array of unit ratings, since a task copies each row several times.
MAX_JSON_BYTES = 1 << 29

# Aggregates for a group of sites: site count, unit count, and total and peak power.
SUPPLY_AGGREGATES = {
    "num_puntos_recarga": "count(*)",
    "total_equipos_recarga": "sum(numero_equipos)",
    "potencia_total_kw": "sum(potencia_total_kw)",
    "potencia_max_kw": "max(potencia_max_kw)",
}

_TEXT_COLUMNS = (
    "operador",
    "distrito",
    "barrio",
    "ubicacion",
    "emplazamiento",
    "caracteristicas_equipo",
    "horario",
)
_PLACE_NAMES = ("distrito", "barrio")
_PLACE_KEYS = ("district_key", "zone_key")


def _with_unit_groups(sites: DataFrame) -> DataFrame:
    """Add ``numero_equipos``, unit groups (``banks``) and overflowing phrases (``absurd``).

    Each group has an offset (``before``), a unit count (``units``) and a rating (``kw``). Phrases
    with explicit counts take precedence, except those that would overflow the site's ``bigint``
    running total. If they yield no units, the site's unit count is paired with the highest rating.
    """

    def extract_all_sql(pattern: str, group: int) -> str:
        return f"regexp_extract_all(description, r'{pattern}', {group})"

    phrases = f"""zip_with(
        {extract_all_sql(_COUNTED_RATING, 1)}, {extract_all_sql(_COUNTED_RATING, 2)},
        (stated, kw) -> struct(stated, try_cast(stated AS bigint) AS units, double(kw) AS kw))"""
    running_totals = """aggregate(phrases, array(0L), (totals, phrase) -> array_append(totals,
        coalesce(try_add(element_at(totals, -1), phrase.units), element_at(totals, -1))))"""
    explicit_groups = """filter(transform(phrases, (phrase, place) -> struct(reached[place] AS before,
        reached[place + 1] - reached[place] AS units, phrase.kw AS kw)), bank -> bank.units > 0)"""
    max_rating = f"array_max(if(size(ratings) > 1, array_remove(ratings, {_AUXILIARY_KW}D), ratings))"
    inferred_groups = f"""filter(
        array(struct(0L AS before, coalesce(numero_equipos, 1) AS units, {max_rating} AS kw)),
        bank -> bank.units > 0 AND bank.kw IS NOT NULL)"""
    is_overflow = "phrase.units IS DISTINCT FROM reached[place + 1] - reached[place]"
    description = replace_literal(F.lower("caracteristicas_equipo"), ",", ".")
    return (
        sites.withColumns(
            {"description": description, "numero_equipos": parse_integer("no_equipos")}
        )
        .selectExpr(
            "*",
            f"{phrases} AS phrases",
            f"{extract_all_sql(_RATING, 1)}::array<double> AS ratings",
        )
        .selectExpr("*", f"{running_totals} AS reached")
        .selectExpr(
            "* EXCEPT (description, phrases, ratings, reached)",
            f"if(element_at(reached, -1) > 0, {explicit_groups}, {inferred_groups}) AS banks",
            f"filter(phrases, (phrase, place) -> {is_overflow}) AS absurd",
        )
    )


def _unit_ratings_json() -> Column:
    """Build a JSON array repeating each group's rating per unit; null above ``MAX_JSON_BYTES``."""
    rating = "btrim(to_json(array(bank.kw)), '[]')"
    json_size = f"aggregate(banks, 1D, (size, bank) -> size + bank.units * (length({rating}) + 1D))"
    repeated_ratings = f"transform(banks, bank -> repeat({rating} || ',', int(bank.units) - 1) || {rating})"
    return F.expr(
        f"if({json_size} <= {MAX_JSON_BYTES}, '[' || array_join({repeated_ratings}, ',') || ']', NULL)"
    )


def unit_powers(charging_sites: DataFrame) -> ValidationPipeline:
    """Return one row per charging unit, numbered from 1 within its site, with its power in kW.

    Phrases whose counts would overflow the ``bigint`` unit number are quarantined. The site's
    remaining units are still returned.
    """

    def select_overflow_phrases(sites: DataFrame) -> DataFrame:
        return sites.select("row_id", F.inline("absurd")).drop("units")

    def explode_units(sites: DataFrame) -> DataFrame:
        unit_groups = sites.select("row_id", F.inline_outer("banks"))
        units = explode_range(
            unit_groups, F.expr("before + 1"), F.expr("before + units"), "unit_no"
        )
        return units.selectExpr("row_id", "unit_no", "kw AS potencia_kw")

    sites = ValidationPipeline(
        _with_unit_groups(charging_sites).select("row_id", "banks", "absurd")
    ).shared()
    return sites.quarantine(
        "too many units to number", select_overflow_phrases
    ).transform(explode_units)


def zone_codes_by_name(zone_list: DataFrame) -> DataFrame:
    """Build a code lookup keyed by district and zone name. Ambiguous pairs get null codes."""
    zones = zone_list.select(
        basic("nomdis").alias("district_key"),
        basic("nombre").alias("zone_key"),
        parse_integer("coddis").alias("cod_dis"),
        parse_integer("cod_bar").alias("cod_bar"),
    )
    return collapse_by_key(zones, _PLACE_KEYS, "zones").drop("zones")


def codes_by_spelling(
    charging_sites: DataFrame, zone_codes: DataFrame, corrections: Mapping[str, str]
) -> DataFrame:
    """Look up codes per distinct district and zone name pair, so each is normalized only once."""
    raw_names = charging_sites.select(
        *(trimmed(name).alias(name) for name in _PLACE_NAMES)
    )
    join_keys = {key: basic(name) for key, name in zip(_PLACE_KEYS, _PLACE_NAMES)}
    keyed_names = with_columns_no_pushdown(raw_names.distinct(), join_keys)
    keyed_names = keyed_names.withColumn(
        "zone_key", F.coalesce(recode("zone_key", corrections), "zone_key")
    )
    return lookup(keyed_names, zone_codes, _PLACE_KEYS).drop(*_PLACE_KEYS)


def charger_dimension(
    charging_sites: DataFrame, zone_codes: DataFrame, corrections: Mapping[str, str]
) -> ValidationPipeline:
    """Build one dimension row per site. Sites without a unique zone match are kept with null codes.

    ``zone_codes`` comes from :func:`zone_codes_by_name`. The join uses names because the source's
    ``cod_bar`` is only the zone's number within its district. A site whose JSON array of ratings
    would exceed ``MAX_JSON_BYTES`` is reported, and keeps its total and peak power.
    """
    return join_site_codes(
        charging_sites, codes_by_spelling(charging_sites, zone_codes, corrections)
    )


def join_site_codes(
    charging_sites: DataFrame, code_lookup: DataFrame
) -> ValidationPipeline:
    """Build :func:`charger_dimension` from a precomputed :func:`codes_by_spelling` lookup."""
    total_kw = F.aggregate(
        "banks", F.lit(0.0), lambda acc, group: acc + group["units"] * group["kw"]
    )
    # Parse the text before the join, because shuffling by zone may skew the partitions.
    parsed_sites = (
        _with_unit_groups(charging_sites)
        .withColumns({name: trimmed(name) for name in _TEXT_COLUMNS})
        .withColumns(
            {
                "num_barrio": parse_integer("cod_bar"),
                "potencias_equipos_kw": _unit_ratings_json(),
                "potencia_total_kw": F.when(F.size("banks") > 0, total_kw),
                "potencia_max_kw": F.array_max("banks.kw"),
            }
        )
        .drop("cod_bar")
    )
    sites = lookup(parsed_sites, code_lookup, _PLACE_NAMES).selectExpr(
        "row_id",
        "id_punto",
        "operador",
        "distrito",
        "barrio",
        "cod_dis",
        "num_barrio",
        "cod_bar",
        "ubicacion",
        f"concat_ws(', ', ubicacion, distrito, '{ADDRESS_SUFFIX}') AS direccion_completa",
        "emplazamiento",
        "numero_equipos",
        "caracteristicas_equipo",
        "potencias_equipos_kw",
        "potencia_total_kw",
        "potencia_max_kw",
        "double(NULL) AS latitud",
        "double(NULL) AS longitud",
        "horario",
        f"'{SOURCE}' AS fuente",
    )
    return (
        ValidationPipeline(sites)
        .shared()
        .report("names fit no single zone", unmatched_places)
        .report(
            "too many units to list",
            lambda df: df.filter("potencias_equipos_kw IS NULL"),
        )
    )


def unmatched_places(chargers: DataFrame) -> DataFrame:
    """Count the sites without a zone code, grouped by district and zone name."""
    return chargers.filter("cod_bar IS NULL").groupBy("distrito", "barrio").count()
