"""Air quality: aggregate wide monthly rows of daily readings into NO2 per zone and month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import weighted_sums
from kerbwatt.functions.numbers import parse_decimal_comma, parse_integer
from kerbwatt.functions.periods import period_key, period_month, period_year
from kerbwatt.functions.text import array_of, first_token, trimmed
from kerbwatt.operators.columns import with_columns_no_pushdown
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.reshape import unpivot_series
from kerbwatt.operators.screening import ValidationPipeline
from kerbwatt.sources.raw import DAY_FLAGS, DAY_VALUES

# Monitoring network codes for the NO2 pollutant, a validated daily reading and an active station.
NO2 = 8
VALID_FLAG = "V"
ACTIVE_STATUS = "alta"

SITE = "id_estacion_site"
STATION_MONTH = (SITE, "estacion", "id_tiempo")
LOCATION_COLUMNS = ("cod_dis", "nombre_barrio", "nombre_distrito")


def _site_id() -> Column:
    return first_token("punto_muestreo", "_")


def _valid_value(text: Column, flag: Column) -> Column:
    # The exact match short-circuits, so nearly all cells skip the trim.
    return F.when(
        (flag == VALID_FLAG) | (trimmed(flag) == VALID_FLAG), parse_decimal_comma(text)
    )


def with_typed_keys(readings: DataFrame) -> DataFrame:
    """Add the site ID and parse station, pollutant, year and month; invalid values become null."""
    return with_columns_no_pushdown(
        readings,
        {
            SITE: _site_id(),
            "estacion": parse_integer("estacion"),
            **{name: parse_integer(name, "int") for name in ("magnitud", "ano", "mes")},
        },
    )


def filter_no2(readings: DataFrame) -> DataFrame:
    """Filter the raw readings to NO2. Apply this before unpivoting."""
    return readings.filter(parse_integer("magnitud", "int") == NO2)


def unpivot_valid_days(readings: DataFrame) -> DataFrame:
    """Unpivot the 31 value/flag pairs into one row per valid day, with ``dia`` and ``valor``.

    A day needs only a valid flag and a parseable value; it is not checked against the calendar.
    """
    days = unpivot_series(readings, {"valor": DAY_VALUES, "flag": DAY_FLAGS}, "dia")
    value = _valid_value(F.col("valor"), F.col("flag"))
    return (
        with_columns_no_pushdown(days, {"valor": value})
        .filter("valor IS NOT NULL")
        .drop("flag")
    )


def valid_values() -> Column:
    """Return an array of the valid daily values in a raw row."""
    return F.array_compact(
        F.zip_with(array_of(DAY_VALUES), array_of(DAY_FLAGS), _valid_value)
    )


def row_totals(readings: DataFrame) -> DataFrame:
    """Replace the day columns with the count and sum of each row's valid values."""
    valid_count = F.size("valid")
    valid_sum = F.aggregate("valid", F.lit(0.0), lambda acc, value: acc + value)
    return (
        readings.withColumn("valid", valid_values())
        .withColumns(
            {
                "dias_validos": valid_count.cast("bigint"),
                "suma_valores": F.when(valid_count > 0, valid_sum),
            }
        )
        .drop("valid", *DAY_VALUES, *DAY_FLAGS)
    )


def daily_readings(readings: DataFrame) -> DataFrame:
    """Return one row per valid day of each raw row, for all pollutants and years."""
    return unpivot_valid_days(with_typed_keys(readings)).select(
        "line_no", SITE, "estacion", "magnitud", "ano", "mes", "dia", "valor"
    )


def station_month_no2(readings: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute mean NO2 and the valid day count per station and month, without deduplicating rows."""
    monthly_readings = (
        with_typed_keys(
            filter_no2(readings).filter(parse_integer("ano", "int").isin(*years))
        )
        .withColumn("id_tiempo", period_key("ano", "mes"))
        .dropna(subset=list(STATION_MONTH))
    )
    return (
        unpivot_valid_days(monthly_readings)
        .groupBy(*STATION_MONTH)
        .agg(
            F.avg("valor").alias("no2_media_mes"),
            F.count("valor").alias("dias_validos"),
        )
    )


def station_sites(readings: DataFrame) -> DataFrame:
    """Return the (station, site ID) pairs in the readings. A pair repeats if its raw values vary."""
    raw_pairs = readings.select("estacion", "punto_muestreo").distinct()
    parsed_pairs = with_columns_no_pushdown(
        raw_pairs, {"estacion": parse_integer("estacion"), SITE: _site_id()}
    )
    return parsed_pairs.select("estacion", SITE).dropna()


def filter_active(stations: DataFrame) -> DataFrame:
    """Filter the station sheet to rows marked as active."""
    return stations.filter(F.lower(trimmed("situacion")) == ACTIVE_STATUS)


def station_columns(run_date: date) -> list[Column]:
    """Return the typed station sheet columns. A null extraction date defaults to the run date."""
    return [
        parse_integer("estacion").alias("estacion"),
        F.col("nombre_estacion"),
        parse_decimal_comma("lat").alias("lat"),
        parse_decimal_comma("lon").alias("lon"),
        parse_integer("cod_dis").alias("cod_dis"),
        parse_integer("cod_bar").alias("cod_bar"),
        F.col("nombre_barrio"),
        F.col("nombre_distrito"),
        F.coalesce("fecha_extraccion", F.lit(run_date.isoformat())).alias(
            "fecha_extraccion"
        ),
    ]


def match_stations(
    stations: DataFrame, readings: DataFrame, run_date: date
) -> DataFrame:
    """Join each distinct active station to a site ID from its readings, or null if it has none.

    ``single_site`` indicates whether the station has exactly one site ID.
    """
    site_lookup = (
        station_sites(readings)
        .groupBy("estacion")
        .agg(F.min(SITE).alias(SITE), (F.min(SITE) == F.max(SITE)).alias("single_site"))
    )
    active = filter_active(stations).select(*station_columns(run_date)).distinct()
    return lookup(active, site_lookup, ["estacion"])


def active_stations(
    stations: DataFrame, readings: DataFrame, run_date: date
) -> ValidationPipeline:
    """Return the active stations that map one-to-one to a site ID."""
    return (
        ValidationPipeline(match_stations(stations, readings, run_date))
        .shared()
        .require(
            {
                "station has no site id": F.isnotnull(SITE),
                "station has several site ids": F.col("single_site"),
            }
        )
        .transform(lambda df: df.drop("single_site"))
        .require_unique([SITE], "site id belongs to several active stations")
    )


def station_locations(active: DataFrame) -> DataFrame:
    """Select the zone and district codes and names per active site, dropping rows with nulls."""
    return active.select(SITE, "cod_bar", *LOCATION_COLUMNS).dropna()


def zone_measures() -> list[Column]:
    """Return the zone aggregates: simple and day-weighted NO2 means, and day and station counts."""
    weighted_mean = F.try_divide(*weighted_sums("no2_media_mes", "dias_validos"))
    return [
        F.avg("no2_media_mes").alias("no2_media_mes_barrio"),
        weighted_mean.alias("no2_media_mes_barrio_weighted"),
        F.sum("dias_validos").alias("dias_validos_total"),
        F.count_distinct(SITE).alias("n_estaciones"),
    ]


def no2_by_zone(
    active: DataFrame, station_months: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate the monthly NO2 of active stations by zone and month."""
    location_aggregates = (F.min(name).alias(name) for name in LOCATION_COLUMNS)
    return (
        lookup(station_months, station_locations(active), [SITE], "inner")
        .groupBy("cod_bar", "id_tiempo")
        .agg(*location_aggregates, *zone_measures())
        .select(
            "cod_bar",
            *LOCATION_COLUMNS,
            "id_tiempo",
            "no2_media_mes_barrio",
            "dias_validos_total",
            "n_estaciones",
            "no2_media_mes_barrio_weighted",
            period_year("id_tiempo").alias("ano"),
            period_month("id_tiempo").alias("mes"),
            F.lit(run_date).alias("fecha_carga"),
        )
    )
