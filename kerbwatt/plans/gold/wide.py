"""Wide fact table: all indicators per zone and month for one year.

Each source is first aggregated to one row per zone, with monthly values held in a map of at most
twelve entries. The sources are then combined in a single shuffle by zone, which cannot be skewed.
Only then is each zone exploded into twelve monthly rows, with no further shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.periods import period_key
from kerbwatt.operators.columns import alias_columns, union_by_name
from kerbwatt.operators.ordering import with_surrogate_ids
from kerbwatt.plans.gold import facts
from kerbwatt.plans.gold.facts import (
    DISTRICT,
    MONTH,
    ZONE,
    ZONE_NAMES,
    rename_to_star_keys,
)
from kerbwatt.plans.silver import layer as silver
from kerbwatt.plans.silver.chargers import SUPPLY_AGGREGATES

_MONTHS = 12


class MeasureSource(NamedTuple):
    """A silver table and its SQL measure expressions, which are aggregates unless ``monthly``."""

    table: str
    measures: Mapping[str, str]
    monthly: bool = False

    def per_zone(self, df: DataFrame, year: int) -> DataFrame:
        """Aggregate the source table to one row per zone."""
        df = rename_to_star_keys(df)
        measures = alias_columns(self.measures)
        if not self.monthly:
            return df.groupBy(ZONE).agg(*measures)
        month_map = F.map_from_entries(
            F.collect_list(F.struct(MONTH, F.struct(*measures)))
        )
        year_df = df.filter(f"{MONTH} BETWEEN {year}01 AND {year}{_MONTHS}")
        return year_df.groupBy(ZONE).agg(month_map.alias(self.table))

    def columns(self) -> list[str]:
        """Return SQL expressions that select one month's measures from a :meth:`per_zone` row."""
        prefix = f"try_element_at({self.table}, {MONTH})." if self.monthly else ""
        return [f"{prefix}{name} AS {name}" for name in self.measures]


def _aggregate_exprs(agg_func: str, *names: str) -> dict[str, str]:
    return {name: f"{agg_func}({name})" for name in names}


def get_measure_sources(measures: Collection[str] | None = None) -> list[MeasureSource]:
    """Return the measure sources in column order, optionally limited to ``measures``."""
    air_measures = {name: name for name in facts.NO2_MEANS} | {
        "dias_validos_no2": "dias_validos_total",
        "n_estaciones_no2": "n_estaciones",
    }
    dwelling_cols = ("viv_total", "viv_principal", "viv_alquiler", "viv_propiedad")
    age_cols = ("indice_envejecimiento", "indice_juventud", "indice_dependencia")
    vehicle_cols = (
        "total_vehiculos",
        "vehiculos_eco",
        "vehiculos_cero",
        "vehiculos_electricos",
    )
    all_sources = [
        MeasureSource(silver.AIR_QUALITY, air_measures, monthly=True),
        MeasureSource(
            silver.TRAFFIC,
            {name: name for name in facts.TRAFFIC_MEASURES},
            monthly=True,
        ),
        MeasureSource(
            silver.HOUSING,
            _aggregate_exprs("max", *dwelling_cols, *facts.TENURE_SHARES),
        ),
        MeasureSource(silver.DEMOGRAPHY, facts.demographic_means(age_cols)),
        MeasureSource(
            silver.FLEET,
            _aggregate_exprs("sum", *vehicle_cols)
            | _aggregate_exprs("avg", *facts.FLEET_SHARES),
        ),
        MeasureSource(silver.CHARGERS, SUPPLY_AGGREGATES),
    ]
    if measures is None:
        return all_sources
    return [
        source._replace(measures=selected)
        for source in all_sources
        if (
            selected := {
                name: sql for name, sql in source.measures.items() if name in measures
            }
        )
    ]


def zones(geography_df: DataFrame) -> DataFrame:
    """Select all zone codes and names."""
    return rename_to_star_keys(geography_df).select(ZONE, DISTRICT, *ZONE_NAMES)


def numbered(spine_df: DataFrame) -> DataFrame:
    """Assign per-zone ids for :func:`with_ids`, avoiding numbering twelve times as many rows."""
    return with_surrogate_ids(spine_df, [ZONE], "id_fact")


def zone_months(
    spine_df: DataFrame,
    aggregates: Sequence[tuple[MeasureSource, DataFrame]],
    year: int,
) -> DataFrame:
    """Return one row per zone in ``spine_df`` and month of ``year``. Missing measures are null."""
    joined_df = spine_df
    if aggregates:
        union_df = union_by_name(per_zone_df for _, per_zone_df in aggregates)
        agg_exprs = {
            name: f"any_value({name}, true)"
            for name in union_df.columns
            if name != ZONE
        }
        joined_df = spine_df.join(
            union_df.groupBy(ZONE).agg(*alias_columns(agg_exprs)).hint("merge"),
            ZONE,
            "left",
        )
    return (
        joined_df.selectExpr(
            "*", f"{year} AS anio", f"explode(sequence(1, {_MONTHS})) AS mes"
        )
        .withColumn(MONTH, period_key("anio", "mes"))
        .selectExpr(
            *(name for name in spine_df.columns if name not in ZONE_NAMES),
            MONTH,
            *ZONE_NAMES,
            "anio",
            "mes",
            *(column for source, _ in aggregates for column in source.columns()),
        )
    )


def with_ids(zone_months_df: DataFrame) -> DataFrame:
    """Derive surrogate keys from per-zone ids. The score is null; scores have their own fact."""
    return zone_months_df.withColumns(
        {
            "id_fact": F.expr(f"(id_fact - 1) * {_MONTHS} + mes"),
            "scoring_final_prioridad": F.lit(None).cast("double"),
        }
    )


def without_ids(wide_df: DataFrame, measures: Collection[str] | None) -> DataFrame:
    """Project a stored wide fact to the :func:`zone_months` schema for the given measures."""
    measure_cols = (
        name for source in get_measure_sources(measures) for name in source.measures
    )
    return wide_df.select(
        ZONE, DISTRICT, MONTH, *ZONE_NAMES, "anio", "mes", *measure_cols
    )
