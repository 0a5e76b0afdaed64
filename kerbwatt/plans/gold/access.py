"""Key lookups on the stored fact tables, using bucket, partition and page pruning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.columns import alias_columns, union_by_name
from kerbwatt.plans.gold import star
from kerbwatt.plans.gold.facts import MONTH, ZONE, rename_to_star_keys
from kerbwatt.plans.gold.scoring import SCORE, SCORE_WITH_NO2
from kerbwatt.runtime import run_concurrently, memoize
from kerbwatt.sources.warehouse import Warehouse

# Columns of a zone-month row: measures from the monthly facts, and aggregates of the other tables.
_MONTHLY_MEASURES = {
    star.SCORES: (SCORE, SCORE_WITH_NO2),
    star.AIR_QUALITY: ("no2_media_mes_barrio",),
    star.TRAFFIC: ("trafico_medio_laborable",),
}
_ZONE_AGGREGATES = {
    star.DEMOGRAPHY: {"renta_media_hogar": "avg(renta_media_hogar)"},
    star.CHARGERS: {
        "num_puntos_recarga": "count(*)",
        "potencia_total_kw": "sum(potencia_total_kw)",
    },
}
_FLEET_MEASURE = "vehiculos_eco_cero"


class StoredFacts:
    """Reader for the star schema of a single warehouse release."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self._tables = {
            table: memoize(partial(warehouse.by_name, table.name))
            for table in star.TABLES
        }

    def row(self, table_name: str, primary_key: int) -> DataFrame:
        """Look up a fact or dimension row by primary key. The result is empty if none matches."""
        tables = {table.name: table for table in star.TABLES}
        if table_name not in tables:
            raise ValueError(
                f"the star has no table {table_name}, only {sorted(tables)}"
            )
        table = tables[table_name]
        return self._tables[table]().filter(F.col(table.primary_key) == primary_key)

    def _narrowed(
        self, table: star.StarTable, zone: int | None, month: int | None
    ) -> DataFrame:
        df = rename_to_star_keys(self._tables[table]())
        if zone is not None:
            df = df.filter(F.col(ZONE) == zone)
        if month is not None and table in _MONTHLY_MEASURES:
            df = df.filter(F.col(MONTH) == month)
        elif month is not None and table == star.FLEET_HISTORY:
            df = df.filter(f"anio = {month:d} div 100")
        return df

    def zone_months(
        self, zone: int | None = None, month: int | None = None
    ) -> DataFrame:
        """Join the facts at zone-month grain, optionally filtered by zone and ``yyyymm`` month.

        Returns one row per zone and month in the score, NO2 or traffic facts, even if its keys are
        missing from the dimensions. Missing measures are null. Each fact is aggregated before the
        join, so duplicate rows contribute to the aggregates without causing fan-out.
        """
        required_tables = (
            *_MONTHLY_MEASURES,
            *_ZONE_AGGREGATES,
            star.FLEET_HISTORY,
            star.GEOGRAPHY,
        )
        reads = [
            partial(self._narrowed, table, zone, month) for table in required_tables
        ]
        tables = dict(zip(required_tables, run_concurrently(self.spark, reads)))

        measures = [name for names in _MONTHLY_MEASURES.values() for name in names]
        monthly_facts = (
            tables[table].select(ZONE, MONTH, *names)
            for table, names in _MONTHLY_MEASURES.items()
        )
        measure_aggs = alias_columns({name: f"max({name})" for name in measures})
        df = union_by_name(monthly_facts).groupBy(ZONE, MONTH).agg(*measure_aggs)

        fleet_by_year = (
            tables[star.FLEET_HISTORY].filter("anio IS NOT NULL").groupBy(ZONE, "anio")
        )
        tables[star.FLEET_HISTORY] = fleet_by_year.agg(
            F.sum(_FLEET_MEASURE).alias("fleet")
        )
        zone_aggs = _ZONE_AGGREGATES | {
            star.FLEET_HISTORY: {
                "fleets": "map_from_entries(collect_list(struct(anio, fleet)))"
            },
            star.GEOGRAPHY: {"nombre_barrio": "min(nombre_barrio)"},
        }
        for table, aggregates in zone_aggs.items():
            df = df.join(
                tables[table].groupBy(ZONE).agg(*alias_columns(aggregates)),
                ZONE,
                "left",
            )
        return df.selectExpr(
            ZONE,
            MONTH,
            "nombre_barrio",
            *measures,
            *(name for aggregates in _ZONE_AGGREGATES.values() for name in aggregates),
            f"try_element_at(fleets, int({MONTH} div 100)) AS {_FLEET_MEASURE}",
        )
