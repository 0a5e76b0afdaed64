"""Star schema tables and keys, and the job that writes, validates and publishes them.

All facts are bucketed identically by zone, so joins and aggregations on zone need no shuffle and a
single-zone lookup reads one bucket. Facts with a period column are partitioned by it, and rows are
sorted by surrogate key within each file.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import total
from kerbwatt.operators.keys import (
    ForeignKey,
    UniqueKey,
    find_contiguous_keys,
    is_contiguous_sequence,
    find_key_violations,
)
from kerbwatt.plans.gold.facts import FLEET_HISTORY_TABLE, MONTH, WIDE_TABLE, ZONE
from kerbwatt.plans.gold.forecast import fleet_forecast, yearly_fleet
from kerbwatt.plans.gold.layer import Gold
from kerbwatt.plans.gold.payback import payback_sql, ranked_sql
from kerbwatt.plans.gold.scoring import SCORE, score_fact, scorecard_sql
from kerbwatt.plans.silver import layer as silver
from kerbwatt.runtime import run_concurrently, materialize, memoize
from kerbwatt.settings import Settings
from kerbwatt.sources.layout import Layout
from kerbwatt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StarTable(NamedTuple):
    """A fact or dimension table in the star schema.

    Attributes:
        name: Table name in the warehouse.
        query: Name of the query that builds the table, also used to identify it in audits.
        primary_key: Primary key column.
        links: Foreign key columns that reference a dimension.
        grain: Columns expected to be unique together. Uniqueness is not enforced.
    """

    name: str
    query: str
    primary_key: str
    links: tuple[str, ...] = ()
    grain: tuple[str, ...] = ()

    def layout(self, buckets: int) -> Layout:
        """Return the fact's storage layout. Only the charging site fact can be skewed by zone."""
        partition_cols = [
            name for name in (MONTH, "anio") if name in self.links + self.grain
        ]
        return Layout(
            partition_cols, [self.primary_key], ZONE, buckets, skewed=self == CHARGERS
        )


GEOGRAPHY = StarTable(silver.GEOGRAPHY, "dim_geography", "cod_bar")
CALENDAR = StarTable(silver.CALENDAR, "dim_calendar", "id_tiempo")
WIDE = StarTable(WIDE_TABLE, "fact_zone_month", "id_fact", (ZONE, MONTH))
SCORES = StarTable("fact_scoring", "fact_scores", "id_fact", (ZONE, MONTH))
AIR_QUALITY = StarTable(
    "fact_calidad_aire", "fact_air_quality", "id_fact_aire", (ZONE, MONTH)
)
TRAFFIC = StarTable("fact_trafico", "fact_traffic", "id_fact_trafico", (ZONE, MONTH))
CHARGERS = StarTable(
    "fact_puntos_recarga",
    "fact_chargers",
    "id_fact_recarga",
    (ZONE,),
    grain=("id_punto",),
)
DEMOGRAPHY = StarTable(
    "fact_demografia", "fact_demography", "id_fact_dem", (ZONE,), grain=(ZONE,)
)
FLEET_HISTORY = StarTable(
    FLEET_HISTORY_TABLE,
    "fact_fleet_history",
    "id_fact_veh_hist",
    (ZONE,),
    (ZONE, "anio"),
)
TABLES = (
    GEOGRAPHY,
    CALENDAR,
    WIDE,
    SCORES,
    AIR_QUALITY,
    TRAFFIC,
    CHARGERS,
    DEMOGRAPHY,
    FLEET_HISTORY,
)

FORECAST = "fact_prediccion_vehiculos"
STORED_NAMES = (*(table.name for table in TABLES), FORECAST)
SCORECARD_VIEW = "v_scoring_barrio"
PAYBACK_VIEW = "v_modelo_economico"
VIEWS = (SCORECARD_VIEW, PAYBACK_VIEW)
VIOLATIONS_TABLE = "key_violations"

# Metric collected while writing a fact: 1 if its surrogate keys are the contiguous sequence 1..N.
NUMBERED = "numbered"

DIMENSION_BY_FOREIGN_KEY = {ZONE: GEOGRAPHY, MONTH: CALENDAR}

# Targets about 100 MB per bucket file in each monthly partition of the wide fact.
ZONES_PER_BUCKET = 500_000
MIN_BUCKETS = 4

_FACT_BUILDERS = {
    CHARGERS: Gold.charger_fact,
    DEMOGRAPHY: Gold.demography_fact,
    FLEET_HISTORY: Gold.fleet_history_fact,
    AIR_QUALITY: Gold.air_quality_fact,
    TRAFFIC: Gold.traffic_fact,
}


def unique_keys(tables: Collection[StarTable]) -> list[UniqueKey]:
    """Return the primary keys and declared grains of the tables."""
    primary_keys = [
        UniqueKey(table.query, "primary", (table.primary_key,)) for table in tables
    ]
    return primary_keys + [
        UniqueKey(table.query, "grain", table.grain) for table in tables if table.grain
    ]


def surrogate_keys(tables: Collection[StarTable]) -> list[UniqueKey]:
    """Return the primary keys of the fact tables in ``tables``."""
    return [
        UniqueKey(table.query, "primary", (table.primary_key,))
        for table in tables
        if table.links
    ]


def foreign_keys(tables: Collection[StarTable]) -> list[ForeignKey]:
    """Return the tables' foreign keys to the zone and month dimensions."""
    return [
        ForeignKey(
            table.query,
            fk,
            DIMENSION_BY_FOREIGN_KEY[fk].query,
            DIMENSION_BY_FOREIGN_KEY[fk].primary_key,
        )
        for table in tables
        for fk in table.links
    ]


def key_by_query_name(tables: Mapping[StarTable, DataFrame]) -> dict[str, DataFrame]:
    """Index the DataFrames by query name, which is how key constraints refer to them."""
    return {table.query: df for table, df in tables.items()}


def find_violations(
    tables: Mapping[StarTable, DataFrame],
    verified_keys: Collection[UniqueKey] | None = None,
) -> DataFrame:
    """Return all key violations in ``tables``, which must include the referenced dimensions.

    Skips ``verified_keys``, which defaults to the surrogate keys that a scan finds contiguous.
    """
    if verified_keys is None:
        verified_keys = find_contiguous_keys(
            key_by_query_name(tables), surrogate_keys(tables)
        )
    unverified_keys = [key for key in unique_keys(tables) if key not in verified_keys]
    return find_key_violations(
        key_by_query_name(tables), unverified_keys, foreign_keys(tables)
    )


def _dimension_keys(gold: Gold, dimension: StarTable) -> DataFrame:
    if dimension == GEOGRAPHY:
        return gold.zones().select(F.col(ZONE).alias(dimension.primary_key))
    return gold.silver[dimension.name].select(dimension.primary_key)


def key_columns(
    silver_layer: silver.Silver, ids: bool = True
) -> dict[StarTable, DataFrame]:
    """Return the tables to audit: stored warehouse tables, or key columns built from raw data.

    If ``ids`` is false, facts built from raw data have foreign keys but no surrogate keys.
    """
    if silver_layer.is_warehouse:
        return {table: silver_layer[table.name] for table in TABLES}
    gold = Gold(silver_layer.spark, silver_layer, silver_layer.settings)

    def build_fact_keys(table: StarTable) -> DataFrame:
        fact = _FACT_BUILDERS[table](gold)
        if ids:
            return fact.numbered(list(dict.fromkeys(table.links + table.grain)))
        return materialize(fact.rows.select(*table.links))

    tasks = {
        **{
            table: partial(_dimension_keys, gold, table)
            for table in DIMENSION_BY_FOREIGN_KEY.values()
        },
        WIDE: partial(gold.wide_fact if ids else gold.zone_months, measures=()),
        **{table: partial(build_fact_keys, table) for table in _FACT_BUILDERS},
    }
    tables = dict(zip(tasks, run_concurrently(silver_layer.spark, tasks.values())))
    # Scoring only adds columns to the wide fact, so both tables have the same keys.
    return tables | {SCORES: tables[WIDE]}


def zone_bucket_count(num_zones: int) -> int:
    """Return the fact bucket count: a power of two, so it rarely changes as zones are added."""
    return max(MIN_BUCKETS, 1 << (num_zones // ZONES_PER_BUCKET).bit_length())


class _FactLoader:
    """Writes facts to a draft release. Each fact is built and written once, on first access."""

    def __init__(self, gold: Gold, draft: Warehouse) -> None:
        self.gold = gold
        self.draft = draft
        self.buckets = memoize(lambda: zone_bucket_count(gold.zones().count()))
        self.stored = {table: memoize(partial(self._store, table)) for table in TABLES}

    def _rows(self, table: StarTable) -> DataFrame:
        if table == SCORES:
            return score_fact(self.stored[WIDE](), self.gold.settings.weights)
        return (
            self.gold.wide_fact()
            if table == WIDE
            else _FACT_BUILDERS[table](self.gold).numbered()
        )

    def _store(self, table: StarTable) -> DataFrame:
        if table in DIMENSION_BY_FOREIGN_KEY.values():
            return _dimension_keys(self.gold, table)
        fact_df, buckets = run_concurrently(
            self.gold.spark, [partial(self._rows, table), self.buckets]
        )
        metrics = {NUMBERED: is_contiguous_sequence(table.primary_key).cast("int")}
        stored_df = self.draft.replace(
            table.name, fact_df, table.layout(buckets), metrics
        )
        self.draft.refuse_loss(table.name, self.gold.settings.max_loss)
        return stored_df

    def store(self, tables: Collection[StarTable]) -> dict[StarTable, DataFrame]:
        """Write the facts and return the stored tables. For dimensions, return only the keys."""
        return dict(
            zip(tables, run_concurrently(self.gold.spark, map(self.stored.get, tables)))
        )

    def store_views(self) -> None:
        """Write the forecast, then create the views once their underlying facts are written."""
        forecast_df = fleet_forecast(
            yearly_fleet(self.stored[FLEET_HISTORY]()), self.gold.settings
        )
        self.draft.replace(
            FORECAST, forecast_df, Layout((), [ZONE], ZONE, self.buckets())
        )
        self.stored[SCORES]()
        publish_views(self.draft, self.gold.settings)


def verify_keys(
    warehouse: Warehouse,
    tables: Mapping[StarTable, DataFrame],
    output_table: str = VIOLATIONS_TABLE,
) -> None:
    """Find key violations in newly written tables, write them to ``output_table`` and log them.

    Surrogate keys verified as 1..N during the write are not rescanned. No rows are dropped.
    """
    contiguous_facts = [
        table
        for table in tables
        if table.links and warehouse.figures(table.name)[NUMBERED]
    ]
    key_names = [
        f"{table}.{key}"
        for table, key, *_ in unique_keys(tables) + foreign_keys(tables)
    ]
    key_expr = "concat(table_name, '.', key_name)"
    metrics = {
        key_name: total("row_count", where=F.expr(f"{key_expr} = '{key_name}'"))
        for key_name in key_names
    }
    warehouse.replace(
        output_table,
        find_violations(tables, surrogate_keys(contiguous_facts)),
        measures=metrics,
    )
    for key_name in key_names:
        if row_count := warehouse.figures(output_table)[key_name]:
            log.warning(
                "%d rows break key %s, see %s", row_count, key_name, output_table
            )


def store_fact(gold: Gold, warehouse: Warehouse, table: StarTable) -> DataFrame:
    """Overwrite a single fact, verify its keys and return the stored table.

    Writing the scores also overwrites the wide fact, because they share its surrogate keys.
    """
    with warehouse.release() as draft:
        tables = _FactLoader(gold, draft).store(
            [table, *map(DIMENSION_BY_FOREIGN_KEY.get, table.links)]
        )
        verify_keys(draft, tables, f"{VIOLATIONS_TABLE}_{table.name}")
    return tables[table]


def publish_views(warehouse: Warehouse, settings: Settings) -> None:
    """Create or replace the scorecard and payback views over the stored facts."""
    # Compare months by subtraction: Spark uses a bucketed join only if zone is the sole join key.
    scored_months = f"""(
        SELECT wide.* EXCEPT ({SCORE}), scores.{SCORE}
        FROM {{{WIDE.name}}} AS wide JOIN {{{SCORES.name}}} AS scores
        ON scores.{ZONE} = wide.{ZONE} AND scores.{MONTH} - wide.{MONTH} = 0
    )"""
    scorecard_ref = f"{{{SCORECARD_VIEW}}}"
    forecast_ref = f"{{{FORECAST}}}"
    payback_query = payback_sql(
        scorecard_ref, forecast_ref, settings.horizon_year, [settings.economics]
    )
    with warehouse.release() as draft:
        draft.publish_view(SCORECARD_VIEW, scorecard_sql(scored_months))
        draft.publish_view(PAYBACK_VIEW, ranked_sql(f"({payback_query})"))


def store_star(gold: Gold, warehouse: Warehouse) -> None:
    """Replace all facts, the forecast and both views in one release, after verifying the keys."""
    with warehouse.release() as draft:
        loader = _FactLoader(gold, draft)
        run_concurrently(
            gold.spark,
            [loader.store_views, lambda: verify_keys(draft, loader.store(TABLES))],
        )
