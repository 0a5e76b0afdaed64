"""Query plans for the gold tables and views, built on stored or computed silver tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.plans.gold import facts, scoring, wide
from kerbwatt.plans.gold.forecast import fleet_forecast, yearly_fleet
from kerbwatt.plans.gold.payback import payback_sql
from kerbwatt.plans.silver import layer as silver
from kerbwatt.runtime import run_concurrently, materialize, memoize
from kerbwatt.settings import DEFAULTS, Economics, Settings


class Tables(Protocol):
    """Lookup of silver tables by name: a ``Silver`` over raw data, a ``Warehouse`` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Gold:
    """Builds the facts, scores, forecast and payback model, computing shared inputs once.

    Scoring does not read air quality data by default; use :attr:`with_no2` to include it. On a
    loaded warehouse, scores and forecasts are computed from stored facts with the given settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        settings: Settings = DEFAULTS,
        criteria: Sequence[scoring.Criterion] = scoring.CRITERIA,
    ) -> None:
        self.spark = spark
        self.silver = tables
        self.settings = settings
        self.criteria = criteria
        self.zones = memoize(self._zones)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Gold:
        """Create a gold layer from a directory of raw tables or a loaded warehouse."""
        return cls(spark, silver.Silver(spark, data_dir, settings), settings)

    @cached_property
    def with_no2(self) -> Gold:
        """A copy of this layer that adds NO2 to the scorecard and also computes the NO2 score."""
        return Gold(self.spark, self.silver, self.settings, scoring.ALL_CRITERIA)

    def _zones(self) -> DataFrame:
        """Return all zone codes and names, checkpointed unless they are already stored."""
        zones_df = wide.zones(self.silver[silver.GEOGRAPHY])
        is_raw = isinstance(self.silver, silver.Silver) and not self.silver.is_warehouse
        return materialize(zones_df) if is_raw else zones_df

    def _has_stored(self, table_name: str) -> bool:
        return isinstance(self.silver, silver.Silver) and self.silver.has_stored(
            table_name
        )

    def _join_sources(
        self, build_spine: Callable[[], DataFrame], measures: Collection[str] | None
    ) -> DataFrame:
        """Aggregate the sources concurrently, truncating their long lineage before the join."""
        year = self.settings.year
        sources = wide.get_measure_sources(measures)

        def aggregate_source(source: wide.MeasureSource) -> DataFrame:
            return materialize(source.per_zone(self.silver[source.table], year))

        tasks = [
            build_spine,
            *(partial(aggregate_source, source) for source in sources),
        ]
        zones_df, *aggregated_dfs = run_concurrently(self.spark, tasks)
        return wide.zone_months(zones_df, list(zip(sources, aggregated_dfs)), year)

    def zone_months(self, measures: Collection[str] | None = None) -> DataFrame:
        """Return the wide fact without surrogate keys, reading only the sources of ``measures``."""
        if self._has_stored(facts.WIDE_TABLE):
            stored_df = self.silver[facts.WIDE_TABLE].filter(
                F.col("anio") == self.settings.year
            )
            if not stored_df.isEmpty():
                return wide.without_ids(stored_df, measures)
        return self._join_sources(self.zones, measures)

    def wide_fact(self, measures: Collection[str] | None = None) -> DataFrame:
        """Build the zone-month fact for the scoring year, optionally limited to ``measures``."""
        return wide.with_ids(
            self._join_sources(lambda: wide.numbered(self.zones()), measures)
        )

    def charger_fact(self) -> facts.Fact:
        """Build the charging site fact."""
        return facts.charger_fact(self.silver[silver.CHARGERS])

    def demography_fact(self) -> facts.Fact:
        """Build the per-zone fact of income, age structure and housing tenure."""
        tasks = [
            lambda: self.silver[silver.DEMOGRAPHY],
            lambda: self.silver[silver.HOUSING],
        ]
        return facts.demography_fact(*run_concurrently(self.spark, tasks))

    def mapped_fleet_history(self) -> DataFrame:
        """Return the fleet history fact without surrogate keys."""
        tasks = [lambda: self.silver[silver.FLEET_HISTORY], self.zones]
        return facts.mapped_fleet_history(*run_concurrently(self.spark, tasks))

    def fleet_history_fact(self) -> facts.Fact:
        """Build the fleet fact per mapped zone and year."""
        return facts.fleet_history_fact(self.mapped_fleet_history())

    def air_quality_fact(self) -> facts.Fact:
        """Build the NO2 fact per zone and month."""
        return facts.air_quality_fact(self.silver[silver.AIR_QUALITY])

    def traffic_fact(self) -> facts.Fact:
        """Build the traffic fact per zone and month."""
        return facts.traffic_fact(self.silver[silver.TRAFFIC])

    @cached_property
    def yearly_fleet(self) -> DataFrame:
        """Total and low-emission vehicle counts per mapped zone and year."""
        is_stored = self._has_stored(facts.FLEET_HISTORY_TABLE)
        history_df = (
            self.silver[facts.FLEET_HISTORY_TABLE]
            if is_stored
            else self.mapped_fleet_history()
        )
        return materialize(yearly_fleet(history_df))

    def forecast(self) -> DataFrame:
        """Forecast the low-emission fleet per zone for each year up to the horizon."""
        return fleet_forecast(self.yearly_fleet, self.settings)

    @cached_property
    def scored_months(self) -> DataFrame:
        """Scoring inputs, scaled criteria and scores per zone and month."""
        unused_inputs = () if scoring.NO2 in self.criteria else (scoring.NO2.value,)
        months_df = self.zone_months(
            [name for name in scoring.INPUTS if name not in unused_inputs]
        )
        return scoring.with_scores(
            materialize(months_df), self.settings.weights, self.criteria
        )

    @cached_property
    def scorecard(self) -> DataFrame:
        """Each zone's yearly score and its underlying indicators."""
        query = scoring.scorecard_sql("{months}", self.criteria)
        return materialize(self.spark.sql(query, months=self.scored_months))

    def payback_under(self, scenarios: Sequence[Economics]) -> DataFrame:
        """Compute charger count, investment, margin and payback period per zone and scenario."""
        if isinstance(self.silver, silver.Silver):
            self.silver.expect([silver.FLEET, silver.FLEET_HISTORY])
        scorecard_df, forecast_df = run_concurrently(
            self.spark, [lambda: self.scorecard, self.forecast]
        )
        query = payback_sql(
            "{scorecard}", "{forecast}", self.settings.horizon_year, scenarios
        )
        return self.spark.sql(query, scorecard=scorecard_df, forecast=forecast_df)

    @cached_property
    def payback(self) -> DataFrame:
        """The result of :meth:`payback_under` for ``settings.economics``."""
        return self.payback_under([self.settings.economics])
