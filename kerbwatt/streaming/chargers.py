"""Streaming job for charging-site updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.columns import alias_columns, union_by_name
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.ordering import keep_first
from kerbwatt.plans.jobs.increments import SiteStore
from kerbwatt.plans.silver.chargers import (
    SUPPLY_AGGREGATES,
    charger_dimension,
    zone_codes_by_name,
)
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.runtime import materialize
from kerbwatt.sources.deliveries import KeyedTable
from kerbwatt.streaming.feed import Feed

_SUPPLY_SCHEMA = (
    "cod_bar bigint, num_puntos_recarga bigint, total_equipos_recarga bigint, "
    "potencia_total_kw double, potencia_max_kw double"
)
_MEMBERSHIP_SCHEMA = (
    "cod_bar bigint, id_punto bigint, present boolean, numero_equipos bigint, "
    "potencia_total_kw double, potencia_max_kw double"
)
_MEMBERSHIP_KEYS = ("cod_bar", "id_punto")


class ChargerSupplyFeed(Feed):
    """Maintains installed charging supply per zone as sites are added, updated or relocated.

    Sites are stored both by ID and by zone, so a micro-batch reads only its own sites and those in
    the zones that they enter or leave.
    """

    raw_table = "charging_sites"

    def __init__(self, silver: Silver, location: str) -> None:
        super().__init__(silver, location)
        self.zone_codes = materialize(zone_codes_by_name(silver.raw["zone_list"]))
        self.site_store = SiteStore(self.spark, location)
        self.members = KeyedTable(
            self.spark,
            f"{location}/zone_members",
            _MEMBERSHIP_SCHEMA,
            _MEMBERSHIP_KEYS,
            found_by=["cod_bar"],
        )
        self.supply = KeyedTable(
            self.spark, f"{location}/supply", _SUPPLY_SCHEMA, ["cod_bar"]
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        sites = self.site_store.sites
        if batch_id in sites.deliveries():
            return
        cleaned = charger_dimension(
            batch_df, self.zone_codes, self.settings.zone_name_corrections
        )
        updated_sites_df = materialize(self.site_store.changes(batch_id, cleaned.rows))
        # Upsert the sites last so that a replayed batch still sees their previous zones.
        changes_df = materialize(
            _compute_membership_changes(
                sites.read(keys_of=updated_sites_df), updated_sites_df
            )
        )
        self.members.upsert(batch_id, changes_df)
        self.supply.upsert(
            batch_id,
            _recompute_zone_supply(self.members.read(keys_of=changes_df), changes_df),
        )
        sites.upsert(batch_id, updated_sites_df)

    def current(self) -> DataFrame:
        return self.supply.read().filter("num_puntos_recarga IS NOT NULL")


def _compute_membership_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Flag each changed site as ``present`` in its zone, with a tombstone for any zone it left."""
    flagged_dfs = [
        old_df.withColumn("present", F.lit(False)),
        new_df.withColumn("present", F.lit(True)),
    ]
    return keep_first(union_by_name(flagged_dfs), _MEMBERSHIP_KEYS, [F.desc("present")])


def _recompute_zone_supply(members_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Recompute supply for each affected zone. Zones with no remaining sites get null aggregates."""
    supply_df = (
        members_df.filter("present")
        .groupBy("cod_bar")
        .agg(*alias_columns(SUPPLY_AGGREGATES))
    )
    return lookup(
        changes_df.select("cod_bar").distinct(),
        supply_df,
        ["cod_bar"],
        match_nulls=True,
    )
