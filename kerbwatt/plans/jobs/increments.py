"""Incremental loads that update stored tables without reprocessing existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.ordering import keep_first
from kerbwatt.operators.screening import FINDINGS_SCHEMA, ValidationPipeline
from kerbwatt.plans.silver import fleet
from kerbwatt.plans.silver.fleet import HISTORY_COLUMNS, HISTORY_COUNTS, ZONE_YEAR
from kerbwatt.runtime import run_concurrently, materialize, new_scratch_path
from kerbwatt.settings import DEFAULTS
from kerbwatt.sources.deliveries import AppendTable, KeyedTable
from kerbwatt.sources.raw import RawTables

_SITE_SCHEMA = (
    "id_punto bigint, row_id bigint, operador string, cod_dis bigint, cod_bar bigint, "
    "ubicacion string, numero_equipos bigint, potencia_total_kw double, potencia_max_kw double"
)


class FleetHistoryStore:
    """Fleet history table that ingests each yearly register file exactly once.

    Each batch id lists the batch's file years, so writing a batch also marks them as merged.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = f"{fleet.HISTORY_SCHEMA}, merge_action string, merged_by string"
        self.table = KeyedTable(spark, f"{location}/fleet_history", schema, ZONE_YEAR)

    def merged_years(self) -> list[int]:
        """Return the file years already merged into the history."""
        return [
            int(year)
            for batch_id in self.table.deliveries()
            for year in batch_id.split("_")
        ]

    def merge(self, register_files: DataFrame) -> None:
        """Add complete register files to the stored counts, skipping files already merged.

        Reads only the stored totals of the affected groups, never earlier register rows.
        """
        new_df = register_files.filter(~F.col("file_year").isin(self.merged_years()))
        new_years = sorted(
            year for (year,) in new_df.select("file_year").distinct().collect()
        )
        if not new_years:
            return
        batch_id = "_".join(map(str, new_years))
        totals_df = fleet.aggregate_register(new_df, DEFAULTS.age_year)
        incoming_df = materialize(fleet.aggregate_fleet_history(totals_df))
        merged_df = (
            union_by_name([incoming_df, self.table.read(keys_of=incoming_df)])
            .groupBy(*ZONE_YEAR)
            .agg(
                *(F.sum(name).alias(name) for name in HISTORY_COUNTS),
                F.expr("if(count(*) = 1, 'inserted', 'updated') AS merge_action"),
                F.lit(batch_id).alias("merged_by"),
            )
        )
        self.table.upsert(batch_id, fleet.add_vehicle_shares(merged_df))

    def read(self, file_year: int) -> DataFrame:
        """Return the history, marking rows as inserted, updated or kept by that year's merge."""
        is_changed = F.col("merged_by") == str(file_year)
        action = F.when(is_changed, F.col("merge_action")).otherwise("kept")
        return self.table.read().select(*HISTORY_COLUMNS, action.alias("merge_action"))


class SiteStore:
    """Stores the latest record (highest ``row_id``) for each charging site.

    Upserts are idempotent: the result depends only on the set of rows received, regardless of
    duplicates, arrival order or batch boundaries.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        schema = f"{_SITE_SCHEMA}, versions bigint"
        self.sites = KeyedTable(
            spark, f"{location}/current_sites", schema, ["id_punto"]
        )
        self.seen = KeyedTable(
            spark,
            f"{location}/seen_rows",
            "id_punto bigint, row_id bigint",
            ["id_punto", "row_id"],
            found_by=["id_punto"],
        )
        self.quarantine = AppendTable(spark, f"{location}/quarantine", FINDINGS_SCHEMA)

    def changes(self, batch_id: str, chargers_df: DataFrame) -> DataFrame:
        """Record a batch of cleaned sites and return the latest record for each site in it."""
        pipeline = ValidationPipeline(
            chargers_df.select(*StructType.fromDDL(_SITE_SCHEMA).names)
        ).shared()
        valid_df, findings_df = pipeline.require(
            {"site has no id": F.isnotnull("id_punto")}
        ).audit()
        keys_df = valid_df.select("id_punto", "row_id")
        run_concurrently(
            self.spark,
            [
                lambda: self.seen.upsert(batch_id, keys_df.distinct()),
                lambda: self.quarantine.append(batch_id, findings_df),
            ],
        )

        stored_df = self.sites.read(keys_of=keys_df).drop("versions")
        latest_df = keep_first(
            union_by_name([valid_df, stored_df]), ["id_punto"], [F.desc("row_id")]
        )
        history_df = self.seen.read(keys_of=keys_df)
        version_counts_df = history_df.groupBy("id_punto").agg(
            F.count(F.lit(1)).alias("versions")
        )
        return latest_df.join(version_counts_df, "id_punto")

    def upsert(self, batch_id: str, chargers_df: DataFrame) -> None:
        """Insert the batch's new sites and update existing sites that have a newer record."""
        if batch_id not in self.sites.deliveries():
            self.sites.upsert(batch_id, self.changes(batch_id, chargers_df))


def merge_register_file(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    file_year: int = 2025,
) -> DataFrame:
    """Merge the ``file_year`` register file, including late-arriving rows, into the fleet history.

    If the location has no history yet, it is first backfilled from all other files.
    """
    register_df = RawTables(spark, data_dir)["vehicle_register"]
    store = FleetHistoryStore(spark, location or new_scratch_path(spark))
    if not store.merged_years():
        store.merge(register_df.filter(F.col("file_year") != file_year))
    store.merge(register_df.filter(F.col("file_year") == file_year))
    return store.read(file_year)
