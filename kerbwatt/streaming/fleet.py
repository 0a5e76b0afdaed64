"""Streaming jobs for vehicle register rows and undecoded register files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import total
from kerbwatt.functions.numbers import parse_integer
from kerbwatt.operators.ordering import keep_first
from kerbwatt.operators.screening import FINDINGS_SCHEMA
from kerbwatt.plans.bronze import files
from kerbwatt.plans.silver import fleet
from kerbwatt.plans.silver.fleet import HISTORY_COUNTS, ZONE_YEAR
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.runtime import run_concurrently, materialize, repartition_for_fanout
from kerbwatt.sources import sheets
from kerbwatt.sources.deliveries import AppendTable, KeyedTable
from kerbwatt.streaming.feed import Feed


class FleetHistoryFeed(Feed):
    """Maintains fleet totals per zone and year as register rows arrive."""

    raw_table = "vehicle_register"

    def __init__(self, silver: Silver, location: str) -> None:
        super().__init__(silver, location)
        self.totals = KeyedTable(
            self.spark, f"{location}/totals", fleet.HISTORY_SCHEMA, ZONE_YEAR
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        vehicles_df = fleet.add_count_and_category_flags(
            fleet.clean_and_filter_zones(stream_df)
        ).filter("ejercicio IS NOT NULL")
        counts = (
            count.alias(name)
            for name, count in fleet.vehicle_count_aggregates(HISTORY_COUNTS).items()
        )
        return fleet.add_vehicle_shares(vehicles_df.groupBy(*ZONE_YEAR).agg(*counts))

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        self.totals.upsert(batch_id, batch_df)

    def current(self) -> DataFrame:
        return self.totals.read()


class RegisterFileFeed(Feed):
    """Ingests each register file once on arrival and records its status in a ledger.

    Files are deduplicated by name. A file that is sent again is skipped if it was already loaded,
    but retried if it was quarantined, so a corrected copy can replace it.
    """

    raw_table = "source_files"

    def __init__(self, silver: Silver, location: str) -> None:
        super().__init__(silver, location)
        row_schema = ", ".join(
            f"{name} string" for name in ("file_name", *files.REGISTER_COLUMNS)
        )
        ledger_schema = (
            "file_name string, status string, row_count bigint, total_vehiculos bigint"
        )
        self.rows = AppendTable(self.spark, f"{location}/register_rows", row_schema)
        self.quarantine = AppendTable(
            self.spark, f"{location}/quarantine", FINDINGS_SCHEMA
        )
        self.ledger = KeyedTable(
            self.spark, f"{location}/ledger", ledger_schema, ["file_name"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("dataset") == files.REGISTER_DATASET)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        if batch_id in self.ledger.deliveries():
            return
        loaded_df = self.ledger.read(keys_of=batch_df).filter("status = 'loaded'")
        pending_df = repartition_for_fanout(
            batch_df.join(materialize(loaded_df), "file_name", "left_anti"), "file_name"
        )
        deduplicated_df = keep_first(pending_df, ["file_name"], [F.xxhash64("payload")])
        chunks_df = materialize(files.with_plain_names(sheets.decode(deduplicated_df)))
        audit = files.register_rows(chunks_df).audit()
        run_concurrently(
            self.spark,
            [
                lambda: self.rows.append(batch_id, audit.rows),
                lambda: self.quarantine.append(batch_id, audit.findings),
            ],
        )
        # Upsert the ledger last so that it never lists a file before its rows are written.
        self.ledger.upsert(batch_id, _build_ledger_entries(chunks_df, audit.rows))

    def current(self) -> DataFrame:
        return self.ledger.read()


def _build_ledger_entries(chunks_df: DataFrame, register_df: DataFrame) -> DataFrame:
    file_totals_df = register_df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        total(parse_integer("contador")).alias("total_vehiculos"),
    )
    return (
        sheets.one_per_file(chunks_df)
        .selectExpr(
            "file_name", "if(problem IS NULL, 'loaded', 'quarantined') AS status"
        )
        .join(file_totals_df, "file_name", "left")
        .fillna(0)
    )
