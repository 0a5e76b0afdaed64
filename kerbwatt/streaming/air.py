"""Streaming jobs for air-quality readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.screening import FINDINGS_SCHEMA, ValidationPipeline
from kerbwatt.plans.silver import air
from kerbwatt.plans.silver.air import SITE
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.runtime import materialize
from kerbwatt.sources.deliveries import AppendTable, KeyedTable
from kerbwatt.streaming.feed import Feed

_ZONE_MONTH_KEYS = ("cod_bar", "id_tiempo")
_ZONE_MONTH_SCHEMA = (
    "cod_bar bigint, id_tiempo int, no2_media_mes_barrio double, "
    "no2_media_mes_barrio_weighted double, dias_validos_total bigint, n_estaciones bigint"
)
_STATION_MONTH_SCHEMA = (
    f"{SITE} string, estacion bigint, id_tiempo int, cod_bar bigint, no2_media_mes double, "
    "dias_validos bigint"
)

_SERIES_MONTH_KEYS = (SITE, "magnitud", "ano", "mes")
_LATEST_READINGS_SCHEMA = (
    f"{SITE} string, magnitud int, ano int, mes int, line_no bigint, dias_validos bigint, "
    "media_mes double, versions bigint"
)


class ZoneNo2Feed(Feed):
    """Maintains monthly NO2 aggregates per zone for a fixed list of active stations.

    The zone mean is a mean of station means, so it is not additive. The stream therefore keeps
    monthly station aggregates as state and recomputes each affected zone and month.
    """

    raw_table = "air_readings"

    def __init__(self, silver: Silver, location: str) -> None:
        super().__init__(silver, location)
        station_locations_df = air.station_locations(silver.stations().rows)
        self.zone_of_site = materialize(station_locations_df.select(SITE, "cod_bar"))
        self.stations = KeyedTable(
            self.spark,
            f"{location}/stations",
            _STATION_MONTH_SCHEMA,
            [*air.STATION_MONTH, "cod_bar"],
            found_by=_ZONE_MONTH_KEYS,
        )
        self.zones = KeyedTable(
            self.spark, f"{location}/zones", _ZONE_MONTH_SCHEMA, _ZONE_MONTH_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return air.station_month_no2(stream_df, self.settings.air_years)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        updates_df = lookup(materialize(batch_df), self.zone_of_site, [SITE], "inner")
        self.stations.upsert(batch_id, updates_df)
        stations_df = self.stations.read(keys_of=updates_df)
        self.zones.upsert(
            batch_id, stations_df.groupBy(*_ZONE_MONTH_KEYS).agg(*air.zone_measures())
        )

    def current(self) -> DataFrame:
        return self.zones.read()


class ReadingCorrectionsFeed(Feed):
    """Deduplicates readings, keeping the latest version per site, pollutant and month."""

    raw_table = "air_readings"

    def __init__(self, silver: Silver, location: str) -> None:
        super().__init__(silver, location)
        self.latest = KeyedTable(
            self.spark,
            f"{location}/latest",
            _LATEST_READINGS_SCHEMA,
            _SERIES_MONTH_KEYS,
        )
        self.quarantine = AppendTable(
            self.spark, f"{location}/quarantine", FINDINGS_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return air.with_typed_keys(air.row_totals(stream_df))

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        if batch_id in self.latest.deliveries():
            return
        rules = {
            f"{name} is missing or unreadable": F.isnotnull(name)
            for name in _SERIES_MONTH_KEYS
        }
        valid_df, findings_df = (
            ValidationPipeline(batch_df).shared().require(rules).audit()
        )
        self.quarantine.append(batch_id, findings_df)

        updates_df = valid_df.withColumns(
            {
                "media_mes": F.try_divide("suma_valores", "dias_validos"),
                "versions": F.lit(1),
            }
        )
        update_columns = ("line_no", "dias_validos", "media_mes")
        merged_df = (
            union_by_name([self.latest.read(keys_of=updates_df), updates_df])
            .groupBy(*_SERIES_MONTH_KEYS)
            .agg(
                *(F.max_by(name, "line_no").alias(name) for name in update_columns),
                F.sum("versions").alias("versions"),
            )
        )
        self.latest.upsert(batch_id, merged_df)

    def current(self) -> DataFrame:
        return self.latest.read()
