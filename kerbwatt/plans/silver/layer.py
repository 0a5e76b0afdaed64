"""Dimension and silver table definitions: source tables, expectations and storage layouts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from kerbwatt.operators.expectations import Expectations
from kerbwatt.operators.screening import AuditResult, ValidationPipeline
from kerbwatt.plans.silver import air, chargers, demography, fleet, housing, traffic
from kerbwatt.plans.silver.geography import build_zone_dimension
from kerbwatt.plans.silver.months import build_month_dimension
from kerbwatt.plans.silver.sections import build_section_bridge
from kerbwatt.runtime import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    memoize,
    repartition_small_scan,
)
from kerbwatt.settings import DEFAULTS, Settings
from kerbwatt.sources.layout import Layout
from kerbwatt.sources.raw import RawTables
from kerbwatt.sources.warehouse import Warehouse

GEOGRAPHY = "dim_geografia"
CALENDAR = "dim_tiempo"
CHARGERS = "dim_puntos_recarga"
FLEET = "dim_vehiculos"
FLEET_HISTORY = "dim_vehiculos_historico"
HOUSING = "silver_vivienda_barrio_2021"
DEMOGRAPHY = "silver_indicadores_demograficos_barrio"
AIR_QUALITY = "silver_no2_barrio_mes"
TRAFFIC = "silver_trafico_barrio_mes_m40"


class Silver:
    """Builds lazy plans for the silver tables from a directory of raw tables.

    The directory may also be a warehouse loaded by a full refresh. In that case, tables requested
    by name are read from a single release, so analyses can skip the cleaning steps. DataFrames in
    ``raw_overrides`` replace the directory's raw tables of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        raw_overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.raw = RawTables(spark, data_dir, raw_overrides)
        self.settings = settings
        self._register_totals = self._sum_register
        self._shared_totals = memoize(lambda: materialize(self._sum_register()))

    def __getitem__(self, name: str) -> DataFrame:
        """Return the valid rows of the named table, auditing them first in strict mode."""
        if self.is_warehouse:
            return self.raw.stored[name]
        return (
            self.audit(name).rows
            if self.settings.strict
            else TABLES[name].build(self).rows
        )

    @cached_property
    def is_warehouse(self) -> bool:
        """Whether the directory contains loaded tables, including facts, instead of raw tables."""
        return not self.raw.exist() and GEOGRAPHY in self.raw.stored

    def has_stored(self, name: str) -> bool:
        """Return whether the directory is a warehouse containing the named table."""
        return self.is_warehouse and name in self.raw.stored

    def expect(self, names: Collection[str]) -> None:
        """Declare the tables a run will build. The fleet tables share a scan if both are listed."""
        if FLEET in names and FLEET_HISTORY in names:
            self._register_totals = self._shared_totals

    def _sum_register(self) -> DataFrame:
        return fleet.aggregate_register(
            self.raw["vehicle_register"], self.settings.age_year
        )

    def geography(self) -> ValidationPipeline:
        """Build the zone dimension."""
        return build_zone_dimension(self.raw["zone_geography"])

    def calendar(self) -> ValidationPipeline:
        """Build the month dimension referenced by the fact tables."""
        return ValidationPipeline(
            build_month_dimension(self.spark, *self.settings.calendar_span)
        )

    def _charger_places(self) -> DataFrame:
        sites, zone_list = self.raw.several("charging_sites", "zone_list")
        zone_codes = chargers.zone_codes_by_name(zone_list)
        return chargers.codes_by_spelling(
            sites, zone_codes, self.settings.zone_name_corrections
        )

    def chargers(self) -> ValidationPipeline:
        """Build the charger dimension, with one row per charging site listing."""
        zone_lookup = self._charger_places()
        return chargers.join_site_codes(
            repartition_small_scan(self.raw["charging_sites"], "row_id"), zone_lookup
        )

    def charger_zones(self) -> DataFrame:
        """Return the distinct ``cod_bar`` values of :meth:`chargers`, including null.

        This avoids joining every site to its zone.
        """
        zone_codes = self[CHARGERS] if self.is_warehouse else self._charger_places()
        return zone_codes.select("cod_bar").distinct()

    def fleet(self) -> ValidationPipeline:
        """Aggregate the scoring year's vehicle register file by zone."""
        return ValidationPipeline(
            fleet.build_fleet_dimension(self._register_totals(), self.settings.year)
        )

    def fleet_history(self) -> ValidationPipeline:
        """Aggregate all vehicle register files by zone and year."""
        return ValidationPipeline(fleet.fleet_history(self._register_totals()))

    def housing(self) -> ValidationPipeline:
        """Build dwelling counts by tenure for each zone."""
        grid, zone_list = self.raw.several("housing_grid", "zone_list")
        return housing.build_housing_by_zone(grid, zone_list, self.settings.run_date)

    def bridge(self) -> DataFrame:
        """Build the bridge table that maps census sections to zones."""
        return build_section_bridge(
            self.raw["section_outline_grid"], self.settings.section_patches
        )

    def sheet_sections(self) -> ValidationPipeline:
        """Extract each census section's row from the demographic sheets."""
        sheets = self.raw["section_indicator_grid"]
        return demography.sheet_sections(sheets, self.settings.income_header)

    def sections(self) -> ValidationPipeline:
        """Return the census sections that map to a zone."""
        sections, bridge = run_concurrently(
            self.spark, [self.sheet_sections, self.bridge]
        )
        return demography.validate_section_zones(sections, bridge)

    def demography(self) -> ValidationPipeline:
        """Aggregate income and age structure by zone."""
        steps = [self.sections, lambda: self.raw["zone_list"]]
        return demography.demography_by_zone(*run_concurrently(self.spark, steps))

    def stations(self) -> ValidationPipeline:
        """Return the active air-quality stations."""
        stations, readings = self.raw.several("air_stations", "air_readings")
        return air.active_stations(stations, readings, self.settings.run_date)

    def air_quality(self) -> ValidationPipeline:
        """Aggregate NO2 readings by zone and month."""
        stations = self.stations()
        monthly_no2 = air.station_month_no2(
            self.raw["air_readings"], self.settings.air_years
        )
        return stations.transform(air.no2_by_zone, monthly_no2, self.settings.run_date)

    def traffic(self) -> ValidationPipeline:
        """Compute weekday traffic by zone and month."""
        report, weights = self.raw.several("traffic_report", "belt_weights")
        return traffic.build_traffic_by_zone(
            report, weights, self.settings.year, self.settings.run_date
        )

    def materialized(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Materialize the valid rows of the named tables concurrently."""

        def materialize_table(name: str) -> DataFrame:
            return materialize(self[name])

        self.expect(names)
        steps = [partial(materialize_table, name) for name in names]
        return dict(zip(names, run_concurrently(self.spark, steps)))

    def audit(self, name: str) -> AuditResult:
        """Return a table's rows and audit findings. In strict mode, raise on quarantined rows."""
        result = TABLES[name].build(self).audit()
        if self.settings.strict:
            result.raise_if_quarantined(name)
        return result

    def loads(
        self, draft: Warehouse, names: Sequence[str]
    ) -> dict[str, Callable[[], DataFrame]]:
        """Return a memoized loader per table, which writes it with its findings and returns it.

        In strict mode, all tables are audited here before any is written. A loader raises if
        expectation failures or row loss exceed the configured thresholds, which prevents the draft
        release from being published.
        """
        tolerances = self.settings.tolerances
        known_rules = {
            rule for table in TABLES.values() for rule in table.expectations.rules
        }
        if unknown_rules := sorted(tolerances.keys() - known_rules):
            raise ValueError(
                f"there are no expectations {unknown_rules}, only {sorted(known_rules)}"
            )
        self.expect(names)
        audits = {name: memoize(partial(self.audit, name)) for name in names}
        if self.settings.strict:
            run_concurrently(self.spark, audits.values())

        def load_table(name: str) -> DataFrame:
            table = TABLES[name]
            stored_df = draft.load(
                name, audits[name](), table.layout, table.expectations.measures()
            )
            table.expectations.enforce(name, draft.figures(name), tolerances)
            draft.refuse_loss(name, self.settings.max_loss)
            return stored_df

        return {name: memoize(partial(load_table, name)) for name in names}

    def store(self, warehouse: Warehouse, names: Sequence[str]) -> dict[str, DataFrame]:
        """Replace the named tables and their findings in one release, and return the tables."""
        with warehouse.release() as draft:
            return dict(
                zip(
                    names,
                    run_concurrently(self.spark, self.loads(draft, names).values()),
                )
            )


@dataclass(frozen=True)
class SilverTable:
    """A table's build function, data quality expectations and storage layout."""

    build: Callable[[Silver], ValidationPipeline]
    expectations: Expectations = Expectations()
    layout: Layout = Layout()


_YEAR_ZONE_LAYOUT = Layout(folders=("ejercicio",), order=("cod_barrio",))
_FLEET_EXPECTATIONS = Expectations(
    part_of_fleet="vehiculos_eco_cero BETWEEN 0 AND total_vehiculos"
)

TABLES = {
    GEOGRAPHY: SilverTable(Silver.geography, Expectations(has_area="area_m2 > 0")),
    CALENDAR: SilverTable(Silver.calendar),
    CHARGERS: SilverTable(
        Silver.chargers,
        Expectations(
            zone_matched="cod_bar IS NOT NULL", has_power="potencia_total_kw > 0"
        ),
        Layout(order=("cod_bar", "row_id")),
    ),
    FLEET: SilverTable(Silver.fleet, _FLEET_EXPECTATIONS, _YEAR_ZONE_LAYOUT),
    FLEET_HISTORY: SilverTable(
        Silver.fleet_history, _FLEET_EXPECTATIONS, _YEAR_ZONE_LAYOUT
    ),
    HOUSING: SilverTable(
        Silver.housing,
        Expectations(
            homes_add_up="viv_principal = try_subtract(viv_total, viv_no_principal)",
            shares_add_up="abs(pct_suma_principal - 1) <= 1e-6",
        ),
    ),
    DEMOGRAPHY: SilverTable(Silver.demography, Expectations(has_income="media > 0")),
    AIR_QUALITY: SilverTable(
        Silver.air_quality,
        Expectations(
            real_month="mes BETWEEN 1 AND 12", real_no2="no2_media_mes_barrio >= 0"
        ),
    ),
    TRAFFIC: SilverTable(
        Silver.traffic, Expectations(has_traffic="trafico_medio_laborable > 0")
    ),
}


def build_expectation_report(warehouse: Warehouse) -> DataFrame:
    """Report total and failing row counts per table and expectation, as recorded at load time."""
    metrics_by_table = {
        name: warehouse.figures(name)
        for name in TABLES
        if name in warehouse.contents.tables
    }
    report_rows = [
        (name, rule, metrics["rows"], metrics.get(rule))
        for name, metrics in metrics_by_table.items()
        for rule in TABLES[name].expectations.rules
    ]
    schema = (
        "table_name string, expectation string, row_count bigint, failing_rows bigint"
    )
    return create_local_dataframe(warehouse.spark, report_rows, schema)
