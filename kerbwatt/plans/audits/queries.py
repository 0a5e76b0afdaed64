"""Audit queries over a directory of raw tables. The audited data is never modified.

When given a loaded warehouse instead, the key and coverage audits read its stored fact tables.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.operators import keys
from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.screening import raise_if_any
from kerbwatt.plans.audits import coverage, housing_rules, lookups, stored
from kerbwatt.plans.gold import star
from kerbwatt.plans.gold.facts import ZONE, rename_to_star_keys
from kerbwatt.plans.gold.layer import Gold
from kerbwatt.plans.silver import layer
from kerbwatt.plans.silver.layer import Silver
from kerbwatt.runtime import run_concurrently
from kerbwatt.settings import DEFAULTS, Settings
from kerbwatt.sources.raw import DAY_VALUES, RawTables
from kerbwatt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def profile_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the non-null values of each indicator in the wide fact table."""
    gold = Gold.open(spark, data_dir, settings)
    return coverage.overall_coverage(gold.zone_months(coverage.OVERALL_COUNTS.values()))


def profile_by_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the zones with NO2, traffic, vehicle and income data per month."""
    gold = Gold.open(spark, data_dir, settings)
    return coverage.monthly_coverage(gold.zone_months(coverage.MONTHLY_COUNTS.values()))


def profile_extent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the row count, time span and zone count of the wide fact table."""
    return coverage.summarise_extent(
        Gold.open(spark, data_dir, settings).zone_months(measures=())
    )


def orphan_zone_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List charging site zone codes missing from the geography dimension, including null."""
    silver = Silver(spark, data_dir, settings)
    charger_zones, geography = run_concurrently(
        spark, [silver.charger_zones, lambda: silver[layer.GEOGRAPHY]]
    )
    return rename_to_star_keys(charger_zones).join(
        rename_to_star_keys(geography), ZONE, "left_anti"
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the star schema's primary keys and declared grains for nulls and duplicates.

    :func:`key_violations` lists the offending values.
    """
    tables = star.key_columns(Silver(spark, data_dir, settings))
    tables_by_query = star.key_by_query_name(tables)
    surrogate_keys = star.surrogate_keys(tables)
    return keys.audit_unique_keys(
        tables_by_query, star.unique_keys(tables), surrogate_keys
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check referential integrity between the fact tables and the zone and month dimensions.

    :func:`key_violations` lists the offending values.
    """
    tables = star.key_columns(Silver(spark, data_dir, settings), ids=False)
    fk_counts = keys.count_foreign_values(
        star.key_by_query_name(tables), star.foreign_keys(tables)
    )
    return keys.summarise_foreign_keys(fk_counts)


def key_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every value that violates a primary key, grain or foreign key of the star schema."""
    return star.find_violations(star.key_columns(Silver(spark, data_dir, settings)))


def audit_stored_star(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    month: int = 1,
    k: int = 10,
) -> DataFrame:
    """Audit the keys of the star schema stored in ``data_dir`` to detect post-load corruption.

    Also writes ``audit_<report>`` tables to ``location``: key violations, wide fact coverage and
    extent, and the top ``k`` zones by stored score for the year and for ``month``.
    """
    source_warehouse = Warehouse(spark, data_dir)
    tables = {table: source_warehouse[table.name] for table in star.TABLES}
    reports = stored.supplementary_reports(tables, month, k).items()
    with Warehouse(spark, location).release() as warehouse:
        writes = [
            partial(warehouse.replace, f"audit_{name}", df) for name, df in reports
        ]
        run_concurrently(spark, writes)
    log.info("the reports on %s are in %s", data_dir, warehouse.location)
    return stored.key_report(tables)


def check_housing_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the five housing validation rules, raising in strict mode if any fails.

    :func:`housing_violations` lists the offending rows.
    """
    raw = RawTables(spark, data_dir)
    rule_results = housing_rules.with_broken_rules(
        raw["housing_grid"], raw["zone_list"]
    )
    violation_counts = housing_rules.count_rule_violations(
        rule_results, raw["zone_list"]
    )
    if settings.strict:
        raise_if_any(violation_counts.filter("NOT passed"), "housing rules fail")
    return violation_counts


def housing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid rows in the housing reports, with the rules they fail."""
    raw = RawTables(spark, data_dir)
    rule_results = housing_rules.with_broken_rules(
        raw["housing_grid"], raw["zone_list"]
    )
    invalid_rows = rule_results.filter("size(broken_rules) > 0")
    return invalid_rows.withColumn("broken_rules", F.array_join("broken_rules", ","))


def check_unmatched(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report every name or code that one of the five lookups could not resolve."""
    return lookups.unmatched_lookups(Silver(spark, data_dir, settings))


def check_join_cardinality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate keys that would cause join fan-out, raising in strict mode if any exist."""
    duplicate_keys = lookups.duplicate_join_keys(Silver(spark, data_dir, settings))
    if settings.strict:
        raise_if_any(duplicate_keys, "join keys repeat")
    return duplicate_keys


def quarantine_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the quarantine and warning findings a load would produce, per silver table and reason."""
    silver = Silver(spark, data_dir, settings)
    audits = run_concurrently(
        spark, [partial(silver.audit, name) for name in layer.TABLES]
    )
    findings = union_by_name(
        audit.findings.select(F.lit(name).alias("table_name"), "action", "reason")
        for name, audit in zip(layer.TABLES, audits)
        if audit.findings is not None
    )
    return findings.groupBy(*findings.columns).agg(F.count(F.lit(1)).alias("findings"))


def check_expectations(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report how many rows of each silver table failed each expectation at write time.

    Raw tables are first loaded to ``location``. For an already loaded warehouse, no table is read.
    """
    silver = Silver(spark, data_dir, settings)
    if silver.is_warehouse:
        return layer.build_expectation_report(silver.raw.stored)
    warehouse = Warehouse(spark, location)
    silver.store(warehouse, list(layer.TABLES))
    return layer.build_expectation_report(warehouse)
