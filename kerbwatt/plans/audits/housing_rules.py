"""Validation rules for the housing table, evaluated on the source reports before quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.joins import lookup, repeated_keys
from kerbwatt.plans.silver import housing
from kerbwatt.plans.silver.housing import NAME_JOIN_KEYS
from kerbwatt.runtime import materialize

ROW_RULES = ("zone_found", "zone_unique", "main_dwellings", "shares_sum")


def with_broken_rules(housing_grid: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Return every zone row in the reports with a ``broken_rules`` array of the rules it fails."""
    tenure_rows = housing.parse_tenure_rows(housing_grid).rows
    keyed_rows = materialize(
        housing.add_name_join_keys(tenure_rows, "distrito", "barrio")
    )
    zone_lookup = housing.build_zone_name_lookup(zone_list).select(
        *NAME_JOIN_KEYS, "listed"
    )
    duplicate_keys = repeated_keys(keyed_rows, NAME_JOIN_KEYS)
    key_counts = zone_lookup.join(duplicate_keys, list(NAME_JOIN_KEYS), "left")
    violations = (
        F.expr("listed IS NULL"),
        F.expr("listed > 1 OR n > 1"),
        F.expr("viv_principal IS NULL"),
        ~housing.shares_sum_to_one(),
    )
    failed_rules = F.array(
        *(F.when(failed, rule) for rule, failed in zip(ROW_RULES, violations))
    )
    return housing.add_tenure_shares(
        lookup(keyed_rows, key_counts, NAME_JOIN_KEYS)
    ).select(*tenure_rows.columns, F.array_compact(failed_rules).alias("broken_rules"))


def count_rule_violations(rule_results: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Count violations per row rule, plus the row count difference from the zone list."""
    expected_count = zone_list.agg(F.count(F.lit(1))).scalar()
    counts = (
        F.count_if(F.array_contains("broken_rules", rule)).alias(rule)
        for rule in ROW_RULES
    )
    return (
        rule_results.agg(*counts, F.count(F.lit(1)).alias("row_count"))
        .withColumn("row_count", F.abs(F.col("row_count") - expected_count))
        .unpivot([], None, "rule_name", "violations")
        .withColumn("passed", F.col("violations") == 0)
    )
