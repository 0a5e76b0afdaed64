"""Audits of a star schema as stored, without rebuilding its tables or assuming they are valid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.functions.text import recode
from kerbwatt.operators import keys
from kerbwatt.plans.analysis import rankings
from kerbwatt.plans.audits import coverage
from kerbwatt.plans.gold import star
from kerbwatt.plans.gold.facts import ZONE, ZONE_NAMES, rename_to_star_keys
from kerbwatt.plans.gold.scoring import SCORE

StarTables = Mapping[star.StarTable, DataFrame]

_STORED_NAMES = {table.query: table.name for table in star.TABLES}


def key_report(tables: StarTables) -> DataFrame:
    """Count rows, nulls, invalid values and affected rows for each primary and foreign key."""
    tables_by_query = star.key_by_query_name(tables)
    primary_keys = [key for key in star.unique_keys(tables) if key.kind == "primary"]
    pk_report = keys.audit_unique_keys(
        tables_by_query, primary_keys, star.surrogate_keys(tables)
    ).withColumns(
        {
            "column_name": recode(
                "table_name", {table.query: table.primary_key for table in tables}
            ),
            "bad_keys": F.col("repeated_keys"),
            "bad_rows": F.expr("repeated_keys + surplus_rows"),
        }
    )
    fk_counts = keys.count_foreign_values(tables_by_query, star.foreign_keys(tables))
    fk_report = (
        keys.summarise_foreign_keys(fk_counts)
        .withColumnsRenamed({"orphan_keys": "bad_keys", "orphan_rows": "bad_rows"})
        .withColumn("key_kind", F.lit("foreign"))
    )
    return pk_report.unionByName(fk_report, allowMissingColumns=True).select(
        recode("table_name", _STORED_NAMES).alias("table_name"),
        "column_name",
        "key_kind",
        "row_count",
        "null_rows",
        "bad_keys",
        "bad_rows",
        "passed",
    )


def supplementary_reports(
    tables: StarTables, month: int, k: int
) -> dict[str, DataFrame]:
    """Build the key violation, wide fact coverage and extent, and top zone reports, keyed by name.

    Scored zones missing from the geography dimension are still ranked, with null names.
    """
    scores = tables[star.SCORES]
    zones = rename_to_star_keys(tables[star.GEOGRAPHY])
    zone_names = zones.groupBy(ZONE).agg(
        *(F.min(name).alias(name) for name in ZONE_NAMES)
    )
    yearly_scores = scores.groupBy(ZONE).agg(F.avg(SCORE).alias("scoring_final"))
    violations = star.find_violations(tables)
    return {
        "key_violations": violations.withColumn(
            "table_name", recode("table_name", _STORED_NAMES)
        ),
        "coverage": coverage.overall_coverage(tables[star.WIDE]),
        "extent": coverage.summarise_extent(tables[star.WIDE]),
        "top_zones_year": rankings.top_zones_by_yearly_score(
            yearly_scores.join(zone_names, ZONE, "left"), k
        ),
        "top_zones_month": rankings.top_zones_by_monthly_score(
            scores.join(zone_names, ZONE, "left"), month, k
        ),
    }
