"""Change detection between releases of the star schema and the per-zone payback view."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.differences import count_differences, diff_tables
from kerbwatt.plans.gold import star
from kerbwatt.plans.gold.facts import DISTRICT, MONTH, ZONE
from kerbwatt.runtime import create_local_dataframe
from kerbwatt.sources.warehouse import Warehouse

# Rows are matched on natural keys because surrogate ids shift on inserts and deletes.
NATURAL_KEYS = {
    star.GEOGRAPHY.name: (star.GEOGRAPHY.primary_key,),
    star.CALENDAR.name: (star.CALENDAR.primary_key,),
    star.WIDE.name: (ZONE, MONTH),
    star.SCORES.name: (ZONE, MONTH),
    star.AIR_QUALITY.name: (ZONE, MONTH),
    star.TRAFFIC.name: (ZONE, MONTH),
    star.CHARGERS.name: ("row_id",),
    star.DEMOGRAPHY.name: (ZONE, DISTRICT),
    star.FLEET_HISTORY.name: (ZONE, DISTRICT, "anio"),
    star.FORECAST: (ZONE, "anio"),
    star.PAYBACK_VIEW: (ZONE,),
}

# Limits memory use: each task buffers the rows it compares in a hash table and two sorts.
ROWS_PER_TASK = 100_000

_SURROGATE_IDS = [key.columns[0] for key in star.surrogate_keys(star.TABLES)]
_SUMMARY_SCHEMA = (
    "table_name string, change string, column_name string, row_count bigint"
)


class ReleaseChanges:
    """Diff between two releases of a warehouse, by default the latest two.

    A table missing from a release is treated as empty, so all rows of a first release are
    reported as added.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        before: int | None = None,
        after: int | None = None,
    ) -> None:
        self.spark = spark
        self.after = Warehouse(spark, location, release=after)
        if not self.after.contents.number:
            raise FileNotFoundError(f"{location} has no release")
        before = self.after.contents.number - 1 if before is None else before
        self.before = (
            Warehouse(spark, location, release=before) if before else Warehouse(spark)
        )

    def _may_differ(self, name: str) -> bool:
        """Return whether a table or view may have changed, based on release metadata.

        Table versions are immutable, so a version shared by both releases need not be read.
        """
        old = self.before.contents
        new = self.after.contents
        if name in old.views or name in new.views:
            return (old.tables, old.views) != (new.tables, new.views)
        return old.tables.get(name) != new.tables.get(name)

    def _tasks(self, name: str) -> int | None:
        """Derive the diff's task count from stored row counts, or ``None`` if bucketing suffices."""
        entries = (
            release.contents.tables.get(name) for release in (self.before, self.after)
        )
        versions = list(filter(None, entries))
        num_tasks = math.ceil(
            sum(table.figures["rows"] for table in versions) / ROWS_PER_TASK
        )
        usable_buckets = (
            0 if table.layout.skewed else table.layout.buckets for table in versions
        )
        return num_tasks if num_tasks > max(min(usable_buckets, default=0), 1) else None

    def rows(self, name: str) -> DataFrame:
        """Return the row-level diff of a table or view, as produced by :func:`diff_tables`."""
        releases = self.before, self.after
        dfs = {
            release: release.by_name(name).drop(*_SURROGATE_IDS)
            for release in releases
            if name in release
        }
        if not dfs:
            raise FileNotFoundError(
                f"neither release of {self.after.location} has {name}"
            )
        empty_df = next(iter(dfs.values())).limit(0)
        versions = (dfs.get(release, empty_df) for release in releases)
        return diff_tables(*versions, NATURAL_KEYS[name], tasks=self._tasks(name))

    def summary(self) -> DataFrame:
        """Count added, removed and changed rows per ``table_name``, and changes per column."""
        counts = [
            count_differences(self.rows(name)).withColumn("table_name", F.lit(name))
            for name in filter(self._may_differ, NATURAL_KEYS)
        ]
        return union_by_name(
            [create_local_dataframe(self.spark, [], _SUMMARY_SCHEMA), *counts]
        )
