"""Versioned storage for output Parquet tables and their views, published in atomic releases.

Tables are never overwritten. Each version is written to a new directory, and a job's tables become
visible together when it commits its release. If the job fails before then, readers still see the
previous release. Each location supports one writer at a time.

In the catalog, ``<namespace>.<name>`` is a view of the table's version in ``<namespace>_versions``.
Catalog entries are updated one at a time, so queries that need a consistent snapshot during a
publish should read a published view, or get all their tables from one :class:`Warehouse`.
"""

from __future__ import annotations

import copy
import hashlib
import logging
import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbwatt.functions.aggregates import count_by_label
from kerbwatt.functions.text import quote_identifier
from kerbwatt.operators.columns import alias_columns, nullify_non_finite
from kerbwatt.operators.screening import (
    AuditResult,
    DataQualityError,
    ValidationPipeline,
)
from kerbwatt.runtime import run_concurrently, memoize, new_scratch_path
from kerbwatt.sources.layout import Layout
from kerbwatt.sources.paths import qualify_path, escape_glob, exists, glob
from kerbwatt.sources.releases import Release, StoredTable

log = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "kerbwatt"

_publish_lock = threading.Lock()


class Warehouse:
    """A location's tables and views, as of the release that was current when it was opened.

    Pass ``release`` to open an earlier snapshot. Unversioned Parquet at ``<location>/<name>`` is
    also readable until a release replaces it. Without a location, a scratch warehouse uses a new
    directory under ``spark.checkpoint.dir`` and its own namespace to keep trial runs isolated.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        namespace: str | None = None,
        release: int | None = None,
    ) -> None:
        self.spark = spark
        self.location = (
            qualify_path(spark, location) if location else new_scratch_path(spark)
        )
        self.namespace = namespace or (
            DEFAULT_NAMESPACE
            if location
            else f"{DEFAULT_NAMESPACE}_scratch_{self.location[-12:]}"
        )
        self._published = (
            Release.read(spark, self.location, release) if location else Release()
        )
        self._changes: Release | None = None
        self._catalogued: set[str] = set()
        self._versions = memoize(self._create_namespaces)

    @property
    def contents(self) -> Release:
        """The warehouse's tables and views, including any uncommitted changes."""
        return (
            self._published.followed_by(self._changes)
            if self._changes
            else self._published
        )

    def __contains__(self, name: str) -> bool:
        in_release = name in self.contents.tables or name in self.contents.views
        return in_release or exists(self.spark, self.path(name))

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified name of a table or view."""
        return f"{self.namespace}.{name}"

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        table = self.contents.tables.get(name)
        return f"{self.location}/{table.folder if table else name}"

    def figures(self, name: str) -> Mapping[str, int]:
        """Return the table's write metrics, including its row count under ``rows``."""
        return self.contents.tables[name].figures

    def __getitem__(self, name: str) -> DataFrame:
        """Read the files currently in a table's directory, bypassing the catalog and bucketing."""
        table = self.contents.tables.get(name)
        if table is None:
            return self.spark.read.parquet(escape_glob(self.path(name)))
        df = self.spark.read.schema(table.fields).parquet(escape_glob(self.path(name)))
        return df.selectExpr(*map(quote_identifier, table.fields.names))

    def by_name(self, name: str) -> DataFrame:
        """Read a table or view through SQL, preserving bucketing. Works in any session."""
        return self.spark.sql(self._query(name))

    def _create_namespaces(self) -> str:
        for name in (self.namespace, f"{self.namespace}_versions"):
            self.spark.sql(
                "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
                {"name": name, "location": self.location},
            )
        return name

    def _version_name(self, name: str, table_dir: str) -> str:
        digest = hashlib.sha256(f"{self.location}/{table_dir}".encode()).hexdigest()
        return f"{self._versions()}.{name}_{digest[:16]}"

    def _catalogued_version(self, name: str, table: StoredTable) -> str:
        version = self._version_name(name, table.folder)
        if version not in self._catalogued:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {version} ({table.fields.toDDL()}) USING parquet "
                f"{table.layout.clauses()} LOCATION :folder",
                {"folder": self.path(name)},
            )
            if table.layout.folders:
                self.spark.catalog.recoverPartitions(version)
            self._catalogued.add(version)
        return version

    def _query(self, name: str) -> str:
        """Build SQL for a table or view, pinned to table versions so that reads are repeatable."""
        if view_sql := self.contents.views.get(name):
            resolved_sql = re.sub(
                r"\{(\w+)\}", lambda match: f"({self._query(match[1])})", view_sql
            )
            return f"({resolved_sql})"
        if table := self.contents.tables.get(name):
            columns = ", ".join(map(quote_identifier, table.fields.names))
            return f"SELECT {columns} FROM {self._catalogued_version(name, table)}"
        if name not in self:
            raise FileNotFoundError(f"no {name} has been published at {self.location}")
        return f"SELECT * FROM parquet.{quote_identifier(self.path(name))}"

    @contextmanager
    def release(self) -> Iterator[Self]:
        """Open a transaction that commits its changes as one release only if the block succeeds.

        The transaction reads its own writes. Nested calls join the enclosing transaction.
        """
        if self._changes is not None:
            yield self
            return
        txn = copy.copy(self)
        txn._changes = changes = Release()
        yield txn
        if changes.tables or changes.views:
            with _publish_lock:
                self._publish(
                    Release.read(self.spark, self.location).followed_by(changes)
                )
                self.register([*changes.tables, *self.contents.views])

    def _publish(self, release: Release) -> None:
        release.write(self.spark, self.location)
        self._published = release
        log.info("release %d of %s is published", release.number, self.location)

    def restore(self, number: int) -> None:
        """Roll back by republishing an earlier release as a new one. No data is copied or deleted.

        Names absent from that release are dropped from the catalog so queries cannot mix releases.
        """
        target = Release.read(self.spark, self.location, number)
        table_dirs = (
            f"{self.location}/{table.folder}" for table in target.tables.values()
        )
        if missing_dirs := [
            path for path in table_dirs if not exists(self.spark, path)
        ]:
            raise FileNotFoundError(
                f"release {number} needs the removed folders {missing_dirs}"
            )
        with _publish_lock:
            latest = Release.read(self.spark, self.location)
            self._publish(replace(target, number=latest.number + 1))
            for name in latest.views.keys() - target.views.keys():
                self.spark.catalog.dropTempView(name)
            names = {*latest.tables, *latest.views, *target.tables, *target.views}
            existing_names = {name for name in names if name in self}
            self.register(existing_names)
            for name in names - existing_names:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def register(self, names: Iterable[str] | None = None) -> None:
        """Register this release in the catalog. Views also get an unqualified temporary view.

        Publishing does this automatically; call it directly in a session with a separate catalog.
        """

        def register_view(name: str) -> None:
            statement = (
                f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {self._query(name)}"
            )
            try:
                self.spark.sql(statement)
            except AnalysisException:
                if not self._forget_external_table(self.qualified(name)):
                    raise
                self.spark.sql(statement)
            if name in self.contents.views:
                self.spark.table(self.qualified(name)).createOrReplaceTempView(name)

        names = names or [*self.contents.tables, *self.contents.views]
        run_concurrently(self.spark, [partial(register_view, name) for name in names])

    def _forget_external_table(self, name: str) -> bool:
        """Drop the table if it is external, keeping its files. Return whether it was dropped."""
        catalog = self.spark.catalog
        is_external = (
            catalog.tableExists(name) and catalog.getTable(name).tableType == "EXTERNAL"
        )
        if is_external:
            self.spark.sql(f"DROP TABLE {name}")
        return is_external

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List directories not referenced by the last ``keep`` releases, including failed loads.

        This does not delete them. They are safe to delete while no load is running.
        """
        latest_number = Release.read(self.spark, self.location).number
        numbers = range(latest_number, max(latest_number - max(keep, 1), 0), -1)
        retained = (
            Release.read(self.spark, self.location, number) for number in numbers
        )
        referenced_dirs = tuple(
            table.folder for release in retained for table in release.tables.values()
        )
        table_dirs = glob(self.spark, f"{escape_glob(self.location)}/tables/*/*")
        return [path for path in table_dirs if not path.endswith(referenced_dirs)]

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = Layout(),
        measures: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Replace a table's data and schema, and return the stored table.

        NaN and infinite values are stored as null. The row count and ``measures`` (aggregates that
        return a count or a map of counts) are observed during the write and exposed through
        :meth:`figures`, so collecting them needs no extra scan.
        """
        table_dir = f"tables/{name}/{uuid.uuid4().hex}"
        observation = Observation()
        version = self._version_name(name, table_dir)
        aggregates = alias_columns({"rows": F.count(F.lit(1)), **(measures or {})})
        observed_df = layout.deal(nullify_non_finite(df)).observe(
            observation, *aggregates
        )
        layout.writer(observed_df).saveAsTable(
            version, path=f"{self.location}/{table_dir}"
        )
        self._catalogued.add(version)

        metrics = {}
        for metric_name, value in observation.get.items():
            metrics |= value if isinstance(value, dict) else {metric_name: value}
        log.info("%s holds %d rows", self.qualified(name), metrics["rows"])
        table = StoredTable(
            table_dir, df.schema.toNullable().jsonValue(), layout, metrics
        )
        with self.release() as txn:
            txn._changes.tables[name] = table
        return self.by_name(name)

    def refuse_loss(self, name: str, max_loss_ratio: float) -> None:
        """Raise if the row count fell by more than ``max_loss_ratio`` since the published release.

        A file truncated at a record boundary passes row-level validation, so only this check
        catches it. Both counts come from write metrics, so no data is scanned.
        """
        if published_table := self._published.tables.get(name):
            old_count = published_table.figures["rows"]
            new_count = self.figures(name)["rows"]
            if old_count and (old_count - new_count) / old_count > max_loss_ratio:
                raise DataQualityError(
                    f"{name} would go from {old_count} to {new_count} rows, and may lose {max_loss_ratio:.1%}"
                )

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view. Its query references tables and other views as ``{name}``."""
        with self.release() as txn:
            txn._changes.views[name] = query
            return txn.by_name(name)

    def keep_findings(self, name: str, audit: AuditResult) -> None:
        """Replace ``quarantine_<name>`` with a job's audit findings and log counts by reason."""
        if audit.findings is None:
            return
        table = f"quarantine_{name}"
        label = F.expr("concat(action, ' (', reason, ')')")
        self.replace(table, audit.findings, measures={"reasons": count_by_label(label)})
        for reason, count in sorted(self.figures(table).items()):
            if reason != "rows":
                log.warning("%s: %d %s, see %s", name, count, reason, table)

    def load(
        self,
        name: str,
        audit: AuditResult,
        layout: Layout = Layout(),
        measures: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Replace a table and its audit findings in one release, and return the stored table."""
        with self.release() as txn:
            write = partial(txn.replace, name, audit.rows, layout, measures)
            return run_concurrently(
                self.spark, [write, partial(txn.keep_findings, name, audit)]
            )[0]

    def admit(
        self, name: str, validation: ValidationPipeline, strict: bool
    ) -> DataFrame:
        """Save audit findings and return valid rows. If strict, raise first on quarantined rows."""
        audit = validation.audit()
        if strict:
            audit.raise_if_quarantined(name)
        self.keep_findings(name, audit)
        return audit.rows
