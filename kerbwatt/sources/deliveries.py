"""Versioned Parquet tables for merges and streams, committed one delivery (batch) at a time.

Plain Parquet has no row-level updates, and overwriting a table in place loses data if the job
fails. Each delivery is therefore written to a new directory and is committed only once Spark
writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbwatt.operators.joins import lookup
from kerbwatt.operators.ordering import keep_first
from kerbwatt.runtime import create_local_dataframe
from kerbwatt.sources.paths import escape_glob, glob

_COMMIT_PATH_PATTERN = re.compile(
    r"/version=(\d+)/delivery=([\w.-]+)/snapshot=(true|false)/attempt=\w+$"
)

_NUM_BUCKETS = 1 << 16


class _Commit(NamedTuple):
    version: int
    delivery: str
    is_snapshot: bool
    folder: str


class _DeliveryTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._known: list[_Commit] = []

    def deliveries(self) -> list[str]:
        """Return the names of committed deliveries, oldest first."""
        return [commit.delivery for commit in self._commits()]

    def _list(self, version: int | str) -> list[_Commit]:
        commits = []
        for marker in glob(
            self.spark, f"{escape_glob(self.path)}/version={version}/*/*/*/_SUCCESS"
        ):
            commit_dir = marker.removesuffix("/_SUCCESS")
            commit_version, delivery, snapshot_flag = _COMMIT_PATH_PATTERN.search(
                commit_dir
            ).groups()
            commits.append(
                _Commit(
                    int(commit_version), delivery, snapshot_flag == "true", commit_dir
                )
            )
        return sorted(commits)

    def _commits(self) -> list[_Commit]:
        """Return all commits in order, caching them so later calls only check for new versions."""
        while new_commits := self._list(
            self._known[-1].version + 1 if self._known else "*"
        ):
            self._known += new_commits
        return self._known

    def _read(self, commits: Sequence[_Commit], condition: str = "true") -> DataFrame:
        """Read the rows in ``commits`` that match ``condition``, including their ``version``."""
        schema = f"{self.schema}, bucket int, version bigint"
        stored_df = create_local_dataframe(self.spark, [], schema)
        if commits:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            stored_df = reader.parquet(
                *(escape_glob(commit.folder) for commit in commits)
            )
        return stored_df.filter(condition).select(*self.columns, "version")

    def _write(
        self, version: int, delivery: str, df: DataFrame, is_snapshot: bool = False
    ) -> None:
        commit_dir = (
            f"{self.path}/version={version}/delivery={delivery}"
            f"/snapshot={str(is_snapshot).lower()}/attempt=a{uuid.uuid4().hex}"
        )
        if not _COMMIT_PATH_PATTERN.search(commit_dir):
            raise ValueError(
                f"name deliveries with letters, digits and '_.-', not {delivery!r}"
            )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(commit_dir)


class AppendTable(_DeliveryTable):
    """An append-only table that commits each named delivery exactly once."""

    def append(self, delivery: str, df: DataFrame) -> None:
        """Append ``df`` unless this delivery has already been committed."""
        commits = self._commits()
        if all(commit.delivery != delivery for commit in commits):
            version = commits[-1].version + 1 if commits else 0
            self._write(version, delivery, df.select(*self.columns))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self._commits()).drop("version")


class KeyedTable(_DeliveryTable):
    """A merge-on-read table with one current row per key, from the latest delivery containing it.

    A delivery normally writes only its own rows. Every ``snapshot_every``-th writes a full snapshot
    instead, so reads never merge more than that many commits and older commits can be expired.

    Rows are clustered by a hash ``bucket`` of the ``found_by`` lookup columns, which default to all
    key columns. Lookups filter on the bucket, so Parquet skips the files and pages of other keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        found_by: Sequence[str] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys
        self.snapshot_every = snapshot_every
        self.found_by = found_by or keys
        struct_type = StructType.fromDDL(schema)
        typed_keys = (
            F.col(name).cast(struct_type[name].dataType) for name in self.found_by
        )
        self._bucket = F.pmod(F.hash(*typed_keys), F.lit(_NUM_BUCKETS)).alias("bucket")

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        snapshot_indices = (
            index for index, commit in enumerate(commits) if commit.is_snapshot
        )
        return commits[max(snapshot_indices, default=0) :]

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return keep_first(versioned_df, self.keys, [F.desc("version")])

    def upsert(self, delivery: str, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Key matching is null-safe."""
        live_commits = self._live_commits()
        version = live_commits[-1].version + 1 if live_commits else 0
        is_snapshot = len(live_commits) >= self.snapshot_every
        if is_snapshot:
            updates_df = df.select(*self.columns).withColumn("version", F.lit(version))
            df = self._newest(self._read(live_commits).unionByName(updates_df))
        clustered_df = df.select(*self.columns, self._bucket).hint(
            "rebalance", "bucket"
        )
        self._write(
            version, delivery, clustered_df.sortWithinPartitions("bucket"), is_snapshot
        )

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the ``found_by`` values in ``keys_of``.

        ``keys_of`` is evaluated twice, so it should be cheap to compute or materialized.
        """
        live_commits = self._live_commits()
        if keys_of is None or not live_commits:
            df = self._read(live_commits)
        else:
            buckets = (
                keys_of.select(self._bucket).agg(F.collect_set("bucket")).first()[0]
            )
            pruned_df = self._read(
                live_commits, f"bucket IN ({', '.join(map(str, buckets or [-1]))})"
            )
            lookup_keys = keys_of.select(*self.found_by).distinct()
            df = lookup(
                pruned_df, lookup_keys, self.found_by, "left_semi", match_nulls=True
            )
        return (self._newest(df) if len(live_commits) > 1 else df).drop("version")
