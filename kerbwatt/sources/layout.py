"""Physical table layouts that enable data skipping and shuffle-free joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

# Output files are assigned to tasks by hash, so extra tasks are needed to balance the load.
_WRITERS_PER_CORE = 4


@dataclass(frozen=True)
class Layout:
    """The partitioning, bucketing and sort order of a table.

    Attributes:
        folders: Low-cardinality partition columns, with one directory per value.
        order: Sort columns. Sorting narrows the min/max statistics of each Parquet row group and
            page. Unbucketed tables are sorted across files, and ending with a unique column lets
            a hot key span several files.
        bucket_by: Column hashed to assign rows to ``buckets``. A lookup reads a single bucket,
            and tables with matching bucketing are joined bucket by bucket.
        buckets: Number of buckets.
        skewed: Whether one value of ``bucket_by`` may account for much of the table. If so, its
            bucket is written by multiple tasks.
    """

    folders: Sequence[str] = ()
    order: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 0
    skewed: bool = False

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for writing with this layout."""
        if not self.bucket_by:
            range_keys = (*self.folders, *self.order)
            return df.repartitionByRange(*range_keys) if range_keys else df
        bucket_id = F.pmod(F.hash(self.bucket_by), F.lit(self.buckets))
        if self.skewed:
            return (
                df.withColumn("_bucket", bucket_id)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
        if not self.folders:
            return df.repartition(self.buckets, self.bucket_by)
        # Each bucket has one file per table partition, and separate tasks can write those files.
        num_tasks = _WRITERS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(max(self.buckets, num_tasks), bucket_id, *self.folders)

    def writer(self, repartitioned_df: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer for a DataFrame repartitioned by :meth:`deal`."""
        if self.bucket_by:
            writer = repartitioned_df.write.bucketBy(self.buckets, self.bucket_by)
            writer = writer.sortBy(*self.order) if self.order else writer
        elif self.order:
            writer = repartitioned_df.sortWithinPartitions(
                *self.folders, *self.order
            ).write
        else:
            writer = repartitioned_df.write
        return (writer.partitionBy(*self.folders) if self.folders else writer).format(
            "parquet"
        )

    def clauses(self) -> str:
        """Return the partitioning and bucketing clauses for ``CREATE TABLE``."""
        clauses = (
            [f"PARTITIONED BY ({', '.join(self.folders)})"] if self.folders else []
        )
        if self.bucket_by:
            sort_clause = f"SORTED BY ({', '.join(self.order)})" if self.order else ""
            clauses.append(
                f"CLUSTERED BY ({self.bucket_by}) {sort_clause} INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)
