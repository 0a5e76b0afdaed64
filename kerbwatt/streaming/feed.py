"""Base class for streaming jobs with a file source, a checkpoint and a ``foreachBatch`` sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbwatt.plans.silver.layer import Silver
from kerbwatt.sources.raw import SCHEMAS


class Feed(ABC):
    """Streams one raw table's Parquet files from a directory and updates tables at ``location``.

    ``silver`` provides the settings and the zone and station reference data that incoming rows are
    joined to. These are read once, when the feed is created.

    The checkpoint is stored under the same location. On restart, an incomplete micro-batch is
    replayed with the same rows and ID. Because :meth:`store` is idempotent, this gives
    exactly-once semantics.
    """

    raw_table: ClassVar[str]

    def __init__(self, silver: Silver, location: str) -> None:
        self.spark = silver.spark
        self.settings = silver.settings
        self.location = location

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. Aggregations emit only changed rows (update mode)."""
        return stream_df

    @abstractmethod
    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        """Write one micro-batch. Must be idempotent, including after a partial write."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the stored result for all input processed so far."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Poll ``input_dir`` every ``interval`` (e.g. "5 minutes"), or stop once caught up if unset."""
        reader = self.spark.readStream.schema(SCHEMAS[self.raw_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, epoch_id: self.store(f"batch-{epoch_id}", batch_df)
            )
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all new files and return :meth:`current`."""
        self.start(input_dir, files_per_batch).awaitTermination()
        return self.current()
