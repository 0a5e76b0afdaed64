"""Helpers for running vectorised text processing on small blocks of texts in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbwatt.runtime import get_checkpoint_dir

T = TypeVar("T")

# Result columns by name, each as an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any]

# Intermediate arrays are tens of times larger than the text; this size keeps them in CPU cache.
BLOCK_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]


def _ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    name = f"{_PACKAGE_DIR.name}-sources.zip"
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(name) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{get_checkpoint_dir(spark)}/{name}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path.toString())


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at 4 MB unless a limit is already set.

    Each task holds several off-heap copies of a batch, and text data fills Spark's 64 MB default.
    """
    _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def broadcast_model(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size so that each Python worker loads it once."""
    prepare_session(spark)
    return spark.sparkContext.broadcast(model)


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that converts columns to a record batch of ``schema``."""
    prepare_session(SparkSession.active())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def block_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices totalling about ``target_size``, never splitting a row."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(
    columns: Sequence[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split aligned text columns into row slices of about ``block_bytes`` bytes."""
    sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64 for texts in columns
    )
    return block_slices(sizes, block_bytes)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Arrow and Python require valid UTF-8."""
    return F.make_valid_utf8(text)


def release_memory() -> None:
    """Release unused memory to the OS so that reused workers do not retain their peak footprint."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    compute: Callable[..., Columns], schema: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps one or more text columns to a struct of ``schema``.

    ``compute`` receives one Arrow array per column and must return the same number of rows. Only
    the text columns are sent to Python, so other columns may have any name and type.
    """
    build_batch = batch_builder(schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for span in text_slices(columns, block_bytes):
                yield build_batch(
                    compute(*(texts[span] for texts in columns))
                ).to_struct_array()
            release_memory()

    udf = F.arrow_udf(evaluate, StructType.fromDDL(schema))

    def apply_udf(*texts: Column | str) -> Column:
        fields = (
            sanitize_utf8(text).alias(f"text_{i}") for i, text in enumerate(texts)
        )
        return udf(F.struct(*fields))

    return apply_udf


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    names = df.select(struct_col).schema[0].dataType.names
    return df.withColumns({name: struct_col[name] for name in names})


def map_text_blocks(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each partition, in blocks of about ``block_bytes`` of ``text``.

    ``compute`` may return any number of rows.
    """
    build_batch = batch_builder(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_blocks() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    batch[span] for span in text_slices([batch["text"]], block_bytes)
                )
                release_memory()

        yield from map(build_batch, compute(iter_blocks()))
        release_memory()

    return df.withColumn("text", sanitize_utf8("text")).mapInArrow(evaluate, schema)
