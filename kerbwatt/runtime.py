"""Spark session setup and runtime utilities shared by all jobs."""

from __future__ import annotations

import re
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SMALL_FILE_BYTES = 1 << 17
SMALL_FILES_PER_TASK = 256

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates several hundred classes; the default cache of 100 would recompile them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("kerbwatt")
    builder = builder.config(map=SESSION_DEFAULTS | dict(conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if configured_dir is None and not re.fullmatch(
                r"local(\[.*\])?", sc.master
            ):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kerbwatt-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, for jobs with no output location."""
    return f"{get_checkpoint_dir(spark)}/kerbwatt-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the materialized DataFrame and aggregate metrics observed in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


def get_input_files(rows: DataFrame) -> list[str]:
    """Return the same URIs as ``rows.inputFiles()``, avoiding its two JVM calls per file."""
    string_utils = rows.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    joined_uris = string_utils.join("\n", rows._jdf.inputFiles())
    return joined_uris.split("\n") if joined_uris else []


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of few files across all cores by a unique ``key``, before expensive work.

    Spark sizes tasks by bytes and cannot split a row group, so a dense input may end up in a
    single task. An input with at least one file per core is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if len(get_input_files(rows)) < parallelism
        else rows
    )


def coalesce_small_files(scan: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` from a file scan, coalescing its small files into fewer partitions.

    Spark counts every file as at least 4 MB, so thousands of tiny files produce hundreds of nearly
    empty partitions, adding overhead to every later pass. Larger files keep their partitioning.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, len(get_input_files(scan)) // SMALL_FILES_PER_TASK
    )
    is_small = F.col("_metadata.file_size") < SMALL_FILE_BYTES
    large_files_df, small_files_df = (
        scan.where(predicate).select(*columns) for predicate in (~is_small, is_small)
    )
    return large_files_df.union(small_files_df.coalesce(num_partitions))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to increase parallelism before a step with high fan-out.

    The partition count is explicit because adaptive query execution sizes tasks by their input.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def memoize(func: Callable[[], T]) -> Callable[[], T]:
    """Cache the result or exception of ``func``. Concurrent callers wait for a single call."""
    lock, future = threading.Lock(), Future()

    def wrapper() -> T:
        with lock:
            if not future.done():
                try:
                    future.set_result(func())
                except Exception as error:
                    future.set_exception(error)
        return future.result()

    return wrapper


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All steps finish before the first exception, if any, is raised.
    """
    inherit_job_properties = inheritable_thread_target(spark)
    wrapped_steps = [inherit_job_properties(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(len(wrapped_steps), 1)) as pool:
        futures = [pool.submit(step) for step in wrapped_steps]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed.

    Task code must reference these functions directly. Accessing them through the module would
    also serialize everything it imports.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
