"""File system utilities built on the Hadoop FileSystem API, which PySpark does not expose."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import ExitStack, closing, contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Top-level entries that a completed or interrupted Spark write leaves in its output directory.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_SUCCESS,_temporary,.*.crc,.spark-staging-*}"


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(path) or ()
    )


def find_last_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the lexicographically last glob match in a directory, or None if nothing matches."""
    file_system, path = _resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    matches = file_system.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically. Raise FileExistsError if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"another job has written {location}")


def has_files(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory exists and contains any files, searching recursively."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return file_system.exists(path) and file_system.listFiles(path, True).hasNext()


def _require_replaceable(spark: SparkSession, location: str) -> None:
    """Raise if the location contains anything but Spark output, to guard against mistyped paths."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        spark_outputs = glob(spark, f"{escape_glob(location)}/{_SPARK_OUTPUT_GLOB}")
        if len(file_system.listStatus(path)) > len(spark_outputs):
            raise FileExistsError(f"{location} holds files that Spark did not write")


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"{source} could not be renamed to {target}")


@contextmanager
def replace_folders(
    spark: SparkSession, location: str, names: Collection[str]
) -> Iterator[str]:
    """Yield a staging directory whose named subdirectories replace those in ``location`` on exit.

    If the block or a rename fails, all moves are rolled back. Replaced directories are backed up to
    ``_earlier/<time>/<name>``, which Spark readers skip. Only the staging directory is deleted.
    """
    for name in names:
        _require_replaceable(spark, f"{location}/{name}")
    attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = f"{location}/_draft-{attempt_id}"
    try:
        yield staging_dir
        with ExitStack() as rollback:
            for name in names:
                output_dir = f"{location}/{name}"
                moves = [(f"{staging_dir}/{name}", output_dir)]
                if exists(spark, output_dir):
                    moves.insert(
                        0, (output_dir, f"{location}/_earlier/{attempt_id}/{name}")
                    )
                for source, target in moves:
                    _move(spark, source, target)
                    rollback.callback(_move, spark, target, source)
            rollback.pop_all()
    finally:
        file_system, path = _resolve_hadoop_path(spark, staging_dir)
        file_system.delete(path, True)
