"""Direct binary file I/O from Spark tasks, in a folder shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.files import join_path, resolve_hadoop_path


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its fully qualified URI. Raise if it is not empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    ):
        raise FileExistsError(f"{folder} is not empty")
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using Spark's default scheme and working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def task_file_name(suffix: str) -> str:
    """Return a file name that is stable across task attempts and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``name`` on success.

    This prevents failed or retried tasks from leaving partial or duplicate output files.
    """
    file_system, path = _resolve_filesystem(folder)
    tmp_path = join_path(path, f".{name}.{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(tmp_path, join_path(path, name))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def repartition_by_file(files_df: DataFrame, name: str) -> DataFrame:
    """Range-partition a file listing on column ``name``, with roughly one file per partition."""
    return files_df.repartitionByRange(max(files_df.count(), 1), name)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, path = uri.partition("://")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{quote(path, '/:@')}"
    )
