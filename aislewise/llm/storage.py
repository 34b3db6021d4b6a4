"""Helpers for reading and writing binary files directly from tasks, on any filesystem that PyArrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark would resolve."""
    hadoop_path, filesystem = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its qualified path. Raise ``FileExistsError`` if the path already exists."""
    hadoop_path, filesystem = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def open_file(path: str) -> pa.NativeFile:
    """Open a qualified path for random-access reads."""
    filesystem, file_path = _resolve_arrow_path(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks leave no partial file at ``path``."""
    filesystem, file_path = _resolve_arrow_path(path)
    temp_path = f"{file_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    scheme, host, file_path = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", path).groups(
        ""
    )
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, root.rstrip("/") + file_path
