"""Helpers for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from meterlab.runtime import get_checkpoint_dir


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _open(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, such as ``file:/data`` or ``hdfs://name/data``."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a file written by :func:`create_json`."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file using :func:`create_file`."""
    create_file(spark, path, json.dumps(content).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a file by renaming a temporary file. ``path`` must not already exist."""
    fs, hadoop_path = _open(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists; is another job writing here?")
    _, temp_path = _open(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}.")


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory within the same file system."""
    fs, source = _open(spark, path)
    _, target = _open(spark, destination)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {destination}.")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new directory in shared storage that is deleted when the context exits."""
    path = create_scratch_dir(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = _open(spark, path)
        fs.delete(hadoop_path, True)


def _open(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
