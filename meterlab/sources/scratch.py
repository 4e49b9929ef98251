"""Scratch storage for intermediate results, in a directory shared by all executors."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterlab.runtime import default_settings
from meterlab.sources import storage

TableWriter = Callable[[DataFrame], DataFrame]

# Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_PACKAGE_DIR = Path(__file__).parent.parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits.

    Like a checkpoint, this truncates lineage and survives executor loss. The table is also
    compressed, supports column pruning and can be counted without scanning its data.
    """
    return _write_temp_table(
        storage.create_scratch_dir(rows.sparkSession, "table"), rows
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[TableWriter]:
    """Yield a writer like :func:`store` whose tables are deleted when the context exits."""
    with storage.temporary_folder(spark, "tables") as folder:
        yield partial(_write_temp_table, folder)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory, clean up shuffle files and read the data back."""
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            file.endswith(_ARCHIVE_NAME) for file in sc.listFiles
        ):
            path = f"{storage.create_scratch_dir(spark, 'code')}/{_ARCHIVE_NAME}"
            storage.create_file(spark, path, _zip_package())
            sc.addPyFile(path)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _write_temp_table(folder: str, rows: DataFrame) -> DataFrame:
    return write_table(rows, f"{folder}/{uuid.uuid4().hex}")
