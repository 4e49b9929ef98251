"""Storage for job output tables and their registration as SQL views or catalog tables."""

import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from meterlab.runtime import run_concurrently
from meterlab.schema import MONTH
from meterlab.sources import storage
from meterlab.sources.monthly_table import VERSION, MonthlyTable

# Prevents jobs that share a session from reading each other's temporary view of the same name.
_VIEW_LOCK = threading.Lock()


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under ``root``, with one directory per table.

    Tables are published as temporary views, or as external tables if ``database`` is set.
    Result tables are written as ``file_format``; readings tables are always Parquet.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    file_format: Literal["parquet", "csv"] = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty warehouse in shared storage, deleted when the application exits."""
        return cls(spark, storage.create_scratch_dir(spark, purpose))

    def path(self, name: str) -> str:
        """Return the path of a table's directory."""
        return f"{self.root.rstrip('/')}/{name}"

    def section(self, name: str) -> "Warehouse":
        """Return a warehouse rooted at a subdirectory, to namespace one job's tables."""
        return replace(self, root=self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table and read it back."""
        self._writer(df).save(self.path(name))
        return self.read(name, like=df)

    def write_by_month(
        self, name: str, df: DataFrame, dynamic_overwrite: bool = False
    ) -> DataFrame:
        """Like :meth:`write`, but partition by ``month``.

        With ``dynamic_overwrite``, partitions for months absent from ``df`` are preserved.
        """
        sort_columns = [MONTH, *map(F.asc_nulls_last, df.columns)]
        sorted_df = df.hint("rebalance", MONTH).sortWithinPartitions(sort_columns)
        writer = self._writer(sorted_df).partitionBy(MONTH)
        mode = "dynamic" if dynamic_overwrite else "static"
        writer.option("partitionOverwriteMode", mode).save(self.path(name))
        return self.read(name, like=df)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently using :meth:`write`."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a result table using the schema of ``like``, or infer the schema if omitted."""
        reader = self.spark.read.format(self.file_format).option("header", True)
        if like is None:
            return reader.option("inferSchema", True).load(self.path(name))
        return reader.schema(like.schema).load(self.path(name)).select(like.columns)

    def write_version(self, name: str, version: int, df: DataFrame) -> DataFrame:
        """Overwrite one version partition of an auxiliary table, such as a commit's ledger rows."""
        return replace(self, file_format="parquet").write(
            f"{name}/{VERSION}={version}", df
        )

    def read_versions(
        self, name: str, versions: Iterable[int], schema: str
    ) -> DataFrame:
        """Read an auxiliary table's partitions for ``versions``, returning no rows if none exist.

        End ``schema`` with ``version int`` to include the partition column.
        """
        requested_partitions = {f"{VERSION}={version}" for version in versions}
        existing_partitions = requested_partitions.intersection(
            storage.list_names(self.spark, self.path(name))
        )
        reader = self.spark.read.schema(schema)
        if existing_partitions and schema.endswith(f"{VERSION} int"):
            reader = reader.option("basePath", self.path(name))
        return reader.parquet(
            *(
                self.path(f"{name}/{partition}")
                for partition in sorted(existing_partitions)
            )
        )

    def readings(self, name: str) -> MonthlyTable:
        """Return a handle to a readings table, which may not exist yet."""
        return MonthlyTable(self.spark, self.path(name))

    def publish(self, name: str) -> DataFrame:
        """Register a readings table's current version for SQL queries and read it back by name."""
        table = self.readings(name)
        if self.database is None:
            return publish_view(table.read_with_month(), name)
        qualified_name = f"`{self.database}`.`{name}`"
        if table.snapshot().removals:
            # Compact first: a catalog table reads whole partitions and cannot apply tombstones.
            table.compact()
        _register_external_table(table, qualified_name)
        return self.spark.table(qualified_name)

    def finished(self, job: str) -> dict[str, str]:
        """Return a restartable job's completed steps, each with its latest input metadata."""
        progress_dir = self.path(f"_finished/{job}")
        steps: dict[str, str] = {}
        for name in storage.list_names(self.spark, progress_dir):
            steps |= storage.read_json(self.spark, f"{progress_dir}/{name}")
        return steps

    def mark_finished(self, job: str, steps: Mapping[str, str]) -> None:
        """Record completed steps, each with metadata describing its inputs."""
        progress_dir = self.path(f"_finished/{job}")
        sequence_number = len(storage.list_names(self.spark, progress_dir))
        storage.create_json(
            self.spark, f"{progress_dir}/{sequence_number:010}.json", steps
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format).option("header", True).mode("overwrite")
        )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return the view as a DataFrame."""
    with _VIEW_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


def _register_external_table(table: MonthlyTable, name: str) -> None:
    """Register the current snapshot as an external table, without moving or deleting data."""
    spark, snapshot = table.spark, table.snapshot()
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; it is left as it is."
            )
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({snapshot.ddl}) USING parquet "
        f"PARTITIONED BY ({VERSION} int, {MONTH} string) LOCATION {{path}}",
        path=table.path,
    )
    partition_specs = [
        f"PARTITION ({VERSION} = {version}, {MONTH} = '{month}')"
        for version, month in snapshot.partitions()
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_specs)}")
