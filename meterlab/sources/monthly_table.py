"""A versioned, month-partitioned Parquet table with atomic, incremental writes.

Each write puts its new rows in one directory and tombstones (the keys of replaced or deleted rows)
in another. It then commits a small manifest that lists the active directories::

    readings/version=0/month=2008-03/    readings/version=1/month=2008-03/
    readings_removed/version=1/month=2008-03/
    readings/_versions/0000000001.json: {"months": {"2008-03": [0, 1]}, "removals": ...}

Readers skip rows that have a tombstone in a later version (merge-on-read). Compaction rewrites
months that have accumulated many directories. Uncommitted writes are invisible and are overwritten
by the next attempt. This module never deletes committed directories. A table supports only one
writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.functions.calendar import month_label, wall_clock
from meterlab.operators.joins import (
    lookup,
    prefilter_by_days,
    split_by_bloom_filter,
    time_bucketed_key,
)
from meterlab.operators.series import repartition_by_month
from meterlab.runtime import default_settings, estimate_size_bytes
from meterlab.schema import DAY, METER, MONTH, READING_KEY, TS
from meterlab.sources import storage

VERSION = "version"

# Months with more directories than this are compacted automatically after a change.
MAX_FOLDERS_PER_MONTH = 32

_SMALL_CHANGE_BYTES = 32 * 2**20
# Up to this combined size of data and tombstones, reads skip the Bloom filter and join all rows.
_SMALL_TABLE_BYTES = 2**20
# Use small splits: each compaction task sorts its input, which takes about 20x the on-disk size.
_COMPACTION_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "64k",
}

VersionsByMonth = dict[str, list[int]]


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version.

    ``columns`` maps column names to SQL types. ``months`` and ``removals`` map each month to the
    versions containing its data and its tombstones, respectively. ``first_version`` is the last
    version that replaced the whole table. ``last_batch`` is the latest committed micro-batch ID.
    """

    version: int
    first_version: int
    columns: dict[str, str]
    months: VersionsByMonth = field(default_factory=dict)
    removals: VersionsByMonth = field(default_factory=dict)
    last_batch: int = -1

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def partitions(
        self, months: Collection[str] | None = None
    ) -> list[tuple[int, str]]:
        """Return the (version, month) partitions for ``months``, or for the whole table."""
        return _list_partitions(self.months, months)

    def changes(self, month: str) -> list[int]:
        """Return the version of each data or tombstone directory needed to read ``month``."""
        return sorted(self.months.get(month, []) + self.removals.get(month, []))


@dataclass(frozen=True)
class MonthlyTable:
    """A table at ``path``, partitioned by month of ``time_column``, with files sorted by ``key``.

    If ``batch_id`` is set, each commit records it as the last committed micro-batch. Pass
    ``by_time`` to write without a shuffle when rows are already clustered by time, with few months
    per task.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = tuple(READING_KEY)
    time_column: str = TS
    batch_id: int | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return not self._is_free(0)

    def next_version(self) -> int:
        """Find the next version by binary search, as streams create too many manifests to list."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=self._is_free)

    def snapshot(self) -> Snapshot:
        """Load the latest committed snapshot."""
        latest_version = self.next_version() - 1
        if latest_version < 0:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return Snapshot(**storage.read_json(self.spark, self._record(latest_version)))

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. If ``months`` is given, only those partitions are listed."""
        return self.read_with_month(months).drop(MONTH)

    def read_with_month(self, months: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``month`` column to allow partition pruning."""
        scanned_df, merged_df = self._current_rows(months)
        return (
            scanned_df if merged_df is None else scanned_df.unionByName(merged_df)
        ).drop(VERSION)

    def read_days(self, days: DataFrame) -> DataFrame:
        """Read the current rows matching a materialized :func:`distinct_meter_days` result."""
        date_range_df = days.agg(
            F.min(DAY), F.max(DAY), F.collect_set(month_label(DAY))
        )
        first_day, last_day, months = date_range_df.first()
        df = self.read(months)
        if not months:
            return df
        bounds = map(
            wall_clock,
            map(datetime.combine, (first_day, last_day), (time.min, time.max)),
        )
        in_range_df = df.filter(F.col(self.time_column).between(*bounds))
        candidates_df = prefilter_by_days(in_range_df, days, self.time_column)
        with_day_df = candidates_df.withColumn(DAY, F.to_date(self.time_column))
        return lookup(with_day_df, days, [METER, DAY], "semi").select(df.columns)

    def read_plain(self) -> DataFrame:
        """Read every Parquet file under the table path, as a tool unaware of versions would."""
        reader = self.spark.read.schema(self.snapshot().ddl)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def create(self, schema: str) -> None:
        """Create an empty table from a DDL schema string if the table does not exist."""
        if not self.exists():
            self._commit(
                Snapshot(0, 0, dict(self.spark.createDataFrame([], schema).dtypes))
            )

    def overwrite(self, df: DataFrame, by_time: bool = False) -> None:
        """Commit a version that replaces the table's data and schema with those of ``df``."""
        version = self.next_version()
        months = self._write(self.path, version, df, {}, by_time)
        self._commit(Snapshot(version, version, dict(df.dtypes), months))

    def append(self, df: DataFrame) -> None:
        """Commit a version that appends ``df``."""
        self.change(df)

    def upsert(self, df: DataFrame) -> None:
        """Commit a version that upserts ``df`` by key. ``df`` must be materialized."""
        self.change(df, removed=df)

    def change(
        self, df: DataFrame, removed: DataFrame | None = None, by_time: bool = False
    ) -> None:
        """Commit a version that deletes the keys in ``removed`` and inserts ``df``.

        ``removed`` must also include the time column. Only these two DataFrames are written,
        unless a month is due for compaction.
        """
        snapshot = self.snapshot()
        if removed is not None and snapshot.months:
            tombstones_df = removed.select(
                *dict.fromkeys([*self.key, self.time_column])
            )
            removals = self._write(
                self._removals_path,
                snapshot.version + 1,
                tombstones_df,
                snapshot.removals,
            )
            snapshot = replace(snapshot, removals=removals)
        self._add(df, snapshot, by_time)
        self.compact(MAX_FOLDERS_PER_MONTH)

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite each month with more than ``max_folders`` directories into one, and commit.

        For large months, only rows that may match a tombstone are shuffled.
        """
        snapshot = self.snapshot()
        fragmented_months = {
            month
            for month in snapshot.months
            if len(snapshot.changes(month)) > max_folders
        }
        if fragmented_months:
            months = {
                month: snapshot.months[month]
                for month in snapshot.months.keys() - fragmented_months
            }
            removals = {
                month: versions
                for month, versions in snapshot.removals.items()
                if month in months
            }
            existing_df = self._scan(
                self.path, snapshot.partitions(fragmented_months), snapshot
            )
            by_time = estimate_size_bytes(existing_df) > _SMALL_CHANGE_BYTES
            df, merged_df = self._current_rows(fragmented_months)
            if merged_df is not None:
                merged_df = (
                    repartition_by_month(merged_df, self.time_column)
                    if by_time
                    else merged_df
                )
                df = df.unionByName(merged_df)
            with (
                default_settings(self.spark, _COMPACTION_SPLIT_SETTINGS)
                if by_time
                else nullcontext()
            ):
                self._add(
                    df, replace(snapshot, months=months, removals=removals), by_time
                )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by superseded versions and uncommitted writes."""
        snapshot, unused = self.snapshot(), []
        roots = {self.path: snapshot.months, self._removals_path: snapshot.removals}
        for root, versions_by_month in roots.items():
            referenced = {
                _partition_path(root, *partition)
                for partition in _list_partitions(versions_by_month)
            }
            for version_dir in self._subfolders(root, VERSION):
                month_dirs = self._subfolders(version_dir, MONTH)
                unused += (
                    [version_dir]
                    if referenced.isdisjoint(month_dirs)
                    else sorted(set(month_dirs) - referenced)
                )
        return unused

    def retire_unused(self) -> str:
        """Move the :meth:`unused_folders` to a new archive beside the table and return its path.

        Nothing is deleted: retention of the archived directories is up to the table's owner.
        """
        archive_dir = f"{self.path}_retired/{uuid.uuid4().hex}"
        parent_dir = self.path.rpartition("/")[0]
        for folder in self.unused_folders():
            storage.move(
                self.spark, folder, archive_dir + folder.removeprefix(parent_dir)
            )
        return archive_dir

    @property
    def _removals_path(self) -> str:
        return f"{self.path}_removed"

    def _current_rows(
        self, months: Collection[str] | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows that bypass the tombstone join and those that survive it, if it runs."""
        snapshot = self.snapshot()
        df = self._scan(self.path, snapshot.partitions(months), snapshot)
        tombstone_partitions = _list_partitions(snapshot.removals, months)
        if not tombstone_partitions:
            return df, None
        tombstones_df = self._scan(self._removals_path, tombstone_partitions, snapshot)
        latest_tombstones_df = tombstones_df.groupBy(*self.key, MONTH).agg(
            F.max(VERSION).alias("removed_in")
        )
        if (
            estimate_size_bytes(df) + estimate_size_bytes(tombstones_df)
            <= _SMALL_TABLE_BYTES
        ):
            candidates_df, unaffected_df = df, df.limit(0)
        else:
            is_older = F.col(VERSION) < max(
                version for version, _ in tombstone_partitions
            )
            candidates_df, unaffected_df = split_by_bloom_filter(
                df.filter(is_older), tombstones_df, time_bucketed_key(self.key)
            )
            unaffected_df = unaffected_df.unionByName(df.filter(~is_older))
            # Force a sort-merge join: sorted keys compress so well that Spark would otherwise
            # broadcast millions of them.
            latest_tombstones_df = latest_tombstones_df.hint("merge")
        joined_df = candidates_df.join(latest_tombstones_df, [*self.key, MONTH], "left")
        return unaffected_df, joined_df.filter(
            f"{VERSION} >= coalesce(removed_in, 0)"
        ).select(df.columns)

    def _scan(
        self, root: str, partitions: list[tuple[int, str]], snapshot: Snapshot
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{snapshot.ddl}, {VERSION} int, {MONTH} string"
        )
        paths = [_partition_path(root, *partition) for partition in partitions]
        df = reader.option("basePath", root).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can eliminate downstream joins.
        return df if paths else df.limit(0)

    def _add(self, df: DataFrame, base: Snapshot, by_time: bool = False) -> None:
        version = base.version + 1
        months = self._write(
            self.path, version, df.select(*base.columns), base.months, by_time
        )
        self._commit(replace(base, version=version, months=months))

    def _write(
        self,
        root: str,
        version: int,
        df: DataFrame,
        versions_by_month: VersionsByMonth,
        by_time: bool = False,
    ) -> VersionsByMonth:
        """Write ``df`` as a version under ``root`` and return the updated ``versions_by_month``.

        Unless ``by_time`` is set, small writes produce one file per month and large writes are
        repartitioned by day. Rebalancing splits any partition still too large for one task.
        """
        output_df = df.withColumn(MONTH, month_label(self.time_column))
        if not by_time:
            is_small = estimate_size_bytes(df) <= _SMALL_CHANGE_BYTES
            rebalance_key = F.col(MONTH) if is_small else F.to_date(self.time_column)
            output_df = (
                output_df.withColumn("lot", rebalance_key)
                .hint("rebalance", "lot")
                .drop("lot")
            )
        sorted_df = output_df.sortWithinPartitions(MONTH, *self.key)
        version_dir = f"{root}/{VERSION}={version}"
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(MONTH).parquet(version_dir, compression="zstd")
        written_months = (
            path.rpartition("=")[2] for path in self._subfolders(version_dir, MONTH)
        )
        return versions_by_month | {
            month: [*versions_by_month.get(month, []), version]
            for month in written_months
        }

    def _commit(self, snapshot: Snapshot) -> None:
        if self.batch_id is not None:
            snapshot = replace(snapshot, last_batch=self.batch_id)
        storage.create_json(
            self.spark, self._record(snapshot.version), asdict(snapshot)
        )

    def _is_free(self, version: int) -> bool:
        return not storage.exists(self.spark, self._record(version))

    def _record(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010}.json"

    def _subfolders(self, folder: str, partition_column: str) -> list[str]:
        names = storage.list_names(self.spark, folder)
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{partition_column}=")
        ]


def distinct_meter_days(readings_df: DataFrame) -> DataFrame:
    """Return the distinct (meter, day) pairs in ``readings_df``."""
    return readings_df.select(METER, F.to_date(TS).alias(DAY)).distinct()


def _list_partitions(
    versions_by_month: VersionsByMonth, months: Collection[str] | None = None
) -> list[tuple[int, str]]:
    return [
        (version, month)
        for month, versions in sorted(versions_by_month.items())
        if months is None or month in months
        for version in versions
    ]


def _partition_path(root: str, version: int, month: str) -> str:
    return f"{root}/{VERSION}={version}/{MONTH}={month}"
