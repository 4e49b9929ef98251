"""Streaming gap filling and outage alerts.

Both jobs expect each meter's batches in event-time order; rows within a batch may be unordered.
Their only state is a *tail* of at most ``max_gap + 1`` rows per meter. Each batch loads and updates
the tails of only the meters it contains. A reading at or before the end of its meter's tail is too
late to process. It is quarantined in :meth:`TailStateJob.late_readings` with a warning, and is
included when the readings go through batch cleaning.
"""

import logging
from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.aggregates import null_unless
from meterlab.functions.calendar import wall_clock
from meterlab.operators.gaps import IS_PROVISIONAL, MAX_GAP_ROWS, fill_gaps
from meterlab.operators.joins import lookup
from meterlab.operators.ranks import top_n_per_group
from meterlab.operators.runs import label_gaps
from meterlab.operators.series import partition_into_blocks, build_deduplicated_series
from meterlab.runtime import cached, materialize
from meterlab.schema import METER, POWER, READING_KEY, TS, WAS_FILLED
from meterlab.sources.monthly_table import VERSION, MonthlyTable
from meterlab.sources.warehouse import Warehouse
from meterlab.streaming.jobs import TableStreamJob

log = logging.getLogger(__name__)

# Write a full snapshot of all tails at this interval to limit the directories each batch reads.
BATCHES_PER_FULL_TAIL = 8

_POWER_SCHEMA = f"{METER} bigint, {TS} timestamp_ntz, {POWER} double"


class TailStateJob(TableStreamJob):
    """A job over power readings that keeps the tail of each series as state between batches."""

    tail_schema: ClassVar[str]

    def __init__(self, warehouse: Warehouse, max_gap: int = MAX_GAP_ROWS) -> None:
        super().__init__(warehouse)
        self.max_gap = max_gap

    @abstractmethod
    def advance(
        self, tail_df: DataFrame, readings_df: DataFrame, table: MonthlyTable
    ) -> None:
        """Save the updated tail state, then commit the batch's output to ``table``."""

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(*READING_KEY, POWER)

    def commit(self, batch_df: DataFrame, table: MonthlyTable) -> None:
        meters_df = materialize(batch_df.select(METER).distinct())
        with cached(self.tail_after(table.batch_id - 1, meters_df)) as tail_df:
            self.advance(
                tail_df, self._set_late_aside(batch_df, tail_df, table.batch_id), table
            )

    def tail_after(self, batch_id: int, meters: DataFrame | None = None) -> DataFrame:
        """Return tails as of a batch for materialized ``meters`` or all; empty before batch 0."""
        versions = range(batch_id - batch_id % BATCHES_PER_FULL_TAIL, batch_id + 1)
        schema = f"{self.tail_schema}, {VERSION} int"
        tails_df = self.warehouse.read_versions(f"{self.name}_tail", versions, schema)
        if meters is not None:
            tails_df = lookup(tails_df, meters, [METER], "semi")
        versioned_df = tails_df.withColumn(
            "latest", F.max(VERSION).over(Window.partitionBy(METER))
        )
        return versioned_df.filter(F.col(VERSION) == F.col("latest")).drop(
            VERSION, "latest"
        )

    def save_tail(self, tail_df: DataFrame, batch_id: int) -> None:
        """Write the updated tails for the meters in a batch."""
        if batch_id and batch_id % BATCHES_PER_FULL_TAIL == 0:
            tail_df = tail_df.unionByName(
                self.tail_after(batch_id - 1).join(tail_df, METER, "anti")
            )
        self.warehouse.write_version(f"{self.name}_tail", batch_id, tail_df)

    def late_readings(self) -> DataFrame:
        """Return readings that arrived after newer readings for their meter were processed."""
        batch_ids = range(self.table.snapshot().last_batch + 1)
        return self.warehouse.read_versions(
            f"{self.name}_late", batch_ids, _POWER_SCHEMA
        )

    def _set_late_aside(
        self, batch_df: DataFrame, tail_df: DataFrame, batch_id: int
    ) -> DataFrame:
        (max_seen_ts,) = tail_df.agg(F.max(TS)).first()
        if (
            max_seen_ts is None
            or batch_df.filter(F.col(TS) <= wall_clock(max_seen_ts)).isEmpty()
        ):
            return batch_df
        watermarks_df = tail_df.groupBy(METER).agg(F.max(TS).alias("seen_until"))
        joined_df = lookup(batch_df, watermarks_df, [METER], "left", spread_by=TS)
        is_late = F.coalesce(F.col(TS) <= F.col("seen_until"), F.lit(False))
        late_df = joined_df.filter(is_late).select(batch_df.columns)
        if n_late := self.warehouse.write_version(
            f"{self.name}_late", batch_id, late_df
        ).count():
            late_dir = self.warehouse.path(f"{self.name}_late")
            log.warning(
                "Set %d readings that came out of order aside in %s", n_late, late_dir
            )
        return joined_df.filter(~is_late).select(batch_df.columns)


class GapFilling(TailStateJob):
    """Fills missing power as batch cleaning does and appends each reading once it is final.

    A short trailing gap is buffered in the tail until power resumes or the gap exceeds ``max_gap``.
    """

    name = "filled_readings"
    schema = f"{_POWER_SCHEMA}, {WAS_FILLED} boolean"
    tail_schema = f"{schema}, {IS_PROVISIONAL} boolean"

    def advance(
        self, tail_df: DataFrame, readings_df: DataFrame, table: MonthlyTable
    ) -> None:
        raw_tail_df = tail_df.select(
            *READING_KEY,
            null_unless(POWER, ~F.col(WAS_FILLED)).alias(POWER),
            (~F.col(IS_PROVISIONAL)).alias("is_released"),
        )
        combined_df = raw_tail_df.unionByName(
            readings_df.withColumn("is_released", F.lit(False))
        )
        blocks = partition_into_blocks(combined_df, [POWER, "is_released"])
        with cached(fill_gaps(blocks, [POWER], self.max_gap)) as filled_df:
            latest_df = top_n_per_group(
                filled_df, [METER], [F.desc(TS)], self.max_gap + 1
            )
            self.save_tail(latest_df.select(tail_df.columns), table.batch_id)
            table.append(
                filled_df.filter(~F.col("is_released") & ~F.col(IS_PROVISIONAL))
            )

    def read(self) -> DataFrame:
        """Return committed readings plus buffered ones, filled as if the stream ended now."""
        provisional_df = self.tail_after(self.table.snapshot().last_batch).filter(
            IS_PROVISIONAL
        )
        return self.table.read().unionByName(provisional_df.drop(IS_PROVISIONAL))


class OutageAlerts(TailStateJob):
    """Raises one alert when a gap becomes too long to fill, and clears it when power resumes.

    The tail holds each meter's last row and the first rows of each open gap, so the same alert can
    be recomputed when power resumes.
    """

    name = "outage_alerts"
    schema = f"{METER} bigint, start_ts timestamp_ntz, alert_ts timestamp_ntz, cleared_ts timestamp_ntz"
    key = (METER, "start_ts")
    time_column = "start_ts"
    tail_schema = _POWER_SCHEMA

    def advance(
        self, tail_df: DataFrame, readings_df: DataFrame, table: MonthlyTable
    ) -> None:
        is_missing = F.col("is_missing")
        row_num = F.col("row_in_run")
        alert_row = self.max_gap + 1
        in_tail = F.col("is_open") & (
            (is_missing & (row_num <= alert_row)) | (row_num == F.col("run_size"))
        )
        labelled_df = label_gaps(
            build_deduplicated_series(tail_df.unionByName(readings_df), [POWER]),
            self.max_gap,
        )
        boundary_df = materialize(
            labelled_df.filter(
                (row_num == 1) | (is_missing & (row_num == alert_row)) | in_tail
            )
        )

        # The non-null run after a gap has the next gap_id, and its first row clears the alert.
        gap_id = F.col("gap_id") - (~is_missing).cast("int")
        alerts_df = (
            boundary_df.groupBy(METER, gap_id.alias("gap"))
            .agg(
                F.min(TS).alias("start_ts"),
                F.min(null_unless(TS, is_missing & (row_num == alert_row))).alias(
                    "alert_ts"
                ),
                F.min(null_unless(TS, ~is_missing)).alias("cleared_ts"),
            )
            .filter(F.col("alert_ts").isNotNull())
            .drop("gap")
        )
        self.save_tail(
            boundary_df.filter(in_tail).select(tail_df.columns), table.batch_id
        )
        with cached(alerts_df):
            table.upsert(alerts_df)
