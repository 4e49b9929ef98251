"""Skew-resistant partitioning of meter time series.

One meter may produce a third of all rows, so no window sorts a meter's entire series. Each series
is split into *blocks* of wall-clock time, normally one day. Ordered operations run within
``(meter_id, block)``, and only the few rows at block boundaries are then combined per meter.
Blocks are derived deterministically from timestamps, so a retried task sees the same rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlab.functions.calendar import MINUTES_PER_DAY, month_start, time_slot
from meterlab.runtime import estimate_size_bytes
from meterlab.schema import MEASURES, METER, READING_KEY, TS

BLOCK = "block"
BOUNDARY_PARTITION = "lane"

MAX_BLOCK_ROWS_SETTING = "spark.meterlab.maxBlockRows"
DEFAULT_MAX_BLOCK_ROWS = 1_000_000
SHORTER_BLOCK_MINUTES = (60, 1)
ROWS_PER_TASK_SETTING = "spark.meterlab.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_MAX_DENSE_METERS = 1000
# Expected number of sampled rows from a block that is at the row limit.
_SAMPLE_ROWS = 200
# A table smaller than this many bytes times the row limit fits in one task and is not sampled.
_STORED_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class BlockLayout:
    """Configuration for partitioning time series into blocks.

    The ``dense_meters``, or all meters if it is empty, use blocks of ``minutes``; the rest use
    daily blocks. With ``merge_first``, readings are deduplicated before the shuffle into blocks.
    ``tasks`` sets the partition count; if it is None, adaptive query execution (AQE) chooses it.
    With ``by_time``, blocks are range-partitioned so that each task gets a contiguous time range.
    """

    minutes: int = MINUTES_PER_DAY
    dense_meters: tuple[int, ...] = ()
    merge_first: bool = False
    tasks: int | None = None
    by_time: bool = False

    def block(self, timestamp: Column | str = TS) -> Column:
        """Return the block containing ``timestamp``, using the block length of the row's meter."""
        slot = time_slot(timestamp, self.minutes)
        if not self.dense_meters:
            return slot
        is_dense = F.col(METER).isin(*self.dense_meters)
        return F.when(is_dense, slot).otherwise(time_slot(timestamp, MINUTES_PER_DAY))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows by meter and block."""
        partition_args = [self.tasks] if self.tasks else []
        if self.by_time:
            return df.repartitionByRange(*partition_args, BLOCK, METER)
        return df.repartition(*partition_args, METER, BLOCK)


def choose_layout(
    readings: DataFrame, fallback_minutes: Sequence[int] = SHORTER_BLOCK_MINUTES
) -> BlockLayout:
    """Choose a layout of daily blocks, with shorter blocks for meters that exceed the row limit.

    Those meters use the first length in ``fallback_minutes`` that fits. Block sizes are estimated
    by sampling the two key columns, which affects only the partitioning, never the result.
    """
    setting = readings.sparkSession.conf.get(
        MAX_BLOCK_ROWS_SETTING, str(DEFAULT_MAX_BLOCK_ROWS)
    )
    max_rows = int(setting)
    num_tasks = _estimate_block_tasks(readings)
    if estimate_size_bytes(readings) <= max_rows * _STORED_BYTES_PER_ROW:
        return BlockLayout(tasks=num_tasks)

    minutes, skewed_meters = MINUTES_PER_DAY, _find_dense_meters(
        readings, MINUTES_PER_DAY, max_rows
    )
    dense_meters = tuple(meter for meter, is_dense in skewed_meters.items() if is_dense)
    for length in fallback_minutes:
        if any(skewed_meters.values()):
            minutes, skewed_meters = length, _find_dense_meters(
                readings, length, max_rows
            )
    if len(dense_meters) > _MAX_DENSE_METERS:
        dense_meters = ()
    return BlockLayout(
        minutes, dense_meters, merge_first=bool(skewed_meters), tasks=num_tasks
    )


def choose_storage_layout(readings: DataFrame) -> BlockLayout:
    """Adapt :func:`choose_layout` for series that will be written partitioned by month.

    Large inputs are range-partitioned by time, so each task can write its few months without
    another shuffle.
    """
    layout = choose_layout(readings)
    return replace(layout, by_time=layout.tasks is not None)


def repartition_by_month(df: DataFrame, time_column: str = TS) -> DataFrame:
    """Rebalance rows by month, splitting oversized months across multiple partitions."""
    return (
        df.withColumn("lot", month_start(time_column))
        .hint("rebalance", "lot")
        .drop("lot")
    )


def _estimate_block_tasks(readings: DataFrame) -> int | None:
    """Estimate the task count needed to sort each partition in memory; None if one task is enough.

    AQE sizes partitions by compressed bytes, and readings compress so well that it would assign
    many millions of rows to a single task.
    """
    spark = readings.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    if estimate_size_bytes(readings) <= rows_per_task * _STORED_BYTES_PER_ROW:
        return None
    num_tasks = math.ceil(readings.count() / rows_per_task)
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def _find_dense_meters(
    readings: DataFrame, minutes: int, max_rows: int
) -> dict[int, bool]:
    """Find meters with more than ``max_rows`` rows in a block, estimated from a sample.

    Each meter maps to whether it still exceeds the limit after deduplication. At most
    ``_MAX_DENSE_METERS + 1`` are collected, enough to tell if all meters must be treated as dense.
    """
    fraction = min(1.0, _SAMPLE_ROWS / max_rows)
    return dict(
        readings.select(READING_KEY)
        .sample(fraction=fraction, seed=0)
        .groupBy(METER, time_slot(TS, minutes))
        .agg(F.count("*").alias("rows"), F.count_distinct(TS).alias("timestamps"))
        .filter(F.col("rows") > max_rows * fraction)
        .groupBy(METER)
        .agg((F.max("timestamps") > max_rows * fraction).alias("is_dense"))
        .orderBy(F.desc("is_dense"), METER)
        .take(_MAX_DENSE_METERS + 1)
    )


def deduplicate_readings(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Return one row per meter and timestamp, keeping each measure's maximum non-null value."""
    return readings.groupBy(*keys).agg(
        *(F.expr(f"max({name}) AS {name}") for name in measures)
    )


def partition_into_blocks(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    layout: BlockLayout | None = None,
    block_expr: Column | None = None,
) -> DataFrame:
    """Select the reading key and ``measures``, add ``block``, and repartition by meter and block.

    Deduplication is normally left to the next step, where it needs no extra shuffle. If duplicates
    of a few readings would make a block too large, they are first combined map-side.
    ``block_expr`` overrides the layout's block expression, for example with a generator that also
    replicates a row into the next block.
    """
    layout = layout or choose_layout(readings)
    df = readings.selectExpr(*READING_KEY, *measures)
    if layout.merge_first:
        df = deduplicate_readings(df, measures)
    df = df.withColumn(BLOCK, layout.block() if block_expr is None else block_expr)
    # Spark infers not-null filters on join keys. Adding them here keeps the shuffle identical in
    # every branch of the plan, so Spark runs the exchange once and reuses it.
    return layout.deal(df.filter(f"{METER} IS NOT NULL AND {BLOCK} IS NOT NULL"))


def build_deduplicated_series(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    layout: BlockLayout | None = None,
    block_expr: Column | None = None,
) -> DataFrame:
    """Partition readings with :func:`partition_into_blocks` and deduplicate them."""
    partitioned = partition_into_blocks(readings, measures, layout, block_expr)
    if len(measures) != 1:
        return deduplicate_readings(partitioned, measures, [METER, BLOCK, TS])

    # For a single measure, reuse the sort that downstream windows need and keep the last duplicate.
    next_ts = (
        f"lead({TS}) OVER (PARTITION BY {METER}, {BLOCK} ORDER BY {TS}, {measures[0]})"
    )
    flagged = partitioned.selectExpr("*", f"{next_ts} <=> {TS} AS is_outdone")
    return flagged.filter("NOT is_outdone").drop("is_outdone")


def block_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by meter, block and ``keys``, ordered by timestamp."""
    return Window.partitionBy(METER, BLOCK, *keys).orderBy(TS)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame, evaluated together with the window's ordered frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def boundary_partition_key(is_boundary: Column) -> Column:
    """Return a partition key that co-locates a meter's boundary rows; others keep their block."""
    return F.when(~is_boundary, F.col(BLOCK))


def with_adjacent_timestamps(series: DataFrame) -> DataFrame:
    """Add ``previous_ts`` and ``next_ts``, which are null at block boundaries."""
    window = block_window()
    return series.withColumns(
        {"previous_ts": F.lag(TS).over(window), "next_ts": F.lead(TS).over(window)}
    )
