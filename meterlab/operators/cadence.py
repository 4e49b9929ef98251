"""Data quality checks for the one-row-per-minute cadence that all energy calculations assume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.aggregates import any_of, null_unless
from meterlab.functions.calendar import interval_seconds, time_slot
from meterlab.operators.series import (
    BLOCK,
    choose_layout,
    block_window,
    partition_into_blocks,
)
from meterlab.schema import MEASURES, METER, READING_KEY, TS

_COUNT_COLUMNS = ("n_rows", "n_timestamps", "conflicting", "off_minute")


def cadence_audit(readings: DataFrame) -> DataFrame:
    """Compute cadence metrics from raw readings, with one row per meter.

    Counts rows, distinct timestamps, timestamps with conflicting duplicates, timestamps not aligned
    to the minute and missing minutes. Also reports the longest gap between timestamps in seconds.
    """
    previous_end = F.lag("last_ts").over(Window.partitionBy(METER).orderBy(BLOCK))
    minutes_spanned = (
        time_slot(F.max("last_ts"), 1) - time_slot(F.min("first_ts"), 1) + 1
    )
    return (
        _audit_blocks(_with_conflicts(readings))
        .withColumn(
            "longest_step", F.greatest("longest_step", F.col("first_ts") - previous_end)
        )
        .groupBy(METER)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            (minutes_spanned - F.sum("n_minutes")).alias("absent_minutes"),
            interval_seconds(F.max("longest_step")).alias("longest_step_s"),
        )
    )


def _with_conflicts(readings: DataFrame) -> DataFrame:
    """Set ``conflicts`` on at least one row of each timestamp whose duplicates differ.

    ``n_rows`` is the number of input rows that each output row represents.
    """
    layout = choose_layout(readings)
    if layout.merge_first:
        # Measures are finite, so infinity is a safe sentinel for null.
        values = [F.coalesce(name, F.lit(float("inf"))) for name in MEASURES]
        values_differ = any_of(F.min(value) != F.max(value) for value in values)
        deduplicated = readings.groupBy(READING_KEY).agg(
            F.count("*").alias("n_rows"), values_differ.alias("conflicts")
        )
        return deduplicated.withColumn(BLOCK, layout.block())

    is_duplicate = F.lag(TS).over(block_window()) == F.col(TS)
    values_differ = any_of(
        ~F.lag(name).over(block_window()).eqNullSafe(F.col(name)) for name in MEASURES
    )
    partitioned = partition_into_blocks(readings, layout=layout)
    return partitioned.withColumns(
        {"n_rows": F.lit(1), "conflicts": is_duplicate & values_differ}
    )


def _audit_blocks(readings: DataFrame) -> DataFrame:
    """Compute cadence metrics for each block independently. No minute spans two blocks."""
    ts, previous_ts = F.col(TS), F.col("previous_ts")
    is_new_ts = ~ts.eqNullSafe(previous_ts)
    return (
        readings.withColumn("previous_ts", F.lag(TS).over(block_window()))
        .groupBy(METER, BLOCK)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if(is_new_ts).alias("n_timestamps"),
            F.count_distinct(null_unless(ts, F.col("conflicts"))).alias("conflicting"),
            F.count_if(is_new_ts & (F.date_part(F.lit("seconds"), ts) != 0)).alias(
                "off_minute"
            ),
            F.count_if(~time_slot(ts, 1).eqNullSafe(time_slot(previous_ts, 1))).alias(
                "n_minutes"
            ),
            F.max(null_unless(ts - previous_ts, is_new_ts)).alias("longest_step"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
    )
