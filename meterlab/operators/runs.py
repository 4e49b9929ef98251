"""Detect runs of consecutive readings with the same label (gaps and islands), block by block.

A run is first split into *segments*, one per block it spans. Only the first and last segment of a
block can be part of a longer run, so only those two are merged across a meter's blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.operators.gaps import MAX_GAP_ROWS
from meterlab.operators.series import (
    BLOCK,
    BOUNDARY_PARTITION,
    unbounded_frame,
    preceding_frame,
    block_window,
    boundary_partition_key,
    cumulative_frame,
)
from meterlab.schema import METER, POWER, TS


def find_runs(
    series: DataFrame,
    label: Column,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
    keys: Sequence[str] = (),
    max_step: timedelta | None = None,
) -> DataFrame:
    """Return one row per maximal run of a meter's consecutive rows sharing a non-null ``label``.

    ``series`` must be deduplicated, have the columns added by ``with_adjacent_timestamps``, and be
    replicated for each value of ``keys``, if given. A time step above ``max_step`` also ends a run.
    ``aggregations`` maps columns to ``F.sum``, ``F.min`` or ``F.max``. The result has those columns
    plus ``label``, ``start_ts``, ``end_ts``, ``n_rows`` and ``next_ts`` (the next row's timestamp).
    """
    agg_exprs = [
        agg_fn(name).alias(name) for name, agg_fn in (aggregations or {}).items()
    ]
    segments = _find_block_runs(
        series.withColumn("label", label), agg_exprs, keys, max_step
    )

    window = Window.partitionBy(METER, BOUNDARY_PARTITION, *keys).orderBy("start_ts")
    continues_run = (
        F.col("opens_block")
        & (F.col("label") == F.lag("label").over(window))
        & _is_within_max_step(F.lag("end_ts").over(window), F.col("start_ts"), max_step)
    )
    next_ts = F.when(F.col("ends_block"), F.lead("start_ts").over(window))
    is_labelled = F.col("label").isNotNull()
    return (
        segments.withColumn(
            BOUNDARY_PARTITION,
            boundary_partition_key(F.col("opens_block") | F.col("ends_block")),
        )
        .withColumns(
            {
                "starts": _run_start_flag(continues_run),
                "next_ts": next_ts.otherwise(F.col("next_ts")),
            }
        )
        .withColumn("run", F.sum("starts").over(cumulative_frame(window)))
        .filter(is_labelled)
        .groupBy(METER, BOUNDARY_PARTITION, *keys, "run", "label")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_rows").alias("n_rows"),
            F.max_by("next_ts", "end_ts").alias("next_ts"),
            *agg_exprs,
        )
        .drop(BOUNDARY_PARTITION, "run")
    )


def _find_block_runs(
    series: DataFrame,
    agg_exprs: Sequence[Column],
    keys: Sequence[str],
    max_step: timedelta | None,
) -> DataFrame:
    """Find the runs within each block.

    Unlabelled boundary rows are kept so that separate runs are not merged across blocks.
    """
    window = block_window(*keys)
    is_block_start = F.col("previous_ts").isNull()
    is_block_end = F.col("next_ts").isNull()
    continues_run = (
        (F.lag(TS).over(window) == F.col("previous_ts"))
        & (F.col("label") == F.lag("label").over(window))
        & _is_within_max_step(F.col("previous_ts"), F.col(TS), max_step)
    )
    return (
        series.filter(F.col("label").isNotNull() | is_block_start | is_block_end)
        .withColumn("starts", _run_start_flag(continues_run))
        .withColumn("piece", F.sum("starts").over(cumulative_frame(window)))
        .groupBy(METER, BLOCK, *keys, "piece", "label")
        .agg(
            F.min(TS).alias("start_ts"),
            F.max(TS).alias("end_ts"),
            F.count("*").alias("n_rows"),
            F.max("next_ts").alias("next_ts"),
            F.bool_or(is_block_start).alias("opens_block"),
            F.bool_or(is_block_end).alias("ends_block"),
            *agg_exprs,
        )
    )


def label_gaps(series: DataFrame, max_gap: int = MAX_GAP_ROWS) -> DataFrame:
    """Label each row of a deduplicated series with its run of null or non-null power.

    ``gap_id`` numbers a meter's runs of both kinds from 1. ``gap_size`` is the length of a null run
    and ``is_short_gap`` indicates whether it is short enough to fill. ``row_in_run`` counts from 1
    to ``run_size``, and ``is_open`` flags the last run of the series.
    """
    window = block_window()
    is_missing = F.col("is_missing")
    position = F.col("position")
    flagged = (
        series.withColumn("is_missing", F.col(POWER).isNull())
        .withColumns(
            {
                "position": F.row_number().over(window),
                "changes": is_missing != F.lag(is_missing).over(window),
            }
        )
        .withColumn("change_at", F.when(F.col("changes"), position))
    )
    with_run_bounds = flagged.withColumns(
        {
            "changes_so_far": F.count("change_at").over(cumulative_frame(window)),
            "local_start": F.max("change_at").over(cumulative_frame(window)),
            "local_end": F.expr("lead(change_at) IGNORE NULLS").over(window),
        }
    ).join(_compute_block_context(flagged), [METER, BLOCK])

    run_start = F.coalesce("local_start", "first_run_start")
    next_run_start = F.coalesce("local_end", "next_run_start")
    run_size = F.coalesce(next_run_start, F.col("last_position") + 1) - run_start
    return with_run_bounds.select(
        METER,
        TS,
        POWER,
        is_missing,
        (F.col("first_run_id") + F.col("changes_so_far")).alias("gap_id"),
        F.when(is_missing, run_size).alias("gap_size"),
        (is_missing & (run_size <= max_gap)).alias("is_short_gap"),
        (position - run_start + 1).alias("row_in_run"),
        run_size.alias("run_size"),
        next_run_start.isNull().alias("is_open"),
    )


def _compute_block_context(df: DataFrame) -> DataFrame:
    """Compute each block's first run ID and the block-relative bounds of its boundary runs."""
    block_stats = df.groupBy(METER, BLOCK).agg(
        F.count("*").alias("n_rows"),
        F.count("change_at").alias("n_changes"),
        F.min("change_at").alias("first_change"),
        F.max("change_at").alias("last_change"),
        F.min_by("is_missing", TS).alias("opens_missing"),
        F.max_by("is_missing", TS).alias("ends_missing"),
    )
    window = Window.partitionBy(METER).orderBy(BLOCK)
    offset = F.col("offset")
    starts_run = F.col("opens_run")
    start_at_first_row = F.when(starts_run == 1, 1)
    with_offsets = block_stats.withColumns(
        {
            "offset": F.coalesce(
                F.sum("n_rows").over(preceding_frame(window)), F.lit(0)
            ),
            "opens_run": _run_start_flag(
                F.col("opens_missing") == F.lag("ends_missing").over(window)
            ),
        }
    ).withColumns(
        {
            "first_start": offset + F.coalesce(start_at_first_row, "first_change"),
            "last_start": offset + F.coalesce("last_change", start_at_first_row),
        }
    )
    cumulative_runs = F.sum(starts_run + F.col("n_changes")).over(
        cumulative_frame(window)
    )
    previous_run_start = F.max("last_start").over(preceding_frame(window)) - offset
    return with_offsets.select(
        METER,
        BLOCK,
        (cumulative_runs - F.col("n_changes")).alias("first_run_id"),
        F.coalesce(start_at_first_row, previous_run_start).alias("first_run_start"),
        (F.expr("lead(first_start) IGNORE NULLS").over(window) - offset).alias(
            "next_run_start"
        ),
        (F.sum("n_rows").over(unbounded_frame(window)) - offset).alias("last_position"),
    )


def _is_within_max_step(
    previous_ts: Column, current_ts: Column, max_step: timedelta | None
) -> Column:
    return (
        F.lit(True) if max_step is None else current_ts - previous_ts <= F.lit(max_step)
    )


def _run_start_flag(continues_run: Column) -> Column:
    """Return 1 if the row starts a new run (including a row with no predecessor), otherwise 0."""
    return F.when(continues_run, 0).otherwise(1)
