"""Imputation of short gaps by time-based linear interpolation.

A gap is a run of consecutive rows with null active power; missing timestamps are neither counted
nor generated. In a gap of at most ``max_gap`` rows, a null measure is imputed if it was non-null at
most ``max_gap`` rows earlier. It is interpolated towards the next non-null value, however distant,
or forward-filled if there is none. Longer gaps carry no signal and are left unfilled.

The nearest non-null values before and after a row are its *anchors*. A first pass looks for them
within the row's block. Rows still missing an anchor, and each block's first and last non-null
values, go to the meter's *boundary partition*, where a second pass resolves the rest. Regardless
of its size, a block adds at most ``2 * max_gap + 2`` rows per measure to that partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlab.operators.series import (
    BLOCK,
    BOUNDARY_PARTITION,
    repartition_by_month,
    deduplicate_readings,
)
from meterlab.runtime import estimate_task_count
from meterlab.schema import MEASURES, METER, POWER, READING_KEY, TS, WAS_FILLED

MAX_GAP_ROWS = 15
IS_PROVISIONAL = "is_provisional"

# Nearly every job builds this plan, with dozens of expressions per measure. They are written as
# SQL strings because each Column operation would be a separate call into the JVM.
_BLOCK_WINDOW = f"PARTITION BY {METER}, {BLOCK} ORDER BY {TS}"
_BOUNDARY_WINDOW = f"PARTITION BY {METER}, {BOUNDARY_PARTITION} ORDER BY {TS}"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def fill_gaps(
    blocks: DataFrame,
    measures: Sequence[str] = MEASURES,
    max_gap: int = MAX_GAP_ROWS,
    by_time: bool = False,
) -> DataFrame:
    """Deduplicate readings from ``series.partition_into_blocks`` and fill short gaps.

    ``was_filled`` flags imputed power. ``is_provisional`` flags forward-filled power, which a later
    reading would change. Columns other than ``measures`` are deduplicated but not filled. If the
    blocks are partitioned ``by_time``, the repaired rows are repartitioned by month.
    """
    columns = [column for column in blocks.columns if column != BLOCK]
    fill_exprs = {
        m: f"coalesce({m}, estimate_{m}.filled_value) AS {m}" for m in measures
    }
    flagged = _flag_rows(blocks, measures)
    repaired = _impute_rows(
        flagged, columns, measures, max_gap, estimate_task_count(blocks)
    ).selectExpr(
        *(fill_exprs.get(column, column) for column in columns),
        f"estimate_{POWER} IS NOT NULL AS {WAS_FILLED}",
        f"estimate_{POWER} IS NOT NULL AND estimate_{POWER}.after_ts IS NULL AS {IS_PROVISIONAL}",
    )
    valid_rows = flagged.filter("is_sound").selectExpr(
        *columns, f"false AS {WAS_FILLED}", f"false AS {IS_PROVISIONAL}"
    )
    return (repartition_by_month(repaired) if by_time else repaired).unionByName(
        valid_rows
    )


def compute_gap_estimates(
    blocks: DataFrame, measures: Sequence[str] = MEASURES, max_gap: int = MAX_GAP_ROWS
) -> DataFrame:
    """Return one row per value imputed by :func:`fill_gaps`, with its anchor timestamps."""
    stack_args = ", ".join(f"'{name}', estimate_{name}" for name in measures)
    columns = [*READING_KEY, *measures]
    return (
        _impute_rows(
            _flag_rows(blocks, measures),
            columns,
            measures,
            max_gap,
            estimate_task_count(blocks),
        )
        .selectExpr(
            METER,
            TS,
            f"stack({len(measures)}, {stack_args}) AS (column_name, estimate)",
        )
        .filter("estimate IS NOT NULL")
        .select(METER, TS, "column_name", "estimate.*")
    )


def _flag_rows(blocks: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Flag rows in the only sorted pass over the full input; later steps see a few percent of it.

    ``is_sound`` rows have non-null power and no duplicates, so they need no repair. ``is_interior``
    rows have the same null measures as both adjacent rows, so they are never anchors.
    """
    if POWER not in measures:
        raise ValueError(f"{POWER} defines the gaps and must be among the measures.")
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(measures)
    )
    duplicate_checks, same_mask_checks = (
        [
            f"{offset_func}({column}) OVER ({_BLOCK_WINDOW}) <=> {column}"
            for offset_func in ("lag", "lead")
        ]
        for column in (TS, "lacking")
    )
    return blocks.selectExpr("*", f"{null_mask} AS lacking").selectExpr(
        "*",
        f"{POWER} IS NOT NULL AND NOT ({' OR '.join(duplicate_checks)}) AS is_sound",
        f"{' AND '.join(same_mask_checks)} AS is_interior",
        f"dense_rank() OVER ({_BLOCK_WINDOW}) AS block_row",
        f"lead({TS}) OVER ({_BLOCK_WINDOW}) IS NULL AS ends_block",
    )


def _impute_rows(
    flagged: DataFrame,
    columns: Sequence[str],
    measures: Sequence[str],
    max_gap: int,
    num_partitions: int,
) -> DataFrame:
    """Deduplicate rows that need repair and add an ``estimate_<measure>`` struct where fillable."""
    value_columns = [column for column in columns if column not in READING_KEY]
    rows = deduplicate_readings(
        flagged.filter("NOT (is_sound AND is_interior)"),
        [*value_columns, "is_sound", "block_row", "ends_block"],
        [METER, BLOCK, TS],
    )
    rows = _add_anchors_within_blocks(rows, measures, max_gap).repartition(
        num_partitions, METER, BOUNDARY_PARTITION
    )
    rows = _add_anchors_across_blocks(rows, measures).filter("NOT is_sound")
    fields = [
        *columns,
        *(
            f"{_interpolation_expr(name, max_gap)} AS estimate_{name}"
            for name in measures
        ),
    ]
    # Predicate pushdown substitutes a projection's expressions into later filters, which makes
    # planning very slow here. A generator such as inline() acts as a pushdown barrier.
    return rows.selectExpr(f"inline(array(struct({', '.join(fields)})))")


def _add_anchors_within_blocks(
    rows: DataFrame, measures: Sequence[str], max_gap: int
) -> DataFrame:
    """Add block-local anchors and drop valid rows outside the boundary partition."""
    is_boundary = " OR ".join(
        ["ends_block", *(_is_needed_at_boundary(name, max_gap) for name in measures)]
    )
    return (
        rows.selectExpr(
            "*", *_anchor_exprs(measures, _BLOCK_WINDOW, "block_row", "near")
        )
        .selectExpr("*", f"if({is_boundary}, NULL, {BLOCK}) AS {BOUNDARY_PARTITION}")
        .filter(f"NOT is_sound OR {BOUNDARY_PARTITION} IS NULL")
    )


def _is_needed_at_boundary(name: str, max_gap: int) -> str:
    """Build a predicate for a block's first and last non-null rows and cross-block fill candidates."""
    missing_anchor = f"near_before_{name} IS NULL OR near_after_{name} IS NULL"
    within_max_gap = f"block_row - coalesce(near_before_{name}.row, 0) <= {max_gap}"
    return f"({missing_anchor}) AND ({name} IS NOT NULL OR {within_max_gap})"


def _add_anchors_across_blocks(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``gap_size`` and each measure's final anchors and row count since it was last non-null.

    The last row of each block carries the block's length, which is used to number boundary rows
    within the full series. Rows outside the boundary partition keep their block-local anchors.
    """
    block_length_sum = "sum(if(ends_block, block_row, NULL))"
    rows_in_earlier_blocks = (
        f"{block_length_sum} OVER ({_BOUNDARY_WINDOW} {_PRECEDING_FRAME})"
    )
    resolved_exprs = []
    for name in measures:
        resolved_exprs += [
            f"coalesce(near_before_{name}, far_before_{name}) AS before_{name}",
            f"coalesce(near_after_{name}, far_after_{name}) AS after_{name}",
            f"-{_anchor_offset_expr('before', name)} AS rows_since_{name}",
        ]
    # A gap with no anchor on one side extends to that end of the series.
    offset_before = f"coalesce({_anchor_offset_expr('before', POWER)}, -series_row)"
    offset_after = f"coalesce({_anchor_offset_expr('after', POWER)}, series_length - series_row + 1, 1)"
    gap_size = f"{offset_after} - {offset_before} - 1"
    return (
        rows.selectExpr(
            "*",
            f"block_row + coalesce({rows_in_earlier_blocks}, 0) AS series_row",
            f"{block_length_sum} OVER ({_BOUNDARY_WINDOW} {_UNBOUNDED_FRAME}) AS series_length",
        )
        .selectExpr(
            "*", *_anchor_exprs(measures, _BOUNDARY_WINDOW, "series_row", "far")
        )
        .selectExpr(
            "*", *resolved_exprs, f"if({POWER} IS NULL, {gap_size}, NULL) AS gap_size"
        )
    )


def _anchor_exprs(
    measures: Sequence[str], window: str, index_column: str, prefix: str
) -> list[str]:
    """Build SQL for each measure's previous and next non-null value, as (ts, value, row) structs."""
    anchors = []
    for name in measures:
        anchor = f"struct({TS} AS ts, {name} AS value, bigint({index_column}) AS row)"
        anchor_or_null = f"if({name} IS NULL, NULL, {anchor})"
        anchors += [
            f"last({anchor_or_null}) IGNORE NULLS OVER ({window} {_PRECEDING_FRAME}) AS {prefix}_before_{name}",
            # lead() skips nulls in linear time; first() over the following rows is quadratic.
            f"lead({anchor_or_null}) IGNORE NULLS OVER ({window}) AS {prefix}_after_{name}",
        ]
    return anchors


def _anchor_offset_expr(side: str, name: str) -> str:
    """Build SQL for the signed offset from the current row to its anchor, or null if it has none."""
    return f"coalesce(near_{side}_{name}.row - block_row, far_{side}_{name}.row - series_row)"


def _interpolation_expr(name: str, max_gap: int) -> str:
    before, after = f"before_{name}", f"after_{name}"
    elapsed, duration = (
        f"double(CAST({end_ts} - {before}.ts AS DECIMAL(18, 6)))"
        for end_ts in (TS, f"{after}.ts")
    )
    delta = f"({after}.value - {before}.value) * ({elapsed} / {duration})"
    return (
        f"CASE WHEN {name} IS NULL AND gap_size <= {max_gap} AND rows_since_{name} <= {max_gap} "
        f"THEN struct({before}.value + coalesce({delta}, 0) AS filled_value, "
        f"{before}.ts AS before_ts, {after}.ts AS after_ts) END"
    )
