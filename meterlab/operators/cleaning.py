"""Transform raw readings into the cleaned readings used by downstream analyses."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.functions.aggregates import null_unless
from meterlab.functions.calendar import Period, wall_clock
from meterlab.functions.energy import (
    is_complete,
    submeter_sum_wh,
    total_wh,
    unmetered_wh,
)
from meterlab.operators.gaps import IS_PROVISIONAL, MAX_GAP_ROWS, fill_gaps
from meterlab.operators.joins import lookup
from meterlab.operators.series import BlockLayout, choose_layout, partition_into_blocks
from meterlab.runtime import materialize
from meterlab.schema import MEASURES, METER, POWER, SUB_METERS, TS, UNMETERED

# Most meters have a complete row within this distance of any period boundary.
_CONTEXT_PADDING = timedelta(days=1)


def clean_readings(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    max_gap: int = MAX_GAP_ROWS,
    layout: BlockLayout | None = None,
) -> DataFrame:
    """Deduplicate readings, fill short gaps and add energy columns. Implausible rows are kept.

    A measure's result does not depend on which other measures are cleaned, so pass only the
    required ``measures`` to avoid reading and shuffling the rest.
    """
    layout = layout or choose_layout(readings)
    filled = fill_gaps(
        partition_into_blocks(readings, measures, layout),
        measures,
        max_gap,
        layout.by_time,
    )
    return with_energy(filled.drop(IS_PROVISIONAL))


def clean_period(
    readings: DataFrame,
    period: Period,
    measures: Sequence[str] = MEASURES,
    max_gap: int = MAX_GAP_ROWS,
) -> DataFrame:
    """Return the :func:`clean_readings` output for ``period`` while minimizing the data scanned.

    Gaps at the boundaries depend on rows outside the period, up to the nearest complete row. Rows
    beyond the padded period are included only for the few meters that have a gap and no such row
    within the padding. If there are no such meters, only the padded period is read.
    """
    ts = F.col(TS)
    padded_period = Period(
        period.start - _CONTEXT_PADDING, period.end + _CONTEXT_PADDING
    )
    input_rows = readings.filter(padded_period.holds(ts))
    unbounded_edges = materialize(_find_unbounded_edges(input_rows, period, measures))
    if not unbounded_edges.isEmpty():
        outside_rows = readings.filter(~padded_period.holds(ts))
        flagged_rows = outside_rows.withColumn(
            "is_before", ts < wall_clock(period.start)
        )
        context = lookup(
            flagged_rows, unbounded_edges, [METER, "is_before"], "semi", spread_by=TS
        )
        input_rows = input_rows.unionByName(context.drop("is_before"))
    return clean_readings(input_rows, measures, max_gap).filter(period.holds(ts))


def with_energy(readings: DataFrame) -> DataFrame:
    """Add ``total_wh`` and, given all sub-meters, ``submeter_sum_wh`` and ``unmetered_wh``."""
    columns = {"total_wh": total_wh()}
    if set(SUB_METERS) <= set(readings.columns):
        columns |= {"submeter_sum_wh": submeter_sum_wh(), UNMETERED: unmetered_wh()}
    return readings.withColumns(columns)


def _find_unbounded_edges(
    readings: DataFrame, period: Period, measures: Sequence[str]
) -> DataFrame:
    """Return the (meter, side) pairs where no complete row bounds all gaps in the period."""
    gap_ts = null_unless(TS, F.col(POWER).isNull() & period.holds(F.col(TS)))
    complete_ts = null_unless(TS, is_complete(measures))
    meters = readings.groupBy(METER).agg(
        (F.count(gap_ts) > 0).alias("has_gap"),
        (F.min(complete_ts) <= F.min(gap_ts)).alias("shut_before"),
        (F.max(complete_ts) >= F.max(gap_ts)).alias("shut_after"),
    )
    unpivot_expr = (
        "stack(2, true, shut_before, false, shut_after) AS (is_before, is_shut)"
    )
    edges = meters.filter("has_gap").selectExpr(METER, unpivot_expr)
    return edges.filter("is_shut IS NOT TRUE").drop("is_shut")
