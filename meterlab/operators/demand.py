"""Peak demand metrics: rolling peak per meter and coincident peak per district."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.aggregates import argmax, null_unless
from meterlab.functions.calendar import hour_start, month_label, month_start
from meterlab.operators.joins import get_meter_districts
from meterlab.operators.series import (
    BLOCK,
    BlockLayout,
    choose_layout,
    build_deduplicated_series,
)
from meterlab.operators.usage import USAGE_KEY, mean_kw
from meterlab.schema import DAY, DISTRICT, HOUR, METER, MONTH, POWER, TS


def rolling_peak_demand(
    readings: DataFrame, minutes: int = 15, layout: BlockLayout | None = None
) -> DataFrame:
    """Return each meter's highest rolling mean power per month, over windows of ``minutes``.

    Each window ends at a reading and is valid if it has at least ``minutes`` non-null power values.
    Readings are replicated to the block in which they expire from the window, so a window's sum is
    the difference of two cumulative sums in one block, at a cost independent of its row count. If
    a dense meter's blocks are shorter than the window, the intermediate blocks' totals are added.
    """
    if not 0 < minutes <= 60:
        raise ValueError("The demand window must last from 1 to 60 minutes.")
    power_readings = readings.filter(F.col(POWER).isNotNull())
    layout = layout or choose_layout(power_readings)
    last_block = layout.block(F.col(TS) + F.lit(timedelta(minutes=minutes)))
    blocks = F.explode(F.array_distinct(F.array(layout.block(), last_block)))
    series = build_deduplicated_series(power_readings, [POWER], layout, blocks)
    is_original = F.col(BLOCK) == layout.block()
    rolling_aggs = {
        "n": _rolling_aggregate("count", minutes),
        "kw_sum": _rolling_aggregate("sum", minutes),
    }
    windows = series.withColumns(rolling_aggs).filter(is_original)
    if layout.minutes < minutes:
        windows = _add_spanned_block_totals(
            windows, series.filter(is_original), last_block
        )
    return (
        windows.filter(F.col("n") >= minutes)
        .groupBy(METER, BLOCK)
        .agg(argmax(F.col("kw_sum") / F.col("n"), TS).alias("peak"))
        .groupBy(METER, month_label("peak.label").alias(MONTH))
        .agg(F.min("peak").alias("peak"))
        .selectExpr(
            METER, MONTH, "peak.value AS peak_demand_kw", "peak.label AS window_end_ts"
        )
    )


def compute_coincident_peak(usage: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each district's monthly peak hour and demand, with the sum of its per-meter peaks."""
    hourly_demand = (
        usage.filter(F.col("n_power") > 0)
        .groupBy(USAGE_KEY)
        .agg(mean_kw().alias("kw"))
        .join(get_meter_districts(meters), METER)
        .withColumns({MONTH: month_start(DAY), "hour_ts": hour_start(DAY, HOUR)})
    )
    grouping_sets = [[DISTRICT, MONTH, "hour_ts"], [DISTRICT, MONTH, METER]]
    demand_stats = hourly_demand.groupingSets(
        grouping_sets, DISTRICT, MONTH, "hour_ts", METER
    ).agg(
        F.sum("kw").alias("sum_kw"),
        F.max("kw").alias("max_kw"),
        F.count("*").alias("n_meters"),
    )
    is_hourly_total = F.col("hour_ts").isNotNull()
    monthly_peaks = demand_stats.groupBy(DISTRICT, MONTH).agg(
        argmax(null_unless("sum_kw", is_hourly_total), "hour_ts", "n_meters").alias(
            "peak"
        ),
        F.sum(null_unless("max_kw", ~is_hourly_total)).alias("separate_peaks_kw"),
    )
    return monthly_peaks.withColumn(MONTH, month_label(MONTH)).selectExpr(
        DISTRICT,
        MONTH,
        "peak.label AS peak_hour",
        "peak.value AS peak_kw",
        "peak.n_meters",
        "separate_peaks_kw",
    )


def _add_spanned_block_totals(
    windows: DataFrame, series: DataFrame, last_block: Column
) -> DataFrame:
    """Add earlier readings that fall within every window of a block to ``n`` and ``kw_sum``."""
    spanned_blocks = F.sequence(F.col(BLOCK) + 1, F.col("last_block") - 1)
    totals = (
        series.groupBy(METER, BLOCK, last_block.alias("last_block"))
        .agg(F.count("*").alias("n"), F.sum(POWER).alias("kw_sum"))
        .filter(F.col("last_block") > F.col(BLOCK) + 1)
        .withColumn(BLOCK, F.explode(spanned_blocks))
        .groupBy(METER, BLOCK)
        .agg(F.sum("n").alias("more_n"), F.sum("kw_sum").alias("more_kw_sum"))
    )
    return windows.join(totals, [METER, BLOCK], "left").withColumns(
        {name: F.col(name) + F.zeroifnull(f"more_{name}") for name in ("n", "kw_sum")}
    )


def _rolling_aggregate(agg_name: str, minutes: int) -> Column:
    """Return the ``sum`` or ``count`` of power over the trailing ``minutes`` (start exclusive)."""
    cumulative_sql = (
        f"{agg_name}({POWER}) OVER (PARTITION BY {METER}, {BLOCK} ORDER BY {TS} "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND {end})"
    )
    expired_sql = cumulative_sql.format(end=f"INTERVAL {minutes} MINUTES PRECEDING")
    return F.expr(
        f"{cumulative_sql.format(end='CURRENT ROW')} - coalesce({expired_sql}, 0)"
    )
