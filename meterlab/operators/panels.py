"""Dashboard panel queries over usage data for a selection of meters, date ranges and tariffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.aggregates import argmax_key, percent, stack
from meterlab.functions.calendar import HOURS_PER_DAY, is_weekend
from meterlab.functions.rounding import round_for_comparison, round_half_even
from meterlab.functions.tariffs import Tariff
from meterlab.operators.date_ranges import Selection
from meterlab.operators.profiles import day_type_means
from meterlab.operators.usage import aggregate_by_hour, circuit_kwh, kwh
from meterlab.schema import CIRCUITS, DAY, HOUR, METER

_POWER_AGGREGATIONS = {"kw_sum": F.sum, "n_power": F.sum}
_HOUR_COLUMNS = [f"kwh_at_{hour}" for hour in range(HOURS_PER_DAY)]


def get_date_bounds(usage: DataFrame) -> DataFrame:
    """Return the first and last date with data for each meter."""
    return usage.groupBy(METER).agg(
        F.min(DAY).alias("first_date"), F.max(DAY).alias("last_date")
    )


def compute_kpis(usage: DataFrame, selection: Selection) -> DataFrame:
    """Compute unrounded KPIs: energy, cost, peak day and the share of energy in peak hours."""
    aggregations = {
        **dict.fromkeys(["n_rows", *_HOUR_COLUMNS], F.sum),
        "top_day": F.min,
        "first_empty_day": F.min,
        "last_day": F.max,
    }
    # A day without rows counts as 0 kWh, so it can be the peak day if no selected day exceeds 0.
    empty_day_key = F.when(
        F.col("first_empty_day") < F.col("last_day"),
        argmax_key(F.lit(0.0), "first_empty_day"),
    )
    tariff = selection.tariff
    totals = selection.combine(_aggregate_daily_kpis(usage), aggregations).withColumns(
        {
            "peak_kwh": _band_kwh(tariff, peak=True),
            "offpeak_kwh": _band_kwh(tariff, peak=False),
            "top_day": F.least("top_day", empty_day_key),
        }
    )
    peak = F.col("peak_kwh")
    offpeak = F.col("offpeak_kwh")
    return totals.select(
        *selection.keys,
        F.coalesce("n_rows", F.lit(0)).alias("n_readings"),
        (peak + offpeak).alias("total_kwh"),
        peak,
        offpeak,
        tariff.cost(peak, offpeak).alias("total_cost_eur"),
        F.col("top_day.label").alias("peak_day"),
        F.col("top_day.value").alias("peak_day_kwh"),
        F.coalesce(percent(peak, peak + offpeak), F.lit(0.0)).alias("peak_share_pct"),
    )


def compute_daily_energy(usage: DataFrame, selection: Selection) -> DataFrame:
    """Compute daily kWh from the first to the last selected row, filling missing days with 0."""
    daily = (
        usage.groupBy(METER, DAY)
        .agg(kwh().alias("kwh"))
        .withColumn("next_day", _next_day())
    )
    day, next_day = F.col(DAY), F.col("next_day")
    fill_end = F.when(next_day <= F.col("end_date"), F.date_sub(next_day, 1)).otherwise(
        day
    )
    return (
        selection.days(daily)
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.datediff(fill_end, day))))
        .select(
            *selection.keys,
            F.date_add(day, "later").alias(DAY),
            F.when(F.col("later") == 0, F.col("kwh")).otherwise(0.0).alias("kwh"),
        )
    )


def load_curve(usage: DataFrame, selection: Selection) -> DataFrame:
    """Compute unrounded mean power by hour of day and flag the tariff's peak hours."""
    return _aggregate_ranges_by_hour(_pivot_daily_power(usage), selection).select(
        *selection.keys,
        HOUR,
        F.try_divide("kw_sum", "n_power").alias("avg_active_kw"),
        selection.tariff.is_peak().alias("is_peak"),
    )


def hourly_by_day_type(usage: DataFrame, selection: Selection) -> DataFrame:
    """Compute weekday and weekend load curves for the hours with non-null power."""
    usage_with_power = usage.filter(F.col("n_power") > 0)
    daily = _pivot_daily_power(usage_with_power).withColumn(
        "is_weekend", is_weekend(DAY)
    )
    totals = _aggregate_ranges_by_hour(daily, selection, by=["is_weekend"])
    return totals.groupBy(*selection.keys, HOUR).agg(
        *day_type_means(F.col("is_weekend"))
    )


def compute_circuit_breakdown(usage: DataFrame, selection: Selection) -> DataFrame:
    """Compute each circuit's unrounded kWh and percentage share, ranked by ascending kWh."""
    daily = usage.groupBy(METER, DAY).agg(
        *(circuit_kwh(name).alias(name) for name in CIRCUITS)
    )
    kwh_by_circuit = {name: F.coalesce(name, F.lit(0.0)) for name in CIRCUITS}
    circuits = selection.combine(daily, dict.fromkeys(CIRCUITS, F.sum)).select(
        *selection.keys, stack(kwh_by_circuit, "circuit", "kwh")
    )
    window = Window.partitionBy(*selection.keys)
    energy = F.col("kwh")
    return circuits.withColumn("all_kwh", F.sum(energy).over(window)).select(
        *circuits.columns,
        round_half_even(percent(energy, F.col("all_kwh")), 1).alias("pct"),
        F.row_number()
        .over(window.orderBy(round_for_comparison(energy), "circuit"))
        .alias("position"),
    )


def _pivot_daily_power(usage: DataFrame) -> DataFrame:
    """Pivot usage to one row per meter and day, with ``<metric>_<hour>`` columns.

    Hours without rows are null. The wide format lets a selection group and join one row per day
    instead of 24.
    """
    entry = F.when(
        F.col(HOUR).isNotNull(), F.struct(HOUR, F.struct(*_POWER_AGGREGATIONS))
    )
    hour_map = F.map_from_entries(F.collect_list(entry)).alias("hours")
    daily = aggregate_by_hour(usage).groupBy(METER, DAY).agg(hour_map)
    pivot_exprs = [
        f"hours[{hour}].{metric} AS {metric}_{hour}"
        for metric in _POWER_AGGREGATIONS
        for hour in range(HOURS_PER_DAY)
    ]
    return daily.selectExpr(METER, DAY, *pivot_exprs)


def _aggregate_ranges_by_hour(
    daily: DataFrame, selection: Selection, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate :func:`_pivot_daily_power` output to one row per date range and hour with data."""
    hours = range(HOURS_PER_DAY)
    aggregations = {
        f"{metric}_{hour}": agg_fn
        for metric, agg_fn in _POWER_AGGREGATIONS.items()
        for hour in hours
    }
    stack_args = ", ".join(f"{hour}, kw_sum_{hour}, n_power_{hour}" for hour in hours)
    return (
        selection.combine(daily, aggregations, by)
        .selectExpr(
            "*", f"stack({HOURS_PER_DAY}, {stack_args}) AS ({HOUR}, kw_sum, n_power)"
        )
        .filter(F.col("n_power").isNotNull())
        .drop(*aggregations)
    )


def _aggregate_daily_kpis(usage: DataFrame) -> DataFrame:
    """Aggregate by meter and day, keeping hourly energy because peak hours vary by request."""
    hourly_kwh = [
        F.expr(f"sum(if({HOUR} = {hour}, kw_sum, NULL)) / 60 AS {name}")
        for hour, name in enumerate(_HOUR_COLUMNS)
    ]
    daily = usage.groupBy(METER, DAY).agg(
        F.sum("n_rows").alias("n_rows"), kwh().alias("kwh"), *hourly_kwh
    )
    next_calendar_day = F.date_add(DAY, 1)
    return daily.withColumns(
        {
            "top_day": argmax_key(F.col("kwh"), DAY),
            "first_empty_day": F.when(
                _next_day() > next_calendar_day, next_calendar_day
            ),
            "last_day": F.col(DAY),
        }
    )


def _band_kwh(tariff: Tariff, peak: bool) -> Column:
    in_band = F.filter(
        F.array(*_HOUR_COLUMNS),
        lambda energy, hour: energy.isNotNull() & (tariff.is_peak(hour) == peak),
    )
    return F.aggregate(in_band, F.lit(0.0), lambda acc, energy: acc + energy)


def _next_day() -> Column:
    """Return the meter's next date with data. Requires one row per meter and day."""
    return F.lead(DAY).over(Window.partitionBy(METER).orderBy(DAY))
