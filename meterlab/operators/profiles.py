"""Household consumption profiles by time period and circuit, computed from usage data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.aggregates import argmax_key, argmax, percent, stack
from meterlab.functions.calendar import HOURS_PER_DAY, day_type, is_weekend
from meterlab.functions.rounding import (
    TOLERANCE,
    round_for_comparison,
    round_half_away,
    round_half_even,
)
from meterlab.operators.usage import aggregate_by_month, average_complete_days, mean_kw
from meterlab.schema import CIRCUITS, DAY, HOUR, METER, MONTH


def hourly_load_curve(usage: DataFrame) -> DataFrame:
    """Compute each meter's mean power by hour of day, rounded to 3 decimals."""
    return usage.groupBy(METER, HOUR).agg(
        round_half_away(mean_kw(), 3).alias("avg_active_kw")
    )


def compute_day_type_average(usage: DataFrame) -> DataFrame:
    """Compute each meter's mean weekday and weekend power, rounded to 3 decimals."""
    grouped = usage.groupBy(METER, day_type(DAY).alias("day_type"))
    return grouped.agg(round_half_away(mean_kw(), 3).alias("avg_active_kw"))


def compute_hourly_by_day_type(usage: DataFrame) -> DataFrame:
    """Compute weekday and weekend load curves as two columns, for hours with non-null power."""
    usage_with_power = usage.filter(F.col("n_power") > 0)
    return usage_with_power.groupBy(METER, HOUR).agg(*day_type_means(is_weekend(DAY)))


def day_type_means(weekend: Column, suffix: str = "") -> list[Column]:
    """Return aggregate expressions for mean weekday and weekend power."""
    return [
        mean_kw(~weekend).alias(f"weekday{suffix}"),
        mean_kw(weekend).alias(f"weekend{suffix}"),
    ]


def monthly_energy(usage: DataFrame) -> DataFrame:
    """Compute kWh per meter and month with data, to 1 decimal; null if all power is missing."""
    return aggregate_by_month(
        usage, round_half_away(_kwh_or_null(), 1).alias("total_kwh")
    )


def circuit_totals(usage: DataFrame) -> DataFrame:
    """Compute each meter's total kWh per circuit, to 1 decimal; null if all values are missing."""
    return usage.groupBy(METER).agg(
        *(
            round_half_away(_circuit_kwh_or_null(name), 1).alias(f"{name}_kwh")
            for name in CIRCUITS
        )
    )


def compute_circuit_shares(usage: DataFrame) -> DataFrame:
    """Compute each circuit's percentage share of its meter's energy.

    Uses the rounded values from :func:`circuit_totals` so that the two tables agree.
    """
    totals = {name: F.col(f"{name}_kwh") for name in CIRCUITS}
    meter_kwh = F.sum("kwh").over(Window.partitionBy(METER))
    return (
        circuit_totals(usage)
        .select(METER, stack(totals, "circuit", "kwh"))
        .withColumn("pct", percent(F.col("kwh"), meter_kwh))
        .withColumn("pct", round_half_even(F.col("pct"), 1))
    )


def consumption_summary(usage: DataFrame) -> DataFrame:
    """Summarize each meter's busiest hour, weekday and weekend power, top month and top circuit.

    ``usage`` is scanned three times, so pass materialized hourly usage.
    """
    hourly = usage.groupBy(METER, HOUR).agg(mean_kw().alias("kw"))
    busiest_hour = hourly.groupBy(METER).agg(argmax(F.col("kw"), HOUR).alias("hour"))
    monthly = aggregate_by_month(usage, _kwh_or_null().alias("kwh"))
    top_month = monthly.groupBy(METER).agg(argmax(F.col("kwh"), MONTH).alias("month"))
    circuit_keys = [
        argmax_key(_circuit_kwh_or_null(name), F.lit(name)) for name in CIRCUITS
    ]
    meter_stats = usage.groupBy(METER).agg(
        *day_type_means(is_weekend(DAY), "_kw"), F.least(*circuit_keys).alias("circuit")
    )
    return (
        meter_stats.join(busiest_hour, METER)
        .join(top_month, METER)
        .selectExpr(
            METER,
            "hour.label AS busiest_hour",
            "hour.value AS busiest_hour_kw",
            "weekday_kw",
            "weekend_kw",
            "month.label AS top_month",
            "month.value AS top_month_kwh",
            "circuit.label AS top_circuit",
            "circuit.value AS top_circuit_kwh",
        )
    )


def compare_year_on_year(usage: DataFrame) -> DataFrame:
    """Compare each month's kWh per day with the same month of the previous year.

    Daily kWh is derived from mean power, so missing data is not mistaken for lower consumption.
    """
    monthly = aggregate_by_month(
        usage.filter(F.col("n_power") > 0),
        (mean_kw() * HOURS_PER_DAY).alias("kwh_per_day"),
    )
    first_day = F.to_date(MONTH)
    month_index = F.year(first_day) * 12 + F.month(first_day)
    prior_year_window = (
        Window.partitionBy(METER).orderBy(month_index).rangeBetween(-12, -12)
    )
    prior = F.col("prior_kwh_per_day")
    return monthly.withColumn(
        "prior_kwh_per_day", F.max("kwh_per_day").over(prior_year_window)
    ).withColumn(
        "ratio", F.when(round_for_comparison(prior) > 0, F.col("kwh_per_day") / prior)
    )


def score_daily_anomalies(
    usage: DataFrame,
    lookback_days: int = 28,
    min_periods: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute a z-score for each complete day's mean power.

    The rolling baseline uses the meter's complete days in the preceding ``lookback_days``.
    """
    window = (
        Window.partitionBy(METER)
        .orderBy(F.unix_date(DAY))
        .rangeBetween(-lookback_days, -1)
    )
    stddev = F.col("spread")
    z_score = F.when(
        stddev >= TOLERANCE, (F.col("avg_kw") - F.col("baseline_kw")) / stddev
    )
    return (
        average_complete_days(usage)
        .withColumns(
            {
                "n_history": F.count("*").over(window),
                "baseline_kw": F.avg("avg_kw").over(window),
                "spread": F.stddev_samp("avg_kw").over(window),
            }
        )
        .filter(F.col("n_history") >= min_periods)
        .select(
            METER,
            DAY,
            "avg_kw",
            "baseline_kw",
            z_score.alias("z_score"),
            F.coalesce(F.abs(z_score) > threshold, F.lit(False)).alias("is_unusual"),
        )
    )


def _kwh_or_null() -> Column:
    return F.sum("kw_sum") / 60


def _circuit_kwh_or_null(circuit: str) -> Column:
    return F.sum(f"{circuit}_wh") / 1000
