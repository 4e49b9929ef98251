"""Event detection over consecutive readings: outages, voltage episodes and appliance cycles.

Events are detected on deduplicated series, without gap filling.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.aggregates import stack
from meterlab.functions.calendar import is_weekend
from meterlab.functions.energy import MAX_VOLTAGE, MIN_VOLTAGE
from meterlab.functions.tariffs import STANDARD_TARIFF, Tariff
from meterlab.operators.gaps import MAX_GAP_ROWS
from meterlab.operators.intervals import CHAIN_START, group_overlapping_intervals
from meterlab.operators.joins import get_meter_districts
from meterlab.operators.runs import find_runs
from meterlab.operators.series import with_adjacent_timestamps
from meterlab.runtime import materialize
from meterlab.schema import DISTRICT, HOUR, METER, METERED_CIRCUITS, POWER, TS, VOLTAGE


def find_outages(series: DataFrame, max_gap: int = MAX_GAP_ROWS) -> DataFrame:
    """Return runs of null-power rows that are too long to fill (more than ``max_gap`` rows)."""
    gaps = find_runs(with_adjacent_timestamps(series), _missing_power_label())
    return gaps.filter(F.col("n_rows") > max_gap).select(
        METER, "start_ts", "end_ts", "n_rows"
    )


def estimate_outage_energy(series: DataFrame, max_gap: int = MAX_GAP_ROWS) -> DataFrame:
    """Return :func:`find_outages` rows with the time readings resumed and estimated missing energy.

    Each missing row is estimated from the meter's mean power for that hour of day and day type.
    """
    profile_keys = {HOUR: F.hour(TS), "is_weekend": is_weekend(TS)}
    load_profile = (
        series.withColumns(profile_keys)
        .groupBy(METER, *profile_keys)
        .agg((F.avg(POWER) / 60).alias("estimated_kwh"))
    )
    # The find_runs filter is pushed down below this join, so only gap and boundary rows are joined.
    rows = (
        with_adjacent_timestamps(series)
        .withColumns(profile_keys)
        .join(load_profile, [METER, *profile_keys], "left")
    )
    return (
        find_runs(rows, _missing_power_label(), {"estimated_kwh": F.sum})
        .filter(F.col("n_rows") > max_gap)
        .withColumnRenamed("next_ts", "resumed_ts")
        .select(METER, "start_ts", "end_ts", "n_rows", "resumed_ts", "estimated_kwh")
    )


def find_district_incidents(meter_outages: DataFrame, meters: DataFrame) -> DataFrame:
    """Merge overlapping :func:`find_outages` rows into district incidents of two or more meters."""
    intervals = materialize(meter_outages.join(get_meter_districts(meters), METER))
    return (
        group_overlapping_intervals(intervals, DISTRICT)
        .groupBy(DISTRICT, CHAIN_START)
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.count_distinct(METER).alias("n_meters"),
            F.count("*").alias("n_outages"),
        )
        .filter(F.col("n_meters") >= 2)
        .withColumnRenamed(CHAIN_START, "start_ts")
    )


def find_voltage_episodes(series: DataFrame) -> DataFrame:
    """Return runs of readings below (``low``) or above (``high``) the valid voltage range."""
    voltage = F.col(VOLTAGE)
    side = F.when(voltage < MIN_VOLTAGE, "low").when(voltage > MAX_VOLTAGE, "high")
    rows = with_adjacent_timestamps(series).withColumns(
        {"lowest": voltage, "highest": voltage}
    )
    worst_voltage = F.when(F.col("label") == "low", F.col("lowest")).otherwise(
        F.col("highest")
    )
    return find_runs(rows, side, {"lowest": F.min, "highest": F.max}).select(
        METER,
        "start_ts",
        "end_ts",
        F.col("label").alias("side"),
        "n_rows",
        worst_voltage.alias("worst_voltage"),
    )


def circuit_cycles(
    series: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    min_wh: float = 5.0,
    min_rows: int = 5,
    max_step: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Return continuous appliance cycles per circuit and the savings from running each off-peak."""
    circuits = {name: F.col(column) for name, column in METERED_CIRCUITS.items()}
    energy = F.col("wh")
    rows = (
        with_adjacent_timestamps(series)
        .select("*", stack(circuits, "circuit", "wh"))
        .withColumn(
            "peak_wh", F.when(tariff.is_peak(F.hour(TS)), energy).otherwise(0.0)
        )
    )
    cycles = find_runs(
        rows,
        F.when(energy >= min_wh, True),
        {"wh": F.sum, "peak_wh": F.sum},
        keys=["circuit"],
        max_step=max_step,
    )
    return cycles.filter(F.col("n_rows") >= min_rows).select(
        METER,
        "circuit",
        "start_ts",
        "end_ts",
        "n_rows",
        (energy / 1000).alias("kwh"),
        tariff.saving(F.col("peak_wh") / 1000).alias("savings_eur"),
    )


def _missing_power_label() -> Column:
    return F.when(F.col(POWER).isNull(), True)
