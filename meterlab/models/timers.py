"""Timer schedules that stagger a district's shifted water-heater load across off-peak hours.

Starting every timer when off-peak hours begin would only move the evening peak. Instead, a
district's homes are grouped into *cohorts* with the same run length, which are greedily scheduled
into the lowest-load window in descending order of run length and power. A small district has
about one cohort per home; a large one has at most a few thousand, which bounds scheduling time.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.aggregates import null_unless
from meterlab.functions.calendar import HOURS_PER_DAY, MINUTES_PER_DAY
from meterlab.functions.energy import KW_PER_WH
from meterlab.functions.rounding import round_for_comparison
from meterlab.functions.tariffs import STANDARD_TARIFF, Tariff
from meterlab.models import kernels
from meterlab.operators.joins import get_meter_districts
from meterlab.operators.shifting import TIMER_SHARE
from meterlab.runtime import materialize
from meterlab.schema import DISTRICT, HOUR, METER, POWER, TS, WATER_HEATER

# Timer resolution in minutes.
STEP_MINUTES = 15
_COHORTS_PER_LENGTH = 128
_COHORT_KEY = [DISTRICT, "steps", "cohort"]


def stagger_timers(
    clean_readings: DataFrame,
    meters: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    share: float = TIMER_SHARE,
) -> DataFrame:
    """Assign a ``start_time`` (``HH:MM``) to each home with a district and power data.

    ``heater_kw`` is the heater's power while on, and ``run_minutes`` the time it needs each night
    for ``share`` of its peak-hour energy (0 with nothing to shift). Runs are capped at the off-peak
    period; any excess is not shifted and is reported as ``unplaced_minutes``.
    """
    n_peak_hours = tariff.peak_end - tariff.peak_start
    if not 0 < n_peak_hours < HOURS_PER_DAY:
        raise ValueError("Timers need a tariff with both peak and off-peak hours.")
    offpeak_hours = [
        (tariff.peak_end + n) % HOURS_PER_DAY
        for n in range(HOURS_PER_DAY - n_peak_hours)
    ]

    homes = materialize(
        _estimate_heater_demand(
            clean_readings, tariff.is_peak(), share * n_peak_hours, offpeak_hours
        )
        .join(get_meter_districts(meters), METER)
        .withColumns(
            {
                "steps": F.ceil(F.col("run_minutes") / STEP_MINUTES),
                "cohort": F.pmod(F.xxhash64(METER), F.lit(_COHORTS_PER_LENGTH)),
            }
        )
    )
    minute_of_day = (
        tariff.peak_end * 60 + F.col("start") * STEP_MINUTES
    ) % MINUTES_PER_DAY
    start_time = F.format_string(
        "%02d:%02d", F.floor(minute_of_day / 60), minute_of_day % 60
    ).alias("start_time")
    return homes.join(_schedule_cohorts(homes, offpeak_hours), _COHORT_KEY).select(
        DISTRICT, METER, start_time, "run_minutes", "unplaced_minutes", "heater_kw"
    )


def _estimate_heater_demand(
    clean_readings: DataFrame,
    is_peak: Column,
    hours_shifted: float,
    offpeak_hours: list[int],
) -> DataFrame:
    """Estimate each home's heater power, run length and existing load in each off-peak hour."""
    circuit_kw = F.greatest(WATER_HEATER, F.lit(0.0)) * KW_PER_WH
    hourly = (
        clean_readings.filter(F.col(POWER).isNotNull())
        .groupBy(METER, F.hour(TS).alias(HOUR))
        .agg(
            F.avg(POWER).alias("kw"),
            F.avg(circuit_kw).alias("mean"),
            F.avg(circuit_kw**2).alias("square"),
        )
    )
    # For an on/off load, the mean square divided by the mean equals its power while on.
    heater_kw = F.coalesce(F.try_divide(F.sum("square"), F.sum("mean")), F.lit(0.0))
    nightly_kwh = F.avg(null_unless("mean", is_peak)) * hours_shifted
    required_minutes = F.coalesce(
        F.ceil(round_for_comparison(F.try_divide(nightly_kwh * 60, heater_kw))),
        F.lit(0),
    )
    run_minutes = F.least(required_minutes, F.lit(len(offpeak_hours) * 60))
    offpeak_loads = (
        F.coalesce(F.avg(null_unless("kw", F.col(HOUR) == hour)), F.avg("kw"))
        for hour in offpeak_hours
    )
    return hourly.groupBy(METER).agg(
        heater_kw.alias("heater_kw"),
        run_minutes.cast("int").alias("run_minutes"),
        (required_minutes - run_minutes).cast("int").alias("unplaced_minutes"),
        F.array(*offpeak_loads).alias("night_kw"),
    )


def _schedule_cohorts(homes: DataFrame, offpeak_hours: list[int]) -> DataFrame:
    """Assign each cohort an off-peak start step. Only cohort totals are collected per district."""
    night_kw = F.array(
        *(F.sum(F.col("night_kw")[index]) for index in range(len(offpeak_hours)))
    )
    districts = (
        homes.groupBy(_COHORT_KEY)
        .agg(F.sum("heater_kw").alias("kw"), night_kw.alias("night_kw"))
        .groupBy(DISTRICT)
        .agg(night_kw, F.collect_list(F.array("steps", "kw", "cohort")))
    )
    kernel = partial(kernels.level_starts, steps_per_hour=60 // STEP_MINUTES)
    schema = "key bigint, steps bigint, cohort bigint, start bigint"
    return kernels.apply_kernel(districts, kernel, schema).withColumnRenamed(
        "key", DISTRICT
    )
