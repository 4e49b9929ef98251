"""*Usage*: readings expressed as additive facts, keyed by meter, day and hour of day.

Profiles, bills and reports are all sums of these facts. They therefore give the same result at
reading grain (:func:`readings_to_usage`) as at the much smaller hourly grain
(:func:`compute_hourly_usage`), which a job with several outputs computes once.

Columns: ``meter_id``, ``day``, ``hour_of_day``; ``n_rows``; ``n_power`` and ``kw_sum``, the count
and sum of non-null power values; and ``<circuit>_wh`` for each circuit present in the readings.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.aggregates import null_unless, total
from meterlab.functions.calendar import HOURS_PER_DAY, month_label, month_start
from meterlab.functions.tariffs import Tariff
from meterlab.schema import CIRCUITS, DAY, HOUR, METER, MONTH, POWER, TS

USAGE_KEY = [METER, DAY, HOUR]


def readings_to_usage(
    readings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert each reading to a usage row, retaining ``extra_columns``. Requires no shuffle."""
    input_columns = readings.columns
    return readings.selectExpr(
        METER,
        f"to_date({TS}) AS {DAY}",
        f"hour({TS}) AS {HOUR}",
        "1L AS n_rows",
        f"bigint({POWER} IS NOT NULL) AS n_power",
        f"{POWER} AS kw_sum",
        *(
            f"{column} AS {name}_wh"
            for name, column in CIRCUITS.items()
            if column in input_columns
        ),
        *extra_columns,
    )


def compute_hourly_usage(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one usage row per meter and hour (at most 8,784 per meter per year)."""
    return aggregate_by_hour(readings_to_usage(readings))


def compute_hourly_usage_by_meter(readings: DataFrame) -> DataFrame:
    """Return :func:`compute_hourly_usage` repartitioned by meter.

    Jobs that build many per-meter tables can then aggregate without reshuffling the hourly rows.
    """
    return compute_hourly_usage(readings).repartition(METER)


def aggregate_by_hour(usage: DataFrame) -> DataFrame:
    """Sum usage to one row per meter and clock hour."""
    fact_columns = [column for column in usage.columns if column not in USAGE_KEY]
    return usage.groupBy(USAGE_KEY).agg(
        *(F.sum(column).alias(column) for column in fact_columns)
    )


def aggregate_by_month(
    usage: DataFrame, *aggregates: Column, keys: tuple[str, ...] = (METER,)
) -> DataFrame:
    """Aggregate by ``keys`` and ``month``, formatting the label only once per group."""
    monthly = usage.groupBy(*keys, month_start(DAY).alias(MONTH)).agg(*aggregates)
    return monthly.withColumn(MONTH, month_label(MONTH))


def filter_by_year(usage: DataFrame, year: int) -> DataFrame:
    """Filter usage to one calendar year."""
    return usage.filter(F.col(DAY).between(date(year, 1, 1), date(year, 12, 31)))


def average_complete_days(usage: DataFrame) -> DataFrame:
    """Compute ``avg_kw`` per meter and day, for days with non-null power in all 24 hours."""
    hour_bitmask = F.bit_or(F.expr(f"shiftleft(1, {HOUR})"))
    return (
        usage.filter(F.col("n_power") > 0)
        .groupBy(METER, DAY)
        .agg(mean_kw().alias("avg_kw"), F.bit_count(hour_bitmask).alias("n_hours"))
        .filter(F.col("n_hours") == HOURS_PER_DAY)
        .drop("n_hours")
    )


def kwh(where: Column | None = None) -> Column:
    """Return an aggregate for energy in kWh, treating each reading as one minute; 0 if none."""
    return total("kw_sum", where) / 60


def mean_kw(where: Column | None = None) -> Column:
    """Return an aggregate for mean non-null power, weighting readings equally; null if none."""
    return F.try_divide(
        F.sum(null_unless("kw_sum", where)), F.sum(null_unless("n_power", where))
    )


def circuit_kwh(circuit: str, where: Column | None = None) -> Column:
    """Return an aggregate for one circuit's energy in kWh; 0 if it has no values."""
    return total(f"{circuit}_wh", where) / 1000


def energy_cost(tariff: Tariff) -> Column:
    """Return an aggregate for energy cost under a time-of-use tariff."""
    is_peak = tariff.is_peak()
    return tariff.cost(kwh(is_peak), kwh(~is_peak))
