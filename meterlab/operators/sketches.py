"""Approximate quantiles and distinct counts over raw readings, using compact mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.calendar import month_label, month_start
from meterlab.functions.energy import unmetered_wh
from meterlab.schema import DAY, METER, MONTH, POWER, TS

LOAD_PERCENTILES = (5, 10, 25, 50, 75, 90, 95)

# KLL quantile sketches of this size have a rank error of about 0.15% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2000
# HyperLogLog with 2 ** 14 registers has a standard error of about 0.8%.
_COVERAGE_SKETCH_BITS = 14


def estimate_unmetered_quartiles(readings: DataFrame) -> DataFrame:
    """Estimate the quartiles of unmetered energy for each meter and for the fleet."""
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return (
        _build_quantile_sketches(readings, F.col(METER), unmetered_wh())
        .rollup(METER)
        .agg((F.grouping(METER) == 1).alias("is_fleet"), *_merge_sketches())
        .withColumns(
            {
                name: _sketch_quantile(probability)
                for name, probability in quartiles.items()
            }
        )
        .select("is_fleet", METER, "n", *quartiles)
    )


def build_monthly_load_sketches(readings: DataFrame) -> DataFrame:
    """Build a count and quantile sketch of the fleet's non-null power values for each month."""
    monthly = _build_quantile_sketches(
        readings, month_start(TS).alias(MONTH), F.col(POWER)
    )
    return monthly.withColumn(MONTH, month_label(MONTH))


def estimate_load_duration(
    sketches: DataFrame, percentiles: Sequence[int] = LOAD_PERCENTILES
) -> DataFrame:
    """Estimate monthly, yearly and overall load-duration curves.

    Requires only the output of :func:`build_monthly_load_sketches`.
    """
    quantiles = _sketch_quantile([percentile / 100 for percentile in percentiles])
    points = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), quantiles.alias("kw")
    )
    return (
        sketches.withColumn(
            "period", _explode_periods(F.col(MONTH), F.substring(MONTH, 1, 4))
        )
        .groupBy("period")
        .agg(*_merge_sketches())
        .select("period", "n", F.inline(points))
        .select("period", "percentile", "n", "kw")
    )


def estimate_reporting_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct meters and readings with non-null power per day, per month and overall."""
    distinct_keys = {"n_meters": F.col(METER), "n_readings": F.xxhash64(METER, TS)}
    daily_sketches = (
        readings.filter(F.col(POWER).isNotNull())
        .groupBy(F.to_date(TS).alias(DAY))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(key, _COVERAGE_SKETCH_BITS).alias(name)
                for name, key in distinct_keys.items()
            ),
        )
    )
    return (
        daily_sketches.withColumn(
            "period", _explode_periods(F.col(DAY).cast("string"), month_label(DAY))
        )
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def _build_quantile_sketches(
    readings: DataFrame, key: Column, value: Column
) -> DataFrame:
    sketch = F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE).alias("sketch")
    return (
        readings.filter(value.isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n"), sketch)
    )


def _merge_sketches() -> list[Column]:
    """Return aggregate expressions that sum counts and merge quantile sketches across groups."""
    sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    return [F.sum("n").alias("n"), sketch.alias("sketch")]


def _sketch_quantile(probabilities: float | list[float]) -> Column:
    return F.kll_sketch_get_quantile_double("sketch", F.lit(probabilities))


def _explode_periods(*labels: Column) -> Column:
    """Explode each row into one row per period label, plus one for ``all``."""
    return F.explode(F.array(*labels, F.lit("all")))
