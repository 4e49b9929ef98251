"""Water-heater load disaggregation from whole-house measures, for homes without sub-meters.

A heater appears as a step of about a kilowatt above the home's base load, at certain hours and
without reactive power. The model is piecewise linear in these features. It is fitted in one pass
and, unlike a sampled ensemble, is deterministic regardless of how the data is partitioned.
"""

from datetime import date
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.aggregates import total
from meterlab.functions.calendar import hour_start
from meterlab.models.evaluation import TEST_FROM
from meterlab.models.features import (
    daily_fourier_terms,
    weekend_indicator,
    winter_feature,
)
from meterlab.runtime import materialize
from meterlab.schema import DAY, HOUR, METER, POWER, REACTIVE_POWER, TS, WATER_HEATER

INPUT_MEASURES = (POWER, REACTIVE_POWER, WATER_HEATER)

# Knots of the piecewise linear fit, in kW.
_KNOTS = (0, 0.25, 0.5, 0.75, 1, 1.25, 1.5, 2, 3)
_HEATER_KW = 1.25


def estimate_water_heater(
    readings: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Train on the hours before ``test_from``, and estimate the circuit's mean Wh in later hours.

    ``mean_guess_wh`` is the baseline prediction: the mean over the training hours.
    """
    hourly = materialize(_hourly_profile(readings)).withColumn("features", _features())
    training = hourly.filter((F.col(DAY) < test_from) & F.col("actual_wh").isNotNull())
    test = hourly.filter(F.col(DAY) >= test_from)
    (baseline_wh,) = training.agg(F.avg("actual_wh")).first()
    if baseline_wh is None:
        predictions = test.withColumn("prediction", F.lit(0.0))
    else:
        estimator = LinearRegression(
            labelCol="actual_wh", solver="normal", regParam=1e-3
        )
        predictions = estimator.fit(training).transform(test)
    return predictions.select(
        METER,
        hour_start(DAY, HOUR).alias("hour_ts"),
        "actual_wh",
        F.greatest("prediction", F.lit(0.0)).alias("estimated_wh"),
        F.lit(baseline_wh).cast("double").alias("mean_guess_wh"),
    )


def _hourly_profile(readings: DataFrame) -> DataFrame:
    hourly = (
        readings.filter(F.col(POWER).isNotNull())
        .groupBy(METER, F.to_date(TS).alias(DAY), F.hour(TS).alias(HOUR))
        .agg(
            F.avg(WATER_HEATER).alias("actual_wh"),
            F.avg(POWER).alias("mean_kw"),
            F.min(POWER).alias("min_kw"),
            F.max(POWER).alias("max_kw"),
            F.stddev_pop(POWER).alias("spread_kw"),
            (total(REACTIVE_POWER) / F.count("*")).alias("reactive_kw"),
        )
    )
    day_window = Window.partitionBy(METER, DAY)
    return hourly.withColumns(
        {
            "quiet_kw": F.min(F.abs("mean_kw")).over(day_window),
            "day_kw": F.avg("mean_kw").over(day_window),
        }
    )


def _features() -> Column:
    """Build the feature vector from whole-house measures and the calendar, excluding sub-meters."""
    load_exprs = (
        "mean_kw",
        "mean_kw - quiet_kw",
        "min_kw - quiet_kw",
        "max_kw - quiet_kw",
    )
    spline_terms = [
        _clipped(expr, *bounds) for expr in load_exprs for bounds in pairwise(_KNOTS)
    ]
    daily_loads = [
        _clipped(name, _KNOTS[0], _KNOTS[-1]) for name in ("quiet_kw", "day_kw")
    ]
    excess_kw = _clipped("mean_kw - quiet_kw", 0, _HEATER_KW)
    covariates = [
        *daily_fourier_terms(HOUR),
        weekend_indicator(DAY),
        winter_feature(DAY),
        *daily_loads,
    ]
    extra_features = [_clipped(name, 0, 1) for name in ("spread_kw", "reactive_kw")]
    return array_to_vector(
        F.array(
            *spline_terms,
            *(excess_kw * covariate for covariate in covariates),
            *extra_features,
        )
    )


def _clipped(expression: str, lower: float, upper: float) -> Column:
    """Clip a SQL expression, which also limits the influence of spikes and faulty readings."""
    return F.expr(f"least(greatest({expression}, {lower}D), {upper}D)")
