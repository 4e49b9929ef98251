"""A day-ahead forecast of each home's hourly load.

A single linear regression is trained across all homes on lag features: the load at the same hour
on the previous day, its 7-day and expanding averages, and the home's overall mean load. Lag
features use only days before the forecast date, so the model generalises to unseen homes.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.calendar import hour_start
from meterlab.models.evaluation import TEST_FROM
from meterlab.models.features import (
    daily_fourier_terms,
    weekend_indicator,
    winter_feature,
)
from meterlab.operators.usage import USAGE_KEY, mean_kw
from meterlab.runtime import materialize
from meterlab.schema import DAY, HOUR, METER


def forecast_hourly_load(usage: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Train on the hours before ``test_from``, and forecast each later hour with non-null power.

    ``baseline_kw`` is the seasonal naive baseline: the load 24 hours earlier, if available.
    """
    hourly = materialize(_with_history(usage)).withColumn("features", _features())
    training = hourly.filter(F.col(DAY) < test_from)
    test = hourly.filter(F.col(DAY) >= test_from)
    if training.isEmpty():
        predictions = test.withColumn(
            "prediction", F.coalesce("usual_kw", "home_kw", F.lit(0.0))
        )
    else:
        estimator = LinearRegression(
            labelCol="actual_kw", solver="normal", regParam=1e-3
        )
        predictions = estimator.fit(training).transform(test)
    return predictions.select(
        METER,
        hour_start(DAY, HOUR).alias("hour_ts"),
        "actual_kw",
        "baseline_kw",
        F.greatest("prediction", F.lit(0.0)).alias("forecast_kw"),
    )


def _with_history(usage: DataFrame) -> DataFrame:
    """Compute each meter's hourly mean load and add trailing averages over earlier days only."""
    meter_window = Window.partitionBy(METER).orderBy("day_number")
    same_hour_window = Window.partitionBy(METER, HOUR).orderBy("day_number")
    unbounded = Window.unboundedPreceding
    windows = {
        "baseline_kw": same_hour_window.rangeBetween(-1, -1),
        "recent_kw": same_hour_window.rangeBetween(-7, -1),
        "usual_kw": same_hour_window.rangeBetween(unbounded, -1),
        "yesterday_kw": meter_window.rangeBetween(-1, -1),
        "home_kw": meter_window.rangeBetween(unbounded, -1),
    }
    return (
        usage.filter(F.col("n_power") > 0)
        .groupBy(USAGE_KEY)
        .agg(mean_kw().alias("actual_kw"))
        .withColumn("day_number", F.unix_date(DAY))
        .repartition(METER)
        .withColumns(
            {name: F.avg("actual_kw").over(window) for name, window in windows.items()}
        )
    )


def _features() -> Column:
    """Build the feature vector, imputing each null lag feature with the next broader average."""
    home_kw = F.coalesce("home_kw", F.lit(0.0))
    yesterday_kw = F.coalesce("yesterday_kw", home_kw)
    usual_kw = F.coalesce("usual_kw", yesterday_kw)
    recent_kw = F.coalesce("recent_kw", usual_kw)
    lag_features = [
        home_kw,
        yesterday_kw,
        usual_kw,
        recent_kw,
        F.coalesce("baseline_kw", recent_kw),
    ]

    is_new, is_stale = (
        F.col(name).isNull().cast("double") for name in ("home_kw", "recent_kw")
    )
    calendar_features = [
        weekend_indicator(DAY),
        winter_feature(DAY),
        winter_feature(DAY) * is_stale,
        *daily_fourier_terms(HOUR),
    ]
    return array_to_vector(
        F.array(
            *lag_features, is_new, is_stale, usual_kw * is_stale, *calendar_features
        )
    )
