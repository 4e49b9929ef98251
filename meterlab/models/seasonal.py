"""Per-home ridge regression of daily load on winter and weekend effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.models.features import weekend_indicator, winter_feature
from meterlab.operators.usage import average_complete_days
from meterlab.schema import DAY, METER


def fit_seasonal_load_model(
    usage: DataFrame, min_days: int = 7, penalty: float = 1.0
) -> DataFrame:
    """Fit ``base_kw + winter_kw * winter + weekend_kw * weekend`` to each home's complete days.

    The ridge ``penalty`` shrinks both coefficients, which stabilises homes with only one season of
    data. With two features the fit has a closed form, so all homes are solved in one aggregation.
    A home needs at least ``min_days`` complete days, including a weekday and a weekend day.
    """
    variables = {
        "w": winter_feature(DAY),
        "e": weekend_indicator(DAY),
        "y": F.col("avg_kw"),
    }
    pairs = ("ww", "we", "ee", "wy", "ey", "yy")
    moments = (
        average_complete_days(usage)
        .withColumns(variables)
        .groupBy(METER)
        .agg(
            F.count("*").alias("n_days"),
            *(F.avg(name).alias(name) for name in variables),
            *((F.covar_pop(*pair) * F.count("*")).alias(pair) for pair in pairs),
        )
        .filter((F.col("n_days") >= min_days) & (F.col("e") > 0) & (F.col("e") < 1))
    )
    ww, we, ee, wy, ey, yy = (F.col(pair) for pair in pairs)
    determinant = (ww + penalty) * (ee + penalty) - we * we
    fitted = moments.withColumns(
        {
            "winter_kw": F.try_divide((ee + penalty) * wy - we * ey, determinant),
            "weekend_kw": F.try_divide((ww + penalty) * ey - we * wy, determinant),
        }
    )
    winter_kw = F.col("winter_kw")
    weekend_kw = F.col("weekend_kw")
    squared_error = (
        yy
        - winter_kw * wy
        - weekend_kw * ey
        - penalty * (winter_kw * winter_kw + weekend_kw * weekend_kw)
    )
    return fitted.select(
        METER,
        "n_days",
        (F.col("y") - winter_kw * F.col("w") - weekend_kw * F.col("e")).alias(
            "base_kw"
        ),
        winter_kw,
        weekend_kw,
        F.sqrt(F.greatest(squared_error, F.lit(0.0)) / F.col("n_days")).alias(
            "rmse_kw"
        ),
    )
