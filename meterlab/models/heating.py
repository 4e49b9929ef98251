"""Electric heating classifier, trained on homes with a self-reported label."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.aggregates import null_unless, sum_of
from meterlab.functions.energy import KW_PER_WH
from meterlab.models.features import winter_feature
from meterlab.runtime import materialize, run_concurrently
from meterlab.schema import DAY, HOUR, METER, POWER, REACTIVE_POWER, SUB_METERS, TS

LABEL = "electric_heating"

# Offset added before taking logarithms and ratios, so that idle hours do not become outliers.
_IDLE_KW = 0.05
# Regularises the seasonal slope for homes whose data covers only a short part of the year.
_SLOPE_DAMPING = 0.05
_PARTS_OF_DAY = ((0, 5), (6, 9), (10, 16), (17, 22))


def classify_heating(
    readings: DataFrame, meters: DataFrame, n_folds: int = 5
) -> DataFrame:
    """Return a ``score`` from 0 to 1 and ``predicted`` for each registered home with power data.

    Scores are out-of-fold: homes are hashed into ``n_folds`` folds, each scored by a model trained
    on the others. This avoids label leakage, so scores can be evaluated directly against labels.
    """
    homes = materialize(
        _home_features(readings)
        .join(meters.select(METER, LABEL), METER)
        .withColumn("fold", F.pmod(F.xxhash64(METER), F.lit(n_folds)))
    ).withColumns(
        {"features": array_to_vector("features"), "label": F.col(LABEL).cast("double")}
    )
    label_counts = homes.groupBy("fold", LABEL).count().collect()

    def score_fold(fold: int) -> DataFrame:
        held_out = homes.filter(F.col("fold") == fold)
        n_positive, n_negative = (
            sum(
                n
                for other_fold, label, n in label_counts
                if other_fold != fold and label is target
            )
            for target in (True, False)
        )
        if not (n_positive and n_negative):
            return held_out.select(
                METER,
                LABEL,
                F.lit((n_positive + 1) / (n_positive + n_negative + 2)).alias("score"),
            )
        training = homes.filter((F.col("fold") != fold) & F.col(LABEL).isNotNull())
        model = LogisticRegression(regParam=0.005, maxIter=15, tol=1e-4).fit(training)
        score = vector_to_array("probability")[1].alias("score")
        return model.transform(held_out).select(METER, LABEL, score)

    scored_folds = run_concurrently(readings.sparkSession, score_fold, range(n_folds))
    return reduce(DataFrame.unionByName, scored_folds).withColumn(
        "predicted", F.col("score") >= 0.5
    )


def _home_features(readings: DataFrame) -> DataFrame:
    """Aggregate readings into one feature array per home.

    Features target resistive load outside the sub-meters that rises in winter and runs at night.
    """
    submetered_kw = (
        sum_of(F.coalesce(name, F.lit(0.0)) for name in SUB_METERS) * KW_PER_WH
    )
    hourly = (
        readings.filter(F.col(POWER).isNotNull())
        .groupBy(METER, F.to_date(TS).alias(DAY), F.hour(TS).alias(HOUR))
        .agg(
            _with_idle_offset(F.avg(POWER)).alias("kw"),
            F.log(_with_idle_offset(F.avg(F.col(POWER) - submetered_kw))).alias("rest"),
            F.avg(REACTIVE_POWER).alias("reactive_kw"),
        )
        .withColumn("winter", winter_feature(DAY))
    )
    log_unmetered = F.col("rest")
    winter = F.col("winter")
    features = [
        F.avg(F.log("kw")),
        F.avg(log_unmetered),
        F.stddev_pop(log_unmetered),
        F.avg(winter),
        F.avg(log_unmetered * winter),
        F.covar_pop(log_unmetered, winter) / (F.var_pop(winter) + _SLOPE_DAMPING),
        F.avg("reactive_kw"),
        F.avg("reactive_kw") / F.avg("kw"),
        *(
            F.avg(null_unless(log_unmetered, F.col(HOUR).between(*hour_range)))
            - F.avg(log_unmetered)
            for hour_range in _PARTS_OF_DAY
        ),
    ]
    imputed = F.transform(
        F.array(*features), lambda feature: F.coalesce(feature, F.lit(0.0))
    )
    return hourly.groupBy(METER).agg(imputed.alias("features"))


def _with_idle_offset(kw: Column) -> Column:
    return F.greatest(kw, F.lit(0.0)) + _IDLE_KW
