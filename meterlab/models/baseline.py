"""Estimate each home's baseline unmetered load by iterative sigma clipping."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.functions.energy import unmetered_wh
from meterlab.functions.rounding import TOLERANCE
from meterlab.models import kernels
from meterlab.operators.joins import lookup
from meterlab.runtime import materialize, estimate_task_count
from meterlab.schema import METER

_COLUMNS = (METER, "n_values", "n_kept", "rounds", "mean_wh", "min_wh", "max_wh")


def estimate_unmetered_baseline(
    series: DataFrame,
    sigmas: float = 3.0,
    max_rounds: int = 10,
    max_task_values: int = 200_000,
) -> DataFrame:
    """Return the count, mean and range of each meter's unmetered load after sigma clipping.

    Each round drops values more than ``sigmas`` population standard deviations from the mean of
    the remaining values; ``rounds`` counts the rounds that dropped at least one.

    Values are first aggregated into histograms. Nearly every meter has at most ``max_task_values``
    distinct values and runs all rounds in one task; the rest need one aggregation per round.
    """
    histograms = materialize(
        series.select(METER, unmetered_wh().alias("value"))
        .dropna()
        .groupBy(METER, "value")
        .count()
    )
    sizes = histograms.groupBy(METER).agg(F.count("*").alias("n_distinct"))
    oversized = materialize(
        sizes.filter(F.col("n_distinct") > max_task_values).select(METER)
    )
    if oversized.isEmpty():
        return _clip_in_tasks(histograms, sigmas, max_rounds)
    regular_stats = _clip_in_tasks(
        lookup(histograms, oversized, [METER], "anti"), sigmas, max_rounds
    )
    oversized_stats = _clip_by_aggregates(
        lookup(histograms, oversized, [METER], "semi"), sigmas, max_rounds
    )
    return regular_stats.unionByName(oversized_stats)


def _clip_in_tasks(histograms: DataFrame, sigmas: float, max_rounds: int) -> DataFrame:
    """Sigma-clip meters whose histograms are known to be small enough to collect into an array."""
    meters = (
        histograms.repartition(estimate_task_count(histograms), METER)
        .groupBy(METER)
        .agg(F.collect_list(F.array("value", "count")))
    )
    kernel = partial(
        kernels.clip_outliers, sigmas=sigmas, slack=TOLERANCE, max_rounds=max_rounds
    )
    schema = "key long, n_values long, n_kept long, rounds int, mean double, min double, max double"
    return kernels.apply_kernel(meters, kernel, schema).toDF(*_COLUMNS)


def _clip_by_aggregates(
    histograms: DataFrame, sigmas: float, max_rounds: int
) -> DataFrame:
    """Sigma-clip with one aggregation per round.

    The inliers always form one interval, so each meter's state fits in a single row.
    """
    histograms = materialize(histograms)
    value, mean = F.col("value"), F.col("mean_wh")
    cutoff = F.col("std") * sigmas + TOLERANCE
    has_outliers = F.greatest(mean - F.col("min_wh"), F.col("max_wh") - mean) > cutoff
    is_inlier = value.between(F.col("min_wh"), F.col("max_wh")) & (
        F.abs(value - mean) <= cutoff
    )

    initial_cols = {
        "n_values": F.lit(None).cast("long"),
        "rounds": F.lit(0),
        "mean_wh": F.lit(0.0),
    }
    state = materialize(_summarise(histograms.withColumns(initial_cols)))
    for round_number in range(1, max_rounds + 1):
        unconverged = state.filter(has_outliers)
        if unconverged.isEmpty():
            break
        inliers = lookup(histograms, unconverged, [METER], spread_by="value").filter(
            is_inlier
        )
        clipped = _summarise(inliers.withColumn("rounds", F.lit(round_number)))
        state = materialize(state.filter(~has_outliers).unionByName(clipped))
    return state.select(*_COLUMNS)


def _summarise(inliers: DataFrame) -> DataFrame:
    """Compute weighted moments, centred on the previous ``mean_wh`` for numerical stability."""
    weight = F.col("count")
    offset = F.col("value") - F.col("mean_wh")
    n = F.sum(weight)
    mean_shift = F.sum(weight * offset) / n
    variance = F.sum(weight * offset * offset) / n - mean_shift * mean_shift
    return inliers.groupBy(METER, "rounds").agg(
        F.coalesce(F.max("n_values"), n).alias("n_values"),
        n.alias("n_kept"),
        (F.max("mean_wh") + mean_shift).alias("mean_wh"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("std"),
        F.min("value").alias("min_wh"),
        F.max("value").alias("max_wh"),
    )
