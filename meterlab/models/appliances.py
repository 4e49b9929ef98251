"""Disaggregate unmetered load into recurring appliance patterns and their energy use.

A home's always-on load is its minimum unmetered load per calendar day. An *activation* is a run of
readings that stay within one power band above that level. Activations are clustered fleet-wide by
power, duration and time of day, so patterns are comparable across homes: short and high-power (a
kettle), low-power and frequent (a fridge), or hours long in the evening (lighting).
"""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.functions.aggregates import null_unless, percent
from meterlab.functions.calendar import HOURS_PER_DAY, seconds_between
from meterlab.functions.energy import KW_PER_WH, unmetered_wh
from meterlab.models.features import RADIANS_PER_HOUR, daily_fourier_terms
from meterlab.operators.joins import lookup
from meterlab.operators.runs import find_runs
from meterlab.operators.series import BLOCK, with_adjacent_timestamps
from meterlab.runtime import materialize
from meterlab.schema import DAY, HOUR, METER, TS, UNMETERED

BACKGROUND = "background"

_ACTIVATION_KEY = ["power_step", "duration_step", HOUR]
_QUIET_BAND = -1
# A gap longer than the slowest polling interval ends an activation.
_MAX_STEP = timedelta(hours=1)


def split_unmetered_load(
    series: DataFrame, n_patterns: int = 6, min_kw: float = 0.12
) -> DataFrame:
    """Break down each home's unmetered kWh by ``pattern``, preserving the home's total.

    Patterns are numbered by ascending power and described by their typical power, duration and
    start hour. ``background`` covers the rest: the always-on load and loads below ``min_kw``.
    """
    runs = materialize(_aggregate_runs_by_kind(series, min_kw))
    activations = runs.dropna(subset=_ACTIVATION_KEY)
    patterns = _learn_patterns(activations, n_patterns)
    attributed = (
        lookup(activations, patterns, _ACTIVATION_KEY)
        .groupBy(METER, *patterns.drop(*_ACTIVATION_KEY).columns)
        .agg(F.sum("n_runs").alias("n_activations"), F.sum("excess_wh").alias("wh"))
    )
    meter_totals = runs.groupBy(METER).agg(
        F.lit(BACKGROUND).alias("pattern"), F.sum(UNMETERED).alias("home_wh")
    )

    by_meter = Window.partitionBy(METER)
    unattributed = F.col("home_wh") - F.coalesce(F.sum("wh").over(by_meter), F.lit(0.0))
    return (
        attributed.unionByName(meter_totals, allowMissingColumns=True)
        .withColumns(
            {
                "wh": F.coalesce("wh", unattributed),
                "home_wh": F.max("home_wh").over(by_meter),
            }
        )
        .withColumn("kwh", F.col("wh") / 1000)
        .withColumn("share_pct", percent(F.col("wh"), F.col("home_wh")))
        .drop("wh", "home_wh")
    )


def _aggregate_runs_by_kind(series: DataFrame, min_kw: float) -> DataFrame:
    """Aggregate each meter's activations by start hour and log-scale power and duration bins.

    Idle runs between activations are kept with null keys so that all energy is accounted for.
    """
    unmetered = F.col(UNMETERED)
    readings = series.select(METER, BLOCK, TS, unmetered_wh().alias(UNMETERED))
    # Each task hashes the always-on loads of its own blocks, which avoids sorting the readings.
    with_always_on = readings.join(
        _always_on_load(readings).hint("shuffle_hash"), [METER, BLOCK]
    )
    rows = with_adjacent_timestamps(with_always_on).withColumn(
        "excess_wh", unmetered - F.col("always_on")
    )
    excess_kw = F.col("excess_wh") * KW_PER_WH
    # Each band spans a factor of three in power, wide enough for one appliance's jitter.
    band = F.when(excess_kw >= min_kw, F.floor(F.log(3.0, excess_kw / min_kw)))
    band = band.when(unmetered.isNotNull(), _QUIET_BAND)

    energy_aggs = {"excess_wh": F.sum, UNMETERED: F.sum}
    minutes = seconds_between(F.col("start_ts"), F.col("end_ts")) / 60 + 1
    bins = (
        _log2_bin(excess_kw / F.col("n_rows")),
        _log2_bin(minutes),
        F.hour("start_ts"),
    )
    is_activation = F.col("label") != _QUIET_BAND
    return (
        find_runs(rows, band, energy_aggs, max_step=_MAX_STEP)
        .withColumns(
            {
                name: null_unless(expr, is_activation)
                for name, expr in zip(_ACTIVATION_KEY, bins)
            }
        )
        .groupBy(METER, *_ACTIVATION_KEY)
        .agg(
            F.count("*").alias("n_runs"),
            *(F.sum(name).alias(name) for name in energy_aggs)
        )
    )


def _always_on_load(readings: DataFrame) -> DataFrame:
    """Return the minimum non-negative unmetered load over each block's full calendar day."""
    block_min = F.min(null_unless(UNMETERED, F.col(UNMETERED) >= 0)).alias("lowest")
    blocks = readings.groupBy(METER, BLOCK, F.to_date(TS).alias(DAY)).agg(block_min)
    daily_min = F.min("lowest").over(Window.partitionBy(METER, DAY))
    return blocks.select(METER, BLOCK, daily_min.alias("always_on"))


def _learn_patterns(activations: DataFrame, n_patterns: int) -> DataFrame:
    """Assign each activation bin to a pattern using energy-weighted k-means.

    There are only a few thousand bins regardless of fleet size, so they fit in one sorted
    partition, which makes the clustering deterministic.
    """
    bins = materialize(
        activations.groupBy(_ACTIVATION_KEY)
        .agg(F.ceil(F.round(F.sum("excess_wh"), 3)).alias("weight"))
        .repartition(1)
        .sortWithinPartitions(_ACTIVATION_KEY)
    )
    sine, cosine = daily_fourier_terms(HOUR, harmonics=1)
    n_clusters = min(n_patterns, bins.count())
    if n_clusters < 2:
        clustered = bins.withColumn("prediction", F.lit(0))
    else:
        features = F.array(F.col("power_step") * 2, "duration_step", sine, cosine)
        points = bins.withColumn("features", array_to_vector(features))
        kmeans = KMeans(k=n_clusters, weightCol="weight", maxIter=15, tol=1e-2, seed=0)
        # The block solver fails if initialization finds fewer than k distinct centres.
        clustered = kmeans.setSolver("row").fit(points).transform(points)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("weight")) / F.sum("weight")

    hour = F.atan2(weighted_mean(sine), weighted_mean(cosine)) / RADIANS_PER_HOUR
    rank = F.row_number().over(
        Window.partitionBy("scope").orderBy("typical_kw", "prediction")
    )
    summaries = (
        clustered.groupBy(F.lit("fleet").alias("scope"), "prediction")
        .agg(
            F.pow(2.0, weighted_mean(F.col("power_step"))).alias("typical_kw"),
            F.pow(2.0, weighted_mean(F.col("duration_step"))).alias("typical_minutes"),
            F.pmod(F.rint(hour).cast("int"), F.lit(HOURS_PER_DAY)).alias(
                "typical_hour"
            ),
        )
        .withColumn("pattern", F.format_string("pattern_%d", rank))
    )
    pattern_cols = ["pattern", "typical_kw", "typical_minutes", "typical_hour"]
    return materialize(
        clustered.join(summaries, "prediction").select(*_ACTIVATION_KEY, *pattern_cols)
    )


def _log2_bin(value: Column) -> Column:
    """Return the base-2 logarithm rounded to the nearest 0.5."""
    return F.rint(F.log2(value) * 2) / 2
