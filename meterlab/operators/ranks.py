"""Exact ranks and quantiles for groups too large to sort or hold in memory in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.operators.series import unbounded_frame, preceding_frame
from meterlab.runtime import materialize

_MIN_BUCKETS_PER_DOUBLING = 64
_MIN_EXPONENT = -1075


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark applies this limit in each task before the shuffle, so no task receives a large group
    in full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def sort_within_groups(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Repartition and sort so each group is written contiguously, in order. For small groups."""
    return df.repartition(key).sortWithinPartitions(key, *order_by)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    weight: Column,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``weight_before`` (the total weight of the group's lower values) and ``group_weight``.

    Values must be distinct within a group. They are split into range buckets whose width shrinks
    with the square root of the row count. Each bucket is sorted independently, and only bucket
    totals are combined per group. ``sums`` maps column names to additional expressions to sum over
    the group. The ``keys`` must not be null.
    """
    sums = {"group_weight": weight, **(sums or {})}
    df = materialize(df)
    buckets_per_doubling = max(_MIN_BUCKETS_PER_DOUBLING, math.isqrt(df.count()) // 4)
    bucketed = df.withColumn("bucket", _log_bucket(value, buckets_per_doubling))
    group_window = Window.partitionBy(*keys).orderBy("bucket")
    offsets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(*(F.sum(expr).alias(name) for name, expr in sums.items()))
        .select(
            *keys,
            "bucket",
            F.sum("group_weight").over(preceding_frame(group_window)).alias("offset"),
            *(
                F.sum(name).over(unbounded_frame(group_window)).alias(name)
                for name in sums
            ),
        )
    )
    bucket_prefix_sum = F.sum(weight).over(
        preceding_frame(Window.partitionBy(*keys, "bucket").orderBy(value))
    )
    return (
        bucketed.join(offsets, [*keys, "bucket"])
        .withColumn(
            "weight_before",
            F.coalesce("offset", F.lit(0)) + F.coalesce(bucket_prefix_sum, F.lit(0)),
        )
        .drop("bucket", "offset")
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return each distinct ``value`` per group with its count ``n`` and the count of lower values.

    The result has the columns added by :func:`with_running_total` and ``group_sum``, the sum of all
    values in the group. Nulls are not counted, but an all-null group still produces a row.
    """
    value_col = F.col("value")
    values = df.withColumn("value", value)
    counts = values.groupBy(*keys, value_col).agg(F.count(value_col).alias("n"))
    sums = {"group_sum": value_col * F.col("n")}
    return with_running_total(counts, keys, value_col, F.col("n"), sums)


def quantile(probability: float) -> Column:
    """Return an aggregate expression for the exact quantile, using linear interpolation.

    Apply it to the output of :func:`rank_distinct_values`.
    """
    position = (F.col("group_weight") - 1) * probability
    lower, upper = (
        F.max(F.when(F.col("weight_before") <= index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def describe(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of ``value`` per group."""
    n = F.sum("n")
    mean = F.try_divide("group_sum", "group_weight")
    sum_squared_deviations = F.sum(F.col("n") * F.pow(F.col("value") - mean, 2))
    return (
        rank_distinct_values(df, keys, value)
        .groupBy(*keys)
        .agg(
            n.alias("n"),
            F.max(mean).alias("mean"),
            F.sqrt(F.try_divide(sum_squared_deviations, n - 1)).alias("std"),
            F.min("value").alias("min"),
            quantile(0.25).alias("p25"),
            quantile(0.50).alias("p50"),
            quantile(0.75).alias("p75"),
            F.max("value").alias("max"),
        )
    )


def _log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Map a value to an order-preserving logarithmic bucket of constant relative width."""
    index = F.floor((F.log2(F.abs(value)) - _MIN_EXPONENT) * buckets_per_doubling)
    return F.when(value > 0, index).when(value < 0, -index).otherwise(0)
