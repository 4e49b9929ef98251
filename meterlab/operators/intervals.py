"""Group overlapping time intervals without pairwise comparisons."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.operators.series import preceding_frame, cumulative_frame

CHAIN_START = "chain_start"


def group_overlapping_intervals(
    intervals: DataFrame, key: str, tolerance: timedelta = timedelta(0)
) -> DataFrame:
    """Add ``chain_start``, the earliest start in each group of transitively overlapping intervals.

    Intervals run from ``start_ts`` to ``end_ts`` inclusive. Two intervals with the same ``key`` are
    grouped if they are at most ``tolerance`` apart. A sorted sweep groups intervals within each
    start date, then one summary row per day propagates open groups to the following days.
    ``intervals`` is read twice, so pass a materialized DataFrame.
    """
    start = F.col("start_ts")
    local_start = F.col("local_start")
    day_window = Window.partitionBy(key, "start_day").orderBy("start_ts", "end_ts")
    overlaps_prior_interval = start <= F.max("reach").over(preceding_frame(day_window))
    local_groups = (
        intervals.withColumns(
            {"start_day": F.to_date(start), "reach": F.col("end_ts") + F.lit(tolerance)}
        )
        .withColumn("opens", F.when(overlaps_prior_interval, None).otherwise(start))
        .withColumn("local_start", F.max("opens").over(cumulative_frame(day_window)))
    )

    prior_days_window = preceding_frame(Window.partitionBy(key).orderBy("start_day"))
    overlaps_prior_day = local_start <= F.col("open_reach")
    daily_summary = (
        local_groups.groupBy(key, "start_day")
        .agg(F.max("reach").alias("reach"), F.max(local_start).alias("local_start"))
        .withColumn("open_reach", F.max("reach").over(prior_days_window))
        .withColumn("opens", F.when(overlaps_prior_day, None).otherwise(local_start))
        .select(
            key,
            "start_day",
            "open_reach",
            F.max("opens").over(prior_days_window).alias("open"),
        )
    )
    group_start = F.when(overlaps_prior_day, F.col("open")).otherwise(local_start)
    return local_groups.join(daily_summary, [key, "start_day"]).select(
        *intervals.columns, group_start.alias(CHAIN_START)
    )
