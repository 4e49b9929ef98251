"""Streaming jobs that monitor the fleet. Results are independent of arrival order and batching."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlab.functions.calendar import (
    month_label,
    month_start,
    seconds_between,
    time_slot,
)
from meterlab.functions.energy import range_rules
from meterlab.functions.tariffs import STANDARD_TARIFF, Tariff
from meterlab.operators.intervals import CHAIN_START, group_overlapping_intervals
from meterlab.operators.joins import get_meter_districts, lookup
from meterlab.operators.quality import find_rule_violations
from meterlab.operators.series import build_deduplicated_series
from meterlab.operators.usage import energy_cost, kwh, readings_to_usage
from meterlab.runtime import cached, materialize
from meterlab.schema import DAY, DISTRICT, METER, POWER, READING_KEY, TS, VOLTAGE
from meterlab.sources.monthly_table import MonthlyTable, distinct_meter_days
from meterlab.sources.warehouse import Warehouse
from meterlab.streaming.jobs import StreamJob, TableStreamJob


class RangeAlerts(StreamJob):
    """Appends one alert per distinct violation of a range rule, with the meter's district.

    Readings are validated before deduplication, so the state store only holds violations. The
    ``meters`` table is used as of the start of the job.
    """

    name = "range_alerts"
    schema = f"{METER} bigint, {TS} timestamp_ntz, rule string, value double, {DISTRICT} bigint"

    def __init__(self, warehouse: Warehouse, meters: DataFrame) -> None:
        super().__init__(warehouse)
        self.districts = get_meter_districts(meters)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        violations_df = find_rule_violations(feed, range_rules()).dropDuplicates()
        alerts_df = lookup(violations_df, self.districts, [METER], "left", spread_by=TS)
        return alerts_df.writeStream.format("parquet").option(
            "path", self.warehouse.path(self.name)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.warehouse.path(self.name)
        )


class AggregateJob(TableStreamJob):
    """A streaming aggregation that upserts updated groups into its table."""

    output_mode = "update"

    def commit(self, batch_df: DataFrame, table: MonthlyTable) -> None:
        with cached(batch_df):
            table.upsert(batch_df)


class DistrictLoad(AggregateJob):
    """Computes load and minimum voltage per district over 1-hour windows sliding by 30 minutes."""

    name = "district_load"
    schema = (
        f"{DISTRICT} bigint, window_start timestamp_ntz, "
        "n_rows bigint, avg_kw double, max_kw double, min_voltage double"
    )
    key = (DISTRICT, "window_start")
    time_column = "window_start"

    def __init__(self, warehouse: Warehouse, meters: DataFrame) -> None:
        super().__init__(warehouse)
        self.districts = get_meter_districts(meters)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            lookup(
                feed.filter(F.col(POWER).isNotNull()),
                self.districts,
                [METER],
                spread_by=TS,
            )
            .groupBy(DISTRICT, F.window(TS, "60 minutes", "30 minutes"))
            .agg(
                F.count("*").alias("n_rows"),
                F.avg(POWER).alias("avg_kw"),
                F.max(POWER).alias("max_kw"),
                F.min(VOLTAGE).alias("min_voltage"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )


class UpdateLateness(AggregateJob):
    """Summarizes update delays and counts updates to earlier months, per arrival day."""

    name = "update_lateness"
    schema = (
        "received_day date, n_updates bigint, n_early bigint, n_prompt bigint, n_late bigint, "
        "n_past_month bigint, max_delay_s double"
    )
    key = ("received_day",)
    time_column = "received_day"

    def __init__(
        self, warehouse: Warehouse, late_threshold: timedelta = timedelta(minutes=15)
    ) -> None:
        super().__init__(warehouse)
        self.prompt_seconds = late_threshold.total_seconds()

    def prepare(self, feed: DataFrame) -> DataFrame:
        delay = seconds_between(F.col(TS), F.col("received_ts"))
        return (
            feed.select("update_id", TS, "received_ts")
            .dropDuplicates(["update_id"])
            .groupBy(F.to_date("received_ts").alias("received_day"))
            .agg(
                F.count("*").alias("n_updates"),
                F.count_if(delay < 0).alias("n_early"),
                F.count_if(delay.between(0, self.prompt_seconds)).alias("n_prompt"),
                F.count_if(delay > self.prompt_seconds).alias("n_late"),
                F.count_if(month_start(TS) < month_start("received_ts")).alias(
                    "n_past_month"
                ),
                F.max(delay).alias("max_delay_s"),
            )
        )


class DailyCost(TableStreamJob):
    """Computes daily energy and time-of-use cost per meter from deduplicated, unfilled readings.

    A duplicate may supersede any earlier value, so all power readings are appended to a log table,
    from which each batch recomputes the meter-days it affects.
    """

    name = "daily_cost"
    schema = (
        f"{METER} bigint, {DAY} date, n_readings bigint, missing_rows bigint, "
        "total_kwh double, peak_kwh double, cost_eur double"
    )
    key = (METER, DAY)
    time_column = DAY

    def __init__(self, warehouse: Warehouse, tariff: Tariff = STANDARD_TARIFF) -> None:
        super().__init__(warehouse)
        self.tariff = tariff
        self.powers = warehouse.readings(f"{self.name}_powers")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(*READING_KEY, POWER)

    def commit(self, batch_df: DataFrame, table: MonthlyTable) -> None:
        self.powers.create(batch_df.schema.toDDL())
        if self.powers.snapshot().last_batch < table.batch_id:
            replace(self.powers, batch_id=table.batch_id).append(batch_df)

        readings_df = self.powers.read_days(materialize(distinct_meter_days(batch_df)))
        daily_df = (
            readings_to_usage(build_deduplicated_series(readings_df, [POWER]))
            .groupBy(*self.key)
            .agg(
                F.sum("n_rows").alias("n_readings"),
                F.sum(F.col("n_rows") - F.col("n_power")).alias("missing_rows"),
                kwh().alias("total_kwh"),
                kwh(self.tariff.is_peak()).alias("peak_kwh"),
                energy_cost(self.tariff).alias("cost_eur"),
            )
        )
        with cached(daily_df):
            table.upsert(daily_df)


class ReportingSessions(TableStreamJob):
    """Sessionizes each meter's readings, splitting on gaps longer than ``silence_minutes``.

    Each batch is aggregated to one interval per meter and time bucket of that length, then merged
    with the stored sessions, so a late reading can bridge two sessions. Sessions are partitioned by
    end month, so a batch only reads and replaces those that end late enough for it to extend.
    """

    name = "reporting_sessions"
    schema = (
        f"{METER} bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, "
        "n_rows bigint, missing_rows bigint"
    )
    key = (METER, "start_ts")
    time_column = "end_ts"

    def __init__(self, warehouse: Warehouse, silence_minutes: int = 90) -> None:
        super().__init__(warehouse)
        self.silence_minutes = silence_minutes

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(*READING_KEY, POWER)

    def commit(self, batch_df: DataFrame, table: MonthlyTable) -> None:
        session_gap = timedelta(minutes=self.silence_minutes)
        intervals_df = materialize(
            batch_df.groupBy(METER, time_slot(TS, self.silence_minutes).alias("slot"))
            .agg(
                F.min(TS).alias("start_ts"),
                F.max(TS).alias("end_ts"),
                F.count("*").alias("n_rows"),
                F.count_if(F.col(POWER).isNull()).alias("missing_rows"),
            )
            .drop("slot")
        )
        (min_month,) = intervals_df.agg(
            month_label(F.min("start_ts") - F.lit(session_gap))
        ).first()
        months = [
            month
            for month in table.snapshot().months
            if min_month and month >= min_month
        ]
        cutoffs_df = intervals_df.groupBy(METER).agg(
            (F.min("start_ts") - F.lit(session_gap)).alias("reach")
        )
        candidates_df = lookup(
            table.read(months), cutoffs_df, [METER], spread_by="start_ts"
        )
        affected_df = materialize(
            candidates_df.filter(F.col("end_ts") >= F.col("reach")).drop("reach")
        )
        sessions_df = (
            group_overlapping_intervals(
                affected_df.unionByName(intervals_df), METER, session_gap
            )
            .groupBy(METER, CHAIN_START)
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("n_rows").alias("n_rows"),
                F.sum("missing_rows").alias("missing_rows"),
            )
        )
        table.change(sessions_df, removed=affected_df)
