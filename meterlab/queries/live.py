"""Queries that run a streaming job over a stored table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from meterlab.schema import POWER, RAW_TABLE, READING_KEY, TABLE_SCHEMAS
from meterlab.sources.inputs import read_readings, read_table, table_path
from meterlab.sources.warehouse import Warehouse
from meterlab.streaming import feeds, gaps, loading, monitoring
from meterlab.streaming.jobs import StreamJob

_REPLAY_BATCHES = 3


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files as a stream, deduplicating readings."""
    # A source file may span several Parquet files, so micro-batches must not be limited by size.
    job = loading.FileIngest(_create_scratch_warehouse(spark))
    return _run_job(job, data_dir, "meter_file_lines", max_batch_bytes=None)


def stream_reading_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed of late readings, corrections and deletes to an empty table."""
    return _run_job(
        loading.ReadingUpserts(_create_scratch_warehouse(spark)),
        data_dir,
        "reading_updates",
    )


def stream_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short power gaps as readings arrive, emitting each reading once its gap is resolved."""
    return _run_job_in_time_order(
        gaps.GapFilling(_create_scratch_warehouse(spark)), data_dir
    )


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a gap grows too long to fill, and clear it when power returns."""
    return _run_job_in_time_order(
        gaps.OutageAlerts(_create_scratch_warehouse(spark)), data_dir
    )


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send one alert per range rule violation to the meter's district."""
    job = monitoring.RangeAlerts(
        _create_scratch_warehouse(spark), read_table(spark, data_dir, "meters")
    )
    return _run_job(job, data_dir, RAW_TABLE)


def stream_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each home's daily energy and cost, handling duplicate and late readings."""
    return _run_job(
        monitoring.DailyCost(_create_scratch_warehouse(spark)), data_dir, RAW_TABLE
    )


def stream_district_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each district's load and minimum voltage over a one-hour sliding window."""
    job = monitoring.DistrictLoad(
        _create_scratch_warehouse(spark), read_table(spark, data_dir, "meters")
    )
    return _run_job(job, data_dir, RAW_TABLE)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each meter's readings to show when it stops reporting."""
    return _run_job(
        monitoring.ReportingSessions(_create_scratch_warehouse(spark)),
        data_dir,
        RAW_TABLE,
    )


def stream_update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor update lateness and count the updates that affect an earlier month."""
    return _run_job(
        monitoring.UpdateLateness(_create_scratch_warehouse(spark)),
        data_dir,
        "reading_updates",
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "stream")


def _run_job(
    job: StreamJob,
    data_dir: str,
    table: str,
    max_batch_bytes: int | None = feeds.MAX_BATCH_BYTES,
) -> DataFrame:
    path = table_path(data_dir, table)
    schema = TABLE_SCHEMAS[table]
    job.catch_up(feeds.read_parquet_stream(job.spark, path, schema, max_batch_bytes))
    return job.read()


def _run_job_in_time_order(job: StreamJob, data_dir: str) -> DataFrame:
    power_readings = read_readings(job.spark, data_dir).select(*READING_KEY, POWER)
    feeds.replay_in_time_order(power_readings, job, _REPLAY_BATCHES)
    return job.read()
