"""Queries that ingest readings into the raw table and apply updates."""

from pyspark.sql import DataFrame, SparkSession

from meterlab.operators import billing, quality
from meterlab.operators.updates import usage_before_and_after
from meterlab.plans import cleaning, end_to_end, ingest, profiling, upkeep
from meterlab.plans.corrections import CURRENT_TABLE, CurrentReadings
from meterlab.schema import CLEAN_TABLE, RAW_TABLE, WAS_FILLED
from meterlab.sources.inputs import read_readings, read_table
from meterlab.sources.warehouse import Warehouse


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source text files into a new raw table, rejecting malformed files entirely."""
    warehouse = Warehouse.scratch(spark, "ingest")
    ingest.load_files(read_table(spark, data_dir, "meter_file_lines"), warehouse)
    return warehouse.readings(RAW_TABLE).read()


def ingest_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that cause their file to be rejected, each with its reason."""
    lines = read_table(spark, data_dir, "meter_file_lines")
    return ingest.quarantine_lines(lines, Warehouse.scratch(spark, "quarantine")).drop(
        "line_text"
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in batches, resumable after each commit, and return the ledger."""
    lines = read_table(spark, data_dir, "meter_file_lines")
    warehouse = Warehouse.scratch(spark, "ingest")
    ingest.load_new_files(lines, warehouse, commits=2)
    return ingest.read_ledger(warehouse).drop("file_name")


def files_to_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from text files to each home's annual savings from a heater timer."""
    lines = read_table(spark, data_dir, "meter_file_lines")
    return end_to_end.files_to_savings(lines, Warehouse.scratch(spark, "savings"))


def files_to_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text files, write every quality profile, and return each meter's findings."""
    warehouse = Warehouse.scratch(spark, "quality")
    ingest.load_files(read_table(spark, data_dir, "meter_file_lines"), warehouse)
    return profiling.clean_and_profile(warehouse)["findings"]


def merge_reading_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, merge in late readings, corrections and deletes, and return the table."""
    current_readings = CurrentReadings(
        Warehouse.scratch(spark, "merge").readings(CURRENT_TABLE)
    )
    current_readings.load(read_readings(spark, data_dir))
    current_readings.merge(read_table(spark, data_dir, "reading_updates"))
    return current_readings.read().drop("update_id")


def refresh_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and incrementally refresh the clean table; audit gap filling by meter and month."""
    refreshed = _publish_and_refresh(data_dir, Warehouse.scratch(spark, "refresh"))
    return quality.audit_monthly_gap_filling(refreshed)


def compact_clean_readings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish, refresh and compact the clean table, then read it back as plain Parquet."""
    warehouse = warehouse or Warehouse.scratch(spark, "upkeep")
    _publish_and_refresh(data_dir, warehouse)
    return upkeep.compact_table(warehouse, CLEAN_TABLE).drop(WAS_FILLED)


def restate_monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly bills that change by at least one cent after applying the updates."""
    updates = read_table(spark, data_dir, "reading_updates")
    return billing.compute_restated_bills(
        usage_before_and_after(read_readings(spark, data_dir), updates)
    )


def _publish_and_refresh(data_dir: str, warehouse: Warehouse) -> DataFrame:
    readings = read_readings(warehouse.spark, data_dir)
    cleaning.publish_clean(readings, warehouse)
    updates = read_table(warehouse.spark, data_dir, "reading_updates")
    return cleaning.refresh_clean(readings, updates, warehouse)
