"""Queries for data quality checks, gap filling and validation."""

from pyspark.sql import DataFrame, SparkSession

from meterlab.functions.energy import RULE_MEASURES
from meterlab.operators import cadence, gaps, quality, runs
from meterlab.operators.series import partition_into_blocks
from meterlab.plans import cleaning, ingest
from meterlab.queries.inputs import (
    read_unconformed_readings,
    load_clean_readings,
    load_deduplicated_readings,
    cache_clean_warehouse,
)
from meterlab.schema import (
    CLEAN_TABLE,
    ENERGY_MEASURES,
    RAW_TABLE,
    READING_KEY,
    WAS_FILLED,
)
from meterlab.sources.inputs import read_readings
from meterlab.sources.warehouse import Warehouse, publish_view


def readings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw table view; return each meter's row count, time range and missing power."""
    return ingest.inspect_raw_table(
        publish_view(read_unconformed_readings(spark, data_dir), RAW_TABLE)
    )


def readings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five stored readings."""
    return quality.preview_readings(read_readings(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per meter and measure."""
    return quality.missing_profile(read_readings(spark, data_dir))


def daily_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with missing power per meter and day, over a continuous date range."""
    return quality.daily_missing(read_readings(spark, data_dir))


def worst_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's top 15 days by number of rows with missing power."""
    return quality.worst_missing_days(read_readings(spark, data_dir))


def cadence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each meter's duplicates, conflicts, off-minute timestamps and missing minutes."""
    return cadence.cadence_audit(read_readings(spark, data_dir))


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its run of present or missing power, and flag fillable gaps."""
    labelled = runs.label_gaps(load_deduplicated_readings(spark, data_dir))
    return labelled.select(
        *READING_KEY, "is_missing", "gap_id", "gap_size", "is_short_gap"
    )


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imputed value with the timestamps of the readings on either side of its gap."""
    return gaps.compute_gap_estimates(
        partition_into_blocks(read_readings(spark, data_dir))
    )


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter's rows with missing power before and after gap filling."""
    return quality.audit_gap_filling(load_clean_readings(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the clean table that it publishes."""
    warehouse = Warehouse.scratch(spark, "cleaning")
    cleaning.run_cleaning(read_unconformed_readings(spark, data_dir), warehouse)
    cache_clean_warehouse(data_dir, warehouse)
    return warehouse.readings(CLEAN_TABLE).read().drop(WAS_FILLED)


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count range violations in the clean readings per meter and rule."""
    return quality.count_range_violations(
        load_clean_readings(spark, data_dir, RULE_MEASURES)
    )


def flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean readings that violate a rule to a review table, and return it."""
    readings = load_clean_readings(spark, data_dir, RULE_MEASURES)
    return cleaning.write_review_table(readings, Warehouse.scratch(spark, "review"))


def reconciliation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the sum of each home's sub-meters exceeds its total."""
    return quality.reconcile_submeters(
        load_clean_readings(spark, data_dir, ENERGY_MEASURES)
    )


def unmetered_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each meter's unmetered remainder, with exact quartiles."""
    return quality.compute_unmetered_stats(
        load_clean_readings(spark, data_dir, ENERGY_MEASURES)
    )


def submeter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each home's energy measured by its sub-meters."""
    return quality.compute_submeter_coverage(
        load_clean_readings(spark, data_dir, ENERGY_MEASURES)
    )


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's data quality issues, with the finding, decision and rationale."""
    return quality.build_quality_log(
        load_clean_readings(spark, data_dir, RULE_MEASURES)
    )
