"""Queries for household electricity consumption by time and circuit."""

from pyspark.sql import DataFrame, SparkSession

from meterlab.operators import profiles
from meterlab.plans import analysis
from meterlab.queries.inputs import (
    load_clean_usage,
    load_deduplicated_usage,
    ensure_clean_table,
)
from meterlab.schema import CLEAN_TABLE, ENERGY_MEASURES
from meterlab.sources.warehouse import Warehouse


def consumption_analysis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all consumption profiles for the clean table and return a summary per home."""
    clean_readings = ensure_clean_table(spark, data_dir, warehouse).publish(CLEAN_TABLE)
    output = (warehouse or Warehouse.scratch(spark, "analysis")).section("consumption")
    return analysis.analyse_consumption(clean_readings, output)["consumption_summary"]


def hourly_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's mean power by hour of day."""
    return profiles.hourly_load_curve(load_clean_usage(spark, data_dir))


def day_type_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's mean power on weekdays and on weekends."""
    return profiles.compute_day_type_average(load_clean_usage(spark, data_dir))


def hourly_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's weekday and weekend load curves side by side."""
    return profiles.compute_hourly_by_day_type(load_clean_usage(spark, data_dir))


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's energy per month."""
    return profiles.monthly_energy(load_clean_usage(spark, data_dir))


def circuit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's energy per circuit and unmetered remainder over the whole period."""
    return profiles.circuit_totals(load_clean_usage(spark, data_dir, ENERGY_MEASURES))


def circuit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit's share of its home's energy over the whole period."""
    return profiles.compute_circuit_shares(
        load_clean_usage(spark, data_dir, ENERGY_MEASURES)
    )


def year_on_year_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's consumption per day with the same month a year earlier."""
    return profiles.compare_year_on_year(load_clean_usage(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete day against the home's previous four weeks and flag outliers."""
    return profiles.score_daily_anomalies(load_deduplicated_usage(spark, data_dir))
