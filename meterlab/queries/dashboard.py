"""Queries for the dashboard's default view and per-request panels."""

from pyspark.sql import DataFrame, SparkSession

from meterlab.operators import panels
from meterlab.operators.date_ranges import RequestRanges
from meterlab.plans.dashboard import Dashboard
from meterlab.queries.inputs import load_clean_readings, load_clean_usage
from meterlab.schema import ENERGY_MEASURES
from meterlab.sources.inputs import read_table
from meterlab.sources.warehouse import Warehouse


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every panel of the default view (2008) for all meters and return the KPIs."""
    with Dashboard(load_clean_readings(spark, data_dir, ENERGY_MEASURES)) as dashboard:
        return dashboard.export(Warehouse.scratch(spark, "dashboard"))["kpis"]


def range_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy, cost, peak day and peak share for each request's date range and tariff."""
    return panels.compute_kpis(
        load_clean_usage(spark, data_dir), _requests(spark, data_dir)
    )


def range_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily energy series for each request."""
    return panels.compute_daily_energy(
        load_clean_usage(spark, data_dir), _requests(spark, data_dir)
    )


def range_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load curve for each request, with its peak hours flagged."""
    return panels.load_curve(
        load_clean_usage(spark, data_dir), _requests(spark, data_dir)
    )


def range_circuit_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy and share by circuit for each request."""
    usage = load_clean_usage(spark, data_dir, ENERGY_MEASURES)
    return panels.compute_circuit_breakdown(usage, _requests(spark, data_dir))


def range_hourly_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday and weekend load curves for each request."""
    return panels.hourly_by_day_type(
        load_clean_usage(spark, data_dir), _requests(spark, data_dir)
    )


def _requests(spark: SparkSession, data_dir: str) -> RequestRanges:
    return RequestRanges(read_table(spark, data_dir, "dashboard_requests"))
