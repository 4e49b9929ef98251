"""Queries for network operators: outages, voltage, peak demand and fleet-wide totals."""

from pyspark.sql import DataFrame, SparkSession

from meterlab.functions.calendar import Period
from meterlab.operators import demand, events, fleet, sketches
from meterlab.operators.shifting import SCENARIO_YEAR
from meterlab.plans import analysis
from meterlab.queries.inputs import (
    load_clean_usage,
    load_deduplicated_readings,
    load_deduplicated_usage,
    load_period_usage,
)
from meterlab.schema import SUB_METERS, VOLTAGE
from meterlab.sources.inputs import read_readings, read_table
from meterlab.sources.warehouse import Warehouse


def long_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps too long to fill, with an estimate of the unrecorded energy in each."""
    return events.estimate_outage_energy(load_deduplicated_readings(spark, data_dir))


def district_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents where outages overlap across several meters in the same district."""
    outages = events.find_outages(load_deduplicated_readings(spark, data_dir))
    return events.find_district_incidents(
        outages, read_table(spark, data_dir, "meters")
    )


def voltage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group out-of-range voltage readings into sags and swells."""
    return events.find_voltage_episodes(
        load_deduplicated_readings(spark, data_dir, [VOLTAGE])
    )


def circuit_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appliance cycles on the three circuits and the savings from starting each overnight."""
    return events.circuit_cycles(
        load_deduplicated_readings(spark, data_dir, SUB_METERS)
    )


def rolling_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's peak 15-minute rolling demand per month."""
    return demand.rolling_peak_demand(read_readings(spark, data_dir))


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's monthly peak-hour demand with its homes' individual peaks."""
    meters = read_table(spark, data_dir, "meters")
    return demand.compute_coincident_peak(
        load_deduplicated_usage(spark, data_dir), meters
    )


def fleet_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy, cost and reporting meters by district and month, with all subtotals."""
    return fleet.compute_energy_rollup(
        load_clean_usage(spark, data_dir), read_table(spark, data_dir, "meters")
    )


def peak_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's 2008 cost for every possible peak window."""
    return fleet.sweep_peak_windows(
        load_period_usage(spark, data_dir, Period.year(SCENARIO_YEAR))
    )


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each home's annual mean power among homes of the same dwelling type."""
    meters = read_table(spark, data_dir, "meters")
    return fleet.compare_to_peers(load_deduplicated_usage(spark, data_dir), meters)


def approx_unmetered_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the unmetered remainder for each meter and for the fleet."""
    return sketches.estimate_unmetered_quartiles(read_readings(spark, data_dir))


def approx_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet load-duration curves per month, per year and overall from monthly sketches."""
    output = Warehouse.scratch(spark, "load-duration")
    return analysis.analyse_load_duration(read_readings(spark, data_dir), output)


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct meter and reading counts per day, per month and overall."""
    return sketches.estimate_reporting_coverage(read_readings(spark, data_dir))
