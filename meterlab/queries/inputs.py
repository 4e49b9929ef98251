"""Input loaders shared by the queries. Each reads only the requested measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.functions.calendar import Period
from meterlab.operators.cleaning import clean_period, clean_readings
from meterlab.operators.series import build_deduplicated_series
from meterlab.operators.usage import readings_to_usage
from meterlab.plans.cleaning import publish_clean
from meterlab.schema import CLEAN_TABLE, POWER, RAW_TABLE
from meterlab.sources.inputs import read_readings, table_path
from meterlab.sources.warehouse import Warehouse

# Warehouses keyed by application ID, raw path and file fingerprint, so later queries skip cleaning.
_CLEAN_WAREHOUSE_CACHE: dict[tuple, Warehouse] = {}


def read_unconformed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table with its source schema, for jobs that conform it themselves."""
    return spark.read.parquet(table_path(data_dir, RAW_TABLE))


def load_deduplicated_readings(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = (POWER,)
) -> DataFrame:
    """Load deduplicated readings without filling gaps."""
    return build_deduplicated_series(read_readings(spark, data_dir), measures)


def load_clean_readings(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = (POWER,)
) -> DataFrame:
    """Load deduplicated readings with short gaps filled."""
    return clean_readings(read_readings(spark, data_dir), measures)


def load_deduplicated_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usage from deduplicated power readings without filling gaps."""
    return readings_to_usage(load_deduplicated_readings(spark, data_dir))


def load_clean_usage(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = (POWER,)
) -> DataFrame:
    """Load usage from the clean readings."""
    return readings_to_usage(load_clean_readings(spark, data_dir, measures))


def load_period_usage(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    measures: Sequence[str] = (POWER,),
) -> DataFrame:
    """Load usage from the clean readings in ``period``."""
    return readings_to_usage(
        clean_period(read_readings(spark, data_dir), period, measures)
    )


def ensure_clean_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> Warehouse:
    """Return a warehouse with the full clean table, building it from the raw table only if missing.

    Uses ``warehouse`` if given, else the one cached for the same files, else a scratch warehouse.
    """
    target = (
        warehouse
        or get_cached_warehouse(spark, data_dir)
        or Warehouse.scratch(spark, "cleaning")
    )
    if not target.readings(CLEAN_TABLE).exists():
        publish_clean(read_unconformed_readings(spark, data_dir), target)
        if warehouse is None:
            cache_clean_warehouse(data_dir, target)
    return target


def get_cached_warehouse(spark: SparkSession, data_dir: str) -> Warehouse | None:
    """Return this application's cached warehouse for the current raw files, if any."""
    return _CLEAN_WAREHOUSE_CACHE.get(_raw_table_cache_key(spark, data_dir))


def cache_clean_warehouse(data_dir: str, warehouse: Warehouse) -> None:
    """Cache a scratch warehouse so later queries over the same files can reuse its clean table."""
    _CLEAN_WAREHOUSE_CACHE[_raw_table_cache_key(warehouse.spark, data_dir)] = warehouse


def _raw_table_cache_key(spark: SparkSession, data_dir: str) -> tuple:
    path = table_path(data_dir, RAW_TABLE)
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    (fingerprint,) = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return spark.sparkContext.applicationId, path, fingerprint
