"""Spark session setup and helpers for checkpointing, caching, task sizing and concurrency."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BYTES_PER_TASK = 128 * 2**20
MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most jobs start with the same cleaning stages, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Lets adaptive query execution (AQE) resize the partitions of cached DataFrames too.
_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.RLock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for meterlab jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("meterlab")
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a folder that goes when it ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder shared by the cluster."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="meterlab-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to truncate lineage and survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions, and unpersist on exit."""
    with default_settings(rows.sparkSession, {_ADAPTIVE_CACHE_SETTING: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (very large without statistics). Runs no Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(source_df: DataFrame) -> int:
    """Estimate the task count for a compute-intensive stage derived from ``source_df``.

    AQE sizes tasks by bytes alone and would leave most cores idle on such a stage.
    """
    spark = source_df.sparkSession
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(source_df) // BYTES_PER_TASK,
    )
    return min(target_tasks, int(spark.conf.get(_PARTITIONS_SETTING)))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
