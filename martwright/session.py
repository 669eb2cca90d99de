"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.martwright.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Parsing text costs far more than opening a file, so even small inputs are worth splitting across all cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Let a task write accepted and quarantined rows concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Parquet stores no statistics for the default INT96 type, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Additional settings applied when feeds or stored tables are opened.
TABLE_SETTINGS = {
    # Each load adds a few directories to a table and opens it many times. Avoid launching a listing job every time.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Rows are several times larger in memory than compressed on disk. Without this, Spark broadcasts too much data.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Parsed rows are over ten times their on-disk size, so sorting a default-sized partition would spill.
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Datasets are small in local mode, so skew appears at much smaller partition sizes.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
}

STARTUP_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    name: str = "martwright", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. The master and cluster size come from spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(
    spark: SparkSession, extra_settings: dict[str, str] | None = None
) -> SparkSession:
    """Apply runtime settings that the caller has not already set. They affect performance only, never results."""
    settings = RUNTIME_SETTINGS | (extra_settings or {})
    if is_local(spark):
        settings |= LOCAL_SETTINGS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def compute_once[Value](compute: Callable[[], Value]) -> Callable[[], Value]:
    """Return a thread-safe memoized wrapper that runs `compute` once and caches its result or exception."""
    lock, future = Lock(), Future()

    def get_or_compute() -> Value:
        with lock:
            if not future.done():
                try:
                    future.set_result(compute())
                except BaseException as error:
                    future.set_exception(error)
        return future.result()

    return get_or_compute


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so no writes continue in the background.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
