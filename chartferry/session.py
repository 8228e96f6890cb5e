"""Spark session setup, size estimation and parallelism helpers."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per file or appointment, so use RocksDB to keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing each expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
MAX_TASKS = 200_000
_UNKNOWN_SIZE = 2**63 - 1


def build_session(config: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``config``."""
    builder = SparkSession.builder.appName("chartferry")
    return builder.config(map=DEFAULTS | (config or {})).getOrCreate()


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the input size of ``df``, or None if any source's size is unknown. Runs no job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return None if _UNKNOWN_SIZE in sizes else sum(sizes)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(df.sparkSession)


def input_fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the broadcast threshold."""
    input_bytes = get_input_bytes(df)
    return input_bytes is not None and input_bytes <= _get_broadcast_threshold(
        df.sparkSession
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the tasks needed to use every core with at most ``bytes_per_task`` of input each."""
    tasks_by_size = min((get_input_bytes(df) or 0) // bytes_per_task + 1, MAX_TASKS)
    return max(df.sparkSession.sparkContext.defaultParallelism, tasks_by_size)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one independent Spark action per item concurrently and return the results in order.

    This avoids leaving the cluster idle while a small table's job waits behind a large one.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run zero-argument actions concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
