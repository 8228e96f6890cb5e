"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

A result written there survives the loss of any executor, which matters wherever recomputing it
could draw other ids or repeat a side effect.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from chartferry.sources import storage

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return storage.qualified(spark, checkpoint_dir or _get_local_scratch_dir())


@cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="chartferry-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    cleanup_paths = _scoped_paths.get()
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    return path


def stage(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, truncating its Spark lineage.

    The returned DataFrame is bound to the ``reader`` session, if one is given.
    """
    spark = reader or df.sparkSession
    path = new_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in the block as soon as the action completes.

    Spark otherwise retains them until garbage collection, though staged results do not need them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    Long runs and streams wrap each step in this. Do not use its staged DataFrames after exit.
    """
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        storage.remove(spark, cleanup_paths)
