"""Streaming sources and helpers for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chartferry.operators.pruning import with_keys
from chartferry.scratch import new_folder, released_afterwards, stage
from chartferry.session import get_input_bytes
from chartferry.settings import Settings

REPLAY_BATCHES = 3
REPLAY_FILE_BYTES = 16 << 20


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_as_stream(
    table: DataFrame, key: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a full exported table as a stream of micro-batches, not ordered by ``key``."""
    spark = table.sparkSession
    folder = new_folder(spark, "feed")
    num_files = (get_input_bytes(table) or 0) // REPLAY_FILE_BYTES
    files_per_batch = num_files // num_batches + 1
    table.repartition(num_batches * files_per_batch, key).write.parquet(folder)
    return read_parquet_stream(spark, folder, table.schema, files_per_batch)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If unset, process available input and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its batch id.

    Each batch is staged first, so the source is read once however many times ``batch_fn`` scans it.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with released_afterwards(spark):
            batch_fn(stage(batch_df, spark), batch_id)

    return start(stream.writeStream.foreachBatch(process_batch), checkpoint_dir, every)


def filter_by_batch_keys(
    batch_df: DataFrame, key: str | Column, table: DataFrame, column: str | None = None
) -> DataFrame:
    """Filter a large ``table`` to rows whose ``column`` (default ``key``) matches a batch key.

    The keys are pushed down to the table scan, so a small batch reads little data and the cost of
    downstream joins scales with the batch size.
    """
    return with_keys(table, column or key, batch_df.select(key))


def compaction_is_due(batch_id: int, settings: Settings) -> bool:
    """Return whether a stream should compact its tables after the zero-based ``batch_id``."""
    return (batch_id + 1) % settings.batches_per_compaction == 0
