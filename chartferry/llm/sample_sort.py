"""Range-partition fixed-size records by their bytes, with splitters taken from a sample.

Suffixes are too numerous and too small to shuffle as one Spark row each. Tasks therefore partition
them locally, and shuffle one compressed block per range. No task sees more than ``fan_out``
splitters: if there are more buckets than that, wide ranges are repartitioned into narrower ones.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.arrays import find_run_offsets
from chartferry.operators.numbering import assign_ids
from chartferry.scratch import stage
from chartferry.session import MAX_TASKS

Batches = Iterable[pa.RecordBatch]
Records = Iterable[np.ndarray]

SAMPLES_PER_BUCKET = 32
BUCKETS_PER_LANE = 4
_BLOCK_SCHEMA = "bucket long, block binary"


def pack(records: np.ndarray) -> bytes:
    """Compress a structured array in columnar order, byte-shuffling its numeric fields."""
    return zstandard.compress(
        b"".join(field.tobytes() for field in _byte_views(records)), 3
    )


def unpack(block: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress a block produced by :func:`pack` into a structured array."""
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    records = np.empty(len(data) // dtype.itemsize, dtype)
    for field in _byte_views(records):
        field[:], data = data[: field.size].reshape(field.shape), data[field.size :]
    return records


def coalesce_records(records: Records, min_records: int) -> Records:
    """Merge consecutive arrays into chunks of at least ``min_records``; the last may be smaller."""
    buffer, count = [], 0
    for chunk in records:
        buffer.append(chunk)
        count += len(chunk)
        if count >= min_records:
            merged = _concat_records(buffer)
            buffer = []
            count = 0
            yield merged
    if count:
        yield _concat_records(buffer)


@dataclass(frozen=True)
class RangePartitioner:
    """Partitions records of dtype ``layout`` into ordered buckets of about ``bucket_records``."""

    layout: np.dtype
    bucket_records: int
    fan_out: int

    def deal(
        self, splitters: bytes, first_bucket: int, step: int, records: Records
    ) -> Batches:
        """Partition records at ``splitters`` and yield compressed blocks for each range.

        Each range spans ``step`` buckets, numbered from ``first_bucket``.
        """
        bytes_dtype = np.dtype(f"S{self.layout.itemsize}")
        for chunk in coalesce_records(records, self.bucket_records):
            range_ids = np.searchsorted(
                np.frombuffer(splitters, bytes_dtype), chunk.view(bytes_dtype)
            )
            order = np.argsort(
                range_ids.astype(np.min_scalar_type(self.fan_out)), kind="stable"
            )
            offsets = find_run_offsets(range_ids[order])
            blocks = [
                pack(chunk.take(order[start:end])) for start, end in pairwise(offsets)
            ]
            buckets = first_bucket + step * range_ids[order[offsets[:-1]]]
            yield pa.record_batch({"bucket": buckets, "block": blocks})

    def deal_again(self, step: int, batches: Batches) -> Batches:
        """Repartition each range's blocks using the splitters in the row that precedes them."""
        splitters_by_range = {}
        for (first_bucket, splitters), rows in groupby(
            _iter_rows(batches), itemgetter("bucket", "splitters")
        ):
            if splitters:
                splitters_by_range = {first_bucket: splitters}
            else:
                records = (unpack(row["block"], self.layout) for row in rows)
                yield from self.deal(
                    splitters_by_range.get(first_bucket, b""),
                    first_bucket,
                    step,
                    records,
                )

    def gather(self, batches: Batches) -> Records:
        """Yield all records of each bucket as a single array."""
        for _, rows in groupby(_iter_rows(batches), itemgetter("bucket")):
            yield _concat_records([unpack(row["block"], self.layout) for row in rows])


def map_buckets(
    source: DataFrame,
    extract: Callable[[Batches], Records],
    partitioner: RangePartitioner,
    process: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Range-partition the records from ``extract`` and apply ``process`` to each bucket.

    ``source`` is read twice: once to sample and once to partition.
    """
    stride = max(partitioner.bucket_records // SAMPLES_PER_BUCKET, 1)
    sample = stage(
        source.mapInArrow(partial(_sample_records, extract, stride), "record binary")
    )
    num_buckets = sample.count() // SAMPLES_PER_BUCKET + 1
    # A bucket's splitter is its exclusive lower bound.
    splitters = (
        assign_ids(sample, ["record"], {"rank": 0})
        .filter(F.col("rank") % SAMPLES_PER_BUCKET == 0)
        .selectExpr(f"rank div {SAMPLES_PER_BUCKET} AS bucket", "record")
    )
    step, num_tasks = 1, min(num_buckets, MAX_TASKS)
    while step * partitioner.fan_out < num_buckets:
        step *= partitioner.fan_out
    top_splitters = sorted(splitters.filter(F.col("bucket") % step == 0).collect())
    partition_records = partial(
        partitioner.deal, b"".join(row.record for row in top_splitters), 0, step
    )
    blocks = source.mapInArrow(
        lambda batches: partition_records(extract(batches)), _BLOCK_SCHEMA
    )
    while step > 1:
        blocks = _repartition_blocks(blocks, splitters, partitioner, step, num_tasks)
        step //= partitioner.fan_out
    partitioned = blocks.repartitionById(num_tasks, F.col("bucket").cast("int"))
    sorted_blocks = partitioned.sortWithinPartitions("bucket")
    return sorted_blocks.mapInArrow(
        lambda batches: map(process, partitioner.gather(batches)), schema
    )


def _repartition_blocks(
    blocks: DataFrame,
    splitters: DataFrame,
    partitioner: RangePartitioner,
    width: int,
    num_tasks: int,
) -> DataFrame:
    """Repartition each range of ``width`` buckets, replicating its splitters per ``lane`` salt."""
    step = width // partitioner.fan_out
    num_lanes = -(-width // BUCKETS_PER_LANE)
    inner_splitters = splitters.filter(f"bucket % {step} = 0 AND bucket % {width} != 0")
    replicated_splitters = (
        inner_splitters.groupBy(F.expr(f"bucket - bucket % {width}").alias("bucket"))
        .agg(F.expr("listagg(record) WITHIN GROUP (ORDER BY record) AS splitters"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(num_lanes - 1))))
    )
    # A retried task may split its blocks differently, so all of its output goes to the same lane.
    salted_blocks = blocks.withColumn("lane", F.spark_partition_id() % num_lanes)
    return (
        salted_blocks.unionByName(replicated_splitters, allowMissingColumns=True)
        .repartition(-(-num_tasks // BUCKETS_PER_LANE), "bucket", "lane")
        .sortWithinPartitions("bucket", F.isnull("splitters"))
        .mapInArrow(partial(partitioner.deal_again, step), _BLOCK_SCHEMA)
    )


def _sample_records(
    extract: Callable, stride: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    offset = np.random.default_rng(TaskContext.get().partitionId()).integers(stride)
    for records in extract(batches):
        sampled = [record.tobytes() for record in records[offset::stride]]
        offset = (offset - len(records)) % stride
        yield pa.record_batch({"record": pa.array(sampled, pa.binary())})


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _byte_views(records: np.ndarray) -> Iterator[np.ndarray]:
    matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
    for field_dtype, offset in records.dtype.fields.values():
        field = matrix[:, offset : offset + field_dtype.itemsize]
        yield field if field_dtype.shape else field.T


def _concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    # Concatenate as raw bytes, because NumPy would copy structured arrays one field at a time.
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )
