"""Read and write a corpus as binary files of token ids.

A folder contains shards in the :mod:`token_shard` format and a ``manifest`` table that lists them
in order. Each task encodes a ``doc_id`` range and writes its own shards. Shard writes are atomic
and idempotent across task retries. The manifest is written last, so a folder without one does not
yet contain a committed corpus.
"""

import os
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartferry.llm.arrays import find_run_offsets
from chartferry.llm.batches import to_binary_array, to_list_array, iter_chunk_slices
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.text_encoder import TextEncoder
from chartferry.llm.token_shard import EncodedDocuments, TokenShard, write_shard
from chartferry.operators.columns import union_all
from chartferry.operators.numbering import running_total
from chartferry.operators.skew import spread_join
from chartferry.scratch import shuffles_released, stage
from chartferry.session import MAX_TASKS, estimate_task_count
from chartferry.sources import file_tasks, storage
from chartferry.sources.file_tasks import Folder
from chartferry.sources.versions import StoredTable

cloudpickle.register_pickle_by_value(file_tasks)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHARD_TOKENS = 1 << 26
INPUT_BYTES_PER_TASK = 32 << 20
# Larger batches have a higher share of duplicate words, which are encoded only once.
TEXT_BYTES_PER_BATCH = 12 << 20
TOKENS_PER_BATCH = 1 << 20
# An id is much smaller than the document it fetches, so keep the input per task small.
ID_BYTES_PER_TASK = 256 << 10

_MANIFEST_SCHEMA = (
    "shard string, n_documents long, n_tokens long, lowest_doc_id long, highest_doc_id long, "
    "index_bytes long, index_sha1 string, ids_sha1 string"
)
_COUNTER_BITS = 31


def load_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``path``, or the default in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize ``text``, write shards in ascending ``doc_id`` order, and return the manifest.

    Each document is terminated by ``eos_id``, which is the only token for a null or empty text.
    Invalid UTF-8 is replaced with U+FFFD. Documents are never split, so a shard can exceed
    ``shard_tokens`` by one document. Null ids sort first. Rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored, and empty input produces an empty manifest.
    Raises ``FileExistsError`` if the folder already contains a corpus.
    """
    spark = docs.sparkSession
    manifest = _manifest(spark, folder)
    root = storage.qualified(spark, folder)
    if manifest.versions():
        raise FileExistsError(f"{folder} already holds token files")
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(broadcast_tokenizer.value)
        id_bytes = 2 if max(encoder.highest_id, eos_id) < 1 << 16 else 4
        parts = _encode_shard_parts(batches, encoder, eos_id, shard_tokens)
        for name, shard_parts in groupby(parts, lambda pair: pair[0]):
            manifest_row = write_shard(
                Folder(root), name, (part for _, part in shard_parts), id_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_row], schema)

    with shuffles_released(spark):
        shards = stage(
            _range_partition_by_id(docs).mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
    with_offsets = running_total(shards, ["shard"], F.col("n_tokens"), "end")
    return manifest.replace(
        with_offsets.selectExpr(*shards.columns, "position", "end - n_tokens AS start")
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or binary little-endian 32-bit integers if ``packed`` is set. The job
    fails if a shard's checksums do not match the manifest.
    """
    shards = _read_manifest(spark, folder)
    root = storage.qualified(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = TokenShard(Folder(root), row["shard"], row["index_sha1"])
            for offset, encoded in shard.checked_stretches(
                TOKENS_PER_BATCH, row["ids_sha1"]
            ):
                yield _to_record_batch(encoded, row["start"] + offset, packed)

    num_partitions = min(max(shards.count(), 1), MAX_TASKS)
    partitioned = shards.repartitionById(num_partitions, F.col("position").cast("int"))
    return partitioned.mapInArrow(read_partition, _row_schema(packed))


def fetch_documents(
    requested_ids: DataFrame, folder: str, packed: bool = False
) -> DataFrame:
    """Return the rows of :func:`read_token_files` whose ``doc_id`` is in ``requested_ids``.

    Shards are pruned by id range, and only the requested documents' tokens are read. Null and
    unknown ids match nothing, requested ids are deduplicated, other columns are ignored, and empty
    input produces empty output. Only the index checksum is verified.
    """
    spark = requested_ids.sparkSession
    shards = _read_manifest(spark, folder)
    root = storage.qualified(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"].to_numpy()
            for start, end in pairwise(find_run_offsets(batch["position"].to_numpy())):
                (row,) = batch[start : start + 1].to_pylist()
                shard = TokenShard(Folder(root), row["shard"], row["index_sha1"])
                for run in shard.runs_of(doc_ids[start:end]):
                    for offset, encoded in shard.stretches(TOKENS_PER_BATCH, *run):
                        yield _to_record_batch(encoded, row["start"] + offset, packed)

    candidates = _find_candidate_shards(
        requested_ids.select(F.col("doc_id").cast("long")).dropna().distinct(), shards
    )
    shard_metadata = shards.select("position", "shard", "start", "index_sha1")
    lookups = spread_join(candidates, shard_metadata, "position")
    sort_keys = ["position", "doc_id"]
    partitioned = lookups.repartitionByRange(
        estimate_task_count(candidates, ID_BYTES_PER_TASK), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        read_partition, _row_schema(packed)
    )


def _manifest(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/manifest")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    manifest = _manifest(spark, folder)
    if not manifest.versions():
        raise FileNotFoundError(f"{folder} holds no finished token files")
    return manifest.read()


def _find_candidate_shards(doc_ids: DataFrame, shards: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``position`` of every shard whose id range contains it.

    This is a sweep-line range join over the sorted ids and range endpoints. A single running total
    counts started shards in its low bits and ended shards in its high bits. An id matches the
    shards that have started but not yet ended.
    """
    end_step_expr = f"{1 << _COUNTER_BITS}L AS step"
    events = union_all(
        [
            shards.selectExpr("lowest_doc_id AS doc_id", "0 AS turn", "1L AS step"),
            doc_ids.selectExpr("doc_id", "1 AS turn", "0L AS step"),
            shards.selectExpr("highest_doc_id AS doc_id", "2 AS turn", end_step_expr),
        ]
    )
    running_counts = running_total(events, ["doc_id", "turn"], F.col("step"), "seen")
    started = F.col("seen") % (1 << _COUNTER_BITS)
    ended = F.shiftright("seen", _COUNTER_BITS)
    matched = running_counts.where((F.col("turn") == 1) & (started > ended))
    return matched.select(
        "doc_id", F.explode(F.sequence(ended + 1, started)).alias("position")
    )


def _row_schema(packed: bool) -> str:
    token_ids_type = "binary" if packed else "array<int>"
    return f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}"


def _to_record_batch(
    encoded: EncodedDocuments, start: int, packed: bool
) -> pa.RecordBatch:
    doc_ids, ids, offsets = encoded
    if packed:
        tokens = to_binary_array(ids.astype("<u4"), 4 * offsets).cast(pa.binary())
    else:
        tokens = to_list_array(ids.astype(np.int32), offsets)
    columns = [doc_ids, start + offsets[:-1], np.diff(offsets), tokens]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])


def _range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` in sorted range partitions, with partition id as ``task``."""
    text = F.make_valid_utf8(encode_utf8().cast("string")).cast("binary").alias("text")
    # The input partition id is the last range key, so identical rows can span multiple partitions.
    rows = docs.select(
        F.col("doc_id").cast("long"), text, F.spark_partition_id().alias("task")
    )
    sort_keys = "doc_id", F.xxhash64("text")
    partitioned = rows.repartitionByRange(
        estimate_task_count(docs, INPUT_BYTES_PER_TASK), *sort_keys, "task"
    )
    return partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "task", F.spark_partition_id()
    )


def _encode_shard_parts(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    shard_tokens: int,
) -> Iterator[tuple[str, EncodedDocuments]]:
    """Tokenize ``batches`` and yield (shard name, consecutive encoded documents) pairs."""
    tokens_written = 0
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder.encode(batch["text"][rows])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            task_id = batch["task"][0].as_py()
            shard_ids = (tokens_written + offsets[:-1]) // shard_tokens
            for start, end in pairwise(find_run_offsets(shard_ids)):
                part_offsets = offsets[start : end + 1]
                doc_ids = batch["doc_id"][rows][start:end]
                part = EncodedDocuments(
                    doc_ids,
                    ids[part_offsets[0] : part_offsets[-1]],
                    part_offsets - part_offsets[0],
                )
                yield f"{task_id:06d}-{shard_ids[start]:06d}", part
            tokens_written += len(ids)
