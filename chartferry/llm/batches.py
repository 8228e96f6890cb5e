"""Helpers for processing Arrow batches in chunks to limit task memory usage."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chartferry.llm.arrays import find_run_offsets

CHUNK_SIZE = 1 << 20


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_size`` bytes or list elements. Values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(cumulative_sizes // chunk_size).tolist()
        )
    )


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl`` using an Arrow UDF, replacing any of the same name.

    ``func`` receives one Arrow array per input, chunked by the size of the first, and returns one
    sequence per output field. Only the input columns leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0)):
                results = func(*batch[chunk].flatten())
                arrays = [
                    pa.array(r, field.type) for r, field in zip(results, arrow_fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(apply_in_chunks, schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = temp_column_name()
    output_cols = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, udf(input_struct))
        .withColumns(output_cols)
        .drop(result_col)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches."""
    remainder = None
    for batch in filter(len, batches):
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = find_run_offsets(
            *(combined[key].to_numpy() for key in keys)
        )[-2]
        remainder = combined[last_group_start:]
        if last_group_start:
            yield combined[:last_group_start]
    if remainder is not None:
        yield remainder


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array, with values delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return binary ``values`` as a flat byte array and the offsets of the values in it."""
    large_values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
