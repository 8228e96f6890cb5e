"""Exact substring deduplication: sort suffixes to remove passages found in earlier documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.llm.arrays import sizes_to_offsets, merge_spans_by_group, owners
from chartferry.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    temp_column_name,
    with_arrow_columns,
)
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.sample_sort import RangePartitioner, map_buckets
from chartferry.llm.sparse_suffixes import FINDINGS_SCHEMA, SparseSuffixes
from chartferry.operators.skew import spread_join
from chartferry.scratch import shuffles_released, stage

_MAX_ID = 2**63 - 1
_RESULT_SCHEMA = (
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
)


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    bucket_records: int = 250_000,
    fan_out: int = 1_024,
) -> DataFrame:
    """Add ``removed_spans`` (maximal duplicate byte ranges) and ``kept_bytes`` (the remainder).

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte sequence that also occurs
    in a document with a smaller ``doc_id``. Matches are computed on the original input and never
    cross document boundaries. A span can split a multi-byte character, so ``kept_bytes`` is binary.

    Suffixes are range-partitioned by sampled splitters into buckets of about ``bucket_records``,
    and each bucket is sorted with multikey quicksort. Splitters include the document and position
    to handle skew: a passage shared by a third of all documents is spread over many buckets.
    Suffixes at bucket boundaries are compared across buckets. Neither ``bucket_records`` nor
    ``fan_out`` affects the result.

    Null texts are treated as empty, and null ids sort last. Rows with the same id are not
    deduplicated against each other, and each gets the result for its own text. Texts are never
    truncated, existing output columns are overwritten, and empty input produces empty output.
    """
    text_keys = {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))}
    text_keys["variant"] = _variant_key(docs)
    texts = docs.select(
        encode_utf8().alias("text"),
        *(expr.alias(name) for name, expr in text_keys.items()),
    )
    spans = _find_repeated_spans(texts, SparseSuffixes(window), bucket_records, fan_out)

    doc_col = temp_column_name()
    variant_col = temp_column_name()
    spans_col = temp_column_name()
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans_by_text = (
        spans.groupBy(*text_keys)
        .agg(F.collect_set(packed_span))
        .toDF(doc_col, variant_col, spans_col)
    )
    keyed_docs = docs.withColumns(
        {doc_col: text_keys["doc"], variant_col: text_keys["variant"]}
    )
    joined = spread_join(keyed_docs, spans_by_text, [doc_col, variant_col], "left")
    return with_arrow_columns(
        joined, _remove_spans, _RESULT_SCHEMA, encode_utf8(), F.col(spans_col)
    ).drop(doc_col, variant_col, spans_col)


def _variant_key(docs: DataFrame) -> Column:
    """Return a key that distinguishes texts with the same ``doc_id``.

    If all ids are unique, the key is a constant, which compresses to almost nothing.
    """
    has_unique_ids = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return F.lit(0).cast("long") if has_unique_ids else F.xxhash64(encode_utf8())


def _find_repeated_spans(
    texts: DataFrame, suffixes: SparseSuffixes, bucket_records: int, fan_out: int
) -> DataFrame:
    anchor_partitioner = RangePartitioner(
        suffixes.anchored_layout, bucket_records, fan_out
    )
    window_partitioner = RangePartitioner(
        suffixes.window_layout, bucket_records, fan_out
    )
    with shuffles_released(texts.sparkSession):
        first_pass = stage(
            map_buckets(
                texts,
                suffixes.anchored,
                anchor_partitioner,
                suffixes.compare_anchored,
                FINDINGS_SCHEMA,
            )
        )
        blocks = first_pass.select("block").dropna()
        second_pass = stage(
            map_buckets(
                blocks,
                suffixes.windows,
                window_partitioner,
                suffixes.compare_windows,
                FINDINGS_SCHEMA,
            )
        )
    boundary_spans = second_pass.filter("key IS NOT NULL")
    earliest_docs = boundary_spans.groupBy("key").agg(F.min("doc").alias("earliest"))
    cross_bucket_spans = spread_join(boundary_spans, earliest_docs, "key").filter(
        "doc > earliest"
    )
    in_bucket_spans = first_pass.union(second_pass).filter(
        "key IS NULL AND doc IS NOT NULL"
    )
    span_cols = ["doc", "variant", "start", "end"]
    return in_bucket_spans.select(span_cols).union(cross_bucket_spans.select(span_cols))


def _remove_spans(texts: pa.Array, found: pa.Array) -> list[pa.Array]:
    data, offsets = to_bytes_and_offsets(texts)
    packed_spans = found.flatten().to_numpy()
    rows = owners(sizes_to_offsets(found.value_lengths().fill_null(0).to_numpy()))
    rows, starts, ends = merge_spans_by_group(
        rows, packed_spans >> 32, packed_spans & 0xFFFFFFFF
    )
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))

    boundaries = (np.column_stack([starts, ends]) + offsets[rows, None]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_offsets = offsets - sizes_to_offsets(ends - starts)[span_offsets]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return [
        to_list_array(spans, span_offsets),
        to_binary_array(kept_bytes, kept_offsets),
    ]
