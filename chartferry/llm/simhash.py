"""Detect near-duplicate documents with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartferry.llm.arrays import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    find_run_offsets,
)
from chartferry.llm.batches import temp_column_name, with_arrow_columns
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.pigeonring import FINGERPRINT_BITS, find_hamming_edges
from chartferry.llm.sieve import with_bloom_flag
from chartferry.llm.words import AT_WHITE_SPACE, SPACE, split_words
from chartferry.operators.components import connected_components
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage

HASH_SEED = 42
# Small enough that each per-bit count fits in 16 bits.
SHINGLES_PER_BATCH = 1 << 13


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, its 64-bit ``fingerprint`` and its group's ``component_id``.

    Words are split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is
    set in over half of the XXH64 hashes of the text's shingles. Fingerprints within Hamming
    distance ``max_distance`` are linked, and each connected component is labelled with its lowest
    id. Fingerprints are deduplicated before the search. ``bucket_limit`` bounds the work per task
    and does not affect results.

    A text shorter than a shingle is one shingle. A null or blank text has fingerprint 0 and links
    like any other. Rows that share an id are one document, linked through each of its texts.
    A row with a null id is never linked and has a null ``component_id``. A tie leaves the bit 0,
    long texts are not truncated, other columns are ignored and empty input gives empty output.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    hashed = with_arrow_columns(
        docs.select("doc_id", "text"), fingerprint_fn, "fingerprint long", encode_utf8()
    )
    fingerprints = stage(hashed.select(F.col("doc_id").cast("long"), "fingerprint"))
    non_null = fingerprints.dropna()
    distinct = stage(non_null.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    duplicates = spread_join(non_null, distinct, "fingerprint").filter("doc_id != node")
    edges = find_hamming_edges(distinct, max_distance, bucket_limit)
    groups = connected_components(
        fingerprints.withColumnRenamed("doc_id", "node"),
        edges.union(duplicates.select("doc_id", "node")),
    )
    return groups.selectExpr(
        "node AS doc_id", "fingerprint", "component AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the lowest id in each of the :func:`simhash_groups`.

    Among rows that share an id, the one with the lowest text hash is kept. Rows with a null id are
    all kept. Only candidates for removal are shuffled.
    """
    grouped = (
        simhash_groups(docs, shingle_words, max_distance).dropna().groupBy("doc_id")
    )
    doc_stats = grouped.agg(
        F.count("*").alias("rows"), F.expr("max(doc_id != component_id) is_copy")
    )
    duplicates = stage(doc_stats.filter("is_copy OR rows > 1"))
    flag_col = temp_column_name()
    flagged = with_bloom_flag(
        docs, F.col("doc_id").cast("long"), duplicates.select("doc_id"), flag_col
    )
    is_candidate = F.col(flag_col) & F.col("doc_id").isNotNull()

    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    candidates = (
        flagged.filter(is_candidate)
        .drop(flag_col)
        .select("doc_id", F.struct("*").alias("row"))
    )
    first_per_id = candidates.withColumn("turn", row_number).filter("turn = 1")
    deduplicated = first_per_id.join(
        duplicates.filter("is_copy"), "doc_id", "left_anti"
    ).select("row.*")
    return flagged.filter(~is_candidate).drop(flag_col).union(deduplicated)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    normalized, starts, ends, text_indices = _build_shingles(shingle_words, texts)
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for batch_start in range(0, len(starts), SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        shingles = map(
            normalized.__getitem__,
            map(slice, starts[batch].tolist(), ends[batch].tolist()),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .astype(np.uint16)
        )
        run_starts = find_run_offsets(text_indices[batch])[:-1]
        # For speed, add four 16-bit counters at a time as one 64-bit integer.
        sums = np.add.reduceat(bits.view(np.uint64), run_starts).view(np.uint16)
        bit_counts[text_indices[batch][run_starts]] += sums
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return [np.packbits(majority).view("<i8")]


def _build_shingles(
    shingle_words: int, texts: pa.Array
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return all words joined by single spaces, and each shingle's start, end and text index."""
    words = split_words(texts, AT_WHITE_SPACE)
    folded = np.frombuffer(words.folded, np.uint8)
    keep_mask = folded != SPACE
    keep_mask[words.ends] = True
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    text_indices = owners(sizes_to_offsets(shingle_counts))
    return (
        folded[keep_mask].tobytes(),
        offsets[first_words],
        offsets[first_words + widths[text_indices]] - 1,
        text_indices,
    )
