"""Tests for repeated span removal against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from chartferry.llm.multikey_quicksort import multikey_quicksort
from chartferry.llm.queries import repeated_passages
from chartferry.llm.sample_sort import RangePartitioner, map_buckets
from chartferry.llm.sparse_suffixes import WINDOWS_PER_BATCH, SparseSuffixes
from chartferry.llm.suffix_dedup import remove_repeated_spans
from tests.comparison import to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose


def brute_force_dedup(rows, window):
    """Yield the document ID, original bytes, removed spans and kept bytes for each row."""
    ranked_docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(ranked_docs, key=lambda row: -row[1]):
        min_rank_by_window.update(
            (data[i : i + window], rank) for i in range(len(data) - window + 1)
        )
    for doc_id, rank, data in ranked_docs:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if min_rank_by_window[data[i : i + window]] < rank:
                removed_mask[i : i + window] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, data, tuple(map(tuple, spans)), np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_equals_brute_force(spark, rows, window=50, **dedup_options):
    docs_df = documents(spark, rows).selectExpr(
        "*", "1 AS doc", "2 AS variant", "3 AS kept_bytes"
    )
    deduped_rows = remove_repeated_spans(docs_df, window, **dedup_options).collect()
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in deduped_rows
    ]
    expected = [
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in brute_force_dedup(rows, window)
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert {(row.doc, row.variant) for row in deduped_rows} <= {(1, 2)}


def test_sample_corpus_matches_brute_force(spark, sample_export, sample_texts):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in brute_force_dedup(sample_texts, 50)
    ]
    assert to_multiset(repeated_passages(spark, sample_export)) == to_multiset(expected)


def test_handles_edge_case_rows_and_varying_match_lengths(spark):
    rng = random.Random(2)
    long_text = generate_prose(rng, WINDOWS_PER_BATCH // 5)
    excerpts = [f"{n}|{long_text[90 * n : 91 * n]}|{n}" for n in range(40, 90)]
    boundary_texts = [long_text[:25], long_text[25:50], "\0" * 70, "\0" * 49, "\0" * 50]
    rows = list(
        enumerate(
            [
                long_text,
                *EDGE_CASE_TEXTS,
                *excerpts,
                *boundary_texts,
                *EDGE_CASE_TEXTS,
                long_text[7:],
            ],
            start=-5,
        )
    )
    duplicate_id_rows = [
        rows[0],
        rows[40],
        (3, long_text[500:900]),
        (None, long_text[:300]),
        (None, generate_prose(rng, 30)),
    ]
    assert_equals_brute_force(spark, rows + duplicate_id_rows)


def test_distinguishes_texts_with_same_id_on_checksum_collision(spark):
    # "plumless" and "buckeroo" have the same CRC-32.
    duplicate_text, colliding_text = (
        f"{word}{' and so on' * 5}"[:50] for word in ("plumless", "buckeroo")
    )
    assert_equals_brute_force(
        spark, [(1, duplicate_text), (None, duplicate_text), (None, colliding_text)]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_document_is_distributed_across_tasks(spark):
    doc_id_expr = "if(id % 4 = 0, id, 77)"
    docs_df = spark.range(2_000, numPartitions=8).selectExpr(
        f"{doc_id_expr} AS doc_id",
        f"concat({doc_id_expr}, repeat(' shared', 9)) AS text",
        "id AS `line.number`",
    )
    deduped_df = remove_repeated_spans(docs_df.selectExpr("*", "'own' AS _salt"))
    rows = deduped_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert all(row.kept_bytes == b"%d" % row.doc_id for row in rows if row.doc_id == 77)
    assert {row["_salt"] for row in rows} == {"own"} and len(rows) == 2_000
    assert max(Counter(row.task for row in rows).values()) < 1_000


@pytest.mark.parametrize("window", [8, 21, 50])
def test_multilevel_partitioning_with_small_buckets_matches_brute_force(spark, window):
    rng = random.Random(window)
    fragments = ["".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=3)))
        for doc_id in rng.sample(range(999), 120)
    ]
    assert_equals_brute_force(
        spark, rows, window, bucket_records=8_000 // window, fan_out=3
    )


def test_buckets_stay_balanced_when_all_documents_share_a_passage(spark):
    shared_text = "the same fifty bytes stand in each of the documents"[:50]
    texts_df = spark.range(4_000).selectExpr(
        "id AS doc", "0L AS variant", f"binary('{shared_text}') text"
    )
    suffixes = SparseSuffixes(50)
    partitioner = RangePartitioner(
        suffixes.anchored_layout, bucket_records=320, fan_out=64
    )
    bucket_sizes = map_buckets(
        texts_df,
        suffixes.anchored,
        partitioner,
        lambda bucket: pa.record_batch({"n": [len(bucket)]}),
        "n long",
    ).collect()
    assert sum(row.n for row in bucket_sizes) == 4_000
    assert max(row.n for row in bucket_sizes) < 2 * 320
    assert_equals_brute_force(
        spark, [(doc_id, shared_text) for doc_id in range(4_000)], bucket_records=320
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_input_with_no_full_window(spark, rows):
    assert_equals_brute_force(spark, rows)


@pytest.mark.parametrize("count", [0, 1, 2, 3_000])
def test_multikey_quicksort_sorts_and_finds_equal_rows(count):
    keys = np.random.default_rng(count).choice(
        np.array([0, 1, 2**64 - 1], np.uint64), (count, 5)
    )
    order, run_offsets = multikey_quicksort(keys)
    expected = sorted(keys.tolist())
    assert keys[order].tolist() == expected
    assert sorted(order) == list(range(count))
    assert np.diff(run_offsets).tolist() == [
        len(list(run)) for _, run in groupby(expected)
    ]
