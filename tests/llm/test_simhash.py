"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from chartferry.llm.pigeonring import Ring, find_hamming_edges
from chartferry.llm.queries import simhash_duplicates
from chartferry.llm.simhash import drop_near_duplicates, simhash_groups
from tests.comparison import to_multiset
from tests.llm.graphs import find_component_roots
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return find_component_roots(dict(fingerprints), edges)


def test_sample_corpus_matches_brute_force(spark, sample_export, sample_texts):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in sample_texts]
    groups = brute_force_groups(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id]) for doc_id, value in fingerprints
    ]
    assert to_multiset(simhash_duplicates(spark, sample_export)) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_case_texts_and_large_duplicate_group(spark):
    rng = random.Random(1)
    long_text = generate_prose(rng, 60_000)
    duplicate_text = generate_prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        long_text.upper(),
        *[duplicate_text] * 60,
    ]
    rows = [
        *enumerate(texts, start=-3),
        (5, texts[8]),
        (0, "another text of a repeated id"),
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups(fingerprints, 2)
    expected = [(doc_id, value, groups[doc_id]) for doc_id, value in fingerprints]
    actual = simhash_groups(documents(spark, [*rows, (None, duplicate_text)])).collect()
    unsigned = [(doc_id, value % 2**64, group) for doc_id, value, group in actual]
    assert to_multiset(unsigned) == to_multiset(
        [*expected, (None, fingerprint(duplicate_text), None)]
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"),
    [(0, 1024), (1, 4), (2, 1024), (2, 4), (3, 1024), (3, 12)],
)
def test_chain_and_midpoint_edges_match_brute_force_groups(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    values = set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        for _ in range(rng.choice([3, 60])):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints = list(enumerate(sorted(values)))
    signed = [(node, value - (value >> 63 << 64)) for node, value in fingerprints]
    fingerprints_df = spark.createDataFrame(signed, "node long, fingerprint long")
    edges = find_hamming_edges(fingerprints_df, distance, bucket_limit).collect()
    assert find_component_roots(dict(fingerprints), edges) == brute_force_groups(
        fingerprints, distance
    )


def test_every_close_pair_has_a_start_segment_with_all_chains_within_budget():
    ring = Ring(2)
    differences = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(64)], np.uint64
    )
    viable = [
        np.bitwise_count(differences[:, None] & ring.masks(length))
        <= ring.budget(length)
        for length in range(1, ring.segments + 1)
    ]
    assert np.all(viable, axis=0).any(axis=1).all()
    assert ring.budget(ring.exact_length) == 0 < ring.budget(ring.exact_length + 1)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (1, "A  B C"),
        (1, "A  B C"),
        (7, None),
        (9, ""),
        (None, "a b c"),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'x' AS row", "0 AS turn", "2 AS fingerprint"
    )
    expected = [(1, "A  B C"), (7, None), (None, "a b c")]
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        (*row, "x", 0, 2) for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
