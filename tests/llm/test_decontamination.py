"""Test suffix-automaton decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from chartferry.llm.decontamination import find_contamination
from chartferry.llm.queries import benchmark_overlap
from chartferry.scratch import stage
from tests.comparison import to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window):
    ngram_index = defaultdict(set)
    for key, text in items:
        words = split_words(text)
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[words[i : i + window]].update([] if key is None else [str(key)])
    for key, text in rows:
        words = split_words(text)
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngram_index:
                    matched_positions.update(range(i, i + size))
                    item_ids |= ngram_index[words[i : i + size]]
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield key, len(words), len(matched_positions), tuple(
            sorted(item_ids)
        ), contaminated


def run_contamination_scan(spark, rows, items, **options):
    docs = documents(spark, rows).selectExpr("*", "'x' AS hit_spans", "'y' AS n_hit")
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    return find_contamination(docs, benchmark, **options).collect()


def summarize_results(results):
    return to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in results
    )


def test_sample_corpus_matches_brute_force(spark, sample_export, sample_texts):
    items = zip(
        *pq.read_table(f"{sample_export}/benchmark.parquet").to_pydict().values()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in brute_force_contamination(
            sample_texts, items, 13
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(benchmark_overlap(spark, sample_export)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("window", "shard_bytes", "shards"),
    [(13, 10**6, 1), (5, 10**6, 1), (7, 500, 9), (6, 250, 2)],
)
def test_repetitive_items_match_brute_force_across_shards_and_passes(
    spark, window, shard_bytes, shards
):
    rng = random.Random(window)

    def generate_text(n_words):
        return " ".join(
            rng.choices(["a", "B,", "é", "other"], [5, 4, 2, 0.2], k=n_words)
        )

    items = [
        (key % 25, generate_text(rng.choice([3, 4, 6, 12, 13, 14, 40])))
        for key in range(30)
    ]
    items += [
        (None, "Two words"),
        (40, None),
        (41, "..."),
        (42, "again " * 20),
        items[0],
    ]
    texts = [generate_text(rng.choice([0, 5, 60, 600])) for _ in range(40)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *(text for _, text in items)]),
        (None, "a"),
        (0, "b"),
    ]
    rows.append((99, f"{'filler ' * 200_000}{items[3][1]}"))
    shard_options = {"shard_bytes": shard_bytes, "shards_per_pass": shards}
    with patch("chartferry.llm.decontamination.stage", wraps=stage) as stage_spy:
        actual = run_contamination_scan(
            spark, rows, items, window=window, **shard_options
        )
    assert summarize_results(actual) == to_multiset(
        brute_force_contamination(rows, items, window)
    )
    assert not any("text" in call.args[0].columns for call in stage_spy.call_args_list)


def test_long_spans_are_removed_and_coverage_threshold_is_inclusive(spark):
    passage = "One two three four five six seven eight nine ten eleven twelve thirteen"
    rows = [(n, f"É {passage.upper()}!" + " x" * (n - 14)) for n in (260, 261)]
    actual = run_contamination_scan(
        spark, [*rows, (1, "yes x"), (2, None)], [(1, passage), (2, "yes")]
    )
    assert {row.doc_id: (row.contaminated, row.clean_text) for row in actual} == {
        260: (True, "É !" + " x" * 246),
        261: (False, "É !" + " x" * 247),
        1: (True, "yes x"),
        2: (False, None),
    }


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(n, "b a") for n in range(30)]
    assert not any(
        row.n_hit for row in run_contamination_scan(spark, rows, [(1, "a b")])
    )


def test_empty_tables(spark):
    assert run_contamination_scan(spark, [], [(1, "a")]) == []
    assert summarize_results(
        run_contamination_scan(spark, [(1, "a b")], [])
    ) == to_multiset([(1, 2, 0, (), False)])
