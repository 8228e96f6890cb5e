"""Tests for language model normalisation, context learning and exact token counts."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chartferry.llm.lm_scoring import UNSEEN, score_texts, train_language_model
from chartferry.llm.log_bilinear import Hyperparameters, LogBilinear
from chartferry.llm.queries import language_model_scores
from chartferry.llm.words import lookup_token_indices
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

SMALL_BATCHES = Hyperparameters(classes=3, batch_tokens=128)


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), None]


def assert_unigram_scores(rows, train_texts, scored_rows):
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (str(doc_id), len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    actual = sorted(
        (str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in scored_rows
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-10)) for row in sorted(expected)
    ]
    assert all(math.isfinite(row.score) and row.score <= 0 for row in scored_rows)


def test_sample_corpus_matches_unigram_reference(spark, sample_export, sample_texts):
    held_out = {
        doc_id
        for doc_id, _ in sample_texts
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in sample_texts if doc_id not in held_out]
    actual = language_model_scores(spark, sample_export).collect()
    assert_unigram_scores(sample_texts, train_texts, actual)
    assert {row.doc_id for row in actual if row.held_out} == held_out
    assert {row.train_tokens for row in actual} == {
        sum(len(tokenize_text(t)) for t in train_texts)
    }


def test_outperforms_unigram_baseline_on_held_out_texts(spark, larger_export):
    held_out = language_model_scores(spark, larger_export).filter("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.usefixtures("like_a_cluster")
def test_scores_edge_case_rows_when_most_counts_come_from_join(spark):
    rng = random.Random(5)
    train_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(rng, 20_000)]
    rows = [
        *enumerate(train_texts),
        (1, "one"),
        (1, "one"),
        (None, generate_prose(rng, 300)),
    ]
    name_collision_df = documents(spark, rows).selectExpr(
        "*", "1 AS row", "2 AS score", "3 AS token"
    )
    model = train_language_model(
        documents(spark, enumerate(train_texts)), 5, common_tokens=9
    )
    assert_unigram_scores(
        rows, train_texts, score_texts(name_collision_df, model).collect()
    )


def test_learns_word_order(spark):
    rng = random.Random(6)
    bigrams = ["red apple", "blue sky", "green grass", "black night"]
    train_texts = [" ".join(rng.choices(bigrams, k=100)) for _ in range(200)]
    model = train_language_model(
        documents(spark, enumerate(train_texts)), settings=SMALL_BATCHES
    )
    texts = [
        "red apple blue sky green grass " * 5,
        "red sky apple grass blue green " * 5,
    ]
    ordered, permuted = sorted(
        score_texts(documents(spark, enumerate(texts)), model).collect()
    )
    assert ordered.base_score == pytest.approx(permuted.base_score)
    assert ordered.score > ordered.base_score + 10 > permuted.score + 20


def test_learns_word_order_without_dedicated_embeddings(spark):
    rng = random.Random(6)
    bigrams = ["red apple", "blue sky", "green grass", "black night"]
    train_texts = [" and ".join(rng.choices(bigrams, k=100)) for _ in range(200)]
    model = train_language_model(
        documents(spark, enumerate(train_texts)), 1, 4, SMALL_BATCHES
    )
    texts = ["red apple and blue sky and " * 8, "red sky and blue apple and " * 8]
    ordered, permuted = sorted(
        score_texts(documents(spark, enumerate(texts)), model).collect()
    )
    assert ordered.score > permuted.score + 10


def test_next_token_probabilities_sum_to_one_with_shared_buckets(spark):
    # A one-word text is that word plus the end token. Zeroed input embeddings remove any context.
    docs = documents(spark, [(1, "a a a b b c d d e f g h")])
    model = train_language_model(
        docs, embedded_tokens=2, common_tokens=3, tail_buckets=3
    )
    model.network.weights[:] = np.random.default_rng(9).normal(
        size=len(model.network.weights)
    )
    model.network.weights[
        : (model.network.symbols + 1) * model.network.settings.dimensions
    ] = 0
    eos_row, *word_rows = sorted(
        score_texts(documents(spark, enumerate(" abcdefghz")), model).collect()
    )
    total = 10**eos_row.score + sum(
        10 ** (row.score - eos_row.score) for row in word_rows
    )
    assert total == pytest.approx(1, abs=1e-5)


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(7)
    network = LogBilinear(
        np.sort(rng.integers(1, 900, 50))[::-1], Hyperparameters(classes=7)
    )
    network.weights = rng.normal(0, 0.5, len(network.weights)).astype(np.float32)
    for context in rng.integers(0, 51, (5, 3)):
        log_probs = network.log_probabilities(np.tile(context, (50, 1)), np.arange(50))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_training_converges_to_true_transition_probabilities():
    rng = np.random.default_rng(8)
    transitions = rng.dirichlet(np.arange(6, 0, -1) / 2, 6)
    symbols = [0]
    for draw in rng.random(200_000):
        symbols.append(np.searchsorted(transitions[symbols[-1]].cumsum(), draw))
    symbols = np.array(symbols)
    settings = Hyperparameters(context=1, classes=3, batch_tokens=128)
    network = LogBilinear(np.bincount(symbols), settings)
    contexts = network.contexts(symbols, np.array([0, len(symbols)]))
    network.train(contexts, symbols, np.zeros_like(network.weights), rng)
    prev_symbols, next_symbols = np.divmod(np.arange(36), 6)
    learned_probs = np.exp(
        network.log_probabilities(prev_symbols[:, None], next_symbols)
    )
    assert learned_probs == pytest.approx(transitions.ravel(), abs=0.05)


def test_rare_and_unseen_words_split_rare_symbol_probability_exactly(spark):
    docs = documents(spark, [(1, "a a a b b c d d e")])
    model = train_language_model(docs, embedded_tokens=2, common_tokens=3)
    # With zero weights the network predicts its prior, so it must match the unigram model.
    model.network.weights[:] = 0
    for row in score_texts(documents(spark, enumerate("abcdez")), model).collect():
        assert row.score == pytest.approx(row.base_score, abs=1e-5)


def test_handles_empty_input(spark):
    untrained = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), untrained).count() == 0
    assert score_texts(documents(spark, [(1, "a b")]), untrained).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_training_is_independent_of_partitioning(spark, sample_export):
    docs = spark.read.parquet(f"{sample_export}/documents.parquet")
    baseline, repartitioned = (
        train_language_model(docs.repartition(n), shard_tokens=5_000) for n in (1, 16)
    )
    assert baseline.train_tokens > 14 * 5_000
    assert np.array_equal(baseline.network.weights, repartitioned.network.weights)


def test_frequent_long_word_is_embedded_and_scores_match_reference(spark):
    rng, long_word = random.Random(10), "x" * 300
    texts = [
        f"{generate_prose(rng, 40)} {long_word} {long_word}y {long_word}"
        for _ in range(30)
    ]
    model = train_language_model(
        documents(spark, enumerate(texts)), 6, 6, SMALL_BATCHES
    )
    counts = Counter(token or b"" for text in texts for token in tokenize_text(text))
    network, alphabet = model.network, model.alphabet
    input_embeddings, projection, output_embeddings, biases = network._split(
        network.weights.astype(float)
    )

    def lookup_symbol(token: bytes) -> int:
        key = b" " + hashlib.sha256(token).digest() if len(token) > 64 else token
        keys = pa.array([key], pa.large_binary())
        return alphabet.symbols(keys, lookup_token_indices(alphabet.embedded, keys))[0]

    text = f"{texts[0]} unseen {texts[1]}"
    history = [network.symbols] * 3
    expected = 0.0
    for token in (token or b"" for token in tokenize_text(text)):
        symbol = lookup_symbol(token) if counts[token] else UNSEEN
        predicted = input_embeddings[history[:-4:-1]].ravel() @ projection
        exp_logits = np.exp(output_embeddings @ predicted + biases + network._prior)
        symbol_scores, class_scores = np.split(exp_logits, [network.symbols])
        class_id = network._class_of[symbol]
        prob_in_class = (
            symbol_scores[symbol] / symbol_scores[network._class_of == class_id].sum()
        )
        prob_in_symbol = (counts[token] + 1) / alphabet.shares[symbol]
        expected += math.log10(
            class_scores[class_id] / class_scores.sum() * prob_in_class * prob_in_symbol
        )
        history.append(lookup_symbol(token))
    assert (
        alphabet.shares[lookup_symbol(long_word.encode())]
        == counts[long_word.encode()] + 1
    )
    actual = score_texts(documents(spark, [(1, text)]), model).first().score
    assert actual == pytest.approx(expected, rel=1e-5)
