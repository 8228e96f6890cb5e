"""Tests for line-level CRF marginals and document quality scoring on held-out labels."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from chartferry.llm.corpus import read_table
from chartferry.llm.crf import fit_crf, forward_backward
from chartferry.llm.line_features import extract_line_features, with_neighbour_features
from chartferry.llm.quality import score_quality, train_quality_model
from chartferry.llm.queries import quality_model, quality_scores
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose


def spoilt(text):
    """Append noise to every word to simulate low-quality text."""
    return " ".join(f"{word}###" for word in text.split())


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    paragraphs = [
        [generate_prose(rng, rng.randint(8, 60)) for _ in range(4)] for _ in range(150)
    ]
    texts = [
        "\n".join(lines if n % 3 else map(spoilt, lines))
        for n, lines in enumerate(paragraphs)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(152)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (999, 0),
    ]
    docs = documents(spark, enumerate([*texts, None, ""]))
    return train_quality_model(docs, make_labels_df(spark, labels))


def test_forward_backward_matches_brute_force():
    scores = np.random.default_rng(9).normal(0, 2, 17)
    bounds = np.array([0, 1, 1, 7, 17])
    marginals = []
    same_label_probs = []
    log_partition = 0.0
    for chain in filter(len, np.split(scores, bounds)):
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        same_label = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(labellings @ chain + 1.3 * same_label.sum(axis=1))
        marginals += list(weights @ labellings / weights.sum())
        same_label_probs += list(weights @ same_label / weights.sum())
        log_partition += np.log(weights.sum())
    for actual, expected in zip(
        forward_backward(scores, 1.3, bounds),
        (marginals, same_label_probs, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_fit_crf_recovers_label_transition_rate():
    labels = np.cumsum(np.random.default_rng(10).random(8_000) < 0.1) % 2.0
    fitted = fit_crf(np.ones((8_000, 1)), labels, np.arange(0, 8_001, 20), penalty=0.1)
    assert fitted.stickiness == pytest.approx(np.log(9), abs=0.15)


def test_predicts_held_out_labels(spark, larger_export):
    scores_df = quality_scores(spark, larger_export).filter("held_out")
    rows = scores_df.join(
        read_table(spark, larger_export, "labels"), "doc_id"
    ).collect()
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_export, tmp_path):
    flip_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    labels_df = read_table(spark, sample_export, "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_export}/documents.parquet")
    weights = [
        quality_model(spark, folder).weights
        for folder in (sample_export, str(tmp_path))
    ]
    assert np.array_equal(*weights)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(11)
    long_line = generate_prose(rng, 200)
    short_line = generate_prose(rng, 20)
    texts = [
        f"{long_line}\n\n{spoilt(short_line)}\n{short_line}",
        f"{short_line}\n{spoilt(long_line)}\n{generate_prose(rng, 20)}",
    ]
    scored = (
        score_quality(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    assert [[round(p) for p in row.line_scores] for row in scored] == [
        [1, 0, 1],
        [1, 0, 1],
    ]
    assert [row.predicted for row in scored] == [1, 0]


def test_document_score_matches_brute_force_expected_good_fraction(spark, model):
    rng = random.Random(12)
    lines = [
        generate_prose(rng, rng.randint(1, 9)) + spoilt(generate_prose(rng, n % 3))
        for n in range(9)
    ]
    text = "\n".join(lines)
    line_features = extract_line_features(pa.array([text.encode()]))
    scores = (
        with_neighbour_features(line_features.features, line_features.bounds)
        @ model.weights
    )
    labellings = np.array(list(product([0, 1], repeat=len(lines))))
    same_label_counts = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    weights = np.exp(labellings @ scores + model.stickiness * same_label_counts)
    good_fractions = labellings @ line_features.lengths / line_features.lengths.sum()
    docs = documents(spark, enumerate([spoilt(text), text, lines[0]])).coalesce(1)
    actual = score_quality(docs, model).filter("doc_id = 1").first().score
    assert actual == pytest.approx(
        np.average(good_fractions, weights=weights), abs=1e-9
    )


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "A line.\n" * 50_000]
    docs = documents(
        spark, [*enumerate(texts), *((None, text) for text in reversed(texts))]
    )
    rows = (
        score_quality(docs.selectExpr("*", "'x' AS score"), model)
        .drop("line_scores")
        .collect()
    )
    scores = {(row.text, row.score) for row in rows}
    assert len(rows) == 2 * len(scores) == 2 * len(texts)
    assert all(0 <= score <= 1 for _, score in scores)
    assert {(text, 0.0) for text in EDGE_CASE_TEXTS[:3]} <= scores


def test_model_trained_without_labels_accepts_documents(spark):
    docs = documents(spark, [(1, "Some text.")])
    untrained = train_quality_model(docs, make_labels_df(spark, []))
    assert score_quality(docs, untrained).select("score", "predicted").collect() == [
        (0.5, 1)
    ]
    assert score_quality(documents(spark, []), untrained).count() == 0
