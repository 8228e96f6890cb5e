"""Tests for fill-in-the-middle (FIM) transforms against a per-document slicing reference."""

import hashlib
import random

import numpy as np
import pytest

from chartferry.expected import load_expected_sql
from chartferry.llm import displacement
from chartferry.llm.fill_in_middle import Sentinels, fill_in_middle, restore_texts
from chartferry.llm.queries import infilling_examples
from tests.comparison import assert_matches_sql, to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

COLUMNS = (
    "doc_id",
    "n",
    "form",
    "prefix_chars",
    "middle_chars",
    "fim_text",
    "restored_text",
)


def build_expected_fim_row(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, layout_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    has_sentinel = any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
    if doc_id is None or not text or has_sentinel or sample_hash % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text, text
    start, end = sorted(split_hash % (len(text) + 1) for split_hash in split_hashes)
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    if layout_hash % 100 < 20:
        return (
            doc_id,
            len(text),
            "spm",
            start,
            end - start,
            suffix + prefix + middle,
            text,
        )
    return doc_id, len(text), "psm", start, end - start, prefix + suffix + middle, text


def test_scatter_gather_round_trips_across_chunks(monkeypatch):
    monkeypatch.setattr(displacement, "BYTES_AT_ONCE", 3)
    data = np.frombuffer(b"abcdefgh", np.uint8)
    starts = np.array([0, 0, 2, 7, 7, 8])
    destinations = np.array([5, 8, 0, 3, 6, 1])
    scattered = displacement.scatter(data, starts, destinations, 10)
    assert scattered.tobytes() == b"cdefg\0h\0ab"
    assert (
        displacement.gather(scattered, starts, destinations, 8).tobytes() == b"abcdefgh"
    )


def test_edge_case_long_and_duplicate_rows_match_reference(spark):
    rng = random.Random(1)
    near_sentinels = [
        "".join(rng.choices("<<>>PSMé😀", k=rng.randint(1, 9))) for _ in range(2_000)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 4,
                *near_sentinels,
                *[generate_prose(rng, 200_000)] * 2,
            ],
            -5,
        )
    )
    rows += [(None, "no id"), rows[20], rows[20]]
    docs = documents(spark, rows).selectExpr(
        "*", "'x' n", "1 form", "2 restored_text", "3 own"
    )
    result_df = restore_texts(fill_in_middle(docs))
    assert sorted(result_df.columns) == sorted([*COLUMNS, "text", "own"])
    expected = [build_expected_fim_row(*row) for row in rows]
    assert to_multiset(result_df.select(*COLUMNS)) == to_multiset(expected)
    assert {("psm", 0), ("spm", 0)} <= {
        (form, middle) for _, _, form, _, middle, *_ in expected
    }


def test_restores_invalid_utf8_bytes(spark):
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "string(X'80FF61C3E282F0') AS text"
    )
    assert (
        restore_texts(fill_in_middle(docs)).filter("restored_text = text").count() == 40
    )


def test_rates_seed_and_sentinels_are_configurable(spark):
    docs = documents(spark, ((n, "keeps <P> and more") for n in range(50)))
    sentinels = Sentinels("[pre]", "«middle»", "§")
    first_df, second_df = (
        fill_in_middle(docs, seed, 100, 100, sentinels) for seed in (1, 2)
    )
    restored_df = restore_texts(first_df, sentinels)
    result_df = restored_df.selectExpr(
        "form", "left(fim_text, 1)", "restored_text = text"
    )
    assert to_multiset(result_df) == {("spm", "§", True): 50}
    assert to_multiset(first_df.select("fim_text")) != to_multiset(
        second_df.select("fim_text")
    )
    for invalid_sentinels in [
        ("a", "ab", "c"),
        ("ab", "bc", "d"),
        ("aa", "b", "c"),
        ("", "b", "c"),
    ]:
        with pytest.raises(ValueError, match="could not be restored"):
            Sentinels(*invalid_sentinels)


def test_restore_returns_null_when_text_does_not_match_form(spark):
    rows = [("<P>a<S>c<M>b", form) for form in ("spm", "other", None)]
    rows += [
        (text, "psm")
        for text in ("<P>a<M>b<S>c", "x<P>a<S>c<M>b", "<P><S><M><M>", "", None)
    ]
    valid_row = "<P>a<S>c<M>b", "psm"
    fim_df = spark.createDataFrame([*rows, valid_row], "fim_text string, form string")
    restored_df = restore_texts(fim_df.coalesce(1)).select("restored_text")
    assert to_multiset(restored_df) == {(None,): len(rows), ("abc",): 1}


def test_empty_input_returns_no_rows(spark):
    assert restore_texts(fill_in_middle(documents(spark, []))).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_export):
    result_df = infilling_examples(spark, sample_export)
    assert_matches_sql(
        result_df, load_expected_sql("infilling_examples"), sample_export
    )
