"""End-to-end tests for the corpus pipeline. The credential and corrupted text are synthetic."""

import pytest

import corpus_pipeline
from chartferry.llm.corpus import read_table
from chartferry.llm.piece_encoding import decode_pieces, load_vocabulary
from chartferry.scratch import stage

CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "fingerprint",
    "n_hit",
    "clean_text",
    "secrets",
    "document",
]
REPLACED_COLUMNS = ["token_ids", "n_tokens", "round_trip"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_all_stages(spark, rows, corpus_dir):
    """Return the document ids remaining after each stage and the final DataFrame."""
    input_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    docs = input_df = input_df.selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS + REPLACED_COLUMNS)
    )
    ids_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(stage_fn(spark, docs, corpus_dir))
        ids_by_stage.append([row.doc_id for row in docs.sort("doc_id").collect()])
    return ids_by_stage, docs


@pytest.fixture(scope="module")
def prepared(spark, sample_export):
    return corpus_pipeline.run(spark, sample_export)


def test_most_documents_are_retained_unique_and_round_trip(prepared, sample_texts):
    rows = decode_pieces(prepared, load_vocabulary()).collect()
    assert 0.7 * len(sample_texts) < len(rows) == len({row.text for row in rows})
    for row in rows:
        assert (row.decoded_text, row.n_chars) == (row.text, len(row.text))
        assert row.n_tokens == len(row.token_ids)


def test_each_stage_filters_or_transforms_expected_documents(
    spark, sample_export, prepared
):
    texts = [
        row.text
        for row in prepared.sort("n_chars").collect()
        if "REDACTED" not in row.text
    ]
    short_text = texts[60]
    second_text = texts[61]
    third_text = texts[62]
    long_text = texts[-1]
    benchmark_text = read_table(spark, sample_export, "benchmark").first().text
    input_texts = {
        1: short_text,
        2: " ".join(f"{word}###" for word in second_text.split()),
        3: None,
        4: short_text.replace(" ", "  "),
        5: f"{second_text}\n{benchmark_text}",
        6: f"{long_text}\n{benchmark_text}",
        7: f"{third_text} password=made-up-42 and on.",
        8: "\n".join(texts[64:]),
        None: texts[63],
    }
    rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in input_texts.items()
    ]
    ids_by_stage, result = run_all_stages(spark, [*rows, rows[0]], sample_export)
    assert ids_by_stage[:2] == [[None, 1, 1, 4, 5, 6, 7, 8], [None, 1, 5, 6, 7, 8]]
    assert (
        ids_by_stage[2:] == [[None, 1, 6, 7, 8]] * 3 and len(input_texts[8]) > 100_000
    )
    expected = {
        None: texts[63],
        1: short_text,
        6: f"{long_text}\n.",
        7: f"{third_text} [REDACTED] and on.",
    }
    expected[8] = input_texts[8]
    for row in result.collect():
        assert (row.n_tokens, row.round_trip) == (len(row.token_ids), True)
        assert (row.text, row.n_chars) == (
            expected[row.doc_id],
            len(expected[row.doc_id]),
        )
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"own"}


def test_all_stages_handle_empty_input(spark, sample_export):
    ids_by_stage, _ = run_all_stages(spark, [], sample_export)
    assert ids_by_stage == [[]] * len(corpus_pipeline.STAGES)
