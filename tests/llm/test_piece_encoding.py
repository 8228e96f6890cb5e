"""Tests that token IDs match SentencePiece regardless of how a text is chunked."""

import os
import random
from functools import reduce
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from chartferry.llm.piece_encoding import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from chartferry.llm.piece_lattice import ChunkLattice, find_boundary_states, max_plus
from chartferry.llm.queries import piece_encodings
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_sample_corpus_matches_sentencepiece(
    spark, sample_export, sample_texts, library
):
    expected = [(doc_id, library.encode(text)) for doc_id, text in sorted(sample_texts)]
    actual = piece_encodings(spark, sample_export).sort("doc_id").collect()
    assert actual == [(doc_id, len(ids), ids, True) for doc_id, ids in expected]


@pytest.mark.parametrize(
    ("giant_bytes", "chunk"), [(10**6, 1), (0, 5), (20, 37), (0, 1_000)]
)
def test_chunk_boundaries_do_not_change_token_ids(
    spark, library, vocabulary, giant_bytes, chunk
):
    rng = random.Random(chunk)
    parts = [" ", "  ", " " * 19, "=" * 23, "-", "the", "ing", "tion", "a"]
    parts += ["\n", "😀", "語", "🫨", "12"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_prose(rng, 200).replace(" ", ""),
        generate_prose(rng, 400),
        "<s></s>",
    ]
    rows = [*enumerate(texts), (3, texts[-2]), (None, texts[-2]), (None, texts[-2])]
    docs = documents(spark, rows).selectExpr("*", "1 AS row", "2 AS token_ids")
    actual = decode_pieces(
        encode_pieces(docs, vocabulary, giant_bytes, chunk), vocabulary
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == library.encode(row.text or "")
        assert (row.decoded_text, row.round_trip, row.row) == (row.text or "", True, 1)


def test_encodes_very_long_texts_with_and_without_spaces(spark, library, vocabulary):
    text = generate_prose(random.Random(18), 60_000)
    texts = [
        text,
        text.replace(" ", ""),
        "語日本" * 60_000,
        "a" * 300_001,
        " " * 70_003,
    ]
    for row in encode_pieces(documents(spark, enumerate(texts)), vocabulary).collect():
        assert row.round_trip and row.token_ids == library.encode(row.text)


def test_chunk_lattice_calls_sentencepiece_only_for_piece_pairs(library):
    spied_vocab = load_vocabulary()
    text = f"First {generate_prose(random.Random(19), 40).replace(' ', '')} 🫨 last"
    spied_vocab._parts = Mock(wraps=spied_vocab._parts)
    lattice = ChunkLattice(
        spied_vocab, "", spied_vocab.normalise(text.encode()).decode(), ""
    )
    ids = lattice.backtrace(*find_boundary_states([lattice.transfer_matrix()]))
    assert ids.tolist() == library.encode(text)
    encode_inputs = [call.args[0] for call in spied_vocab._parts.encode.call_args_list]
    assert all(
        isinstance(pair, str) and len(pair) <= 2 * spied_vocab.longest
        for pair in encode_inputs
    )


def test_literal_word_boundary_marker_matches_sentencepiece(spark, library, vocabulary):
    text = "bar ▁▂ chart▁"
    encoded_df = encode_pieces(documents(spark, [(1, text)]), vocabulary)
    (row,) = decode_pieces(encoded_df, vocabulary).collect()
    assert (row.token_ids, row.round_trip) == (library.encode(text), False)
    assert row.decoded_text == library.decode(row.token_ids)


def test_decode_handles_null_and_invalid_token_ids(spark, library, vocabulary):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xE6>")
    id_lists = [None, [], [1, *hello_ids, None, -5, 10**6, 2], [lead_byte_id]]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    decoded = [
        row.decoded_text
        for row in decode_pieces(encoded_df.coalesce(1), vocabulary).collect()
    ]
    assert decoded == ["", "", "hello", "�"]


@pytest.mark.parametrize("chunks", [1, 2, 3, 11])
def test_boundary_states_form_highest_scoring_path(chunks):
    rng = np.random.default_rng(chunks)
    matrices = [
        rng.normal(size=shape) for shape in pairwise([1, *rng.integers(1, 5, chunks)])
    ]
    states = find_boundary_states(matrices)
    score = sum(
        matrix[step] for matrix, step in zip(matrices, pairwise(states), strict=True)
    )
    assert score == pytest.approx(reduce(max_plus, matrices).max())


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_pieces(documents(spark, []), vocabulary).count() == 0
