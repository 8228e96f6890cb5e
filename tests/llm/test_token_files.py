"""Tests for token files against the reference tokenizer applied to each full text."""

import io
import os
import random
import zlib
from bisect import bisect_left, bisect_right
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from chartferry.llm.elias_fano import EliasFano
from chartferry.llm.queries import token_file_contents
from chartferry.llm.text_encoder import TextEncoder
from chartferry.llm.token_files import (
    fetch_documents,
    load_tokenizer,
    read_token_files,
    write_token_files,
)
from chartferry.llm.token_shard import EncodedDocuments, TokenShard, write_shard
from chartferry.sources.file_tasks import Folder
from tests.comparison import to_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

TOKENIZER_DEFINITION = load_tokenizer()
LIBRARY = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = TextEncoder(TOKENIZER_DEFINITION)
FRAGMENTS = [*" " * 6, *"\n\t\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}ab7.<éЖ—😀"]
FRAGMENTS += [
    *"'sqx\0漢。",
    "'s",
    "'ll",
    "re",
    "the",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]


def ids_of(text: str | None, tokenizer: Tokenizer = LIBRARY) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=60),
    st.integers(1, 40),
)
def test_elias_fano_round_trips_sorted_sequences(numbers, repeats):
    values = sorted(numbers * repeats)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded[len(values)]


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=70)] * 2)
def test_count_below_matches_bisect(numbers, probe_values):
    values = sorted(numbers)
    encoded = EliasFano.of(np.array(values, np.uint64))
    probes = np.array(probe_values, np.uint64)
    for or_equal, bisect_fn in ((False, bisect_left), (True, bisect_right)):
        assert encoded.count_below(probes, or_equal).tolist() == [
            bisect_fn(values, n) for n in probe_values
        ]


def test_encoded_offset_size_is_near_entropy_bound():
    sizes = np.random.default_rng(1).geometric(1 / 700, 100_000)
    sizes[500] = 20_000_000
    encoded = EliasFano.of(np.cumsum(sizes))
    assert np.array_equal(encoded.select(np.arange(len(sizes))), np.cumsum(sizes))
    assert 8 * len(encoded.to_bytes()) / len(sizes) < np.log2(sizes.mean()) + 2.25
    with pytest.raises(ValueError, match="never decrease"):
        EliasFano.of(np.array([2, 1]))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.by_word
    assert encode_with(ENCODER, texts) == list(map(ids_of, texts))


def test_edge_case_character_sequences_match_full_text_encoding():
    texts = list(
        map("".join, product(" \n\xa0\N{IDEOGRAPHIC SPACE}'.slq7漢", repeat=4))
    )
    assert encode_with(ENCODER, texts) == list(map(ids_of, texts))


def test_tokenizer_receives_small_fraction_of_text_without_spaces(monkeypatch):
    text = "".join(random.Random(3).choices("山川草木日月水火", k=30_000))
    tokenizer_inputs = []
    encode_whole = ENCODER._encode_whole

    def spy_encode_whole(lines: pa.Array) -> tuple:
        tokenizer_inputs.extend(lines.to_pylist())
        return encode_whole(lines)

    monkeypatch.setattr(ENCODER, "_encode_whole", spy_encode_whole)
    assert encode_with(ENCODER, [text]) == [ids_of(text)]
    assert sum(map(len, tokenizer_inputs)) < len(text.encode()) / 20


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    definition = load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    encoder = TextEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    assert not encoder.by_word
    assert encode_with(encoder, EDGE_CASE_TEXTS[1:]) == [
        ids_of(text, tokenizer) for text in EDGE_CASE_TEXTS[1:]
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, end_id):
    long_text = generate_prose(random.Random(2), 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "tied id"),
        (None, "no id"),
        (None, None),
    ]
    rows += [(-(2**63), "lowest"), (2**63 - 1, "highest"), (20, long_text)]
    docs_df = documents(spark, rows).selectExpr("*", "'x' AS task", "'y' AS start")
    manifest_df = write_token_files(
        docs_df, str(tmp_path), TOKENIZER_DEFINITION, end_id, shard_tokens=10
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, (*ids_of(text), end_id)) for doc_id, text in rows]
    assert to_multiset(
        (row.doc_id, tuple(row.token_ids)) for row in actual
    ) == to_multiset(expected)
    assert [row.doc_id for row in actual[2:]] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    dtype = "<u2" if end_id == 2 else "<u4"
    shard_paths = [
        tmp_path / f"{row.shard}.ids"
        for row in manifest_df.orderBy("position").collect()
    ]
    stored_ids = np.concatenate([np.fromfile(path, dtype) for path in shard_paths])
    assert stored_ids.tolist() == [token for row in actual for token in row.token_ids]


def test_finds_document_by_id_and_spreads_duplicates_across_shards(spark, tmp_path):
    rows = [(3 * n, f"text number {n}") for n in range(600)] + [(900, "a copy")] * 600
    manifest = write_token_files(
        documents(spark, rows), str(tmp_path), TOKENIZER_DEFINITION, 2
    ).collect()
    shards = [TokenShard(Folder(f"file:{tmp_path}"), row.shard) for row in manifest]
    assert [n for shard in shards for n in shard.find(30).ids] == [
        *ids_of("text number 10"),
        2,
    ]
    assert not any(len(shard.find(31).ids) for shard in shards)
    matches_per_shard = [len(shard.find(900).doc_ids) for shard in shards]
    assert sum(matches_per_shard) == 601 and (
        max(matches_per_shard) < 600 or len(shards) < 3
    )


def test_raises_on_incomplete_truncated_or_existing_corpus(spark, tmp_path):
    docs_df = documents(spark, [(1, "some words")])
    corpus_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, corpus_dir)
    write_token_files(docs_df, corpus_dir, TOKENIZER_DEFINITION, 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, corpus_dir, TOKENIZER_DEFINITION, 2)
    (path,) = Path(corpus_dir).glob("*.ids")
    path.write_bytes(path.read_bytes()[:-2])
    with pytest.raises(PythonException, match="does not have the length"):
        read_token_files(spark, corpus_dir).collect()


@pytest.mark.parametrize("ending", ["ids", "index"])
def test_read_fails_on_single_bit_corruption(spark, tmp_path, ending):
    write_token_files(
        documents(spark, [(1, "some words")]), str(tmp_path), TOKENIZER_DEFINITION, 2
    )
    (path,) = tmp_path.glob(f"*.{ending}")
    content = path.read_bytes()
    path.write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(PythonException, match=f"{ending} has changed"):
        read_token_files(spark, str(tmp_path)).collect()


def test_adjacent_documents_merge_into_one_range_after_null_ids(tmp_path):
    folder = Folder(f"file:{tmp_path}")
    doc_ids = pa.array([None, None, -5, 1, 1, 4, 6, 9])
    write_shard(
        folder,
        "only",
        [EncodedDocuments(doc_ids, np.arange(8), np.arange(9))],
        id_bytes=2,
    )
    shard = TokenShard(folder, "only")
    assert list(shard.runs_of(np.array([-9, -5, 0, 1, 4, 9, 10]))) == [(2, 6), (7, 8)]
    assert shard.find(1).ids.tolist() == [3, 4]


def test_fetch_by_id_matches_filter_and_prunes_other_shards(spark, tmp_path):
    rows = [(3 * n, f"text number {n}") for n in range(300)] + [(450, "a copy")] * 100
    rows += [(None, "no id")] * 40 + [(-(2**63), None), (2**63 - 1, "")]
    corpus_dir = str(tmp_path)
    manifest_df = write_token_files(
        documents(spark, rows), corpus_dir, TOKENIZER_DEFINITION, 2, shard_tokens=60
    )
    all_rows = read_token_files(spark, corpus_dir, packed=True).collect()
    keys = [*range(-2, 50), 0, 0, 300, 306, 450, 5_000, -(2**63), 2**63 - 1]
    for shard in manifest_df.collect():
        id_bounds = shard.lowest_doc_id, shard.highest_doc_id
        if None in id_bounds or not any(
            id_bounds[0] <= key <= id_bounds[1] for key in keys
        ):
            (tmp_path / f"{shard.shard}.index").write_bytes(b"")

    keys_df = spark.createDataFrame([(key,) for key in [*keys, None]], "doc_id long")
    keys_df = keys_df.selectExpr("*", "'x' AS position", "'y' AS turn", "'z' AS start")
    actual = (
        fetch_documents(keys_df, corpus_dir, packed=True).orderBy("start").collect()
    )
    assert actual == sorted(
        (row for row in all_rows if row.doc_id in keys), key=lambda r: r.start
    )
    assert len(actual) == 17 + 2 + 101 + 2
    assert fetch_documents(keys_df.limit(0), corpus_dir).collect() == []


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), TOKENIZER_DEFINITION, 2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert fetch_documents(spark.range(3).toDF("doc_id"), str(tmp_path)).collect() == []


def test_sample_corpus_matches_reference_tokenizer(spark, sample_export, sample_texts):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts):
        token_ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert to_multiset(token_file_contents(spark, sample_export)) == to_multiset(
        expected
    )
