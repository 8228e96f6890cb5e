"""Tests for spelling groups against a brute-force all-pairs reference."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from chartferry.llm import position_index, spelling
from chartferry.llm.position_index import PositionIndex
from chartferry.llm.spelling import group_spellings, explode_words
from tests.comparison import to_multiset
from tests.llm.spellings import brute_force_groups, is_one_edit_apart
from tests.llm.texts import EDGE_CASE_TEXTS, documents


def make_words_df(spark, words):
    return spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))


def test_index_finds_all_one_edit_neighbours_across_lanes_and_steps(monkeypatch):
    monkeypatch.setattr(position_index, "LANES_PER_STEP", 50)
    words = [
        "".join(letters)
        for length in (4, 5)
        for letters in product("ab😀", repeat=length)
    ]
    random.Random(1).shuffle(words)
    block_offsets = np.array([0, 1, 70, 128, len(words)])
    may_append = np.arange(len(words)) >= 128
    code_points = np.array([ord(letter) for word in words for letter in word])
    index = PositionIndex(code_points, np.array(list(map(len, words))), width=4)
    for word_idx, (word, *actual) in enumerate(
        zip(words, *index.near(block_offsets, may_append))
    ):
        block = np.searchsorted(block_offsets, word_idx, "right")
        neighbours = [
            other_idx
            for other_idx in range(block_offsets[block - 1], block_offsets[block])
            if is_one_edit_apart(word, words[other_idx])
            and 4 in (len(word), len(words[other_idx]))
            and (may_append[word_idx] or word[:4] != words[other_idx][:4])
        ]
        assert actual == [len(neighbours), min(neighbours, default=-1)]


@pytest.mark.parametrize("block_words", [3, 10_000])
def test_dense_vocabulary_matches_brute_force_for_any_block_size(spark, block_words):
    rng = random.Random(2)
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 11)))
        for alphabet in ["aab", "aabé"] * 450
    ]
    words = [
        word
        for word in vocabulary
        for _ in range(rng.choice([1, 2, 2, 3, 20, 20, 250]))
    ]
    groups_df = group_spellings(
        make_words_df(spark, words), min_length=1, block_words=block_words
    )
    expected = brute_force_groups(words, min_length=1)
    assert to_multiset(groups_df) == to_multiset(expected)
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_grouping_handles_ties_chains_and_frequency_ratio(spark):
    counts = {
        "migratio": 2,
        "migration": 20,
        "migrations": 200,
        "migrationz": 200,
        "once_only": 1,
    }
    counts |= {
        "emigrations": 2_000,
        "remigrations": 20_000,
        "patients": 3,
        "patiants": 29,
    }
    words = [
        None,
        "",
        "short",
        "short",
        *(word for word, n in counts.items() for _ in range(n)),
    ]
    conflicting_columns_df = make_words_df(spark, words).selectExpr(
        "*", "1 n", "2 form", "3 block", "4 size"
    )
    actual = {
        row.word: row[1:] for row in group_spellings(conflicting_columns_df).collect()
    }
    assert actual.keys() == counts.keys() - {"once_only"}
    assert actual["migratio"] == ("migration", "remigrations", 2, 1, 20)
    assert actual["migration"] == ("migrations", "remigrations", 20, 3, 200)
    assert actual["patients"] == (None, "patients", 3, 1, None)
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(conflicting_columns_df, ratio=1)


@pytest.mark.usefixtures("like_a_cluster")
def test_vocabulary_with_common_prefix_is_split_into_small_blocks(spark):
    words = ["commonstem" + "".join(suffix) for suffix in product("abcde", repeat=5)]
    vocabulary_df = make_words_df(spark, words).selectExpr("word", "2L AS n")
    block_sizes_df = (
        spelling._blocks(vocabulary_df, 7, block_words=50).groupBy("block").count()
    )
    assert block_sizes_df.agg({"count": "max"}).first()[0] <= 50
    groups_df = group_spellings(make_words_df(spark, words * 2), block_words=50)
    assert to_multiset(groups_df.select("n_near")) == {(20,): len(words)}


def test_long_words_are_compared_without_truncation(spark):
    long_word = "".join(random.Random(3).choices("abc", k=3_000))
    words = [long_word] * 20 + [
        long_word[:-1],
        long_word[:777] + "x" + long_word[778:],
        "x" + long_word[1:-1] + "x",
    ] * 2
    assert to_multiset(group_spellings(make_words_df(spark, words))) == to_multiset(
        brute_force_groups(words)
    )


def test_explode_words_handles_edge_case_and_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉcoleS d'été×ÿĀb_c9D", "Long tail " * 50_000, "one"]
    docs_df = documents(spark, enumerate(texts)).selectExpr("*", "0 AS word")
    expected = [
        (doc_id, re.sub("[A-Z]", lambda match: match[0].lower(), word))
        for doc_id, text in enumerate(texts)
        for word in re.findall("[A-Za-zÀ-ÿ]{2,}", text or "")
    ]
    assert to_multiset(
        explode_words(docs_df, min_length=2).select("doc_id", "word")
    ) == to_multiset(expected)


def test_empty_input_produces_no_groups(spark):
    assert group_spellings(explode_words(documents(spark, []))).collect() == []
