"""Group rare misspellings in a vocabulary under their frequent canonical form.

Two words at edit distance 1 are identical outside a window around their first difference. Each
word is therefore assigned a few blocking patterns, each the word with one window masked, and is
compared only with words sharing a pattern, using a :class:`PositionIndex`. Oversized blocks are
split using patterns with narrower windows. A word's windows do not overlap, so each pair is counted
exactly once. Neighbours are counted from bitsets, without materializing any pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.arrays import find_run_offsets
from chartferry.llm.batches import rebatch_by_group
from chartferry.llm.position_index import PositionIndex
from chartferry.operators.columns import union_all
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
BLOCK_WORDS = 2_048
MAX_WINDOW_WIDTH = 64

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ``size`` is the length of the shorter word in a pair. The longer word's window has one extra letter.
_PATTERN_EXPR = (
    "concat_ws(':', start, width, left(word, start), right(word, size - start - width))"
)
_WINDOW_EXPR = "substr(word, start + 1, width + length(word) - size)"
_NEIGHBOUR_SCHEMA = "word string, n_near long, best string, best_n long"


def explode_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Explode ``text`` into one row per maximal run of ``letters``, in a ``word`` column.

    Only A-Z is lowercased. Null or empty texts produce no rows, and duplicate rows produce
    duplicate words.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    word = F.col("word")
    # ASCII fast path: lower() gives the same result as translate() and is several times faster.
    lowercased = F.when(
        F.octet_length(word) == F.length(word), F.lower(word)
    ).otherwise(F.translate(word, _UPPER_CASE, _UPPER_CASE.lower()))
    return docs.withColumn("word", F.explode(matches)).withColumn("word", lowercased)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    ratio: float = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    Returns one row per word with at least ``min_length`` code points and ``min_count`` occurrences.
    ``n`` is its frequency, and ``n_near`` counts its neighbours at edit distance 1 (one code point
    inserted, deleted or substituted). ``form`` is the most frequent neighbour, provided its
    frequency ``form_n`` is at least ``ratio`` times ``n``; ties go to the first in code-point
    order. ``root`` is the last word in the chain of forms.

    Null and empty words are dropped, words are never truncated, other columns are ignored
    regardless of name, and empty input produces empty output. ``block_words`` only affects how
    the work is partitioned.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or two words could be each other's form")
    min_word_length = max(min_length, 1)
    eligible_words = occurrences.select("word").filter(
        F.length("word") >= min_word_length
    )
    word_counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stage(word_counts.filter(F.col("n") >= min_count))

    rank = F.when(F.col("best").isNotNull(), F.struct(-F.col("best_n"), "best"))
    word_stats = (
        union_all(
            [vocabulary, _find_neighbours(vocabulary, min_word_length, block_words)]
        )
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.min(rank)["best"].alias("form"),
            F.max("best_n").alias("form_n"),
        )
    )
    meets_ratio = F.col("form_n") >= F.col("n") * ratio
    words = stage(
        word_stats.withColumns(
            {c: F.when(meets_ratio, F.col(c)) for c in ("form", "form_n")}
        )
    )
    root = F.coalesce("root", "word")
    with_roots = words.join(_resolve_roots(words), "word", "left").withColumn(
        "root", root
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _find_neighbours(
    vocabulary: DataFrame, min_length: int, block_words: int
) -> DataFrame:
    """Return the neighbour count and most frequent neighbour per word and pattern with a match."""
    members = _blocks(vocabulary, min_length, block_words).repartition("block")
    with_patterns = members.selectExpr(
        "block",
        "word",
        "n",
        "width",
        f"{_PATTERN_EXPR} AS pattern",
        f"{_WINDOW_EXPR} AS window",
        "start + width = size AS is_last",
    )
    # Sort so that the lowest set bit in a bitset corresponds to its most frequent word.
    sorted_members = with_patterns.sortWithinPartitions(
        "block", "pattern", F.desc("n"), "word"
    )
    return sorted_members.mapInArrow(_search_blocks, _NEIGHBOUR_SCHEMA)


def _blocks(vocabulary: DataFrame, min_length: int, block_words: int) -> DataFrame:
    """Return one row per word and search window, with the pattern's hash as ``block``.

    Blocks contain at most ``block_words`` words, except for single-letter windows, whose blocks
    are bounded by the alphabet size. A word in a singleton block has no neighbours in that block.
    """
    size_expr = "explode(array(length(word), length(word) - 1)) AS size"
    pending = vocabulary.selectExpr("*", size_expr).filter(F.col("size") >= min_length)
    pending = pending.selectExpr("*", "0 AS start", "size AS width")
    num_splits = 2
    completed = []
    word_count, width = F.col("count"), F.col("width")
    needs_split = ((word_count > block_words) & (width > 1)) | (
        (word_count > 1) & (width > MAX_WINDOW_WIDTH)
    )
    while True:
        members = _split_windows(pending, num_splits)
        oversized = stage(
            members.groupBy("block", "width")
            .count()
            .filter(needs_split)
            .select("block")
        )
        completed.append(spread_join(members, oversized, "block", "left_anti"))
        if oversized.isEmpty():
            return union_all(completed).filter(width <= MAX_WINDOW_WIDTH)
        pending = stage(spread_join(members, oversized, "block", "left_semi"))
        num_splits = 4


def _split_windows(members: DataFrame, num_splits: int) -> DataFrame:
    """Split each row's window into at most ``num_splits`` windows of roughly equal width."""
    count_expr = f"least(width, {num_splits})"
    return (
        members.selectExpr("*", f"explode(sequence(0L, {count_expr} - 1)) AS piece")
        .selectExpr(
            "word",
            "n",
            "size",
            f"int(start + width * piece div {count_expr}) AS start",
            f"int(width * (piece + 1) div {count_expr} - width * piece div {count_expr}) AS width",
        )
        .withColumn("block", F.xxhash64(F.expr(_PATTERN_EXPR)))
    )


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "block"):
        for width in batch["width"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["width"], width))
            code_points = "".join(rows["window"].to_pylist()).encode("utf-32-le")
            lengths = pc.utf8_length(rows["window"]).to_numpy()
            index = PositionIndex(np.frombuffer(code_points, "<u4"), lengths, width)
            block_offsets = find_run_offsets(
                rows["pattern"].dictionary_encode().indices.to_numpy()
            )
            counts, best_indices = index.near(
                block_offsets, rows["is_last"].to_numpy(zero_copy_only=False)
            )
            matched = np.flatnonzero(counts)
            best = rows.take(best_indices[matched])
            columns = [
                rows["word"].take(matched),
                counts[matched],
                best["word"],
                best["n"],
            ]
            yield pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form.

    Uses pointer jumping, which doubles the distance covered on each iteration.
    """
    links = words.dropna(subset="form").selectExpr("word", "form AS root")
    while True:
        joined = spread_join(links, links.toDF("root", "next"), "root", "left")
        updated = stage(
            joined.selectExpr("word", "coalesce(next, root) AS root", "next")
        )
        links = updated.drop("next")
        if updated.dropna(subset="next").isEmpty():
            return links
