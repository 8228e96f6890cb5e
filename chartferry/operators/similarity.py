"""Exact similarity joins that avoid all-pairs comparison within a block.

Both joins generate a few signatures per string, such that similar strings always share one.
Only strings that share a signature are compared, with no false negatives and no cap on matches.
"""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.operators.columns import map_columns
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage

MAX_EDITS = 2
NUM_SEGMENTS = 6
# For blocks up to this size, all-pairs comparison is cheaper than generating signatures.
SMALL_BLOCK_ROWS = 256


def find_edit_candidates(
    probes: DataFrame,
    entries: DataFrame,
    block_key: str,
    small_block_rows: int = SMALL_BLOCK_ROWS,
) -> DataFrame:
    """Return candidate pairs per block, including all whose ``text`` is within edit distance two.

    Each entry's text is split into six segments, of which two edits affect at most two. Its
    signatures are the text with any two segments omitted. Each probe generates these for every
    possible match length and every shift that an edit could cause between the two gaps.
    The result may contain duplicate pairs. The other columns of both DataFrames are preserved.
    """
    block_sizes = (
        probes.select(block_key)
        .union(entries.select(block_key))
        .groupBy(block_key)
        .count()
    )
    large_blocks = stage(block_sizes.filter(f"count > {small_block_rows}"))
    large_block_flags = map_columns(large_blocks, block_key, _crowded=F.lit(True))
    gaps = list(combinations(range(NUM_SEGMENTS), 2))
    entry_layouts = [(first, second, 0, 0) for first, second in gaps]
    probe_layouts = {
        (first, second, length_delta, shift if second > first + 1 else 0)
        for first, second in gaps
        for length_delta in range(-MAX_EDITS, MAX_EDITS + 1)
        for shift in (-1, 0, 1)
        if abs(length_delta - shift) <= 1
    }
    probe_signatures = _explode_signatures(
        spread_join(probes, large_block_flags, block_key, "left"), sorted(probe_layouts)
    )
    entry_signatures = _explode_signatures(
        spread_join(entries, large_block_flags, block_key, "left"), entry_layouts
    )
    return spread_join(
        probe_signatures, entry_signatures, [block_key, "_signature"]
    ).drop("_signature")


def _explode_signatures(
    df: DataFrame, layouts: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Emit one signature row per layout in large blocks, and a single constant one in the rest.

    Each layout is (first gap, second gap, length delta, shift).
    """
    layout_structs = ", ".join(f"struct{layout}" for layout in layouts)
    exploded = df.selectExpr(
        "*",
        f"inline(if(_crowded, array({layout_structs}), array(struct{layouts[0]}))) "
        "AS (_first, _second, _growth, _shift)",
    )
    length = "(length(text) - _growth)"

    def segment_offset(segment: str) -> str:
        return f"int({length} * ({segment}) div {NUM_SEGMENTS})"

    prefix = f"left(text, {segment_offset('_first')})"
    middle_start = segment_offset("_first + 1")
    middle = f"substr(text, {middle_start} + _shift + 1, {segment_offset('_second')} - {middle_start})"
    suffix = f"right(text, {length} - {segment_offset('_second + 1')})"
    signature = f"if(_crowded, xxhash64({length}, _first, _second, {prefix}, {middle}, {suffix}), 0)"
    passthrough_columns = (
        name for name in df.columns if name not in ("text", "_crowded")
    )
    return exploded.selectExpr(*passthrough_columns, f"{signature} AS _signature")


def find_similar_texts(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs in a ``block`` whose ``text`` has trigram Jaccard similarity >= ``threshold``.

    Rows must have a unique ``id`` and at least three characters. Returns ``id``, a higher
    ``other_id`` and their ``similarity``. Uses prefix filtering (Bayardo, Ma and Srikant, 2007) on
    trigram pairs: sets with enough overlap must share two of their least frequent trigrams.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("The threshold must lie above one half, and be at most one.")
    numerator, denominator = threshold.as_integer_ratio()
    trigrams = "array_distinct(regexp_extract_all(text, '(?s)(?=(.{3})).', 1))"
    gram_sets = texts.selectExpr("id", "block", f"{trigrams} AS grams")
    exploded_grams = gram_sets.selectExpr("id", "block", "explode(grams) AS gram")
    gram_counts = exploded_grams.groupBy("block", "gram").count()
    # The collect_list is bounded by the number of trigrams in a single text.
    ranked_grams = (
        spread_join(exploded_grams, gram_counts, ["block", "gram"])
        .groupBy("id", "block")
        .agg(F.expr("sort_array(collect_list(struct(count, gram))) AS ranked"))
    )
    min_overlap = (
        f"int((size(ranked) * {numerator} + {denominator - 1}) div {denominator})"
    )
    rarest_grams = f"slice(ranked, 1, size(ranked) - {min_overlap} + 2)"
    # Pair a singleton set's trigram with itself. Drop trigrams seen only once: they cannot match.
    prefix = f"filter(if(size(ranked) = 1, ranked || ranked, {rarest_grams}), g -> g.count > 1).gram"
    signatures = stage(
        ranked_grams.selectExpr(
            "id", "block", "size(ranked) AS size", f"{prefix} AS prefix"
        )
        .selectExpr("*", "posexplode(prefix) AS (place, first)")
        .selectExpr("*", "explode(slice(prefix, place + 2, size(prefix))) AS second")
        .selectExpr("block", "xxhash64(first, second) AS signature", "id", "size")
    )
    size_filter = f"{denominator} * least(size, other_size) >= {numerator} * greatest(size, other_size)"
    other_signatures = signatures.toDF("block", "signature", "other_id", "other_size")
    candidates = (
        spread_join(signatures, other_signatures, ["block", "signature"])
        .filter(f"id < other_id AND {size_filter}")
        .select("id", "other_id")
        .distinct()
    )
    grams = gram_sets.select("id", "grams")
    candidate_grams = candidates.join(grams, "id").join(
        grams.toDF("other_id", "other_grams"), "other_id"
    )
    return (
        candidate_grams.withColumn(
            "shared", F.size(F.array_intersect("grams", "other_grams"))
        )
        .withColumn("either", F.expr("size(grams) + size(other_grams) - shared"))
        .filter(f"{denominator} * shared >= {numerator} * either")
        .selectExpr("id", "other_id", "shared / either AS similarity")
    )
