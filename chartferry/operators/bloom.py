"""A blocked Bloom filter built from DataFrame operations, to prefilter a table before an exact join.

Each key sets a few bits in one 64-bit word. The filter is a table of those words, so building it
takes one aggregation, probing takes one lookup per row, and its size is independent of key length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.operators.columns import quoted

# These settings give a false positive rate of about 0.5%.
KEYS_PER_WORD, BITS_PER_KEY = 4, 5
# Cap the filter's row count (12 bytes per row) so it stays small enough to broadcast.
MAX_WORDS = 1 << 21
# Above this load the filter is saturated and most keys pass.
MAX_KEYS_PER_WORD = 24
_WORD = "_word_of_filter"
_BITS = "_bits_of_filter"


def apply_bloom_filter(
    table: DataFrame,
    column: str,
    keys: DataFrame,
    num_keys: int,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return the rows of ``table`` whose ``column`` is in ``keys``, plus some false positives.

    ``table`` is not shuffled. ``keys`` has a single integer or string column. ``num_keys`` sizes
    the filter and may be an estimate. If there are too many keys for ``max_words``, the table is
    returned unfiltered.
    """
    if num_keys > max_words * MAX_KEYS_PER_WORD:
        return table
    num_words = min(num_keys // KEYS_PER_WORD + 1, max_words)
    word_index, mask = _word_index_and_mask(F.col("key"), num_words)
    bloom_filter = (
        keys.toDF("key")
        .groupBy(word_index.alias(_WORD))
        .agg(F.bit_or(mask).alias(_BITS))
    )
    word_index, mask = _word_index_and_mask(F.col(quoted(column)), num_words)
    all_bits_set = (F.col(_WORD) == word_index) & (
        F.col(_BITS).bitwiseAND(mask) == mask
    )
    return table.join(F.broadcast(bloom_filter), all_bits_set, "left_semi")


def _word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask, hashing it as a string so all integer widths match."""
    key_hash = F.xxhash64(key.cast("string"))
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    return F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), num_words).cast("int"), mask
