"""A Bloom filter that lets most rows skip a shuffle or an expensive check that only a few need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import temp_column_name
from chartferry.scratch import stage

# The filter has at most this many 64-bit words, one per row, which bounds its broadcast size.
BLOOM_FILTER_WORDS = 1 << 20


def with_bloom_flag(
    df: DataFrame, key: Column, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if ``key`` may be in the single-column DataFrame ``keys``.

    Uses a single-hash Bloom filter, so there are no false negatives, and ``df`` is not shuffled.
    With many millions of keys the false positive rate grows, which affects speed but not results.
    """
    word_col = temp_column_name()
    bits_col = temp_column_name()

    def hash_to_position(value: Column) -> tuple[Column, Column]:
        value_hash = F.xxhash64(value)
        return F.pmod(value_hash, F.lit(BLOOM_FILTER_WORDS)), F.shiftrightunsigned(
            value_hash, 58
        ).cast("int")

    build_word, build_bit = hash_to_position(keys[0])
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), build_bit)
    bloom_filter = stage(
        keys.groupBy(build_word.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    probe_word, probe_bit = hash_to_position(key)
    probed = df.join(F.broadcast(bloom_filter), probe_word == F.col(word_col), "left")
    return probed.withColumn(
        flag_col, F.getbit(bits_col, probe_bit).eqNullSafe(1)
    ).drop(word_col, bits_col)
