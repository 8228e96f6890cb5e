"""Salted joins for skewed join keys.

A walk-in chart, a catch-all referrer or a blank scan would send all its rows to one task. Adaptive
query execution (AQE) splits a skewed partition only if neither side of the join is an aggregate,
and never on the nullable side of an outer join, which rules out most migration joins. These joins
detect hot keys by sampling and salt only those, in proportion to their row counts. Sampling
affects only partitioning, never the join result.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartferry.operators.columns import as_list, quoted
from chartferry.session import fits_broadcast, get_input_bytes, input_fits_broadcast

SALTS_PER_PARTITION = 8
SAMPLE_BYTES = 16 << 20
MIN_SAMPLE_FRACTION = 1e-4
MIN_SAMPLED_ROWS = 20
_SALT = "_salt_of_hot_key"
_OTHER_SALT = "_salt_of_other_side"
_COPIES = "_copies_of_hot_row"


def find_hot_values(df: DataFrame, value: Column) -> list:
    """Return the non-null values that would each fill at least half an average shuffle partition.

    The number of values returned is at most twice the number of partitions.
    """
    return list(_hot_value_frequencies(df, value))


def spread_join(
    facts: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return ``facts.join(other, on, how)``, salting the hot keys of ``facts`` to avoid skew.

    ``how`` is inner, left, left_semi or left_anti. If ``facts`` is expensive to compute, pass the
    table that its keys come from as ``keys_like`` to sample that instead.
    """
    keys = as_list(on)
    fact_keys = (facts if keys_like is None else keys_like).select(*keys)
    if _is_small(fact_keys) or fits_broadcast(other):
        return facts.join(other, keys, how)
    num_salts = _salt_count(fact_keys, _hash_join_keys(facts, keys))
    if num_salts is None:
        return facts.join(other, keys, how)
    salted_facts = facts.withColumn(_SALT, _salt(facts, keys, num_salts))
    return salted_facts.join(_replicate(other, num_salts), [*keys, _SALT], how).drop(
        _SALT
    )


def salted_many_to_many_join(
    facts: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    keys_like: DataFrame | None = None,
    other_keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner :func:`spread_join` where both sides may have hot keys.

    Each side is salted and then replicated across the other side's salts, so every matching pair
    joins on exactly one salt combination. ``other_keys_like`` is sampled in place of ``other``.
    """
    keys = as_list(on)
    key_hash = _hash_join_keys(facts, keys)
    fact_keys = (facts if keys_like is None else keys_like).select(*keys)
    other_keys = (other if other_keys_like is None else other_keys_like).select(*keys)
    num_other_salts = (
        None
        if _is_small(fact_keys) or _is_small(other_keys)
        else _salt_count(other_keys, key_hash)
    )
    if num_other_salts is None:
        return spread_join(facts, other, keys, "inner", keys_like)
    if (num_fact_salts := _salt_count(fact_keys, key_hash)) is None:
        num_fact_salts = F.lit(1)
    # Null keys never match, and would be replicated needlessly if they are frequent.
    facts = facts.dropna(subset=keys)
    other = other.dropna(subset=keys)
    salted_facts = _replicate(
        facts.withColumn(_SALT, _salt(facts, keys, num_fact_salts)),
        num_other_salts,
        _OTHER_SALT,
    )
    salted_other = _replicate(
        other.withColumn(_OTHER_SALT, _salt(other, keys, num_other_salts)),
        num_fact_salts,
    )
    return salted_facts.join(salted_other, [*keys, _SALT, _OTHER_SALT]).drop(
        _SALT, _OTHER_SALT
    )


def expand_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Perform a one-to-many left join, salting the parent keys that have many children.

    Duplicate children of a hot key are shuffled as counts, split evenly across the salts.
    """
    num_salts = None if _is_small(children) else _salt_count(children, F.col(on))
    if num_salts is None:
        return parents.join(children, on, "left")
    is_hot = num_salts > 1
    hot_counts = (
        children.filter(is_hot)
        .groupBy(children.columns)
        .agg(F.count("*").alias(_COPIES))
    )
    salt_offsets = F.explode(
        F.sequence(F.lit(0), F.least(F.col(_COPIES), num_salts) - 1)
    )
    first_salt = F.pmod(F.xxhash64(*children.columns), num_salts)
    hot_children = hot_counts.withColumn(_SALT, salt_offsets).withColumns(
        {
            _COPIES: F.ceil((F.col(_COPIES) - F.col(_SALT)) / num_salts),
            _SALT: ((first_salt + F.col(_SALT)) % num_salts).cast("int"),
        }
    )
    other_children = children.filter(~is_hot).withColumns(
        {_COPIES: F.lit(1), _SALT: F.lit(0)}
    )
    joined = _replicate(parents, num_salts).join(
        hot_children.unionByName(other_children), [on, _SALT], "left"
    )
    # A hot parent is known to have children, so drop its unmatched replicas.
    copies = F.coalesce(_COPIES, (~is_hot).cast("long")).cast("int")
    exploded = joined.withColumn(_COPIES, F.explode(F.array_repeat(F.lit(0), copies)))
    return exploded.drop(_SALT, _COPIES)


def _is_small(df: DataFrame) -> bool:
    # Spark estimates a join's size as the product of its sides, so check input file sizes first.
    return input_fits_broadcast(df) or fits_broadcast(df)


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hash_join_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` after casting to their types in ``df``, so both join sides hash identically."""
    return F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))


def _hot_value_frequencies(df: DataFrame, value: Column) -> dict:
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / (get_input_bytes(df) or 1))
    )
    sample = df.select(value.alias("value")).dropna().sample(fraction, seed=0)
    # The rollup's grand total has a null value and sorts first.
    counts = sample.rollup("value").agg(F.count("*").alias("rows"))
    max_hot_values = 2 * _num_shuffle_partitions(df)
    top_counts = (
        counts.orderBy(F.desc("rows"), "value").limit(max_hot_values + 1).collect()
    )
    total = top_counts[0].rows if top_counts else 0
    threshold = max(MIN_SAMPLED_ROWS, total / max_hot_values)
    return {
        row.value: row.rows / total for row in top_counts[1:] if row.rows >= threshold
    }


def _salt_count(df: DataFrame, value: Column) -> Column | None:
    """Return an expression for the number of salts per ``value``, or None if no value is hot.

    Counts are proportional to frequency, so their sum does not grow with the number of hot values.
    Rounding them to powers of two keeps the expression short.
    """
    values_by_count = defaultdict(list)
    total_salts = SALTS_PER_PARTITION * _num_shuffle_partitions(df)
    for hot_value, frequency in _hot_value_frequencies(df, value).items():
        values_by_count[2 ** math.ceil(math.log2(frequency * total_salts))].append(
            hot_value
        )
    count_exprs = [
        F.when(value.isin(values), count) for count, values in values_by_count.items()
    ]
    return F.coalesce(*count_exprs, F.lit(1)) if count_exprs else None


def _salt(df: DataFrame, keys: Sequence[str], num_salts: Column) -> Column:
    """Derive a salt from the partition id plus ``id`` or the first two non-key integer columns.

    Hashing only narrow columns preserves column pruning, but a single one may just mirror the join
    key. The partition id distinguishes duplicate rows. None of these inputs depends on row order,
    so salts are deterministic across task retries.
    """
    integer_columns = [
        f.name for f in df.schema if isinstance(f.dataType, IntegralType)
    ]
    non_key_columns = [name for name in integer_columns if name not in keys]
    hash_columns = ["id"] if "id" in non_key_columns else non_key_columns[:2]
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *map(quoted, hash_columns)), num_salts
    ).cast("int")


def _replicate(df: DataFrame, num_salts: Column, salt_column: str = _SALT) -> DataFrame:
    return df.withColumn(salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1)))
