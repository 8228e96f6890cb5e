"""Look up a batch of keys in a large table without a full scan or shuffle.

A plain join scans the whole table. These helpers first turn the keys into a predicate that Spark
pushes down to the Parquet reader, which skips data using min/max statistics and Bloom filters.
"""

from collections.abc import Callable
from os.path import commonprefix
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from chartferry.operators.bloom import apply_bloom_filter
from chartferry.operators.columns import sql_literal, quoted
from chartferry.operators.skew import spread_join
from chartferry.session import get_input_bytes, input_fits_broadcast

# Maximum number of batch keys to collect to the driver or broadcast.
MAX_LISTED_KEYS = 100_000
MAX_RANGES = 64
# Minimum table-to-batch size ratio at which pruning is worth the extra scan of the batch.
SIZE_RATIO = 32
# These settings let Spark compute a simple MAX from Parquet footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

Key = int | str


def with_keys(
    table: DataFrame, column: str, keys: DataFrame, max_listed: int = MAX_LISTED_KEYS
) -> DataFrame:
    """Return exactly the rows of ``table`` whose ``column`` is in the single-column ``keys``.

    Up to ``max_listed`` distinct keys are turned into a few range predicates and broadcast, so the
    table is not shuffled. Above that limit, the min and max key prune the scan, and a Bloom filter
    drops nearly all non-matching rows before the exact join.
    """
    distinct_keys = keys.toDF("key").dropna().distinct()

    def semi_join(
        df: DataFrame, keys_df: DataFrame, join_fn: Callable = DataFrame.join
    ) -> DataFrame:
        matched = join_fn(df, keys_df.toDF(column), column, "left_semi")
        return matched.select(*map(quoted, table.columns))

    key_types = (
        distinct_keys.schema["key"].dataType,
        table.select(quoted(column)).schema[0].dataType,
    )
    if not any(
        all(isinstance(dtype, base) for dtype in key_types)
        for base in (IntegralType, StringType)
    ):
        return semi_join(table, distinct_keys, spread_join)
    collected_keys = sorted(
        distinct_keys.limit(max_listed + 1).toArrow()["key"].to_pylist()
    )
    if len(collected_keys) > max_listed:
        *bounds, count = distinct_keys.agg(
            F.min("key"), F.max("key"), F.count("*")
        ).first()
        candidates = apply_bloom_filter(
            table.filter(_range_predicate(column, [bounds])),
            column,
            distinct_keys,
            count,
        )
        return semi_join(candidates, distinct_keys, spread_join)
    pruned = table.filter(_range_predicate(column, covering_ranges(collected_keys)))
    return (
        pruned
        if len(collected_keys) <= MAX_RANGES
        else semi_join(pruned, F.broadcast(distinct_keys))
    )


def prune_to_keys(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Apply :func:`with_keys` if ``table`` is much larger than ``keys``, else return it unchanged.

    A ``keys`` DataFrame of unknown size is treated as small.
    """
    batch_bytes = get_input_bytes(keys) or 0
    table_bytes = get_input_bytes(table)
    return (
        with_keys(table, column, keys)
        if table_bytes and batch_bytes * SIZE_RATIO <= table_bytes
        else table
    )


def prune_to_max(table: DataFrame, column: str) -> DataFrame:
    """Return a subset of ``table`` that contains the maximum of its integer ``column``.

    For a large table, tasks read the max from the Parquet footers, and only pages that can contain
    it are scanned. That value is only a hint: if a footer has no statistics or no row reaches it
    (e.g. when ``table`` covers only part of its files), the whole table is returned.
    """
    footer_max = (
        None if input_fits_broadcast(table) else _read_footer_max(table, column)
    )
    if footer_max is None:
        return table
    pruned = table.filter(F.col(quoted(column)) >= footer_max)
    return table if pruned.isEmpty() else pruned


def covering_ranges(
    keys: list[Key], max_ranges: int = MAX_RANGES
) -> list[tuple[Key, Key]]:
    """Cover sorted ``keys`` with up to ``max_ranges`` closed ranges, split at the widest gaps."""
    if not keys:
        return []
    gap_indices = sorted(
        range(1, len(keys)),
        key=lambda i: _key_distance(keys[i - 1], keys[i]),
        reverse=True,
    )
    splits = sorted(gap_indices[: max_ranges - 1])
    return [
        (keys[start], keys[end - 1])
        for start, end in zip([0, *splits], [*splits, len(keys)])
    ]


def _read_footer_max(table: DataFrame, column: str) -> int | None:
    paths = [unquote(path) for path in table.inputFiles() if path.endswith(".parquet")]
    if not paths:
        return None
    session = table.sparkSession.newSession()
    for name, value in _AGGREGATE_PUSHDOWN_CONF.items():
        session.conf.set(name, value)
    try:
        parquet_df = session.read.schema(f"{quoted(column)} bigint").parquet(*paths)
        return parquet_df.agg(F.max(quoted(column))).first()[0]
    except (Py4JJavaError, PySparkException):
        # Spark fails on a footer without statistics. Other errors will resurface in the full scan.
        return None


def _key_distance(low: Key, high: Key) -> int:
    """Return the distance between keys. For strings, a shorter common prefix is further apart."""
    return high - low if isinstance(low, int) else -len(commonprefix([low, high]))


def _range_predicate(column: str, ranges: list[tuple[Key, Key]]) -> str:
    # Use = for single-value ranges, since Bloom filters only support equality predicates.
    conditions = (
        (
            f"= {sql_literal(low)}"
            if low == high
            else f"BETWEEN {sql_literal(low)} AND {sql_literal(high)}"
        )
        for low, high in ranges
    )
    return (
        " OR ".join(f"{quoted(column)} {condition}" for condition in conditions)
        or "false"
    )
