"""Lookup joins, foreign key remapping and anti-joins for finding new rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.functions.text import name_key
from chartferry.operators.columns import as_list
from chartferry.operators.pruning import prune_to_keys
from chartferry.operators.skew import salted_many_to_many_join, spread_join

_KEY = "_key"


def lookup_id(
    df: DataFrame,
    value: Column,
    lookup_table: DataFrame,
    into: str,
    default: int | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add column ``into`` with the ``id`` of the lookup row whose ``name`` equals ``value``.

    The match is exact and null-safe. Duplicate names produce one row per match, and unmatched
    rows get ``default``.
    """
    # Wrap the join key in an array for null safety: arrays containing null compare equal.
    lookup = lookup_table.select(F.array("name").alias(_KEY), F.col("id").alias(into))
    keyed = df.withColumn(_KEY, F.array(value))
    sample_source = (
        keyed if keys_like is None else keys_like.withColumn(_KEY, F.array(value))
    )
    joined = spread_join(keyed, lookup, _KEY, "left", sample_source).drop(_KEY)
    return joined.withColumn(into, F.coalesce(into, F.lit(default)))


def build_crosswalk(table: DataFrame, lineage_col: str, *extra_cols: str) -> DataFrame:
    """Return ``src_key``, ``target_id`` and any ``extra_cols`` for every migrated row."""
    keys = F.col(lineage_col).alias("src_key"), F.col("id").alias("target_id")
    return table.filter(F.col(lineage_col).isNotNull()).select(*keys, *extra_cols)


def remap_required(
    df: DataFrame,
    key: str,
    crosswalk: DataFrame,
    into: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace source column ``key`` with its target id from ``crosswalk``, named ``into``.

    Rows with unmigrated keys are dropped; a key migrated more than once gives one row per match.
    """
    joined = salted_many_to_many_join(
        df, crosswalk.withColumnRenamed("src_key", key), key, keys_like
    )
    return joined.drop(key).withColumnRenamed("target_id", into)


def remap_unique(
    df: DataFrame,
    key: str,
    crosswalk: DataFrame,
    into: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Remap keys like :func:`remap_required`, but return exactly one row per input row.

    Unmigrated keys map to null, and keys migrated more than once map to their highest target id.
    """
    latest = crosswalk.groupBy("src_key").agg(F.max("target_id").alias("target_id"))
    joined = spread_join(
        df, latest.withColumnRenamed("src_key", key), key, "left", keys_like
    )
    return joined.drop(key).withColumnRenamed("target_id", into)


def filter_new_rows(
    df: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose single or composite key is not yet in ``table``.

    For a small batch, the scan is pruned to the parts of the table that may contain its keys.
    """
    keys = as_list(on)
    existing_keys = prune_to_keys(table.select(*keys), keys[0], df.select(keys[0]))
    return df.join(existing_keys.distinct(), keys, "left_anti")


def filter_new_names(df: DataFrame, table: DataFrame) -> DataFrame:
    """Return the rows whose ``name`` is not in ``table``, ignoring case and surrounding spaces."""
    existing_names = table.select(name_key(F.col("name")).alias(_KEY))
    return df.join(
        existing_names, name_key(F.col("name")).eqNullSafe(F.col(_KEY)), "left_anti"
    )


def join_via_bridge(bridge: DataFrame, referenced: DataFrame, on: str) -> DataFrame:
    """Join a bridge table to the rows it references, deduplicating both first to limit fan-out."""
    return salted_many_to_many_join(
        bridge.distinct(), referenced.distinct(), on, bridge, referenced
    )


def unpivot_roles(
    df: DataFrame, roles: Mapping[str, str], role_col: str, key_col: str
) -> DataFrame:
    """Unpivot foreign key columns that reference the same table, so one join resolves them all.

    ``roles`` maps each role name to its column. Null keys produce no row.
    """
    id_cols = [name for name in df.columns if name not in roles.values()]
    value_cols = [F.col(name).alias(role) for role, name in roles.items()]
    return df.unpivot(id_cols, value_cols, role_col, key_col).filter(
        F.col(key_col).isNotNull()
    )
