"""Denormalize the source's address and locality tables into the target's inline address columns."""

from pyspark.sql import DataFrame

from chartferry.operators.columns import map_columns
from chartferry.operators.pruning import prune_to_keys
from chartferry.operators.skew import spread_join
from chartferry.sources.export import TableProvider

ADDRESS_COLUMNS = ("address1", "address2", "town", "county", "postcode")


def with_address(
    df: DataFrame, source: TableProvider, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace ``address_id`` with the address columns, left null where a lookup has no match."""
    return _join_address(df, source, "left", keys_like)


def require_address(df: DataFrame, source: TableProvider) -> DataFrame:
    """Like :func:`with_address`, but keep only rows that have an address and a locality."""
    return _join_address(df, source, "inner", None)


def _join_address(
    df: DataFrame, source: TableProvider, how: str, keys_like: DataFrame | None
) -> DataFrame:
    localities = map_columns(
        source["citystatezip"],
        citystatezip_id="id",
        town="city",
        county="state",
        postcode="zip",
    )
    pruned_addresses = prune_to_keys(
        source["address"], "address_id", df.select("address_id")
    )
    addresses = spread_join(pruned_addresses, localities, "citystatezip_id", how)
    address_lookup = addresses.select("address_id", *ADDRESS_COLUMNS)
    return spread_join(df, address_lookup, "address_id", how, keys_like).drop(
        "address_id"
    )
