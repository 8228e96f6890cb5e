"""Column expressions for target row lineage and edit detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_unedited() -> Column:
    """Check whether the row's audit timestamps are equal. A null timestamp counts as an edit."""
    return F.coalesce(F.col("created_at") == F.col("updated_at"), F.lit(False))


def source_key(lineage: Column) -> Column:
    """Parse a lineage value as an integer source key.

    Some tables store lineage as a string. Only the canonical decimal form is accepted, so
    ``007`` and ``7.0`` return null.
    """
    key = lineage.try_cast("bigint")
    return F.when(key.cast("string") == lineage.cast("string"), key)
