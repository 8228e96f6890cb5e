"""Count overlapping time intervals without a self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.operators.numbering import running_total


def count_overlaps(
    df: DataFrame, key: str, group: str, start: str, end: str
) -> DataFrame:
    """Count the other intervals in the same group that overlap each interval.

    Returns ``key``, ``group`` and ``overlaps``. Intervals must have positive length, and adjacent
    intervals do not overlap. The count is the number of starts before an interval's end, minus the
    ends at or before its start, minus one for itself. A single sweep-line pass covers all groups,
    since preceding groups contribute equal numbers of starts and ends. Range partitions can split
    a group, so a skewed group is spread across many tasks.
    """
    endpoints = df.unpivot([key, group], [start, end], "edge", "at")
    events = endpoints.withColumn("opens", (F.col("edge") == start).cast("int")).drop(
        "edge"
    )
    running_counts = running_total(
        events, [group, "at", "opens", key], F.col("opens"), "starts"
    )
    end_count = F.col("position") - F.col("starts")
    contribution = F.when(F.col("opens") == 1, -end_count).otherwise(F.col("starts"))
    return running_counts.groupBy(key, group).agg(
        (F.sum(contribution) - 1).alias("overlaps")
    )
