"""Distributed sequential ids and running totals.

An unpartitioned window would send the whole table through one task. Instead, rows are
range-partitioned and sorted, each partition computes its values locally, and the totals of the
preceding partitions are added as an offset. Spark samples the range boundaries, so the partitions
are staged before counting to keep the numbering stable across reads.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartferry.operators.pruning import prune_to_max
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage

Order = Sequence[str | Column]

_RANGE = "_range"
_SERIAL = "_serial"
_FIRST = "_first"
_GROUP = "_group"


def max_id(df: DataFrame, key: str = "id") -> int:
    """Return the maximum id, or 0 if empty. For large tables, this mostly reads file footers."""
    return prune_to_max(df, key).agg(F.coalesce(F.max(key), F.lit(0))).collect()[0][0]


def max_ids(df: DataFrame, series_col: str, names: Sequence[str]) -> dict[str, int]:
    """Return the maximum id, or 0, for each named table in a union tagged by ``series_col``."""
    max_exprs = (
        F.max(F.when(F.col(series_col) == name, F.col("id"))) for name in names
    )
    return {
        name: value or 0 for name, value in zip(names, df.agg(*max_exprs).collect()[0])
    }


def assign_ids(
    df: DataFrame, order_by: Order, last_ids: Mapping[str, int]
) -> DataFrame:
    """Add a gap-free id column for each entry in ``last_ids`` (column name to last id in use).

    Rows are numbered in ascending order with nulls first. Rows that tie on ``order_by`` should
    be identical in every column; otherwise the assignment is nondeterministic.
    """
    partitioned = stage(_range_partition_and_sort(df, order_by))
    position, _ = _global_positions(partitioned, F.lit(""))
    ids = {name: position + last_id for name, last_id in last_ids.items()}
    return partitioned.withColumns(ids).drop(_RANGE, _SERIAL)


def assign_series_ids(
    df: DataFrame, series_col: str, order_by: Order, last_ids: Mapping[str, int]
) -> DataFrame:
    """Assign a sequential ``id`` to rows for several target tables in one pass.

    ``series_col`` names each row's target table, and ``last_ids`` maps each table to its last id.
    """
    partitioned = stage(_range_partition_and_sort(df, [series_col, *order_by]))
    position, series_offsets = _global_positions(partitioned, F.col(series_col))
    id_offsets = [
        F.when(F.col(series_col) == name, last_id - series_offsets.get(name, 0))
        for name, last_id in last_ids.items()
    ]
    return partitioned.withColumn("id", position + F.coalesce(*id_offsets)).drop(
        _RANGE, _SERIAL
    )


def number_in_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add the global row number as ``position`` and the per-group row number as ``output_col``.

    The per-group number is computed from the group's first position, so no group has to fit in a
    single task. Null keys form a group like any other.
    """
    numbered = assign_ids(df, [*keys, *order_by], {"position": 0})
    # Use a struct as a null-safe join key: structs with null fields still compare equal.
    keyed = numbered.withColumn(_GROUP, F.struct(*keys))
    group_starts = keyed.groupBy(_GROUP).agg(F.min("position").alias(_FIRST))
    row_number = F.col("position") - F.col(_FIRST) + 1
    return (
        spread_join(keyed, group_starts, _GROUP)
        .withColumn(output_col, row_number)
        .drop(_GROUP, _FIRST)
    )


def flag_first(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to 1 for the row with the lowest ``order_by`` in each group, else 0."""
    group_mins = df.groupBy(*keys).agg(
        F.min(order_by).alias(order_by), F.lit(1).alias(_FIRST)
    )
    # Including the ordering column in the join key spreads a skewed group across tasks.
    flagged = df.join(group_mins, [*keys, order_by], "left")
    return flagged.withColumn(output_col, F.coalesce(_FIRST, F.lit(0))).drop(_FIRST)


def running_total(
    df: DataFrame, order_by: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add the running sum of integer ``amount`` as ``output_col`` and each row's ``position``."""
    partition_window = Window.partitionBy(_RANGE).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partitioned = stage(
        df.repartitionByRange(*order_by)
        .withColumn(_RANGE, F.spark_partition_id())
        .withColumns(
            {
                output_col: F.sum(amount).over(running_window),
                "position": F.row_number().over(partition_window),
            }
        )
    )
    totals = partitioned.groupBy(_RANGE).agg(
        F.sum(amount).alias(output_col), F.count("*").alias("position")
    )
    totals = sorted(totals.collect())
    global_cols = {}
    for measure in (output_col, "position"):
        prefix_sums = accumulate((row[measure] for row in totals), initial=0)
        offsets = {row[_RANGE]: offset for row, offset in zip(totals, prefix_sums)}
        global_cols[measure] = F.col(measure) + _lookup_by_partition(offsets)
    return partitioned.withColumns(global_cols).drop(_RANGE)


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    # Break ties by input partition id so that many identical rows can span several partitions.
    tagged = df.withColumn(_RANGE, F.spark_partition_id())
    sorted_df = tagged.repartitionByRange(*order_by, _RANGE).sortWithinPartitions(
        *order_by
    )
    return sorted_df.withColumns(
        {_RANGE: F.spark_partition_id(), _SERIAL: F.monotonically_increasing_id()}
    )


def _global_positions(
    partitioned: DataFrame, series: Column
) -> tuple[Column, dict[str, int]]:
    """Return the 1-based global row number and the number of rows preceding each series.

    Collects only one row per partition and series to the driver, regardless of table size.
    """
    partition_stats = partitioned.groupBy(_RANGE, series.alias("series")).agg(
        F.min(_SERIAL).alias("first_serial"), F.count("*").alias("rows")
    )
    partition_offsets = {}
    series_offsets = {}
    row_count = 0
    for stats in sorted(
        partition_stats.collect(), key=lambda stats: stats.first_serial
    ):
        partition_offsets[stats[_RANGE]] = row_count + 1 - stats.first_serial
        series_offsets.setdefault(stats.series, row_count)
        row_count += stats.rows
    return F.col(_SERIAL) + _lookup_by_partition(partition_offsets), series_offsets


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    literals = ", ".join(
        f"{values.get(i, 0)}L" for i in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({literals})[{_RANGE}]")
