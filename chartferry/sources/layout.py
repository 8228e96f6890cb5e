"""File layout and partitioning of stored tables, so that lookups and updates touch few files."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from chartferry.operators.columns import quoted

ROWS_PER_FILE = 2_000_000
# If present, this column partitions the output into subdirectories. It is not stored in the files.
PARTITION_COLUMN = "part_of_table"
MONTHS_APART = 2
_DAY_COLUMN = "_day"


@dataclass(frozen=True)
class Layout:
    """Files of at most ``rows_per_file`` rows, each sorted by ``key`` with a Bloom filter on it.

    Key lookups can then skip files without matching keys, and most pages in the remaining files.
    """

    key: str | None = None
    rows_per_file: int = ROWS_PER_FILE

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_cols = [PARTITION_COLUMN] if PARTITION_COLUMN in rows.columns else []
        options = {"maxRecordsPerFile": self.rows_per_file}
        if self.key:
            rows = rows.sortWithinPartitions(*partition_cols, quoted(self.key))
            # Parquet keeps the smallest of ten candidate filters (8 KB to 4 MB) that meets the FPP.
            options |= {
                f"parquet.bloom.filter.enabled#{self.key}": True,
                f"parquet.bloom.filter.fpp#{self.key}": 0.001,
                f"parquet.bloom.filter.candidates.number#{self.key}": 10,
                "parquet.bloom.filter.adaptive.enabled": True,
                "parquet.bloom.filter.max.bytes": 4 << 20,
            }
        return (
            rows.write.format("parquet").options(**options).partitionBy(partition_cols)
        )


def by_due_date(rows: DataFrame, day: str, today: date) -> DataFrame:
    """Partition rows whose ``day`` is today or later separately, since only they change over time.

    The current and next month each get a partition, and all later months share a third. Only these
    rows are shuffled, which clusters each day into a few files. Past and undated rows go to the
    ``past`` partition without a shuffle.
    """
    dated_df = rows.withColumn(_DAY_COLUMN, F.col(day).try_cast("date"))
    start_date = F.lit(today.isoformat()).cast("date")
    is_upcoming = F.coalesce(F.col(_DAY_COLUMN) >= start_date, F.lit(False))
    month = (
        F.least(F.col(_DAY_COLUMN), F.add_months(start_date, MONTHS_APART))
        .cast("string")
        .substr(1, 7)
    )
    upcoming_df = (
        dated_df.filter(is_upcoming)
        .hint("rebalance", _DAY_COLUMN)
        .withColumn(PARTITION_COLUMN, month)
    )
    return (
        dated_df.filter(~is_upcoming)
        .withColumn(PARTITION_COLUMN, F.lit("past"))
        .union(upcoming_df)
        .drop(_DAY_COLUMN)
    )
