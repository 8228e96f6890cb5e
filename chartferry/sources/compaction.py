"""Compact a stored table's small files into fewer files with non-overlapping key ranges."""

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import functions as F

from chartferry.operators.columns import quoted
from chartferry.sources.versions import Schema, StoredTable, file_name

# Range boundaries are sampled, so aim below the limit. An oversized partition writes a second file.
MIN_FILL_RATIO = 0.75


class FileRange(NamedTuple):
    """A file's row count and min/max keys. Both bounds are None if it has no non-null keys."""

    name: str
    rows: int
    low: int | str | None
    high: int | str | None


def compact(table: StoredTable, schema: Schema = None) -> None:
    """Atomically rewrite the files of ``table`` that need compaction.

    A table is compact if no file exceeds the layout's row limit, it has at most one file per
    ``limit / 2`` rows, and no key ranges overlap. In that case this only reads the key column.
    """
    key = quoted(table.layout.key)
    limit = table.layout.rows_per_file
    file_stats = (
        table.read(schema)
        .groupBy(file_name())
        .agg(F.count("*"), F.min(key), F.max(key))
    )
    files = [FileRange(*row) for row in file_stats.collect()]
    file_names = table.files()
    file_count_ok = len(file_names) <= max(
        math.ceil(2 * sum(file.rows for file in files) / limit), 1
    )
    if (
        file_count_ok
        and all(file.rows <= limit for file in files)
        and not _find_overlapping_files(files)
    ):
        return
    retained_files = select_files_to_keep(files, limit)
    row_count = sum(file.rows for file in files if file.name not in retained_files)
    num_partitions = (
        1 if row_count <= limit else math.ceil(row_count / (MIN_FILL_RATIO * limit))
    )
    df = table.read_files(file_names - retained_files, schema)
    # The second range column splits skewed keys and null keys across partitions.
    table.replace(
        df.repartitionByRange(num_partitions, key, quoted(df.columns[0])),
        kept=retained_files,
    )


def select_files_to_keep(files: list[FileRange], limit: int) -> set[str]:
    """Return the names of well-sized files outside the contiguous key range to be rewritten.

    When batches arrive with increasing keys, this leaves most of a large table untouched.
    """
    sorted_files = _sort_by_key(files)
    overlapping = _find_overlapping_files(files)
    candidates = {
        file.name for file in files if limit / 2 <= file.rows <= limit
    } - overlapping
    rewrite_indices = [
        i for i, file in enumerate(sorted_files) if file.name not in candidates
    ]
    rewrite_range = (
        sorted_files[rewrite_indices[0] : rewrite_indices[-1]]
        if rewrite_indices
        else []
    )
    return candidates - {file.name for file in rewrite_range}


def _sort_by_key(files: list[FileRange]) -> list[FileRange]:
    return sorted(
        (f for f in files if f.low is not None), key=lambda file: (file.low, file.high)
    )


def _find_overlapping_files(files: list[FileRange]) -> set[str]:
    sorted_files = _sort_by_key(files)
    running_max_keys = accumulate((file.high for file in sorted_files), max)
    return {
        file.name
        for max_key, previous, current in zip(
            running_max_keys, sorted_files, sorted_files[1:]
        )
        if max_key > current.low
        for file in (previous, current)
    }
