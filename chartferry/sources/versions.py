"""Versioned tables, stored as one directory per write.

Files cannot be updated in place, and overwriting them would lose the table if the job failed
partway. Each write therefore goes to the next numbered directory and is committed once Spark writes
its ``_SUCCESS`` marker. Only one process may write to a table at a time.
"""

import re
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartferry.operators.columns import ensure_columns, missing_columns
from chartferry.sources import storage
from chartferry.sources.layout import PARTITION_COLUMN, Layout

FULL, ADDED, PATCHED = "full", "added", "patched"
_KEPT = "_KEPT"
# Matches a data file's path suffix: version directory, optional partition directory and file name.
_FILE_PATTERN = r"[0-9]{6,}-[^/=]+/(?:[^/]+=[^/]+/)?[^/]+$"

Schema = StructType | str | None


class Version(NamedTuple):
    """A committed write, stored in a directory named ``<number>-<kind>[-<label>]``."""

    number: int
    kind: str
    label: str
    path: str


def list_committed_versions(
    spark: SparkSession, folder: str, label: str | None = None
) -> list[Version]:
    """List the committed versions in ``folder``, oldest first, optionally filtered by ``label``."""
    markers = storage.glob(spark, f"{folder}/[0-9]*{label or ''}/_SUCCESS")
    versions = (_parse_version(marker.removesuffix("/_SUCCESS")) for marker in markers)
    return sorted(version for version in versions if label in (None, version.label))


def write_version(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    kind: str = FULL,
    label: str = "",
) -> Version:
    """Save ``writer``'s output as the next version, skipping numbers used by failed writes."""
    return _save_version(writer, _get_next_version_path(spark, folder, kind, label))


def file_name() -> Column:
    """Return each row's data file path, in the format used by :meth:`StoredTable.files`."""
    return F.regexp_extract("_metadata.file_path", _FILE_PATTERN, 0)


def _get_next_version_path(
    spark: SparkSession, folder: str, kind: str, label: str
) -> str:
    numbers = [
        _parse_version(path).number for path in storage.glob(spark, f"{folder}/[0-9]*")
    ]
    return f"{folder}/{max(numbers, default=0) + 1:06d}-{kind}-{label}".removesuffix(
        "-"
    )


def _save_version(writer: DataFrameWriter, path: str) -> Version:
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return _parse_version(path)


def _parse_version(path: str) -> Version:
    number, _, suffix = path.rsplit("/", 1)[1].partition("-")
    kind, _, label = suffix.partition("-")
    return Version(int(number), kind, label, path)


class StoredTable:
    """A Parquet table made of its latest ``full`` or ``patched`` version and later ``added`` ones.

    A patched version rewrites only some files and lists the retained ones in ``_KEPT``. Directories
    written through this object are tracked in ``created_paths``; nothing outside them is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout = Layout(),
        created_paths: set[str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self._made = set() if created_paths is None else created_paths

    def versions(self) -> list[Version]:
        return list_committed_versions(self.spark, self.folder)

    def has(self, label: str) -> bool:
        """Return whether a version with this label is committed, so that a retry can skip it."""
        return bool(list_committed_versions(self.spark, self.folder, label))

    def labelled(self, label: str) -> DataFrame:
        """Read the rows committed with this label."""
        return self._read(
            v.path for v in list_committed_versions(self.spark, self.folder, label)
        )

    def read(self, schema: Schema = None, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version number ``before``."""
        versions = [v for v in self.versions() if before is None or v.number < before]
        base_number = _get_base_version_number(versions)
        active_versions = [
            version for version in versions if version.number >= base_number
        ]
        paths = [version.path for version in active_versions]
        if active_versions and active_versions[0].kind == PATCHED:
            retained_files = storage.read_text(
                self.spark, f"{paths[0]}/{_KEPT}"
            ).split()
            paths += [f"{self.folder}/{file}" for file in retained_files]
        return self._read(paths, schema)

    def files(self) -> set[str]:
        """Return the current snapshot's data files, relative to the table directory."""
        return _get_input_files(self.read(StructType()))

    def read_files(self, files: Collection[str], schema: Schema = None) -> DataFrame:
        """Read a subset of the data files returned by :meth:`files`."""
        if not files:
            return self.read(schema).limit(0)
        return self._read((f"{self.folder}/{file}" for file in files), schema)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._write(df, ADDED, label, ())

    def replace(
        self, df: DataFrame, label: str = "", kept: Collection[str] = ()
    ) -> DataFrame:
        """Replace the table with ``df`` plus the ``kept`` files, and return the written rows."""
        return self._write(df, PATCHED if kept else FULL, label, kept)

    def ensure_columns(self, column_types: dict[str, str]) -> list[str]:
        """Add missing columns as nullable and return their names. Matching is case-insensitive."""
        df = self.read()
        missing = missing_columns(df.columns, column_types)
        if missing:
            self.replace(ensure_columns(df, missing))
        return list(missing)

    def remove_superseded(self) -> list[str]:
        """Delete superseded data written by this run, including the output of failed writes.

        Returns the superseded paths written by other runs, which are safe to delete manually.
        DataFrames read before the latest write are no longer valid afterwards.
        """
        base_number = _get_base_version_number(self.versions())
        skipped_paths = []
        version_paths = storage.glob(self.spark, f"{self.folder}/[0-9]*")
        old_dirs = [
            path.rsplit("/", 1)[1]
            for path in version_paths
            if _parse_version(path).number < base_number
        ]
        active_files = self.files() if old_dirs else set()
        active_dirs = {file.partition("/")[0] for file in active_files}
        for dir_name in old_dirs:
            folder, unreferenced = f"{self.folder}/{dir_name}", {dir_name}
            if dir_name in active_dirs:
                unreferenced = (
                    _get_input_files(self._read([folder], StructType())) - active_files
                )
            paths = [
                f"{self.folder}/{relative_path}"
                for relative_path in sorted(unreferenced)
            ]
            if folder in self._made:
                storage.remove(self.spark, paths)
            else:
                skipped_paths += paths
        return skipped_paths

    def _read(self, paths: Iterable[str], schema: Schema = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _write(
        self, df: DataFrame, kind: str, label: str, kept: Collection[str]
    ) -> DataFrame:
        path = _get_next_version_path(self.spark, self.folder, kind, label)
        writer = self.layout.writer(df)
        self._made.add(path)
        if kept:
            storage.write_text(self.spark, f"{path}/{_KEPT}", "\n".join(sorted(kept)))
            writer = writer.mode("append")
        return self._read(
            [_save_version(writer, path).path], df.drop(PARTITION_COLUMN).schema
        )


def _get_base_version_number(versions: list[Version]) -> int:
    return max(
        (version.number for version in versions if version.kind != ADDED), default=0
    )


def _get_input_files(df: DataFrame) -> set[str]:
    return {re.search(_FILE_PATTERN, path)[0] for path in df.inputFiles()}
