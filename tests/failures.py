"""Test helpers for fault injection and simulated table cleanup."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from chartferry.sources.versions import FULL, StoredTable


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole job."""


@contextmanager
def stop_at(table: str) -> Iterator[None]:
    """Make every write to the named target table fail before it starts."""
    original_write = StoredTable._write

    def write_or_fail(self: StoredTable, *args):
        if self.folder.endswith(f"/tables/{table}"):
            raise SimulatedCrash(table)
        return original_write(self, *args)

    with patch.object(StoredTable, "_write", write_or_fail):
        yield


def prune_old_versions(table: StoredTable) -> None:
    """Simulate manual cleanup by deleting a test table's versions before its latest snapshot."""
    versions = table.versions()
    latest_snapshot = max(version for version in versions if version.kind == FULL)
    for version in versions[: versions.index(latest_snapshot)]:
        shutil.rmtree(version.path.removeprefix("file:"))
