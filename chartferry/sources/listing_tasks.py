"""Task-level logic for distributed directory listing.

No task holds a full directory listing in memory, and expensive calls are capped by a per-task
budget. Remaining work is returned to Spark as rows to be redistributed:

- A mounted directory streams its file names, but each size requires a separate ``stat`` call, so
  the names are returned and the size lookups are spread across tasks.
- Object stores and HDFS return names and sizes in sorted pages from any start key, so the rest of
  a large directory is split into key ranges that are listed in parallel.
- Stores without a client in :mod:`store_clients` are listed one directory at a time.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

from pyarrow import fs

from chartferry.sources.file_tasks import Folder

MAX_RANGES = 512

# Takes a directory's full path and a start key, and returns the sorted (name, size) pairs after
# that key. Subdirectories have no size and their names may end in a slash. If names are not sorted
# by code point, the callable exposes its sort key function as ``order``.
SortedNames = Callable[[str, str], Iterable[tuple[str, int | None]]]


class Entry(NamedTuple):
    """A file (``size`` may be unresolved) or the key range ``(after, until]`` of a directory."""

    path: str
    size: int | None = None
    after: str | None = None
    until: str | None = None

    @property
    def is_file(self) -> bool:
        return self.after is None


def walk(
    root: Folder,
    *row: object,
    budget: int,
    names: SortedNames | None = None,
    descend: bool = True,
) -> Iterator[Entry]:
    """Recursively list the :class:`Entry` in ``row`` until ``budget`` entries have been visited.

    Yields files with their sizes, plus entries for the remaining work. If ``descend`` is false,
    the starting directory's entries are yielded without further processing.
    """
    start = Entry(*row)
    if start.is_file:
        yield from _resolve_file_size(root, start)
        return
    pending, visited_count = [start], 0
    while pending and visited_count <= budget:
        for entry in _entries(root, pending.pop(), budget, names):
            visited_count += 1
            if visited_count > budget or not descend:
                yield entry
            elif entry.is_file:
                yield from _resolve_file_size(root, entry)
            else:
                pending.append(entry)
    yield from pending


def split_remaining_range(
    listed_names: list[str], until: str | None, order: Callable = str
) -> Iterator[tuple[str, str | None]]:
    """Split the key space after ``listed_names``, up to ``until``, into contiguous ranges.

    Each split point is a prefix of the last name plus one character, assuming that later names use
    the same characters. A poor estimate only results in empty ranges or a range that is re-split.
    """
    last_name = listed_names[-1]
    prefix_len = len(os.path.commonprefix(listed_names))
    alphabet = {char for name in listed_names for char in name[prefix_len:]}
    candidates = (
        last_name[:depth] + char for depth in range(prefix_len + 1) for char in alphabet
    )
    remaining = sorted(
        (key for key in candidates if order(key) > order(last_name)), key=order
    )
    split_points = [
        key for key in remaining if until is None or order(key) < order(until)
    ]
    return pairwise(
        [last_name, *split_points[:: len(split_points) // MAX_RANGES + 1], until]
    )


def _entries(
    root: Folder, folder: Entry, budget: int, names: SortedNames | None
) -> Iterator[Entry]:
    full_path = f"{root.base}/{folder.path}".rstrip("/")
    if names is None:
        yield from (
            _make_child_entry(folder, *child)
            for child in _list_unsorted_names(root, full_path)
        )
        return
    listed_names = []
    order = getattr(names, "order", str)
    for name, size in names(full_path, folder.after):
        if folder.until is not None and order(name) > order(folder.until):
            return
        if len(listed_names) > budget:
            ranges = split_remaining_range(listed_names, folder.until, order)
            yield from (Entry(folder.path, None, *bounds) for bounds in ranges)
            return
        # Skip the start key, which a store may repeat, and the directory marker, listed as "".
        if order(name) > order(folder.after):
            listed_names.append(name)
            yield _make_child_entry(
                folder, name.removesuffix("/") + "/" if size is None else name, size
            )


def _list_unsorted_names(
    root: Folder, full_path: str
) -> Iterator[tuple[str, int | None]]:
    if not root.is_mounted:
        for info in root.store.get_file_info(fs.FileSelector(full_path)):
            yield (
                (info.base_name, info.size)
                if info.is_file
                else (f"{info.base_name}/", None)
            )
        return
    with os.scandir(full_path) as listing:
        for entry in listing:
            if entry.is_dir(follow_symlinks=False):
                yield f"{entry.name}/", None
            elif entry.is_file():
                yield entry.name, None


def _make_child_entry(folder: Entry, name: str, size: int | None) -> Entry:
    path = f"{folder.path}/{name}" if folder.path else name
    if name == "/":
        raise ValueError(
            f"{path!r} holds a folder without a name, which no path can reach"
        )
    return Entry(path[:-1], after="") if name.endswith("/") else Entry(path, size)


def _resolve_file_size(root: Folder, file: Entry) -> Iterator[Entry]:
    """Yield the file with its size, skipping it if the lookup finds it has since been deleted."""
    if file.size is not None:
        yield file
        return
    with suppress(FileNotFoundError):
        yield Entry(file.path, os.stat(f"{root.base}/{file.path}").st_size)
