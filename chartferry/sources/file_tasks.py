"""File operations that run inside a single Spark task.

This module is shipped to the executors with each job, so it must not import from the package.
"""

import errno
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from decimal import Decimal
from itertools import islice
from stat import S_ISREG

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

CHUNK_BYTES = 1 << 20
# Allocating a full-size buffer takes longer than reading a small file.
FIRST_CHUNK_BYTES = 1 << 15
ROWS_PER_BATCH = 10_000
MAX_NAME_BYTES = 255
# An object's native mtime cannot be set. Cloud Storage tools restore it from this metadata key.
MODIFIED_KEY = "goog-reserved-file-mtime"
_INVALID_PATH_SEGMENTS = frozenset({"", ".", ".."})
_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ELOOP)
_OVERWRITE_FLAGS = os.O_WRONLY | os.O_CREAT | os.O_TRUNC


class Folder:
    """A mounted or remote root directory whose files are accessed by relative path.

    ``commit_file`` is a remote store's callback for renaming a file and setting its mtime.
    Mounted files are accessed through raw file descriptors, because setting up a stream costs
    more than the I/O for a small file.
    """

    def __init__(self, root: str, commit_file: Callable | None = None):
        self.is_mounted = root.startswith("file:")
        self._put_in_place = _commit_mounted_file if self.is_mounted else commit_file
        self._last_folders: list[str] = []
        if self.is_mounted:
            self.store = fs.LocalFileSystem()
            self.base = os.path.realpath(root.removeprefix("file:"))
        else:
            self.store, self.base = fs.FileSystem.from_uri(
                root.replace("s3a://", "s3://", 1)
            )

    def path(self, rel_path: str | None) -> str:
        """Return the full path, rejecting any that escapes the root by traversal or symlink."""
        if not rel_path or rel_path.startswith("/") or ".." in rel_path.split("/"):
            raise ValueError(f"path leaves its root: {rel_path!r}")
        full_path = f"{self.base}/{rel_path}"
        may_escape_root = self.is_mounted and not self._is_direct(rel_path)
        if may_escape_root and not os.path.realpath(full_path).startswith(
            f"{self.base}/"
        ):
            raise ValueError(f"path leaves its root: {rel_path!r}")
        return full_path

    def destination(self, rel_path: str | None) -> str:
        """Return :meth:`path` for an output file, eagerly creating parent directories on a mount.

        All tasks create directories under the same root, where looking up a missing name contends
        for the root's lock just as ``mkdir`` does. A newly created directory cannot be a symlink,
        so only existing ones are checked. Both steps are skipped when a file has the same parent
        directory as the previous one.
        """
        *parent_dirs, _ = segments = (rel_path or "").split("/")
        if not self.is_mounted or not _INVALID_PATH_SEGMENTS.isdisjoint(segments):
            return self.path(rel_path)
        current_path = self.base
        for segment in parent_dirs if parent_dirs != self._last_folders else ():
            current_path += f"/{segment}"
            try:
                os.mkdir(current_path)
            except OSError:
                if os.path.islink(current_path):
                    return self.path(rel_path)
        full_path, self._last_folders = f"{self.base}/{rel_path}", parent_dirs
        return self.path(rel_path) if os.path.islink(full_path) else full_path

    def describe(self, path: str) -> tuple[int, int | None] | None:
        """Return the size and mtime in nanoseconds, or None if ``path`` is not a file."""
        if not self.is_mounted:
            info = self.store.get_file_info(path)
            return (info.size, info.mtime_ns) if info.is_file else None
        try:
            info = os.stat(path)
        except OSError as exc:
            if exc.errno in _NOT_FOUND_ERRNOS:
                return None
            raise
        return (info.st_size, info.st_mtime_ns) if S_ISREG(info.st_mode) else None

    def holds(self, path: str) -> bool:
        """Return whether a file exists at ``path``. Names too long to create count as missing."""
        if (
            self.is_mounted
            and len(os.fsencode(os.path.basename(path))) > MAX_NAME_BYTES
        ):
            return False
        return self.describe(path) is not None

    def chunks(self, path: str) -> Iterator[bytes]:
        if self.is_mounted:
            handle = os.open(path, os.O_RDONLY)
            read = os.read
            close = os.close
        else:
            handle = self.store.open_input_stream(path, compression=None)
            read = pa.NativeFile.read
            close = pa.NativeFile.close
        try:
            read_size = FIRST_CHUNK_BYTES
            while chunk := read(handle, read_size):
                yield chunk
                read_size = CHUNK_BYTES if len(chunk) == read_size else read_size
        finally:
            close(handle)

    def fingerprint(self, path: str) -> tuple[int, str]:
        """Return the size and SHA-1 checksum of a file's full contents."""
        size = 0
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk in self.chunks(path):
            size += len(chunk)
            digest.update(chunk)
        return size, digest.hexdigest()

    def write(self, path: str, chunks: Iterable[bytes], modified_ns: int | None) -> str:
        """Write a file atomically and return the SHA-1 checksum of the bytes sent."""
        task_context = TaskContext.get()
        attempt = task_context.attemptNumber() if task_context else 0
        for previous_attempt in range(attempt):
            self._discard(_get_temp_path(path, previous_attempt))
        temp_path = _get_temp_path(path, attempt)
        digest = hashlib.sha1(usedforsecurity=False)
        try:
            handle, write, close = self._create(temp_path, modified_ns)
            try:
                for chunk in chunks:
                    write(handle, chunk)
                    digest.update(chunk)
            finally:
                close(handle)
            if self._put_in_place and modified_ns is not None:
                self._put_in_place(self.store, temp_path, path, modified_ns)
            else:
                self.store.move(temp_path, path)
        except BaseException:
            self._discard(temp_path)
            raise
        return digest.hexdigest()

    def _is_direct(self, rel_path: str) -> bool:
        """Return whether the path is normalized and symlink-free. The root is already resolved."""
        current_path = self.base
        for segment in rel_path.split("/"):
            current_path += f"/{segment}"
            if segment in ("", ".") or os.path.islink(current_path):
                return False
        return True

    def _create(
        self, path: str, modified_ns: int | None
    ) -> tuple[object, Callable, Callable]:
        """Create a file and return its handle with the matching write and close functions."""
        folder = path.rpartition("/")[0]
        if self.is_mounted:
            try:
                handle = os.open(path, _OVERWRITE_FLAGS, 0o666)
            except FileNotFoundError:
                _make_folder(folder)
                handle = os.open(path, _OVERWRITE_FLAGS, 0o666)
            return handle, _write_all, os.close
        self.store.create_dir(folder)
        metadata = (
            None if modified_ns is None else {MODIFIED_KEY: str(modified_ns // 10**9)}
        )
        handle = self.store.open_output_stream(path, None, metadata=metadata)
        return handle, pa.NativeFile.write, pa.NativeFile.close

    def _discard(self, temp_path: str) -> None:
        with suppress(OSError):
            self.store.delete_file(temp_path)


def _make_folder(folder: str) -> None:
    """Create a directory and its parents without an existence check. Safe for concurrent tasks."""
    try:
        os.mkdir(folder)
    except FileExistsError:
        pass
    except FileNotFoundError:
        _make_folder(os.path.dirname(folder))
        with suppress(FileExistsError):
            os.mkdir(folder)


def _write_all(descriptor: int, chunk: bytes) -> None:
    """Write the entire chunk, continuing after partial writes."""
    bytes_written = os.write(descriptor, chunk)
    while bytes_written < len(chunk):
        bytes_written += os.write(descriptor, memoryview(chunk)[bytes_written:])


def _commit_mounted_file(
    store: fs.FileSystem, written: str, path: str, modified_ns: int
) -> None:
    os.utime(written, ns=(modified_ns, modified_ns))
    os.replace(written, path)


def _get_temp_path(path: str, attempt: int) -> str:
    """Return a sibling temp path with a fixed-length, deterministic name that retries can clean up."""
    folder, _, name = path.rpartition("/")
    name_hash = hashlib.sha1(name.encode(), usedforsecurity=False).hexdigest()
    return f"{folder}/.{name_hash}.{attempt}.unfinished"


def measure(root: Folder, *row: object, place: int) -> Iterator[tuple]:
    """Append the size of the file at ``row[place]``, or null if it is missing or inaccessible."""
    try:
        info = root.describe(root.path(row[place]))
    except (OSError, ValueError):
        info = None
    yield *row, info and info[0]


def copy(
    source: Folder, target: Folder, *row: object, keep_identical: bool
) -> Iterator[tuple]:
    """Copy a file and append the result to ``row``, which ends with the source and target paths."""
    try:
        result = _copy(source, target, *row[-2:], keep_identical)
    except (OSError, ValueError) as exc:
        result = ("error", None, None, str(exc))
    yield *row, *result


def _copy(
    source: Folder,
    target: Folder,
    source_path: str | None,
    target_path: str,
    keep_identical: bool,
) -> tuple:
    source_info = source_path is not None and source.describe(
        source_file := source.path(source_path)
    )
    if not source_info:
        return "missing", None, None, None
    size, modified_ns = source_info
    target_file = target.destination(target_path)
    status = "copied"
    if keep_identical and (target_info := target.describe(target_file)):
        status = "replaced"
        if target_info[0] == size:
            fingerprint = target.fingerprint(target_file)
            if fingerprint == source.fingerprint(source_file):
                return "kept", *fingerprint, None
    source_sha1 = target.write(target_file, source.chunks(source_file), modified_ns)
    size, target_sha1 = target.fingerprint(target_file)
    if target_sha1 != source_sha1:
        raise OSError(f"{target_path} reads back differently from its source")
    return status, size, target_sha1, None


def move(root: Folder, aside: Folder, old: str, new: str | None) -> Iterator[tuple]:
    """Move ``old``, if it exists, to ``new``, or under ``aside`` if ``new`` is None or taken."""
    if root.holds(source_file := root.path(old)):
        folder = root
        if new is None or root.holds(path := root.destination(new)):
            folder, path = aside, aside.path(old)
            while aside.holds(path):
                path += "~"
        folder.store.create_dir(path.rpartition("/")[0])
        root.store.move(source_file, path)
        yield (old,)


def hash_file(root: Folder, *row: object) -> Iterator[tuple]:
    """Append the SHA-1 checksum of the file at ``row[-1]``, or null if it is missing."""
    exists = row[-1] is not None and root.holds(path := root.path(row[-1]))
    yield *row, root.fingerprint(path)[1] if exists else None


def unpack(
    root: Folder, path: str, content: bytes, modified: Decimal
) -> Iterator[tuple]:
    """Write one exported file. ``modified`` is in seconds since the Unix epoch."""
    root.write(root.path(path), [content], int(modified * 10**9))
    yield (path,)


def for_each_row(
    action: Callable[..., Iterator[tuple]],
    roots: list[tuple[str, Callable | None]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Call ``action(*folders, *row)`` for each input row and yield the results as Arrow batches."""
    folders = [Folder(*root) for root in roots]
    inputs = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    outputs = (result for row in inputs for result in action(*folders, *row))
    while rows := list(islice(outputs, ROWS_PER_BATCH)):
        yield pa.record_batch([list(values) for values in zip(*rows)], schema=schema)
