"""Tests for per-file I/O overhead on mounted filesystems. File contents are synthetic."""

import os
import tracemalloc
from unittest.mock import patch

from chartferry.sources import file_tasks
from chartferry.sources.file_tasks import Folder
from tests.test_files import make_tree, read_tree


def test_verifying_small_copy_does_not_allocate_full_chunk(tmp_path):
    folder = Folder(f"file:{make_tree(tmp_path, {'f': b'abcd', 'g': b'abcd'})}")
    tracemalloc.start()
    try:
        (result,) = file_tasks.copy(folder, folder, "f", "g", keep_identical=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result[2:4] == ("kept", 4)
    assert peak_bytes < file_tasks.CHUNK_BYTES / 4


def test_root_path_is_not_resolved_per_file(tmp_path):
    folder = Folder(f"file:{tmp_path}")
    with patch("os.lstat", wraps=os.lstat) as lstat:
        list(file_tasks.unpack(folder, "a/b", b"x", 7))
    assert [call.args[0] for call in lstat.call_args_list] == [
        f"{folder.base}/a",
        f"{folder.base}/a/b",
    ]
    assert read_tree(str(tmp_path)) == {"a/b": b"x"}


def trace_failed_root_lookups(folder, results):
    """Consume ``results`` and return the nonexistent children of the root passed to ``lstat``."""
    missing_paths, lstat = [], os.lstat

    def tracing_lstat(path):
        if os.path.dirname(path) == folder.base and not os.path.exists(path):
            missing_paths.append(path)
        return lstat(path)

    with patch("os.lstat", tracing_lstat):
        list(results)
    return missing_paths


def test_copy_creates_patient_dir_without_existence_check(tmp_path):
    folder = Folder(f"file:{make_tree(tmp_path, {'f': b'x'})}")
    copies = file_tasks.copy(
        folder, folder, "f", "7/letters/1.doc", keep_identical=False
    )
    assert trace_failed_root_lookups(folder, copies) == []
    assert read_tree(str(tmp_path)) == {"f": b"x", "7/letters/1.doc": b"x"}


def test_move_creates_patient_dir_without_existence_check(tmp_path):
    folder = Folder(f"file:{make_tree(tmp_path, {'7/letters/1.doc': b'x'})}")
    moves = file_tasks.move(folder, folder, "7/letters/1.doc", "8/letters/1.doc")
    assert trace_failed_root_lookups(folder, moves) == []
    assert read_tree(str(tmp_path)) == {"8/letters/1.doc": b"x"}


def test_copy_does_not_stat_newly_created_dirs(tmp_path):
    source = Folder(f"file:{make_tree(tmp_path / 'source', {'f': b'x'})}")
    target = Folder(f"file:{make_tree(tmp_path / 'target', {})}")
    with patch("os.lstat", wraps=os.lstat) as lstat, patch(
        "os.stat", wraps=os.stat
    ) as stat:
        list(
            file_tasks.copy(
                source, target, "f", "7/scans/verified/1.pdf", keep_identical=False
            )
        )
    stat_paths = [call.args[0] for call in lstat.call_args_list + stat.call_args_list]
    assert [path for path in stat_paths if path.startswith(target.base)] == [
        f"{target.base}/7/scans/verified/1.pdf"
    ]
    assert read_tree(target.base) == {"7/scans/verified/1.pdf": b"x"}


def test_chunk_is_fully_written_despite_partial_writes(tmp_path):
    folder = Folder(f"file:{tmp_path}")
    write = os.write
    with patch("os.write", lambda fd, chunk: write(fd, chunk[:2])):
        folder.write(folder.path("a/b/c"), [b"12345", b"", b"6"], None)
    assert read_tree(str(tmp_path)) == {"a/b/c": b"123456"}


def test_copy_cannot_escape_root_via_symlinks_at_any_depth(tmp_path):
    outside = make_tree(tmp_path / "outside", {"other": b"not ours"})
    folder = Folder(f"file:{make_tree(tmp_path / 'root', {'7/letters/f': b'x'})}")
    os.symlink(outside, f"{folder.base}/7/scans")
    os.symlink(f"{outside}/other", f"{folder.base}/7/letters/link")
    paths = [
        "7/scans/verified/a",
        "7/scans/verified/b",
        "7/letters/c",
        "7/letters/link",
    ]
    copies = (
        file_tasks.copy(folder, folder, "7/letters/f", p, keep_identical=True)
        for p in paths
    )
    assert [next(copy)[2] for copy in copies] == ["error", "error", "copied", "error"]
    assert os.listdir(outside) == ["other"]


def test_parent_dirs_are_created_once_for_consecutive_files(tmp_path):
    folder = Folder(f"file:{make_tree(tmp_path, {'f': b'x'})}")
    with patch("os.mkdir", wraps=os.mkdir) as mkdir:
        for n in range(5):
            list(
                file_tasks.copy(
                    folder, folder, "f", f"7/letters/{n}", keep_identical=False
                )
            )
    assert mkdir.call_count == 2
    assert len(os.listdir(tmp_path / "7/letters")) == 5
