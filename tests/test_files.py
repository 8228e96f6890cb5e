"""Tests for listing and copying files on disk. File contents are synthetic."""

import hashlib
import os
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from chartferry.scratch import stage
from chartferry.sources.file_tasks import MODIFIED_KEY, Folder
from chartferry.sources.files import copy_files, list_folder, unpack_files
from chartferry.sources.listing_tasks import Entry, walk
from tests.comparison import to_multiset
from tests.exports import stored_file


def make_tree(root: Path, files: dict[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_tree(root: str) -> dict[str, bytes]:
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def copy(spark, pairs, source, target, **options):
    plan = spark.createDataFrame(pairs, "source_path string, target_path string")
    return {
        row.target_path: row
        for row in copy_files(plan, source, target, **options).collect()
    }


@pytest.mark.parametrize("budget", [2, 1000])
def test_listing_includes_hidden_empty_and_nested_files(spark, tmp_path, budget):
    files = {"top": b"1", ".hidden/_x": b"", "100%25 a/b/c/d": b"1234", "é/*[": b"12"}
    files |= {f"wide/{n % 3}/{n}": b"." for n in range(12)}
    root = make_tree(tmp_path / "a root 5%", files)
    (Path(root) / "no files").mkdir()
    expected = [(name, len(content)) for name, content in files.items()]
    assert to_multiset(list_folder(spark, root, budget)) == to_multiset(expected)


def test_unpack_sets_mtime_from_exported_timestamp_as_utc(make_run, tmp_path):
    unpack_files(
        make_run(file_store=[stored_file(b"x", "a/b.gz")]).source["file_store"],
        str(tmp_path),
    )
    assert read_tree(str(tmp_path)) == {"a/b.gz": b"x"}
    assert (tmp_path / "a/b.gz").stat().st_mtime == 1615689000.25


def test_copy_preserves_content_and_mtime_and_continues_on_error(spark, tmp_path):
    large_content = os.urandom(3_000_000)
    source = make_tree(tmp_path / "source", {"a/large": large_content, "a/empty": b""})
    target = make_tree(tmp_path / "target", {"1/old": b"stale", "blocked": b"a file"})
    os.utime(f"{source}/a/large", (1_000_000, 1_000_000))
    expected = {
        ("a/large", "1/old"): "copied",
        ("a/empty", "2/new/x.gz"): "copied",
        ("a/absent", "3/x"): "missing",
        ("a", "4/folder"): "missing",
        ("a/empty", "blocked/x"): "error",
        ("a/empty", "5/" + "x" * 300): "error",
    }
    report = copy(spark, list(expected), source, target)
    assert {
        (row.source_path, path): row.status for path, row in report.items()
    } == expected
    assert report["1/old"].sha1 == hashlib.sha1(large_content).hexdigest()
    assert read_tree(target) == {
        "1/old": large_content,
        "2/new/x.gz": b"",
        "blocked": b"a file",
    }
    assert os.stat(f"{target}/1/old").st_mtime == 1_000_000


def test_paths_outside_root_are_rejected(spark, tmp_path):
    outside = make_tree(tmp_path / "outside", {"other": b"not ours"})
    source = make_tree(tmp_path / "source", {"f": b"x"})
    target = make_tree(tmp_path / "target", {})
    os.symlink(outside, f"{target}/link")
    pairs = [
        ("f", "../outside/a"),
        ("f", f"{outside}/b"),
        ("f", "link/c"),
        ("../outside/other", "d"),
    ]
    report = copy(spark, [*pairs, ("f", None)], source, target)
    assert all("leaves its root" in row.detail for row in report.values())
    assert read_tree(outside) == {"other": b"not ours"}
    assert os.listdir(target) == ["link"]


def test_resumed_copy_writes_only_missing_or_mismatched_files(spark, tmp_path):
    source = make_tree(tmp_path / "source", {"f": b"abcd"})
    target = make_tree(
        tmp_path / "target", {"good": b"abcd", "flipped": b"abdc", "short": b"ab"}
    )
    expected = {
        "good": "kept",
        "flipped": "replaced",
        "short": "replaced",
        "absent": "copied",
    }

    def resume_copy():
        report = copy(
            spark,
            [("f", name) for name in expected],
            source,
            target,
            keep_identical=True,
        )
        return {name: row.status for name, row in report.items()}

    def get_ctimes():
        return {entry.name: entry.stat().st_ctime_ns for entry in os.scandir(target)}

    before = get_ctimes()
    assert resume_copy() == expected
    after = get_ctimes()
    assert after["good"] == before["good"]
    assert read_tree(target) == dict.fromkeys(expected, b"abcd")
    assert set(resume_copy().values()) == {"kept"}
    assert get_ctimes() == after


def test_interrupted_write_preserves_existing_file(tmp_path):
    folder = Folder(f"file:{make_tree(tmp_path, {'f': b'old'})}")

    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("source went away")

    with pytest.raises(OSError, match="went away"):
        folder.write(folder.path("f"), yield_chunk_then_fail(), None)
    assert read_tree(str(tmp_path)) == {"f": b"old"}


def test_task_retry_removes_partial_file_from_failed_attempt(tmp_path):
    folder = Folder(f"file:{tmp_path}")
    # Disable cleanup so the failed write leaves a partial file, as a killed executor would.
    with patch.object(Folder, "_discard"), pytest.raises(TypeError):
        folder.write(folder.path("f"), [b"half", None], None)
    assert list(read_tree(str(tmp_path)).values()) == [b"half"]
    with patch("pyspark.TaskContext.get", return_value=Mock(attemptNumber=lambda: 1)):
        folder.write(folder.path("f"), [b"whole"], None)
    assert read_tree(str(tmp_path)) == {"f": b"whole"}


def test_remote_store_supports_writing_and_listing():
    folder = Folder("mock:///bucket")
    folder.write(folder.path("a/b/c"), [b"12", b"3"], 7 * 10**9)
    assert list(walk(folder, *Entry("", after=""), budget=10)) == [Entry("a/b/c", 3)]
    assert folder.store.open_input_stream(folder.path("a/b/c")).metadata() == {
        MODIFIED_KEY: b"7"
    }
    assert folder.fingerprint(folder.path("a/b/c")) == (
        3,
        hashlib.sha1(b"123").hexdigest(),
    )


def check_task_loads(df, size_col: str) -> list[tuple[int, int]]:
    """Return each ``task``'s row count and total size, asserting no multi-row task is skewed."""
    loads = (
        df.groupBy("task")
        .agg(F.count("*"), F.coalesce(F.sum(size_col), F.lit(0)))
        .drop("task")
    )
    loads = list(map(tuple, loads.collect()))
    mean_load = sum(total for _, total in loads) / len(loads)
    assert all(count == 1 or total <= 2 * mean_load for count, total in loads)
    return loads


def test_large_files_are_balanced_across_tasks(spark, tmp_path):
    sizes = [4_000_000, *[400_000] * 9, *[100_000] * 20, *range(100)]
    source = make_tree(
        tmp_path / "source", {str(n): bytes(size) for n, size in enumerate(sizes)}
    )
    pairs = [(str(n), f"to/{n}") for n in range(len(sizes) + 3)]
    plan = spark.createDataFrame(pairs, "source_path string, target_path string")

    def stage_with_partition_id(df):
        return stage(df.withColumn("task", F.spark_partition_id()))

    report_df = copy_files(
        plan, source, str(tmp_path / "target"), store=stage_with_partition_id
    )
    loads = check_task_loads(report_df, "size_bytes")
    assert (1, sizes[0]) in loads
    assert [sum(column) for column in zip(*loads)] == [len(pairs), sum(sizes)]


def test_empty_plan_copies_nothing(spark, tmp_path):
    assert copy(spark, [], str(tmp_path), str(tmp_path / "target")) == {}


def test_patient_files_are_copied_consecutively_in_one_task(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    source = make_tree(tmp_path / "source", {str(n): bytes(100 + n) for n in range(5)})
    pairs = [
        (str(n), f"{patient}/letters/{n}")
        for n in range(5)
        for patient in range(4 * cores)
    ]
    plan = spark.createDataFrame(pairs, "source_path string, target_path string")

    def stage_with_row_id(df):
        return stage(df.withColumn("turn", F.monotonically_increasing_id()))

    report_df = copy_files(
        plan, source, str(tmp_path / "target"), store=stage_with_row_id
    )
    patient_stats_df = report_df.groupBy(F.substring_index("target_path", "/", 1)).agg(
        F.count_if(F.col("status") == "copied"), F.max("turn") - F.min("turn") + 1
    )
    assert [row[1:] for row in patient_stats_df.collect()] == [(5, 5)] * (4 * cores)
