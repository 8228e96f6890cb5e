"""Tests for listing a flat directory in parallel. Object stores and their clients are mocked."""

import hashlib
import sys
from bisect import bisect_left
from itertools import islice
from types import SimpleNamespace
from unittest.mock import MagicMock, Mock, patch

import pytest
from pyspark.sql import functions as F

from chartferry.sources.file_tasks import Folder
from chartferry.sources.files import list_folder
from chartferry.sources.listing_tasks import Entry, walk
from chartferry.sources.store_clients import create_store_client
from tests.comparison import to_multiset

ROOT_ENTRY = Entry("", after="")
NAMES = {
    "hashes": [hashlib.sha1(bytes(n)).hexdigest() for n in range(5_000)],
    "serial": [f"scan_{n:09d}.pdf" for n in range(5_000)],
    "mixed": [
        f"{a}{n}{z}" for a in " .Zé😀" for n in range(300) for z in ("", "-", "x/y")
    ],
}


def make_fake_object_store(paths: list[str]):
    """Return a function that lists ``paths`` under ``/bucket`` from a given start key.

    Each file's size is the length of its path.
    """
    folders = {}
    for path in paths:
        *parents, name = path.split("/")
        for depth, entry in enumerate(
            [*((f"{p}/", None) for p in parents), (name, len(path))]
        ):
            folders.setdefault("/".join(["bucket", *parents[:depth]]), {("", 0)}).add(
                entry
            )
    listings = {folder: sorted(entries) for folder, entries in folders.items()}

    def list_objects(folder: str, after: str):
        listing = listings[folder[folder.index("bucket") :]]
        return islice(listing, bisect_left(listing, (after,)), None)

    return list_objects


@pytest.mark.parametrize("kind", NAMES)
def test_range_listing_returns_each_file_once_with_bounded_passes_and_batch_size(kind):
    root = Folder("mock:///bucket")
    list_objects = make_fake_object_store(NAMES[kind])
    pending, files, passes = [ROOT_ENTRY], [], 0
    while pending:
        results = [
            list(walk(root, *entry, budget=100, names=list_objects))
            for entry in pending
        ]
        assert max(sum(entry.is_file for entry in result) for result in results) <= 202
        files += [entry[:2] for result in results for entry in result if entry.is_file]
        pending = [entry for result in results for entry in result if not entry.is_file]
        passes += 1
    assert to_multiset(files) == to_multiset((path, len(path)) for path in NAMES[kind])
    assert passes <= 5


def get_max_task_share(listing) -> float:
    rows_per_task = [
        count for _, count in listing.groupBy(F.input_file_name()).count().collect()
    ]
    return max(rows_per_task) / sum(rows_per_task)


def test_flat_object_store_listing_is_distributed_across_tasks(spark, tmp_path):
    paths = NAMES["hashes"]
    listing = list_folder(
        spark, f"{tmp_path}/bucket", budget=400, names=make_fake_object_store(paths)
    )
    assert to_multiset(listing) == to_multiset((path, 40) for path in paths)
    assert get_max_task_share(listing) <= 4 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("folder", ["", "deep/flat/"])
def test_size_lookups_in_flat_mounted_dir_are_distributed_across_tasks(
    spark, tmp_path, folder
):
    (tmp_path / folder).mkdir(parents=True, exist_ok=True)
    for n in range(2_000):
        (tmp_path / f"{folder}{n}").write_bytes(bytes(n % 7))
    listing = list_folder(spark, str(tmp_path), budget=50)
    assert to_multiset(listing) == to_multiset(
        (f"{folder}{n}", n % 7) for n in range(2_000)
    )
    assert get_max_task_share(listing) <= 2 / spark.sparkContext.defaultParallelism


def test_mounted_dir_listing_is_lazy_and_skips_deleted_files(tmp_path):
    root = Folder(f"file:{tmp_path}")
    file = Mock(**{"is_dir.return_value": False})
    file.name = "gone"
    infinite_scandir = MagicMock(**{"__enter__.return_value": iter(lambda: file, None)})
    with patch("os.scandir", return_value=infinite_scandir):
        assert list(islice(walk(root, *ROOT_ENTRY, budget=2), 5)) == [Entry("gone")] * 5
    assert list(walk(root, *Entry("gone"), budget=2)) == []


def test_s3_listing_paginates_lazily_from_start_key():
    first_page = {
        "Contents": [{"Key": "files/b", "Size": 1}, {"Key": "files/d", "Size": 0}],
        "CommonPrefixes": [{"Prefix": "files/c/"}],
    }
    pages, boto3 = iter([first_page, {}]), Mock()
    paginate = boto3.client("s3").get_paginator("list_objects_v2").paginate
    paginate.return_value = pages
    with patch.dict(sys.modules, boto3=boto3):
        listing = create_store_client("s3a://bucket/files")("bucket/files", "a")
        assert list(islice(listing, 3)) == [("b", 1), ("c/", None), ("d", 0)]
    expected_kwargs = {"Prefix": "files/", "Delimiter": "/", "StartAfter": "files/a"}
    paginate.assert_called_with(Bucket="bucket", **expected_kwargs)
    assert list(pages) == [{}]


def test_gcs_listing_begins_at_start_key():
    page = MagicMock(prefixes=("a/",))
    mock_gcs = Mock()
    page.__iter__.return_value = [SimpleNamespace(name="b", size=4)]
    mock_gcs.Client().list_blobs().pages = [page]
    with patch.dict(sys.modules, {"google.cloud.storage": mock_gcs}):
        assert list(create_store_client("gs://bucket")("bucket", "0")) == [
            ("a/", None),
            ("b", 4),
        ]
    expected_kwargs = {"prefix": "", "delimiter": "/", "start_offset": "0"}
    mock_gcs.Client().list_blobs.assert_called_with("bucket", **expected_kwargs)


def test_store_client_is_none_for_unsupported_scheme_or_missing_sdk():
    with patch.dict(sys.modules, boto3=None):
        assert [
            create_store_client(root) for root in ("s3://b", "hdfs://n/x", "file:/x")
        ] == [None] * 3
