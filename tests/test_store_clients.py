"""Tests for paginated listings and modification times in remote stores, using mocked responses."""

import io
import json
import sys
from bisect import bisect_right
from unittest.mock import Mock, patch
from urllib.error import URLError
from urllib.parse import parse_qsl, unquote, urlsplit
from urllib.request import Request

import pytest
from pyspark import cloudpickle

from chartferry.sources import storage
from chartferry.sources.file_tasks import Folder
from chartferry.sources.files import get_store_client
from chartferry.sources.listing_tasks import walk
from chartferry.sources.store_clients import WebHdfsClient, create_store_client
from tests.comparison import to_multiset
from tests.test_listing import NAMES, ROOT_ENTRY

WEBHDFS_URL = "https://namenode.example:9871/?user.name=clerk"
PAGE_SIZE = 40


def signed(name: str) -> list[int]:
    return list(memoryview(name.encode()).cast("b")) if name else []


class FakeNameNode:
    """Fake ``urlopen`` serving ``paths`` under ``/bucket``. Each file's size is its path length."""

    def __init__(self, paths: list[str], order=signed):
        folders = {}
        for path in paths:
            parts = path.split("/")
            for depth, name in enumerate(parts):
                entry_type = "FILE" if depth == len(parts) - 1 else "DIRECTORY"
                status = {"pathSuffix": name, "type": entry_type, "length": len(path)}
                folders.setdefault("/".join(["/bucket", *parts[:depth]]), {})[
                    name
                ] = status
        self.order, self.requests = order, []
        self.listings = {
            folder: [entries[name] for name in sorted(entries, key=order)]
            for folder, entries in folders.items()
        }

    def __call__(self, request: Request, timeout: float) -> io.BytesIO:
        url = urlsplit(request.full_url)
        path = unquote(url.path).removeprefix("/webhdfs/v1")
        query = dict(parse_qsl(url.query))
        self.requests.append((request.method, path, query))
        if query["op"] != "LISTSTATUS_BATCH":
            return io.BytesIO()
        listing = self.listings[path]
        start_after = self.order(query.get("startAfter", ""))
        start = bisect_right(
            listing, start_after, key=lambda status: self.order(status["pathSuffix"])
        )
        page = {
            "partialListing": {
                "FileStatuses": {"FileStatus": listing[start : start + PAGE_SIZE]}
            },
            "remainingEntries": max(len(listing) - start - PAGE_SIZE, 0),
        }
        return io.BytesIO(json.dumps({"DirectoryListing": page}).encode())


@pytest.mark.parametrize("kind", NAMES)
def test_hdfs_listing_is_split_into_ranges_and_bounded_batches(kind):
    paths = [*NAMES[kind], "a+b &c=5%?#/é"]
    root = Folder("mock:///bucket")
    client = create_store_client("hdfs://namenode/bucket", WEBHDFS_URL)
    pending, files, passes = [ROOT_ENTRY], [], 0
    with patch("urllib.request.urlopen", FakeNameNode(paths)):
        while pending:
            results = [
                list(walk(root, *entry, budget=100, names=client)) for entry in pending
            ]
            assert (
                max(sum(entry.is_file for entry in result) for result in results) <= 202
            )
            files += [
                entry[:2] for result in results for entry in result if entry.is_file
            ]
            pending = [
                entry for result in results for entry in result if not entry.is_file
            ]
            passes += 1
    assert to_multiset(files) == to_multiset((path, len(path)) for path in paths)
    assert passes <= 6


def test_out_of_order_listing_raises_instead_of_skipping_files():
    with patch("urllib.request.urlopen", FakeNameNode(["a", "é"], order=str)):
        with pytest.raises(OSError, match="out of order"):
            list(WebHdfsClient(WEBHDFS_URL)("/bucket", ""))


def test_hdfs_sets_mtime_before_renaming_temp_file():
    folder = Folder("mock:///bucket", WebHdfsClient(WEBHDFS_URL).put_in_place)
    with patch("urllib.request.urlopen", FakeNameNode([])) as server:
        folder.write(folder.path("7/a.pdf"), [b"12"], 1_500_250_000_001)
    ((method, path, query),) = server.requests
    assert (
        method == "PUT"
        and path.startswith("/bucket/7/.")
        and path.endswith(".unfinished")
    )
    assert query == {
        "user.name": "clerk",
        "op": "SETTIMES",
        "modificationtime": "1500250",
    }
    assert [entry[:2] for entry in walk(folder, *ROOT_ENTRY, budget=9)] == [
        ("7/a.pdf", 2)
    ]


def test_file_is_not_committed_when_setting_mtime_fails():
    folder = Folder("mock:///bucket", WebHdfsClient(WEBHDFS_URL).put_in_place)
    with patch(
        "urllib.request.urlopen", side_effect=URLError("refused")
    ), pytest.raises(OSError):
        folder.write(folder.path("a.pdf"), [b"12"], 0)
    assert list(walk(folder, *ROOT_ENTRY, budget=9)) == []


def test_s3_rename_sets_mtime_metadata_on_copy():
    boto3 = Mock()
    with patch.dict(sys.modules, boto3=boto3):
        client = create_store_client("s3a://bucket/files")
        store = Mock()
        client.put_in_place(
            store, "bucket/files/.unfinished", "bucket/files/7/a.pdf", 15 * 10**8
        )
    boto3.client("s3").copy.assert_called_once_with(
        {"Bucket": "bucket", "Key": "files/.unfinished"},
        "bucket",
        "files/7/a.pdf",
        ExtraArgs={"Metadata": {"mtime": "1"}, "MetadataDirective": "REPLACE"},
    )
    store.delete_file.assert_called_once_with("bucket/files/.unfinished")


def test_webhdfs_client_is_configured_per_namenode_and_serializable(spark):
    session = spark.newSession()
    session.conf.set("spark.chartferry.webhdfs.old", WEBHDFS_URL)
    with patch.object(storage, "qualified", lambda _, path: path):
        assert get_store_client(session, "hdfs://new:8020/files") is None
        unpickled_client = cloudpickle.loads(
            cloudpickle.dumps(get_store_client(session, "hdfs://old:8020/f"))
        )
    with patch("urllib.request.urlopen", FakeNameNode(["a", "b/c"])):
        assert list(unpickled_client("/bucket", "")) == [("a", 1), ("b", None)]
