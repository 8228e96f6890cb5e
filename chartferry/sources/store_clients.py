"""Remote storage clients for features PyArrow lacks: paginated listing and mtime preservation.

Calling a client lists a directory in sorted order from a start key. ``put_in_place`` moves a
temporary file to its final path with its modification time. This module is shipped to the executors
with each job, so it must not import from the rest of the package.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cached_property
from importlib import import_module
from urllib import request
from urllib.parse import parse_qsl, quote, urlencode, urlsplit

from pyarrow import fs

# Spark config key prefix for WebHDFS URLs. Append the host or nameservice of the hdfs:// root.
WEBHDFS_CONFIG_PREFIX = "spark.chartferry.webhdfs."
TIMEOUT_SECONDS = 120
# S3's LastModified cannot be set. Tools that mount or sync a bucket restore mtime from this key.
S3_MODIFIED_KEY = "mtime"

Names = Iterator[tuple[str, int | None]]


class S3Client:
    """S3 client backed by ``boto3``."""

    library = "boto3"

    @cached_property
    def _client(self):
        return import_module(self.library).client("s3")

    def __call__(self, folder: str, after: str) -> Names:
        bucket, _, prefix = f"{folder}/".partition("/")
        start_args = {"StartAfter": prefix + after} if after else {}
        paginator = self._client.get_paginator("list_objects_v2")
        for page in paginator.paginate(
            Bucket=bucket, Prefix=prefix, Delimiter="/", **start_args
        ):
            files = ((item["Key"], item["Size"]) for item in page.get("Contents", ()))
            folders = (item["Prefix"] for item in page.get("CommonPrefixes", ()))
            yield from _sort_page_entries(prefix, files, folders)

    def put_in_place(
        self, store: fs.FileSystem, temp_path: str, path: str, modified_ns: int
    ) -> None:
        """Rename the object by copy and delete. The copy sets mtime metadata at no extra cost."""
        bucket, _, key = temp_path.partition("/")
        metadata = {S3_MODIFIED_KEY: str(modified_ns // 10**9)}
        extra_args = {"Metadata": metadata, "MetadataDirective": "REPLACE"}
        self._client.copy(
            {"Bucket": bucket, "Key": key}, *path.split("/", 1), ExtraArgs=extra_args
        )
        store.delete_file(temp_path)


class CloudStorageClient:
    """Google Cloud Storage client backed by ``google-cloud-storage``."""

    library = "google.cloud.storage"

    @cached_property
    def _client(self):
        return import_module(self.library).Client()

    def __call__(self, folder: str, after: str) -> Names:
        bucket, _, prefix = f"{folder}/".partition("/")
        list_args = {"prefix": prefix, "delimiter": "/", "start_offset": prefix + after}
        for page in self._client.list_blobs(bucket, **list_args).pages:
            yield from _sort_page_entries(
                prefix, ((blob.name, blob.size) for blob in page), page.prefixes
            )

    def put_in_place(
        self, store: fs.FileSystem, temp_path: str, path: str, modified_ns: int
    ) -> None:
        """Move the object to ``path``, preserving the mtime that PyArrow recorded on write."""
        store.move(temp_path, path)


class WebHdfsClient:
    """HDFS client backed by the WebHDFS REST API at ``address``.

    Query parameters in the URL, such as ``user.name`` or ``delegation``, are sent on every request.
    """

    def __init__(self, address: str):
        server, _, query = address.partition("?")
        self._base = f"{server.rstrip('/')}/webhdfs/v1"
        self._login = dict(parse_qsl(query))

    @staticmethod
    def order(name: str) -> bytes:
        """Return the sort key. HDFS compares signed bytes, so non-ASCII sorts before ASCII."""
        return bytes(byte ^ 0x80 for byte in name.encode())

    def __call__(self, folder: str, after: str) -> Names:
        while True:
            response = self._ask("GET", folder, op="LISTSTATUS_BATCH", startAfter=after)
            page = json.loads(response)["DirectoryListing"]
            for status in page["partialListing"]["FileStatuses"]["FileStatus"]:
                name = status["pathSuffix"]
                if self.order(name) <= self.order(after):
                    raise OSError(
                        f"{folder} lists {name!r} out of order, after {after!r}"
                    )
                yield name, None if status["type"] == "DIRECTORY" else status["length"]
                after = name
            if not page["remainingEntries"]:
                return

    def put_in_place(
        self, store: fs.FileSystem, temp_path: str, path: str, modified_ns: int
    ) -> None:
        """Set the mtime and move the file. HDFS stores milliseconds and no times before 1970."""
        self._ask(
            "PUT",
            temp_path,
            op="SETTIMES",
            modificationtime=max(modified_ns // 10**6, 0),
        )
        store.move(temp_path, path)

    def _ask(self, method: str, path: str, **params: str | int) -> bytes:
        query = urlencode(self._login | params, quote_via=quote)
        req = request.Request(
            f"{self._base}/{quote(path.lstrip('/'))}?{query}", method=method
        )
        with request.urlopen(req, timeout=TIMEOUT_SECONDS) as response:
            return response.read()


StoreClient = S3Client | CloudStorageClient | WebHdfsClient


def create_store_client(
    root: str, webhdfs_url: str | None = None
) -> StoreClient | None:
    """Create a client for ``root`` if its library is installed or, for HDFS, a URL is given."""
    scheme = urlsplit(root).scheme
    if scheme == "hdfs" and webhdfs_url:
        return WebHdfsClient(webhdfs_url)
    client_cls = {"s3": S3Client, "s3a": S3Client, "gs": CloudStorageClient}.get(scheme)
    with suppress(ImportError):
        if client_cls and import_module(client_cls.library):
            return client_cls()
    return None


def get_webhdfs_config_key(root: str) -> str:
    """Return the Spark config key for the optional WebHDFS URL of ``root``'s file system."""
    return WEBHDFS_CONFIG_PREFIX + urlsplit(root).netloc.partition(":")[0]


def _sort_page_entries(
    prefix: str, files: Iterable[tuple], folders: Iterable[str]
) -> list[tuple]:
    page = dict(files) | dict.fromkeys(folders)
    return sorted((key.removeprefix(prefix), size) for key, size in page.items())
