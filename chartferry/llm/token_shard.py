"""Read and write a token shard, a pair of files named ``<name>.ids`` and ``<name>.index``.

The ids file contains only the concatenated little-endian token ids of the documents, so a trainer
can memory-map it. The index file contains a header and two Elias-Fano sequences: the document
offsets (including the final end offset), and each ``doc_id``'s delta from the minimum. Documents
with a null ``doc_id`` come first.
"""

import hashlib
import io
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chartferry.llm.arrays import sizes_to_offsets
from chartferry.llm.elias_fano import EliasFano
from chartferry.sources.file_tasks import Folder

_MAGIC = b"TOKIDX01"
# Header fields: magic number, bytes per token id, minimum doc_id.
_HEADER_FORMAT = "<8sBq"


class EncodedDocuments(NamedTuple):
    """A batch of consecutive documents. Document i has tokens ``ids[bounds[i]:bounds[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def write_shard(
    folder: Folder, name: str, batches: Iterable[EncodedDocuments], id_bytes: int
) -> dict:
    """Write a shard and return its metadata. Input must be sorted by ascending ``doc_id``."""
    doc_id_arrays, sizes = [], []

    def serialize_batches() -> Iterator[bytes]:
        for batch in batches:
            doc_id_arrays.append(batch.doc_ids.drop_null().to_numpy().copy())
            sizes.append(np.diff(batch.bounds))
            yield batch.ids.astype(f"<u{id_bytes}").tobytes()

    ids_sha1 = folder.write(folder.path(f"{name}.ids"), serialize_batches(), None)
    offsets = sizes_to_offsets(np.concatenate(sizes))
    doc_ids = np.concatenate(doc_id_arrays)
    min_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    sequences = EliasFano.of(offsets), EliasFano.of(
        (doc_ids - min_doc_id).view(np.uint64)
    )
    index = [
        struct.pack(_HEADER_FORMAT, _MAGIC, id_bytes, min_doc_id),
        *map(EliasFano.to_bytes, sequences),
    ]
    index_sha1 = folder.write(folder.path(f"{name}.index"), index, None)
    return {
        "shard": name,
        "n_documents": len(offsets) - 1,
        "n_tokens": int(offsets[-1]),
        "lowest_doc_id": min_doc_id if len(doc_ids) else None,
        "highest_doc_id": int(doc_ids[-1]) if len(doc_ids) else None,
        "index_bytes": sum(map(len, index)),
        "index_sha1": index_sha1,
        "ids_sha1": ids_sha1,
    }


class TokenShard:
    """Random-access reader for the documents in a shard. Only the index is held in memory."""

    def __init__(self, folder: Folder, name: str, index_sha1: str | None = None):
        content = b"".join(folder.chunks(folder.path(f"{name}.index")))
        if index_sha1 not in (
            None,
            hashlib.sha1(content, usedforsecurity=False).hexdigest(),
        ):
            raise ValueError(f"{name}.index has changed since it was written")
        index = io.BytesIO(content)
        header = index.read(struct.calcsize(_HEADER_FORMAT))
        magic, self._id_bytes, self._lowest_id = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC:
            raise ValueError(f"{name}.index is not an index of token ids")
        self.offsets = EliasFano.read(index)
        self._distances = EliasFano.read(index)
        self._without_id = len(self) - len(self._distances)
        self._store = folder.store
        self._path = folder.path(f"{name}.ids")
        if (
            self._store.get_file_info(self._path).size
            != self.offsets[len(self)] * self._id_bytes
        ):
            raise ValueError(
                f"{name}.ids does not have the length that its index states"
            )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def documents(self, start: int, end: int) -> EncodedDocuments:
        """Read the documents in the index range ``[start, end)``, fetching only their tokens."""
        offsets = self.offsets.select(np.arange(start, end + 1)).astype(np.int64)
        start_byte, end_byte = offsets[[0, -1]] * self._id_bytes
        with self._store.open_input_file(self._path) as file:
            ids = np.frombuffer(
                file.read_at(end_byte - start_byte, start_byte), f"<u{self._id_bytes}"
            )
        indices = np.arange(max(start, self._without_id), end) - self._without_id
        non_null_ids = pa.array(
            self._distances.select(indices).view(np.int64) + self._lowest_id
        )
        doc_ids = pa.concat_arrays(
            [pa.nulls(end - start - len(non_null_ids), non_null_ids.type), non_null_ids]
        )
        return EncodedDocuments(doc_ids, ids, offsets - offsets[0])

    def find(self, doc_id: int) -> EncodedDocuments:
        """Return all documents with the given ``doc_id``."""
        return self.documents(*next(self.runs_of(np.array([doc_id], np.int64)), (0, 0)))

    def runs_of(self, doc_ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the contiguous ``[start, end)`` index ranges matching ascending ``doc_ids``."""
        deltas = (doc_ids[doc_ids >= self._lowest_id] - self._lowest_id).view(np.uint64)
        starts, ends = (
            self._distances.count_below(deltas, inclusive)
            for inclusive in (False, True)
        )
        # The symmetric difference drops shared boundaries, which merges adjacent ranges.
        boundaries = self._without_id + np.setxor1d(
            starts[starts < ends], ends[starts < ends]
        )
        return zip(boundaries[::2].tolist(), boundaries[1::2].tolist())

    def stretches(
        self, batch_tokens: int, start: int, end: int
    ) -> Iterator[tuple[int, EncodedDocuments]]:
        """Read documents ``[start, end)`` in batches of about ``batch_tokens`` tokens.

        Yields each batch's starting token offset and its documents.
        """
        while start < end:
            offset = self.offsets[start]
            batch_end = bisect_left(self.offsets, offset + batch_tokens, start + 1, end)
            yield offset, self.documents(start, batch_end)
            start = batch_end

    def checked_stretches(
        self, batch_tokens: int, ids_sha1: str
    ) -> Iterator[tuple[int, EncodedDocuments]]:
        """Yield :meth:`stretches` for the whole shard, raising at the end on a checksum mismatch."""
        digest = hashlib.sha1(usedforsecurity=False)
        for offset, batch in self.stretches(batch_tokens, 0, len(self)):
            digest.update(batch.ids)
            yield offset, batch
        if digest.hexdigest() != ids_sha1:
            raise ValueError(f"{self._path} has changed since it was written")
