"""Sparse suffix sampling for finding all duplicate fixed-length windows.

Sorting every suffix would shuffle the corpus once per byte of window length. Instead, each window
selects a content-defined anchor: the position of its minimizer, or lowest-ranked seed (Roberts et
al., 2004). Identical windows select the same offset, and adjacent windows usually share an anchor.
One suffix per anchor, plus the preceding bytes its windows cover, represents all those windows.

Identical anchored suffixes resolve all their windows at once. When distinct suffixes share a
prefix, only the candidate windows are re-sorted as individual suffixes: within the bucket, or in a
second pass if they could match across a bucket boundary. All comparisons use raw bytes, so the
result is exact regardless of how seeds are ranked.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chartferry.llm.arrays import merge_spans_by_group, owners, find_run_offsets
from chartferry.llm.batches import to_bytes_and_offsets
from chartferry.llm.multikey_quicksort import multikey_quicksort
from chartferry.llm.sample_sort import coalesce_records, pack, unpack

WINDOWS_PER_BATCH = 1 << 17
_POSITION_MASK = 2 * WINDOWS_PER_BATCH - 1
# Big-endian positions keep nearby occurrences of a key in one bucket, where their spans are merged.
_POSITION_FIELDS = [("doc", "<i8"), ("variant", "<i8"), ("at", ">i4")]

# Each row is a confirmed duplicate span, a candidate span (a duplicate if another bucket has its
# ``key`` in an earlier document), or a ``block`` of windows to sort in the second pass.
FINDINGS_SCHEMA = "doc long, variant long, start int, end int, key binary, block binary"
_FINDINGS_ARROW_SCHEMA = pa.schema(
    {"doc": pa.int64(), "variant": pa.int64(), "start": pa.int32(), "end": pa.int32()}
    | {"key": pa.binary(), "block": pa.binary()}
)


@dataclass(frozen=True)
class SparseSuffixes:
    """Builds and compares anchored-suffix and window records for windows of ``window`` bytes.

    An anchored key contains the suffix, the preceding bytes, and the length of each that its
    windows cover. Uncovered bytes are zeroed. A window key contains just the window's bytes.
    """

    window: int

    def __post_init__(self):
        if not 8 <= self.window <= 255:
            raise ValueError("The window must have between 8 and 255 bytes.")

    @property
    def seed(self) -> int:
        """Seed length in bytes. Shorter seeds give fewer anchors but more chance prefix matches."""
        return max(8, self.window * 11 // 25)

    @property
    def reach(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.window - self.seed

    @property
    def anchored_layout(self) -> np.dtype:
        return _record_dtype(self.window + self.reach + 2)

    @property
    def window_layout(self) -> np.dtype:
        return _record_dtype(self.window)

    def anchored(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield anchored suffixes for rows with ``doc``, ``variant`` and a binary ``text``."""
        for batch in batches:
            data, text_offsets = to_bytes_and_offsets(batch["text"])
            for offset in range(0, len(data) - self.window + 1, WINDOWS_PER_BATCH):
                chunk = data[offset : offset + WINDOWS_PER_BATCH + self.window - 1]
                yield self._records(chunk, text_offsets - offset, batch)

    def windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Unpack window records from the blocks emitted by :meth:`compare_anchored`."""
        for batch in batches:
            yield from (
                unpack(block.as_py(), self.window_layout) for block in batch["block"]
            )

    def compare_anchored(self, bucket: np.ndarray) -> pa.RecordBatch:
        """Return a bucket's duplicate spans, plus blocks of windows deferred to the second pass."""
        order, run_offsets, is_duplicate = _sort_into_runs(bucket)
        after = bucket["key"][:, -2].astype(int)
        before = bucket["key"][:, -1].astype(int)
        dup_rows = order[is_duplicate]
        rows = order[~is_duplicate]
        findings = [
            _merge_overlapping_spans(
                **_build_spans(bucket, dup_rows, -before[dup_rows], after[dup_rows])
            )
        ]

        suffixes = bucket["key"][:, : self.window][order[run_offsets[:-1]]]
        max_lcp, boundary_lcp = _common_prefix_lengths(suffixes)[
            :, owners(run_offsets)[~is_duplicate]
        ]
        # A window is identified by its tail length: the byte count from the anchor to its end.
        min_tail = self.window - before[rows]
        max_tail = np.minimum(max_lcp, after[rows])
        min_local_tail = np.maximum(min_tail, boundary_lcp + 1)
        for windows in self._windows(bucket, rows, min_local_tail, max_tail):
            order, _, is_duplicate = _sort_into_runs(windows)
            findings.append(
                _merge_overlapping_spans(
                    **_build_spans(windows, order[is_duplicate], 0, self.window)
                )
            )
        deferred = self._windows(
            bucket, rows, min_tail, np.minimum(max_tail, boundary_lcp)
        )
        return pa.concat_batches(
            [*findings, _to_findings_batch(block=list(map(pack, deferred)))]
        )

    def compare_windows(self, bucket: np.ndarray) -> pa.RecordBatch:
        """Return a bucket's duplicate spans, plus candidates for cross-bucket comparison.

        Candidates are the earliest document's windows for the bucket's first and last key, and
        are returned with that key.
        """
        order, run_offsets, is_duplicate = _sort_into_runs(bucket)
        is_boundary = np.ones(len(order), bool)
        is_boundary[run_offsets[1] : run_offsets[-2]] = False
        candidates = order[is_boundary & ~is_duplicate]
        keys = [key.tobytes() for key in bucket["key"][candidates]]
        confirmed = _merge_overlapping_spans(
            **_build_spans(bucket, order[is_duplicate], 0, self.window)
        )
        return pa.concat_batches(
            [
                confirmed,
                _to_findings_batch(
                    **_build_spans(bucket, candidates, 0, self.window), key=keys
                ),
            ]
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of the window starting at each position.

        Seeds are ranked by the position of their lowest-hash four bytes (middle, either end,
        elsewhere), then by that hash. These open-closed minimizers (Groot Koerkamp, Liu and
        Pibiri, 2025) are spaced 20% further apart than random minimizers.
        """
        hashes = (
            np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) * np.uint32(0x9E3779B1)
            >> 2
        )
        positions = np.arange(len(hashes), dtype=np.uint32)
        position_mask = np.uint32(_POSITION_MASK)
        minima = _sliding_minimum(hashes & ~position_mask | positions, self.seed - 3)
        positions = positions[: len(minima)]
        max_offset = self.seed - 4
        offsets = (minima & position_mask) - positions
        tiers = (offsets != max_offset // 2) * (
            np.uint32(1) + ((offsets != 0) & (offsets != max_offset))
        )
        ranks = tiers << 30 | minima & ~position_mask | positions
        return (_sliding_minimum(ranks, self.reach + 1) & position_mask).view(np.int32)

    def _records(
        self, data: np.ndarray, offsets: np.ndarray, batch: pa.RecordBatch
    ) -> np.ndarray:
        anchors = self._anchors(data)
        doc_boundaries = offsets[(offsets > 0) & (offsets < len(data))]
        cross_doc_starts = (doc_boundaries[:, None] - np.arange(1, self.window)).ravel()
        anchors[
            cross_doc_starts[
                (cross_doc_starts >= 0) & (cross_doc_starts < len(anchors))
            ]
        ] = -1
        run_offsets = find_run_offsets(anchors)
        is_valid = anchors[run_offsets[:-1]] >= 0
        first_starts = run_offsets[:-1][is_valid]
        last_starts = run_offsets[1:][is_valid] - 1
        positions = anchors[first_starts]
        before = positions - first_starts
        after = last_starts + self.window - positions

        records = np.zeros(len(positions), self.anchored_layout)
        padded = np.pad(data, (self.reach, self.window))
        keys = records["key"]
        context = sliding_window_view(padded, self.reach + self.window)[positions]
        distance = np.arange(-self.reach, self.window, dtype=np.int16)
        context *= distance >= -before[:, None].astype(np.int16)
        context *= distance < after[:, None].astype(np.int16)
        keys[:, : self.window] = context[:, self.reach :]
        keys[:, self.window : self.window + self.reach] = context[:, : self.reach]
        keys[:, -2], keys[:, -1] = after, before
        rows = np.searchsorted(offsets, positions, side="right") - 1
        records["doc"] = batch["doc"].to_numpy()[rows]
        records["variant"] = batch["variant"].to_numpy()[rows]
        records["at"] = positions - offsets[rows]
        return records

    def _windows(
        self,
        bucket: np.ndarray,
        rows: np.ndarray,
        min_tail: np.ndarray,
        max_tail: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Expand ``rows`` into windows with tail lengths in ``[min_tail, max_tail]``.

        Identical windows are always yielded in the same array.
        """
        has_windows = min_tail <= max_tail
        anchored, min_tail, max_tail = (
            bucket.take(rows[has_windows]),
            min_tail[has_windows],
            max_tail[has_windows],
        )
        context = np.roll(
            anchored["key"][:, : self.window + self.reach], self.reach, axis=1
        )

        def build_windows(tail: int) -> np.ndarray:
            indices = np.flatnonzero((min_tail <= tail) & (tail <= max_tail))
            windows = np.zeros(len(indices), self.window_layout)
            windows["key"][:, : self.window] = context[
                indices, tail - self.seed : tail + self.reach
            ]
            windows["doc"], windows["variant"] = (
                anchored["doc"][indices],
                anchored["variant"][indices],
            )
            windows["at"] = anchored["at"][indices] + tail - self.window
            return windows

        return coalesce_records(
            map(build_windows, range(self.seed, self.window + 1)), WINDOWS_PER_BATCH
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _common_prefix_lengths(suffixes: np.ndarray) -> np.ndarray:
    """Return two rows of longest common prefix (LCP) lengths for sorted suffixes.

    The first row is the maximum LCP with any other suffix, and the second the maximum LCP with a
    boundary suffix (the first or last). Boundary suffixes have neighbours in other buckets, which
    may match them in full.
    """
    count, width = suffixes.shape
    mismatches = np.ones((count - 1, width + 1), bool)
    mismatches[:, :-1] = suffixes[1:] != suffixes[:-1]
    lcp = np.concatenate([[width], mismatches.argmax(axis=1), [width]])
    lcp_with_first = np.minimum.accumulate(lcp[:-1])
    lcp_with_last = np.minimum.accumulate(lcp[:0:-1])[::-1]
    return np.stack(
        [np.maximum(lcp[:-1], lcp[1:]), np.maximum(lcp_with_first, lcp_with_last)]
    )


def _record_dtype(key_bytes: int) -> np.dtype:
    return np.dtype([("key", np.uint8, (-(-key_bytes // 8) * 8,)), *_POSITION_FIELDS])


def _sort_into_runs(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, the offsets of equal-key runs, and a duplicate mask.

    The mask is in sorted order and marks records whose key also occurs in an earlier document.
    """
    order, run_offsets = multikey_quicksort(bucket["key"].view(">u8").astype(np.uint64))
    docs = bucket["doc"][order]
    return (
        order,
        run_offsets,
        docs
        > np.repeat(np.minimum.reduceat(docs, run_offsets[:-1]), np.diff(run_offsets)),
    )


def _build_spans(
    bucket: np.ndarray, rows: np.ndarray, start, end
) -> dict[str, np.ndarray]:
    positions = bucket["at"][rows]
    text_keys = {name: bucket[name][rows] for name in ("doc", "variant")}
    return text_keys | {"start": positions + start, "end": positions + end}


def _merge_overlapping_spans(doc, variant, start, end) -> pa.RecordBatch:
    """Merge overlapping spans within each text and return them as a findings batch."""
    order = np.lexsort((variant, doc))
    group_offsets = find_run_offsets(doc[order], variant[order])
    group_ids, start, end = merge_spans_by_group(
        owners(group_offsets), start[order], end[order]
    )
    first_rows = order[group_offsets[group_ids]]
    return _to_findings_batch(
        doc=doc[first_rows], variant=variant[first_rows], start=start, end=end
    )


def _to_findings_batch(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        pa.array(columns[name], dtype) if name in columns else pa.nulls(num_rows, dtype)
        for name, dtype in zip(
            _FINDINGS_ARROW_SCHEMA.names, _FINDINGS_ARROW_SCHEMA.types
        )
    ]
    return pa.record_batch(arrays, schema=_FINDINGS_ARROW_SCHEMA)
