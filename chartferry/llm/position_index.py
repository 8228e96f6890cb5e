"""A bit-sliced index that compares a word with 64 others per machine operation.

For every position and letter there is a bitset of the words that have this letter there. A query
is scanned from left to right while four bitsets track the words that match so far, and those that
differ by one substitution, one insertion or one deletion. The last two compare one position to the
right and one to the left, respectively.
"""

from itertools import pairwise

import numpy as np

from chartferry.llm.arrays import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    find_run_offsets,
)

NO_LETTER = 0
LANE_BITS = 64
LANES_PER_STEP = 1 << 16
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(LANE_BITS + 1)], np.uint64)


class PositionIndex:
    """An index of words that have ``width`` or ``width + 1`` code points.

    Word ``w`` is bit ``w % 64`` of lane ``w // 64`` in every bitset.
    """

    def __init__(self, code_points: np.ndarray, lengths: np.ndarray, width: int):
        words = np.arange(len(lengths))
        positions = np.arange(width + 2)
        alphabet, letters = np.unique(code_points, return_inverse=True)
        self.width = width
        self.letters = np.full((len(words), len(positions)), NO_LETTER, np.int32)
        self.letters[positions < lengths[:, None]] = letters + 1
        self.sets = np.zeros(
            (len(positions), len(alphabet) + 1, len(words) // LANE_BITS + 1), np.uint64
        )
        bits = np.uint64(1) << (words % LANE_BITS).astype(np.uint64)
        for position in positions:
            np.bitwise_or.at(
                self.sets[position],
                (self.letters[:, position], words // LANE_BITS),
                bits,
            )

    def near(
        self, block_offsets: np.ndarray, allow_append: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's number of one-edit matches in its block, and the first match or -1.

        ``block_offsets`` delimit runs of words. Two words of length ``width + 1`` never match, and
        a trailing insertion counts only for the words where ``allow_append`` is set.
        """
        block_ids = owners(block_offsets)
        starts = block_offsets[block_ids]
        ends = block_offsets[block_ids + 1]
        lane_counts = (ends - 1) // LANE_BITS - starts // LANE_BITS + 1
        counts, first_matches = [], []
        for low, high in pairwise(
            find_run_offsets(np.cumsum(lane_counts) // LANES_PER_STEP)
        ):
            offsets = sizes_to_offsets(lane_counts[low:high])
            words = low + owners(offsets)
            lanes = concat_ranges(starts[low:high] // LANE_BITS, lane_counts[low:high])
            candidates = _before(ends[words], lanes) & ~_before(starts[words], lanes)
            matches = self._one_error(words, lanes, candidates, allow_append[words])
            first_in_lane = lanes * LANE_BITS + np.bitwise_count(
                ~matches & (matches - np.uint64(1))
            )
            counts.append(
                np.add.reduceat(np.bitwise_count(matches), offsets[:-1], dtype=np.int64)
            )
            first_matches.append(
                np.minimum.reduceat(
                    np.where(matches, first_in_lane, len(block_ids)), offsets[:-1]
                )
            )
        counts = np.concatenate(counts)
        return counts, np.where(counts, np.concatenate(first_matches), -1)

    def _one_error(
        self,
        words: np.ndarray,
        lanes: np.ndarray,
        candidates: np.ndarray,
        allow_append: np.ndarray,
    ) -> np.ndarray:
        """Return the bitset of ``candidates`` at edit distance one for each (word, lane) pair."""
        exact = candidates
        replaced = np.zeros_like(candidates)
        inserted = deleted = replaced
        for position in range(self.width + 1):
            letter = self.letters[words, position]
            left, current, right = (
                self.sets[position + shift][letter, lanes] for shift in (-1, 0, 1)
            )
            first_mismatch = exact & ~current
            if position == self.width:
                first_mismatch *= allow_append
            replaced = (replaced & current) | first_mismatch
            inserted = (inserted | first_mismatch) & right
            deleted = (deleted & left) | first_mismatch
            exact = exact & current
        shorter_mask = self.sets[self.width, NO_LETTER, lanes]
        is_shorter = self.letters[words, self.width] == NO_LETTER
        return np.where(is_shorter, replaced | inserted, deleted & shorter_mask)


def _before(words: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Return each lane's bitmask of the words that precede the given word."""
    return _LOW_BIT_MASKS[np.clip(words - lanes * LANE_BITS, 0, LANE_BITS)]
