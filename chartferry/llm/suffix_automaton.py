"""A word-level generalised suffix automaton over multiple items (Blumer et al., 1987).

The automaton accepts every contiguous word sequence that occurs in any item. Scanning a text gives
the longest match ending at each word. It is stored in flat arrays, so it is cheap to send to tasks
and many segments of a text (lanes) can be scanned with vectorized operations.
"""

from itertools import pairwise

import numpy as np

from chartferry.llm.arrays import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    find_run_offsets,
)
from chartferry.llm.words import UNKNOWN_INDEX

ROOT, NONE = 0, -1
LANE_WORDS = 128


class SuffixAutomaton:
    """Matches item windows in texts: ``window`` consecutive words, or the entire item if shorter.

    ``words`` holds the concatenated word ids of all items, and ``offsets`` the item boundaries.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray, window: int):
        items = [words[start:end].tolist() for start, end in pairwise(offsets)]
        transitions, links, depths = _build_automaton(items)
        keys = np.fromiter(
            (s << 32 | word for s, edges in enumerate(transitions) for word in edges),
            int,
        )
        targets = np.fromiter(
            (target for edges in transitions for target in edges.values()), np.int32
        )
        order = np.argsort(keys)
        self._moves = keys[order]
        self._targets = targets[order]
        self._links = np.array(links, np.int32)
        self._depths = np.array(depths, np.int32)
        self._pairs = np.unique(_pack_pair_keys(words[:-1], words[1:]))
        self._window = window
        widths = np.minimum(np.diff(offsets), window)
        self._shortest = widths[widths > 0].min(initial=window)
        self._index_windows(words, offsets, widths)

    def find_windows(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a 3 x N array with the start, end and window id of each match in the texts."""
        positions, states, lengths = self._longest_matches(words, offsets)
        window_ids = self._first_window[states]
        matches = [np.empty((3, 0), np.int64)]
        while (active := window_ids != NONE).any():
            positions = positions[active]
            lengths = lengths[active]
            window_ids = window_ids[active]
            widths = self._widths[window_ids]
            matches.append(
                np.stack([positions + 1 - widths, positions + 1, window_ids])[
                    :, widths <= lengths
                ]
            )
            window_ids = self._next_window[window_ids]
        return np.hstack(matches)

    def items_with(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain any of ``window_ids``."""
        unique_ids = np.unique(window_ids)
        starts = self._item_bounds[unique_ids]
        return np.unique(
            self._items[
                concat_ranges(starts, self._item_bounds[unique_ids + 1] - starts)
            ]
        )

    def _longest_matches(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a 3 x N array with the position, state and length of each match.

        Matches too short to contain a window are omitted.
        """
        positions, ends = self._lanes(words, offsets)
        states = np.full_like(positions, ROOT)
        lengths = np.zeros_like(positions)
        matches = [np.empty((3, 0), np.int64)]
        while len(positions):
            # The root has a transition for every known word, so a lane never falls back past it.
            indices, advanced = _search_sorted(
                self._moves, _pack_pair_keys(states, words[positions])
            )
            states = np.where(advanced, self._targets[indices], self._links[states])
            lengths = np.where(advanced, lengths + 1, self._depths[states])
            matches.append(
                np.stack([positions, states, lengths])[
                    :, advanced & (lengths >= self._shortest)
                ]
            )
            positions = positions + advanced
            active = positions < ends
            positions = positions[active]
            ends = ends[active]
            states = states[active]
            lengths = lengths[active]
        return np.hstack(matches)

    def _lanes(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of independent segments that together cover every window.

        A match cannot span a bigram that occurs in no item. Long runs are split with overlap.
        """
        is_known = words != UNKNOWN_INDEX
        bigram_ends = np.flatnonzero(is_known[:-1] & is_known[1:]) + 1
        continues_run = np.zeros(len(words) + 1, bool)
        bigrams = _pack_pair_keys(words[bigram_ends - 1], words[bigram_ends])
        _, continues_run[bigram_ends] = _search_sorted(self._pairs, bigrams)
        continues_run[offsets] = False
        run_offsets = np.flatnonzero(~continues_run)
        is_candidate = is_known[run_offsets[:-1]] & (
            np.diff(run_offsets) >= self._shortest
        )
        starts = run_offsets[:-1][is_candidate]
        ends = run_offsets[1:][is_candidate]
        num_lanes = -((starts - ends) // LANE_WORDS)
        lane_starts = np.repeat(starts, num_lanes) + LANE_WORDS * concat_ranges(
            np.zeros_like(num_lanes), num_lanes
        )
        return lane_starts, np.minimum(
            lane_starts + LANE_WORDS + self._window - 1, np.repeat(ends, num_lanes)
        )

    def _index_windows(
        self, words: np.ndarray, offsets: np.ndarray, widths: np.ndarray
    ) -> None:
        """Assign ids to distinct windows and build each state's linked list of suffix windows."""
        matches = self._longest_matches(words, offsets)
        items = owners(offsets)[matches[0]]
        is_complete = matches[2] >= widths[items]
        states = matches[1][is_complete]
        items = items[is_complete]
        while (too_long := self._depths[self._links[states]] >= widths[items]).any():
            states = np.where(too_long, self._links[states], states)
        keys, window_ids = np.unique(
            _pack_pair_keys(states, widths[items]), return_inverse=True
        )
        self._widths = (keys & 0xFFFFFFFF).astype(np.int32)
        self._items = items[np.argsort(window_ids)].astype(np.int32)
        self._item_bounds = sizes_to_offsets(np.bincount(window_ids))

        window_states = keys >> 32
        run_offsets = find_run_offsets(window_states)
        heads = np.full(len(self._links), NONE, np.int32)
        heads[window_states[run_offsets[:-1]]] = run_offsets[:-1]
        ancestors = np.where(
            heads != NONE, np.arange(len(heads)), np.maximum(self._links, ROOT)
        )
        while (ancestors != ancestors[ancestors]).any():
            ancestors = ancestors[ancestors]
        self._first_window = heads[ancestors]
        self._next_window = np.arange(1, len(keys) + 1, dtype=np.int32)
        self._next_window[run_offsets[1:] - 1] = self._first_window[
            self._links[window_states[run_offsets[:-1]]]
        ]


def _pack_pair_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _search_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the last entry <= each key, and a mask of exact matches."""
    indices = np.searchsorted(sorted_keys, keys, side="right") - 1
    return indices, (
        sorted_keys[indices] == keys if len(sorted_keys) else np.zeros(len(keys), bool)
    )


def _build_automaton(
    items: list[list[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return each state's transitions, suffix link and depth (length of its longest sequence)."""
    transitions, links, depths = [{}], [NONE], [0]

    def add_state(edges: dict[int, int], link: int, depth: int) -> int:
        transitions.append(edges)
        links.append(link)
        depths.append(depth)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Follow an existing transition, cloning the target if it also holds longer sequences."""
        target = transitions[state][word]
        if depths[target] == depths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(transitions[target]), links[target], depths[state] + 1
        )
        while state != NONE and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    for item in items:
        last = ROOT
        for word in item:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, ROOT, depths[last] + 1)
            while state != NONE and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state != NONE:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, depths
