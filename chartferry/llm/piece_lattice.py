"""The piece lattice for one chunk of text, and the max-plus algebra that combines chunks.

A sequence of pieces is a model's encoding of its text if and only if each adjacent pair re-encodes
to itself (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
The encoding is therefore the best path through a lattice in which an edge's weight is its piece's
score, or minus infinity if that piece may not follow the previous one. The state at a boundary
between two chunks is the piece that covers the last character before the boundary.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np

from chartferry.llm.piece_vocabulary import PieceVocabulary

Piece = tuple[int, int]


class ChunkLattice:
    """The lattice for ``body``, with at least a piece's length of context ``before`` and ``after``.

    A seam is a forced token boundary: a position that no piece spans, such as the start of a word.
    The text between a chunk's first and last seam adds the same score to every path, so the
    transfer matrix needs only the two ends. The backtrace also searches each interior word's lattice.
    """

    def __init__(self, vocabulary: PieceVocabulary, before: str, body: str, after: str):
        self._vocabulary = vocabulary
        self._may_follow = vocabulary.may_follow
        self._text, self._seam = before + body + after, -1
        start, end = len(before), len(before) + len(body)
        self._interior = ""
        if (first := self._first_seam(start, end)) is not None:
            last = next(
                pos for pos in range(end - 1, first - 1, -1) if self._is_seam(pos)
            )
            self._interior = self._text[first:last]
            self._seam = first
            self._text = self._text[:first] + self._text[last:]
        self._end = end - len(self._interior)
        self._entries, self._exits = self._states(start), self._states(self._end)

    def transfer_matrix(self) -> np.ndarray:
        """Compute the best path score from each entry state to each exit state."""
        identity = np.where(np.eye(len(self._entries), dtype=bool), 0.0, -np.inf)
        matrix = np.full((len(self._entries), len(self._exits)), -np.inf)
        for piece, scores in self._sweep(dict(zip(self._entries, identity))):
            if piece[1] >= self._end:
                matrix[:, self._exits.index(piece)] = scores
        return matrix

    def backtrace(self, entry_state: int, exit_state: int) -> np.ndarray:
        """Return the best path's ids after ``entry_state``, up to and including ``exit_state``."""
        scores_by_end = defaultdict(dict)
        for (start, end), score in self._sweep({self._entries[entry_state]: 0.0}):
            scores_by_end[end][start] = score
        reversed_ids = []
        start, end = self._exits[exit_state]
        while (start, end) != self._entries[entry_state]:
            reversed_ids.append(self._vocabulary.ids_of(self._text[start:end]))
            if start == self._seam:
                segmenter = partial(best_path, self._vocabulary)
                (interior_ids,) = self._vocabulary.encode(
                    [self._interior.encode()], segmenter
                )
                reversed_ids.append(interior_ids.values.to_numpy())
            predecessors = self._arrivals(scores_by_end[start], start, end)
            start, end = max(predecessors, key=predecessors.get), start
        return np.concatenate([[], *reversed(reversed_ids)]).astype(np.int32)

    def _sweep(self, entry_scores: dict) -> Iterator[tuple[Piece, np.ndarray | float]]:
        """Run the Viterbi forward pass, yielding each reachable piece and its best path scores."""
        scores_by_end = defaultdict(dict)
        for (start, end), scores in entry_scores.items():
            scores_by_end[end][start] = scores
        while scores_by_end:
            position = min(scores_by_end)
            incoming = scores_by_end.pop(position)
            yield from (
                ((start, position), scores) for start, scores in incoming.items()
            )
            for end in self._ends(position) if position < self._end else ():
                if predecessors := self._arrivals(incoming, position, end):
                    piece_score = self._vocabulary.scores.get(
                        self._text[position:end], 0.0
                    )
                    scores_by_end[end][position] = (
                        reduce(np.maximum, predecessors.values()) + piece_score
                    )

    def _arrivals(self, incoming: dict, start: int, end: int) -> dict:
        """Filter ``incoming`` to the valid predecessors of the piece from ``start`` to ``end``."""
        piece = self._text[start:end]
        if start == self._seam:
            return incoming if self._may_follow("", piece) else {}
        return {
            prev_start: scores
            for prev_start, scores in incoming.items()
            if self._may_follow(self._text[prev_start:start], piece)
        }

    def _ends(self, start: int) -> list[int]:
        limit = self._seam if start < self._seam else len(self._text)
        max_end = min(start + self._vocabulary.longest, limit)
        pieces = self._vocabulary.scores
        multi_char_ends = [
            end
            for end in range(start + 2, max_end + 1)
            if self._text[start:end] in pieces
        ]
        return [start + 1, *multi_char_ends]

    def _states(self, boundary: int) -> list[Piece]:
        starts = range(max(boundary - self._vocabulary.longest, 0), boundary)
        spans = [
            (start, end)
            for start in starts
            for end in self._ends(start)
            if end >= boundary
        ]
        return spans or [(0, 0)]

    def _is_seam(self, position: int) -> bool:
        return all(end == position for _, end in self._states(position))

    def _first_seam(self, start: int, end: int) -> int | None:
        max_end = max(piece_end for _, piece_end in self._states(start))
        for position in range(start, end):
            if max_end == position:
                return position
            max_end = max(max_end, self._ends(position)[-1])
        return None


def best_path(vocabulary: PieceVocabulary, word: bytes) -> list[int]:
    """Return the ids on the Viterbi path of a word, which lies between two forced boundaries."""
    text = word.decode()
    scores = vocabulary.scores
    may_follow = vocabulary.may_follow
    # The lattice edges that end at each position, as (cumulative score, piece, backpointer).
    edges_by_end = [[(0.0, "", None)], *([] for _ in text)]
    for start in range(len(text)):
        for end in range(start + 1, len(text) + 1):
            piece, best = text[start:end], None
            if piece in scores or end == start + 1:
                for edge in edges_by_end[start]:
                    if (best is None or edge[0] > best[0]) and may_follow(
                        edge[1], piece
                    ):
                        best = edge
                if best:
                    edges_by_end[end].append(
                        (best[0] + scores.get(piece, 0.0), piece, best)
                    )
            if piece not in vocabulary.stems:
                break
    reversed_ids, (_, piece, backpointer) = [], max(
        edges_by_end[-1], key=lambda edge: edge[0]
    )
    while backpointer:
        reversed_ids += reversed(vocabulary.ids_of(piece))
        _, piece, backpointer = backpointer
    return reversed_ids[::-1]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two consecutive transfer matrices with the associative max-plus product."""
    return (left[:, :, None] + right).max(axis=1)


def find_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every chunk boundary, from a text's start to its end.

    Adjacent matrices are multiplied in a tree reduction. A top-down pass then uses each node's
    entry and exit states to choose the state between its two children.
    """
    levels = [matrices]
    while len(top := levels[-1]) > 1:
        levels.append([reduce(max_plus, top[i : i + 2]) for i in range(0, len(top), 2)])
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        child_states = states[:1]
        for node, (entry_state, exit_state) in enumerate(zip(states, states[1:])):
            if 2 * node + 1 < len(level):
                child_states.append(
                    int(
                        (
                            level[2 * node][entry_state]
                            + level[2 * node + 1][:, exit_state]
                        ).argmax()
                    )
                )
            child_states.append(exit_state)
        states = child_states
    return states
