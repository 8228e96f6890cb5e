"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def patience_align(template: Sequence[int], text: Sequence[int]) -> list[Pair]:
    """Return index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing
    subsequence is aligned. Each gap between anchors is then aligned in the same way, since a
    word that repeats in the full sequence may be unique within a gap.
    """
    aligned = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        template_lo, template_hi, text_lo, text_hi = gaps.pop()
        if template_lo == template_hi or text_lo == text_hi:
            continue
        matches = _longest_increasing_subsequence(
            _anchors(template[template_lo:template_hi], text[text_lo:text_hi])
        )
        anchors = [(template_lo + i, text_lo + j) for i, j in matches]
        aligned += anchors
        for i, j in [*anchors, (template_hi, text_hi)] if anchors else ():
            gaps.append((template_lo, i, text_lo, j))
            template_lo, text_lo = i + 1, j + 1
    return sorted(aligned)


def _anchors(template: Sequence[int], text: Sequence[int]) -> list[Pair]:
    """Match words unique in both sequences, or else the rarest shared word's first occurrences."""
    template_counts = Counter(template)
    text_counts = Counter(text)
    text_positions = {word: j for j, word in enumerate(text)}
    shared = [(i, word) for i, word in enumerate(template) if word in text_counts]
    unique = [
        (i, text_positions[word])
        for i, word in shared
        if template_counts[word] == text_counts[word] == 1
    ]
    if unique or not shared:
        return unique
    i, rarest = min(
        shared, key=lambda entry: template_counts[entry[1]] + text_counts[entry[1]]
    )
    return [(i, text.index(rarest))]


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        index = bisect_left(pile_tops, pair[1])
        pile_tops[index : index + 1] = [pair[1]]
        piles[index : index + 1] = [(pair, piles[index - 1] if index else None)]
    reversed_pairs = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]
