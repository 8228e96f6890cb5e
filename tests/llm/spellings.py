"""Brute-force reference implementation that groups spelling variants by pairwise comparison."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from os.path import commonprefix


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_length = len(commonprefix([shorter, longer]))
    is_substitution = len(shorter) == len(longer)
    return (
        left != right
        and shorter[prefix_length + is_substitution :] == longer[prefix_length + 1 :]
    )


def brute_force_groups(
    words: Iterable[str], min_length=7, min_count=2, min_ratio=10
) -> list[tuple]:
    counts = Counter(word for word in words if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    words_by_length = defaultdict(list)
    for word in counts:
        words_by_length[len(word)].append(word)
    neighbours, corrections = {}, {}
    for word, n in counts.items():
        candidates = (
            candidate
            for delta in (-1, 0, 1)
            for candidate in words_by_length[len(word) + delta]
        )
        neighbours[word] = [
            candidate for candidate in candidates if is_one_edit_apart(word, candidate)
        ]
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= min_ratio * n else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]
