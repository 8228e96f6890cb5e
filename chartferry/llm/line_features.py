"""Extract numeric per-line features that generalize across alphabetic languages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chartferry.llm.arrays import owners, find_run_offsets, sum_runs, splitmix64
from chartferry.llm.words import AT_WHITE_SPACE, Words, split_words

NUM_FEATURES = 22
_BLANK, _LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL, _CONTINUATION = range(8)


def _classify_byte(byte: bytes) -> int:
    if not byte.isascii():
        return _CONTINUATION if byte < b"\xc0" else _LETTER
    checks = {
        _BLANK: byte.isspace(),
        _LETTER: byte.islower(),
        _CAPITAL: byte.isupper(),
        _DIGIT: byte.isdigit(),
        _STOP: byte in b".!?",
        _PAUSE: byte in b",;:'\"()-",
    }
    return next(
        (byte_class for byte_class, is_match in checks.items() if is_match), _SYMBOL
    )


_BYTE_CLASSES = bytes(_classify_byte(bytes([code])) for code in range(256))


@dataclass(frozen=True)
class Lines:
    """Features of the non-blank lines in a batch of documents."""

    features: np.ndarray
    lengths: np.ndarray  # Number of non-whitespace characters per line.
    bounds: (
        np.ndarray
    )  # Offsets: document i spans lines bounds[i] to bounds[i + 1], exclusive.


def extract_line_features(texts: pa.Array) -> Lines:
    """Compute character, repetition and shape features per non-blank line of binary ``texts``."""
    words = split_words(texts, AT_WHITE_SPACE)
    newline_positions = np.flatnonzero(
        np.frombuffer(words.joined, np.uint8) == ord("\n")
    )
    word_offsets = np.unique(
        np.append(0, np.searchsorted(words.starts, newline_positions))
    )
    line_offsets = np.searchsorted(word_offsets, words.bounds)
    starts = words.starts[word_offsets[:-1]]
    ends = words.ends[word_offsets[1:] - 1]
    word_counts = np.diff(word_offsets)

    byte_classes = np.frombuffer(words.joined.translate(_BYTE_CLASSES), np.uint8)
    class_counts = [
        np.add.reduceat(byte_classes == byte_class, starts, dtype=np.int32)
        for byte_class in (_LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL)
    ]
    lengths = sum(class_counts)
    consecutive_repeats, repeats, is_duplicate = _compute_repetition_features(
        words, word_offsets, line_offsets
    )
    # Smooth the denominators so one capital or repeat does not inflate a short line's ratios.
    ratios = [count / (lengths + 20) for count in class_counts[1:]]
    ratios += [consecutive_repeats / (word_counts + 2), repeats / (word_counts + 2)]
    scaled_word_length = np.minimum(lengths / word_counts, 20) / 10
    shape_features = [
        np.minimum(np.log(word_counts), 6) / 6,
        1 / word_counts,
        scaled_word_length,
        np.abs(scaled_word_length - 0.55),
        byte_classes[starts] == _CAPITAL,
        byte_classes[ends - 1] == _STOP,
        byte_classes[ends - 1] == _SYMBOL,
        is_duplicate,
    ]
    return Lines(
        np.column_stack([*ratios, *map(np.sqrt, ratios), *shape_features]),
        lengths,
        line_offsets,
    )


def _compute_repetition_features(
    words: Words, word_offsets: np.ndarray, line_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return each line's consecutive and total word repeat counts, and a duplicate-line flag."""
    token_ids = words.tokens().dictionary_encode().indices.to_numpy()
    line_token_keys = owners(word_offsets) << 32 | token_ids
    consecutive_repeats = sum_runs(
        np.diff(line_token_keys, prepend=-1) == 0, word_offsets
    )
    repeats = sum_runs(np.diff(np.sort(line_token_keys), prepend=-1) == 0, word_offsets)

    line_hashes = sum_runs(splitmix64(token_ids + 1).view(np.int64), word_offsets)
    doc_indices = owners(line_offsets)
    order = np.lexsort((line_hashes, doc_indices))
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[
        order[find_run_offsets(doc_indices[order], line_hashes[order])[:-1]]
    ] = False
    return [consecutive_repeats, repeats, is_duplicate]


def with_neighbour_features(
    features: np.ndarray, line_offsets: np.ndarray
) -> np.ndarray:
    """Stack a bias column with the features of the current, previous and next lines.

    At document boundaries, a line's own features replace those of the missing neighbour.
    """
    line_indices = np.arange(len(features))
    doc_indices = owners(line_offsets)
    prev_indices = np.maximum(line_indices - 1, line_offsets[doc_indices])
    next_indices = np.minimum(line_indices + 1, line_offsets[doc_indices + 1] - 1)
    return np.column_stack(
        [
            np.ones(len(line_indices)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )
