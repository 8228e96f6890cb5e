"""Tokenize batches of UTF-8 text into lowercase words without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartferry.llm.arrays import sizes_to_offsets
from chartferry.llm.batches import to_binary_array

SPACE = ord(" ")
UNKNOWN_INDEX = -1

# Translation tables that lowercase A-Z and replace each separator with a space.
_BYTES = [bytes([code]) for code in range(256)]
AT_WHITE_SPACE = b"".join(b" " if byte.isspace() else byte.lower() for byte in _BYTES)
AT_PUNCTUATION = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words. Positions are byte offsets into ``joined``."""

    joined: bytes  # Concatenated texts, each followed by a newline.
    folded: bytes  # ``joined`` with the translation table applied.
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # Text i spans word indices [bounds[i], bounds[i + 1]).

    def tokens(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return to_binary_array(
            self.folded.translate(None, b" "), sizes_to_offsets(self.ends - self.starts)
        )

    def ids(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``UNKNOWN_INDEX`` if absent."""
        return lookup_token_indices(vocabulary, self.tokens())

    def code_points(self, text_index: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert ``byte_offsets`` to code point offsets relative to the start of their text."""
        start = self.text_starts[text_index]
        text_bytes = np.frombuffer(self.joined, np.uint8)[
            start : self.text_starts[text_index + 1]
        ]
        continuations = np.flatnonzero((text_bytes & 0xC0) == 0x80)
        return (
            byte_offsets - start - np.searchsorted(continuations, byte_offsets - start)
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split non-null binary ``texts`` into words using ``AT_WHITE_SPACE`` or ``AT_PUNCTUATION``."""
    joined = b"\n".join([*texts.to_pylist(), b""])
    folded = joined.translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(folded, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return Words(
        joined, folded, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def lookup_token_indices(vocabulary: pa.Array, tokens: pa.Array) -> np.ndarray:
    """Return each token's index in ``vocabulary``, or ``UNKNOWN_INDEX`` if absent."""
    return pc.index_in(tokens, value_set=vocabulary).fill_null(UNKNOWN_INDEX).to_numpy()
