"""Batch text encoding with the ``tokenizers`` library."""

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from chartferry.llm.arrays import sizes_to_offsets, find_run_offsets
from chartferry.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    iter_chunk_slices,
)
from chartferry.llm.words import SPACE

LINE_BYTES = 4_096
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_APOSTROPHE = ord("'")


class TextEncoder:
    """Produces the same token ids as tokenizing each full text, without adding special tokens.

    A byte-level BPE never merges a word's leading space with the preceding text, nor two bytes
    that are not adjacent in any token. For these tokenizers, texts are split at such positions,
    which also splits punctuation and scripts written without spaces. The resulting segments,
    called words here, are deduplicated so that each is tokenized once per batch.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.highest_id = max(vocabulary.values())
        self.by_word = _is_plain_byte_level_bpe(tokenizer, vocabulary)
        self._token_bytes = np.zeros(self.highest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[
            _SPACE_LEAD_BYTES + [token.content.encode()[0] for token in added_tokens]
        ] = False
        self._stay_apart = _splittable_byte_pairs(vocabulary) if self.by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary ``texts`` into a flat array of token ids and per-text offsets."""
        if not self.by_word:
            return self._encode_whole(texts)
        words, text_offsets = self._words(texts)
        word_tokens = to_list_array(*self._encode_words(words.dictionary)).take(
            words.indices
        )
        return word_tokens.values.to_numpy(), word_tokens.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split ``texts`` into a dictionary-encoded array of words and per-text offsets."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
            word_offsets, text_offsets
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all positions and the end, true where a split preserves token ids."""
        can_split = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            can_split[1:-1] = self._stay_apart[
                np.ndarray(len(data) - 1, "<u2", data, strides=1)
            ]
        # Pre-tokenization of whitespace and contractions depends on the surrounding context.
        (two_byte_lead, min_lead, *_, max_lead), end = _SPACE_LEAD_BYTES, len(data)
        for mask, distances in (
            (data == _APOSTROPHE, [0, 1, 2]),
            (data == two_byte_lead, [2]),
            ((data >= min_lead) & (data <= max_lead), [3]),
        ):
            can_split[np.add.outer(distances, np.flatnonzero(mask)).clip(max=end)] = (
                False
            )
        spaces = np.flatnonzero(data[:-1] == SPACE)
        can_split[spaces] = self._opens_word[data[spaces + 1]]
        return can_split

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_encode_whole`, but concatenate the words into lines before tokenizing."""
        data, offsets = to_bytes_and_offsets(words)
        can_concat = self._word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        line_offsets = offsets[
            find_run_offsets(np.cumsum(~can_concat), offsets[:-1] // LINE_BYTES)
        ]
        ids, _ = self._encode_whole(to_binary_array(data, line_offsets))
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(encoding.ids, np.uint32)
            for rows in iter_chunk_slices(texts)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[rows].cast(pa.large_string()).to_pylist(),
                add_special_tokens=False,
            )
        ]
        return np.concatenate(
            [np.empty(0, np.uint32), *ids_per_text]
        ), sizes_to_offsets(list(map(len, ids_per_text)))


def _splittable_byte_pairs(tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split, indexed by little-endian uint16.

    Splits are never allowed inside a character or after ASCII whitespace.
    """
    # Byte-level tokens keep printable Latin-1 as is and map other bytes to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "ignore") for token in tokens
    ]
    # The separator only introduces pairs that are never split anyway.
    data = np.frombuffer(b"\x80\n".join(token_bytes), np.uint8)
    can_split = np.ones((256, 256), bool)
    can_split[data[1:], data[:-1]] = can_split[0x80:0xC0] = can_split[
        :, : SPACE + 1
    ] = False
    return can_split.ravel()


def _is_plain_byte_level_bpe(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Return whether ``tokenizer`` is a plain byte-level BPE with one token character per byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(symbol in vocabulary for symbol in pre_tokenizer.alphabet())
        and all(
            token.content.isascii()
            and not (
                " " in token.content
                or token.lstrip
                or token.rstrip
                or token.single_word
            )
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
