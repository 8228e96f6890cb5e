"""A SentencePiece model as tasks use it: its pieces, and encoding that remembers words."""

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from chartferry.llm.arrays import sizes_to_offsets
from chartferry.llm.batches import to_binary_array, to_bytes_and_offsets, to_list_array

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
WORD_CACHE_SIZE = 250_000
PAIR_CACHE_SIZE = 80_000
MAX_CACHED_WORD_LENGTH = 64

# Appended to a model, this protocol buffer overrides its normaliser: no character map, no added
# leading space, no squeezing of spaces. Any part of a normalised text can then be encoded.
_NO_NORMALISATION_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"

Segmenter = Callable[[bytes], list[int]]


class PieceVocabulary:
    """A model with byte fallback, none of whose pieces reaches from one word into the next."""

    def __init__(self, model: bytes):
        self._whole = SentencePieceProcessor(model_proto=model)
        self._parts = parts = SentencePieceProcessor(
            model_proto=model + _NO_NORMALISATION_SPEC
        )
        self._remembered: dict[bytes, bytes] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        surfaces = [b""] * parts.get_piece_size()
        for number in range(len(surfaces)):
            piece = parts.id_to_piece(number)
            if parts.is_byte(number):
                surfaces[number] = bytes([int(piece.strip("<>"), 16)])
            elif not (parts.is_control(number) or parts.is_unknown(number)):
                surfaces[number] = piece.replace(WORD_START, " ").encode()
                self._ids[surfaces[number].decode()] = number
                self.scores[surfaces[number].decode()] = parts.get_score(number)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._adds_space = self._whole.normalize("a").startswith(WORD_START)
        self.longest = max(map(len, self._ids))
        # The texts that some longer piece starts with.
        self.stems = {
            piece[:end] for piece in self._ids for end in range(1, len(piece))
        }
        if not parts.is_byte(parts.piece_to_id("<0x00>")):
            raise ValueError(
                "The model has no byte fallback, so it cannot encode every text."
            )
        if any(" " in piece.lstrip(" ") for piece in self._ids):
            raise ValueError("The model has pieces that span several words.")

    def normalise(self, text: bytes) -> bytes:
        """A whole text as the model segments it, with a plain space for each word-start mark."""
        return (self._whole.normalize(text) or b"").replace(WORD_START.encode(), b" ")

    def ids_of(self, piece: str) -> list[int]:
        """The id of a piece, or the ids of the bytes of a character that is no piece."""
        return [self._ids[piece]] if piece in self._ids else self._parts.encode(piece)

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the model, given just these two pieces' text, would cut it into them."""
        if (allowed := self._pairs.get((left, right))) is None:
            if len(self._pairs) >= PAIR_CACHE_SIZE:
                self._pairs.clear()
            allowed = self._parts.encode(left + right) == self.ids_of(
                left
            ) + self.ids_of(right)
            self._pairs[left, right] = allowed
        return allowed

    def encode(
        self, normalised: list[bytes], segment: Segmenter | None = None
    ) -> pa.Array:
        """One list of ids per text. Words not met before go to ``segment``, or to the library."""
        joined = b"".join(normalised)
        text_bounds = sizes_to_offsets([len(text) for text in normalised])
        spaces = np.frombuffer(joined, np.uint8) == ord(" ")
        starts_word = np.zeros(len(joined) + 1, bool)
        starts_word[1:-1] = spaces[1:] & ~spaces[:-1]
        starts_word[text_bounds] = True
        word_bounds = np.flatnonzero(starts_word)
        words = to_binary_array(joined, word_bounds).dictionary_encode()
        encoded = pa.array(
            self._encode_words(words.dictionary, segment), pa.large_binary()
        )
        ids, id_bounds = to_bytes_and_offsets(encoded.take(words.indices))
        firsts = id_bounds[np.searchsorted(word_bounds, text_bounds)]
        return to_list_array(ids.view(np.int32), firsts // 4)

    def decode(self, id_lists: pa.Array) -> list[bytes]:
        """The bytes of each list. Control ids, null ids and ids out of range add nothing."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        known = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._parts.unk_id()
        )
        data, byte_bounds = to_bytes_and_offsets(self._surfaces.take(known))
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = to_binary_array(data, byte_bounds[sizes_to_offsets(sizes)]).to_pylist()
        added = b" " if self._adds_space else b""
        return [text.removeprefix(added) for text in texts]

    def _encode_words(
        self, distinct: pa.Array, segment: Segmenter | None
    ) -> list[bytes]:
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._remembered.get, words))
        new = [place for place, ids in enumerate(encoded) if ids is None]
        if len(self._remembered) + len(new) > WORD_CACHE_SIZE:
            self._remembered.clear()
        unknown = [words[place] for place in new]
        found = (
            map(segment, unknown)
            if segment
            else self._parts.encode(unknown, num_threads=1)
        )
        for place, ids in zip(new, found):
            encoded[place] = array("i", ids).tobytes()
            if len(words[place]) <= MAX_CACHED_WORD_LENGTH:
                self._remembered[words[place]] = encoded[place]
        return encoded
