"""SentencePiece encoding and decoding, with large documents distributed across tasks."""

import os
from collections.abc import Iterable, Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import temp_column_name, with_arrow_columns
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.piece_lattice import ChunkLattice, find_boundary_states
from chartferry.llm.piece_vocabulary import PieceVocabulary
from chartferry.scratch import stage
from chartferry.session import estimate_task_count

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_BYTES_PER_TASK = 8 << 20
_CHUNK_SCHEMA = "row long, number long, before string, body string, after string"
_STATE_SCHEMA = "row long, number long, entry long, exit long"


def load_vocabulary(model_path: str | None = None) -> PieceVocabulary:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return PieceVocabulary(path.read_bytes())


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    large_doc_bytes: int = 32_768,
    chunk_characters: int = 8_192,
) -> DataFrame:
    """Add ``token_ids``, the model's encoding of the full text, without BOS or EOS tokens.

    Also adds ``round_trip``, which indicates whether decoding the ids reproduces the text exactly.

    A text of up to ``large_doc_bytes`` is encoded without a shuffle. A longer one is split every
    ``chunk_characters``, even within a word. Each chunk yields a transfer matrix between the
    states at its two boundaries, a max-plus scan over a document's matrices resolves every boundary
    state, and each chunk is then backtraced independently. Neither size setting affects the ids.

    A null or empty text has no ids. Every row is encoded independently, including duplicates.
    The model produces no ties. Existing columns with the output names are replaced, and an empty
    input produces an empty DataFrame.
    """
    is_large = F.length(encode_utf8()) > large_doc_bytes
    schema = "token_ids array<int>, round_trip boolean"
    small_encoded = with_arrow_columns(
        docs.filter(~is_large),
        partial(_encode_batch, vocabulary),
        schema,
        encode_utf8(),
    )
    row_col = temp_column_name()
    ids_col = temp_column_name()
    large_docs = stage(
        docs.filter(is_large).withColumn(row_col, F.monotonically_increasing_id())
    )
    ids_by_row = _encode_in_chunks(
        large_docs.select(row_col, encode_utf8()), vocabulary, chunk_characters
    ).toDF(row_col, ids_col)
    joined = large_docs.join(ids_by_row, row_col, "left")
    with_ids = joined.withColumn("token_ids", F.coalesce(ids_col, F.array())).drop(
        row_col, ids_col
    )
    check = partial(_check_round_trip, vocabulary)
    large_encoded = with_arrow_columns(
        with_ids, check, "round_trip boolean", encode_utf8(), F.col("token_ids")
    )
    return small_encoded.unionByName(large_encoded)


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, which is empty for a null list.

    The result reflects the model's normalisation. In particular U+2581, SentencePiece's
    word-start marker, is decoded as a space.
    """
    decode = partial(_decode_batch, vocabulary)
    return with_arrow_columns(
        encoded, decode, "decoded_text string", F.col("token_ids")
    )


def _encode_in_chunks(
    texts: DataFrame, vocabulary: PieceVocabulary, size: int
) -> DataFrame:
    """Return token ids by row id. The task resolving boundaries receives matrices, not texts."""
    raw_chunks = texts.mapInArrow(
        partial(_split_into_chunks, vocabulary, size), _CHUNK_SCHEMA
    )
    chunks = raw_chunks.repartition(
        estimate_task_count(texts, CHUNK_BYTES_PER_TASK), "row", "number"
    )
    text_cols = [F.col(name) for name in ("body", "before", "after")]
    compute_matrices = partial(_compute_transfer_matrices, vocabulary)
    matrices = with_arrow_columns(
        chunks, compute_matrices, "entries int, matrix array<double>", *text_cols
    )
    states = (
        matrices.drop(*text_cols)
        .groupBy("row")
        .applyInArrow(_resolve_chunk_states, _STATE_SCHEMA)
    )
    encoded_chunks = with_arrow_columns(
        chunks.join(states, ["row", "number"]),
        partial(_backtrace, vocabulary),
        "ids array<int>",
        *text_cols,
        F.col("entry"),
        F.col("exit"),
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "ids")))
    return encoded_chunks.groupBy("row").agg(F.flatten(sorted_chunks.ids))


def _encode_batch(vocabulary: PieceVocabulary, texts: pa.Array) -> list[pa.Array]:
    id_lists = vocabulary.encode(
        [vocabulary.normalise(text) for text in texts.to_pylist()]
    )
    return [id_lists, *_check_round_trip(vocabulary, texts, id_lists)]


def _check_round_trip(
    vocabulary: PieceVocabulary, texts: pa.Array, id_lists: pa.Array
) -> list[pa.Array]:
    return [pc.equal(pa.array(vocabulary.decode(id_lists), texts.type), texts)]


def _decode_batch(vocabulary: PieceVocabulary, id_lists: pa.Array) -> list[list[str]]:
    return [[text.decode(errors="replace") for text in vocabulary.decode(id_lists)]]


def _split_into_chunks(
    vocabulary: PieceVocabulary, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_id, raw_text in zip(*batch.columns):
            text = vocabulary.normalise(raw_text.as_py()).decode()
            chunks = [
                {
                    "row": row_id.as_py(),
                    "number": start // size,
                    "before": text[max(start - vocabulary.longest, 0) : start],
                    "body": text[start : start + size],
                    "after": text[start + size : start + size + vocabulary.longest],
                }
                for start in range(0, len(text), size)
            ]
            if chunks:
                yield pa.RecordBatch.from_pylist(chunks)


def _compute_transfer_matrices(vocabulary: PieceVocabulary, *columns: pa.Array) -> list:
    # Cached because chunks from a long run of one character are both the slowest and identical.
    @cache
    def compute_matrix(body: str, before: str, after: str) -> np.ndarray:
        return ChunkLattice(vocabulary, before, body, after).transfer_matrix()

    matrices = list(map(compute_matrix, *(column.to_pylist() for column in columns)))
    return [
        [len(matrix) for matrix in matrices],
        [matrix.ravel() for matrix in matrices],
    ]


def _resolve_chunk_states(chunks: pa.Table) -> pa.Table:
    sorted_chunks = chunks.sort_by("number")
    matrices = [
        matrix.values.to_numpy().reshape(num_entries.as_py(), -1)
        for num_entries, matrix in zip(
            sorted_chunks["entries"], sorted_chunks["matrix"]
        )
    ]
    states = find_boundary_states(matrices)
    join_keys = {"row": sorted_chunks["row"], "number": sorted_chunks["number"]}
    return pa.table(join_keys | {"entry": states[:-1], "exit": states[1:]})


def _backtrace(vocabulary: PieceVocabulary, *columns: pa.Array) -> list:
    @cache
    def backtrace_chunk(body: str, before: str, after: str, *states: int) -> np.ndarray:
        return ChunkLattice(vocabulary, before, body, after).backtrace(*states)

    return [list(map(backtrace_chunk, *(column.to_pylist() for column in columns)))]
