"""Score document quality with a conditional random field that labels every line good or bad."""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.arrays import sizes_to_offsets, concat_ranges, sum_runs
from chartferry.llm.batches import to_list_array, with_arrow_columns
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.crf import LinearChainCRF, fit_crf
from chartferry.llm.line_features import (
    NUM_FEATURES,
    extract_line_features,
    with_neighbour_features,
)

DOCUMENTS_PER_CHAIN = 5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    lines_per_document: int = 6,
    penalty: float = 0.3,
) -> LinearChainCRF:
    """Fit the line model to ``labels``, whose ``quality`` is 1 for a good ``doc_id``, else 0.

    Training uses a bounded sample: a run of at most ``lines_per_document`` lines from each of at
    most ``max_documents`` labelled documents, all chosen by hash. Lines inherit their document's
    label. Runs of varying length from several documents are concatenated into one chain, so that
    the model also sees label transitions, and isolated bad lines among good ones.

    Null labels and ids are ignored, and a document with conflicting labels counts as bad.
    With no labelled lines, the model gives every line a probability of 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = F.broadcast(doc_labels.orderBy(*sort_keys).limit(max_documents))
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    runs = with_arrow_columns(
        labelled,
        partial(_sample_line_features, lines_per_document),
        "run array<double>",
        encode_utf8(),
    )
    # Limit again to keep the sample bounded if the documents contain duplicate ids.
    sample = runs.drop("text").orderBy(*sort_keys, "run").limit(max_documents).toArrow()

    features = pc.list_flatten(sample["run"]).to_numpy().reshape(-1, NUM_FEATURES)
    sizes = pc.list_value_length(sample["run"]).to_numpy() // NUM_FEATURES
    line_labels = np.repeat(sample["good"].to_numpy().astype(float), sizes)
    chain_offsets = np.unique(
        np.append(sizes_to_offsets(sizes)[::DOCUMENTS_PER_CHAIN], len(line_labels))
    )
    return fit_crf(
        with_neighbour_features(features, chain_offsets),
        line_labels,
        chain_offsets,
        penalty,
    )


def score_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = 0.5
) -> DataFrame:
    """Add ``line_scores``, ``score`` and ``predicted``, from the text alone and without a shuffle.

    ``line_scores`` holds the forward-backward probability that each non-blank line is good.
    ``score`` is their mean, weighted by line length, and ``predicted`` is 1 if it is at least
    ``threshold``. A null or blank text scores 0. Rows are scored independently, without truncation
    or deduplication. Existing columns with the output names are overwritten, and empty input gives
    empty output.
    """
    output_schema = "line_scores array<double>, score double"
    scored = with_arrow_columns(
        docs, partial(_score_batch, model), output_schema, encode_utf8()
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_line_features(most: int, texts: pa.Array) -> list[pa.Array]:
    lines = extract_line_features(texts)
    line_counts = np.diff(lines.bounds)
    hashes = np.array([zlib.crc32(text) for text in texts.to_pylist()])
    sizes = np.minimum(line_counts, hashes % most + 1)
    start_offsets = hashes // most % (line_counts - sizes + 1)
    sampled = lines.features[concat_ranges(lines.bounds[:-1] + start_offsets, sizes)]
    return [to_list_array(sampled.ravel(), sizes_to_offsets(sizes) * NUM_FEATURES)]


def _score_batch(model: LinearChainCRF, texts: pa.Array) -> list:
    lines = extract_line_features(texts)
    line_scores = model.marginals(
        with_neighbour_features(lines.features, lines.bounds), lines.bounds
    )
    doc_lengths = np.maximum(sum_runs(lines.lengths, lines.bounds), 1)
    # Round off floating-point noise from the matrix product, which varies with position in the batch.
    scores = np.round(
        sum_runs(line_scores * lines.lengths, lines.bounds) / doc_lengths, 10
    )
    return [to_list_array(line_scores, lines.bounds), scores]
