"""Train a language model on a corpus and use it to score documents.

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
Frequent tokens have their own embeddings in the log-bilinear model. All other tokens share the
embeddings of their hash bucket, whose probability is split among its tokens in proportion to their
add-one smoothed counts in the full training corpus. The first bucket has one extra pseudocount for
unseen words, so every next-token distribution sums to one.
"""

import copy
import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.arrays import sizes_to_offsets, concat_ranges, sum_runs, splitmix64
from chartferry.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    iter_chunk_slices,
    with_arrow_columns,
)
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.log_bilinear import Hyperparameters, LogBilinear
from chartferry.llm.vectors import as_matrix
from chartferry.llm.words import (
    AT_WHITE_SPACE,
    UNKNOWN_INDEX,
    lookup_token_indices,
    split_words,
)
from chartferry.scratch import released_afterwards, shuffles_released, stage
from chartferry.session import MAX_TASKS

UNSEEN = 0
MAX_PLAIN_TOKEN_LENGTH = 64
COUNTING_CHUNK_SIZE = 8 << 20
# Maximum number of model replicas or partial sums that one task, or the driver, aggregates.
FAN_IN = 8
_PRECISION = 1 << 24
_SUMS_SCHEMA = "task int, copies long, sums array<long>"
_BYTE_FACTORS = splitmix64(np.arange(1, 257)).view(np.int64)


@dataclass(frozen=True)
class CommonTokens:
    """The top tokens and their counts, by descending frequency. Only these are sent to tasks."""

    tokens: pa.Array
    counts: np.ndarray


@dataclass(frozen=True)
class Alphabet:
    """The model's symbol vocabulary: non-empty hash buckets, followed by the embedded tokens.

    ``shares`` holds the add-one smoothed count of each symbol.
    """

    embedded: pa.Array
    of_bucket: np.ndarray
    shares: np.ndarray

    def symbols(self, tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Map each token to its symbol id, given its rank among the most frequent tokens."""
        in_tail = (ranks == UNKNOWN_INDEX) | (ranks >= len(self.embedded))
        symbols = ranks + (len(self.shares) - len(self.embedded))
        symbols[in_tail] = self.of_bucket[
            _hash_to_buckets(tokens.filter(in_tail), len(self.of_bucket))
        ]
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has the ``count`` of every distinct training ``token``."""

    network: LogBilinear
    common: CommonTokens
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: Alphabet


def train_language_model(
    docs: DataFrame,
    embedded_tokens: int = 4_096,
    common_tokens: int = 1 << 17,
    settings: Hyperparameters = Hyperparameters(),
    shard_tokens: int = 2_000_000,
    tail_buckets: int = 256,
) -> LanguageModel:
    """Count and train on every token in ``docs``. The result is independent of input partitioning.

    Rows are hash-partitioned by ``doc_id`` and text into shards of about ``shard_tokens`` tokens.
    Each round trains one model replica per shard on a subset of shards, then averages the replicas.
    The first round uses a single shard, because replicas trained from scratch would diverge, and
    each later round uses four times as many. ``common_tokens`` limits how many token counts are
    sent to tasks rather than joined, and does not affect the result.

    Null text yields a single end token. Rows are not deduplicated. When choosing tokens to embed,
    frequency ties are broken by byte order. Other columns are ignored, and empty input produces a
    uniform model.
    """
    texts = docs.select(
        F.xxhash64("doc_id", encode_utf8()).alias("luck"), encode_utf8().alias("text")
    )
    partial_counts_df = texts.select("text").mapInArrow(
        _count_tokens, "token binary, count long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, distinct_tokens = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    top_table = _top_tokens(counts_df, max(common_tokens, embedded_tokens))
    tokens, top_counts = (column.combine_chunks() for column in top_table.columns)
    common = CommonTokens(tokens.cast(pa.large_binary()), top_counts.to_numpy())

    alphabet = _build_alphabet(counts_df, common, embedded_tokens, tail_buckets)
    network = LogBilinear(alphabet.shares, settings)
    num_shards = min(math.ceil(total_tokens / shard_tokens), MAX_TASKS)
    with released_afterwards(docs.sparkSession), shuffles_released(docs.sparkSession):
        symbols_df = texts.mapInArrow(
            partial(_encode_symbols, alphabet), "luck long, symbols binary"
        )
        _train_in_rounds(network, stage(symbols_df), num_shards)
    return LanguageModel(
        network, common, counts_df, total_tokens, distinct_tokens, alphabet
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each document.

    ``score`` comes from the trained model, and ``base_score`` from an add-one smoothed unigram
    model of the same corpus. ``n_known`` counts tokens seen in training. Common tokens are scored
    map-side; the rest are first scored as unseen, then corrected by a join with the token counts.

    Null or empty text yields a single end token. Each row is scored independently and in full,
    regardless of its id or length. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    fields = (
        "n_tokens long, n_known long, base double, score double, uncommon array<binary>"
    )
    score_fn = partial(_score_batch, model.network, model.common, model.alphabet)
    texts = docs.select("doc_id", "text")
    scored_df = with_arrow_columns(
        texts, score_fn, f"{fields}, if_seen array<float>", encode_utf8()
    )
    staged_df = stage(
        scored_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    uncommon_df = staged_df.selectExpr(
        "row", "inline(arrays_zip(uncommon, if_seen)) AS (token, if_seen)"
    )
    corrections_df = (
        uncommon_df.join(model.counts, "token")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(F.col("count") + 1)), F.sum("if_seen"))
        .toDF("row", "known", "shares", "change")
    )
    n_matched = F.coalesce("known", F.lit(0))
    log_count_sum = F.coalesce("shares", F.lit(0.0))
    smoothed_total = model.train_tokens + model.distinct_tokens + 1
    return staged_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (staged_df.n_known + n_matched).alias("n_known"),
        (
            staged_df.base
            + log_count_sum
            - staged_df.n_tokens * math.log10(smoothed_total)
        ).alias("base_score"),
        (staged_df.score + log_count_sum + F.coalesce("change", F.lit(0.0))).alias(
            "score"
        ),
    )


def _top_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent tokens and their counts.

    Prefiltering with a log-scale histogram of the counts avoids sorting most of the vocabulary.
    """
    count_bin = F.floor(4 * F.log2("count"))
    min_bin = 0
    cumulative_size = 0
    for min_bin, bin_size in sorted(
        counts_df.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + bin_size) >= limit:
            break
    return (
        counts_df.filter(count_bin >= min_bin)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


def _build_alphabet(
    counts_df: DataFrame, common: CommonTokens, num_embedded: int, buckets: int
) -> Alphabet:
    embedded = pa.concat_arrays([common.tokens[:num_embedded]])
    sum_partition = partial(_sum_bucket_counts, embedded, buckets)
    sums_df = (
        counts_df.mapInArrow(sum_partition, "bucket long, shares long")
        .groupBy("bucket")
        .sum("shares")
    )
    bucket_counts = np.zeros(buckets, np.int64)
    bucket_counts[UNSEEN] = 1
    for bucket, smoothed_count in sums_df.collect():
        bucket_counts[bucket] += smoothed_count
    bucket_to_symbol = np.where(
        bucket_counts > 0, np.cumsum(bucket_counts > 0) - 1, UNSEEN
    )
    return Alphabet(
        embedded,
        bucket_to_symbol,
        np.append(bucket_counts[bucket_counts > 0], common.counts[:num_embedded] + 1),
    )


def _sum_bucket_counts(
    embedded: pa.Array, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bucket_counts = np.zeros(buckets, np.int64)
    for batch in batches:
        tail = batch.filter(
            lookup_token_indices(embedded, batch["token"].cast(embedded.type))
            == UNKNOWN_INDEX
        )
        np.add.at(
            bucket_counts,
            _hash_to_buckets(tail["token"], buckets),
            tail["count"].to_numpy() + 1,
        )
    yield pa.record_batch({"bucket": np.arange(buckets), "shares": bucket_counts})


def _hash_to_buckets(tokens: pa.Array, buckets: int) -> np.ndarray:
    """Assign each token to a bucket by hashing all of its bytes."""
    if not len(tokens):
        return np.empty(0, np.intp)
    data, offsets = to_bytes_and_offsets(tokens)
    sizes = np.diff(offsets)
    factors = _BYTE_FACTORS[concat_ranges(np.zeros_like(sizes), sizes) & 0xFF]
    return (splitmix64(sum_runs(factors * data, offsets) + sizes) % buckets).astype(
        np.intp
    )


def _train_in_rounds(network: LogBilinear, texts: DataFrame, num_shards: int) -> None:
    """Train ``network`` in place. Tasks return fixed-point values so sums are order-independent."""
    sharded_df = texts.withColumn(
        "shard", F.pmod("luck", F.lit(max(num_shards, 1))).cast("int")
    )
    roots = np.zeros_like(network.weights)
    first_shard = 0
    round_size = 1
    while first_shard < num_shards:
        round_size = min(round_size, num_shards - first_shard)
        round_df = sharded_df.filter(
            F.col("shard").between(first_shard, first_shard + round_size - 1)
        )
        sorted_df = round_df.repartitionById(round_size, "shard").sortWithinPartitions(
            "luck"
        )
        sums_df = sorted_df.mapInArrow(
            partial(_train_shard, network, roots), _SUMS_SCHEMA
        )
        num_partitions = round_size
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            sums_df = sums_df.repartitionById(num_partitions, "task").mapInArrow(
                _sum_batches, _SUMS_SCHEMA
            )
        for total in _sum_batches(sums_df.toArrow().to_batches()):
            mean = total["sums"].values.to_numpy() / (
                total["copies"][0].as_py() * _PRECISION
            )
            network.weights, roots = np.split(mean.astype(np.float32), 2)
        first_shard = first_shard + round_size
        round_size = 4 * round_size


def _to_sums_batch(num_replicas: int, values: np.ndarray) -> pa.RecordBatch:
    partition_id = pa.array(
        [TaskContext.get().partitionId() if TaskContext.get() else 0], pa.int32()
    )
    return pa.record_batch(
        {"task": partition_id, "copies": [num_replicas], "sums": [values]}
    )


def _sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    num_replicas, total = 0, 0
    for batch in filter(len, batches):
        num_replicas += pc.sum(batch["copies"]).as_py()
        total += as_matrix(batch["sums"]).sum(axis=0)
    if num_replicas:
        yield _to_sums_batch(num_replicas, total)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat token array and each document's offsets into it.

    The end token is the empty string, and an overlong word is replaced by a space followed by its
    SHA-256 digest. Neither can collide with a real word.
    """
    words = split_words(texts, AT_WHITE_SPACE)
    sizes = np.insert(words.ends - words.starts, words.bounds[1:], 0)
    tokens = to_binary_array(
        words.folded.translate(None, b" "), sizes_to_offsets(sizes)
    )
    if (is_long := sizes > MAX_PLAIN_TOKEN_LENGTH).any():
        digests = (
            hashlib.sha256(word).digest() for word in tokens.filter(is_long).to_pylist()
        )
        hashed_tokens = pa.array([b" " + digest for digest in digests], tokens.type)
        tokens = pc.replace_with_mask(tokens, is_long, hashed_tokens)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], COUNTING_CHUNK_SIZE):
            tokens, counts = pc.value_counts(
                _tokenize(batch["text"][row_slice])[0]
            ).flatten()
            yield pa.record_batch({"token": tokens.cast(pa.binary()), "count": counts})


def _encode_symbols(
    alphabet: Alphabet, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dtype = np.min_scalar_type(len(alphabet.shares))
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            tokens, offsets = _tokenize(batch["text"][row_slice])
            symbols = alphabet.symbols(
                tokens, lookup_token_indices(alphabet.embedded, tokens)
            ).astype(dtype)
            packed = to_binary_array(symbols, offsets * dtype.itemsize).cast(
                pa.binary()
            )
            yield pa.record_batch({"luck": batch["luck"][row_slice], "symbols": packed})


def _train_shard(
    start: LogBilinear, roots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a replica of ``start`` on one shard and yield its weights, then the updated ``roots``.

    ``roots`` is the optimizer state: the square roots of the accumulated squared gradients.
    """
    network = copy.copy(start)
    squared_grad_sums = roots * roots
    rng = None
    dtype = np.min_scalar_type(network.symbols)
    for batch in filter(len, batches):
        rng = rng or np.random.default_rng(batch["shard"][0].as_py())
        for row_slice in iter_chunk_slices(batch["symbols"]):
            data, offsets = to_bytes_and_offsets(batch["symbols"][row_slice])
            symbols = data.view(dtype).astype(np.int32)
            contexts = network.contexts(symbols, offsets // dtype.itemsize)
            network.train(contexts, symbols, squared_grad_sums, rng)
    if rng:
        state = np.concatenate([network.weights, np.sqrt(squared_grad_sums)])
        yield _to_sums_batch(1, np.rint(state * _PRECISION).astype(np.int64))


def _score_batch(
    network: LogBilinear, common: CommonTokens, alphabet: Alphabet, texts: pa.Array
) -> list:
    """Return each document's token counts, partial scores and tokens that need a count lookup.

    Each of those tokens has a score correction to apply if it was seen in training.
    """
    tokens, offsets = _tokenize(texts)
    ranks = lookup_token_indices(common.tokens, tokens)
    symbols = alphabet.symbols(tokens, ranks)
    log_counts = np.log10(np.append(common.counts, 0) + 1)[ranks]
    contexts = network.contexts(symbols, offsets)
    is_uncommon = ranks == UNKNOWN_INDEX

    def compute_log10_prob_per_count(
        target_contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        log_probs = (
            network.log_probabilities(target_contexts, targets)
            - np.log(alphabet.shares)[targets]
        )
        return log_probs / math.log(10)

    token_scores = compute_log10_prob_per_count(contexts, symbols)
    unseen_scores = compute_log10_prob_per_count(
        contexts[is_uncommon], np.full(is_uncommon.sum(), UNSEEN)
    )
    corrections = token_scores[is_uncommon] - unseen_scores
    token_scores[is_uncommon] = unseen_scores
    n_tokens = np.diff(offsets)
    n_uncommon = sum_runs(is_uncommon, offsets)
    return [
        n_tokens,
        n_tokens - n_uncommon,
        sum_runs(log_counts, offsets),
        sum_runs(token_scores + log_counts, offsets),
        to_list_array(
            tokens.filter(is_uncommon).cast(pa.binary()), sizes_to_offsets(n_uncommon)
        ),
        to_list_array(corrections.astype(np.float32), sizes_to_offsets(n_uncommon)),
    ]
