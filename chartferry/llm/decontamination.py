"""Detect and remove benchmark contamination in training documents."""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.llm.arrays import merge_spans, find_run_offsets
from chartferry.llm.batches import temp_column_name, with_arrow_columns
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.sieve import with_bloom_flag
from chartferry.llm.suffix_automaton import SuffixAutomaton
from chartferry.llm.words import AT_PUNCTUATION, Words, split_words
from chartferry.operators.columns import union_all
from chartferry.operators.numbering import running_total
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage

_SPANS_TYPE = "array<struct<first_word: long, end_word: long>>"
_SCAN_SCHEMA = (
    f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>, clean_text binary"
)


@dataclass(frozen=True)
class _ItemIndex:
    """A search index over one shard of benchmark items."""

    item_ids: list[str | None]
    vocabulary: pa.Array
    automaton: SuffixAutomaton


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    coverage_threshold: Fraction = Fraction(1, 20),
    shard_bytes: int = 4 << 20,
    shards_per_pass: int = 6,
) -> DataFrame:
    """Annotate documents with their n-gram overlap with ``items`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and other scripts' characters, with A-Z lower-cased.
    An n-gram is ``window`` consecutive words of an item, or all of a shorter item. A document word
    is a hit if it is covered by a matching n-gram. The added columns are:

    - ``n_words``, ``n_hit`` and ``hit_spans``, the maximal runs of hit words;
    - ``item_ids``, the IDs of the items with a matching n-gram, as sorted strings;
    - ``clean_text``, the text with runs of ``window`` or more hit words removed;
    - ``contaminated``, whether the fraction of hit words reaches ``coverage_threshold``.

    Each automaton indexes ``shard_bytes`` of item text plus at most one item. To bound task memory,
    each pass over the documents broadcasts ``shards_per_pass`` automata. With multiple passes, the
    earlier ones stage only digests and hits, and only texts with hits are shuffled. A single pass
    shuffles no documents.

    Null texts have no words and stay null. Items without words match nothing. Item IDs are
    deduplicated, and items with a null ID produce hits but are omitted from ``item_ids``. Each
    document row is evaluated independently and in full, regardless of length or duplicates. Output
    columns replace existing columns of the same name, and empty input gives empty output.
    """
    shards = _split_into_shards(items, shard_bytes)
    sc = docs.sparkSession.sparkContext
    empty_hit_cols = {
        "hit_spans": F.array().cast(_SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }

    def scan_shards(df: DataFrame, first_shard: int) -> tuple[DataFrame, Broadcast]:
        pass_shards = shards[first_shard : first_shard + shards_per_pass]
        indexes = sc.broadcast(
            [_build_index(shard.toArrow(), window) for shard in pass_shards]
        )
        scan_fn = partial(_scan_texts, indexes, window)
        return (
            with_arrow_columns(
                df, scan_fn, _SCAN_SCHEMA, encode_utf8(), *map(F.col, empty_hit_cols)
            ),
            indexes,
        )

    *earlier_starts, last_start = range(0, len(shards), shards_per_pass)
    hit_dfs = []
    input_df = docs.withColumns(empty_hit_cols)
    for first_shard in earlier_starts:
        pass_df, indexes = scan_shards(
            input_df.select("text", *empty_hit_cols), first_shard
        )
        hit_dfs.append(
            stage(
                pass_df.filter("size(hit_spans) > 0")
                .select(_text_digest(), *empty_hit_cols)
                .distinct()
            )
        )
        indexes.destroy()
    scanned_df, _ = scan_shards(
        _with_hits(input_df, union_all(hit_dfs)) if hit_dfs else input_df, last_start
    )
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    meets_threshold = (
        n_hit * coverage_threshold.denominator
        >= scanned_df.n_words * coverage_threshold.numerator
    )
    return scanned_df.withColumns(
        {
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & meets_threshold,
            "clean_text": F.coalesce(F.col("clean_text").cast("string"), "text"),
        }
    )


def _split_into_shards(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    distinct_items = items.select(
        F.col("item_id").cast("string"), encode_utf8().alias("text")
    ).distinct()
    item_bytes = F.length("text") + F.length(encode_utf8("item_id"))
    total_bytes = distinct_items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [distinct_items]
    ordered_items = running_total(
        distinct_items, ["item_id", "text"], item_bytes, "bytes"
    )
    shard_id = F.expr(f"bytes div {shard_bytes}")
    return [
        ordered_items.filter(shard_id == i)
        for i in range(total_bytes // shard_bytes + 1)
    ]


def _build_index(items: pa.Table, window: int) -> _ItemIndex:
    words = split_words(items["text"].combine_chunks(), AT_PUNCTUATION)
    encoded = words.tokens().dictionary_encode()
    automaton = SuffixAutomaton(encoded.indices.to_numpy(), words.bounds, window)
    return _ItemIndex(items["item_id"].to_pylist(), encoded.dictionary, automaton)


def _text_digest() -> Column:
    return F.sha2(encode_utf8(), 256).alias("digest")


def _with_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Join the ``hit_spans`` and ``item_ids`` from earlier passes onto ``docs`` by text digest."""
    key_col = temp_column_name()
    flag_col = temp_column_name()
    hits_col = temp_column_name()
    hit_fields = ("hit_spans", "item_ids")
    merged_hits = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in hit_fields)
    )
    hits_by_digest = stage(
        hits.groupBy("digest").agg(merged_hits).toDF(key_col, hits_col)
    )
    flagged = with_bloom_flag(
        docs.withColumn(key_col, _text_digest()),
        F.col(key_col),
        hits_by_digest.select(key_col),
        flag_col,
    )
    joined = spread_join(flagged.filter(flag_col), hits_by_digest, key_col, "left")
    enriched = joined.withColumns(
        {name: F.coalesce(F.col(hits_col)[name], name) for name in hit_fields}
    )
    return (
        flagged.filter(~F.col(flag_col))
        .unionByName(enriched.drop(hits_col))
        .drop(key_col, flag_col)
    )


def _scan_texts(
    indexes: Broadcast, window: int, texts: pa.Array, spans: pa.Array, ids: pa.Array
) -> list:
    """Scan ``texts`` and merge the matches with earlier passes' ``spans`` and item ``ids``."""
    words = split_words(texts, AT_PUNCTUATION)
    spans_by_doc = defaultdict(list)
    id_sets = [set(prior_ids) for prior_ids in ids.to_pylist()]
    for doc_idx, doc_spans in enumerate(spans.to_pylist()):
        if doc_spans:
            spans_by_doc[doc_idx].append(
                np.array([list(span.values()) for span in doc_spans]).T
            )
    for index in indexes.value:
        matches = index.automaton.find_windows(
            words.ids(index.vocabulary), words.bounds
        )
        matches = matches[:, np.argsort(matches[0])]
        doc_indices = np.searchsorted(words.bounds, matches[0], side="right") - 1
        for start, end in pairwise(find_run_offsets(doc_indices)):
            doc_idx, items = doc_indices[start], index.automaton.items_with(
                matches[2, start:end]
            )
            spans_by_doc[doc_idx].append(matches[:2, start:end] - words.bounds[doc_idx])
            id_sets[doc_idx].update(index.item_ids[item] for item in items)
    hit_spans = [[] for _ in id_sets]
    item_ids = [sorted(id_set - {None}) for id_set in id_sets]
    for doc_idx, doc_spans in spans_by_doc.items():
        starts, ends = merge_spans(*np.hstack(doc_spans))
        hit_spans[doc_idx] = list(zip(starts.tolist(), ends.tolist()))
    long_spans = (
        [(a, b) for a, b in doc_spans if b - a >= window] for doc_spans in hit_spans
    )
    clean_texts = [
        _remove_spans(words, doc_idx, doc_spans) if doc_spans else None
        for doc_idx, doc_spans in enumerate(long_spans)
    ]
    return [np.diff(words.bounds), hit_spans, item_ids, clean_texts]


def _remove_spans(words: Words, doc_idx: int, spans: list[tuple[int, int]]) -> bytes:
    span_starts, span_ends = np.array(spans).T + words.bounds[doc_idx]
    keep_starts = [words.text_starts[doc_idx], *words.ends[span_ends - 1]]
    keep_ends = [*words.starts[span_starts], words.text_starts[doc_idx + 1] - 1]
    return b"".join(
        words.joined[start:end] for start, end in zip(keep_starts, keep_ends)
    )
