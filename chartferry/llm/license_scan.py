"""Detect license notices by aligning document text with license templates."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartferry.llm.batches import with_arrow_columns
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.license_templates import TEMPLATES, Template
from chartferry.llm.patience import Pair, patience_align
from chartferry.llm.words import AT_PUNCTUATION, Words, split_words

_NOTICES_SCHEMA = (
    "notices array<struct<license: string, start: long, end: long, coverage: double>>"
)
_NEGATION_REGEX = r"(?:\b(?:not|never|nor|neither|no longer)|n(?:'|’)t)\b"
_FILLER_WORDS = "be been being currently yet available distributed licensed offered published released"
_NEGATION_PATTERN = re.compile(_NEGATION_REGEX.encode(), re.I)
_NEGATED_PREFIX_PATTERN = re.compile(
    rf"{_NEGATION_REGEX}(?:\s+(?:{'|'.join(_FILLER_WORDS.split())}))*\s+\Z".encode(),
    re.I,
)
# Negation check limits: bytes to search before a notice, and maximum template length in words.
_DENIAL_BYTES, _SENTENCE_WORDS = 60, 50


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    max_insertion_ratio: float = 0.5,
) -> DataFrame:
    """Add a ``notices`` column listing license notices in text order. Requires no shuffle.

    Each notice has a ``license``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``coverage``: the fraction of template words matched in order by patience alignment. Case and
    ASCII punctuation are ignored. A match must reach ``min_coverage``, include all the template's
    keywords, and have at most ``max_insertion_ratio`` extra words per template word. Alignment runs
    in a window around each occurrence of the first keyword, so a notice's words remain unique even
    in a long document. Overlaps resolve to the highest-scoring match, so a full license text
    suppresses other licenses it mentions. Negated matches such as "not licensed under" are dropped.

    Null or empty text has no notices. Ties are broken by position, then by license name. Rows are
    scanned independently, including duplicates. An existing ``notices`` column is overwritten, and
    empty input returns an empty DataFrame.
    """
    return with_arrow_columns(
        docs,
        _Scanner(templates, min_coverage, max_insertion_ratio),
        _NOTICES_SCHEMA,
        encode_utf8(),
    )


class _Match(NamedTuple):
    fit: float
    first_word: int
    last_word: int
    license: str
    coverage: float
    # Number of negations in the template itself, or None if it is too long for the negation check.
    negations: int | None


class _Scanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        max_insertion_ratio: float,
    ):
        self._min_coverage = min_coverage
        self._max_inserted = max_insertion_ratio
        parts = [
            part.encode()
            for template in templates
            for part in (template.key_words, template.text)
        ]
        words = split_words(pa.array(parts, pa.binary()), AT_PUNCTUATION)
        encoded = words.tokens().dictionary_encode()
        self._vocabulary = encoded.dictionary
        token_ids = [
            encoded.indices[start:end].to_pylist()
            for start, end in pairwise(words.bounds)
        ]
        self._by_trigger = defaultdict(list)
        for template, keyword_ids, template_tokens in zip(
            templates, token_ids[::2], token_ids[1::2]
        ):
            if not keyword_ids or not set(keyword_ids) <= set(template_tokens):
                raise ValueError(
                    f"A template of {template.license} needs key words from its text."
                )
            num_negations = len(_NEGATION_PATTERN.findall(template.text.encode()))
            allowed_negations = (
                num_negations if len(template_tokens) <= _SENTENCE_WORDS else None
            )
            self._by_trigger[keyword_ids[0]].append(
                (template.license, set(keyword_ids), template_tokens, allowed_negations)
            )

    def __call__(self, texts: pa.Array) -> list[list]:
        words = split_words(texts, AT_PUNCTUATION)
        token_ids = words.ids(self._vocabulary)
        trigger_positions = np.flatnonzero(np.isin(token_ids, list(self._by_trigger)))
        matches_by_doc = defaultdict(set)
        for position, doc_index in zip(
            trigger_positions,
            np.searchsorted(words.bounds, trigger_positions, "right") - 1,
        ):
            start, end = words.bounds[doc_index : doc_index + 2]
            matches_by_doc[doc_index].update(
                self._matches(token_ids[start:end], int(position - start))
            )
        return [
            [
                (
                    _select_notices(words, i, matches_by_doc[i])
                    if i in matches_by_doc
                    else []
                )
                for i in range(len(texts))
            ]
        ]

    def _matches(
        self, doc_tokens: np.ndarray, trigger_position: int
    ) -> Iterator[_Match]:
        for (
            license_id,
            keyword_ids,
            template_tokens,
            allowed_negations,
        ) in self._by_trigger[doc_tokens[trigger_position]]:
            expected_start = trigger_position - template_tokens.index(
                doc_tokens[trigger_position]
            )
            max_insertions = int(self._max_inserted * len(template_tokens))
            # Try an unpadded window first, so a nearby notice cannot make the alignment ambiguous.
            for padding in (0, max_insertions):
                start = max(expected_start - padding, 0)
                window = doc_tokens[
                    start : expected_start + len(template_tokens) + padding
                ].tolist()
                if not keyword_ids.issubset(window) or not self._has_enough(
                    template_tokens, window
                ):
                    continue
                pairs = _trim_alignment(patience_align(template_tokens, window))
                first_word = start + pairs[0][1]
                last_word = start + pairs[-1][1]
                coverage = len(pairs) / len(template_tokens)
                insertions = last_word - first_word + 1 - len(pairs)
                has_all_keywords = keyword_ids <= {template_tokens[i] for i, _ in pairs}
                if (
                    has_all_keywords
                    and coverage >= self._min_coverage
                    and insertions <= max_insertions
                ):
                    score = 2 * len(pairs) - len(template_tokens) - insertions / 2
                    yield _Match(
                        score,
                        first_word,
                        last_word,
                        license_id,
                        coverage,
                        allowed_negations,
                    )
                    if score == len(template_tokens):
                        break

    def _has_enough(self, template_tokens: list[int], window: list[int]) -> bool:
        """Return whether the window could reach the minimum coverage. Far cheaper than aligning."""
        min_overlap = self._min_coverage * len(template_tokens)
        return (
            len(window) >= min_overlap
            and (Counter(template_tokens) & Counter(window)).total() >= min_overlap
        )


def _trim_alignment(pairs: list[Pair]) -> list[Pair]:
    """Trim outlying matches by keeping the best span, scored +4 per match and -1 per gap word."""
    best_span = slice(0, 1)
    best_score = 4
    first = 0
    score = 4
    for last, (previous, current) in enumerate(pairwise(pairs), 1):
        score -= current[1] - previous[1] - 1
        first, score = (first, score + 4) if score > 0 else (last, 4)
        if score > best_score:
            best_span = slice(first, last + 1)
            best_score = score
    return pairs[best_span]


def _select_notices(words: Words, doc_index: int, matches: set[_Match]) -> list[tuple]:
    offset = words.bounds[doc_index]
    is_covered, selected = np.zeros(words.bounds[doc_index + 1] - offset, bool), []
    for match in sorted(matches, key=lambda match: (-match.fit, match[1:5])):
        span_mask = is_covered[match.first_word : match.last_word + 1]
        if not span_mask.any():
            span_mask[:] = True
            selected.append(match)
    non_negated = (
        match for match in selected if not _is_negated(words, doc_index, match)
    )
    selected = sorted(non_negated, key=lambda match: match.first_word)
    starts = words.code_points(
        doc_index, words.starts[[offset + m.first_word for m in selected]]
    )
    ends = words.code_points(
        doc_index, words.ends[[offset + m.last_word for m in selected]]
    )
    return [
        (m.license, start, end, m.coverage)
        for m, start, end in zip(selected, starts, ends)
    ]


def _is_negated(words: Words, doc_index: int, match: _Match) -> bool:
    """Return whether a short notice follows a negation or has more negations than its template."""
    if match.negations is None:
        return False
    start = words.starts[words.bounds[doc_index] + match.first_word]
    matched_text = words.joined[
        start : words.ends[words.bounds[doc_index] + match.last_word]
    ]
    prefix = words.joined[
        max(start - _DENIAL_BYTES, words.text_starts[doc_index]) : start
    ]
    return (
        bool(_NEGATED_PREFIX_PATTERN.search(prefix))
        or len(_NEGATION_PATTERN.findall(matched_text)) > match.negations
    )
