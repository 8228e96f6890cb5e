"""Fill-in-the-middle (FIM): move a text's middle to the end so a causal model learns infilling.

A text becomes ``<P>prefix<S>suffix<M>middle`` (form psm) or ``<S>suffix<P>prefix<M>middle`` (spm),
or is left unchanged (plain). The split points and form are derived from a hash of the seed and
``doc_id``, so they are deterministic across runs and retries. No shuffle is needed: each task
rearranges the bytes of a whole batch at once using :mod:`displacement`.
"""

from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.arrays import sizes_to_offsets
from chartferry.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    with_arrow_columns,
)
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.displacement import gather, scatter

PLAIN, PSM, SPM = FORMS = "plain", "psm", "spm"
# Output order of the segments for each form (0 = prefix, 1 = middle, 2 = suffix).
_SEGMENT_ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])
_FIM_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, fim_text binary"
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens preceding the three segments. None may contain or overlap another, or overlap itself."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        marks = astuple(self)
        suffixes = [mark[start:] for mark in marks for start in range(1, len(mark))]
        if any(a in b for a, b in permutations(marks, 2)) or any(
            mark.startswith(suffix) for mark, suffix in product(marks, suffixes)
        ):
            raise ValueError(f"Texts could not be restored with the sentinels {marks}")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to ``percent`` of the texts, using the spm form for ``spm_percent`` of those.

    Adds ``fim_text``, ``form``, ``n`` (the text length in code points), and ``prefix_chars`` and
    ``middle_chars``, which are null for plain texts. Existing columns with those names are replaced.
    A text stays plain if it is null or empty, contains a sentinel or has no ``doc_id``; null becomes
    an empty string. Both split points are uniform over the whole text, regardless of length, and
    the middle is empty if they coincide. Duplicate rows get the same result, and empty input
    produces empty output.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    *split_draws, fim_draw, form_draw = (
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    text = encode_utf8()
    marks = [mark.encode() for mark in astuple(sentinels)]
    is_ineligible = reduce(
        or_, (F.contains(text, F.lit(mark)) for mark in marks), F.length(text) == 0
    )
    fim_form = F.when(form_draw % 100 < spm_percent, SPM).otherwise(PSM)
    form = F.when((fim_draw % 100 < percent) & ~is_ineligible, fim_form).otherwise(
        PLAIN
    )
    results = with_arrow_columns(
        docs, partial(_rearrange, marks), _FIM_SCHEMA, text, form, *split_draws
    )
    return results.withColumn("fim_text", F.col("fim_text").cast("string"))


def restore_texts(fim_docs: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add or replace ``restored_text``, reconstructed using only ``fim_text`` and ``form``.

    The result is null if the form is null or unknown, or if the sentinels do not match the form.
    """
    restore = partial(_restore, [mark.encode() for mark in astuple(sentinels)])
    inputs = encode_utf8("fim_text"), F.col("form")
    results = with_arrow_columns(fim_docs, restore, "restored_text binary", *inputs)
    return results.withColumn("restored_text", F.col("restored_text").cast("string"))


def _rearrange(
    marks: list[bytes], texts: pa.Array, forms: pa.Array, *draws: pa.Array
) -> tuple:
    data, offsets = to_bytes_and_offsets(texts)
    continuation_indices = np.flatnonzero((data & 0xC0) == 0x80)
    char_offsets = offsets - np.searchsorted(continuation_indices, offsets)
    lengths = np.diff(char_offsets)
    middle_start, middle_end = np.sort(
        [draw.fill_null(0).to_numpy() % (lengths + 1) for draw in draws], axis=0
    )
    splits = char_offsets[:-1] + [middle_start, middle_end]
    # Convert code point offsets to byte offsets by counting the preceding UTF-8 continuation bytes.
    splits += np.searchsorted(
        continuation_indices - np.arange(len(continuation_indices)), splits, "right"
    )
    starts = np.column_stack([offsets[:-1], *np.minimum(splits, offsets[1:])])
    sizes = np.diff(starts, append=offsets[1:, None])

    form_ids = _encode_forms(forms)
    is_plain = form_ids == FORMS.index(PLAIN)
    mark_sizes = np.outer(~is_plain, list(map(len, marks)))
    out_offsets = sizes_to_offsets(
        np.take_along_axis(
            sizes + mark_sizes, _SEGMENT_ORDERS[form_ids], axis=1
        ).ravel()
    )
    mark_offsets = np.take_along_axis(
        out_offsets[:-1].reshape(-1, 3), _SEGMENT_ORDERS.argsort()[form_ids], axis=1
    )
    output = scatter(
        data, starts.ravel(), (mark_offsets + mark_sizes).ravel(), out_offsets[-1]
    )
    for mark, positions in zip(marks, mark_offsets[~is_plain].T):
        output[positions[:, None] + np.arange(len(mark))] = np.frombuffer(
            mark, np.uint8
        )
    char_counts = (
        pa.array(count, mask=is_plain)
        for count in (middle_start, middle_end - middle_start)
    )
    return lengths, forms, *char_counts, to_binary_array(output, out_offsets[::3])


def _restore(marks: list[bytes], outputs: pa.Array, forms: pa.Array) -> tuple:
    data, offsets = to_bytes_and_offsets(outputs)
    form_ids = _encode_forms(forms)
    is_fim = form_ids > FORMS.index(PLAIN)
    match_offsets = np.stack(
        [pc.find_substring(outputs, mark).to_numpy() for mark in marks], axis=1
    )
    has_each_mark_once = np.all(
        [pc.count_substring(outputs, mark).to_numpy() == 1 for mark in marks], 0
    )
    mark_offsets = match_offsets * is_fim[:, None]
    ordered_offsets = np.take_along_axis(
        mark_offsets, _SEGMENT_ORDERS[form_ids], axis=1
    )
    spans = np.diff(ordered_offsets, append=np.diff(offsets)[:, None])
    is_valid = (
        (form_ids >= 0)
        & (has_each_mark_once | ~is_fim)
        & (ordered_offsets[:, 0] == 0)
        & (spans.min(1) >= 0)
    )

    mark_sizes = np.outer(is_fim, list(map(len, marks)))
    sizes = (
        np.take_along_axis(spans, _SEGMENT_ORDERS.argsort()[form_ids], axis=1)
        - mark_sizes
    )
    starts = sizes_to_offsets((sizes * is_valid[:, None]).ravel())
    scattered_starts = offsets[:-1, None] + mark_offsets + mark_sizes
    texts = to_binary_array(
        gather(data, starts[:-1], scattered_starts.ravel(), starts[-1]), starts[::3]
    )
    return (pc.if_else(is_valid, texts, None),)


def _encode_forms(forms: pa.Array) -> np.ndarray:
    return pc.index_in(forms, pa.array(FORMS)).fill_null(-1).to_numpy()
