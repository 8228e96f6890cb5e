"""Main text extraction from web pages using shallow block features (Kohlschuetter et al., 2010)."""

import random
import re
from functools import partial
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from chartferry.llm.arrays import sizes_to_offsets
from chartferry.llm.batches import with_arrow_columns
from chartferry.llm.corpus import encode_utf8
from chartferry.llm.decision_tree import Tree, classify, fit_tree
from chartferry.llm.html_blocks import extract_text_blocks
from chartferry.llm.html_features import Features, extract_block_features

LABELLED_PAGES = Path(__file__).with_name("data") / "labelled_pages.html"
_CONTENT, _OTHER = "wanted", "spared"


def load_labelled_blocks(
    path: str | Path = LABELLED_PAGES, num_variants: int = 5
) -> pd.DataFrame:
    """Return one row per block with its ``page``, :class:`Features` and ``content`` label.

    The pages are hand-labelled in the notation described in their file. Each page is augmented
    into ``num_variants`` variants with randomly scaled text lengths.
    """
    rng, rows = random.Random(0), []

    def expand_placeholder(placeholder: re.Match) -> str:
        word_count = max(round(int(placeholder[2]) * 2 ** (2 * rng.random() - 1)), 1)
        return " ".join([_CONTENT if placeholder[1] == "+" else _OTHER] * word_count)

    _, *parts = re.split(
        r"<!-- page: (.*?) -->", Path(path).read_text(encoding="utf-8")
    )
    for name, markup in zip(parts[::2] * num_variants, parts[1::2] * num_variants):
        blocks = extract_text_blocks(
            re.sub(r"(?<=[> ])([+-])(\d+)", expand_placeholder, markup)
        )
        labels = (_CONTENT in block.text for block in blocks)
        rows += [
            (name, *row, label)
            for row, label in zip(extract_block_features(blocks), labels)
        ]
    return pd.DataFrame(rows, columns=["page", *Features._fields, "content"])


def train_block_tree(
    blocks: pd.DataFrame | None = None,
    max_depth: int = 12,
    min_leaf: int = 5,
    min_gain: int = 4,
) -> Tree:
    """Fit a decision tree to a small labelled dataset, by default :func:`load_labelled_blocks`."""
    blocks = load_labelled_blocks() if blocks is None else blocks
    features = blocks[list(Features._fields)].to_numpy(float)
    return fit_tree(
        features, blocks["content"].to_numpy(bool), max_depth, min_leaf, min_gain
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add ``text``: the blocks of ``html`` that ``tree`` classifies as content, joined by spaces.

    Scripts, styles, comments, controls and hidden elements are skipped. Character references are
    decoded, and each run of whitespace is collapsed to one space. No shuffle is needed.

    A page that is null, empty or has no content produces an empty string. Pages are parsed in full
    regardless of length or nesting depth, and unclosed tags end with their parent. If two articles
    are equally likely, the first is used. Rows are processed independently, including duplicates.
    An existing ``text`` column is replaced, and empty input produces empty output.
    """
    return with_arrow_columns(
        pages,
        partial(_extract_main_text_batch, tree),
        "text string",
        encode_utf8("html"),
    )


def _extract_main_text_batch(tree: Tree, pages: pa.Array) -> list[list[str]]:
    texts, features, block_counts = [], [], []
    for page in pages.to_pylist():
        blocks = extract_text_blocks(page.decode(errors="replace"))
        texts += [block.text for block in blocks]
        features += extract_block_features(blocks)
        block_counts.append(len(blocks))
    is_content = classify(
        tree, np.array(features, float).reshape(-1, len(Features._fields))
    ).tolist()
    return [
        [
            " ".join(compress(texts[a:b], is_content[a:b]))
            for a, b in pairwise(sizes_to_offsets(block_counts))
        ]
    ]
