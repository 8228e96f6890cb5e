"""Extract per-block features from a block's content, its neighbours and its position in the DOM.

No blocks are filtered here. Markup hints are only encoded as features for the decision tree.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from chartferry.llm.html_blocks import PROSE_TAGS, Block, Element
from chartferry.llm.html_hints import (
    CERTAIN,
    DOUBTFUL,
    HEADING_TAGS,
    LIKELY,
    UNMARKED,
    is_boilerplate_heading,
    contains_notice,
)

# Block positions. The body spans the first to the last paragraph on the page's dominant DOM path.
# Its scope is the enclosing article element, or else the ancestor that also contains the title.
OUTSIDE, AHEAD_OF_TITLE, AFTER_IN_SCOPE, AFTER_BESIDE_BODY, TITLE_OR_BODY = range(5)
MIN_PARAGRAPH_WORDS = 15
MENU_LINKS = 3
# Word weights for body detection: by zone, next to a title, and under a boilerplate mark.
_ZONE_WEIGHTS = (1, 2, 4)
_TITLED_WEIGHT, _MARKED_WEIGHT = 8, 0.1
_SENTENCE_ENDS = tuple('.!?…:)"”»。！？')


class Features(NamedTuple):
    """The feature row for one block, used for decision tree training and inference."""

    mark: int
    place: int
    in_article: bool
    is_heading: bool
    is_prose: bool
    is_notice: bool
    link_density: float
    words: int
    previous_link_density: float
    previous_words: int
    next_link_density: float
    next_words: int


def extract_block_features(blocks: list[Block]) -> list[Features]:
    """Return the features of each block. Neighbour features are zero-padded at the page's ends."""
    if not blocks:
        return []
    boilerplate_flags = _flag_boilerplate_sections(blocks)
    body_indices = _find_body_paragraphs(blocks, boilerplate_flags)
    marks = _marks(blocks, boilerplate_flags, body_indices)
    positions, has_article = _classify_block_positions(blocks, marks, body_indices)
    text_features = [
        (0.0, 0),
        *((block.link_density, block.words) for block in blocks),
        (0.0, 0),
    ]
    rows = []
    for i, block in enumerate(blocks):
        position = OUTSIDE if marks[i] == LIKELY else positions[i]
        in_article = has_article and position != OUTSIDE
        tag = block.element.name
        on_body_path = (
            bool(body_indices)
            and block.element.path == blocks[body_indices[0]].element.path
        )
        is_prose = tag in PROSE_TAGS or (
            on_body_path and block.text.endswith(_SENTENCE_ENDS)
        )
        is_notice = not in_article and contains_notice(block.text)
        markup_features = (
            marks[i],
            position,
            in_article,
            tag in HEADING_TAGS,
            is_prose,
            is_notice,
        )
        rows.append(
            Features(
                *markup_features,
                *text_features[i + 1],
                *text_features[i],
                *text_features[i + 2]
            )
        )
    return rows


def _flag_boilerplate_sections(blocks: list[Block]) -> list[bool]:
    """Flag the blocks from a boilerplate heading such as "Comments" to the end of its container.

    If a regular heading of the same level follows in that container, the section is not flagged.
    """
    flags = [False] * len(blocks)
    next_heading_by_tag = {}
    spans = []
    for i in reversed(range(len(blocks))):
        element = blocks[i].element
        if element.name in HEADING_TAGS[1:] and is_boilerplate_heading(blocks[i].text):
            end = next(
                (
                    e.end
                    for e in _iter_self_and_ancestors(element)
                    if e.end - e.first > 1
                ),
                element.end,
            )
            if next_heading_by_tag.get(element.name, end) >= end:
                spans.append((i, end))
        elif element.name in HEADING_TAGS:
            next_heading_by_tag[element.name] = i
    flagged_end = 0
    for start, end in reversed(spans):
        for i in range(max(start, flagged_end), end):
            flags[i] = True
        flagged_end = max(flagged_end, end)
    return flags


def _find_body_paragraphs(
    blocks: list[Block], boilerplate_flags: list[bool]
) -> list[int]:
    """Return paragraph indices for the DOM path with the highest weighted non-link word count."""
    region_cache: dict[Element | None, bool] = {None: False}
    candidates = [
        i
        for i, block in enumerate(blocks)
        if not (
            boilerplate_flags[i]
            or _is_in_definite_boilerplate(block.element.region, region_cache)
        )
    ]
    titles = (blocks[i].element for i in candidates if blocks[i].element.name == "h1")
    title_parents = {title.parent for title in titles}
    weights = Counter()
    for block in map(blocks.__getitem__, candidates):
        element = block.element
        weight = _ZONE_WEIGHTS[element.zone] * block.words * (1 - block.link_density)
        is_near_title = element in title_parents or (
            element.parent in title_parents and element.name in PROSE_TAGS
        )
        weight *= _TITLED_WEIGHT if is_near_title else 1
        weight *= (
            _MARKED_WEIGHT
            if element.region or element.doubt or block.inline_mark
            else 1
        )
        weight *= _MARKED_WEIGHT if element.name in HEADING_TAGS else 1
        weights[element.path, element.region] += weight
    if not any(weights.values()):
        return []
    dominant_key = max(weights, key=weights.get)
    matching = [
        i
        for i in candidates
        if (blocks[i].element.path, blocks[i].element.region) == dominant_key
    ]
    paragraphs = [i for i in matching if _is_paragraph(blocks[i])]
    while len(paragraphs) > 1 and contains_notice(blocks[paragraphs[-1]].text):
        paragraphs.pop()
    return paragraphs or [
        max(matching, key=lambda i: blocks[i].words * (1 - blocks[i].link_density))
    ]


def _is_paragraph(block: Block) -> bool:
    is_sentence = block.element.name in PROSE_TAGS and block.text.endswith(
        _SENTENCE_ENDS
    )
    return block.link_density < 0.5 and (
        is_sentence or block.words >= MIN_PARAGRAPH_WORDS
    )


def _is_in_definite_boilerplate(
    region: Element | None, cache: dict[Element | None, bool]
) -> bool:
    uncached = []
    while region not in cache:
        uncached.append(region)
        region = region.parent.region
    for child_region in reversed(uncached):
        cache[child_region], region = (
            cache[region] or child_region.mark == CERTAIN,
            child_region,
        )
    return cache[region]


def _marks(
    blocks: list[Block], boilerplate_flags: list[bool], body_indices: list[int]
) -> list[int]:
    """Return each block's boilerplate mark, ignoring marks on multi-block wrappers of the body."""
    ancestors = (
        _iter_self_and_ancestors(blocks[body_indices[0]].element)
        if body_indices
        else ()
    )
    wrappers = {
        None,
        *(element for element in ancestors if element.end - element.first > 1),
    }

    def get_block_mark(block: Block, in_boilerplate_section: bool) -> int:
        if in_boilerplate_section or block.element.region not in wrappers:
            return LIKELY
        element_mark = UNMARKED if block.element.doubt in wrappers else DOUBTFUL
        return max(element_mark, min(block.inline_mark, LIKELY))

    return list(map(get_block_mark, blocks, boilerplate_flags))


def _classify_block_positions(
    blocks: list[Block], marks: list[int], body_indices: list[int]
) -> tuple[list[int], bool]:
    """Return each block's position and whether the body's scope is marked up as an article."""
    positions = [OUTSIDE] * len(blocks)
    if not body_indices:
        return positions, False
    ancestors = [
        e
        for e in _iter_self_and_ancestors(blocks[body_indices[0]].element)
        if e.end > body_indices[-1]
    ]
    container = next((e for e in ancestors if e.end - e.first > 1), ancestors[-1])
    articles = [e for e in ancestors if e.name == "article"] or [
        e for e in ancestors if e.opens_article
    ]
    title_index = _find_title_index(
        blocks, marks, body_indices[0], (articles or [container])[0]
    )
    title_ancestors = (
        e for e in ancestors[ancestors.index(container) :] if e.first <= title_index
    )
    scope = articles[0] if articles else next(title_ancestors)
    for position, start, end in (
        (AHEAD_OF_TITLE, scope.first, title_index),
        (AFTER_IN_SCOPE, title_index, scope.end),
        (AFTER_BESIDE_BODY, title_index, min(container.end, scope.end)),
        (TITLE_OR_BODY, title_index, body_indices[-1] + 1),
    ):
        positions[start:end] = [position] * max(end - start, 0)
    return positions, bool(articles)


def _find_title_index(
    blocks: list[Block], marks: list[int], start: int, container: Element
) -> int:
    """Return the index of the top-ranked heading before block ``start``, or ``start`` if none.

    Once a heading has been found, the backward search stops at a menu outside ``container``.
    """
    title_index = start
    best_tag = "h7"
    consecutive_links = 0
    for i in reversed(range(start)):
        tag = blocks[i].element.name
        consecutive_links = (
            consecutive_links + 1
            if blocks[i].link_density > 0.5 and i < container.first
            else 0
        )
        if best_tag == "h1" or (
            consecutive_links >= MENU_LINKS and title_index != start
        ):
            break
        if (
            tag in HEADING_TAGS
            and tag < best_tag
            and marks[i] < LIKELY
            and not consecutive_links
        ):
            title_index, best_tag = i, tag
    return title_index


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
