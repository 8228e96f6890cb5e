"""Parse an HTML page into a flat list of text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from chartferry.llm.html_hints import (
    ARTICLE,
    DOUBTFUL,
    HEADING_TAGS,
    LIKELY,
    PLAIN,
    UNMARKED,
    Hints,
    parse_hints,
)

# Tag names grouped by their role in text extraction.
PROSE_TAGS = set("blockquote caption dd dt figcaption li p pre".split())
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())
_NON_ZONE_TAGS = {*_INLINE_TAGS, *PROSE_TAGS, *HEADING_TAGS}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#0*+[0-9]{8,}")
# Thai, kana and CJK ideographs are written without spaces, so two characters count as one word.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\U00000e01-\U00000e5b\U00003041-\U000030ff\U00003400-\U00009fff]+"
)


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element and its inherited state, spanning the blocks from ``first`` to ``end``."""

    name: str = ""
    parent: "Element | None" = None
    # Nearest block-level ancestor, set only for inline elements.
    holder: "Element | None" = None
    # Id of the path of tag names and classes from the root to this element.
    path: int = 0
    zone: int = PLAIN
    opens_article: bool = False
    # Inline elements inherit marks from inline ancestors. Block-level elements use only their own,
    # and track the innermost element that is at least LIKELY boilerplate (``region``) and the
    # innermost DOUBTFUL element (``doubt``).
    mark: int = UNMARKED
    region: "Element | None" = None
    doubt: "Element | None" = None
    in_link: bool = False
    unseen: bool = False
    first: int = 0
    end: int = 0

    @property
    def block_level(self) -> "Element":
        return self.holder or self


@dataclass(slots=True)
class Block:
    """The text between two block-level tags. ``inline_mark`` applies to every word in the block."""

    text: str
    words: int
    link_density: float
    element: Element
    inline_mark: int


def extract_text_blocks(page: str) -> list[Block]:
    """Return visible blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    for text, is_end_tag, name, attributes in _tokenize(page):
        parser.add_text(text)
        if is_end_tag:
            parser.close(name)
        elif name:
            parser.open(name, attributes)
    return parser.finish()


def _tokenize(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments and raw text elements get an empty name."""
    position = 0
    while tag := _MARKUP_PATTERN.search(page, position):
        text = page[position : tag.start()]
        position = tag.end()
        is_end_tag = bool(tag[1])
        name = (tag[2] or "").lower()
        if (
            name in _RAW_TEXT_END_PATTERNS
            and not is_end_tag
            and not tag[3].endswith("/")
        ):
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
        yield (
            (text, False, "", "")
            if name in _RAW_TEXT_END_PATTERNS
            else (text, is_end_tag, name, tag[3])
        )
    yield page[position:], False, "", ""


class _BlockParser:
    def __init__(self):
        self._open = [Element()]
        self._depths = Counter()
        self._blocks = []
        self._parts = []
        self._linked = []
        self._marks = set()
        self._hints: dict[tuple[str, str], Hints] = {}
        self._paths: dict[tuple, int] = {}

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.unseen:
            if "&" in text:
                text = html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("&#65533", text))
            self._parts.append(text)
            if element.in_link:
                self._linked.append(text)
            if not text.isspace():
                self._marks.add(element.mark if element.holder else UNMARKED)

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self.add_text(" ")
        elif name not in _INLINE_TAGS:
            self._end_block()
            if self._open[-1].block_level.name == "p":
                self.close("p")
        parent = self._open[-1]
        if name in _IMPLICITLY_CLOSED_TAGS and name in (
            parent.name,
            parent.block_level.name,
        ):
            self.close(name)
        if name in _VOID_TAGS or attributes.endswith(
            ("/",) if name in _NON_TEXT_TAGS else (" /", '"/', "'/")
        ):
            return
        self._open.append(self._enter(name, attributes))
        self._depths[name] += 1

    def close(self, name: str) -> None:
        # A misnested inline end tag must not close block-level elements opened after its start tag.
        if name in _INLINE_TAGS and self._open[-1].name not in _INLINE_TAGS:
            return
        if name not in _INLINE_TAGS:
            self._end_block()
        target_depth = self._depths[name] - 1
        while self._depths[name] > target_depth >= 0:
            self._open[-1].end = len(self._blocks)
            self._depths[self._open.pop().name] -= 1

    def finish(self) -> list[Block]:
        self._end_block()
        for element in self._open:
            element.end = len(self._blocks)
        return self._blocks

    def _enter(self, name: str, attributes: str) -> Element:
        parent = self._open[-1]
        first_block = len(self._blocks)
        if (hints := self._hints.get((name, attributes))) is None:
            hints = self._hints[name, attributes] = parse_hints(name, attributes)
        mark = UNMARKED if parent.block_level.name == "pre" else hints.mark
        element = Element(
            name, parent.block_level, zone=parent.zone, mark=mark, first=first_block
        )
        element.in_link = parent.in_link or hints.is_link
        element.unseen = parent.unseen or hints.is_hidden or name in _NON_TEXT_TAGS
        if name in _INLINE_TAGS:
            element.holder = parent.block_level
            element.mark = max(mark, parent.mark) if parent.holder else mark
            return element
        if name not in _NON_ZONE_TAGS:
            element.zone, element.opens_article = (
                max(parent.zone, hints.zone),
                hints.zone == ARTICLE,
            )
        if hints.is_header and (element.zone == ARTICLE or self._depths["main"]):
            element.mark = UNMARKED
        element.region = element if element.mark >= LIKELY else element.parent.region
        element.doubt = element if element.mark == DOUBTFUL else element.parent.doubt
        # Give each <article> its own path so paragraphs from similar articles are not grouped.
        path_key = element.parent.path, hints.style, name == "article" and first_block
        element.path = self._paths.setdefault(path_key, len(self._paths) + 1)
        return element

    def _end_block(self) -> None:
        if self._parts and (words := "".join(self._parts).split()):
            text = " ".join(words)
            element = self._open[-1].block_level
            link_chars = sum(map(len, " ".join(self._linked).split()))
            link_density = link_chars / (len(text) - len(words) + 1)
            unspaced_chars = (
                0
                if text.isascii()
                else sum(map(len, _UNSPACED_SCRIPT_PATTERN.findall(text)))
            )
            word_count = len(words) + unspaced_chars // 2
            self._blocks.append(
                Block(text, word_count, link_density, element, min(self._marks))
            )
        self._parts, self._linked, self._marks = [], [], set()
