"""Heuristics for detecting boilerplate and main content from tags, attributes and heading text."""

import re
from typing import NamedTuple

# Boilerplate confidence levels. An element that is only LIKELY may still be a page wrapper.
UNMARKED, DOUBTFUL, LIKELY, CERTAIN = range(4)
PLAIN, MAIN, ARTICLE = range(3)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_ELEMENT_MARKS = dict.fromkeys(
    "aside dialog footer header menu nav search".split(), CERTAIN
)
_ELEMENT_MARKS["form"] = LIKELY

# Keywords in a class, id or role that indicate main content or an article, user comments, other
# boilerplate, or just layout.
_ZONE_WORDS = dict.fromkeys(("content", "main"), MAIN) | dict.fromkeys(
    ("article", "entry", "post", "story"), ARTICLE
)
_COMMENT_WORDS = set(
    "comment commentlist comments disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo recommended related search share sharing side sidebar "
    "signup social sponsor sponsored subscribe tags toolbar topbar widget widgets".split()
)
_LAYOUT_WORDS = _ZONE_WORDS.keys() | set(
    "area articles bar block body bottom box button buttons col column container form global "
    "holder icons inline inner item items left link links list mobile outer page panel posts "
    "primary rail reader right row secondary section site slot sticky stories sub text thread top "
    "unit user wrap wrapper".split()
)
# Boilerplate keywords that are also common in prose, so they can appear in content section names.
_AMBIGUOUS_WORDS = set(
    "advertising alert aside complementary consent cookies copyright dialog foot header login menu "
    "modal navigation notice overlay recommended related reply respond responses search share "
    "sharing side social sponsor tags".split()
)
# A class such as "has-sidebar" or "comments-open" describes something other than its element.
_MODIFIER_WORDS = set(
    "category closed disabled enabled has no open tag with without".split()
)

_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader|user)s?'? )?"
    r"(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?|评论|コメント)"
    r"(?: \(?\d+\)?)?:?|\d+ (?:comments?|replies|responses?|thoughts?) (?:on|to) .*"
    r"|(?:leave|post|add) a (?:comment|reply)|join the (?:conversation|discussion)|advertisement"
    r"|(?:related|more|popular) (?:articles|posts|stories)|you (?:may|might) also like|share this",
    re.IGNORECASE,
)
_NOTICE_PATTERN = re.compile(
    r"©|copyright (?:\(c\) )?\d{4}|all rights reserved|版权所有|uses? cookies"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HINT_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Hints(NamedTuple):
    """Hints parsed from a start tag. Elements with the same ``style`` likely have the same role."""

    mark: int
    zone: int
    # True if "header" is the only boilerplate hint. Inside an article, a header holds the title.
    is_header: bool
    is_hidden: bool
    is_link: bool
    style: str


def parse_hints(tag: str, attributes: str) -> Hints:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_link = tag == "a" and "href" in attrs
    if tag in HEADING_TAGS:
        # Ignore a heading's id, which only repeats the heading text.
        attrs.pop("id", None)
    hint_keys = () if tag in ("html", "body") else ("class", "id", "role", "itemprop")
    labels = " ".join(attrs.get(key, "") for key in hint_keys).split()
    word_sets = (
        {word.lower() for word in _HINT_WORD_PATTERN.findall(label)} for label in labels
    )
    word_sets = [words for words in word_sets if not words & _MODIFIER_WORDS]
    mark = max(
        [_ELEMENT_MARKS.get(tag, UNMARKED), *map(_classify_hint_words, word_sets)]
    )
    all_words = {tag}.union(*word_sets)
    zone = max(_ZONE_WORDS.get(word, PLAIN) for word in all_words)
    is_header = all_words & (_BOILERPLATE_WORDS | _ELEMENT_MARKS.keys()) == {"header"}
    class_and_id = attrs.get("class", "") + (
        attrs.get("id", "") if tag in ("div", "td") else ""
    )
    return Hints(
        mark,
        zone,
        is_header,
        is_hidden,
        is_link,
        tag + "".join(_HINT_WORD_PATTERN.findall(class_and_id)),
    )


def is_boilerplate_heading(heading: str) -> bool:
    """Return whether a heading introduces comments, ads or links to other pages."""
    return bool(_BOILERPLATE_HEADING_PATTERN.fullmatch(heading))


def contains_notice(text: str) -> bool:
    """Return whether the text contains a copyright or cookie notice phrase."""
    return bool(_NOTICE_PATTERN.search(text.lower()))


def _classify_hint_words(words: set[str]) -> int:
    """An everyday word beside an unknown one, as in "side-effects", is doubtful."""
    if not (boilerplate_words := words & _BOILERPLATE_WORDS):
        return UNMARKED
    if any(len(word) > 2 for word in words - boilerplate_words - _LAYOUT_WORDS):
        return DOUBTFUL if boilerplate_words <= _AMBIGUOUS_WORDS else LIKELY
    return CERTAIN if words & _COMMENT_WORDS else LIKELY
