"""Parse an HTML page into leaf blocks: runs of text, each with its ancestor elements."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Void elements have no content, inline ones don't end a block, and skipped ones hold no prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark
    nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
# Optional end tags. Maps a start tag to the open elements it implicitly closes and the ancestors
# that limit the scope of the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "header", "menu", "nav")
BOILERPLATE_WORDS = tuple(
    """ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond search
    share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar
    widget""".split()
)
# Tags and class/id/role keywords that indicate article content.
ARTICLE_TAGS = ("article", "main")
ARTICLE_WORDS = ("article", "content", "entry", "main", "post", "story")
# Classes with these prefixes describe the context rather than the element, e.g. "has-sidebar".
_QUALIFIERS = frozenset(["category", "has", "layout", "no", "tag", "with", "without"])

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Like browsers, the parser caps the nesting depth and treats deeper elements as siblings.
_MAX_DEPTH = 256


class Element(NamedTuple):
    tag: str
    # Words extracted from the class, id and role attributes.
    names: tuple[str, ...] = ()


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text with its link density and ancestor path, outermost first."""

    text: str
    link_share: float
    path: tuple[Element, ...]


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the non-empty blocks of visible text in document order. Accepts any string."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections, whereas browsers treat them as comments.
    parser.feed((html or "").replace("<![", "<!_["))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._path: list[Element] = []
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        # Depth of the outermost open element whose text is skipped, if any.
        self._skipped_from: int | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = dict(attrs)
        is_skipped = tag in _SKIPPED_TAGS or (bool(attr_map) and _is_hidden(attr_map))
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._in_link = "href" in attr_map
        elif (
            tag not in _INLINE_TAGS
            and tag not in _SKIPPED_TAGS
            and not self._inside_unread()
        ):
            self._end_block()
            self._close_implied(tag)
        if tag in _VOID_TAGS or (
            tag in _INLINE_TAGS and not is_skipped and self._skipped_from is None
        ):
            return
        if len(self._path) >= _MAX_DEPTH:
            self._close_from(_MAX_DEPTH - 1)
        if is_skipped and self._skipped_from is None:
            self._skipped_from = len(self._path)
        self._path.append(
            _make_element(
                tag, attr_map.get("class"), attr_map.get("id"), attr_map.get("role")
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._skipped_from is None:
            if tag in _INLINE_TAGS:
                return
            self._end_block()
        self._close_nearest({tag}, set())

    def handle_data(self, data: str) -> None:
        if self._skipped_from is None:
            self._parts.append(data)
            self._linked += len(data) * self._in_link

    def close(self) -> None:
        # If the page was truncated inside a tag or comment, the remainder is markup, so drop it.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _inside_unread(self) -> bool:
        return (
            self._skipped_from is not None
            and self._path[self._skipped_from].tag in _SKIPPED_TAGS
        )

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                self.blocks.append(
                    Block(text, min(self._linked / len(text), 1), tuple(self._path))
                )
                self._in_link = False
            self._parts, self._linked = [], 0

    def _close_implied(self, tag: str) -> None:
        if self._path and self._path[-1].tag in ("p", "head"):
            self._close_from(len(self._path) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])

    def _close_nearest(self, tags: set[str], scope_tags: set[str]) -> None:
        for depth in reversed(range(len(self._path))):
            if self._path[depth].tag in tags:
                return self._close_from(depth)
            if self._path[depth].tag in scope_tags:
                return None

    def _close_from(self, depth: int) -> None:
        del self._path[depth:]
        if self._skipped_from is not None and depth <= self._skipped_from:
            self._skipped_from = None


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


@lru_cache(maxsize=2**14)
def _make_element(tag: str, *labels: str | None) -> Element:
    names: list[str] = []
    for label in " ".join(filter(None, labels)).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(label)]
        if words and words[0] not in _QUALIFIERS:
            names += words
    return Element(tag, tuple(dict.fromkeys(names)))
