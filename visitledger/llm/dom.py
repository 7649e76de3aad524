"""Lenient HTML parsing into a tree of block-level elements with text blocks as leaves."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

TEXT, ROOT = "#text", "#root"

# Bit flags for hints derived from element attributes such as class, id and role.
CLUTTER, ARTICLE, HIDDEN = 1, 2, 4

_PHRASING_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var""".split()
)
_INLINE_TAGS = _PHRASING_TAGS.union(
    "area base body col embed head html img input link meta param picture source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("iframe noscript script style title".split())
_SKIPPED_TAGS = _RAW_TEXT_TAGS.union("audio canvas object svg template video".split())
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "option": {"option"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|nav|side|foot|tags|meta|alert|modal|dialog|reply)(?![a-z])|advert|sponsor"
    r"|promo|banner|navbar|navigation|menu|breadcrumb|pagination|masthead|header|footer|contentinfo"
    r"|sidebar|widget|complementary|related|recommend|teaser|share|social"
    r"|comment|replies|discussion"
    r"|cookie|consent|notice|popup|newsletter|subscribe|signup|login|search|copyright|legal"
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"article|content(?!info)|entry|main|post|story|prose"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Node(NamedTuple):
    """An element or text block. ``parent`` is an index into the page's node list."""

    parent: int
    depth: int
    tag: str
    hints: int = 0
    text: str = ""
    link_length: int = 0


def parse_page(html: str) -> list[Node]:
    """Return nodes in document order, root first, with text decoded and whitespace normalized."""
    builder = _TreeBuilder()
    # HTMLParser fails on very long numeric character references and on most marked sections.
    # Browsers treat the former as a replacement character and the latter as comments.
    builder.feed(re.sub(r"&#\d{100,}", "&#65533", html).replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    return builder.nodes


class _SkippedElement:
    """Tracks the nesting depth of an element whose text is skipped. Raw text tags do not nest."""

    def __init__(self) -> None:
        self.tag, self.depth = "", 0

    def start(self, tag: str, should_skip: bool) -> None:
        if self.depth:
            self.depth += tag == self.tag and tag not in _RAW_TEXT_TAGS
        elif should_skip:
            self.tag, self.depth = tag, 1

    def end(self, tag: str) -> None:
        if self.depth and tag == self.tag:
            self.depth -= 1

    def leave(self) -> None:
        self.depth = 0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, 0, ROOT)]
        self._path = [0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._in_link = self._after_break = False
        self._unseen = _SkippedElement()
        self._hidden_phrase = _SkippedElement()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._unseen.leave()
        self._unseen.start(tag, tag in _SKIPPED_TAGS)
        if self._unseen.depth:
            return
        if tag in _PHRASING_TAGS:
            self._hidden_phrase.start(tag, _is_hidden(attrs))
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while (
                top := self.nodes[self._path[-1]].tag
            ) == "p" or top in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_one()
            self.nodes.append(Node(self._path[-1], len(self._path), tag, _hints(attrs)))
            self._path.append(len(self.nodes) - 1)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unseen.depth:
            self._unseen.end(tag)
        elif tag in _PHRASING_TAGS:
            self._hidden_phrase.end(tag)
            self._in_link = self._in_link and tag != "a"
        elif self._open.get(tag):
            self.end_block()
            self._in_link = False
            while self._close_one() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen.depth and not self._hidden_phrase.depth:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._in_link:
                self._link_length += len(data.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_length = min(self._link_length, len(text))
                self.nodes.append(
                    Node(self._path[-1], len(self._path), TEXT, 0, text, link_length)
                )
            self._pieces, self._link_length, self._after_break = [], 0, False

    def _close_one(self) -> str:
        tag = self.nodes[self._path.pop()].tag
        self._open[tag] -= 1
        # An unclosed hidden inline element must not hide the rest of the page.
        self._hidden_phrase.leave()
        return tag


def _hints(attrs: list[tuple[str, str | None]]) -> int:
    hints = HIDDEN * _is_hidden(attrs)
    for name, value in attrs:
        value = (value or "").lower()
        if name in ("class", "id", "role", "itemprop"):
            hints |= CLUTTER * bool(_BOILERPLATE_NAME_PATTERN.search(value))
            hints |= ARTICLE * bool(_ARTICLE_NAME_PATTERN.search(value))
    return hints


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    attr_map = dict(attrs)
    return "hidden" in attr_map or bool(
        _HIDDEN_STYLE_PATTERN.search((attr_map.get("style") or "").lower())
    )
