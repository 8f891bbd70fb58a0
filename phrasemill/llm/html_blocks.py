"""Parse HTML into visible text blocks, each linked to its node in the element tree."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

# Tags grouped by their content model and rendering in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Tags and attribute keywords (class, id, role, itemprop) that indicate a page section's purpose.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_BOILERPLATE_PATTERN = re.compile(
    r"ads?|adsense|adsbygoogle|advert\w*|alert(dialog)?|banner|breadcrumbs?|byline|comments?"
    r"|commentlist|complementary|consent|contentinfo|cookies?|copyright|dialog|disclaimer|disqus"
    r"|foot(er)?|gdpr|header|login|masthead|menu(bar)?|modal|nav(bar|igation)?|newsletter|notices?"
    r"|pager|pagination|popup|promo\w*|recommended|related|repl(y|ies)|respond|search|shar(e|ing)"
    r"|side(bar)?|signup|social|sponsor\w*|subscribe|toolbar|topbar|widgets?"
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Maximum number of open elements to search when matching an end tag.
_MAX_SEARCH_DEPTH = 512


class Landmark(IntEnum):
    """An element's semantic role, inferred from its markup. ``FURNITURE`` means boilerplate."""

    NONE = 0
    NAMED_ARTICLE = 1
    MAIN = 2
    ARTICLE = 3
    NAMED_FURNITURE = 4
    FURNITURE = 5


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``box`` is itself if block-level, else its nearest block-level ancestor."""

    tag: str
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    landmark: Landmark = Landmark.NONE
    hidden: bool = False
    in_link: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with its link density in ``link_share``."""

    text: str
    link_share: float
    box: Element


def read_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements, both in document order."""
    parser = _BlockParser()
    # HTML treats marked sections as comments, but some HTMLParser versions fail on them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.boxes


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._open = Element("")
        self._open.box = self._open
        self._parts: list[str] = []
        self._link_length = 0
        self.blocks: list[Block] = []
        self.boxes = [self._open]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        landmark, hidden = _parse_markup(tag, tuple(attrs))
        is_block_level = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if is_block_level and not self._open.hidden > self._open.box.hidden:
            self.end_block()
            while (container := self._open.box).tag == "p" or tag in _CLOSED_BY.get(
                container.tag, ()
            ):
                self._open = container.parent
        parent = self._open
        hidden |= parent.hidden or (
            not is_block_level and landmark >= Landmark.NAMED_FURNITURE
        )
        in_link = parent.in_link or (
            tag == "a" and any(name == "href" for name, _ in attrs)
        )
        self._open = Element(
            tag,
            parent,
            parent.box,
            parent.depth + is_block_level,
            landmark,
            hidden,
            in_link,
        )
        if is_block_level:
            self._open.box = self._open
            self.boxes.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        element = self._open
        for _ in range(_MAX_SEARCH_DEPTH):
            if element.tag == tag:
                if element.parent.box is not self._open.box and not element.hidden:
                    self.end_block()
                self._open = element.parent
                return
            if element.parent is None:
                break
            element = element.parent
        if tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open.hidden:
            self._parts.append(data)
            if self._open.in_link:
                self._link_length += len(data.strip())

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, min(self._link_length / len(text), 1), self._open.box)
            )
        self._parts, self._link_length = [], 0


def _parse_markup(
    tag: str, attrs: tuple[tuple[str, str | None], ...]
) -> tuple[Landmark, bool]:
    hidden, attr_values = tag in _NON_TEXT_TAGS, ""
    for name, value in attrs:
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hidden = True
        elif name in _NAMING_ATTRIBUTES and value and tag not in ("html", "body"):
            # Skip heading ids, which usually repeat the heading text rather than describe layout.
            attr_values += "" if name == "id" and tag in HEADING_TAGS else f" {value}"
    return _classify_landmark(tag, attr_values), hidden


@lru_cache(maxsize=4096)
def _classify_landmark(tag: str, attr_values: str) -> Landmark:
    if tag in _BOILERPLATE_TAGS:
        return Landmark.FURNITURE
    words = set()
    for token in attr_values.split():
        parts = {
            part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", token)
        }
        if not parts & _QUALIFIERS:
            words |= parts
    if tag == "form" or any(map(_BOILERPLATE_PATTERN.fullmatch, words)):
        return Landmark.NAMED_FURNITURE
    if tag == "article":
        return Landmark.ARTICLE
    if tag == "main" or "main" in attr_values.split():
        return Landmark.MAIN
    return Landmark.NAMED_ARTICLE if words & _ARTICLE_WORDS else Landmark.NONE
