"""Split an HTML page into text blocks annotated with link density and structural features."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones. An element's zone is the maximum over itself and its ancestors.
PAGE, MAIN, ARTICLE, UNSEEN = range(4)
# Boilerplate signal strength: none, a partial class/id match, a class/id match, or a landmark tag or ARIA role.
UNMARKED, HINTED, NAMED, LANDMARK = range(4)

# HTML tags, grouped by their effect on text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article div main td".split())
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Words that only describe shape or position. They are ignored so that "ad-slot-top" still matches as an ad.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form icons inner item items left links list "
    "outer panel posts right section slot text thread top unit wrap wrapper".split()
)
# Class prefixes that describe layout state (e.g. "has-sidebar") rather than the element's purpose.
_STATE_WORDS = frozenset("category has is no tag with without".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TextBlock(NamedTuple):
    """Whitespace-normalized text between block-level tags.

    ``heading`` is the heading level, or 0 for other text. ``box`` is the id of the innermost enclosing container and
    ``mark`` the id of the innermost element marked as boilerplate. Ids follow document order; 0 is the page root.
    """

    text: str
    link_density: float
    zone: int
    heading: int
    box: int
    mark: int


class BoilerplateMark(NamedTuple):
    """An element marked as boilerplate: its signal strength and the id of its nearest marked ancestor."""

    strength: int
    parent: int


class ParsedPage(NamedTuple):
    """Visible, non-empty ``blocks`` in document order, boilerplate ``marks``, and each container's parent id."""

    blocks: list[TextBlock]
    marks: list[BoilerplateMark]
    parents: list[int]


def split_blocks(html: str | None) -> ParsedPage:
    """Parse HTML into text blocks, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.page


def _classify_zone(tag: str, attributes: dict[str, str | None]) -> int:
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    ):
        return UNSEEN
    role = attributes.get("role")
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    return MAIN if "main" in (tag, role) else PAGE


def _boilerplate_strength(
    tag: str, attributes: dict[str, str | None], parent_zone: int
) -> int:
    # A header inside an article or main element is content, not boilerplate.
    exempt = set() if parent_zone == PAGE else {"header"}
    if (
        tag in _BOILERPLATE_TAGS
        and tag not in exempt
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return LANDMARK
    strength = NAMED if tag == "form" else UNMARKED
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [
            word
            for word in map(str.lower, _NAME_WORD.findall(name))
            if word not in _LAYOUT_WORDS
        ]
        matches = _BOILERPLATE_WORDS.intersection(words) - exempt
        if matches and _STATE_WORDS.isdisjoint(words[:-1]):
            strength = max(strength, NAMED if words[-1] in matches else HINTED)
    return strength


class _Element(NamedTuple):
    """An open element. ``block_mark`` is the mark id of the nearest block-level element, including itself."""

    tag: str
    zone: int = PAGE
    box: int = 0
    mark: int = 0
    block_mark: int = 0
    in_link: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = ParsedPage([], [BoilerplateMark(UNMARKED, 0)], [0])
        self._open = [_Element("")]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked: list[str] = []
        self._holders: list[_Element] = []
        self._heading, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {} if tag in ("html", "body") else dict(attrs))
            )
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.zone == UNSEEN:
            return
        self._parts.append(data)
        if not data.isspace():
            self._holders.append(element)
            self._heading = next(
                (
                    level
                    for level, tag in enumerate(_HEADING_TAGS, 1)
                    if self._depths.get(tag)
                ),
                0,
            )
            self._after_break = False
            if element.in_link:
                self._linked.append(data)

    def end_block(self) -> None:
        words = "".join(self._parts).split()
        if words:
            text, last = " ".join(words), self._holders[-1]
            link_density = len("".join("".join(self._linked).split())) / (
                len(text) - len(words) + 1
            )
            # An inline element's mark applies only if the element contains the entire block.
            mark = (
                last.mark
                if all(element.mark == last.mark for element in self._holders)
                else last.block_mark
            )
            self.page.blocks.append(
                TextBlock(text, link_density, last.zone, self._heading, last.box, mark)
            )
        self._parts, self._linked, self._holders, self._after_break = [], [], [], False

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        _, parent_zone, box, mark, block_mark, in_link = self._open[-1]
        if tag in _CONTAINER_TAGS:
            self.page.parents.append(box)
            box = len(self.page.parents) - 1
        zone = _classify_zone(tag, attributes)
        if zone == MAIN:
            mark = 0
        elif strength := _boilerplate_strength(tag, attributes, parent_zone):
            self.page.marks.append(BoilerplateMark(strength, mark))
            mark = len(self.page.marks) - 1
        in_link = "href" in attributes if tag == "a" else in_link
        return _Element(
            tag,
            max(parent_zone, zone),
            box,
            mark,
            mark if tag in _BLOCK_TAGS else block_mark,
            in_link,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._depths[self._open.pop().tag] -= 1
