"""Parse HTML into blocks of visible text, each with its position in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

MAIN = "main"
FURNITURE = "furniture"
MASTHEAD = "masthead"

# HTML tags grouped by layout and parsing behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that identify a page region.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer foot footer menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Suffixes often appended to a keyword without a separator, as in "commentlist".
_CONTAINER_SUFFIX_PATTERN = re.compile(
    r"(?<=..)(?:area|bar|block|box|form|list|slot|wrap|wrapper)$"
)
_HEADER_WORDS = frozenset("head header masthead".split())
_MAIN_WORDS = frozenset("article content entry main post story".split())
# Names containing a modifier, such as "has-sidebar", don't describe the element's own role.
_MODIFIER_WORDS = frozenset("category closed has no open tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False)
class Element:
    """A DOM element. ``box`` is its nearest block-level ancestor.

    ``region`` is the main region, a header within it, or None. ``furniture`` is the boilerplate
    nesting depth: the number of enclosing menus, notices, comment sections and so on.
    ``article`` is the ID of the innermost enclosing ``<article>``, or 0 if there is none.
    """

    tag: str
    box: "Element | None"
    depth: int
    region: str | None
    furniture: int
    article: int
    is_unread: bool
    is_link: bool


class Block(NamedTuple):
    """A run of whitespace-normalised text and its containing block-level element."""

    text: str
    link_chars: int
    element: Element


def _extract_name_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Tokenize naming attributes, skipping heading ids and long labels, which only repeat text."""
    keys = ("class", "itemprop") if tag in HEADING_TAGS else ("class", "id", "itemprop")
    names = " ".join(attributes.get(key) or "" for key in keys).split()
    if (label := attributes.get("aria-label") or "").isalpha():
        names.append(label)
    word_sets = [
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in names
    ]
    words = set().union(*filter(_MODIFIER_WORDS.isdisjoint, word_sets))
    return words | {_CONTAINER_SUFFIX_PATTERN.sub("", word) for word in words}


def _get_declared_region(tag: str, attributes: dict[str, str | None]) -> str | None:
    """Return the region indicated by an element's own tag and attributes."""
    if tag in ("html", "body"):
        return None
    role = attributes.get("role")
    if "main" in (tag, role):
        return MAIN
    words = _extract_name_words(tag, attributes) if attributes else set()
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return FURNITURE
    if tag == "header" or words & _HEADER_WORDS:
        return MASTHEAD
    return MAIN if "article" in (tag, role) or words & _MAIN_WORDS else None


def _resolve_region(
    tag: str, declared_region: str | None, parent: Element
) -> tuple[str | None, int]:
    """Return the region and boilerplate depth. Headers outside the main region are boilerplate."""
    if declared_region == FURNITURE or (
        declared_region == MASTHEAD and parent.region is None
    ):
        return MAIN if tag == "article" else parent.region, parent.furniture + 1
    return declared_region or parent.region, 0 if tag == "main" else parent.furniture


class _BlockParser(HTMLParser):
    """Text block parser that, like a browser, tolerates missing, stray and misnested end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("", None, 0, None, 0, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._box = self._open[0]
        self._parts: list[str] = []
        self._link_chars = 0
        self._article_numbers = count(1)

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._link_chars, self._box))
            self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not (self._open[-1].is_unread and not self._box.is_unread):
            self._end_block()
            while self._box.tag == "p" or self._box.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self._box.tag)
        if tag in _VOID_TAGS:
            if tag == "br" and not self._open[-1].is_unread:
                self._end_block()
            return

        parent, attributes = self._open[-1], dict(attrs)
        is_plain = tag in ("p", "li") or not is_block
        may_declare_region = not is_plain or not attributes.keys() <= {"href"}
        declared_region = (
            _get_declared_region(tag, attributes) if may_declare_region else None
        )
        is_skipped = (
            parent.is_unread
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            or (
                declared_region == FURNITURE and not is_block and self._box.tag != "pre"
            )
        )
        article_id = next(self._article_numbers) if tag == "article" else parent.article
        context = *_resolve_region(tag, declared_region, parent), article_id
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element = Element(
            tag, self._box, self._box.depth + 1, *context, is_skipped, is_link
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block and not parent.is_unread:
            self._box = element

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._box:
                self._end_block()
                self._box = element.box
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if element.is_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, dropping any unterminated tag or comment so it isn't emitted as text."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()


def parse_text_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with character references decoded."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def common_ancestor(one: Element, other: Element) -> Element:
    """Return the lowest common block-level ancestor, which may be one of the two elements."""
    while one is not other:
        one, other = (one.box, other) if one.depth >= other.depth else (one, other.box)
    return one
