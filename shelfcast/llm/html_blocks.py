"""Parse HTML into text blocks in linear time, tolerating malformed markup."""

import html
import re
from collections import Counter
from enum import Enum, auto
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*")

# Class names that don't indicate an element's role: layout modifiers, topics, and generated names such as "x3ad9".
_IGNORED_NAME = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]|[^\s\d]*+\d++[A-Za-z])\S*"
)

# Tags grouped by parsing behaviour: skipped raw text, void elements, block-level elements, and optional end tags.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "iframe noscript script style template textarea title".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion foot footer legal masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo rail related replies reply respond responses share
    sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())


class Role(Enum):
    """An element's semantic role, inferred from its markup."""

    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    BOILERPLATE = auto()


class Block(NamedTuple):
    """Text between two block boundaries, with whitespace collapsed, and the tag of its enclosing block element."""

    text: str
    link_chars: int
    tag: str

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS


class Region(NamedTuple):
    """An element and the index range of the ``blocks`` it contains."""

    tag: str
    role: Role
    blocks: range


class _OpenElement(NamedTuple):
    tag: str
    role: Role
    block_tag: str
    first_block: int


def _classify_element(tag: str, attributes: str) -> Role:
    keywords = set()
    if attributes and tag != "a":
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
            return Role.BOILERPLATE
        raw_names = " ".join(
            values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        keywords = {
            part.lower()
            for part in _NAME_PART.findall(_IGNORED_NAME.sub("", raw_names))
        }
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_NAMES:
        return Role.BOILERPLATE
    if tag not in _BLOCK_TAGS or tag in _HEADING_TAGS or tag == "p":
        return Role.PLAIN
    if tag == "header" or "header" in keywords:
        return Role.HEADER
    if tag == "article":
        return Role.ARTICLE
    return Role.MAIN if tag == "main" or keywords & _CONTENT_NAMES else Role.PLAIN


class Page:
    """A parsed page: ``blocks`` in document order, and ``regions`` for elements with a role or multiple blocks."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._open = [_OpenElement("", Role.PLAIN, "", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        position = 0
        while markup := _MARKUP.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                if not attributes.endswith("/"):
                    end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, position)
                    position = end_match.start() if end_match else len(source)
            elif tag:
                self._start(tag, attributes)
        self._add_text(source[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._link_chars, self._open[-1].block_tag)
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open[-1].block_tag == "p":
                self._end("p")
            if self._open[-1].block_tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self._end(self._open[-1].block_tag)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._end("a")
        is_empty = tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/"))
        if (
            is_empty
            or tag in ("html", "head", "body")
            or (tag == "a" and "href" not in attributes.lower())
        ):
            return
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        role = (
            Role.PLAIN
            if in_code and tag not in _BLOCK_TAGS
            else _classify_element(tag, attributes)
        )
        if role is not Role.PLAIN:
            self._end_block()
        block_tag = tag if tag in _BLOCK_TAGS else self._open[-1].block_tag
        self._open.append(_OpenElement(tag, role, block_tag, len(self.blocks)))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        is_structural = tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or tag == "a"
        while self._open_tags[tag] and (
            is_structural or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._close_innermost() == tag:
                return

    def _close_innermost(self) -> str:
        tag, role, _, first_block = self._open[-1]
        if tag in _BLOCK_TAGS or role is not Role.PLAIN:
            self._end_block()
            if len(self.blocks) - first_block > (role is Role.PLAIN):
                self.regions.append(
                    Region(tag, role, range(first_block, len(self.blocks)))
                )
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag
