"""Parse possibly malformed HTML into a tree of block elements with visible text blocks as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
# Attribute that labels the main-text elements of training pages.
LABEL_ATTRIBUTE = "data-main-text"

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block.
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea"
    " title video".split()
)
# Maps a start tag to the open blocks it implicitly closes when their end tags are missing.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
# Ads are often inline elements styled as blocks.
_AD_NAME_PATTERN = re.compile(r"\b(ads?|adsbygoogle|advert\w*)\b", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass
class Page:
    """A page's nodes in document order, with parents before their children. Node 0 is the root.

    ``texts`` entries are empty except for :data:`TEXT` leaves. ``names`` holds attribute values such as
    class, id and role. ``ends`` holds the exclusive end index of each node's subtree.
    """

    tags: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    labelled: list[bool] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace in each block. ``<br>`` ends a block."""
    builder = _PageBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.page


class _OpenElement(NamedTuple):
    """An open element, with its own or enclosing block node, that block's stack depth, and inherited flags."""

    tag: str
    node: int
    node_depth: int
    in_link: bool
    unseen: bool


class _PageBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._stack = [_OpenElement("", self._add_node("", -1), 0, False, False)]
        self._depths = defaultdict(list, {"": [0]})
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._stack[-1].unseen:
                self._end_text()
            return
        if tag in _BLOCK_TAGS or tag == "a":
            self._close_implied(tag)
        parent = self._stack[-1]
        node, node_depth = parent.node, parent.node_depth
        # Heading ids are generated from the heading text, so they do not indicate the element's role.
        naming_attrs = (
            _NAMING_ATTRIBUTES - {"id"} if tag in _HEADING_TAGS else _NAMING_ATTRIBUTES
        )
        name = " ".join(value for key, value in attrs if value and key in naming_attrs)
        if tag in _BLOCK_TAGS or _AD_NAME_PATTERN.search(name):
            node_depth = len(self._stack)
            if not parent.unseen:
                self._end_text()
                node = self._add_node(
                    tag,
                    parent.node,
                    name,
                    any(key == LABEL_ATTRIBUTE for key, _ in attrs),
                )
        elif tag in _IGNORED_TAGS:
            node_depth = len(self._stack)
        is_hidden = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or any(map(_is_hidden_attribute, attrs))
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, node, node_depth, parent.in_link or tag == "a", is_hidden)
        )

    def handle_endtag(self, tag: str) -> None:
        if depths := self._depths[tag]:
            depth = depths[-1]
            # The end tag of a misnested <b> or <span> must not close blocks opened inside it.
            if (
                tag in _BLOCK_TAGS
                or tag in _IGNORED_TAGS
                or tag == "a"
                or depth >= self._stack[-1].node_depth
            ):
                while len(self._stack) > depth:
                    self._close_last()
        elif tag == "p" and not self._stack[-1].unseen:
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data) * self._stack[-1].in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. Some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._stack:
            self._close_last()

    def _close_implied(self, tag: str) -> None:
        if tag == "a":
            if self._stack[-1].tag == "a":
                self._close_last()
            return
        while (
            block_tag := self._stack[self._stack[-1].node_depth].tag
        ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(block_tag)

    def _close_last(self) -> None:
        element = self._stack[-1]
        if len(self._stack) == 1 or element.node != self._stack[-2].node:
            self._end_text()
            self.page.ends[element.node] = len(self.page.tags)
        self._stack.pop()
        self._depths[element.tag].pop()

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = self._add_node(TEXT, self._stack[-1].node)
            self.page.texts[node], self.page.link_chars[node] = text, min(
                self._link_chars, len(text)
            )
        self._pieces, self._link_chars = [], 0

    def _add_node(
        self, tag: str, parent: int, name: str = "", labelled: bool = False
    ) -> int:
        page = self.page
        page.labelled.append(labelled or parent >= 0 and page.labelled[parent])
        page.tags.append(tag)
        page.parents.append(parent)
        page.ends.append(len(page.tags))
        page.names.append(name)
        page.texts.append("")
        page.link_chars.append(0)
        return len(page.tags) - 1


def _is_hidden_attribute(attribute: tuple[str, str | None]) -> bool:
    key, value = attribute
    return (
        key == "hidden"
        or key == "style"
        and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
    )
