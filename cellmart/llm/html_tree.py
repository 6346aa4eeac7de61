"""Parse HTML into flat lists of elements and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by parsing behavior. Any other tag is inline and continues the enclosing text block.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "textarea",
    "title",
    "iframe",
    "noembed",
    "noframes",
)

# The open elements that each start tag implicitly closes, since their end tags may be omitted.
_CELL_TAGS = frozenset({"td", "th"})
_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS | {"tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")

# Truncate to eight digits, which already exceeds every code point: int() rejects strings with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element. Its descendants follow it in the element list, up to index ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int
    in_link: bool
    end: int = 0


class Page(HTMLParser):
    """A parsed page: ``elements`` in document order, root first, and ``blocks``, lists of (element index, text)."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", {}, parent=0, block=0, in_link=False)]
        self.blocks: list[list[tuple[int, str]]] = [[]]
        self._current = 0
        self._open_tags: Counter[str] = Counter()
        self._after_line_break = False

        self.feed(_DECIMAL_REFERENCE.sub(r"&#\1", html))
        # The parser's buffer holds either trailing text or an unterminated tag or comment. Flush only text.
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            self.close()
        self._close_down_to(0)
        self.elements[0].end = len(self.elements)

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _close_down_to(self, ancestor_index: int) -> None:
        while self._current != ancestor_index:
            element = self.elements[self._current]
            element.end, self._current = len(self.elements), element.parent
            self._open_tags[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self._end_block()

    def _close_implied_by(self, tag: str) -> None:
        tags_to_close = _CLOSED_BY.get(tag, ())
        while True:
            element = self.elements[self._current]
            candidate = self.elements[element.block] if tag in _BLOCK_TAGS else element
            if candidate.tag not in tags_to_close and not (
                candidate.tag == "p" and tag in _BLOCK_TAGS
            ):
                return
            self._close_down_to(candidate.parent)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied_by(tag)
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_line_break):
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_line_break = True
        if tag not in _VOID_TAGS:
            parent = self.elements[self._current]
            index = len(self.elements)
            attributes = dict(attrs)
            block_index = index if tag in _BLOCK_TAGS else parent.block
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            self.elements.append(
                Element(tag, attributes, self._current, block_index, in_link)
            )
            self._current = index
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            index = self._current
            while self.elements[index].tag != tag:
                index = self.elements[index].parent
            self._close_down_to(self.elements[index].parent)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        self._after_line_break = self._after_line_break and data.isspace()
        self.blocks[-1].append((self._current, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser raises an error on most such sections."""
        return self.parse_bogus_comment(i, report)
