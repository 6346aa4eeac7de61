"""Extract the main text of web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and scores propagate to ancestors with decreasing weight.
Each container's score is discounted by its link density. The best container is selected, along with any
siblings that appear to continue its content. No shuffle is required.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from cellmart.llm.blocks import map_texts
from cellmart.llm.html_tree import HEADINGS, Element, Page

# Tags whose content is always ignored, and class, id or role keywords that indicate boilerplate.
_IGNORED_TAGS = frozenset(
    """aside audio button canvas datalist dialog iframe label menu noembed noframes noscript object script select
    style svg template textarea title video""".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog breadcrumb breadcrumbs comment
    commentlist comments complementary consent cookie cookies dialog disqus gdpr modal newsletter notice pager
    pagination popup promo recommended related replies reply respond share sharing signup social sponsor sponsored
    subscribe""".split()
)
# Tags and keywords that indicate page chrome. These can also appear on elements that wrap the whole page.
_PAGE_CHROME_TAGS = frozenset("footer form header nav".split())
_PAGE_CHROME_KEYWORDS = frozenset(
    """aside banner contentinfo copyright foot footer header masthead menu menubar nav navbar navigation rail search
    side sidebar toolbar topbar widget widgets""".split()
)
# Tags and keywords that indicate the article, and class modifiers that describe a state or topic, not a role.
_ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|no|with|without|is|tag|category)[-_]\S*"
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMA_PATTERN = re.compile("[,،、，]")

# Elements that contain or structure prose. Their points are credited to the enclosing container.
_PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())

# Without a class these are generic layout elements, so a matching tag does not imply related content.
_LAYOUT_KINDS = frozenset({("div", None), ("td", None), ("tr", None)})

# Fraction of a paragraph's points credited to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8, 1 / 16)
_FULL_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_MOST_LENGTH_POINTS = 3
_ARTICLE_FACTOR, _SIBLING_SHARE = 3, 0.2

# A menu exceeds this link density and has no paragraph with this many non-link characters.
_MENU_LINK_DENSITY, _PROSE_CHARS = 0.5, 80


@dataclass(slots=True)
class _Node:
    """Scoring features for an element. Text and link statistics include its descendants."""

    element: Element
    unread: bool
    foreign: bool
    frame: bool
    article: bool
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_prose: bool = False
    points: float = 0.0

    @classmethod
    def of(cls, element: Element) -> _Node:
        tag = element.tag
        attributes = element.attributes
        tokens = set()
        if attributes and tag not in ("html", "body", "main"):
            # Ignore the id of a heading or paragraph because it is an anchor generated from the text.
            hint_attrs = (
                "class",
                "role",
                "itemprop",
                *(() if tag in HEADINGS or tag == "p" else ("id",)),
            )
            hints = _MODIFIER_CLASS_PATTERN.sub(
                "", " ".join(attributes.get(name) or "" for name in hint_attrs)
            )
            tokens = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(hints)))
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            ):
                return cls(
                    element, unread=True, foreign=False, frame=False, article=False
                )
        boilerplate = bool(tokens & _BOILERPLATE_KEYWORDS)
        article = tag in _ARTICLE_TAGS or bool(tokens & _ARTICLE_KEYWORDS)
        chrome = tag in _PAGE_CHROME_TAGS or (
            tag != "article"
            and tag not in HEADINGS
            and bool(tokens & _PAGE_CHROME_KEYWORDS)
        )
        return cls(
            element,
            tag in _IGNORED_TAGS,
            boilerplate,
            chrome,
            article and not chrome and not boilerplate,
        )

    @property
    def kind(self) -> tuple[str, str | None]:
        return self.element.tag, self.element.attributes.get("class")

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_menu(self) -> bool:
        tag = self.element.tag
        mostly_links = self.links > 1 and self.link_density > _MENU_LINK_DENSITY
        return (
            mostly_links
            and not self.has_prose
            and tag != "p"
            and tag not in HEADINGS
            and tag not in _TABLE_TAGS
        )

    @property
    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density)
            * (_ARTICLE_FACTOR if self.article else 1)
        )


def _elementwise_or(left_mask: list[bool], right_mask: list[bool]) -> list[bool]:
    return [left or right for left, right in zip(left_mask, right_mask, strict=True)]


class _ScoredPage:
    def __init__(self, html: str):
        self._page = Page(html)
        self._nodes = [_Node.of(element) for element in self._page.elements]
        self._left_out = self._find_furniture()
        self._paragraphs = list(self._read_paragraphs())
        self._sum_up()

    def _ancestors(self, idx: int) -> Iterator[int]:
        """Yield an element's index, then the indices of its ancestors up to the root."""
        while idx:
            yield idx
            idx = self._nodes[idx].element.parent
        yield 0

    def _downwards(self, mask: list[bool]) -> list[bool]:
        """Propagate each element's flag to its descendants, updating the mask in place."""
        for idx, node in enumerate(self._nodes):
            mask[idx] = mask[idx] or mask[node.element.parent]
        return mask

    def _inside(
        self, mask: list[bool], landmarks: list[bool], excluded: list[bool]
    ) -> list[bool]:
        """Return a mask of flagged subtrees, ignoring flags on elements that wrap a landmark and most of the text."""
        if not any(mask):
            return mask
        chars = [0] * len(mask)
        has_landmark = [False] * len(mask)
        for idx, fragment in itertools.chain.from_iterable(self._page.blocks):
            chars[idx] += 0 if excluded[idx] else len(fragment.strip())
        for idx in range(len(mask) - 1, 0, -1):
            parent = self._nodes[idx].element.parent
            chars[parent] += chars[idx]
            has_landmark[parent] |= not excluded[idx] and (
                has_landmark[idx] or landmarks[idx]
            )
        wrappers = (
            landmark and 2 * count > chars[0]
            for landmark, count in zip(has_landmark, chars, strict=True)
        )
        return self._downwards(
            [
                flagged and not is_wrapper
                for flagged, is_wrapper in zip(mask, wrappers, strict=True)
            ]
        )

    def _find_furniture(self) -> list[bool]:
        """Return a mask of elements to exclude regardless of score. The headline in an article's header is kept."""
        nodes = self._nodes
        indices = range(len(self._nodes))
        tags = [node.element.tag for node in nodes]
        articles = [node.article for node in nodes]
        in_header = self._downwards([tag == "header" for tag in tags])
        landmarks = [
            tags[idx] in ("h1", "main") and not in_header[idx] for idx in indices
        ]
        ignored = self._downwards([node.unread for node in nodes])
        boilerplate = _elementwise_or(
            ignored, self._inside([node.foreign for node in nodes], landmarks, ignored)
        )
        in_chrome = self._inside(
            [node.frame for node in nodes],
            _elementwise_or(landmarks, articles),
            boilerplate,
        )
        in_article = self._downwards(
            [articles[idx] and not in_chrome[idx] for idx in indices]
        )
        in_headline = self._downwards(
            [tags[idx] == "h1" and in_article[idx] for idx in indices]
        )
        return [
            boilerplate[idx] or (in_chrome[idx] and not in_headline[idx])
            for idx in indices
        ]

    def _read_paragraphs(self) -> Iterator[tuple[int, str]]:
        """Yield each block's element index and text, updating character counts and scores as a side effect."""
        for all_fragments in self._page.blocks:
            fragments = [
                (self._nodes[idx], text)
                for idx, text in all_fragments
                if not self._left_out[idx]
            ]
            if paragraph := " ".join("".join(text for _, text in fragments).split()):
                for node, text in fragments:
                    node.chars += len(text.strip())
                    node.link_chars += len(text.strip()) * node.element.in_link
                block_idx = fragments[0][0].element.block
                self._award(
                    block_idx,
                    "".join(
                        text for node, text in fragments if not node.element.in_link
                    ).strip(),
                )
                yield block_idx, paragraph

    def _sum_up(self) -> None:
        for node in reversed(self._nodes[1:]):
            parent = self._nodes[node.element.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.links += node.links + (
                node.element.tag == "a" and node.link_chars > 0
            )
            parent.has_prose |= node.has_prose

    def _award(self, block_idx: int, non_link_text: str) -> None:
        self._nodes[block_idx].has_prose |= len(non_link_text) >= _PROSE_CHARS
        points = min(len(non_link_text) / _FULL_PARAGRAPH_CHARS, 1) ** 2 + len(
            _COMMA_PATTERN.findall(non_link_text)
        )
        points += min(len(non_link_text) / _CHARS_PER_POINT, _MOST_LENGTH_POINTS)
        ancestors = (self._nodes[idx] for idx in self._ancestors(block_idx))
        containers = (node for node in ancestors if node.element.tag not in _PROSE_TAGS)
        for weight, container in zip(_ANCESTOR_SCORE_WEIGHTS, containers, strict=False):
            container.points += weight * points

    def _container_of(self, node_idx: int) -> int:
        """Return the enclosing article, else the outermost wrapper that adds no text, stopping at ``<main>``."""
        ancestors = list(self._ancestors(node_idx))
        articles = [
            idx for idx in ancestors if self._nodes[idx].element.tag == "article"
        ]
        wrappers = [
            idx
            for idx in ancestors
            if self._nodes[idx].chars == self._nodes[node_idx].chars
        ]
        main_wrappers = [
            idx for idx in wrappers if self._nodes[idx].element.tag == "main"
        ]
        return [*articles, *main_wrappers, wrappers[-1]][0]

    def _siblings(self, best: _Node, top_score: float) -> set[int]:
        """Select siblings of the best container: prose, high-scoring nodes and nodes with a matching tag and class."""
        siblings = {
            idx: node
            for idx, node in enumerate(self._nodes)
            if idx
            and node.element.parent == best.element.parent
            and node.link_density < _MENU_LINK_DENSITY
        }
        high_scoring = {
            idx
            for idx, node in siblings.items()
            if node.score >= _SIBLING_SHARE * top_score
        }
        if best.element.tag in _ARTICLE_TAGS:
            # The markup explicitly delimits this article, so only include its headline and similar articles.
            headlines = {
                idx for idx, node in siblings.items() if node.element.tag == "h1"
            }
            return headlines | {
                idx for idx in high_scoring if siblings[idx].kind == best.kind
            }
        kinds = {
            best.kind,
            *(siblings[idx].kind for idx in high_scoring),
        } - _LAYOUT_KINDS
        prose = {
            idx
            for idx, node in siblings.items()
            if node.element.tag in (*_PROSE_TAGS, "table")
        }
        return (
            high_scoring
            | prose
            | {idx for idx, node in siblings.items() if node.kind in kinds}
        )

    def main_text(self) -> str:
        """Return the paragraphs of the best container and its related siblings, excluding nested menus."""
        nodes = self._nodes
        top_idx = max(range(len(nodes)), key=lambda idx: nodes[idx].score)
        if not nodes[top_idx].score:
            return ""
        container_idx = self._container_of(top_idx)
        selected = {container_idx} | self._siblings(
            nodes[container_idx], nodes[top_idx].score
        )
        for idx, node in enumerate(nodes):
            if node.element.parent in selected and not node.is_menu:
                selected.add(idx)
        return "\n\n".join(
            text for block_idx, text in self._paragraphs if block_idx in selected
        )


def main_text(html: str) -> str:
    """Return a page's article as whitespace-normalized blocks in document order, separated by blank lines."""
    return _ScoredPage(html).main_text()


def _extract_main_text_batch(pages: pa.Array) -> Iterator[str]:
    return map(main_text, pages.to_pylist())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace a ``text`` column containing each page's article text.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed, and
    character references are decoded. Pages are parsed in full, even if long, deeply nested or malformed. Score
    ties go to the first container. Null pages and pages without an article produce an empty string. Duplicate
    rows are preserved, and empty input returns an empty DataFrame.
    """
    return pages.withColumn(
        "text", map_texts(html, lambda: _extract_main_text_batch, "string")
    )
