"""Parse a web page into leaf blocks: runs of visible text between two block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

#: Elements that contain code, metadata or controls rather than body text.
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)

#: Maps a start tag to the open tags it implicitly closes, and the tags that limit that scope.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

#: Elements that the HTML standard defines as separate from the main content.
BOILERPLATE_TAGS = frozenset({"aside", "footer", "nav"})

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element.

    Attributes:
        tag: The tag name.
        parent: The parent element, or None for the root.
        classes: Lowercase words from the class, role and itemprop attributes.
        anchor: Lowercase words from the id attribute.
        is_link: Whether it is a link or is nested in one. The other two flags are also inherited.
        is_margin: Whether its tag is one of the ``BOILERPLATE_TAGS``.
        is_silent: Whether its text is hidden or otherwise never rendered as body text.
    """

    tag: str = "body"
    parent: Element | None = None
    classes: tuple[str, ...] = ()
    anchor: tuple[str, ...] = ()
    is_link: bool = False
    is_margin: bool = False
    is_silent: bool = False


class Block(NamedTuple):
    """A text block with its enclosing block-level element (``box``) and its link density.

    ``element`` is the innermost element that contains the largest part of the text.
    """

    text: str
    box: Element
    element: Element
    link_share: float


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # The standard library parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.removeprefix("﻿").replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    """Tracks open elements on a stack and closes those that malformed markup leaves open."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._boxes = self._stack.copy()
        self._depths: dict[str, list[int]] = {}
        self._runs: list[tuple[str, Element, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag in BLOCK_TAGS
            and self._depth("p")
            and self._depth("p") > self._depth(*IGNORED_TAGS)
        ):
            self._close_from(self._depth("p"))
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            if self._depth(*tags_to_close) > self._depth(*scope_tags):
                self._close_from(self._depth(*tags_to_close))
        element = _create_child_element(self._stack[-1], tag, dict(attrs))
        if tag in BLOCK_TAGS and not element.is_silent:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS and tag not in ("html", "body"):
            self._depths.setdefault(tag, []).append(len(self._stack))
            self._stack.append(element)
            self._boxes.append(element if tag in BLOCK_TAGS else self._boxes[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].is_silent:
            self.end_block()
        if depth := self._depth(tag):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_silent:
            self._runs.append((data, self._boxes[-1], self._stack[-1]))

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join(run[0] for run in runs).split())):
            lengths = Counter()
            for data, container, element in runs:
                lengths[container, element] += len(data.strip())
            link_length = sum(
                length for (_, element), length in lengths.items() if element.is_link
            )
            self.blocks.append(
                Block(
                    text, *max(lengths, key=lengths.get), link_length / lengths.total()
                )
            )

    def _depth(self, *tags: str) -> int:
        """Return the stack index of the innermost of these tags, or 0 if none is open."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
            self._boxes.pop()


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    """Create a child element of ``parent`` that inherits its flags."""
    element = Element(
        tag,
        parent,
        is_link=parent.is_link or "href" in attributes,
        is_margin=parent.is_margin or tag in BOILERPLATE_TAGS,
        is_silent=parent.is_silent or tag in IGNORED_TAGS or "hidden" in attributes,
    )
    if attributes:
        element.classes = _words(*map(attributes.get, ("class", "role", "itemprop")))
        element.anchor = _words(attributes.get("id"))
        element.is_silent |= bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    return element


def _words(*names: str | None) -> tuple[str, ...]:
    return tuple(
        word.lower() for name in names if name for word in _WORD_PATTERN.findall(name)
    )
