"""Extract block features for the page model: ancestor tags, class and id tokens, and text shape.

There are no hard-coded keywords. Class and id tokens are emitted as is, and their weights are
learned in training. A token's meaning depends on its position: "sidebar" indicates boilerplate next
to the main content, but is uninformative on a wrapper around it. Each ancestor is therefore
described relative to the page's *core*, the main content element inferred from structure alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from addrecon.llm.crf import Features
from addrecon.llm.dom import Block, Element

LANDMARK_TAGS = ("article", "main")
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

#: Layout elements. Text in any other element is attributed to its enclosing container.
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)

#: A title's content element is its nearest container with at least this fraction of the page text.
TITLED_CONTENT_RATIO = 0.3

#: Minimum number of non-link characters for a block to count as prose.
MIN_PROSE_CHARS = 60

#: Maximum number of ancestors, nearest first, whose class and id tokens become block features.
MAX_NAMED_ANCESTORS = 5


@dataclass(slots=True)
class Extent:
    """An element's first and last block index, and its total and ``direct`` non-link characters."""

    first: int
    last: int
    size: float = 0
    direct: float = 0

    def side(self, other: Extent) -> str:
        """Return the position of this extent relative to ``other``."""
        if self.last < other.first or self.first > other.last:
            return "before" if self.last < other.first else "after"
        if self.first <= other.first and self.last >= other.last:
            return "around"
        return "closing" if self.last == other.last else "within"


class _InheritedFeatures(NamedTuple):
    """Features inherited by descendants: all tags, the nearest class and id tokens, and layout."""

    tags: frozenset[str] = frozenset()
    names: tuple[tuple[str, ...], ...] = ()
    standing: tuple[str, ...] = ()


def compute_extents(blocks: list[Block]) -> dict[Element, Extent]:
    """Compute the extent of every element that contains text, with parents before children."""
    extents, containers = {}, {}
    for index, block in enumerate(blocks):
        unvisited, element = [], block.element
        while element and element not in extents:
            unvisited.append(element)
            element = element.parent
        for element in reversed(unvisited):
            extents[element] = Extent(index, index)
            containers[element] = (
                element if _is_container(element, block) else containers[element.parent]
            )
        extents[block.element].last = index
        extents[block.element].size += _non_link_length(block)
        extents[containers[block.element]].direct += _non_link_length(block)
    for element, extent in reversed(extents.items()):
        if parent := extents.get(element.parent):
            parent.size, parent.last = parent.size + extent.size, max(
                parent.last, extent.last
            )
    return extents


def extract_page_features(blocks: list[Block]) -> Iterator[Features]:
    """Yield the features of each block on a page."""
    if not blocks:
        return
    outline = _PageOutline(blocks)
    inherited = {None: _InheritedFeatures()}
    for element in outline.extents:
        inherited[element] = outline.descend(inherited[element.parent], element)
    core_extent = outline.extents[outline.core]
    for index, (text, box, element, link_density) in enumerate(blocks):
        position = (
            "before"
            if index < core_extent.first
            else "after" if index > core_extent.last else "inside"
        )
        tags, names, layout_features = inherited[element]
        # With no landmark, class or id to go on, the model must rely more on text shape.
        context = (
            "named"
            if names
            else "plain" if outline.core.tag in LANDMARK_TAGS else "bare"
        )
        yield (
            position,
            f"{position} {outline.clue}",
            f"{position} {context}",
            *sorted(tags),
            *dict.fromkeys(token for tokens in names for token in tokens),
            *layout_features,
            f"{context} tag={box.tag}",
            f"{context} length={min(len(text).bit_length(), 9)}",
            f"links={round(3 * link_density)}",
            f"{context} sentence={text[-1] in '.!?。'}",
            f"{context} copyright={'©' in text}",
        )


class _PageOutline:
    """A page's inferred main content element (``core``) and the heuristic used (``clue``)."""

    def __init__(self, blocks: list[Block]) -> None:
        self._blocks = blocks
        self.extents = compute_extents(blocks)
        self._total = next(iter(self.extents.values())).size or 1
        candidates = [element for element in self.extents if not element.is_margin]
        self.core, self.clue, self._title = self._find_core(candidates)
        self._wrappers, element = set(), self.core
        while element:
            self._wrappers.add(element)
            element = element.parent
        core_extent = self.extents[self.core]
        inner_extents = (self.extents[element] for element in candidates)
        inner_extents = (
            e
            for e in inner_extents
            if core_extent.first <= e.first and e.last <= core_extent.last
        )
        self._bulk = max(inner_extents, key=lambda extent: extent.direct)
        body_indices = range(
            max(self._title + 1, core_extent.first), core_extent.last + 1
        )
        prose_indices = (
            i for i in body_indices if _non_link_length(blocks[i]) >= MIN_PROSE_CHARS
        )
        self._lead = next(
            (i for i in prose_indices if not blocks[i].box.is_margin),
            body_indices.start,
        )

    def descend(
        self, inherited: _InheritedFeatures, element: Element
    ) -> _InheritedFeatures:
        """Compute an element's inheritable features from those of its parent."""
        extent = self.extents[element]
        tokens = element.classes + element.anchor
        if element in self._wrappers:
            # Class and id tokens should only count against an uncertain core with little text.
            is_uncertain = self.clue != "title" and extent.size < self._total / 2
            wrapper_features = (
                f"wrapper {self.clue == 'title'} {is_uncertain} {token}"
                for token in tokens
            )
            return _InheritedFeatures(
                frozenset([f"core={element.tag}", *wrapper_features])
            )
        tags = inherited.tags | {
            f"in={element.tag}",
            f"in={element.tag} {self.core.tag in LANDMARK_TAGS}",
        }
        if not tokens and not _is_container(element, self._blocks[extent.first]):
            return inherited._replace(tags=tags)
        starts_with_heading = self._blocks[extent.first].box.tag in HEADING_TAGS
        # A multi-word id on a section or heading is usually just a slug of its title.
        is_title_slug = len(element.anchor) > 1 and element.tag in (
            "section",
            *HEADING_TAGS,
        )
        prefix = (
            "topic"
            if is_title_slug and not element.classes
            else "name" if tokens else "nameless"
        )
        names = (
            (*inherited.names, tuple(f"{prefix}={token}" for token in tokens))
            if tokens
            else inherited.names
        )
        prefix += f" {element.tag in CONTAINER_TAGS}"
        title_lead_flags = [
            extent.first <= index <= extent.last for index in (self._title, self._lead)
        ]
        position = extent.side(self._bulk)
        layout_features = (
            f"{prefix} {position}",
            f"{prefix} holds={title_lead_flags}",
            f"{prefix} {position} holds={title_lead_flags}",
            f"{prefix} {element.tag} headed={starts_with_heading}",
            f"{prefix} share={int(3 * extent.size / self._total)}",
        )
        overrides_parent = bool(tokens) or not inherited.standing
        return _InheritedFeatures(
            tags,
            names[-MAX_NAMED_ANCESTORS:],
            layout_features if overrides_parent else inherited.standing,
        )

    def _find_core(self, candidates: list[Element]) -> tuple[Element, str, int]:
        """Return the core element, the heuristic used, and the title block index (-1 if none)."""
        nearest_container = {}
        nearest_landmark = {None: None}
        for element in candidates:
            is_large = self.extents[element].size >= TITLED_CONTENT_RATIO * self._total
            is_eligible = (
                is_large and element.tag in CONTAINER_TAGS and element.tag != "header"
            )
            nearest_container[element] = (
                element
                if is_eligible or not element.parent
                else nearest_container[element.parent]
            )
            nearest_landmark[element] = (
                element
                if element.tag in LANDMARK_TAGS
                else nearest_landmark[element.parent]
            )
        if titles := [element for element in candidates if element.tag == "h1"]:

            def score_title(title: Element) -> tuple[bool, bool, float]:
                core = nearest_landmark[title] or nearest_container[title]
                return (
                    bool(nearest_landmark[title]),
                    bool(core.parent),
                    self.extents[core].size,
                )

            # Break ties in favour of the last title, since the site name comes first.
            title = max(reversed(titles), key=score_title)
            if (
                core := nearest_landmark[title] or nearest_container[title]
            ).parent or not any(nearest_landmark.values()):
                return (
                    core,
                    "title" if core.parent else "page",
                    self.extents[title].first,
                )
        if landmarks := [
            element for element in candidates if element.tag in LANDMARK_TAGS
        ]:
            leading_landmarks = (
                e
                for e in landmarks
                if self.extents[e].first == self.extents[landmarks[0]].first
            )
            return list(leading_landmarks)[-1], "landmark", -1
        return (
            max(candidates, key=lambda element: self.extents[element].direct),
            "size",
            -1,
        )


def _is_container(element: Element, first_block: Block) -> bool:
    """Return whether an element is a layout container.

    A ``div`` with no class or id that starts with text is treated as a paragraph instead.
    """
    is_plain_div = element.tag == "div" and not element.classes and not element.anchor
    return element.tag in CONTAINER_TAGS and not (
        is_plain_div and first_block.box is element
    )


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
