"""Find the minimum-cost edits that give a conversation a valid role order, as a shortest path.

A valid conversation is either empty, or an optional system turn followed by pairs of user and
assistant turns. The graph's nodes are the states of that state machine before each row, and each
edge represents the edits applied for one row.

A path's weight is packed into one integer. The high bits hold the cost. The low bits hold the
audit, one octal digit per letter, numbered alphabetically and right-padded with zeros to a fixed
width. The minimum weight is therefore the cheapest path, with ties going to the lexicographically
smallest audit. Since the weight encodes that audit, the search needs no separate tie-breaking rule
or backpointers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from typing import NamedTuple

#: States: no turn kept yet; last kept turn is a system, user or assistant turn; end of conversation.
START, PRIMED, ASKED, ANSWERED, END = STATES = range(5)

#: Transition table, keyed by the current state and the initial of the turn's role.
NEXT_STATE = {
    (START, b"s"): PRIMED,
    (START, b"u"): ASKED,
    (PRIMED, b"u"): ASKED,
    (ASKED, b"a"): ANSWERED,
    (ANSWERED, b"u"): ASKED,
}

#: Digit codes of the edit operations, and their letters in an audit.
DELETE, INSERT, KEEP, REROLE = "1234"
LETTERS = str.maketrans("1234", "DIKR")

_DIGIT_BITS = 3


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. Keeping a row is free unless it is ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Edge(NamedTuple):
    """A transition between two states, with its cost and the digits it appends to the audit."""

    source: int
    target: int
    cost: int
    digits: str


def expected_role(state: int) -> bytes:
    """Return the role that an inserted or reassigned turn must take in this state."""
    return b"assistant" if state == ASKED else b"user"


@cache
def row_edges(
    initial: bytes, must_go: bool, is_truncated: bool, costs: EditCosts
) -> tuple[Edge, ...]:
    """Return the cheapest edge per state pair for one row, including any insertions before it."""
    penalty = costs.truncated * is_truncated
    edges = []
    for source, state, cost, digits in _insertion_edges(costs):
        edges.append(Edge(source, state, cost + costs.delete, digits + DELETE))
        if not must_go:
            rerole_state = NEXT_STATE[state, expected_role(state)[:1]]
            edges.append(
                Edge(
                    source, rerole_state, cost + penalty + costs.rerole, digits + REROLE
                )
            )
            if (keep_state := NEXT_STATE.get((state, initial))) is not None:
                edges.append(Edge(source, keep_state, cost + penalty, digits + KEEP))
    return tuple(
        path for target in STATES for path in find_shortest_paths([edges], target)
    )


@cache
def closing_edges(costs: EditCosts) -> tuple[Edge, ...]:
    """Return the edges to ``END``, including any insertions after the last row."""
    accepting_edges = (
        edge for edge in _insertion_edges(costs) if edge.target in (START, ANSWERED)
    )
    return tuple(edge._replace(target=END) for edge in accepting_edges)


def find_shortest_paths(layers: Sequence[Sequence[Edge]], target: int) -> list[Edge]:
    """Return the shortest path from each state that can reach ``target`` by one edge per layer."""
    width = sum(max(len(edge.digits) for edge in layer) for layer in layers)
    audit_bits = _DIGIT_BITS * width
    audit_mask, weights = (1 << audit_bits) - 1, {target: 0}
    for layer in reversed(layers):
        next_weights, weights = weights, {}
        for source, state, cost, digits in layer:
            if (suffix_weight := next_weights.get(state)) is not None:
                # Prepend the edge's digits to the audit, shifting out trailing zero padding.
                shift = _DIGIT_BITS * len(digits)
                high_bits = ((suffix_weight >> audit_bits) + cost << shift) + int(
                    digits or "0", 8
                )
                weight = (high_bits << audit_bits | suffix_weight & audit_mask) >> shift
                weights[source] = min(weight, weights.get(source, weight))
    return [
        Edge(
            source,
            target,
            weight >> audit_bits,
            f"{weight & audit_mask:0{width}o}".rstrip("0"),
        )
        for source, weight in weights.items()
    ]


def find_shortest_path(
    layers: Sequence[Sequence[Edge]], source: int, target: int
) -> Edge:
    """Return the shortest path from ``source`` to ``target``, which must be reachable."""
    return next(
        path for path in find_shortest_paths(layers, target) if path.source == source
    )


def compute_shortcuts(layers: Sequence[Sequence[Edge]]) -> list[Edge]:
    """Collapse several layers into one equivalent layer, with an edge for each shortest path.

    Each edge's single digit is the rank of the path's audit among those from the same source state.
    Ranks sort in the same order as the audits regardless of what follows, because every audit ends
    with the same row and so none is a prefix of another.
    """
    paths = [path for target in STATES for path in find_shortest_paths(layers, target)]
    paths.sort(key=lambda path: path.digits)
    return [
        path._replace(digits=str(rank))
        for source in STATES
        for rank, path in enumerate(
            (path for path in paths if path.source == source), 1
        )
    ]


def trace_path_edges(
    layers: Sequence[Sequence[Edge]], source: int, target: int
) -> Iterator[Edge]:
    """Yield the edge the shortest path takes in each layer built by ``compute_shortcuts``."""
    for layer, digit in zip(
        layers, find_shortest_path(layers, source, target).digits, strict=True
    ):
        edge = next(
            edge for edge in layer if (edge.source, edge.digits) == (source, digit)
        )
        yield edge
        source = edge.target


def _insertion_edges(costs: EditCosts) -> Iterator[Edge]:
    """Yield edges for 0 to 2 insertions per state. A third reaches the same state as the first."""
    for source in (START, PRIMED, ASKED, ANSWERED):
        state = source
        for count in range(3):
            yield Edge(source, state, count * costs.insert, count * INSERT)
            state = NEXT_STATE[state, expected_role(state)[:1]]
