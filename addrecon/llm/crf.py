"""A linear-chain conditional random field with two labels (Lafferty et al., ICML 2001)."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from addrecon.llm.arrays import owners
from addrecon.llm.training import Adam

#: Names of the active features at one position of a chain.
Features = Collection[str]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: per-feature emission weights for label 1, and label transition scores."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Iterable[Features]) -> list[int]:
        """Return the highest-scoring label sequence by Viterbi decoding. Ties go to label 0."""
        best_scores, backpointers = None, []
        for features in chain:
            emission = sum(self.weights.get(name, 0.0) for name in features)
            if best_scores is None:
                best_scores = (0.0, emission)
                continue
            candidates = [
                (
                    best_scores[0] + self.transitions[0][label],
                    best_scores[1] + self.transitions[1][label],
                )
                for label in (0, 1)
            ]
            backpointers.append(
                [int(from_one > from_zero) for from_zero, from_one in candidates]
            )
            best_scores = (max(candidates[0]), max(candidates[1]) + emission)
        if best_scores is None:
            return []
        labels = [int(best_scores[1] > best_scores[0])]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_chain_model(
    chains: Iterable[Sequence[tuple[Features, int]]],
    steps: int = 150,
    l2_penalty: float = 0.3,
) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised conditional likelihood of labelled chains."""
    positions = [(i == 0, *entry) for chain in chains for i, entry in enumerate(chain)]
    is_start = np.array([is_first for is_first, _, _ in positions], bool)
    labels = np.array([label for _, _, label in positions], np.int64)
    names = [name for _, features, _ in positions for name in features]
    feature_index = {name: i for i, name in enumerate(sorted(set(names)))}
    feature_ids = np.fromiter(map(feature_index.get, names), np.int64)
    position_ids = owners(
        np.array([len(features) for _, features, _ in positions], np.int64)
    )
    observed_pairs = np.bincount(
        (2 * labels[:-1] + labels[1:])[~is_start[1:]], minlength=4
    ).reshape(2, 2)

    weights = np.zeros(len(feature_index))
    transitions = np.zeros((2, 2))
    optimiser = Adam(
        {"weights": weights, "transitions": transitions}, rate=0.25, steps=steps
    )
    for _ in range(steps):
        scores = np.bincount(position_ids, weights[feature_ids], len(labels))
        marginals, expected_pairs = compute_marginals(scores, transitions, is_start)
        gradient = np.bincount(
            feature_ids, (marginals - labels)[position_ids], len(weights)
        )
        optimiser.step(
            {
                "weights": gradient + l2_penalty * weights,
                "transitions": expected_pairs
                - observed_pairs
                + l2_penalty * transitions,
            }
        )
    return ChainModel(dict(zip(feature_index, weights.tolist())), transitions.tolist())


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over complete, concatenated chains, delimited by ``is_start``.

    Returns the marginal probability of label 1 at each position and the expected count of each
    transition. Each position has a potential matrix indexed by previous and current label. At the
    start of a chain it is independent of the previous label, so the prefix and suffix products,
    computed over doubling spans, can safely cross chain boundaries.
    """
    emissions = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -50, 50))])
    potentials = np.where(is_start, 1, np.exp(transitions)[:, :, None]) * emissions
    prefix = potentials.copy()
    suffix = np.roll(potentials, -1, axis=2)
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max(initial=1)
    for span in (1 << bit for bit in range(int(max_length - 1).bit_length())):
        prefix[..., span:] = _scaled_product(prefix[..., :-span], prefix[..., span:])
        suffix[..., :-span] = _scaled_product(suffix[..., :-span], suffix[..., span:])
    forward = prefix.sum(axis=0)
    backward = suffix.sum(axis=1)
    unary = forward * backward
    pairwise = np.roll(forward, 1, axis=1)[:, None] * potentials * backward
    return unary[1] / unary.sum(axis=0), (
        pairwise * (~is_start / pairwise.sum(axis=(0, 1)))
    ).sum(axis=2)


def _scaled_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = np.einsum("ijn,jkn->ikn", left, right)
    return product / product.sum(axis=(0, 1))
