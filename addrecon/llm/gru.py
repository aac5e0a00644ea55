"""A bidirectional GRU for byte-level classification (Cho et al., EMNLP 2014).

Both directions are computed in the same array operations. Hidden states have shape (direction,
sequence, unit), and gates have an extra leading axis: update, reset, candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from addrecon.llm.training import Parameters, sigmoid

#: Padding symbol for short sequences. It leaves the hidden state unchanged.
PAD = 256

_SYMBOLS = PAD + 1
_CACHE_LINE_BYTES = 64


class _StepCache(NamedTuple):
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


class BiGRU:
    """A bidirectional GRU. The ``inputs`` weights embed each symbol per gate and direction."""

    def __init__(
        self,
        hidden_size: int,
        num_labels: int,
        rng: np.random.Generator,
        dtype=np.float32,
    ) -> None:
        weights = {
            "inputs": rng.normal(0, 0.5, (3, 2 * _SYMBOLS, hidden_size)),
            "recurrent": rng.normal(
                0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
            ),
            "output": rng.normal(0, 0.1, (2, num_labels, hidden_size)),
            "bias": np.zeros((num_labels, 1)),
        }
        # Saturate the update gate for PAD. Its gradient is then zero, so training leaves it saturated.
        weights["inputs"][0, PAD::_SYMBOLS] = 100
        self.weights: Parameters = {
            name: value.astype(dtype) for name, value in weights.items()
        }

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Map (position, sequence) symbols to (position, label, sequence) probabilities.

        This loop dominates inference time. It computes the same forward pass as ``_run``, but
        reuses buffers that stay in the CPU cache instead of storing activations. Because
        ``2 * sigmoid(x) = 1 + tanh(x / 2)``, halving some weights up front gives twice each gate's
        value with one addition after the tanh.
        """
        inputs = _aligned_copy(self.weights["inputs"])
        recurrent = self.weights["recurrent"] / 2
        inputs[:2] /= 2
        output, (seq_len, batch_size) = self.weights["output"], symbols.shape
        zeros = np.zeros((3, 2, batch_size, inputs.shape[-1]), inputs.dtype)
        gates = _aligned_copy(zeros)
        hidden_proj = _aligned_copy(zeros)
        state = _aligned_copy(zeros[0])
        sigmoid_gates, (twice_update, twice_reset, candidate) = gates[:2], gates
        logits = np.empty((seq_len, 2, batch_size, output.shape[1]), inputs.dtype)
        readout = np.ascontiguousarray(output.mT)
        for row_indices, step_logits in zip(_input_row_indices(symbols), logits):
            inputs.take(row_indices, axis=1, out=gates, mode="clip")
            np.matmul(state, recurrent, out=hidden_proj)
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            twice_reset *= hidden_proj[2]
            candidate += twice_reset
            np.tanh(candidate, out=candidate)
            state -= candidate
            state *= twice_update
            state *= 0.5
            state += candidate
            np.matmul(state, readout, out=step_logits)
        return self._softmax(logits.mT)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Parameters:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time.

        ``PAD`` positions are masked out. Every other position uses its sequence's label as target.
        """
        steps = list(self._run(symbols))
        states = np.stack([step.state for step in steps])
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_logits = self._softmax(self.weights["output"] @ states.mT)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (symbols != PAD)[:, None] / (symbols != PAD).sum()
        d_logits_by_direction = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_output = d_logits_by_direction.mT @ self.weights["output"]

        d_inputs = np.empty((len(steps), *steps[0].gates.shape), states.dtype)
        d_recurrent = np.zeros_like(self.weights["recurrent"])
        d_state = 0
        for t in reversed(range(len(steps))):
            (update, reset, candidate), candidate_proj, _ = steps[t]
            d_state = d_state + d_state_from_output[t]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_states[t] - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_inputs[t] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_states[t].mT @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.weights["recurrent"].mT
            ).sum(axis=0)

        embeddings = self.weights["inputs"]
        flat_indices = (
            np.arange(embeddings.size)
            .reshape(embeddings.shape)[:, _input_row_indices(symbols)]
            .swapaxes(0, 1)
        )
        return {
            "inputs": np.bincount(
                flat_indices.ravel(), d_inputs.ravel(), embeddings.size
            ).reshape(embeddings.shape),
            "recurrent": d_recurrent,
            "output": (d_logits_by_direction @ states).sum(axis=0),
            "bias": d_logits.sum(axis=(0, 2))[:, None],
        }

    def _run(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        inputs = self.weights["inputs"]
        recurrent = self.weights["recurrent"]
        state = np.zeros((2, symbols.shape[1], inputs.shape[-1]), inputs.dtype)
        for row_indices in _input_row_indices(symbols):
            gates = inputs.take(row_indices, axis=1)
            hidden_proj = state @ recurrent
            gates[:2] = sigmoid(gates[:2] + hidden_proj[:2])
            gates[2] = np.tanh(gates[2] + gates[1] * hidden_proj[2])
            update, _, candidate = gates
            state = candidate + update * (state - candidate)
            yield _StepCache(gates, hidden_proj[2], state)

    def _softmax(self, logits_by_direction: np.ndarray) -> np.ndarray:
        logits = np.ascontiguousarray(
            logits_by_direction[:, 0] + logits_by_direction[::-1, 1]
        )
        logits += self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs /= probs.sum(axis=1, keepdims=True)
        return probs


def _input_row_indices(symbols: np.ndarray) -> np.ndarray:
    """Return row indices into the ``inputs`` weights, with shape (step, direction, sequence)."""
    return np.stack([symbols, symbols[::-1] + _SYMBOLS], axis=1)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that no SIMD instruction spans two cache lines."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        values.shape, values.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[...] = values
    return aligned
