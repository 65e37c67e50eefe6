"""A NumPy bidirectional LSTM for batched sequence labelling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from cardwarden.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from cardwarden.llm.optimizer import Adam

_WEIGHT_DECAY = 2e-5


class BiLstm:
    """Bidirectional LSTM whose logit at each timestep combines both hidden states and the input.

    Sequences are passed as a single matrix with one row per timestep, plus their start offsets.
    The first axis of every LSTM weight is the direction.
    """

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self._hidden = hidden
        # Gate order: input, forget, output, candidate. The forget bias starts at 1 to retain state.
        weights = {
            "input": rng.normal(0, 0.1, (2, inputs, 4 * hidden)),
            "recurrent": rng.normal(0, 0.1, (2, hidden, 4 * hidden)),
            "bias": np.tile(np.repeat([0, 1, 0, 0], hidden), (2, 1, 1)),
            "readout": rng.normal(0, 0.1, (2, hidden, 1)),
            "direct": np.zeros(inputs),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(features, _PackedSequenceLayout(offsets))[0]

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        n_steps: int = 500,
        batch_size: int = 24,
        learning_rate: float = 0.03,
        seed: int = 0,
    ) -> None:
        """Train on ``(features, labels)`` sequences, with one boolean label per timestep."""
        rng = np.random.default_rng(seed)
        optimizer = Adam(self.weights)
        for step in range(n_steps):
            features, labels = zip(
                *(examples[i] for i in rng.choice(len(examples), batch_size))
            )
            offsets = lengths_to_offsets([len(sequence) for sequence in labels])
            gradients = self.gradients(
                np.concatenate(features), offsets, np.concatenate(labels)
            )
            for name, weights in self.weights.items():
                gradients[name] += _WEIGHT_DECAY * weights
            optimizer.step(gradients, learning_rate * (1 - step / n_steps))

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean logistic loss by backpropagation through time."""
        layout = _PackedSequenceLayout(offsets)
        weights = self.weights
        logits, gates, cells, states = self._forward(features, layout)
        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        state_grads = logit_grads[layout.order][..., None] * weights["readout"].mT
        cell_grads = np.zeros_like(cells)
        gate_grads = np.zeros_like(gates)
        recurrent_grad = np.zeros_like(weights["recurrent"])
        for curr, prev in reversed(layout.turns):
            in_gate, forget_gate, out_gate, candidate = self._gates(gates[:, curr])
            tanh_cell = np.tanh(cells[:, curr])
            cell_grad = cell_grads[:, curr] + state_grads[:, curr] * out_gate * (
                1 - tanh_cell**2
            )
            prev_cells = cells[:, prev] if prev else 0
            per_gate_grads = (
                cell_grad * candidate * in_gate * (1 - in_gate),
                cell_grad * prev_cells * forget_gate * (1 - forget_gate),
                state_grads[:, curr] * tanh_cell * out_gate * (1 - out_gate),
                cell_grad * in_gate * (1 - candidate**2),
            )
            gate_grads[:, curr] = np.concatenate(per_gate_grads, axis=2)
            if prev:
                cell_grads[:, prev] = cell_grad * forget_gate
                state_grads[:, prev] += gate_grads[:, curr] @ weights["recurrent"].mT
                recurrent_grad += states[:, prev].mT @ gate_grads[:, curr]
        return {
            "input": features[layout.order].mT @ gate_grads,
            "recurrent": recurrent_grad,
            "bias": gate_grads.sum(axis=1, keepdims=True),
            "readout": states.mT @ logit_grads[layout.order][..., None],
            "direct": logit_grads @ features,
        }

    def _forward(
        self, features: np.ndarray, layout: _PackedSequenceLayout
    ) -> tuple[np.ndarray, ...]:
        """Return the logits, followed by the gates, cells and hidden states in packed order."""
        weights = self.weights
        n_sigmoid = 3 * self._hidden
        gates = features[layout.order] @ weights["input"] + weights["bias"]
        cells, states = np.zeros((2, 2, len(features), self._hidden), gates.dtype)
        for curr, prev in layout.turns:
            step_gates = gates[:, curr]
            if prev:
                step_gates += states[:, prev] @ weights["recurrent"]
            step_gates[..., :n_sigmoid] = _sigmoid(step_gates[..., :n_sigmoid])
            step_gates[..., n_sigmoid:] = np.tanh(step_gates[..., n_sigmoid:])
            in_gate, forget_gate, out_gate, candidate = self._gates(step_gates)
            cells[:, curr] = in_gate * candidate + (
                forget_gate * cells[:, prev] if prev else 0
            )
            states[:, curr] = out_gate * np.tanh(cells[:, curr])
        logits = features @ weights["direct"]
        for order, direction_logits in zip(layout.order, states @ weights["readout"]):
            logits[order] += direction_logits[:, 0]
        return logits, gates, cells, states

    def _gates(self, gates: np.ndarray) -> list[np.ndarray]:
        return [
            gates[..., gate * self._hidden : (gate + 1) * self._hidden]
            for gate in range(4)
        ]


class _PackedSequenceLayout:
    """Time-major layout for batching variable-length sequences without padding.

    For each direction, ``order`` lists the first timestep of every sequence, longest sequence
    first, then the second timestep, and so on. ``turns`` holds one pair per timestep: its slice of
    ``order``, and the slice for the same sequences' previous timestep (``None`` for the first).
    """

    def __init__(self, offsets: np.ndarray) -> None:
        seq_ids = offsets_to_segment_ids(offsets)
        positions = np.arange(offsets[-1])
        neg_lengths = -np.diff(offsets)[seq_ids]
        timesteps = (positions - offsets[seq_ids], offsets[seq_ids + 1] - 1 - positions)
        self.order = np.stack([np.lexsort((neg_lengths, t)) for t in timesteps])
        slices = [
            slice(*pair)
            for pair in pairwise(lengths_to_offsets(np.bincount(timesteps[0])).tolist())
        ]
        self.turns = [
            (curr, prev and slice(prev.start, prev.start + curr.stop - curr.start))
            for curr, prev in zip(slices, [None, *slices])
        ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
