"""A bidirectional LSTM that outputs one logit per item for a batch of variable-length sequences.

Sequences are sorted by descending length and packed in time-major order, so each time step is one
matrix product over the active sequences, without padding. Both directions are computed together.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from tallyhouse.llm.common.ragged import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class BiLSTM:
    """LSTM weights with direction as the first axis. Gate order is input, forget, output, candidate."""

    weights: dict[str, np.ndarray]

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        """Initialize a network of the given sizes with small random weights."""
        weights = {
            "input": rng.normal(0, input_size**-0.5, (2, input_size, 4 * hidden_size)),
            "recurrent": rng.normal(
                0, 0.5 * hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
            ),
            "bias": np.zeros((2, 1, 4 * hidden_size)),
            "output": rng.normal(0, hidden_size**-0.5, (2, 1, hidden_size)),
            "output_bias": np.zeros(1),
        }
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def read(self, inputs: np.ndarray, lengths: np.ndarray) -> "Reading":
        """Run a forward pass over `inputs`, the concatenated rows of sequences with these `lengths`."""
        return Reading(self.weights, inputs, lengths)


class Reading:
    """A forward pass over a batch: its `logits` and the activations cached for backpropagation."""

    def __init__(
        self, weights: dict[str, np.ndarray], inputs: np.ndarray, lengths: np.ndarray
    ):
        self._weights = weights
        self._order, self._steps = _pack_sequences(lengths)
        self._inputs = inputs[self._order]
        self._gates = self._inputs @ weights["input"] + weights["bias"]
        hidden_size = weights["output"].shape[2]
        self._cells, self._hidden = np.zeros(
            (2, 2, len(inputs), hidden_size), inputs.dtype
        )

        cell = hidden = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
        for step in self._steps:
            batch_size = step.stop - step.start
            gates = self._gates[:, step]
            gates += hidden[:, :batch_size] @ weights["recurrent"]
            gates[..., : 3 * hidden_size] = 0.5 + 0.5 * np.tanh(
                0.5 * gates[..., : 3 * hidden_size]
            )
            gates[..., 3 * hidden_size :] = np.tanh(gates[..., 3 * hidden_size :])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = self._cells[:, step] = (
                forget_gate * cell[:, :batch_size] + input_gate * candidate
            )
            hidden = self._hidden[:, step] = output_gate * np.tanh(cell)

        packed_logits = (self._hidden * weights["output"]).sum(axis=2)
        self.logits = self._in_item_order(packed_logits) + weights["output_bias"]

    def gradients(
        self, grad_logits: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Backpropagate `grad_logits` and return the gradients of the weights and the inputs."""
        weights = self._weights
        grad_packed_logits = grad_logits[self._order][:, :, None]
        grad_hidden = grad_packed_logits * weights["output"]
        grad_cells = np.zeros_like(self._cells)
        grad_gates = np.empty_like(self._gates)
        prev_hidden = np.zeros_like(self._hidden)
        for prev_step, step in reversed(list(pairwise([None, *self._steps]))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self._gates[:, step]
            )
            cell_tanh = np.tanh(self._cells[:, step])
            grad_cell = grad_cells[:, step] + grad_hidden[:, step] * output_gate * (
                1 - cell_tanh**2
            )
            prev_active = prev_step and slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            grad_gates[:, step] = np.concatenate(
                [
                    grad_cell * candidate * input_gate * (1 - input_gate),
                    grad_cell
                    * (self._cells[:, prev_active] if prev_active else 0)
                    * forget_gate
                    * (1 - forget_gate),
                    grad_hidden[:, step] * cell_tanh * output_gate * (1 - output_gate),
                    grad_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            if prev_active:
                prev_hidden[:, step] = self._hidden[:, prev_active]
                grad_cells[:, prev_active] = grad_cell * forget_gate
                grad_hidden[:, prev_active] += grad_gates[:, step] @ weights[
                    "recurrent"
                ].swapaxes(1, 2)
        grad_weights = {
            "input": self._inputs.swapaxes(1, 2) @ grad_gates,
            "recurrent": prev_hidden.swapaxes(1, 2) @ grad_gates,
            "bias": grad_gates.sum(axis=1, keepdims=True),
            "output": (grad_packed_logits * self._hidden).sum(axis=1, keepdims=True),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, self._in_item_order(
            grad_gates @ weights["input"].swapaxes(1, 2)
        )

    def _in_item_order(self, packed_values: np.ndarray) -> np.ndarray:
        """Unpack time-major values into input order and sum over both directions."""
        total = np.zeros_like(packed_values[0])
        for order, values in zip(self._order, packed_values):
            total[order] += values
        return total


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed item indices for each direction and the slice for each time step."""
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.bincount(concat_ranges(0, lengths))
    sequence = longest_first[concat_ranges(0, batch_sizes)]
    step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    offsets = lengths_to_offsets(lengths)
    order = np.stack([offsets[sequence] + step, offsets[sequence + 1] - 1 - step])
    return order, [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
    ]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[2] // 4
    return [
        gates[..., start : start + hidden_size]
        for start in range(0, 4 * hidden_size, hidden_size)
    ]
