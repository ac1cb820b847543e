"""A small bidirectional LSTM that computes per-character tag scores.

Arrays are batch-last, so each time step is a single matrix multiplication for all windows and both directions.
Gates and cell states use clipping instead of sigmoid and tanh activations, at a tenth of the CPU cost.
"""

import string

import numpy as np

from saltwedge.llm.training import Weights

# Each ASCII character has its own symbol ID; all non-ASCII characters share the last ID.
VOCAB_SIZE = 129
# Characters that separate a value from the surrounding text.
DELIMITERS = "\"'`<>{}=,;|&?!*/\\"


def initial_weights(
    num_tags: int, hidden_size: int, embedding: int, random: np.random.Generator
) -> Weights:
    """Initialise random weights, using the same embedding for all symbols in a character class.

    Gate biases start near 0.5, except for the forget gate's, which starts higher.
    """
    symbols = random.normal(0, 0.7, (embedding, VOCAB_SIZE))
    lower_case = string.ascii_lowercase + chr(VOCAB_SIZE - 1)
    for char_class in (
        lower_case,
        string.ascii_uppercase,
        string.digits,
        string.whitespace + DELIMITERS,
    ):
        symbols[:, [ord(character) for character in char_class]] = random.normal(
            0, 0.7, (embedding, 1)
        )
    gates = random.normal(0, 0.08, (2, 4 * hidden_size, hidden_size + embedding + 1))
    gates[:, :, -1] = np.repeat([0.4, 0.8, 0.6, 0.0], hidden_size)
    weights = {
        "symbols": symbols,
        "gates": gates,
        "output": random.normal(0, 0.3, (2, num_tags, hidden_size)),
        "bias": np.zeros((num_tags, 1)),
    }
    return {name: weight.astype(np.float32) for name, weight in weights.items()}


def _lstm_step(
    gates: np.ndarray, prev_cell: np.ndarray, cell: np.ndarray, output: np.ndarray
) -> None:
    """Clip the input, forget, output and candidate ``gates``, then update ``cell`` and ``output``, all in place."""
    gates[:3].clip(0.0, 1.0, out=gates[:3])
    gates[3].clip(-1.0, 1.0, out=gates[3])
    np.multiply(gates[1], prev_cell, out=cell)
    cell += gates[0] * gates[3]
    cell.clip(-1.0, 1.0, out=cell)
    np.multiply(gates[2], cell, out=output)


class ForwardPass:
    """A forward pass from ``symbols``, shaped (steps, windows), to ``scores``, shaped (steps, tags, windows).

    The first and last ``margin`` steps provide context but are not scored. ``gradients`` requires
    ``training=True``, which scores every step.
    """

    def __init__(
        self,
        weights: Weights,
        symbols: np.ndarray,
        training: bool = False,
        margin: int = 0,
    ):
        self._weights, self._symbols = weights, symbols
        self.scores = (
            self._run_keeping_steps() if training else self._run_in_place(margin)
        )
        self.scores += weights["bias"]

    def _run_in_place(self, margin: int) -> np.ndarray:
        """Run inference, keeping only the current step's state so that it fits in the CPU cache.

        The two directions of each gate are adjacent in memory.
        """
        weights, symbols = self._weights, self._symbols
        (num_steps, num_windows), (_, num_tags, hidden_size), dtype = (
            symbols.shape,
            weights["output"].shape,
            weights["gates"].dtype,
        )
        inputs = np.zeros((weights["gates"].shape[2], 2, num_windows), dtype)
        inputs[-1] = 1
        output = inputs[:hidden_size]
        embedded = inputs[hidden_size:-1]
        gates = np.empty((4, hidden_size, 2, num_windows), dtype)
        cell = np.zeros((hidden_size, 2, num_windows), dtype)
        gates_by_direction = gates.reshape(-1, 2, num_windows).swapaxes(0, 1)
        bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        scores = np.zeros((num_steps - 2 * margin, num_tags, num_windows), dtype)
        # Skip each direction's trailing margin, which does not affect the scores.
        for position, step_symbols in enumerate(
            bidirectional_symbols[: num_steps - margin], -margin
        ):
            weights["symbols"].take(step_symbols, axis=1, out=embedded, mode="clip")
            np.matmul(weights["gates"], inputs.swapaxes(0, 1), out=gates_by_direction)
            _lstm_step(gates, cell, cell, output)
            if position >= 0:
                forward, backward = weights["output"] @ output.swapaxes(0, 1)
                scores[position] += forward
                scores[~position] += backward
        return scores

    def _run_keeping_steps(self) -> np.ndarray:
        weights, symbols = self._weights, self._symbols
        (num_steps, num_windows), hidden_size, dtype = (
            symbols.shape,
            weights["output"].shape[2],
            weights["gates"].dtype,
        )
        # Gate inputs at each step: the previous hidden state, the symbol embedding and a constant 1 for the bias.
        inputs = self._inputs = np.empty(
            (num_steps + 1, 2, weights["gates"].shape[2], num_windows), dtype
        )
        inputs[:-1, 0, hidden_size:-1] = (
            weights["symbols"].take(symbols, axis=1).transpose(1, 0, 2)
        )
        inputs[:-1, 1, hidden_size:-1] = inputs[-2::-1, 0, hidden_size:-1]
        inputs[0, :, :hidden_size], inputs[:, :, -1] = 0, 1
        gates = self._gates = np.empty(
            (num_steps, 2, 4, hidden_size, num_windows), dtype
        )
        cells = self._cells = np.zeros(
            (num_steps + 1, 2, hidden_size, num_windows), dtype
        )
        for step in range(num_steps):
            np.matmul(
                weights["gates"],
                inputs[step],
                out=gates[step].reshape(2, -1, num_windows),
            )
            _lstm_step(
                gates[step].swapaxes(0, 1),
                cells[step],
                cells[step + 1],
                inputs[step + 1, :, :hidden_size],
            )
        return (
            weights["output"][0] @ inputs[1:, 0, :hidden_size]
            + weights["output"][1] @ inputs[:0:-1, 1, :hidden_size]
        )

    def gradients(self, d_scores: np.ndarray) -> Weights:
        """Compute all weight gradients from the score gradients using backpropagation through time."""
        weights = self._weights
        inputs = self._inputs
        gates = self._gates
        cells = self._cells
        num_steps, _, _, hidden_size, num_windows = gates.shape
        d_scores_by_direction = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = weights["output"].transpose(0, 2, 1) @ d_scores_by_direction
        # Each gate's local gradient is the value it multiplies, or 0 where the gate is clipped.
        d_gates = np.stack(
            [gates[:, :, 3], cells[:-1], cells[1:], gates[:, :, 0]], axis=2
        )
        d_gates *= (np.abs(gates) < 1) & (gates != 0)
        unclipped = np.abs(cells[1:]) < 1
        gate_weights_t = weights["gates"].transpose(0, 2, 1).copy()
        d_inputs = np.zeros_like(inputs)
        d_cell = np.zeros_like(cells[0])
        for step in reversed(range(num_steps)):
            d_output = d_outputs[step] + d_inputs[step + 1, :, :hidden_size]
            d_cell = (d_cell + d_output * gates[step, :, 2]) * unclipped[step]
            d_gates[step, :, :2] *= d_cell[:, None]
            d_gates[step, :, 2] *= d_output
            d_gates[step, :, 3] *= d_cell
            np.matmul(
                gate_weights_t,
                d_gates[step].reshape(2, -1, num_windows),
                out=d_inputs[step],
            )
            d_cell *= gates[step, :, 1]
        d_embedded = (
            d_inputs[:-1, 0, hidden_size:-1] + d_inputs[-2::-1, 1, hidden_size:-1]
        ).transpose(1, 0, 2)
        return {
            "symbols": np.stack(
                [
                    np.bincount(self._symbols.ravel(), row.ravel(), VOCAB_SIZE)
                    for row in d_embedded
                ]
            ),
            "gates": (
                d_gates.reshape(num_steps, 2, -1, num_windows)
                @ inputs[:-1].transpose(0, 1, 3, 2)
            ).sum(axis=0),
            "output": (
                d_scores_by_direction
                @ inputs[1:, :, :hidden_size].transpose(0, 1, 3, 2)
            ).sum(axis=0),
            "bias": d_scores.sum(axis=(0, 2))[:, None],
        }
