"""A NumPy gated recurrent unit (GRU) network over a fixed vocabulary, with a class-factored softmax.

Texts are batched into parallel *lanes* and processed in *windows* of time steps. Each lane's hidden state carries over
between windows and is reset at the end of a text. Lanes are the last array axis, so every step works on contiguous
rows. The gates use hard sigmoids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from driftline.llm import blocks
from driftline.llm.optimizer import Adam

# End-of-text symbol, also used as the input for predicting the first symbol of the next text.
END = 0

_MIN_LANES, _MAX_LANES = 16, 512
_TARGET_UPDATES = 64
_SCORED_AT_ONCE = 1 << 13
_SOFTMAX_BATCH_SIZE = 1 << 10
_MAX_GRADIENT_NORM = 1.0
# Hidden states lie in [-1, 1], so these output layer bounds keep exp() in range without subtracting the max logit.
_MAX_ROW_WEIGHT, _MAX_BIAS = 48.0, 32.0


class Weights(NamedTuple):
    """Network weights, with the reset, update and candidate gates stacked. Any bias is its layer's last column."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _ForwardCache(NamedTuple):
    """Per-step activations from a window's forward pass, cached for the backward pass."""

    inputs: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class Network(NamedTuple):
    """A GRU language model. Softmax class ``c`` holds the symbols in ``[class_bounds[c], class_bounds[c + 1])``."""

    weights: Weights
    class_bounds: np.ndarray

    @classmethod
    def initial(
        cls, counts: np.ndarray, hidden: int, n_classes: int, seed: int
    ) -> Network:
        """Initialize a network that predicts the unigram distribution of ``counts``, which must be positive.

        Classes are balanced by the square roots of the counts, which puts frequent symbols in small classes.
        """
        cum_mass = np.cumsum(np.sqrt(counts)) - np.sqrt(counts)
        starts = np.flatnonzero(
            blocks.run_starts(
                (cum_mass * n_classes / np.sqrt(counts).sum()).astype(np.int64)
            )
        )
        rng = np.random.default_rng(seed)
        std = np.repeat([0.25, 0.25, 1], hidden)[:, None] * hidden**-0.5

        def with_bias(layer: np.ndarray, bias: np.ndarray) -> np.ndarray:
            return np.column_stack((layer, bias))

        weights = Weights(
            rng.normal(0, 0.1, (len(counts), hidden)),
            # Reset gates start half open, and update gates are biased towards retaining the previous state.
            with_bias(
                rng.normal(0, std, (3 * hidden, hidden)),
                np.repeat([0.5, 0.7, 0], hidden),
            ),
            rng.normal(0, std / 2, (3 * hidden, hidden)),
            with_bias(
                np.zeros((len(starts), hidden)),
                np.log(np.add.reduceat(counts, starts) / counts.sum()),
            ),
            with_bias(np.zeros((len(counts), hidden)), np.log(counts / counts.mean())),
        )
        return cls(
            Weights(*(layer.astype(np.float32) for layer in weights)),
            np.append(starts, len(counts)),
        )

    def flattened(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.weights])

    def with_flattened(self, values: np.ndarray) -> Network:
        """Return a network of the same shape with its weights copied from a flat array."""
        parts = np.split(values, np.cumsum([layer.size for layer in self.weights])[:-1])
        layers = (
            part.reshape(layer.shape).astype(layer.dtype)
            for part, layer in zip(parts, self.weights)
        )
        return self._replace(weights=Weights(*layers))

    def train(
        self, symbols: np.ndarray, optimizer: Adam, rate: float, window: int
    ) -> None:
        """Train on concatenated texts, truncating backpropagation to ``window`` steps but carrying the state over."""
        n_lanes = int(
            np.clip(len(symbols) // (window * _TARGET_UPDATES), _MIN_LANES, _MAX_LANES)
        )
        padding = -len(symbols) % n_lanes
        inputs = (
            np.pad(symbols[:-1], (1, padding), constant_values=END)
            .reshape(n_lanes, -1)
            .T
        )
        targets = (
            np.pad(symbols, (0, padding), constant_values=-1).reshape(n_lanes, -1).T
        )
        state = self._empty_state(n_lanes)
        limits = np.append(
            np.full(len(state), _MAX_ROW_WEIGHT / len(state)), _MAX_BIAS
        ).astype(state.dtype)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            grads, state = self.gradients(
                inputs[steps], targets[steps], state, rough=True
            )
            norm = sum(float(np.vdot(grad, grad)) for grad in grads) ** 0.5
            if norm > _MAX_GRADIENT_NORM:
                grads = [grad * (_MAX_GRADIENT_NORM / norm) for grad in grads]
            optimizer.step(grads, rate)
            for layer in (self.weights.to_class, self.weights.to_symbol):
                np.minimum(np.maximum(layer, -limits, out=layer), limits, out=layer)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's natural log-likelihood, conditioning every symbol on all earlier ones in that text."""
        lengths = np.diff(offsets)
        totals = np.empty(len(offsets) - 1)
        # Batch texts of similar length to minimize idle lanes.
        for batch in np.split(
            np.argsort(-lengths, kind="stable"),
            range(_MAX_LANES, len(lengths), _MAX_LANES),
        ):
            totals[batch] = self._run_lanes(symbols, offsets[batch], lengths[batch])
        return totals

    def gradients(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        rough: bool = False,
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of a window's mean loss and its final hidden state. Negative targets mark padding.

        ``rough`` uses Schraudolph's fast exponential, which reinterprets a scaled integer as a float. Its error of a
        few percent is far below the gradient noise of a batch.
        """
        trace = self._forward(inputs, state)
        grads = Weights(*map(np.zeros_like, self.weights))
        indices, features, labels = _sort_by_target(trace.states, targets)

        # The cross-entropy gradient is the softmax output minus the one-hot target. Compute the target term first.
        label_starts = np.flatnonzero(blocks.run_starts(labels))
        grads.to_symbol[labels[label_starts]] = -np.add.reduceat(features, label_starts)
        grads.to_class[:] = np.add.reduceat(grads.to_symbol, self.class_bounds[:-1])
        d_features = (-self._picking()[:, :-1]).take(labels, axis=0)
        layers = self._output_layers
        d_layers = (grads.to_class, grads.to_symbol)
        logit_layers = [
            _to_fast_exp_layer(layer) if rough else layer for layer in layers
        ]
        for level, rows, columns in self._softmaxes(labels):
            batch = features[columns]
            logits = logit_layers[level][rows] @ batch.T
            probs = (
                logits.astype(np.int32).view(np.float32) if rough else np.exp(logits)
            )
            probs *= np.reciprocal(np.add.reduce(probs))
            d_rows = d_layers[level][rows]
            d_batch = d_features[columns]
            d_rows += probs @ batch
            d_batch += probs.T @ layers[level][rows, :-1]

        # Padding positions map to the appended row of zeros.
        inverse = np.full(targets.size, len(indices))
        inverse[indices] = np.arange(len(indices))
        d_outputs = np.concatenate((d_features, np.zeros_like(d_features[:1]))).take(
            inverse, axis=0
        )
        self._backward(
            inputs,
            trace,
            d_outputs.reshape(*targets.shape, -1).transpose(0, 2, 1),
            grads,
        )
        return Weights(*(grad * (1 / len(indices)) for grad in grads)), trace.states[-1]

    def _run_lanes(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Score texts sorted by descending length. Windows grow as finished lanes are dropped from the end."""
        totals = np.zeros(len(starts))
        state = self._empty_state(len(starts))
        steps_done = 0
        layers = [layer / math.log(2) for layer in self._output_layers]
        target_weights = self._picking()
        while n_lanes := np.count_nonzero(lengths > steps_done):
            steps = np.arange(
                steps_done,
                min(steps_done + max(1, _SCORED_AT_ONCE // n_lanes), lengths[0]),
            )[:, None]
            positions = starts[:n_lanes] + steps
            inputs = np.where(steps > 0, symbols.take(positions - 1, mode="clip"), END)
            states = self._forward(inputs, state[:, :n_lanes]).states
            targets = np.where(
                steps < lengths[:n_lanes], symbols.take(positions, mode="clip"), -1
            )
            indices, features, labels = _sort_by_target(states, targets)
            sum_exp = np.empty((2, len(indices)), features.dtype)
            for level, rows, columns in self._softmaxes(labels):
                logits = layers[level][rows] @ features[columns].T
                np.add.reduce(np.exp2(logits, out=logits), out=sum_exp[level, columns])
            log_p = np.einsum(
                "ij,ij->i", features, target_weights.take(labels, axis=0)
            ) - np.log(sum_exp).sum(axis=0)
            totals[:n_lanes] += np.bincount(indices % n_lanes, log_p, n_lanes)
            state = states[-1]
            steps_done = steps_done + len(steps)
        return totals

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, hidden = self.weights, len(state)
        embedded = weights.embeddings.take(inputs, axis=0)
        input_weights = weights.from_input[:, :-1]
        bias = weights.from_input[:, -1:].repeat(inputs.shape[1], axis=1)
        gates, state_projs = np.empty((2, len(inputs), *bias.shape), state.dtype)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        zeros = np.zeros_like(bias[hidden:])
        ones = np.ones_like(bias[hidden:])
        for step, carry_mask in enumerate(
            (inputs != END).astype(state.dtype, order="C")
        ):
            state = np.multiply(state, carry_mask, out=prev_states[step])
            input_proj = np.matmul(input_weights, embedded[step].T, out=gates[step])
            state_proj = np.matmul(weights.from_state, state, out=state_projs[step])
            input_proj += bias
            reset_update = input_proj[: 2 * hidden]
            candidate = input_proj[2 * hidden :]
            reset_update += state_proj[: 2 * hidden]
            np.minimum(
                np.maximum(reset_update, zeros, out=reset_update),
                ones,
                out=reset_update,
            )
            candidate += reset_update[:hidden] * state_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(state, candidate, out=states[step])
            state *= reset_update[hidden:]
            state += candidate
        return _ForwardCache(
            embedded, prev_states, state_projs[:, 2 * hidden :], gates, states
        )

    def _backward(
        self,
        inputs: np.ndarray,
        trace: _ForwardCache,
        d_outputs: np.ndarray,
        grads: Weights,
    ) -> None:
        _, hidden, n_lanes = d_outputs.shape
        d_gates = np.empty_like(trace.gates[0])
        d_state = self._empty_state(n_lanes)
        d_reset, d_update, d_candidate = d_gates.reshape(3, hidden, n_lanes)
        d_inputs = np.empty((len(inputs), n_lanes, hidden), d_state.dtype)
        carry_mask = (inputs != END).astype(d_state.dtype, order="C")
        ones = np.ones(n_lanes, d_state.dtype)
        for step in reversed(range(len(inputs))):
            reset, update, candidate = trace.gates[step].reshape(3, hidden, n_lanes)
            reset_update = trace.gates[step, : 2 * hidden]
            d_state += d_outputs[step]
            d_carry = d_state * update
            np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, trace.previous[step] - candidate, out=d_update)
            np.multiply(d_candidate, trace.recalled[step], out=d_reset)
            d_gates[: 2 * hidden] *= np.ceil(reset_update) - np.floor(reset_update)
            grads.from_input[:, :-1] += d_gates @ trace.inputs[step]
            grads.from_input[:, -1] += d_gates @ ones
            np.matmul(d_gates.T, self.weights.from_input[:, :-1], out=d_inputs[step])
            # The candidate depends on the previous state only through the reset gate.
            d_candidate *= reset
            grads.from_state[:] += d_gates @ trace.previous[step].T
            d_state = self.weights.from_state.T @ d_gates
            d_state += d_carry
            d_state *= carry_mask[step]
        indices = (
            np.arange(grads.embeddings.size).reshape(-1, hidden).take(inputs, axis=0)
        )
        np.add.at(grads.embeddings.ravel(), indices.ravel(), d_inputs.ravel())

    @property
    def _output_layers(self) -> tuple[np.ndarray, np.ndarray]:
        return self.weights.to_class, self.weights.to_symbol

    def _picking(self) -> np.ndarray:
        """Return one weight row per symbol that computes the sum of its symbol and class logits."""
        return self.weights.to_symbol + self.weights.to_class.repeat(
            np.diff(self.class_bounds), axis=0
        )

    def _softmaxes(self, targets: np.ndarray) -> Iterator[tuple[int, slice, slice]]:
        """Yield the output layer index, row slice and target slice of each softmax needed for the sorted targets."""
        for start in range(0, len(targets), _SOFTMAX_BATCH_SIZE):
            yield 0, slice(None), slice(start, start + _SOFTMAX_BATCH_SIZE)
        offsets = np.searchsorted(targets, self.class_bounds)
        for symbol_range, (lo, hi) in zip(
            pairwise(self.class_bounds.tolist()), pairwise(offsets.tolist())
        ):
            if hi > lo:
                yield 1, slice(*symbol_range), slice(lo, hi)

    def _empty_state(self, n_lanes: int) -> np.ndarray:
        return np.zeros(
            (self.weights.from_state.shape[1], n_lanes), self.weights.from_state.dtype
        )


def _sort_by_target(
    states: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop padding and sort by target, returning flat indices, states with a bias column of ones, and targets."""
    keys = targets.ravel() + 1
    indices = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")[
        np.count_nonzero(keys == 0) :
    ]
    features = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
    features[..., :-1] = states.transpose(0, 2, 1)
    return (
        indices,
        features.reshape(targets.size, -1).take(indices, axis=0),
        keys[indices] - 1,
    )


def _to_fast_exp_layer(layer: np.ndarray) -> np.ndarray:
    """Rescale a layer so that its outputs, cast to int32 and viewed as float32, approximate ``exp(logits)``."""
    scaled = layer * (2**23 / math.log(2))
    scaled[:, -1] += 127 * 2**23
    return scaled
