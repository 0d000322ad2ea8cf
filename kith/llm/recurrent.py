"""A gated recurrent network over token ids, with a class-factored softmax (Goodman, 2001).

The lowest ids are individual words, grouped into equal-sized classes, and each remaining id is its
own class. A token's probability is P(class) * P(token | class), so a step costs two small softmaxes
instead of one over the full vocabulary.

The cell is a GRU (Cho et al., 2014) with softsign activations, which are several times cheaper than
tanh. Logits are base 2. Embeddings and states have a constant 1 appended, so the last column of the
weight matrix applied to them acts as the bias. Texts are batched into parallel sequences called
*lanes*. A window's arrays have one row per time step and one column per lane, and the hidden state
is reset after each end-of-text token.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from kith.llm.arrays import concat_ranges
from kith.llm.training import Adam

END_TOKEN_ID = 0

# Backpropagation is truncated to this many steps. The hidden state still spans the whole text.
WINDOW_SIZE = 16

# Target number of optimizer steps per pass over a token stream, regardless of its length.
NUM_UPDATES = 256

_MIN_LANES, _MAX_LANES = 8, 512
_SCORING_WINDOW_TOKENS = 4096
_IMPOSSIBLE_BITS, _SAFE_BITS = -60, 64


class NetworkShape(NamedTuple):
    """Hidden size, embedding size, number of word classes and number of words per class."""

    hidden: int = 24
    embedding: int = 16
    classes: int = 32
    class_words: int = 32

    @property
    def words(self) -> int:
        return self.classes * self.class_words


class _StepCache(NamedTuple):
    """Forward-pass values of one time step, cached for backpropagation."""

    cleared: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    change: np.ndarray
    squashing: np.ndarray


class _Softmax:
    """A column-wise base-2 softmax over ``compute_logits()``, with one target per column."""

    def __init__(self, compute_logits: Callable[[], np.ndarray], targets: np.ndarray):
        self._chosen = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        with np.errstate(over="ignore"):
            self._raise(compute_logits())
        if not (
            (self._totals > 2.0**-_SAFE_BITS) & (self._totals < 2.0**_SAFE_BITS)
        ).all():
            self._raise((logits := compute_logits()) - logits.max(axis=0))

    def _raise(self, logits: np.ndarray) -> None:
        self._logits, self._odds = logits.take(self._chosen), np.exp2(
            logits, out=logits
        )
        self._totals = self._odds.sum(axis=0)

    def bits(self) -> np.ndarray:
        """Return the log2 probability of each target."""
        return self._logits - np.log2(self._totals)

    def errors(self, shares: np.ndarray) -> np.ndarray:
        """Return the cross-entropy gradient, weighted by ``shares``. Overwrites ``_odds``."""
        self._odds *= shares / self._totals
        self._odds.ravel()[self._chosen] -= shares
        return self._odds


class _Prediction(NamedTuple):
    """A window's outputs, sorted by class with ``order``. ``spans`` has a slice per word class."""

    order: np.ndarray
    spans: list[slice]
    states: np.ndarray
    classes: _Softmax
    words: _Softmax


def _softsign_inplace(values: np.ndarray, scale: float, factors: np.ndarray) -> None:
    """Replace ``values`` with ``scale * softsign(values)``, storing multipliers in ``factors``."""
    np.abs(values, out=factors)
    factors += 1
    values *= np.divide(scale, factors, out=factors)


def _append_column(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    return np.concatenate([matrix, column[..., None]], axis=-1)


def _pack_into_lanes(lengths: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Pack whole texts into balanced lanes. Return start offsets, lane count and lane length."""
    num_lanes = min(int(lengths.sum() // lengths.max()), _MAX_LANES)
    loads = [(0, lane) for lane in range(num_lanes)]
    positions = np.empty((len(lengths), 2), np.int64)
    for text_idx in np.argsort(-lengths, kind="stable"):
        positions[text_idx] = load, lane = loads[0]
        heapq.heapreplace(loads, (load + int(lengths[text_idx]), lane))
    num_steps = max(loads)[0]
    return positions @ (1, num_steps), num_lanes, num_steps


@dataclass(frozen=True)
class Network:
    shape: NetworkShape
    weights: dict[str, np.ndarray]

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, counts: np.ndarray, dtype: type = np.float32
    ) -> Network:
        """Initialize an untrained network that predicts the unigram distribution of ``counts``."""
        hidden, embedding, classes, class_words = shape
        word_counts = counts[: shape.words].reshape(classes, class_words)
        class_counts = np.append(word_counts.sum(axis=1), counts[shape.words :])
        relative_freqs = (
            np.maximum(freq / class_counts.max(), 2.0**_IMPOSSIBLE_BITS)
            for freq in (class_counts, word_counts)
        )
        class_bias, word_bias = map(np.log2, relative_freqs)
        rng = np.random.default_rng(0)
        # Initialize update gates between about 0.5 and 0 so that some units have long-term memory.
        input_bias = np.append(-np.geomspace(0.2, 20, hidden), np.zeros(2 * hidden))
        weights = {
            "embedding": rng.normal(0, 0.3, (len(counts), embedding)),
            "input": _append_column(
                rng.normal(0, embedding**-0.5, (3 * hidden, embedding)), input_bias
            ),
            "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
            "class": _append_column(np.zeros((len(class_counts), hidden)), class_bias),
            "word": _append_column(np.zeros((classes, class_words, hidden)), word_bias),
        }
        return cls(
            shape, {name: values.astype(dtype) for name, values in weights.items()}
        )

    def flattened(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_weights(self, flat_weights: np.ndarray) -> Network:
        """Return a network of the same shape with a copy of ``flat_weights``."""
        parts = np.split(
            flat_weights, np.cumsum([old.size for old in self.weights.values()])[:-1]
        )
        pairs = zip(self.weights.items(), parts)
        weights = {
            name: new.reshape(old.shape).astype(old.dtype) for (name, old), new in pairs
        }
        return Network(self.shape, weights)

    def fresh_state(self, num_lanes: int) -> np.ndarray:
        return np.zeros((self.shape.hidden, num_lanes), self.weights["input"].dtype)

    def _embed(self, inputs: np.ndarray) -> np.ndarray:
        table = self.weights["embedding"]
        return _append_column(table, np.ones_like(table[:, 0])).take(inputs, axis=0)

    def _recur(
        self,
        inputs: np.ndarray,
        embedded: np.ndarray,
        state: np.ndarray,
        caches: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the GRU over a window. Return one state row per token and each lane's final state."""
        w = self.weights
        hidden = self.shape.hidden
        state = state.copy()
        states = np.ones((*inputs.shape, hidden + 1), state.dtype)
        for step_input, has_ended, step_output in zip(
            embedded, inputs == END_TOKEN_ID, states
        ):
            (ended_lanes,) = has_ended.nonzero()
            state[:, ended_lanes] = 0
            input_proj = w["input"] @ step_input.T
            hidden_proj = w["recurrent"] @ state
            gates = input_proj[:-hidden]
            delta = input_proj[-hidden:]
            factors = np.empty_like(input_proj)
            gates += hidden_proj[:-hidden]
            _softsign_inplace(gates, 0.5, factors[:-hidden])
            gates += 0.5
            delta += gates[hidden:] * hidden_proj[-hidden:]
            _softsign_inplace(delta, 1.0, factors[-hidden:])
            delta -= state
            if caches is not None:
                caches.append(
                    _StepCache(
                        ended_lanes, state, gates, hidden_proj[-hidden:], delta, factors
                    )
                )
            state = state + gates[:hidden] * delta
            step_output[:, :hidden] = state.T
        return states.reshape(-1, hidden + 1), state

    def _predict(self, states: np.ndarray, targets: np.ndarray) -> _Prediction:
        w, shape = self.weights, self.shape
        word_class, index_in_class = np.divmod(targets, shape.class_words)
        classes = np.where(
            targets < shape.words, word_class, targets - shape.words + shape.classes
        )
        order = np.argsort(classes, kind="stable")
        classes, states = classes.take(order), states.take(order, axis=0)
        offsets = np.searchsorted(classes, np.arange(shape.classes + 1)).tolist()
        spans = [slice(*span) for span in pairwise(offsets)]

        def compute_word_logits() -> np.ndarray:
            logits = np.empty((shape.class_words, offsets[-1]), states.dtype)
            for word_weights, span in zip(w["word"], spans):
                np.matmul(word_weights, states[span].T, out=logits[:, span])
            return logits

        word_softmax = _Softmax(
            compute_word_logits, index_in_class.take(order[: offsets[-1]])
        )
        class_softmax = _Softmax(lambda: w["class"] @ states.T, classes)
        return _Prediction(order, spans, states, class_softmax, word_softmax)

    def _output_gradients(
        self, states: np.ndarray, targets: np.ndarray, shares: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients with respect to both softmax layers' weights and to ``states``."""
        order, spans, states, class_softmax, word_softmax = self._predict(
            states, targets
        )
        w, shares = self.weights, shares.take(order)
        class_errors = class_softmax.errors(shares)
        word_errors = word_softmax.errors(shares[: spans[-1].stop])
        grad_states = class_errors.T @ w["class"][:, :-1]
        grad_words = np.empty_like(w["word"])
        for word_weights, grad_word_weights, span in zip(w["word"], grad_words, spans):
            errors = word_errors[:, span]
            np.matmul(errors, states[span], out=grad_word_weights)
            grad_states[span] += errors.T @ word_weights[:, :-1]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return {"class": class_errors @ states, "word": grad_words}, grad_states.take(
            inverse_order, axis=0
        )

    def gradients(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        shares: np.ndarray,
        state: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return a window's loss gradients and final state. The loss is the cross-entropy in bits,
        weighted per target by ``shares``. Gradients do not propagate into the initial ``state``.
        """
        w = self.weights
        hidden = self.shape.hidden
        embedded = self._embed(inputs)
        caches = []
        states, state = self._recur(inputs, embedded, state, caches)
        grads, grad_states = self._output_gradients(
            states, targets.ravel(), shares.ravel()
        )
        grads |= {name: np.zeros_like(w[name]) for name in ("input", "recurrent")}
        grad_states = grad_states.reshape(*inputs.shape, hidden).transpose(0, 2, 1)
        grad_embedded = np.empty((self.shape.embedding, *inputs.shape), state.dtype)
        grad_state = np.zeros_like(state)
        grad_proj = np.tile(np.zeros_like(state), (3, 1))
        grad_update, grad_reset, grad_candidate = np.split(grad_proj, 3)
        for t in reversed(range(len(caches))):
            ended_lanes, prev_state, gates, hidden_proj, delta, derivatives = caches[t]
            # The derivative of a scaled softsign is its cached factor squared, divided by its scale.
            derivatives *= derivatives
            derivatives[:-hidden] *= 2
            grad_state += grad_states[t].copy()
            np.multiply(grad_state, delta, out=grad_update)
            grad_state -= np.multiply(grad_state, gates[:hidden], out=grad_candidate)
            grad_candidate *= derivatives[-hidden:]
            np.multiply(grad_candidate, hidden_proj, out=grad_reset)
            grad_proj[:-hidden] *= derivatives[:-hidden]
            grads["input"] += grad_proj @ embedded[t]
            np.matmul(w["input"].T[:-1], grad_proj, out=grad_embedded[:, t])
            grad_candidate *= gates[hidden:]
            grads["recurrent"] += grad_proj @ prev_state.T
            grad_state += w["recurrent"].T @ grad_proj
            grad_state[:, ended_lanes] = 0
        token_ids = inputs.ravel().astype(np.intp)
        vocab_size = len(w["embedding"])
        sums = [
            np.bincount(token_ids, column.ravel(), vocab_size)
            for column in grad_embedded
        ]
        grads["embedding"] = np.stack(sums, axis=1).astype(state.dtype)
        return grads, state

    def trained_on(self, stream: np.ndarray, learning_rate: float) -> Network:
        """Return a copy trained for one epoch of truncated backpropagation on concatenated texts."""
        num_lanes = min(
            max(len(stream) // (WINDOW_SIZE * NUM_UPDATES), _MIN_LANES), _MAX_LANES
        )
        network = self.with_weights(self.flattened())
        state = self.fresh_state(num_lanes)
        loss_weights = np.full(len(stream), 1 / (WINDOW_SIZE * num_lanes), state.dtype)
        batched = [
            np.pad(values, (0, -len(stream) % num_lanes))
            .reshape(num_lanes, -1)
            .T.copy()
            for values in (np.roll(stream, 1), stream, loss_weights)
        ]
        optimizer = Adam(network.weights)
        num_steps = len(batched[0])
        for start in range(0, num_steps, WINDOW_SIZE):
            window = (values[start : start + WINDOW_SIZE] for values in batched)
            gradients, state = network.gradients(*window, state)
            optimizer.step(gradients, learning_rate * (1 - start / num_steps))
        return network

    def log_probabilities(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token given all preceding tokens in its text.
        Each text must end with ``END_TOKEN_ID``."""
        lengths = np.diff(offsets)
        starts, num_lanes, num_steps = _pack_into_lanes(lengths)
        positions = concat_ranges(starts, lengths)
        packed = np.full(num_lanes * num_steps, END_TOKEN_ID, token_ids.dtype)
        packed[positions] = token_ids
        inputs, targets = (
            x.reshape(num_lanes, num_steps).T.copy()
            for x in (np.roll(packed, 1), packed)
        )
        state = self.fresh_state(num_lanes)
        window_size = max(_SCORING_WINDOW_TOKENS // num_lanes, 1)
        log2_probs = np.empty((num_steps, num_lanes), state.dtype)
        for start in range(0, num_steps, window_size):
            window = slice(start, start + window_size)
            states, state = self._recur(
                inputs[window], self._embed(inputs[window]), state
            )
            order, spans, _, class_softmax, word_softmax = self._predict(
                states, targets[window].ravel()
            )
            window_log2_probs = class_softmax.bits()
            window_log2_probs[: spans[-1].stop] += word_softmax.bits()
            log2_probs[window].ravel()[order] = window_log2_probs
        return log2_probs.T.ravel()[positions] * np.log10(2)
