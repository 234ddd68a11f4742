"""A GRU language model with a class-factored softmax, implemented in NumPy.

The cell follows Cho et al. (2014). The output layer follows Goodman, "Classes for Fast Maximum Entropy
Training" (2001): it predicts the class of the next symbol, then the symbol within that class.
Sequences are processed in batches; hidden states have one column per sequence, or *lane*.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from boletim.llm.texts import lengths_to_offsets

_TOKENS_PER_WINDOW = 8192
_MIN_LANES, _MIN_UPDATES = 16, 150
_TOKENS_PER_LANE = 2048


class Network:
    """A GRU whose weights are all views into one flat ``parameters`` vector, so replicas are easy to average.

    Symbols are numbered by descending frequency, and class ``c`` starts at symbol ``class_bounds[c]``.
    ``end`` is the end-of-sequence symbol, which is also the first input of the next sequence.
    """

    def __init__(
        self,
        class_bounds: np.ndarray,
        hidden: int,
        end: int,
        parameters: np.ndarray | None = None,
    ):
        self.class_bounds = class_bounds
        self.hidden = hidden
        self.end = end
        n_symbols = class_bounds[-1]
        n_classes = len(class_bounds) - 1
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.int16), np.diff(class_bounds)
        )
        shapes = {
            "embedding": (n_symbols, hidden),
            "input": (3 * hidden, hidden),
            "input_bias": (3 * hidden, 1),
            "recurrent": (3 * hidden, hidden),
            "classes": (n_classes, hidden),
            "class_bias": (n_classes, 1),
            "symbols": (n_symbols, hidden),
            "symbol_bias": (n_symbols, 1),
        }
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes.values()])
        self.parameters = (
            np.zeros(offsets[-1], np.float32) if parameters is None else parameters
        )
        for (name, shape), (start, stop) in zip(shapes.items(), pairwise(offsets)):
            setattr(self, name, self.parameters[start:stop].reshape(shape))

    @classmethod
    def untrained(
        cls, counts: np.ndarray, end: int, hidden: int, seed: int
    ) -> "Network":
        """Initialize a network to the unigram distribution of ``counts``, with classes balanced by sqrt frequency."""
        n_classes = math.isqrt(len(counts))
        cumulative_mass = np.cumsum(np.sqrt(counts))
        split_points = (
            np.searchsorted(
                cumulative_mass,
                cumulative_mass[-1] * np.arange(1, n_classes) / n_classes,
            )
            + 1
        )
        network = cls(np.unique([0, *split_points, len(counts)]), hidden, end)
        rng = np.random.default_rng(seed)
        for weights, scale in (
            (network.embedding, 0.3),
            (network.input, hidden**-0.5),
            (network.recurrent, 0.1),
        ):
            weights[:] = rng.normal(0, scale, weights.shape)
        # Vary the update gate bias so units forget at different rates and some retain a document's language and style.
        network.input_bias[:hidden, 0] = np.linspace(-4, 1, hidden)
        class_counts = np.add.reduceat(counts, network.class_bounds[:-1])
        network.class_bias[:, 0] = np.log(class_counts / counts.sum())
        network.symbol_bias[:, 0] = np.log(counts / class_counts[network.class_of])
        return network

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        return Network(self.class_bounds, self.hidden, self.end, parameters)

    def __reduce__(self):
        return Network, (self.class_bounds, self.hidden, self.end, self.parameters)

    def log_likelihoods(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int
    ) -> np.ndarray:
        """Return the natural log probability of each sequence, carrying its hidden state across windows."""
        lengths = np.diff(offsets)
        inputs = np.roll(symbols, 1)
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(order))
        state = np.zeros((self.hidden, len(order)), np.float32)
        t = 0
        while batch_size := np.count_nonzero(lengths > t):
            active = order[:batch_size]
            steps = (
                t
                + np.arange(
                    min(
                        max(window, _TOKENS_PER_WINDOW // batch_size),
                        lengths[active[0]] - t,
                    )
                )[:, None]
            )
            positions = np.minimum(offsets[active] + steps, len(symbols) - 1)
            is_valid = steps < lengths[active]
            states, _ = self._run(inputs[positions], state[:, :batch_size])
            log_p, _ = self._predict(
                states.transpose(0, 2, 1)[is_valid], symbols[positions[is_valid]]
            )
            totals[active] += np.bincount(np.nonzero(is_valid)[1], log_p, batch_size)
            state, t = states[-1], t + len(steps)
        return totals

    def states_before(
        self, symbols: np.ndarray, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of positions in the concatenated sequences and the hidden states that predict them.

        Each position is yielded once. Every lane starts from a zero state.
        """
        inputs = np.roll(symbols, 1)
        starts = np.arange(0, len(symbols), _TOKENS_PER_LANE)
        state = np.zeros((self.hidden, len(starts)), np.float32)
        length = min(len(symbols), _TOKENS_PER_LANE)
        for t in range(0, length, window):
            positions = starts + np.arange(t, min(t + window, length))[:, None]
            states, _ = self._run(inputs.take(positions, mode="clip"), state)
            state = states[-1]
            is_valid = positions < len(symbols)
            yield positions[is_valid], states.transpose(1, 0, 2).reshape(
                self.hidden, -1
            ).compress(is_valid.ravel(), axis=1)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's summed loss, truncated at the window start, and the final hidden state."""
        h = self.hidden
        grad = self.with_parameters(np.zeros_like(self.parameters))
        states, tape = self._run(inputs, state)
        _, d_outputs = self._predict(
            states.transpose(0, 2, 1).reshape(-1, h), targets.ravel(), grad
        )
        d_outputs = np.ascontiguousarray(
            d_outputs.reshape(*inputs.shape, h).transpose(0, 2, 1)
        )
        d_input_projs = np.empty((len(inputs), 3 * h, inputs.shape[1]), states.dtype)
        d_state = 0
        for step in reversed(range(len(inputs))):
            carry_mask, prev_state, gates, recurrent_candidate, candidate = tape[step]
            d_state = d_state + d_outputs[step]
            d_input_proj = d_input_projs[step]
            d_candidate = d_state * gates[:h]
            np.multiply(
                d_candidate, 1 - candidate * candidate, out=d_input_proj[2 * h :]
            )
            np.multiply(d_state, candidate - prev_state, out=d_input_proj[:h])
            np.multiply(
                d_input_proj[2 * h :], recurrent_candidate, out=d_input_proj[h : 2 * h]
            )
            d_input_proj[: 2 * h] *= gates - gates * gates
            d_recurrent_proj = d_input_proj.copy()
            d_recurrent_proj[2 * h :] *= gates[h:]
            grad.recurrent += d_recurrent_proj @ prev_state.T
            d_state = (
                d_state - d_candidate + self.recurrent.T @ d_recurrent_proj
            ) * carry_mask
        grad.input += (d_input_projs @ self.embedding[inputs]).sum(axis=0)
        grad.input_bias[:, 0] = d_input_projs.sum(axis=(0, 2))
        for unit, d_unit in enumerate(
            (self.input.T @ d_input_projs).transpose(1, 0, 2)
        ):
            grad.embedding[:, unit] = np.bincount(
                inputs.ravel(), d_unit.ravel(), len(grad.embedding)
            )
        return grad.parameters, states[-1]

    def _run(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        h = self.hidden
        input_projs = self.input @ self.embedding.take(inputs, axis=0).transpose(
            0, 2, 1
        )
        input_projs += self.input_bias
        states = np.empty((len(inputs), *state.shape), input_projs.dtype)
        tape = []
        for input_proj, carry_mask, out in zip(
            input_projs, (inputs != self.end).astype(input_projs.dtype), states
        ):
            prev_state = state * carry_mask
            recurrent_proj = self.recurrent @ prev_state
            gates = input_proj[: 2 * h] + recurrent_proj[: 2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate = np.tanh(
                input_proj[2 * h :] + gates[h:] * recurrent_proj[2 * h :]
            )
            state = np.add(prev_state, gates[:h] * (candidate - prev_state), out=out)
            tape.append(
                (carry_mask, prev_state, gates, recurrent_proj[2 * h :], candidate)
            )
        return states, tape

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grad: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability.

        If ``grad`` is given, write the output layer's gradients to it and also return the gradient of ``states``.
        """
        classes = self.class_of[targets]
        order = np.argsort(classes, kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        classes = classes[order]
        layer_grads = grad and (grad.classes, grad.class_bias)
        log_p, d_states = _softmax(
            self.classes, self.class_bias, states, classes, layer_grads
        )
        row_ranges = pairwise(
            np.searchsorted(classes, np.arange(len(self.class_bounds))).tolist()
        )
        for (start, stop), (class_start, class_stop) in zip(
            row_ranges, pairwise(self.class_bounds.tolist())
        ):
            if start < stop and class_stop - class_start > 1:
                members = slice(class_start, class_stop)
                rows = slice(start, stop)
                layer_grads = grad and (
                    grad.symbols[members],
                    grad.symbol_bias[members],
                )
                symbol_log_p, d_symbol_states = _softmax(
                    self.symbols[members],
                    self.symbol_bias[members],
                    states[rows],
                    targets[rows] - class_start,
                    layer_grads,
                )
                log_p[rows] += symbol_log_p
                if grad:
                    d_states[rows] += d_symbol_states
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_p[inverse_order], grad and d_states.take(inverse_order, axis=0)


def _softmax(
    weights: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    layer_grads: tuple | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    logits = weights @ states.T
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits += bias
    logits -= logits.max(axis=0)
    log_p = logits.take(target_indices)
    probs = np.exp(logits, out=logits)
    normalizer = probs.sum(axis=0)
    log_p -= np.log(normalizer)
    if not layer_grads:
        return log_p, None
    probs /= normalizer
    probs.ravel()[target_indices] -= 1
    layer_grads[0][:], layer_grads[1][:, 0] = probs @ states, probs.sum(axis=1)
    return log_p, probs.T @ weights


class Trainer:
    """Trains a copy of a network with Adam and truncated backpropagation through time."""

    def __init__(self, network: Network, learning_rate: float, window: int):
        self.network = network.with_parameters(network.parameters.copy())
        self._learning_rate = learning_rate
        self._window = window
        self._steps = 0
        self._mean, self._square = np.zeros((2, len(network.parameters)), np.float32)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated sequences, reducing the batch size if there would be too few updates."""
        batch_size = max(
            min(len(symbols) // _MIN_UPDATES, _TOKENS_PER_WINDOW) // self._window,
            _MIN_LANES,
        )
        # The last lane is padded by wrapping around to the start of the input.
        length = -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(seq, (batch_size, length)).T.copy()
            for seq in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        for start in range(0, length, self._window):
            window = slice(start, start + self._window)
            gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._update(gradient / np.float32(batch_size * self._window))

    def _update(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._learning_rate
            * math.sqrt(1 - 0.99**self._steps)
            / (1 - 0.9**self._steps)
        )
        self.network.parameters -= (
            step_size * self._mean / (np.sqrt(self._square) + 1e-5)
        )
