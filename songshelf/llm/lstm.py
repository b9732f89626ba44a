"""A NumPy bidirectional LSTM for binary sequence labeling.

The input at each timestep consists of dense features and bags of hashed tokens. Each bag is the weighted sum of its
token embeddings. Embeddings are initialized to zero, so tokens unseen during training have no effect. Variable-length
sequences are concatenated without padding, and each timestep is vectorized across the batch.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

TOKEN_BUCKETS = 1 << 16

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


class TokenBag(NamedTuple):
    """Flattened ``tokens``, with per-timestep token ``counts`` (at least one) and a ``scale`` for each embedding sum."""

    tokens: np.ndarray
    counts: np.ndarray
    scale: np.ndarray


class Batch(NamedTuple):
    """Non-empty sequences of the given ``lengths``, with one row of ``dense`` features per timestep."""

    lengths: np.ndarray
    dense: np.ndarray
    bags: tuple[TokenBag, ...]


def concatenate(batches: Sequence[Batch]) -> Batch:
    """Concatenate multiple batches into one."""
    lengths, dense, bags = zip(*batches)
    merged_bags = tuple(
        TokenBag(*map(np.concatenate, zip(*feature_bags)))
        for feature_bags in zip(*bags)
    )
    return Batch(np.concatenate(lengths), np.concatenate(dense), merged_bags)


def init_weights(
    dense_dim: int, embedding_dims: Sequence[int], hidden: int, rng: np.random.Generator
) -> Weights:
    """Initialize the model weights. Gate order is input, forget, output, candidate."""
    input_dim = dense_dim + sum(embedding_dims)
    weights = {
        f"bag{index}": np.zeros((TOKEN_BUCKETS, dim))
        for index, dim in enumerate(embedding_dims)
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = rng.normal(
            0, input_dim**-0.5, (input_dim, 4 * hidden)
        )
        weights[f"{direction}_state"] = rng.normal(
            0, 0.5 * hidden**-0.5, (hidden, 4 * hidden)
        )
        weights[f"{direction}_bias"] = np.zeros(4 * hidden)
        weights[f"{direction}_score"] = rng.normal(0, hidden**-0.5, hidden)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def scores(weights: Weights, batch: Batch) -> np.ndarray:
    """Return the positive-class logit for each timestep."""
    inputs = _build_inputs(weights, batch)
    return sum(
        _forward_pass(weights, direction, inputs, batch.lengths)
        @ weights[f"{direction}_score"]
        for direction in _DIRECTIONS
    )


def compute_gradients(weights: Weights, batch: Batch, labels: np.ndarray) -> Weights:
    """Compute gradients of the mean logistic loss using backpropagation through time."""
    inputs = _build_inputs(weights, batch)
    caches = {direction: [] for direction in _DIRECTIONS}
    states = {
        direction: _forward_pass(weights, direction, inputs, batch.lengths, cache)
        for direction, cache in caches.items()
    }
    grad_logits = (
        _sigmoid(
            sum(
                states[direction] @ weights[f"{direction}_score"]
                for direction in _DIRECTIONS
            )
        )
        - labels
    ) / len(labels)

    grads, grad_inputs = {}, np.zeros_like(inputs)
    for direction, cache in caches.items():
        grad_states = np.outer(grad_logits, weights[f"{direction}_score"])
        grad_gates, grads[f"{direction}_state"] = _backward_pass(
            weights[f"{direction}_state"], cache, grad_states
        )
        grads[f"{direction}_input"], grads[f"{direction}_bias"] = (
            inputs.T @ grad_gates,
            grad_gates.sum(axis=0),
        )
        grads[f"{direction}_score"] = grad_logits @ states[direction]
        grad_inputs += grad_gates @ weights[f"{direction}_input"].T
    grad_columns = iter(grad_inputs.T[batch.dense.shape[1] :])
    for index, bag in enumerate(batch.bags):
        n_buckets, dim = weights[f"bag{index}"].shape
        grad_tokens = (
            np.repeat(next(grad_columns) * bag.scale, bag.counts) for _ in range(dim)
        )
        grads[f"bag{index}"] = np.stack(
            [np.bincount(bag.tokens, grad, n_buckets) for grad in grad_tokens], axis=1
        )
    return grads


def fit(
    examples: Sequence[tuple[Batch, np.ndarray]],
    embedding_dims: Sequence[int],
    *,
    hidden: int = 24,
    steps: int = 500,
    batch_size: int = 24,
    rate: float = 0.02,
    seed: int = 0,
) -> Weights:
    """Train on (sequence, labels) pairs using Adam, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(examples[0][0].dense.shape[1], embedding_dims, hidden, rng)
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    for step in range(1, steps + 1):
        sequences, labels = zip(
            *(examples[index] for index in rng.integers(len(examples), size=batch_size))
        )
        batch = concatenate(sequences)
        active_rows = {
            f"bag{index}": np.unique(bag.tokens) for index, bag in enumerate(batch.bags)
        }
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, batch, np.concatenate(labels)
        ).items():
            rows, (first_moment, second_moment) = (
                active_rows.get(name, slice(None)),
                moments[name],
            )
            first_moment[rows] = 0.9 * first_moment[rows] + 0.1 * grad[rows]
            second_moment[rows] = 0.99 * second_moment[rows] + 0.01 * grad[rows] ** 2
            # A large epsilon prevents tiny gradients from producing full-size updates for rare tokens.
            weights[name][rows] -= (
                step_size * first_moment[rows] / (np.sqrt(second_moment[rows]) + 1e-4)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _build_inputs(weights: Weights, batch: Batch) -> np.ndarray:
    features = [batch.dense]
    for index, (tokens, counts, scale) in enumerate(batch.bags):
        embeddings = weights[f"bag{index}"].take(tokens, axis=0)
        features.append(
            np.add.reduceat(embeddings, np.cumsum(counts) - counts) * scale[:, None]
        )
    return np.hstack(features)


def _step_rows(lengths: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield the row indices of the active sequences at each timestep, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    sorted_lengths = lengths[order]
    starts, stride = (
        (ends - sorted_lengths, 1) if direction == "forward" else (ends - 1, -1)
    )
    for step, n_active in enumerate(
        np.searchsorted(-sorted_lengths, -np.arange(sorted_lengths[0]))
    ):
        yield starts[:n_active] + stride * step


def _forward_pass(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    lengths: np.ndarray,
    cache: list | None = None,
):
    """Return the hidden states for one direction, saving activations for ``_backward_pass`` in ``cache`` if given."""
    recurrent_weights = weights[f"{direction}_state"]
    hidden = len(recurrent_weights)
    input_projection = (
        inputs @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
    )
    states = np.empty((len(inputs), hidden), input_projection.dtype)
    state, cell = np.zeros((2, len(lengths), hidden), input_projection.dtype)
    for rows in _step_rows(lengths, direction):
        prev_state = state[: len(rows)]
        prev_cell = cell[: len(rows)]
        preactivations = (
            (input_projection[rows] + prev_state @ recurrent_weights)
            .reshape(-1, 4, hidden)
            .swapaxes(0, 1)
        )
        (input_gate, forget_gate, output_gate), candidate = _sigmoid(
            preactivations[:3]
        ), np.tanh(preactivations[3])
        cell = forget_gate * prev_cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        states[rows] = state = output_gate * cell_tanh
        if cache is not None:
            cache.append(
                (
                    rows,
                    prev_state,
                    prev_cell,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    cell_tanh,
                )
            )
    return states


def _backward_pass(
    recurrent_weights: np.ndarray, cache: list, grad_output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden state gradients to each timestep's gate pre-activations and to the recurrent weights."""
    grad_gates = np.empty(
        (len(grad_output), recurrent_weights.shape[1]), recurrent_weights.dtype
    )
    prev_states = np.empty_like(grad_output)
    grad_state_next, grad_cell_next = np.zeros(
        (2, len(cache[0][0]), len(recurrent_weights)), recurrent_weights.dtype
    )
    for (
        rows,
        prev_state,
        prev_cell,
        input_gate,
        forget_gate,
        output_gate,
        candidate,
        cell_tanh,
    ) in reversed(cache):
        grad_state = grad_output[rows] + grad_state_next[: len(rows)]
        grad_cell = (
            grad_state * output_gate * (1 - cell_tanh**2) + grad_cell_next[: len(rows)]
        )
        grad_gates[rows] = grad_preactivations = np.hstack(
            [
                grad_cell * candidate * input_gate * (1 - input_gate),
                grad_cell * prev_cell * forget_gate * (1 - forget_gate),
                grad_state * cell_tanh * output_gate * (1 - output_gate),
                grad_cell * input_gate * (1 - candidate**2),
            ]
        )
        prev_states[rows] = prev_state
        grad_state_next[: len(rows)], grad_cell_next[: len(rows)] = (
            grad_preactivations @ recurrent_weights.T,
            grad_cell * forget_gate,
        )
    return grad_gates, prev_states.T @ grad_gates
