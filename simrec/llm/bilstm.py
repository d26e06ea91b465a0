"""A small bidirectional LSTM in NumPy for binary sequence labelling.

Each item's feature vector passes through a dense layer, then a forward and a backward LSTM. The
output layer takes both hidden states concatenated with the dense activations. Batches are not
padded: each time step processes only the sequences that have not yet ended.
"""

from collections.abc import Iterator

import numpy as np

from simrec.llm.calibration import sigmoid
from simrec.llm.text_arrays import Ragged

DENSE, HIDDEN = 32, 16
BATCH_SEQUENCES = 32
LEARNING_RATE, WEIGHT_DECAY = 0.02, 0.1
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

Weights = dict[str, np.ndarray]
_DIRECTIONS = np.arange(2)[:, None]


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "dense": (num_features, DENSE),
        "input": (2, DENSE, 4 * HIDDEN),
        "recurrent": (2, HIDDEN, 4 * HIDDEN),
        "output": (DENSE + 2 * HIDDEN, 1),
    }
    weights = {
        name: rng.normal(0, shape[-2] ** -0.5, shape) / 2
        for name, shape in shapes.items()
    }
    weights |= {"dense_bias": np.zeros(DENSE), "output_bias": np.zeros(1)}
    # The four blocks are the input, forget and output gates and the candidate cell state.
    weights["gate_bias"] = np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN), (2, 1, 1))
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict(weights: Weights, sequences: Ragged) -> np.ndarray:
    """Return one probability per item, aligned with `sequences.values`."""
    return _forward(weights, sequences, None)[0]


def train(sequences: Ragged, labels: np.ndarray, steps: int, seed: int = 0) -> Weights:
    """Minimize cross-entropy with Adam on mini-batches of whole sequences."""
    rng = np.random.default_rng(seed)
    weights = init_weights(sequences.values.shape[1], rng)
    targets = Ragged(labels.astype(np.float32), sequences.offsets)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        indices = rng.integers(len(sequences), size=BATCH_SEQUENCES)
        lr = LEARNING_RATE * (1 - step / (steps + 1))
        grads = compute_gradients(
            weights, sequences.take(indices), targets.take(indices).values
        )
        for name, grad in grads.items():
            exp_avg[name] = MEAN_DECAY * exp_avg[name] + (1 - MEAN_DECAY) * grad
            exp_avg_sq[name] = (
                SQUARE_DECAY * exp_avg_sq[name] + (1 - SQUARE_DECAY) * grad**2
            )
            denom = np.sqrt(exp_avg_sq[name] / (1 - SQUARE_DECAY**step)) + 1e-5
            update = exp_avg[name] / (1 - MEAN_DECAY**step) / denom
            weights[name] -= lr * (update + WEIGHT_DECAY * weights[name])
    return weights


def compute_gradients(
    weights: Weights, sequences: Ragged, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy by backpropagation through time."""
    cache = []
    probabilities, features = _forward(weights, sequences, cache)
    d_logits = ((probabilities - labels) / len(labels))[:, None]
    d_features = d_logits @ weights["output"].T
    d_states = np.stack(np.split(d_features[:, DENSE:], 2, axis=1))
    d_gates = np.zeros((2, len(labels), 4 * HIDDEN), features.dtype)
    prev_states = np.zeros_like(d_states)
    d_state, d_cell = np.zeros((2, 2, len(sequences), HIDDEN), features.dtype)
    for indices, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(cache):
        num_active = indices.shape[1]
        i_gate, f_gate, o_gate = _split_gates(gates)
        dh = d_state[:, :num_active] + d_states[_DIRECTIONS, indices]
        dc = d_cell[:, :num_active] + dh * o_gate * (1 - tanh_cell**2)
        d_sigmoid = np.concatenate(
            [dc * candidate, dc * prev_cell, dh * tanh_cell], axis=2
        )
        dz = np.concatenate(
            [d_sigmoid * gates * (1 - gates), dc * i_gate * (1 - candidate**2)], 2
        )
        d_gates[_DIRECTIONS, indices], prev_states[_DIRECTIONS, indices] = (
            dz,
            prev_state,
        )
        d_state[:, :num_active], d_cell[:, :num_active] = (
            dz @ weights["recurrent"].mT,
            dc * f_gate,
        )
    dense = features[:, :DENSE]
    d_dense = (d_features[:, :DENSE] + (d_gates @ weights["input"].mT).sum(axis=0)) * (
        1 - dense**2
    )
    return {
        "dense": sequences.values.T @ d_dense,
        "dense_bias": d_dense.sum(axis=0),
        "input": dense.T @ d_gates,
        "recurrent": prev_states.mT @ d_gates,
        "gate_bias": d_gates.sum(axis=1, keepdims=True),
        "output": features.T @ d_logits,
        "output_bias": d_logits.sum(axis=0),
    }


def _forward(
    weights: Weights, sequences: Ragged, cache: list | None
) -> tuple[np.ndarray, ...]:
    """Return probabilities and output-layer inputs, saving activations to `cache` if given."""
    dense = np.tanh(sequences.values @ weights["dense"] + weights["dense_bias"])
    input_proj = dense @ weights["input"] + weights["gate_bias"]
    states = np.zeros((2, len(dense), HIDDEN), dense.dtype)
    state, cell = np.zeros((2, 2, len(sequences), HIDDEN), dense.dtype)
    for indices in _iter_time_steps(sequences):
        prev_state = state[:, : indices.shape[1]]
        prev_cell = cell[:, : indices.shape[1]]
        z = input_proj[_DIRECTIONS, indices] + prev_state @ weights["recurrent"]
        gates = sigmoid(z[..., : 3 * HIDDEN])
        candidate = np.tanh(z[..., 3 * HIDDEN :])
        i_gate, f_gate, o_gate = _split_gates(gates)
        cell = f_gate * prev_cell + i_gate * candidate
        tanh_cell = np.tanh(cell)
        states[_DIRECTIONS, indices] = state = o_gate * tanh_cell
        if cache is not None:
            cache.append((indices, prev_state, prev_cell, gates, candidate, tanh_cell))
    features = np.hstack([dense, *states])
    return (
        sigmoid(features @ weights["output"] + weights["output_bias"])[:, 0],
        features,
    )


def _iter_time_steps(sequences: Ragged) -> Iterator[np.ndarray]:
    """Yield the forward and backward item indices for each time step, longest sequence first."""
    order = np.argsort(-sequences.lengths, kind="stable")
    endpoints = np.stack([sequences.offsets[order], sequences.offsets[order + 1] - 1])
    active_counts = len(order) - np.cumsum(np.bincount(sequences.lengths))
    strides = np.array([[1], [-1]])
    for step, num_active in enumerate(active_counts[:-1]):
        yield endpoints[:, :num_active] + step * strides


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, ...]:
    return (
        gates[..., :HIDDEN],
        gates[..., HIDDEN : 2 * HIDDEN],
        gates[..., 2 * HIDDEN :],
    )
