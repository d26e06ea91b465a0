"""Logistic context mixing: a model that predicts text one bit at a time.

Six predictors each look up the bit counts of a hashed context: the last 0 to 4 bytes, and the
current word prefix. A mixer computes a weighted sum of their log-odds. Its weight set is selected
by the bit position and the observation counts of the two longest contexts. An adaptive probability
map (APM) then refines the mixed probability, conditioned on the preceding bits of the byte. The
weights and the APM are trained online from each prediction's error.

Everything needed to predict one byte is packed into a 64-bit *event*: the byte, the four preceding
bytes, and a hash of the word prefix. Duplicate events are counted and then processed once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from simrec.llm.calibration import sigmoid
from simrec.llm.context_counts import END_OF_TEXT, NUM_PREDICTORS, ContextCounts
from simrec.llm.text_arrays import GOLDEN_RATIO, NOT_SPACE, Ragged

# For gating, counts are bucketed on a log scale, about a factor of three per level.
EVIDENCE_LEVELS = 16
GATES = 8 * EVIDENCE_LEVELS**2
PRIOR_COUNT = 0.2
# The APM has a knot at every integer log-odds value up to this magnitude.
MAX_LOG_ODDS = 12
KNOTS = 2 * MAX_LOG_ODDS + 2
MIXER_RATE, MAP_RATE = 0.1, 0.05
# Events per online update; also small enough to fit in the CPU cache.
STEP_EVENTS = 2048
# Small inputs use smaller batches so that the weights get enough updates.
MIN_UPDATES = 256
# The occurrence counts of small inputs are also split across up to this many passes.
MAX_PASSES = 8
# Chunk size in bytes for encoding texts as events.
STRETCH_BYTES = 2**16
# Maximum length of the word context in bytes.
WORD_BYTES = 32
# Number of batches whose bit counts are fetched in a single lookup.
STEPS_PER_LOOKUP = 64


def encode_byte_events(texts: Ragged) -> Ragged:
    """Encode each text as one event per byte plus an end-of-text event."""
    terminated = texts.ended_by(END_OF_TEXT)
    events = np.empty(len(terminated.values), np.uint64)
    padded = np.concatenate(
        [np.full(WORD_BYTES, END_OF_TEXT, np.uint8), terminated.values]
    )
    for start in range(0, len(events), STRETCH_BYTES):
        chunk = padded[start : start + WORD_BYTES + STRETCH_BYTES]
        events[start : start + STRETCH_BYTES] = _pack_events(chunk)
    fields = events.view(np.uint8).reshape(-1, 8)
    for pos in range(3):
        # Prevent the previous text from leaking into the context of a text's first bytes.
        fields[terminated.offsets[:-1][terminated.lengths > pos] + pos, pos + 1 : 5] = (
            END_OF_TEXT
        )
    return Ragged(events, terminated.offsets)


def _pack_events(data: np.ndarray) -> np.ndarray:
    """Pack an event for each byte after the first WORD_BYTES."""
    count = len(data) - WORD_BYTES
    windows = np.ndarray(count, ">u8", data, WORD_BYTES - 7, strides=(1,)).astype(
        np.uint64
    )
    # Segmented prefix scan with a doubling stride; segments end at whitespace or end of text.
    in_word = NOT_SPACE.take(data) & (data != END_OF_TEXT)
    word_hash = (data.astype(np.uint32) + 1) * in_word
    multiplier = 0x01000193
    stride = 1
    while stride < WORD_BYTES:
        word_hash[stride:] += (
            word_hash[:-stride] * np.uint32(multiplier) * in_word[stride:]
        )
        in_word[stride:] &= in_word[:-stride].copy()
        multiplier = multiplier**2 % 2**32
        stride = 2 * stride
    prefix_hash = (word_hash[WORD_BYTES - 1 : -1] * np.uint32(0x9E3779B1)) >> 8
    return (windows & np.uint64(2**40 - 1)) | (prefix_hash.astype(np.uint64) << 40)


def _bits_and_nodes(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's eight bits and their bit-tree nodes (a 1, then the higher-order bits)."""
    with_sentinel = (events & np.uint64(255)).astype(np.int32)[:, None] | 256
    shifts = np.arange(7, -1, -1, dtype=np.int32)
    return (with_sentinel >> shifts) & 1, with_sentinel >> (shifts + 1)


@dataclass
class _Prediction:
    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    beyond: np.ndarray
    refined: np.ndarray


class Mixer:
    """A gated logistic mixer and APM over a table of bit counts.

    `parameters` holds the mixer weights followed by the APM's log-odds corrections. `pressure` is
    the AdaGrad accumulator: each parameter's sum of squared gradients, which lowers its learning
    rate and indicates how much it has been trained.
    """

    def __init__(self, table: ContextCounts, parameters: np.ndarray | None = None):
        self._table = table
        self.parameters = self.untrained() if parameters is None else parameters
        self.pressure = np.zeros(len(self.parameters))
        self._weights = self.parameters[: NUM_PREDICTORS * GATES].reshape(
            NUM_PREDICTORS, GATES
        )
        self._map = self.parameters[NUM_PREDICTORS * GATES :]

    @staticmethod
    def untrained() -> np.ndarray:
        """Return the initial parameters: uniform mixer weights and an identity APM."""
        weights = np.full(NUM_PREDICTORS * GATES, 1 / NUM_PREDICTORS, np.float32)
        return np.concatenate([weights, np.zeros(256 * KNOTS, np.float32)])

    def cost(self, events: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each event's byte, i.e. its negative log2 probability."""
        costs = np.empty(len(events))
        for batch, bit_counts in self._steps(events, STEP_EVENTS):
            pred = self._predict(events[batch], bit_counts, own_count=0)
            nats = np.log1p(np.exp(np.where(pred.bits, -pred.refined, pred.refined)))
            costs[batch] = nats.reshape(-1, 8).sum(axis=1, dtype=np.float64) / np.log(2)
        return costs

    def learn(self, events: np.ndarray, counts: np.ndarray) -> None:
        """Train on count-weighted events with mini-batch gradient descent.

        Predictions are leave-one-out: an event's own occurrence is subtracted from the table's
        counts. Otherwise the mixer would overfit to the longest context.

        The size of an update is bounded regardless of how many occurrences it represents, so small
        inputs have their counts split across several passes. Each occurrence is still used once.
        """
        num_passes = int(
            np.clip(MIN_UPDATES * STEP_EVENTS // max(len(events), 1), 1, MAX_PASSES)
        )
        for pass_index in range(num_passes):
            pass_counts = (
                counts + (pass_index + np.arange(len(events))) % num_passes
            ) // num_passes
            self._learn_once(events[pass_counts > 0], pass_counts[pass_counts > 0])

    def _learn_once(self, events: np.ndarray, counts: np.ndarray) -> None:
        for batch, bit_counts in self._steps(
            events, min(1 + len(events) // MIN_UPDATES, STEP_EVENTS)
        ):
            pred = self._predict(events[batch], bit_counts, own_count=1)
            sample_weights = np.repeat(counts[batch], 8)
            mixer_error = (pred.bits - sigmoid(pred.mixed)) * sample_weights
            map_error = (pred.bits - sigmoid(pred.refined)) * sample_weights
            gradient = np.concatenate(
                [
                    *(
                        np.bincount(pred.gates, mixer_error * logit, GATES)
                        for logit in pred.inputs
                    ),
                    np.bincount(
                        pred.knots, map_error * (1 - pred.beyond), len(self._map)
                    )
                    + np.bincount(
                        pred.knots + 1, map_error * pred.beyond, len(self._map)
                    ),
                ]
            )
            self.pressure += gradient**2
            update = gradient / np.sqrt(self.pressure + 1)
            self._weights += MIXER_RATE * update[: self._weights.size].reshape(
                self._weights.shape
            )
            self._map += MAP_RATE * update[self._weights.size :]

    def _steps(
        self, events: np.ndarray, size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield batch slices of `size` events with each predictor's zero and one counts per bit."""
        for offset in range(0, len(events), size * STEPS_PER_LOOKUP):
            rows, indices = self._table.bit_counts(
                events[offset : offset + size * STEPS_PER_LOOKUP]
            )
            for start in range(0, indices.shape[1], size):
                bit_counts = rows.take(
                    indices[:, start : start + size], axis=0
                ).reshape(NUM_PREDICTORS, -1, 2)
                yield slice(offset + start, offset + start + size), bit_counts

    def _predict(
        self, events: np.ndarray, bit_counts: np.ndarray, own_count: int
    ) -> _Prediction:
        bits, nodes = (values.ravel() for values in _bits_and_nodes(events))
        zeros = bit_counts[..., 0] + PRIOR_COUNT
        ones = bit_counts[..., 1] + PRIOR_COUNT
        if own_count:
            zeros -= (bits == 0) * np.float32(own_count)
            ones -= (bits == 1) * np.float32(own_count)
        inputs = np.log(ones / zeros)
        levels = np.log(zeros[-2:] + ones[-2:]) + 1
        order_level, word_level = np.minimum(
            levels.astype(np.int32), EVIDENCE_LEVELS - 1
        )
        gates = (order_level * EVIDENCE_LEVELS + word_level) * 8 + (
            np.arange(len(bits)) & 7
        )
        mixed = (self._weights.take(gates, axis=1) * inputs).sum(axis=0)
        mixed = mixed.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        lower = np.floor(mixed)
        knots = nodes * KNOTS + lower.astype(np.int32) + MAX_LOG_ODDS
        fraction = mixed - lower
        correction = (
            self._map.take(knots) * (1 - fraction)
            + self._map.take(knots + 1) * fraction
        )
        return _Prediction(
            bits, inputs, gates, mixed, knots, fraction, mixed + correction
        )


@dataclass
class CostCache:
    """A cache of costs for distinct events. Later entries are the fastest to look up."""

    events: np.ndarray
    costs: np.ndarray

    def look_up(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's cost (0 on a cache miss) and the indices of the misses."""
        if not self._layers:
            return np.zeros(len(events), self.costs.dtype), np.arange(len(events))
        costs, misses = self._probe(0, events)
        for layer in range(1, len(self._layers)):
            costs[misses], layer_misses = self._probe(layer, events[misses])
            misses = misses[layer_misses]
        costs[misses] = 0
        return costs, misses

    def _probe(self, layer: int, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, costs = self._layers[layer]
        slots = _hash_to_slots(events, layer, len(keys))
        return costs.take(slots), np.flatnonzero(keys.take(slots) != events)

    @cached_property
    def _layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hash tables, each holding the events displaced by collisions in the previous one."""
        layers = []
        events = self.events
        costs = self.costs
        while len(events):
            size = 2 << len(events).bit_length()
            slots = _hash_to_slots(events, len(layers), size)
            # Empty slots repeat the first event, which avoids reserving a sentinel value.
            slot_to_index = np.zeros(size, np.int32)
            slot_to_index[slots] = np.arange(len(events))
            layers.append((events[slot_to_index], costs[slot_to_index]))
            displaced = slot_to_index[slots] != np.arange(len(events))
            events = events[displaced]
            costs = costs[displaced]
        return layers


def _hash_to_slots(events: np.ndarray, layer: int, size: int) -> np.ndarray:
    multiplier = np.uint64(pow(int(GOLDEN_RATIO), layer + 1, 2**64))
    return ((events * multiplier) >> (65 - size.bit_length())).view(np.int64)
