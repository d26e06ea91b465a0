"""Exact next-byte counts per context, with a shard count that scales with the corpus.

Contexts are nested: events that share their last three bytes also share the last two. Partitioning
events by one context therefore lets each shard count all their longer contexts locally. To limit
skew, an event's partition key is its shortest context that is not *hot*, i.e. not shared by too
many distinct events. The counts of the few hot contexts are replicated to all shards.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from simrec.llm.text_arrays import NOT_SPACE, distinct, mix64

# Sentinel byte that never occurs in UTF-8. It terminates each text and pads its initial context.
END_OF_TEXT = 0xFF
# Context bitmasks for the predictors of orders 0 to 4. One more predictor uses the word context.
ORDER_MASKS = np.array([0, 0xFF00, 0xFFFF00, 0xFFFFFF00, 0xFFFFFFFF00], np.uint64)
NUM_ORDERS = len(ORDER_MASKS)
NUM_PREDICTORS = NUM_ORDERS + 1
BYTE_MASK = np.uint64(255)

_IS_WORD_BYTE = NOT_SPACE & (np.arange(256) != END_OF_TEXT)


def hash_contexts(events: np.ndarray) -> np.ndarray:
    """Return a 56-bit context hash per predictor and event, with the low byte zeroed."""
    word_len = _word_context_length(events)
    # Short words are keyed by their bytes, longer ones by their last four bytes and their hash.
    short_word = (events | ~ORDER_MASKS.take(word_len)) & ORDER_MASKS[-1]
    word = np.where(word_len < NUM_ORDERS - 1, short_word, events & ~BYTE_MASK)
    contexts = [*(events & mask for mask in ORDER_MASKS), word]
    return np.stack(
        [mix64(ctx | np.uint64(i + 1)) & ~BYTE_MASK for i, ctx in enumerate(contexts)]
    )


def _word_context_length(events: np.ndarray) -> np.ndarray:
    """Return the byte length of the current word prefix, clamped to the range 1 to 4."""
    length = np.zeros(len(events), np.uint8)
    in_word = np.ones(len(events), bool)
    for lag in range(1, NUM_ORDERS):
        in_word &= _IS_WORD_BYTE.take((events >> 8 * lag).astype(np.uint8))
        length += in_word
    return np.maximum(length, 1)


@dataclass(frozen=True)
class ContextCounts:
    """Occurrence counts for sorted, unique `keys`, each packing a context hash and a next byte."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, counts: np.ndarray) -> "ContextCounts":
        keys, inverse = _unique_with_inverse(keys)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, inverse, counts)
        return cls(keys, totals)

    def bit_counts(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bit-count rows of shape (8, 2) and the row index for each predictor and event.

        For each bit of the byte, a row counts the zeros and ones seen after its higher-order bits.
        """
        lookup_keys, inverse = _unique_with_inverse(
            (hash_contexts(events) | (events & BYTE_MASK)).ravel()
        )
        cumulative = np.concatenate([[0], np.cumsum(self.counts)])
        low = cumulative[np.searchsorted(self.keys, lookup_keys & ~BYTE_MASK)]
        high = cumulative[np.searchsorted(self.keys, lookup_keys | BYTE_MASK, "right")]
        rows = np.empty((len(lookup_keys), 8, 2), np.float32)
        for bit_pos in range(8):
            prefix = lookup_keys >> (7 - bit_pos)
            middle = cumulative[
                np.searchsorted(self.keys, (prefix | 1) << (7 - bit_pos))
            ]
            rows[:, bit_pos, 0], rows[:, bit_pos, 1] = middle - low, high - middle
            is_one = (prefix & 1).astype(bool)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return rows, inverse.reshape(NUM_PREDICTORS, -1)


@dataclass(frozen=True)
class Sharding:
    """Assigns events to `shards` partitions, given the hot context hashes in `crowded`."""

    crowded: np.ndarray
    shards: int

    def shard_of(self, events: np.ndarray) -> np.ndarray:
        contexts = hash_contexts(events)
        # If every order is hot, use the full context, which at most 256 distinct events share.
        contexts[-1] = mix64(events >> 8)
        partition_keys = contexts[
            self._crowded_orders(contexts), np.arange(len(events))
        ]
        return ((partition_keys >> 8) % np.uint64(self.shards)).astype(np.int32)

    def counts(
        self, events: np.ndarray, counts: np.ndarray, shared: bool
    ) -> ContextCounts:
        """Aggregate event counts for replicated contexts if `shared`, else for shard-local ones."""
        contexts = hash_contexts(events)
        word_len = _word_context_length(events)
        num_hot = self._crowded_orders(contexts)
        is_word_shared = (word_len < NUM_ORDERS - 1) & (word_len < num_hot)
        mask = (
            np.vstack([np.arange(NUM_ORDERS)[:, None] < num_hot, is_word_shared])
            == shared
        )
        contexts |= events & BYTE_MASK
        return ContextCounts.summed(
            contexts[mask], np.broadcast_to(counts, mask.shape)[mask]
        )

    def table(
        self, events: np.ndarray, counts: np.ndarray, shared: ContextCounts
    ) -> ContextCounts:
        """Build a shard's complete lookup table from its training events and the shared counts."""
        local = self.counts(events, counts, shared=False)
        keys = np.append(local.keys, shared.keys)
        order = np.argsort(keys, kind="stable")
        return ContextCounts(keys[order], np.append(local.counts, shared.counts)[order])

    def _crowded_orders(self, contexts: np.ndarray) -> np.ndarray:
        is_hot = pc.is_in(
            pa.array(contexts[:NUM_ORDERS].ravel()), pa.array(self.crowded)
        )
        return is_hot.to_numpy(zero_copy_only=False).reshape(NUM_ORDERS, -1).sum(axis=0)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, inverse = distinct(values)
    values, rank = np.unique(values, return_inverse=True)
    return values, rank.astype(np.int32).take(inverse)
