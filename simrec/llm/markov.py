"""A variable-order, character-level Markov model with Witten-Bell smoothing.

    P(c | context) = (count(context, c) + T * P(c | shorter context)) / (count(context) + T)

T is the number of distinct characters seen after the context. Rare contexts are pruned, so each
character is predicted from the longest context with enough observations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from simrec.llm.text_arrays import (
    Ragged,
    combine_hashes,
    distinct,
    look_up,
    to_lowercase_bytes,
)

MAX_ORDER = 4
MIN_CONTEXT_COUNT = 3
# The empty context backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 256
# Marks the start and end of each string. One past the last Unicode code point.
BOUNDARY_TOKEN = 0x110000

# Two lookup tables: sorted (context, character) hashes with their discounted probabilities, and
# sorted context hashes with their backoff weights.
Model = tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def to_code_points(strings: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert to code points, lowercasing A-Z and appending BOUNDARY_TOKEN. Treat null as empty."""
    text = to_lowercase_bytes(strings).values.tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.asarray(pc.utf8_length(strings).fill_null(0))
    return Ragged.of_lengths(code_points, lengths).ended_by(BOUNDARY_TOKEN)


def fit(strings: Ragged) -> Model:
    """Fit a model. Each table has at most MAX_ORDER + 1 entries per input character."""
    tables = []
    for context_hashes in _iter_context_hashes(strings):
        contexts, context_idx, totals = np.unique(
            context_hashes, return_inverse=True, return_counts=True
        )
        ngrams, first_idx, counts = np.unique(
            combine_hashes(context_hashes, strings.values),
            return_index=True,
            return_counts=True,
        )
        context_idx = context_idx[first_idx]
        num_successors = np.bincount(context_idx, minlength=len(contexts))
        denominator = totals + num_successors
        is_frequent = totals >= MIN_CONTEXT_COUNT
        probs = counts / denominator[context_idx]
        backoff = num_successors / denominator
        tables.append(
            (
                ngrams[is_frequent[context_idx]],
                probs[is_frequent[context_idx]],
                contexts[is_frequent],
                backoff[is_frequent],
            )
        )
    ngrams, probs, contexts, backoff = map(np.concatenate, zip(*tables))
    ngram_order = np.argsort(ngrams)
    context_order = np.argsort(contexts)
    return (ngrams[ngram_order], probs[ngram_order]), (
        contexts[context_order],
        backoff[context_order],
    )


def mean_log_likelihoods(models: list[Model], strings: Ragged) -> list[np.ndarray]:
    """Return the mean per-character log-likelihood of each string under each model."""
    probabilities = [np.full(len(strings.values), 1 / ALPHABET_SIZE) for _ in models]
    for context_hashes in _iter_context_hashes(strings):
        contexts, context_idx = distinct(context_hashes)
        ngrams, ngram_idx = distinct(combine_hashes(context_hashes, strings.values))
        for (ngram_table, backoff_table), probability in zip(models, probabilities):
            probability *= look_up(*backoff_table, contexts, 1.0)[context_idx]
            probability += look_up(*ngram_table, ngrams, 0.0)[ngram_idx]
    return [
        strings.sums(np.log(probability)) / strings.lengths
        for probability in probabilities
    ]


def _iter_context_hashes(strings: Ragged) -> Iterator[np.ndarray]:
    """Yield hashes of the n characters preceding each position, for n from 0 to MAX_ORDER."""
    context_hashes = np.ones(len(strings.values), np.uint64)
    prev_chars = strings.values
    yield context_hashes
    for _ in range(MAX_ORDER):
        prev_chars = np.roll(prev_chars, 1)
        prev_chars[strings.offsets[:-1]] = BOUNDARY_TOKEN
        context_hashes = combine_hashes(context_hashes, prev_chars)
        yield context_hashes
