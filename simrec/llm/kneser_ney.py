"""Kneser-Ney word bigram models for two classes with a shared backoff distribution.

    P(word | previous) = (count - discount)+ / total + backoff_weight * P(word)
    P(word)            = (count - discount)+ / total + backoff_weight * P_shared(word)

Counts are continuation counts: the number of distinct words that precede an n-gram, rather than its
frequency. Duplicated texts or passages therefore contribute no more than a single copy.

`P_shared` is built from the counts discounted from both classes. The discount is a constant plus a
multiple of the n-gram's count in the other class, so an n-gram that is rare, or similarly frequent
in both classes, is equally likely under both. Otherwise, a slight imbalance in one language or
topic would cause all of its texts to be assigned to the same class.
"""

from dataclasses import dataclass

import numpy as np

from simrec.llm.text_arrays import (
    Ragged,
    combine_hashes,
    distinct,
    look_up,
    run_start_mask,
)

WORD_DISCOUNT = 4.0
PAIR_DISCOUNT = 8.0
# Maximum frequency ratio between the classes at which an n-gram still counts as shared.
SHARED_RATIO = 4.0
# Pseudocount added to the shared count of every word, seen or unseen.
UNSEEN_COUNT = 0.1

# Sorted hash keys and their corresponding values.
Table = tuple[np.ndarray, np.ndarray]
# The `pairs`, `contexts` and `words` lookup tables and the `unseen` word probability, stored in
# plain containers so the model can be broadcast.
Model = dict[str, Table | float]


@dataclass(frozen=True)
class Events:
    """Hashed word trigrams, deduplicated within each text."""

    text: np.ndarray
    window: np.ndarray
    previous: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, words: Ragged) -> "Events":
        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[words.offsets[:-1][words.lengths > 0]] = 0
            return shifted

        prev_words = lag(words.values)
        trigrams = combine_hashes(
            lag(prev_words), combine_hashes(prev_words, words.values)
        )
        events = cls(words.rows, trigrams, prev_words, words.values)
        return events.where(
            _unique_key_indices(trigrams + events.text.astype(np.uint64))
        )

    def where(self, selector: np.ndarray) -> "Events":
        return Events(*(values[selector] for values in vars(self).values()))


@dataclass(frozen=True)
class _Counts:
    """Continuation counts for one class, and the context word of each bigram."""

    words: Table
    pairs: Table
    contexts: np.ndarray

    @classmethod
    def of(cls, events: Events) -> "_Counts":
        trigrams = events.where(_unique_key_indices(events.window))
        bigrams, first_idx, counts = np.unique(
            combine_hashes(trigrams.previous, trigrams.word),
            return_index=True,
            return_counts=True,
        )
        unigram_table = np.unique(trigrams.word[first_idx], return_counts=True)
        return cls(unigram_table, (bigrams, counts), trigrams.previous[first_idx])


def fit(first_events: Events, second_events: Events) -> list[Model]:
    """Fit one model per class. Each lookup table has at most one entry per event."""
    class_counts = _Counts.of(first_events), _Counts.of(second_events)
    vocabulary = np.union1d(*(counts.words[0] for counts in class_counts))
    class_sizes = [max(len(counts.contexts), 1) for counts in class_counts]

    def apply_discount(
        label: int, tables: list[Table], keys: np.ndarray, discount: float
    ) -> np.ndarray:
        """Return a class's discounted counts, scaling the discount by class size."""
        other_freq = look_up(*tables[1 - label], keys, 0) / class_sizes[1 - label]
        total_discount = (
            discount / min(class_sizes) + SHARED_RATIO * other_freq
        ) * class_sizes[label]
        return np.maximum(look_up(*tables[label], keys, 0) - total_discount, 0)

    unigrams = [counts.words for counts in class_counts]
    bigrams = [counts.pairs for counts in class_counts]
    discounted_counts = [
        apply_discount(label, unigrams, vocabulary, WORD_DISCOUNT) for label in (0, 1)
    ]
    pooled_counts = sum(look_up(*table, vocabulary, 0) for table in unigrams)
    shared_counts = np.append(pooled_counts - sum(discounted_counts), 0) + UNSEEN_COUNT

    def build_model(label: int) -> Model:
        unigram_mass = np.append(discounted_counts[label], 0) / class_sizes[label]
        unigram_probs = (
            unigram_mass
            + (1 - unigram_mass.sum()) * shared_counts / shared_counts.sum()
        )
        keys, counts = bigrams[label]
        contexts, inverse = np.unique(class_counts[label].contexts, return_inverse=True)
        bigram_mass = (
            apply_discount(label, bigrams, keys, PAIR_DISCOUNT)
            / np.bincount(inverse, counts)[inverse]
        )
        backoff_weights = 1.0 - np.bincount(inverse, bigram_mass)
        return {
            "pairs": (keys[bigram_mass > 0], bigram_mass[bigram_mass > 0]),
            "contexts": (
                contexts[backoff_weights < 1],
                backoff_weights[backoff_weights < 1],
            ),
            "words": (vocabulary, unigram_probs[:-1]),
            "unseen": float(unigram_probs[-1]),
        }

    return [build_model(0), build_model(1)]


def log_ratios(models: list[Model], events: Events, num_texts: int) -> np.ndarray:
    """Return each text's mean log-likelihood ratio of the second model to the first."""
    bigrams, (words, word_idx) = combine_hashes(events.previous, events.word), distinct(
        events.word
    )
    first_probs, second_probs = (
        look_up(*model["pairs"], bigrams, 0.0)
        + look_up(*model["contexts"], events.previous, 1.0)
        * look_up(*model["words"], words, model["unseen"])[word_idx]
        for model in models
    )
    lengths = np.bincount(events.text, minlength=num_texts)
    return np.bincount(
        events.text, np.log(second_probs / first_probs), num_texts
    ) / np.maximum(lengths, 1)


def _unique_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each distinct key."""
    order = np.argsort(keys)
    return np.sort(order[run_start_mask(keys[order])])
