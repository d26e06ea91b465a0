"""Plan sequence packing from a histogram of piece lengths.

The histogram has at most one entry per possible length, regardless of corpus size. A plan is a list
of patterns, each with the number of sequences that use it, so planning 10^11 pieces costs about as
much as planning 10^4.

1. Exact complements. Start a sequence with the longest remaining piece, then look for one, two or
   three available pieces that exactly fill the remaining capacity. Repeat that combination as many
   times as the piece counts allow.
2. Best-fit decreasing. Pack the pieces with no exact complement from longest to shortest, each into
   the sequence with the least remaining capacity that fits it.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout shared by `repeats` sequences, with `parts` as (piece length, count) pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that use every piece exactly once. Lengths must be from 1 to `capacity`."""
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    inventory = _PieceInventory(histogram, capacity)
    exact_patterns, residual = [], Counter()
    while longest := inventory.longest(capacity):
        parts = inventory.fill(longest)
        repeats = inventory.consume(parts)
        if sum(length * count for length, count in parts.items()) == capacity:
            exact_patterns.append(Pattern(tuple(parts.items()), repeats))
        else:
            residual.update(
                {length: count * repeats for length, count in parts.items()}
            )
    return exact_patterns + best_fit(residual, capacity)


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack with best-fit decreasing, updating all sequences that share a pattern in one step."""
    by_gap: list[tuple[int, Pattern]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            idx = bisect_left(by_gap, (length,))
            gap, (parts, available) = (
                by_gap.pop(idx) if idx < len(by_gap) else (capacity, ((), remaining))
            )
            per_sequence = min(gap // length, remaining)
            repeats = min(available, remaining // per_sequence)
            insort(
                by_gap,
                (
                    gap - per_sequence * length,
                    Pattern((*parts, (length, per_sequence)), repeats),
                ),
            )
            if parts and repeats < available:
                insort(by_gap, (gap, Pattern(parts, available - repeats)))
            remaining -= per_sequence * repeats
    return [pattern for _, pattern in by_gap]


class _PieceInventory:
    """Counts of available pieces, with an index of the sums of one, two or three lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(histogram)] = list(histogram.values())
        # _ways[k][s] is the number of ordered k-tuples of available lengths that sum to s.
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self._counts > 0)[: capacity + 1]
            )

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to `max_length`, or 0 if there is none."""
        return int(np.flatnonzero(self._counts[: max_length + 1]).max(initial=0))

    def fill(self, first_length: int) -> Counter:
        """Return piece counts by length for a sequence that starts with `first_length`.

        If no combination of up to three pieces fills the gap exactly, add the longest piece that
        fits and retry. The sequence is left underfilled only when no remaining piece fits.
        """
        parts, gap, selected = Counter(), self._capacity, [first_length]
        while selected[0]:
            for length in selected:
                parts[length] += 1
                self._counts[length] -= 1
                gap -= length
            complements = (
                self._complement(gap, num_pieces) for num_pieces in (1, 2, 3)
            )
            selected = next(filter(None, complements), None) or [self.longest(gap)]
        self._counts[list(parts)] += list(parts.values())
        return parts

    def consume(self, parts: Counter) -> int:
        """Remove as many copies of `parts` as are available and return the number removed."""
        repeats = int(
            min(self._counts[length] // count for length, count in parts.items())
        )
        for length, count in parts.items():
            self._counts[length] -= count * repeats
            if not self._counts[length]:
                self._unindex(length)
        return repeats

    def _complement(self, gap: int, num_pieces: int) -> list[int] | None:
        """Find `num_pieces` available lengths that sum to `gap`, or return None.

        Prefer near-equal lengths to save the short pieces, the only ones that can fill small gaps.
        """
        if not self._ways[num_pieces][gap]:
            return None
        if num_pieces == 1:
            return [gap] if self._counts[gap] else None
        candidates = np.arange(gap // num_pieces, 0, -1)
        feasible = (self._counts[candidates] > 0) & (
            self._ways[num_pieces - 1][gap - candidates] > 0
        )
        for length in candidates[feasible].tolist():
            self._counts[length] -= 1
            other_lengths = self._complement(gap - length, num_pieces - 1)
            self._counts[length] += 1
            if other_lengths:
                return [*other_lengths, length]
        return None

    def _unindex(self, length: int) -> None:
        """Remove the tuples that use `length` one, two or three times from the sum index."""

        def shift_ways(num_pieces: int, occurrences: int) -> np.ndarray:
            return np.pad(self._ways[num_pieces], (occurrences * length, 0))[
                : self._capacity + 1
            ]

        self._ways[1] -= shift_ways(0, 1)
        self._ways[2] -= 2 * shift_ways(1, 1) + shift_ways(0, 2)
        self._ways[3] -= 3 * shift_ways(2, 1) + 3 * shift_ways(1, 2) + shift_ways(0, 3)
