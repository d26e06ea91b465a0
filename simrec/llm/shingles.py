"""Shingle sets, MinHash signatures, and similarity comparisons within a bounded block."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from simrec.llm.text_arrays import (
    Ragged,
    combine_hashes,
    distinct,
    to_lowercase_bytes,
    concat_ranges,
    run_start_mask,
    mix64,
    hash_words,
)

# Signature agreement tolerance, in standard deviations. A pair exactly at the similarity threshold
# falls this far below its expected agreement about once in a million times.
AGREEMENT_SLACK = 5.0
# Number of shingles hashed per batch, sized to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    With the default banding, the probability that a pair shares no band is 3 in a million at 80%
    Jaccard similarity, and 2 in a billion at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_width: int = 6
    seed: int = 0

    @property
    def hashes(self) -> int:
        return self.bands * self.band_width

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than `shingle_words` yields one shingle, or none if it has no words.
        """
        words = hash_words(to_lowercase_bytes(texts))
        counts = np.maximum(
            words.lengths - self.shingle_words + 1, np.minimum(words.lengths, 1)
        )
        for _ in range(self.shingle_words - 1):
            words = words.ended_by(0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = words.values[starts]
        for offset in range(1, self.shingle_words):
            hashes = combine_hashes(hashes, words.values[starts + offset])
        shingles = Ragged.of_lengths(hashes, counts)
        for row in range(len(shingles)):
            shingles[row].sort()
        is_first = run_start_mask(hashes)
        is_first[shingles.offsets[:-1][counts > 0]] = True
        return shingles.where(is_first)

    def minima(self, sets: Ragged) -> np.ndarray:
        """Return each set's minimum `(a * shingle + b) mod 2^32` for each random (a, b), a odd."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.hashes)
        )
        hash_family = list(
            zip(multipliers.astype(np.uint32) | 1, increments.astype(np.uint32))
        )
        minima = np.full((len(sets), self.hashes), 2**32 - 1, np.uint32)
        all_rows = sets.rows
        all_values = (sets.values ^ (sets.values >> 32)).astype(np.uint32)
        for offset in range(0, len(all_values), SHINGLE_BATCH_SIZE):
            rows, values = (
                array[offset : offset + SHINGLE_BATCH_SIZE]
                for array in (all_rows, all_values)
            )
            starts = np.flatnonzero(run_start_mask(rows))
            batch_minima = [
                np.minimum.reduceat(values * a + b, starts) for a, b in hash_family
            ]
            minima[rows[starts]] = np.minimum(
                minima[rows[starts]], np.stack(batch_minima, axis=1)
            )
        return minima

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each set."""
        keys = np.tile(np.arange(1, self.bands + 1, dtype=np.uint64), (len(minima), 1))
        for position in range(self.band_width):
            keys = combine_hashes(keys, minima[:, position :: self.band_width])
        return keys

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Reduce each MinHash value to one byte. Collisions can only cause false positives."""
        return mix64(minima.astype(np.uint64)).astype(np.uint8)

    def may_link(
        self, probe: int, candidates: np.ndarray, block: "Block"
    ) -> np.ndarray:
        """Return the `candidates` that pass the size and signature filters against `probe`."""
        size = block.sizes[probe]
        sizes = block.sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, sizes) >= self.min_percent * np.maximum(size, sizes)
        ]
        threshold = self.min_percent / 100
        min_matches = self.hashes * threshold - AGREEMENT_SLACK * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )
        matches = block.signatures[candidates] == block.signatures[probe]
        return candidates[
            matches.view(np.uint8).sum(axis=1, dtype=np.uint32) >= min_matches
        ]

    def plausible(self, block: "Block") -> np.ndarray:
        """Return the indices of rows whose signatures allow a match in another component."""
        has_candidate = np.zeros(len(block.sizes), bool)
        for probe, candidates in block.comparisons():
            candidates = self.may_link(
                probe,
                (
                    candidates[~has_candidate[candidates]]
                    if has_candidate[probe]
                    else candidates
                ),
                block,
            )
            has_candidate[candidates] = True
            has_candidate[probe] |= len(candidates) > 0
        return np.flatnonzero(has_candidate)

    def links(self, block: "Block", sets: Ragged) -> Iterator[tuple[int, int]]:
        """Merge components in place by exact Jaccard similarity, yielding one row pair per merge."""
        shingles, codes = distinct(sets.values)
        sets = Ragged(codes, sets.offsets)
        in_probe = np.zeros(len(shingles), bool)
        for probe, candidates in block.comparisons():
            candidates = self.may_link(probe, candidates, block)
            candidate_sets = sets.take(candidates)
            in_probe[sets[probe]] = True
            intersection = candidate_sets.sums(
                in_probe[candidate_sets.values], np.int64
            )
            in_probe[sets[probe]] = False
            union = block.sizes[probe] + block.sizes[candidates] - intersection
            matches = candidates[100 * intersection >= self.min_percent * union]
            matched_components, first_idx = np.unique(
                block.components[matches], return_index=True
            )
            block.components[np.isin(block.components, matched_components)] = (
                block.components[probe]
            )
            yield from ((probe, target) for target in matches[first_idx])


@dataclass(frozen=True)
class Block:
    """Documents compared within a single task. Each probe is compared with each target."""

    components: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray
    probes: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        return cls(
            table["component"].to_numpy().copy(),
            table["n_shingles"].to_numpy(),
            Ragged.of_bytes(table["signature"]).values.reshape(len(table), -1),
            np.flatnonzero(table["is_probe"].to_numpy()),
            np.flatnonzero(table["is_target"].to_numpy()),
        )

    def comparisons(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with the targets outside its component, reflecting earlier merges."""
        for probe in self.probes:
            candidates = self.targets[
                self.components[self.targets] != self.components[probe]
            ]
            if len(candidates):
                yield probe, candidates
