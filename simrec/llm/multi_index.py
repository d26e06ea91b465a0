"""Learned binary codes and a multi-index hash table for a single bounded shard of vectors.

The codes use iterative quantization (Gong and Lazebnik, 2011), and the index follows Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).

Each code is split into m substrings, each with its own hash table. If two codes differ in fewer
than m * (r + 1) bits, then by the pigeonhole principle some substring differs in at most r. Probing
every table with up to r flipped bits therefore finds every code within that radius.
"""

from dataclasses import dataclass

import numpy as np

from simrec.llm.text_arrays import Ragged, run_start_mask

NUM_SUBSTRINGS = 12
SUBSTRING_BITS = 12
CODE_BITS = NUM_SUBSTRINGS * SUBSTRING_BITS
ROTATION_STEPS = 15
# Batch sizes for probing queries and scoring candidates.
QUERY_BATCH_SIZE = 16
SCORE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Quantizer:
    """A mean vector and a rotation learned to minimize sign quantization error."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> "Quantizer":
        """Fit the quantizer by alternately optimizing the binary codes and the rotation."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        correlation = np.random.default_rng(seed).normal(size=(len(centre), CODE_BITS))
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(correlation, full_matrices=False)
            rotation = u @ vt
            # The last term preserves the rotation in directions the sample does not span.
            correlation = centred.T @ np.sign(centred @ rotation) + 1e-9 * rotation
        return cls(centre, rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bit-packed substrings."""
        bits = (vectors @ self.rotation > 0).reshape(-1, NUM_SUBSTRINGS, SUBSTRING_BITS)
        return (bits << np.arange(SUBSTRING_BITS, dtype=np.uint16)).sum(
            axis=2, dtype=np.uint16
        )


@dataclass(frozen=True)
class Hits:
    """Search results as parallel arrays of query index, row index and score."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, parts: list["Hits"]) -> "Hits":
        empty = cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return cls(
            *map(
                np.concatenate, zip(*(vars(part).values() for part in [empty, *parts]))
            )
        )

    def best(self, k: int) -> tuple["Hits", np.ndarray]:
        """Return the top `k` hits per query and their 0-based ranks. Ties go to the earlier row."""
        order = np.lexsort((self.row, -self.score, self.query))
        positions = np.arange(len(order))
        rank = positions - np.maximum.accumulate(
            positions * run_start_mask(self.query[order])
        )
        return (
            Hits(*(values[order[rank < k]] for values in vars(self).values())),
            rank[rank < k],
        )


class MultiIndex:
    """Per-substring hash tables over a set of vectors. `ids` must be in ascending order."""

    def __init__(self, quantizer: Quantizer, ids: np.ndarray, vectors: np.ndarray):
        self._quantizer = quantizer
        self._ids = ids
        self._vectors = vectors
        # Centring shifts all of a query's scores by the same constant, so the ranking is unchanged.
        centred = vectors - quantizer.centre
        self._longest = np.linalg.norm(centred, axis=1).max(initial=0)
        self.codes = quantizer.codes(centred)
        self._tables = [
            Ragged.of_lengths(
                np.argsort(values, kind="stable"),
                np.bincount(values, minlength=2**SUBSTRING_BITS),
            )
            for values in self.codes.T
        ]

    def probe(self, codes: np.ndarray, num_flips: int) -> np.ndarray:
        """Return a mask of (code, row) pairs where any substring differs in exactly `num_flips` bits."""
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(2**SUBSTRING_BITS)) == num_flips
        )
        is_match = np.zeros((len(codes), len(self._ids)), bool)
        starts = np.arange(len(codes)) * len(self._ids)
        for table, values in zip(self._tables, codes.T):
            rows = table.take((values[:, None] ^ masks).ravel())
            matches_per_code = np.diff(rows.offsets[:: len(masks)])
            is_match.ravel()[np.repeat(starts, matches_per_code) + rows.values] = True
        return is_match

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, margin: float
    ) -> Hits:
        """Return each query's top `k` rows by inner product within its Hamming radius.

        The radius is derived from the current k-th best score: a higher-scoring row must lie within
        a known angle, which gives the expected fraction of differing bits. `margin` is the number
        of standard deviations added to that estimate. An infinite margin makes the search exact.
        """
        results = []
        for start in range(0, len(ids), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            hits = self._search_batch(ids[batch], queries[batch], k, margin)
            results.append(Hits(hits.query + start, hits.row, hits.score))
        return Hits.joined(results)

    def scan(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Hits:
        """Return the exact top `k` hits per query by brute force, as ground truth for `search`."""
        results = []
        for query_idx, (query_id, query) in enumerate(zip(ids, queries)):
            rows = np.flatnonzero(self._ids != query_id)
            approx_scores = (self._vectors @ query)[rows]
            if len(rows) > k:
                rows = rows[
                    approx_scores
                    >= np.partition(approx_scores, -k)[-k]
                    - 1e-9 * np.abs(approx_scores).max()
                ]
            results.append(
                self._scored(queries, np.full(len(rows), query_idx), rows).best(k)[0]
            )
        return Hits.joined(results)

    def _search_batch(
        self, ids: np.ndarray, queries: np.ndarray, k: int, margin: float
    ) -> Hits:
        codes = self._quantizer.codes(queries)
        seen = ids[:, None] == self._ids
        top_hits = Hits.joined([])
        kth_scores = np.full(len(ids), -np.inf)
        radius = np.full(len(ids), CODE_BITS)
        active = np.arange(len(ids))
        for num_flips in range(SUBSTRING_BITS + 1):
            is_match = self.probe(codes[active], num_flips)
            query_idx, row_idx = np.nonzero(is_match & ~seen[active])
            seen[active] |= is_match
            query_idx = active[query_idx]
            word_pairs = zip(codes.view(np.uint64).T, self.codes.view(np.uint64).T)
            distance = sum(
                np.bitwise_count(query_bits[query_idx] ^ row_bits[row_idx])
                for query_bits, row_bits in word_pairs
            )
            in_radius = distance <= radius[query_idx]
            hits = self._scored(queries, query_idx[in_radius], row_idx[in_radius])
            is_candidate = hits.score >= kth_scores[hits.query]
            hits = Hits(
                hits.query[is_candidate],
                hits.row[is_candidate],
                hits.score[is_candidate],
            )
            top_hits, rank = Hits.joined([top_hits, hits]).best(k)
            kth_scores[top_hits.query[rank == k - 1]] = top_hits.score[rank == k - 1]
            radius = self._radius(queries, kth_scores, margin)
            active = np.flatnonzero(radius >= NUM_SUBSTRINGS * (num_flips + 1))
            if not len(active):
                break
        return top_hits

    def _radius(
        self, queries: np.ndarray, kth_scores: np.ndarray, margin: float
    ) -> np.ndarray:
        score_bound = np.linalg.norm(queries, axis=1) * self._longest
        cosine = np.full(len(queries), -1.0)
        np.divide(
            kth_scores - queries @ self._quantizer.centre,
            score_bound,
            cosine,
            where=score_bound > 0,
        )
        flip_prob = np.arccos(cosine.clip(-1, 1)) / np.pi
        return CODE_BITS * flip_prob + margin * np.sqrt(
            1 + CODE_BITS * flip_prob * (1 - flip_prob)
        )

    def _scored(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> Hits:
        """Compute inner products row by row so that identical vectors get identical scores."""
        scores = np.empty(len(row_idx))
        for start in range(0, len(row_idx), SCORE_BATCH_SIZE):
            batch = slice(start, start + SCORE_BATCH_SIZE)
            scores[batch] = (
                queries[query_idx[batch]] * self._vectors[row_idx[batch]]
            ).sum(axis=1)
        return Hits(query_idx, row_idx, scores)
