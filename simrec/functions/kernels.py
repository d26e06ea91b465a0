"""NumPy kernels, each of which processes one bounded-size group prepared by Spark."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Round scores to remove position-dependent floating-point noise in matrix products.
SCORE_DECIMALS = 12
# Vectors scored against all centroids per batch. Bounds the size of the score matrix.
VECTOR_BATCH_SIZE = 500
# Maximum number of items scored against a batch of vectors at once.
ITEM_BATCH_SIZE = 2_048
# Principal axes used for the distance to a bounding box; the remaining axes contribute little.
BOUNDING_AXES = 12


def top_k_items(probes: pa.Table, items: pa.Table, limit: int) -> pa.Table:
    """Return each query's top `limit` items by inner product within its probed cells.

    Each row of `probes` is either a query with its vector and `cells`, or a `banned` item to
    exclude for a query. Scores below a query's `floor` are dropped. Ties go to the lower item id.
    """
    is_exclusion = probes["banned"].is_valid().to_numpy()
    queries = probes.filter(~is_exclusion).sort_by("query")
    items = items.sort_by([("cell", "ascending"), ("item", "ascending")])
    query, min_score = as_arrays(queries, "query", "floor")
    item, cell = as_arrays(items, "item", "cell")
    top_ids = np.zeros((len(query), limit), np.int64)
    top_scores = np.full((len(query), limit), -np.inf)
    query_vectors = as_matrix(queries, "vector")
    item_vectors = as_matrix(items, "vector")
    cells = queries["cells"].combine_chunks()
    probe_query, probe_cell = (
        cells.value_parent_indices().to_numpy(),
        cells.flatten().to_numpy(),
    )
    order = probe_cell.argsort(kind="stable")
    probe_query, probe_cell = probe_query[order], probe_cell[order]
    exclusions = probes.select(["query", "banned"]).filter(is_exclusion)
    exclusion_query, exclusion_item = _locate_exclusions(exclusions, query, item)

    for run in iter_run_slices(cell, ITEM_BATCH_SIZE):
        vectors = item_vectors[run].astype(np.float64)
        in_run = slice(*exclusion_item.searchsorted([run.start, run.stop]))
        probe_range = slice(
            *(
                probe_cell.searchsorted(cell[run.start], side)
                for side in ("left", "right")
            )
        )
        for batch in filter(len, _parts(probe_query[probe_range])):
            scores = query_vectors[batch].astype(np.float64) @ vectors.T
            slot = batch.searchsorted(exclusion_query[in_run]).clip(max=len(batch) - 1)
            in_batch = batch[slot] == exclusion_query[in_run]
            scores[slot[in_batch], exclusion_item[in_run][in_batch] - run.start] = (
                -np.inf
            )
            cutoff = np.maximum(min_score[batch], top_scores[batch, -1])
            qualifies = scores.max(axis=1).round(SCORE_DECIMALS) >= cutoff
            batch, (indices, values) = batch[qualifies], _top_k_scores(
                scores[qualifies], limit
            )
            values = np.hstack([top_scores[batch], values])
            ids = np.hstack([top_ids[batch], item[run][indices]])
            selected = np.lexsort((ids, -values))[:, :limit]
            top_scores[batch], top_ids[batch] = (
                np.take_along_axis(x, selected, 1) for x in (values, ids)
            )
    selected = np.isfinite(top_scores) & (top_scores >= min_score[:, None])
    query_idx = np.nonzero(selected)[0]
    return pa.table(
        {
            "query": query[query_idx],
            "item": top_ids[selected],
            "score": top_scores[selected],
        }
    )


def _locate_exclusions(
    exclusions: pa.Table, query: np.ndarray, item: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map exclusions to indices into the sorted `query` and into `item`, ordered by item index."""
    query_ids, item_ids = as_arrays(exclusions, "query", "banned")
    is_present = np.isin(query_ids, query) & np.isin(item_ids, item)
    item_order = item.argsort()
    item_idx = item_order[item[item_order].searchsorted(item_ids[is_present])]
    order = item_idx.argsort()
    return query.searchsorted(query_ids[is_present])[order], item_idx[order]


def _top_k_scores(scores: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top rounded scores; lower indices win ties."""
    scores, row_idx = scores.round(SCORE_DECIMALS), np.arange(len(scores))
    indices = np.empty((min(limit, scores.shape[1]), len(scores)), dtype=np.intp)
    values = np.empty(indices.shape)
    for col_idx, value in zip(indices, values):
        col_idx[:] = scores.argmax(axis=1)
        value[:] = scores[row_idx, col_idx]
        scores[row_idx, col_idx] = -np.inf
    return indices.T, values.T


def partition_cells(centroids: np.ndarray, sizes: np.ndarray, limit: int) -> np.ndarray:
    """Assign cells to regions by repeatedly bisecting them along the highest-variance axis.

    Splitting stops when a region has at most `limit` items or only one cell.
    """
    regions = np.zeros(len(centroids), np.int64)
    pending = [np.arange(len(centroids))]
    while pending:
        cells = pending.pop()
        if len(cells) < 2 or sizes[cells].sum() <= limit:
            regions[cells] = cells[:1]
        else:
            coordinates = centroids[cells, centroids[cells].var(axis=0).argmax()]
            pending += np.array_split(cells[coordinates.argsort(kind="stable")], 2)
    return regions


def contract_edges(edges: pa.Table) -> pa.Table:
    """Rewrite (high, low) edges to link each node to the minimum of its connected component."""
    nodes, ends = np.unique(
        np.stack(as_arrays(edges, "high", "low")), return_inverse=True
    )
    ends = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[ends[0]] != root[ends[1]]).any():
        np.minimum.at(root, root[ends].max(axis=0), root[ends].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes[root] != nodes
    return pa.table({"high": nodes[is_non_root], "low": nodes[root][is_non_root]})


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    offsets = (centroids * centroids).sum(axis=1) / 2
    return np.concatenate(
        [(batch @ centroids.T - offsets).argmax(axis=1) for batch in _parts(vectors)]
    )


def select_probe_cells(
    vectors: np.ndarray, centroids: np.ndarray, sizes: np.ndarray, min_items: int
) -> list[np.ndarray]:
    """Select each vector's top cells by centroid score until they cover `min_items` items."""
    selected = []
    for batch in _parts(vectors):
        neg_scores = -(batch @ centroids.T)
        top = np.argpartition(neg_scores, min(min_items, len(centroids)) - 1, axis=1)[
            :, :min_items
        ]
        top = np.take_along_axis(
            top, np.take_along_axis(neg_scores, top, 1).argsort(axis=1), 1
        )
        is_needed = sizes[top].cumsum(axis=1) - sizes[top] < min_items
        selected += [cells[mask] for cells, mask in zip(top, is_needed)]
    return selected


def find_candidate_cells(
    vectors: np.ndarray,
    min_scores: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    max_norms: np.ndarray,
) -> list[np.ndarray]:
    """Return, for each vector, the cells whose inner product upper bound meets its minimum score.

    Each cell has a bounding box from `low` to `high` and a maximum item norm in `max_norms`.
    One bound is the score of the best corner. The other is derived from the distance to the box,
    and is tighter when all vectors have similar norms.
    """
    candidates = []
    for batch, cutoffs in zip(_parts(vectors), _parts(min_scores)):
        corner_bound = batch.clip(min=0) @ high.T + batch.clip(max=0) @ low.T
        distance_bound = (batch * batch).sum(axis=1)[:, None] + max_norms**2
        for values, lows, highs in zip(batch.T[:BOUNDING_AXES, :, None], low.T, high.T):
            distance_bound -= (values - values.clip(lows, highs)) ** 2
        bounds = np.minimum(corner_bound, distance_bound / 2)
        candidates += map(
            np.flatnonzero, bounds + 1e-9 * (1 + np.abs(bounds)) >= cutoffs[:, None]
        )
    return candidates


def compress_least_squares(equations: np.ndarray) -> np.ndarray:
    """QR-reduce [x | y] to an equivalent least-squares system with at most one row per column."""
    return np.linalg.qr(equations, mode="r")


def solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Return the weights w that minimise |x w - y|^2 + penalty |w|^2 for rows [x | y]."""
    x, y = equations[:, :-1], equations[:, -1]
    return np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ y)


def as_arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def as_matrix(table: pa.Table, name: str) -> np.ndarray:
    """Convert a column of equal-length lists to a 2-D array with one row per list."""
    values = table[name].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), len(values) // max(len(table), 1))


def iter_run_slices(
    values: np.ndarray, max_length: int = sys.maxsize
) -> Iterator[slice]:
    """Yield a slice for each run of equal values, splitting runs longer than `max_length`."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    for start, stop in pairwise(boundaries):
        for offset in range(start, stop, max_length):
            yield slice(offset, min(offset + max_length, stop))


def _parts(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // VECTOR_BATCH_SIZE + 1)
