"""NumPy kernels that process one slice of a row block; see `simrec.operators.blocks`.

Each kernel receives the block's cells (sparse matrix entries) and the cells of its candidate
neighbours in the same columns.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from simrec.functions.kernels import as_arrays, as_matrix, iter_run_slices
from simrec.functions.measures import TICKS_PER_UNIT

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOKUP_BATCH_SIZE = 65_536
PAIR_BATCH_SIZE = 2**21

_INT, _FLOAT = pa.int64(), pa.float64()
VOTES_SCHEMA = pa.schema(
    {
        "row": _INT,
        "col": _INT,
        "partner": _INT,
        "similarity": _FLOAT,
        "deviation": _FLOAT,
    }
)
PARTNERS_SCHEMA = pa.schema({"row_1": _INT, "row_2": _INT, "similarity": _FLOAT})
SIMILARITY_BINS_SCHEMA = pa.schema({"tenth": pa.int32(), "pairs": _INT, "caught": _INT})


def top_k_correlated_raters(
    block: pa.Table, candidates: pa.Table, limit: int
) -> pa.Table:
    """Return the `limit` most correlated raters for each request (a block cell with null stars).

    If the block has only one slice, all candidates are present, so their votes are pre-aggregated
    into a single weighted mean per request.
    """
    if not len(block) or not len(candidates):
        return VOTES_SCHEMA.empty_table()
    index = _RatingIndex(candidates)
    record, business, stars = _explode_ratings(block, "cells")
    user, col = block["row"].to_numpy()[record], _lookup_indices(business, index.cols)
    order = np.lexsort((col, user))
    user, business, col, stars = (
        x[order[col[order] >= 0]] for x in (user, business, col, stars)
    )
    batches = list(index.votes(user, col, stars, limit))
    if not batches:
        return VOTES_SCHEMA.empty_table()
    request, cell, similarity = map(np.concatenate, zip(*batches))
    neighbour, deviation = index.codes[index.rater[cell]], index.deviation[cell]
    if block["slices"][0].as_py() == 1:
        total, weight = (
            np.bincount(request, x) for x in (similarity * deviation, abs(similarity))
        )
        request = np.flatnonzero(weight)
        neighbour, similarity = np.zeros_like(request), np.ones(len(request))
        deviation = total[request] / weight[request]
    votes = [user[request], business[request], neighbour, similarity, deviation]
    return pa.table(votes, schema=VOTES_SCHEMA)


class _RatingIndex:
    """In-memory index of a slice's ratings.

    Built from one record per regular column and one per user. A user's record lists their ratings
    of hot columns in `chains`. Hot columns are looked up per pair and never scanned.

    Raters are indexed in id order, and cells are sorted by column and rater. A pair key is the
    requesting user's `offset` plus the rater's index.
    """

    def __init__(self, records: pa.Table):
        is_column = records["col"].is_valid().to_numpy()
        columns = records.filter(is_column)
        users = records.filter(~is_column).sort_by("code")
        self._rows, self.codes, means = as_arrays(users, "row", "code", "mean_stars")
        self._first_chain = len(columns)
        self._width = len(users)
        col, row, stars = _explode_ratings(columns, "cells")
        hot_rater, hot_col, hot_stars = _explode_ratings(users, "chains")
        hot_col_ids, hot_col = np.unique(hot_col, return_inverse=True)
        self.cols = np.append(columns["col"].to_numpy(), hot_col_ids)

        col = np.append(col, hot_col + self._first_chain)
        rater = np.append(_lookup_indices(row, self._rows), hot_rater)
        stars = np.append(stars, hot_stars)
        order = (col * self._width + rater).argsort()
        self._col = col[order]
        self.rater = rater[order]
        self._stars = stars[order]
        self.deviation = self._stars - means[self.rater]
        self._start = self._col.searchsorted(np.arange(len(self.cols) + 1))

        hot_cells = np.arange(len(row), len(col))
        self._held = hot_cells[self.rater[hot_cells].argsort()]
        self._held_start = hot_rater.searchsorted(np.arange(self._width + 1))
        self._place = _cumcount(*as_arrays(users, "digest_a", "digest_b"))[self.rater]
        sort_keys = self._col[hot_cells] * self._width + self._place[hot_cells]
        self._queue = hot_cells[sort_keys.argsort()]
        self._turns = np.sort(sort_keys)
        self._seat = np.full(max(PAIR_BATCH_SIZE, self._width), -1, np.int32)

    def votes(
        self, user: np.ndarray, col: np.ndarray, stars: np.ndarray, limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (request, cell, similarity) for cells sorted by user and column."""
        own_rater = _lookup_indices(user, self._rows)
        user_idx = np.unique(user, return_inverse=True)[1]
        start, stop = self._front(col, limit)
        costs = np.where(
            col < self._first_chain, np.diff(self._start)[col], stop - start
        )
        max_users = len(self._seat) // self._width
        batch = (
            np.bincount(user_idx, costs).cumsum()[user_idx] // LOOKUP_BATCH_SIZE
            + user_idx // max_users
        )
        offset = user_idx % max_users * self._width
        for part in iter_run_slices(batch):
            request, *vote = self._best(
                offset[part], own_rater[part], col[part], stars[part], limit
            )
            yield request + part.start, *vote

    def _best(
        self,
        offset: np.ndarray,
        own_rater: np.ndarray,
        col: np.ndarray,
        stars: np.ndarray,
        limit: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kind = np.isnan(stars) + 2 * (col >= self._first_chain)
        rated, requested, rated_hot, requested_hot = (
            np.flatnonzero(kind == n) for n in range(4)
        )
        bounds = self._start[col], self._start[col + 1]
        left, right = _expand_ranges(rated, *bounds)
        corated = offset[left] + self.rater[right]
        hot_pairs = corated[np.isin(offset, offset[requested_hot], kind="sort")[left]]
        candidates = _expand_ranges(requested, *bounds), self._fans(
            requested_hot, offset, col, hot_pairs, limit
        )
        request, cell = map(np.concatenate, zip(*candidates))
        pairs = offset[request] + self.rater[cell]

        slot, group = self._seats(pairs, corated)
        is_other_user = self.rater[cell] != own_rater[request]
        matched = np.flatnonzero(group >= 0)
        distinct = np.flatnonzero(slot == np.arange(len(slot)))
        pair_idx, left_hot, right_hot = self._shared_chains(
            rated_hot, offset, col, pairs[distinct]
        )
        group_ids, correlations = correlate_by_group(
            np.append(group[matched], distinct[pair_idx]),
            stars[np.append(left[matched], left_hot)],
            self._stars[np.append(right[matched], right_hot)],
        )
        similarity = np.full(len(slot), np.nan)
        similarity[group_ids] = correlations
        similarity = similarity[slot]
        votes = np.flatnonzero(is_other_user & ~np.isnan(similarity))
        votes = votes[_top_k_per_run(request[votes], similarity[votes], limit)]
        return request[votes], cell[votes], similarity[votes]

    def _fans(
        self,
        requested: np.ndarray,
        offset: np.ndarray,
        col: np.ndarray,
        corated: np.ndarray,
        limit: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (request, cell) indices for requests on hot columns.

        Candidates are the raters in the `corated` pairs, plus the first remaining raters of each
        rating pattern.
        """
        corated = corated[self._seats(corated)[0] == np.arange(len(corated))]
        _, request, cell = self._shared_chains(requested, offset, col, corated)
        rank = self._place[cell]
        max_rank = np.full(len(col), 2 * limit)
        while True:
            past_cutoff = rank > max_rank[request]
            needed = limit + np.bincount(request[~past_cutoff], minlength=len(col))
            if (needed <= max_rank).all():
                break
            max_rank = np.where(needed > max_rank, 2 * needed, max_rank)
        queue_request, queue_idx = _expand_ranges(
            requested, *self._front(col, max_rank)
        )
        request = np.append(queue_request, request[past_cutoff])
        cell = np.append(self._queue[queue_idx], cell[past_cutoff])
        return np.divmod(np.sort(request * len(self.rater) + cell), len(self.rater))

    def _front(
        self, col: np.ndarray, max_rank: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (start, stop) offsets in `_queue` of each hot column, up to `max_rank`."""
        first = col * self._width
        count = np.minimum(max_rank + 1, self._width)
        return self._turns.searchsorted(first), self._turns.searchsorted(first + count)

    def _shared_chains(
        self,
        block_idx: np.ndarray,
        offset: np.ndarray,
        col: np.ndarray,
        pairs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match the cells at `block_idx` to each paired rater's cells in the same hot column.

        Returns (index into `pairs`, block cell, rater's cell) for each match.
        """
        rater = pairs % self._width
        bounds = self._held_start[rater], self._held_start[rater + 1]
        pair_idx, hot_idx = _expand_ranges(np.arange(len(pairs)), *bounds)
        cell, n_cols = self._held[hot_idx], len(self.cols)
        idx = _lookup_indices(
            (pairs - rater)[pair_idx] * n_cols + self._col[cell],
            offset[block_idx] * n_cols + col[block_idx],
        )
        matched = np.flatnonzero(idx >= 0)
        return pair_idx[matched], block_idx[idx[matched]], cell[matched]

    def _seats(self, pairs: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
        """Map each key in `pairs` and `others` to a canonical index in `pairs`, or -1 if absent."""
        self._seat[pairs] = np.arange(len(pairs), dtype=np.int32)
        slots = [self._seat[keys] for keys in (pairs, *others)]
        self._seat[pairs] = -1
        return slots


def top_k_by_jaccard(block: pa.Table, cells: pa.Table, limit: int) -> pa.Table:
    """Return each row's top `limit` neighbours by Jaccard similarity, breaking ties by lower id."""
    block, cells, overlaps = _compute_overlaps(block, cells)
    left_row, left_size = as_arrays(block, "row", "size")
    right_row, right_size = as_arrays(cells, "row", "size")
    results = []
    for left, right, common, _ in overlaps:
        similarity = common / (left_size[left] + right_size[right] - common)
        cutoff = np.sort(similarity)[-limit:].min(initial=1)
        top = np.flatnonzero(similarity >= cutoff)
        top = top[np.argsort(-similarity[top], kind="stable")[:limit]]
        results.append(
            (np.full(len(top), left_row[left]), right_row[right[top]], similarity[top])
        )
    return _table(results, PARTNERS_SCHEMA)


def count_pairs_by_similarity_bin(block: pa.Table, cells: pa.Table) -> pa.Table:
    """Count id pairs per Jaccard bin of width 0.1, and how many collide in their LSH `buckets`.

    Pairs that share a hub (a high-degree column) are counted elsewhere using only their hub
    overlap. To avoid double counting, pairs found here are subtracted from that hub-only bin.
    """
    block, cells, overlaps = _compute_overlaps(block, cells)
    left_row, left_size, left_copies = as_arrays(block, "row", "size", "copies")
    right_row, right_size, right_copies = as_arrays(cells, "row", "size", "copies")
    left_buckets = as_matrix(block, "buckets")
    right_buckets = as_matrix(cells, "buckets")
    pairs, collisions = np.zeros((2, 11), dtype=np.int64)
    for left, right, common, common_hubs in overlaps:
        is_ordered = right_row[right] > left_row[left]
        right = right[is_ordered]
        common = common[is_ordered]
        common_hubs = common_hubs[is_ordered]
        weight = left_copies[left] * right_copies[right]
        shares_bucket = (right_buckets[right] == left_buckets[left]).any(axis=1)
        for overlap, count in (
            (common, weight),
            (common_hubs, -weight * (common_hubs > 0)),
        ):
            bin_idx = 10 * overlap // (left_size[left] + right_size[right] - overlap)
            np.add.at(pairs, bin_idx, count)
            np.add.at(collisions, bin_idx, count * shares_bucket)
    return pa.table(
        [np.arange(11, dtype=np.int32), pairs, collisions],
        schema=SIMILARITY_BINS_SCHEMA,
    )


def count_pairs_between_classes(block: pa.Table, cells: pa.Table) -> pa.Table:
    """Count id pairs between row classes per Jaccard bin, weighted by the class's signs."""
    block, cells, overlaps = _compute_overlaps(block, cells)
    left_row, left_size, left_copies, *signs = as_arrays(
        block, "row", "size", "copies", "pair_sign", "catch_sign"
    )
    right_row, right_size, right_copies = as_arrays(cells, "row", "size", "copies")
    histograms = np.zeros((2, 11), dtype=np.int64)
    for left, right, common, _ in overlaps:
        weight = (
            left_copies[left]
            * right_copies[right]
            * (right_row[right] > left_row[left])
        )
        bin_idx = 10 * common // (left_size[left] + right_size[right] - common)
        for histogram, sign in zip(histograms, signs):
            np.add.at(histogram, bin_idx, sign[left] * weight)
    return pa.table(
        [np.arange(11, dtype=np.int32), *histograms], schema=SIMILARITY_BINS_SCHEMA
    )


def propagate_row_attributes(
    block: pa.Table, cells: pa.Table, names: list[str]
) -> list[pa.Table]:
    """Copy the columns in `names` from each row's attribute record (null `col`) to its cells."""
    is_cell = cells["col"].is_valid().to_numpy()
    attributes = cells.filter(~is_cell).sort_by("row")
    enriched = []
    for table in (block, cells.drop_columns(names).filter(is_cell)):
        indices = attributes["row"].to_numpy().searchsorted(table["row"].to_numpy())
        for name in names:
            table = table.append_column(name, attributes[name].take(indices))
        enriched.append(table)
    return enriched


def measure_batch(pairs: pa.Table, rows: pa.Table) -> pa.Table:
    """Add each pair's overlap count `common` and, if `rows` has values, its `correlation`.

    `rows` has one record per `row`, with a list in `col`. Pairs with no overlap are dropped.
    """
    rows = rows.sort_by("row")
    lengths = rows["col"].combine_chunks().value_lengths().to_numpy()
    stop = lengths.cumsum()
    cols, col = np.unique(_flatten_column(rows, "col"), return_inverse=True)
    keys = np.repeat(np.arange(len(rows)), lengths) * len(cols) + col
    order = keys.argsort()
    keys, col = keys[order], col[order]
    value = (
        _flatten_column(rows, "value")[order] if "value" in rows.column_names else None
    )
    first, second = map(
        rows["row"].to_numpy().searchsorted, as_arrays(pairs, "row_1", "row_2")
    )
    common = np.zeros(len(pairs), np.int64)
    correlation = np.zeros(len(pairs))
    for batch in _split_run_indices(lengths[first].cumsum() // LOOKUP_BATCH_SIZE):
        pair, left = _expand_ranges(batch, (stop - lengths)[first], stop[first])
        lookup_keys = second[pair] * len(cols) + col[left]
        right = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
        hits = np.flatnonzero(keys[right] == lookup_keys)
        common += np.bincount(pair[hits], minlength=len(pairs))
        if value is not None and len(hits):
            pair_idx, coeffs = correlate_by_group(
                pair[hits], value[left[hits]], value[right[hits]]
            )
            correlation[pair_idx] = coeffs.clip(-1, 1)
    result = pairs.drop_columns("batch").append_column("common", pa.array(common))
    if value is not None:
        result = result.append_column("correlation", pa.array(correlation))
    return result.filter(common > 0)


def correlate_by_group(
    groups: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct group ids and their Pearson correlations (0 if undefined)."""
    count = np.bincount(groups)
    group_ids = np.flatnonzero(count)
    slot = np.empty(len(count), dtype=np.intp)
    slot[group_ids] = np.arange(len(group_ids))
    group = slot[groups]
    count = count[group_ids]
    sample = np.empty_like(group_ids)
    sample[group] = np.arange(len(group))
    # Shift each group by one of its own values so a constant series becomes exactly zero.
    x, y = x - x[sample][group], y - y[sample][group]
    sum_x, sum_y, xx, yy, xy = (
        np.bincount(group, term) for term in (x, y, x * x, y * y, x * y)
    )
    denominator = np.sqrt((count * xx - sum_x * sum_x) * (count * yy - sum_y * sum_y))
    correlation = (count * xy - sum_x * sum_y) / np.where(
        denominator > 0, denominator, np.inf
    )
    return group_ids, np.where(_to_ticks(correlation) == 0, 0.0, correlation)


def _align_by_column(
    block: pa.Table, cells: pa.Table
) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    """Sort both tables and find the (start, stop) range in `cells` of each block cell's column."""
    block = block.sort_by("row")
    cells = cells.sort_by([("col", "ascending"), ("row", "ascending")])
    block_cols = block["col"].to_numpy()
    cols = cells["col"].to_numpy()
    return (
        block,
        cells,
        cols.searchsorted(block_cols),
        cols.searchsorted(block_cols, "right"),
    )


def _compute_overlaps(
    block: pa.Table, cells: pa.Table
) -> tuple[pa.Table, pa.Table, Iterator[tuple]]:
    """Return the sorted block, the sorted `is_walked` cells and an iterator of per-row overlaps.

    Each overlap contains the index of one of the row's cells, one cell index per neighbour in id
    order, the shared column counts and the shared hub counts. Cells where `is_walked` is false
    list each neighbour's hubs and are used only for lookups.
    """
    is_scanned = cells["is_walked"].to_numpy()
    hub_row, hub_col = as_arrays(cells.filter(~is_scanned).sort_by("row"), "row", "col")
    block, cells, start, stop = _align_by_column(block, cells.filter(is_scanned))
    (row, col), (right_row, is_hub) = as_arrays(block, "row", "col"), as_arrays(
        cells, "row", "is_hub"
    )
    row_ids, first_cell, row_idx = np.unique(
        right_row, return_index=True, return_inverse=True
    )
    hub_start = hub_row.searchsorted(row_ids)
    hub_stop = hub_row.searchsorted(row_ids, "right")

    def compute_row_overlaps(rows: np.ndarray) -> tuple:
        hits = _expand_ranges(rows, start, stop)[1]
        neighbours = np.flatnonzero(np.bincount(row_idx[hits]))
        neighbours = neighbours[row_ids[neighbours] != row[rows[0]]]
        common_non_hubs = np.bincount(
            row_idx[hits[~is_hub[hits]]], minlength=len(row_ids)
        )[neighbours]
        hub_neighbour, hub_idx = _expand_ranges(neighbours, hub_start, hub_stop)
        hub_matches = neighbours.searchsorted(
            hub_neighbour[np.isin(hub_col[hub_idx], col[rows])]
        )
        common_hubs = np.bincount(hub_matches, minlength=len(neighbours))
        return (
            rows[0],
            first_cell[neighbours],
            common_non_hubs + common_hubs,
            common_hubs,
        )

    return (
        block,
        cells,
        map(compute_row_overlaps, _split_run_indices(row) if len(row_ids) else []),
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _explode_ratings(
    table: pa.Table, name: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Explode lists of (key, stars) into record index, key and stars arrays, with NaN for null."""
    lists = table[name].combine_chunks()
    key, stars = (
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )
    record = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return record, key, stars.astype(float)


def _lookup_indices(values: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Return the index of each value in `distinct`, or -1 if absent."""
    return (
        pc.index_in(values, pa.array(distinct)).fill_null(-1).to_numpy().astype(np.intp)
    )


def _cumcount(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among the elements with the same keys."""
    order = np.lexsort(keys)
    positions = np.arange(len(keys[0]))
    is_first = np.append(True, np.diff(np.stack(keys)[:, order]).any(axis=0))
    ranks = np.empty_like(positions)
    ranks[order] = positions - np.maximum.accumulate(positions * is_first)
    return ranks


def _top_k_per_run(runs: np.ndarray, similarity: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of the top `limit` similarities per run, breaking ties by lower index."""
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    sizes = np.diff(starts, append=len(runs))
    start = np.repeat(starts, sizes)
    size = np.repeat(sizes, sizes)
    offset = np.arange(len(runs)) - start
    distance = 2**31 - _to_ticks(similarity).astype(np.int64)
    # Distances are below 2**32, so runs have disjoint key ranges and one sort orders them all.
    keys = np.sort((start << 32) + distance * size + offset) - (start << 32)
    top = np.flatnonzero(offset < limit)
    return start[top] + keys[top] % size[top]


def _split_run_indices(values: np.ndarray) -> list[np.ndarray]:
    """Return an array of indices for each run of equal values."""
    return np.split(np.arange(len(values)), np.unique(values, return_index=True)[1])[1:]


def _expand_ranges(
    rows: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every (row, position) with start[row] <= position < stop[row], as two arrays."""
    lengths = stop[rows] - start[rows]
    positions = np.repeat(stop[rows] - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )
    return np.repeat(rows, lengths), positions


def _to_ticks(values: np.ndarray) -> np.ndarray:
    return np.floor(values * TICKS_PER_UNIT + 0.5)


def _table(batches: list[tuple[np.ndarray, ...]], schema: pa.Schema) -> pa.Table:
    if not batches:
        return schema.empty_table()
    return pa.table([np.concatenate(column) for column in zip(*batches)], schema=schema)
