"""Exact corpus-wide counts of 64-bit keys extracted from text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from simrec.llm.scratch import materialize
from simrec.llm.text_arrays import Ragged, run_start_mask, mix64, slice_batches
from simrec.settings import get_task_count

# A task flushes its partial counts once it has buffered this many keys.
MAX_BUFFERED_KEYS = 2**21
# Use one merge group per this many bytes of input text, to bound the group size.
TEXT_BYTES_PER_GROUP = 4 * 2**20


def count_keys(docs: DataFrame, key_fn: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Return a materialized table with the `count` of each `key` across all texts.

    Counts are pre-aggregated map-side, so a frequent key is shuffled once per task. The partial
    counts are shuffled as packed arrays rather than as individual rows.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_groups = max(
        text_bytes // TEXT_BYTES_PER_GROUP, 4 * get_task_count(docs.sparkSession)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _iter_partial_counts(
            key_fn(batch["text"]) for batch in slice_batches(batches)
        ):
            group_ids = (mix64(keys) % np.uint64(num_groups)).astype(
                np.min_scalar_type(num_groups)
            )
            order = np.argsort(group_ids, kind="stable")
            starts = np.flatnonzero(run_start_mask(group_ids[order]))
            offsets = np.append(starts, len(keys))
            yield pa.record_batch(
                {
                    "group": group_ids[order[starts]].astype(np.int64),
                    "keys": Ragged(keys[order], offsets).as_binaries(),
                    "counts": Ragged(counts[order], offsets).as_binaries(),
                }
            )

    def merge_counts(table: pa.Table) -> pa.Table:
        arrays = (
            Ragged.of_bytes(table[name]).values.view(np.int64)
            for name in ("keys", "counts")
        )
        return pa.table(list(_sum_counts_by_key(*arrays)), names=["key", "count"])

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "group BIGINT, keys BINARY, counts BINARY"
    )
    return materialize(
        partial_counts.groupBy("group").applyInArrow(
            merge_counts, "key BIGINT, count BIGINT"
        )
    )


def _iter_partial_counts(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    for chunk in chunks:
        new_keys, new_counts = np.unique(chunk, return_counts=True)
        keys, counts = _sum_counts_by_key(
            np.append(keys, new_keys), np.append(counts, new_counts)
        )
        if len(keys) >= MAX_BUFFERED_KEYS:
            yield keys, counts
            keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield keys, counts


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts for each distinct key. A stable sort merges presorted runs quickly."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
