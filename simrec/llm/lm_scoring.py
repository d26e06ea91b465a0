"""Score documents by how well a context-mixing model of the corpus compresses them.

The `context_mixing` model is trained on every byte of every training text, in three steps:

1. Compute exact event counts over all texts and keep them in a Spark table.
2. Partition the distinct events into shards, each with exact counts for its contexts.
3. Train one mixer per shard online, then average the mixers, weighting each parameter by how much
   training signal it received in each shard.

For scoring, the costs of frequent events are broadcast and rare events are shuffled to their shards.
No step depends on the input partitioning, and the model size grows with the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    log2,
)

from simrec.llm.context_counts import (
    ORDER_MASKS,
    NUM_ORDERS,
    ContextCounts,
    Sharding,
    hash_contexts,
)
from simrec.llm.context_mixing import CostCache, Mixer, encode_byte_events
from simrec.llm.counting import count_keys
from simrec.llm.scratch import materialize
from simrec.llm.text_arrays import (
    Ragged,
    distinct,
    to_lowercase_bytes,
    run_start_mask,
    mix64,
    slice_batches,
)
from simrec.llm.text_scores import with_scores
from simrec.settings import get_task_count

SLICE_BYTES = 2**19
EVENTS_PER_MIXER = 2**19
# A context is hot if its distinct events exceed both this count and this fraction of the total.
CROWD_EVENTS, CROWD_SHARE = 2**10, 2**-14
# A shard with more event lookups than this is replicated across several scoring tasks.
ASKED_PER_TASK = 2**21
# Mixer parameters and costs are summed in fixed point, so sums are exact and order-independent.
FIXED_POINT = 2**20
# Schema for shuffling events as packed arrays. `numbers` holds each event's count or source row ID.
PACKED = "group BIGINT, events BINARY, numbers BINARY"


@dataclass(frozen=True)
class ContextMixingModel:
    """Sharded training `events`, mixer `parameters` and broadcast costs of `frequent` events.

    `layout` broadcasts the `Sharding` and the counts shared by all shards.
    """

    events: DataFrame
    layout: Broadcast
    parameters: np.ndarray
    frequent: Broadcast

    @classmethod
    def fit(
        cls, docs_df: DataFrame, max_broadcast_events: int = 2**21
    ) -> "ContextMixingModel":
        """Train on every text in full, lowercasing ASCII letters and treating null as empty.

        `max_broadcast_events` keeps frequent events out of the shuffle and does not affect results.
        With no training text, every byte costs eight bits.
        """
        sc = docs_df.sparkSession.sparkContext
        counts_df = count_keys(
            docs_df, lambda texts: encode_byte_events(to_lowercase_bytes(texts)).values
        )
        histogram = counts_df.groupBy(floor(log2("count"))).count().collect()
        num_distinct, min_count = 0, 2**62
        for log_count, num_events in sorted(histogram, reverse=True):
            num_distinct += num_events
            min_count = (
                2**log_count if num_distinct <= max_broadcast_events else min_count
            )
        layout = sc.broadcast(_plan_shards(counts_df, num_distinct))

        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for events, counts in map(_keys_and_counts, batches):
                yield _pack_event_groups(
                    layout.value[0].shard_of(events), events, counts
                )

        sharded_df = counts_df.mapInArrow(assign_shards, PACKED)
        parameters = _train_mixers(sharded_df, layout)
        frequent_costs = _precompute_frequent_costs(
            sharded_df, layout, parameters, min_count
        )
        return cls(sharded_df, layout, parameters, sc.broadcast(frequent_costs))

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add `score` (log10 probability of the full text and its end marker) and `bits_per_byte`.

        Null text is treated as empty. Scores depend only on the text, so duplicate rows get the
        same score. Existing columns with the same names are overwritten.
        """
        return with_scores(docs_df, self, keep_text=True)

    def frequent_part(self) -> Column:
        """Return a struct of `text`'s length, frequent-event cost, rare events and their shards."""
        frequent_costs = self.frequent
        layout = self.layout

        def score_chunk(texts: pa.Array) -> pa.StructArray:
            events = encode_byte_events(to_lowercase_bytes(texts))
            costs, miss_idx = frequent_costs.value.look_up(events.values)
            rare_events = Ragged(
                events.values[miss_idx], np.searchsorted(miss_idx, events.offsets)
            )
            shard_ids = Ragged(
                layout.value[0].shard_of(rare_events.values), rare_events.offsets
            )
            fields = {
                "bytes": events.lengths,
                "cost": events.sums(costs, np.int64),
                "others": rare_events.as_binaries(),
                "shards": shard_ids.as_lists(),
            }
            return pa.record_batch(fields).to_struct_array()

        @arrow_udf("bytes BIGINT, cost BIGINT, others BINARY, shards ARRAY<INT>")
        def score_frequent_events(texts: pa.Array) -> pa.Array:
            chunks = slice_batches([pa.record_batch({"text": texts})], size=SLICE_BYTES)
            return pa.concat_arrays([score_chunk(chunk["text"]) for chunk in chunks])

        return score_frequent_events("text")

    def finish(self, partial_df: DataFrame) -> DataFrame:
        """Compute `score` and `bits_per_byte` per `row` by adding rare-event costs to its `part`."""
        rare_costs_df = self._rare_costs(
            partial_df.select("row", "part.others", "part.shards")
        )
        joined_df = partial_df.select("row", "part.bytes", "part.cost").join(
            rare_costs_df, "row", "left"
        )
        bits = expr("cost + coalesce(rare_cost, 0)") / FIXED_POINT
        score = bits * -float(np.log10(2))
        bits_per_byte = bits / col("bytes")
        return joined_df.select(
            "row", score.alias("score"), bits_per_byte.alias("bits_per_byte")
        )

    def _rare_costs(self, rare_df: DataFrame) -> DataFrame:
        layout = self.layout
        parameters = self.parameters
        num_shards = self.layout.value[0].shards
        shard_loads = (
            rare_df.selectExpr("explode(shards) AS group").groupBy("group").count()
        )
        shard_loads = shard_loads.select(
            "group", ceil(col("count") / ASKED_PER_TASK).alias("copies")
        )
        shard_loads = shard_loads.toArrow()
        replica_counts = np.ones(num_shards, np.uint64)
        replica_counts[shard_loads["group"].to_numpy()] = shard_loads[
            "copies"
        ].to_numpy()
        # Pack partial costs by row hash bucket to avoid shuffling one record per (row, shard) pair.
        num_buckets = int(replica_counts.sum())

        def build_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "others"):
                events = Ragged.of_bytes(batch["others"])
                shard_ids = batch["shards"].flatten()
                row_ids = np.repeat(batch["row"].to_numpy(), events.lengths // 8)
                replica = (
                    mix64(row_ids.view(np.uint64))
                    % replica_counts[shard_ids.to_numpy()]
                ).view(np.int64)
                yield _pack_event_groups(
                    shard_ids.to_numpy() + replica * num_shards,
                    events.values.view(np.uint64),
                    row_ids,
                )

        def score_lookups(lookups: pa.Table, shard: pa.Table) -> pa.Table:
            (events, event_idx), (row_ids, row_idx) = map(
                distinct, _unpack_event_groups(lookups)
            )
            costs = _fixed_point_costs(
                Mixer(_table(layout, *_unpack_event_groups(shard)), parameters), events
            )
            totals = np.zeros(len(row_ids), np.int64)
            np.add.at(totals, row_idx, costs[event_idx])
            row_ids = row_ids.view(np.uint64)
            return pa.table(
                _pack_event_groups(
                    mix64(row_ids) % np.uint64(num_buckets), row_ids, totals
                )
            )

        def sum_row_costs(partial_costs: pa.Table) -> pa.Table:
            sums = ContextCounts.summed(*_unpack_event_groups(partial_costs))
            return pa.table({"row": sums.keys.view(np.int64), "rare_cost": sums.counts})

        replicas_df = broadcast(rare_df.sparkSession.createDataFrame(shard_loads))
        replicate_expr = f"explode(sequence(group, group + (copies - 1) * {num_shards}, {num_shards})) AS group"
        training_df = self.events.join(replicas_df, "group").selectExpr(
            replicate_expr, "events", "numbers"
        )
        cogrouped = _shuffle_by_group(
            rare_df.mapInArrow(build_lookups, PACKED)
        ).cogroup(_shuffle_by_group(training_df))
        grouped_costs = _shuffle_by_group(cogrouped.applyInArrow(score_lookups, PACKED))
        return grouped_costs.applyInArrow(sum_row_costs, "row BIGINT, rare_cost BIGINT")


def _keys_and_counts(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["key"].to_numpy().view(np.uint64), rows["count"].to_numpy()


def _pack_event_groups(
    group_ids: np.ndarray, events: np.ndarray, numbers: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(group_ids[order]))
    offsets = np.append(starts, len(events))
    return pa.record_batch(
        {
            "group": group_ids[order[starts]].astype(np.int64),
            "events": Ragged(events[order], offsets).as_binaries(),
            "numbers": Ragged(numbers[order], offsets).as_binaries(),
        }
    )


def _unpack_event_groups(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    events, numbers = (
        Ragged.of_bytes(packed[name]).values for name in ("events", "numbers")
    )
    return events.view(np.uint64), numbers.view(np.int64)


def _shuffle_by_group(packed_df: DataFrame) -> GroupedData:
    return packed_df.repartition(
        get_task_count(packed_df.sparkSession), "group"
    ).groupBy("group")


def _table(layout: Broadcast, events: np.ndarray, counts: np.ndarray) -> ContextCounts:
    sharding, shared_counts = layout.value
    return sharding.table(events, counts, shared_counts)


def _fixed_point_costs(mixer: Mixer, events: np.ndarray) -> np.ndarray:
    return np.round(mixer.cost(events) * FIXED_POINT).astype(np.int64)


def _plan_shards(
    counts: DataFrame, num_distinct: int
) -> tuple[Sharding, ContextCounts]:
    """Return the sharding and the counts of hot contexts, none of which depend on the word hash."""
    ngrams = counts.groupBy(
        col("key").bitwiseAND(int(ORDER_MASKS[-1]) | 255).alias("key")
    )
    ngrams = materialize(
        ngrams.agg(count("*").alias("kinds"), F.sum("count").alias("count"))
    )

    def count_by_context(keys: np.ndarray, n: np.ndarray) -> ContextCounts:
        return ContextCounts.summed(
            hash_contexts(keys)[:NUM_ORDERS].ravel(), np.tile(n, NUM_ORDERS)
        )

    context_sizes_df = _aggregate_counts(
        ngrams.selectExpr("key", "kinds AS count"), count_by_context
    )
    hot_contexts_df = context_sizes_df.where(
        col("count") > max(CROWD_EVENTS, num_distinct * CROWD_SHARE)
    )
    sharding = Sharding(
        _keys_and_counts(hot_contexts_df.toArrow())[0],
        1 + num_distinct // EVENTS_PER_MIXER,
    )
    shared_counts_df = _aggregate_counts(
        ngrams, lambda keys, n: sharding.counts(keys, n, shared=True)
    )
    return sharding, ContextCounts.summed(*_keys_and_counts(shared_counts_df.toArrow()))


def _aggregate_counts(
    rows: DataFrame, count_fn: Callable[[np.ndarray, np.ndarray], ContextCounts]
) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partial in (count_fn(*_keys_and_counts(batch)) for batch in batches):
            yield pa.record_batch(
                {"key": partial.keys.view(np.int64), "count": partial.counts}
            )

    partial_df = rows.mapInArrow(count_batches, "key BIGINT, count BIGINT")
    return partial_df.groupBy("key").agg(F.sum("count").alias("count"))


def _train_mixers(events: DataFrame, layout: Broadcast) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        keys, counts = _unpack_event_groups(shard)
        order = np.argsort(mix64(keys))
        mixer = Mixer(_table(layout, keys, counts))
        mixer.learn(keys[order], counts[order])
        weights = np.ceil(np.log1p(mixer.pressure) ** 2).astype(np.int64)
        weighted = np.round(mixer.parameters * FIXED_POINT).astype(np.int64) * weights
        updated_idx = np.flatnonzero(weights)
        return pa.table(
            {
                "index": updated_idx,
                "weighted": weighted[updated_idx],
                "weight": weights[updated_idx],
            }
        )

    means = (
        _shuffle_by_group(events)
        .applyInArrow(train_shard, "index BIGINT, weighted BIGINT, weight BIGINT")
        .groupBy("index")
        .agg((F.sum("weighted") / F.sum("weight") / FIXED_POINT).alias("mean"))
        .toArrow()
    )
    parameters = Mixer.untrained()
    parameters[means["index"].to_numpy()] = means["mean"].to_numpy()
    return parameters


def _precompute_frequent_costs(
    events: DataFrame, layout: Broadcast, parameters: np.ndarray, min_count: int
) -> CostCache:
    def compute_costs(shard: pa.Table) -> pa.Table:
        keys, counts = _unpack_event_groups(shard)
        mixer = Mixer(_table(layout, keys, counts), parameters)
        is_frequent = counts >= min_count
        costs = _fixed_point_costs(mixer, keys[is_frequent]).astype(np.int32)
        log_counts = np.log2(counts[is_frequent]).astype(np.int8)
        return pa.table(
            {
                "key": keys[is_frequent].view(np.int64),
                "cost": costs,
                "level": log_counts,
            }
        )

    event_costs = _shuffle_by_group(events).applyInArrow(
        compute_costs, "key BIGINT, cost INT, level TINYINT"
    )
    event_costs = event_costs.toArrow().sort_by("level")
    return CostCache(
        event_costs["key"].to_numpy().view(np.uint64), event_costs["cost"].to_numpy()
    )
