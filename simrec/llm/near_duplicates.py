"""Near-duplicate detection using MinHash LSH and connected components over exactly verified edges.

The result matches verifying every pair of documents that share a bucket, without enumerating all
of those pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket's members are compared with its pivot, the member with the most bucket collisions.
   This resolves a cluster of near-duplicates of any size in linear time.
3. A bucket is revisited only if its non-pivot members still span multiple components, and only
   cross-component pairs are compared. For large buckets, a shingle overlap filter first prunes
   members that merely share a passage with the rest, with no false negatives.

Candidates are filtered by signature, then verified on full shingle sets, in tiles of bounded size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    octet_length,
    struct,
    when,
)

from simrec.llm.components import connected_components
from simrec.llm.joins import fits_broadcast, broadcast_if_small, join_key_totals
from simrec.llm.scratch import materialize, short_lived_tables
from simrec.llm.shingles import Block, MinHash
from simrec.llm.text_arrays import Ragged, run_start_mask, mix64, slice_batches
from simrec.operators.ranking import top_n_per_group
from simrec.operators.skew import repartition_if_small
from simrec.settings import get_task_count, get_tile_size

# When sizing tiles, a document counts as one row plus one per this many shingles.
SHINGLES_PER_ROW = 100
TILE = ["pivot", "probe_block", "target_block"]
SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, signature BINARY, buckets ARRAY<BIGINT>"


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest ID in the component) and `kept`.

    Texts are shingled without truncation, with A-Z lowercased. Text that is null or has no words
    has no shingles and matches nothing. Rows with the same ID are treated as one document,
    represented by the row with the most shingles. Rows with a null ID have no component and are not
    kept. Other columns are ignored.
    """
    sketches = materialize(_compute_sketches(docs, minhash))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    num_rows, num_ids = valid_sketches.selectExpr(
        "count(*)", "count(DISTINCT doc_id)"
    ).first()
    if num_rows > num_ids:
        valid_sketches = _first_row_per_key(
            valid_sketches, "doc_id", [desc("n_shingles"), "fingerprint"]
        )
    by_fingerprint = valid_sketches.groupBy("fingerprint")
    by_fingerprint = by_fingerprint.agg(
        F.min("doc_id").alias("b"), count("*").alias("n")
    )
    duplicates = join_key_totals(
        valid_sketches, by_fingerprint.where("n > 1"), "fingerprint", num_rows
    )
    duplicates = materialize(
        duplicates.where("doc_id > b").selectExpr("doc_id AS a", "b")
    )
    representatives = valid_sketches.join(
        broadcast_if_small(duplicates.selectExpr("a AS doc_id"), num_rows),
        "doc_id",
        "anti",
    )

    search = _NearDuplicateSearch(docs, valid_sketches, minhash, num_rows)
    members = search.bucket_members(representatives)
    components = connected_components(duplicates.union(search.link_to_pivots(members)))
    cross_edges = search.link_across_components(members, components)
    if not cross_edges.isEmpty():
        components = connected_components(cross_edges.union(components))
    return search.with_component(sketches, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "coalesce(doc_id = component, false) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest ID in each component, preserving all columns of `docs`.

    If several rows share that ID, keep the one with the longest text.
    """
    with short_lived_tables(docs.sparkSession) as retain:
        status_counts = (
            find_near_duplicates(docs, minhash).groupBy("doc_id", "kept").count()
        )
        duplicate_ids = retain(status_counts.where("NOT kept OR count > 1"))
    num_duplicate_ids = duplicate_ids.count()
    rows = docs.select("doc_id", struct("*").alias("row")).dropna(subset="doc_id")
    deduplicated = rows.join(
        broadcast_if_small(duplicate_ids, num_duplicate_ids), "doc_id", "anti"
    )
    if not duplicate_ids.where("kept").isEmpty():
        same_id_rows = rows.join(
            broadcast_if_small(duplicate_ids.where("kept"), num_duplicate_ids),
            "doc_id",
            "semi",
        )
        longest_first = [desc(octet_length("row.text")), "row.text"]
        deduplicated = deduplicated.union(
            _first_row_per_key(same_id_rows, "doc_id", longest_first)
        )
    return deduplicated.select("row.*")


class _NearDuplicateSearch:
    """Finds near-duplicate edges between distinct shingle sets in a corpus of `rows` documents."""

    def __init__(
        self, docs: DataFrame, sketches: DataFrame, minhash: MinHash, rows: int
    ):
        self._texts = docs.select("doc_id", "text")
        self._sketches = sketches.drop("buckets")
        self._minhash, self._rows = minhash, rows
        self._tile_rows = get_tile_size(docs.sparkSession)

    def bucket_members(self, sketches: DataFrame) -> DataFrame:
        """Return `bucket`, `doc_id`, `pivot` and bucket size `n`, excluding singleton buckets."""
        entries = sketches.selectExpr("explode(buckets) AS bucket", "doc_id")
        bucket_sizes = materialize(
            entries.groupBy("bucket").agg(count("*").alias("n")).where("n > 1")
        )
        num_buckets = bucket_sizes.count()
        members = materialize(
            join_key_totals(entries, bucket_sizes, "bucket", num_buckets)
        )
        collision_counts = broadcast_if_small(
            members.groupBy("doc_id").agg(F.sum("n").alias("mates")), self._rows
        )
        pivot_id = F.max(struct("mates", "doc_id"))["doc_id"]
        pivots = (
            members.join(collision_counts, "doc_id")
            .groupBy("bucket", "n")
            .agg(pivot_id.alias("pivot"))
        )
        return materialize(
            join_key_totals(members.drop("n"), pivots, "bucket", num_buckets)
        )

    def with_component(self, rows: DataFrame, components: DataFrame) -> DataFrame:
        component_lookup = broadcast_if_small(
            components.withColumnRenamed("node", "doc_id"), self._rows
        )
        joined = rows.join(component_lookup, "doc_id", "left")
        return joined.withColumn("component", coalesce("component", "doc_id"))

    def link_to_pivots(self, members: DataFrame) -> DataFrame:
        pivot_pairs = members.select("pivot", "doc_id").distinct()
        return self._links(
            pivot_pairs.selectExpr(
                "*", "doc_id AS component", "doc_id = pivot AS probes"
            )
        )

    def link_across_components(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Find edges between non-pivot members that are not already connected in `components`."""
        non_pivots = self.with_component(
            members.where("n > 2 AND doc_id != pivot"), components
        )
        bucket_flags = non_pivots.groupBy("bucket", "n").agg(
            (F.min("component") < F.max("component")).alias("is_mixed")
        )
        num_buckets = members.where("n > 2 AND doc_id = pivot").count()
        unresolved = join_key_totals(
            non_pivots.drop("n"), bucket_flags, "bucket", num_buckets
        ).where("is_mixed")
        groups = materialize(
            unresolved.select("pivot", "doc_id", "component").distinct()
        )
        # A group's largest component is only compared with the others, never with itself.
        totals = groups.groupBy("pivot", "component").count().groupBy("pivot")
        totals = totals.agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("n"),
        )
        groups = join_key_totals(groups, totals, "pivot", self._rows).withColumn(
            "probes", col("component") != col("largest")
        )
        groups = self._without_loners(materialize(groups))
        return materialize(
            self._links(groups.select("pivot", "doc_id", "component", "probes"))
        )

    def _without_loners(self, groups: DataFrame) -> DataFrame:
        """Prune probes in large groups that share too few shingles with other components.

        At Jaccard threshold t, a match needs an overlap of at least t / (1 + t) times the sum of the
        two set sizes, and the matching set must be at least t times the probe's size. A probe's
        overlap with any one candidate is bounded by its overlap with the union of all large-group
        documents in other components.
        """
        is_large_group = col("n") > self._tile_rows // 10
        large_groups = groups.where(is_large_group)
        if large_groups.isEmpty():
            return groups
        large_group_docs = large_groups.groupBy("doc_id", "component").agg(
            F.max("probes").alias("probes")
        )
        shingles = materialize(
            _explode_shingles(
                self._with_texts(materialize(large_group_docs)), self._minhash
            )
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("is_shared"),
            count_if("probes").alias("n"),
        )
        probe_shingles = shingles.where("probes")
        overlaps = join_key_totals(
            probe_shingles,
            shingle_stats.where("n > 0"),
            "shingle",
            probe_shingles.count(),
        )
        overlaps = overlaps.groupBy("doc_id").agg(count_if("is_shared").alias("shared"))
        sizes = broadcast_if_small(
            self._sketches.select("doc_id", "n_shingles"), self._rows
        )
        with_sizes = large_groups.join(sizes, "doc_id")
        min_sizes = with_sizes.groupBy("pivot", "n").agg(
            F.min("n_shingles").alias("least")
        )
        min_percent = self._minhash.min_percent
        has_min_overlap = (
            f"100 * (100 + {min_percent}) * shared >= "
            f"{min_percent} * (100 * n_shingles + greatest(100 * least, {min_percent} * n_shingles))"
        )
        candidates = join_key_totals(
            with_sizes.drop("n"), min_sizes, "pivot", self._rows
        )
        candidates = candidates.join(
            broadcast_if_small(overlaps, self._rows), "doc_id", "left"
        )
        candidates = candidates.where(f"NOT probes OR {has_min_overlap}").select(
            groups.columns
        )
        return groups.where(~is_large_group).union(candidates)

    def _links(self, groups: DataFrame) -> DataFrame:
        """Return verified edges (`a`, `b`) between each pivot group's `probes` and all its members."""
        minhash = self._minhash

        def filter_by_signature(tile: pa.Table) -> pa.Table:
            return tile.take(minhash.plausible(Block.of(tile)))

        def verify_pairs(tile: pa.Table) -> pa.Table:
            shingle_sets = minhash.sets(tile["text"])
            # If several texts share an ID, use only the one matching the sketch's fingerprint.
            fingerprints = (
                Ragged.of_bytes(tile["fingerprint"])
                .values.view(np.uint64)
                .reshape(-1, 2)
            )
            rows = np.flatnonzero(
                (_compute_fingerprints(shingle_sets) == fingerprints).all(axis=1)
            )
            pairs = list(
                minhash.links(Block.of(tile.take(rows)), shingle_sets.take(rows))
            )
            ids = tile["doc_id"].to_numpy()[rows][
                np.array(pairs, np.int64).reshape(-1, 2)
            ]
            return pa.table({"a": ids[:, 0], "b": ids[:, 1]})

        tiles = self._tiles(materialize(groups.join(self._sketches, "doc_id")))
        candidates = materialize(
            _per_tile(tiles, filter_by_signature, tiles.schema.simpleString())
        )
        return _per_tile(
            self._with_texts(candidates), verify_pairs, "a BIGINT, b BIGINT"
        )

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        """Add `text`. If the IDs fit in a broadcast, semi-join first to avoid shuffling the corpus."""
        texts = self._texts
        if fits_broadcast(rows, rows.count()):
            texts = texts.join(broadcast(rows.select("doc_id")), "doc_id", "left_semi")
        return rows.join(texts, "doc_id")

    def _tiles(self, groups: DataFrame) -> DataFrame:
        """Split each group into blocks and replicate rows to every tile (block pair) that needs them.

        Probe blocks are numbered from 0 upward, and non-probe blocks from -1 downward.
        """
        row_weight = expr(f"1 + n_shingles div {SHINGLES_PER_ROW}")
        block_counts = groups.groupBy("pivot").agg(
            count("*").alias("n"),
            *(
                ceil(
                    F.sum(when(condition, row_weight).otherwise(0)) / self._tile_rows
                ).alias(name)
                for name, condition in {
                    "up": col("probes"),
                    "down": ~col("probes"),
                }.items()
            ),
        )
        with_blocks = join_key_totals(groups, block_counts, "pivot", self._rows).where(
            "up > 0"
        )
        block_expr = (
            "if(probes, pmod(xxhash64(doc_id), up), -1 - pmod(xxhash64(doc_id), down))"
        )
        tiles_expr = """transform(
            sequence(if(probes, -down, 0), up - 1),
            other -> named_struct(
                'probe_block', greatest(block, other), 'target_block', least(block, other),
                'is_probe', block >= other, 'is_target', block <= other))"""
        with_blocks = with_blocks.selectExpr("*", f"{block_expr} AS block")
        return with_blocks.selectExpr(*groups.columns, f"inline({tiles_expr})")


def _per_tile(
    rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `work` to each tile with at least two rows. Many small tiles share one Arrow batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def process_tiles(tiles: list[pa.Table]) -> list[pa.RecordBatch]:
            results = [work(tile) for tile in tiles if len(tile) > 1]
            return (
                pa.concat_tables(results).combine_chunks().to_batches()
                if results
                else []
            )

        pending = []
        for batch in batches:
            table = pa.concat_tables([*pending, pa.table(batch)])
            starts = np.flatnonzero(
                sum(run_start_mask(table[name].to_numpy()) for name in TILE)
            )
            tiles = [
                table[start:stop]
                for start, stop in zip(starts, [*starts[1:], len(table)])
            ]
            pending = tiles[-1:]
            yield from process_tiles(tiles[:-1])
        yield from process_tiles(pending)

    partitioned = rows.repartition(
        get_task_count(rows.sparkSession), *TILE
    ).sortWithinPartitions(*TILE)
    return partitioned.mapInArrow(process_partition, schema)


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def to_ragged(matrix: np.ndarray) -> Ragged:
        return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = minhash.sets(batch["text"])
            min_hashes = minhash.minima(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.lengths,
                    "fingerprint": to_ragged(
                        _compute_fingerprints(shingle_sets)
                    ).as_binaries(),
                    "signature": to_ragged(
                        minhash.signatures(min_hashes)
                    ).as_binaries(),
                    "buckets": to_ragged(
                        minhash.buckets(min_hashes).view(np.int64)
                    ).as_lists(),
                }
            )

    texts = repartition_if_small(docs).select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _compute_fingerprints(shingle_sets: Ragged) -> np.ndarray:
    """Compute a 128-bit fingerprint for each shingle set."""
    parts = (shingle_sets.values, mix64(shingle_sets.values))
    return np.stack([shingle_sets.sums(part, np.uint64) for part in parts], axis=1)


def _explode_shingles(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = minhash.sets(batch["text"])
            rows = batch.select(["doc_id", "component", "probes"]).take(
                shingle_sets.rows
            )
            yield rows.append_column(
                "shingle", pa.array(shingle_sets.values.view(np.int64))
            )

    return docs.mapInArrow(
        explode_batches, "doc_id LONG, component LONG, probes BOOLEAN, shingle LONG"
    )


def _first_row_per_key(rows: DataFrame, key: str, order: list) -> DataFrame:
    return top_n_per_group(rows, [key], order, 1).drop("place")
