"""Nearest-neighbour search by inner product, using sharded multi-index hashing of binary codes.

Rows are hash-partitioned into shards by ID, so frequently repeated vectors do not cause skew.
Each (query block, shard) pair is processed in one task, which builds the shard's substring tables,
probes them, and reranks using the original vectors. Only each shard's top k hits are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from simrec.llm.multi_index import Hits, MultiIndex, Quantizer
from simrec.llm.sampling import sample_rows
from simrec.llm.scratch import materialize
from simrec.operators.ranking import top_n_per_group
from simrec.settings import get_task_count

# Search radius margins to try in order, in standard deviations of the Hamming distance.
MARGINS = (1.0, 3.0, 6.0, math.inf)
# Size limits for a shard or query block: approximate for vector elements, strict for rows.
MAX_SHARD_ELEMENTS = 2**23
MAX_SHARD_ROWS = 2**15

SearchFn = Callable[[MultiIndex, np.ndarray, np.ndarray], Hits]


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid `embedding` per `vec_id`.

    Rows are dropped if the ID or vector is null, or if the vector is empty, all zeros or contains a
    null or non-finite value. For duplicate IDs, the lexicographically smallest vector is kept.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_rows = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    id_col = col("vec_id").cast("bigint").alias("vec_id")
    return valid_rows.groupBy(id_col).agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class VectorIndex:
    """A table's valid vectors and the quantizer used to encode them."""

    vectors: DataFrame
    quantizer: Quantizer
    shards: int
    shard_rows: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        max_sample_rows: int = 10_000,
        shard_rows: int = MAX_SHARD_ROWS,
    ) -> "VectorIndex":
        """Index all valid vectors, fitting the quantizer on at most `max_sample_rows` of them."""
        vectors = materialize(select_valid_vectors(df))
        num_vectors, dim = vectors.selectExpr(
            "count(*)", "coalesce(max(size(embedding)), 1)"
        ).first()
        _, sample = _to_embedding_matrix(
            sample_rows(vectors, "vec_id", max_sample_rows).toArrow(), dim
        )
        quantizer = Quantizer.fit(sample if num_vectors else np.zeros((1, dim)))
        shard_rows = min(shard_rows, math.ceil(MAX_SHARD_ELEMENTS / dim))
        return cls(
            vectors, quantizer, max(1, math.ceil(num_vectors / shard_rows)), shard_rows
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int = 20,
        min_recall: float = 0.95,
        max_sample_queries: int = 100,
    ) -> DataFrame:
        """Find the `k` nearest neighbours of each query.

        Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`.

        Recall is first measured on up to `max_sample_queries` queries against a brute-force search
        of all rows, and the Hamming radius is widened until recall reaches `min_recall`.

        Self-matches are excluded, and all other rows are returned if there are at most `k`. Ties go
        to the smaller ID. Queries are cleaned by `select_valid_vectors`, and shorter vectors are
        zero-padded. Other columns are ignored.
        """
        queries = materialize(select_valid_vectors(queries))
        sample_queries = materialize(sample_rows(queries, "vec_id", max_sample_queries))
        ground_truth = materialize(self.brute_force(sample_queries, k))
        passing_margins = (
            margin
            for margin in MARGINS
            if math.isinf(margin)
            or recall(self.search(sample_queries, k, margin), ground_truth)
            >= min_recall
        )
        return self.search(queries, k, next(passing_margins))

    def search(self, queries: DataFrame, k: int, margin: float) -> DataFrame:
        """Search as in `nearest`, but with a fixed radius margin. Queries must already be valid."""
        return self._top(queries, k, partial(MultiIndex.search, k=k, margin=margin))

    def brute_force(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact nearest neighbours for a small set of valid queries."""
        return self._top(queries, k, partial(MultiIndex.scan, k=k))

    def _top(self, queries: DataFrame, k: int, search_fn: SearchFn) -> DataFrame:
        spark = queries.sparkSession
        quantizer = self.quantizer
        dim = len(self.quantizer.centre)

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            (query_ids, query_vectors), (ids, vectors) = _to_embedding_matrix(
                query_block, dim
            ), _to_embedding_matrix(shard, dim)
            hits = search_fn(
                MultiIndex(quantizer, ids, vectors), query_ids, query_vectors
            )
            columns = [query_ids[hits.query], ids[hits.row], hits.score]
            return pa.table(columns, names=["query_id", "vec_id", "score"])

        def group_by_tile(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            tiled = df.selectExpr(
                "vec_id + 0 AS vec_id",
                "concat(embedding) AS embedding",
                f"int(pmod(xxhash64(vec_id), {num_buckets})) AS {bucket_col}",
                f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
            )
            return tiled.repartition(get_task_count(spark), "shard", "block").groupBy(
                "shard", "block"
            )

        num_queries = queries.count()
        blocks_for_parallelism = min(
            2 * spark.sparkContext.defaultParallelism // self.shards, num_queries // 100
        )
        num_blocks = max(
            1, math.ceil(num_queries / self.shard_rows), blocks_for_parallelism
        )
        hits = (
            group_by_tile(queries, "block", num_blocks, "shard", self.shards)
            .cogroup(
                group_by_tile(self.vectors, "shard", self.shards, "block", num_blocks)
            )
            .applyInArrow(search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
        )
        ranked = top_n_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if `ground_truth` is empty."""
    hit_flags = retrieved.selectExpr("query_id", "vec_id", "1 AS hit")
    joined = ground_truth.join(hit_flags, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _to_embedding_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending IDs and their float64 vectors, truncated or zero-padded to `dim`."""
    table = table.sort_by("vec_id")
    vectors = pc.list_slice(table["embedding"].combine_chunks(), 0, dim)
    matrix = np.zeros((len(table), dim))
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), matrix
