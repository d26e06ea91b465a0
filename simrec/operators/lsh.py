"""Set similarity search with MinHash LSH: only sets that match on a whole band are compared."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode_outer

from simrec.concurrency import run_concurrently
from simrec.functions.hashing import (
    SEEDED_108,
    Banding,
    HashFamily,
    LinearFamily,
    SeededFamily,
    estimate_jaccard,
)
from simrec.functions.measures import jaccard
from simrec.operators.matrix import SparseMatrix
from simrec.operators.minhash import Numbering, signatures, join_signatures
from simrec.operators.overlap import (
    HALF_SHARED,
    ROW_PAIR,
    OverlapThreshold,
    measure,
    measure_candidate_pairs,
    find_overlapping_rows,
    prefix_filter_candidates,
)
from simrec.operators.pairs import select_pair_side, canonicalize_pairs
from simrec.operators.skew import fits_in_one_task, join_totals, split_join
from simrec.settings import get_tile_size
from simrec.workspace import materialize

# With 36 bands of 3, the candidate probability is 99.2% at similarity 0.5 and 3.5% at 0.1.
DEFAULT_BANDING = Banding(SEEDED_108, width=3)
# For unverified candidates, where every false positive becomes an output row. With 96 bands of 5,
# the candidate probability is 95% at similarity 0.5 and 0.1% at 0.1.
SHORTLIST_BANDING = Banding(SeededFamily(480), width=5)

# Minimum recall that a banding must achieve for pairs exactly at the similarity threshold.
MIN_CANDIDATE_PROBABILITY = 0.98

IS_CANDIDATE = "first_band IS NOT NULL"


def choose_banding(threshold: float) -> Banding | None:
    """Return the widest seeded banding with enough recall, or None if exact search is needed."""
    bandings = (Banding(SEEDED_108, width) for width in range(len(SEEDED_108), 0, -1))
    return next(
        (b for b in bandings if b.catch_chance(threshold) >= MIN_CANDIDATE_PROBABILITY),
        None,
    )


def find_similar_id_pairs(
    matrix: SparseMatrix,
    banding: Banding = DEFAULT_BANDING,
    threshold: OverlapThreshold = HALF_SHARED,
) -> DataFrame:
    """Return id pairs that match on at least one band and are verified to meet `threshold`.

    Each pair has its sizes, `common` and `jaccard`, plus `first_band` for a linear family. There
    are no false positives, and identical sets are never missed.
    """
    return matrix.id_pairs(
        find_similar_row_pairs(matrix, banding, threshold)
    ).withColumn("jaccard", jaccard())


def find_similar_row_pairs(
    matrix: SparseMatrix, banding: Banding, threshold: OverlapThreshold
) -> DataFrame:
    """Return the row pairs, with overlap metrics, that `find_similar_id_pairs` expands to ids."""
    if isinstance(banding.family, LinearFamily):
        # Moduli as small as 53 cap the number of buckets per band, so they saturate as the data
        # grows. An exact search followed by a band check finds the same pairs far more cheaply.
        return find_exact_row_pairs_with_band(matrix, banding, threshold).where(
            IS_CANDIDATE
        )

    def search_sets(hot_rows: DataFrame) -> DataFrame:
        cells = matrix.ranked_cells.drop("size")
        cells = materialize(
            join_totals(cells, hot_rows, ["row"], "size", all_totals=matrix.rows)
        )
        return measure(prefix_filter_candidates(cells, threshold), cells).where(
            threshold.is_met()
        )

    rows = matrix.rows
    cells, candidates = run_concurrently(
        matrix.spark,
        lambda: matrix.cells,
        lambda: _find_candidate_row_pairs(
            materialize_row_signatures(matrix, banding.family, rows),
            banding,
            threshold,
            search_sets,
        ),
    )
    return matrix.with_copy_pairs(measure_candidate_pairs(candidates, cells)).where(
        threshold.is_met()
    )


def find_exact_row_pairs_with_band(
    matrix: SparseMatrix, banding: Banding, threshold: OverlapThreshold
) -> DataFrame:
    """Return all row pairs that meet `threshold`, with `first_band` (null if no band matches)."""
    pairs, numbering = run_concurrently(
        matrix.spark,
        lambda: materialize(find_overlapping_rows(matrix, threshold)),
        lambda: _build_numbering(matrix, banding.family),
    )
    row_codes = pairs.selectExpr("explode(array(row_1, row_2)) AS row")
    paired_rows = matrix.rows.join(row_codes, "row", "semi")
    signatures_df = materialize_row_signatures(
        matrix, banding.family, paired_rows, numbering
    )
    return _with_first_band(pairs, signatures_df, banding)


def find_candidate_id_pairs(
    matrix: SparseMatrix,
    banding: Banding = SHORTLIST_BANDING,
    threshold: OverlapThreshold = HALF_SHARED,
) -> DataFrame:
    """Return all unverified id pairs that match on a band and whose sizes can meet `threshold`."""
    bucket_keys = materialize(
        _with_bucket_keys(compute_row_signatures(matrix, banding.family), banding)
    )
    buckets = _filter_shared_buckets(bucket_keys)
    return matrix.id_pairs(
        matrix.with_copy_pairs(generate_bucket_pairs(buckets, threshold).distinct())
    )


def estimate_similar_id_pairs(
    matrix: SparseMatrix, banding: Banding, min_estimate: float = 0.5
) -> DataFrame:
    """Return id pairs that match on a band and whose Jaccard `estimate` reaches `min_estimate`.

    Only signatures and set sizes are compared.
    """
    signatures_df = materialize_row_signatures(matrix, banding.family)

    def search_signatures(hot_rows: DataFrame) -> DataFrame:
        """Find similar signatures by overlap: each match is a shared (position, value) token."""
        minhashes = signatures_df.join(hot_rows, "row", "semi").selectExpr(
            "row", "posexplode(signature)"
        )
        entries = materialize(
            minhashes.selectExpr("row AS signer", "xxhash64(pos, col) AS token")
        )
        tokens = SparseMatrix(entries, "signer", "token")
        token_threshold = OverlapThreshold(
            min_common=max(1, math.floor(min_estimate * len(banding.family)))
        )
        pairs = tokens.id_pairs(find_overlapping_rows(tokens, token_threshold))
        row_pairs = pairs.selectExpr("signer_1 AS row_1", "signer_2 AS row_2")
        return join_signatures(row_pairs, signatures_df, "row", "size")

    threshold = OverlapThreshold(min_jaccard=min_estimate)
    candidates = _find_candidate_row_pairs(
        signatures_df, banding, threshold, search_signatures
    )
    estimated = join_signatures(
        matrix.with_copy_pairs(candidates), signatures_df, "row"
    ).select("row_1", "row_2", estimate_jaccard().alias("estimate"))
    return matrix.id_pairs(estimated.where(col("estimate") >= min_estimate))


def materialize_row_signatures(
    matrix: SparseMatrix,
    family: HashFamily,
    rows: DataFrame | None = None,
    numbering: Numbering | None = None,
) -> DataFrame:
    """Materialize (row, size, signature) for all matrix rows, or only for the given `rows`."""
    return materialize(compute_row_signatures(matrix, family, rows, numbering))


def compute_row_signatures(
    matrix: SparseMatrix,
    family: HashFamily,
    rows: DataFrame | None = None,
    numbering: Numbering | None = None,
) -> DataFrame:
    """Return unmaterialized (row, size, signature), for callers that store a derived result."""
    entries = matrix.entries_of(matrix.rows if rows is None else rows)
    if isinstance(family, LinearFamily) or fits_in_one_task(matrix.entries):
        return signatures(
            entries, "row", "key", family, numbering or _build_numbering(matrix, family)
        )
    is_small = col("size") <= get_tile_size(matrix.spark)
    return signatures(entries, "row", "key", family, is_small=is_small)


def find_shared_buckets(signatures_df: DataFrame, banding: Banding) -> DataFrame:
    """Return (bucket, row, size, members) for buckets that contain more than one row."""
    return _filter_shared_buckets(_with_bucket_keys(signatures_df, banding))


def generate_bucket_pairs(buckets: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Return row pairs whose sizes can meet `threshold`, once per shared bucket."""
    shared_cols = ("bucket", "members")
    left, right = (
        select_pair_side(buckets, side, "row", "size", shared=shared_cols)
        for side in (1, 2)
    )
    pairs = split_join(left, right, ["bucket"], "members")
    return pairs.where(f"row_1 < row_2 AND {threshold.is_possible()}").select(ROW_PAIR)


def _with_bucket_keys(signatures_df: DataFrame, banding: Banding) -> DataFrame:
    return signatures_df.select("row", "size", banding.bucket_keys().alias("buckets"))


def _filter_shared_buckets(bucket_keys: DataFrame) -> DataFrame:
    exploded = bucket_keys.select(
        "row", "size", explode_outer("buckets").alias("bucket")
    )
    bucket_sizes = (
        exploded.groupBy("bucket").agg(count("*").alias("members")).where("members > 1")
    )
    return materialize(
        join_totals(exploded, materialize(bucket_sizes), ["bucket"], "members")
    )


def _with_first_band(
    pairs: DataFrame, signatures_df: DataFrame, banding: Banding
) -> DataFrame:
    first_band = banding.first_band().alias("first_band")
    return join_signatures(pairs, signatures_df, "row").select(
        *pairs.columns, first_band
    )


def _build_numbering(matrix: SparseMatrix, family: HashFamily) -> Numbering | None:
    return (
        Numbering.of(matrix.entries, "key")
        if isinstance(family, LinearFamily)
        else None
    )


def _find_candidate_row_pairs(
    signatures_df: DataFrame,
    banding: Banding,
    threshold: OverlapThreshold,
    exact_search: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return distinct candidate row pairs that share a bucket and have compatible sizes.

    Includes every such pair that `exact_search` would find. One frequent element can fill a bucket
    with otherwise unrelated sets, so rows in hot buckets go through `exact_search` instead of a
    self-join.
    """
    buckets = find_shared_buckets(signatures_df, banding)
    is_hot = col("members") > get_tile_size(signatures_df.sparkSession)
    pairs = generate_bucket_pairs(buckets.where(~is_hot), threshold)
    if not buckets.where(is_hot).isEmpty():
        hot_rows = materialize(buckets.where(is_hot).select("row", "size").distinct())
        exact_pairs = (
            exact_search(hot_rows).select(ROW_PAIR).where(threshold.is_possible())
        )
        candidates = _with_first_band(exact_pairs, signatures_df, banding).where(
            IS_CANDIDATE
        )
        pairs = pairs.union(
            materialize(canonicalize_pairs(candidates.select(ROW_PAIR), "row"))
        )
    return pairs.distinct()
