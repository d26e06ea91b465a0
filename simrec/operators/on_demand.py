"""User-based prediction without a model: correlate each requesting user with the business's raters.

Requesting users are grouped into blocks and compared with all raters of the non-popular businesses
that they rated or requested. A block holds users of one community, and a business's ratings are
shuffled as one array, so each rating is replicated to few blocks regardless of the block count.

Popular businesses are not expanded to all their raters. Any remaining candidate shares only popular
businesses with the block's users, so the correlation depends only on the candidate's *pattern*:
their ratings of popular businesses. Since ties go to the smaller id, only the first few such users
of each pattern can reach the top k, and only these *representatives* are added to the block.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from simrec.concurrency import run_concurrently
from simrec.functions.block_kernels import VOTES_SCHEMA, top_k_correlated_raters
from simrec.functions.hashing import content_digests
from simrec.functions.measures import to_ticks, total, weighted_mean
from simrec.operators.blocks import (
    COMMUNITY,
    STANDING,
    TASK,
    in_slices,
    run_slices,
    with_communities,
)
from simrec.operators.key_filter import collision_free_hash
from simrec.operators.neighbourhood import mean_stars_or_default
from simrec.operators.ranking import add_monotonic_ids, top_n_per_group, with_group_rank
from simrec.operators.ratings import RATING_KEY
from simrec.operators.skew import explode_range, with_join_hint, join_totals
from simrec.settings import get_hot_key_threshold, get_tile_size
from simrec.workspace import materialize, short_lived_tables

# A slice may hold this many cells in arrays for each row that a task may read.
CELLS_PER_ROW = 5

_REQUEST = ["row", "col"]
_PATTERN = ["digest_a", "digest_b"]


def predict_on_demand(
    ratings: DataFrame, requests: DataFrame, limit: int = 10
) -> DataFrame:
    """Add `prediction` from the `limit` raters with the highest correlation, even if negative.

    Every other rater of the business who has a business in common with the user is a candidate.
    Ties go to the smaller id. `ratings` should be materialized.
    """
    spark = ratings.sparkSession
    interactions = ratings.unionByName(
        requests.select(RATING_KEY), allowMissingColumns=True
    )
    interaction_count = F.count("*").alias("interests")
    # A user whose ratings have zero variance has a correlation of 0 with everyone.
    needs_neighbours = expr(
        "count(stars) < count(*) AND min(stars) < max(stars) AS needs_votes"
    )
    by_user = interactions.groupBy("user_id").agg(
        interaction_count, avg("stars").alias("mean_stars"), needs_neighbours
    )
    by_business = interactions.groupBy("business_id").agg(
        interaction_count, F.count("stars").alias("popularity")
    )
    users, businesses = run_concurrently(
        spark,
        lambda: add_monotonic_ids(by_user, ["user_id"], "code"),
        lambda: materialize(by_business),
    )
    row, col = run_concurrently(
        spark,
        lambda: collision_free_hash(users, "user_id").alias("row"),
        lambda: collision_free_hash(businesses, "business_id").alias("col"),
    )
    users = users.select("*", row).drop("user_id")
    businesses = businesses.select("*", col).drop("business_id")

    with short_lived_tables(spark) as materialize_result:
        cells = ratings.select(row, col, "stars")
        request_keys = requests.select(row, col).distinct()
        candidates = _find_candidate_neighbours(
            cells, request_keys, users, businesses, limit
        )
        offsets = materialize_result(
            top_n_per_group(
                candidates, _REQUEST, [to_ticks("similarity").desc(), "partner"], limit
            )
            .groupBy(_REQUEST)
            .agg(weighted_mean(F.col("deviation"), F.col("similarity")).alias("shift"))
        )
    user_means = users.select("row", "interests", "mean_stars")
    prediction = mean_stars_or_default() + coalesce("shift", lit(0.0))
    encoded_requests = requests.select(struct("*").alias("request"), row, col)
    return (
        join_totals(encoded_requests, user_means, ["row"], "interests", "left")
        .join(offsets, _REQUEST, "left")
        .select("request.*", prediction.alias("prediction"))
    )


def _find_candidate_neighbours(
    cells: DataFrame,
    requests: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    limit: int,
) -> DataFrame:
    """Return the top `limit` candidate neighbours of each request in each slice of its block."""
    spark = cells.sparkSession
    # The threshold grows with the data. With a fixed one, ever more businesses would count as
    # popular and every user would have a distinct pattern.
    rating_count = businesses.agg(total("popularity")).first()[0]
    is_popular = F.col("popularity") > max(
        get_tile_size(spark), math.isqrt(rating_count)
    )
    popular_businesses = broadcast(businesses.where(is_popular).select("col"))
    non_popular_cells = cells.join(popular_businesses, "col", "left_anti").repartition(
        "col"
    )
    column_vectors, popular_cells = run_concurrently(
        spark,
        lambda: materialize(
            non_popular_cells.groupBy("col").agg(_collect_cells("row"))
        ),
        lambda: materialize(cells.join(popular_businesses, "col", "left_semi")),
    )

    requests = join_totals(requests, businesses, ["col"], "interests").where(
        "popularity > 0"
    )
    requests = requests.select(
        *_REQUEST, when(~is_popular, F.col("popularity")).alias("popularity")
    )
    interactions = (
        column_vectors.selectExpr(
            "col", "bigint(size(cells)) AS popularity", "inline(cells)"
        )
        .unionByName(popular_cells, allowMissingColumns=True)
        .unionByName(requests, allowMissingColumns=True)
    )
    user_blocks, (user_profiles, pattern_members, patterns) = run_concurrently(
        spark,
        lambda: _assign_blocks(interactions, users),
        lambda: _build_popular_patterns(users, popular_cells),
    )

    required_columns = materialize(
        user_blocks.selectExpr(
            "block", "if(block < 0, row, null) AS owner", "inline(cells)"
        )
        .groupBy("block", "owner", "col")
        .agg(expr("bool_or(stars IS NULL) AS is_asked"))
    )
    required_patterns = (
        required_columns.where("is_asked")
        .join(patterns, "col")
        .select("block", *_PATTERN, "group_size")
    )
    required_patterns = materialize(required_patterns.distinct())
    block_loads = required_columns.join(businesses.where(~is_popular), "col").select(
        "block", "popularity"
    )
    block_loads = block_loads.union(
        required_patterns.selectExpr("block", f"least(group_size, {limit + 1})")
    )
    slice_count = expr(
        f"sum(popularity) DIV {CELLS_PER_ROW * get_hot_key_threshold(spark)} + 1 AS slices"
    )
    slices_per_block = broadcast(
        materialize(block_loads.groupBy("block").agg(slice_count))
    )
    user_blocks, required_columns, required_patterns = (
        df.join(slices_per_block, "block")
        for df in (user_blocks, required_columns, required_patterns)
    )

    unsliced_columns, sliced_columns = _fetch_block_columns(
        required_columns, column_vectors
    )
    block_columns = unsliced_columns.unionByName(sliced_columns)
    co_raters = block_columns.select(*TASK, "cells.row").repartition(*TASK)
    co_raters = materialize(
        co_raters.select(*TASK, explode("row").alias("row")).distinct()
    )
    representatives = in_slices(
        _select_pattern_representatives(
            required_patterns, pattern_members, co_raters, limit + 1
        )
    )
    candidates = co_raters.union(representatives.select(co_raters.columns)).join(
        user_profiles, "row"
    )
    return run_slices(
        _replicate_to_slices(user_blocks, sliced_columns),
        block_columns.unionByName(candidates, allowMissingColumns=True),
        lambda user_batch, candidate_batch: top_k_correlated_raters(
            user_batch, candidate_batch, limit
        ),
        VOTES_SCHEMA,
    )


def _assign_blocks(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return (block, row, col, cells): each requesting user's ratings and requests (null stars).

    `popularity` is set only for non-popular businesses. A user with too many interactions for one
    array gets a dedicated block with a negative id, and one record per non-popular business, with
    `col` set.
    """
    max_cells = get_hot_key_threshold(users.sparkSession)
    requesting_users = users.where("needs_votes").selectExpr(
        "row", "interests", f"if(interests > {max_cells}, -1 - code, null) AS block"
    )
    split_key = expr("if(block < 0 AND popularity > 0, col, null) AS apart")
    anchor_key = expr(f"coalesce(max_by(col, {STANDING}), row) AS haunt")
    interactions = join_totals(
        interactions,
        with_join_hint(requesting_users),
        ["row"],
        "interests",
        all_totals=users,
    )
    user_vectors = materialize(
        interactions.groupBy("row", "block", split_key).agg(
            _collect_cells("col"), anchor_key
        )
    )
    anchor_edges = user_vectors.selectExpr(
        "haunt", "size(cells) AS interests", "explode(cells.col) AS used"
    )
    # Number the cells rather than the users so that blocks are evenly sized.
    numbered_cells = (
        with_communities(user_vectors, anchor_edges)
        .orderBy(*COMMUNITY, "row")
        .withColumn("cell", expr("explode(sequence(1, size(cells)))"))
        .withColumn("position", monotonically_increasing_id())
    )
    return materialize(
        numbered_cells.where("cell = 1").selectExpr(
            f"coalesce(block, position DIV {max_cells}) AS block",
            "row",
            "apart AS col",
            "cells",
        )
    )


def _build_popular_patterns(
    users: DataFrame, popular_cells: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all users with their popular cells, ranked pattern members, and patterns per `col`."""
    popular_ratings = _collect_cells("col").alias("chains")
    user_patterns = popular_cells.repartition("row").groupBy("row")
    user_patterns = user_patterns.agg(popular_ratings, *content_digests("col", "stars"))
    user_profiles = materialize(
        users.select("row", "code", "mean_stars").join(user_patterns, "row", "left")
    )
    pattern_members = user_profiles.select("row", "code", *_PATTERN).dropna()
    pattern_members = materialize(
        with_group_rank(pattern_members, _PATTERN, ["code"]).drop("code")
    )
    patterns = (
        pattern_members.where("place = 1")
        .join(popular_cells, "row")
        .select("col", *_PATTERN, "group_size")
    )
    return user_profiles.fillna(0, _PATTERN), pattern_members, patterns


def _fetch_block_columns(
    required_columns: DataFrame, column_vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (block, slice, col, cells) separately for single-slice and multi-slice blocks."""
    unsliced, sliced = (
        required_columns.where(condition).join(column_vectors, "col")
        for condition in ("slices = 1", "slices > 1")
    )
    sliced = sliced.selectExpr("block", "slices", "owner", "col", "inline(cells)")
    sliced = (
        in_slices(sliced.where("NOT row <=> owner"))
        .groupBy(*TASK, "col")
        .agg(_collect_cells("row"))
    )
    return unsliced.selectExpr("block", "0L AS slice", "col", "cells"), materialize(
        sliced
    )


def _replicate_to_slices(
    user_blocks: DataFrame, sliced_columns: DataFrame
) -> DataFrame:
    """Replicate each record to all slices of its block, or only to those with its `col` if set."""
    is_split = expr("slices > 1 AND col IS NOT NULL")
    replicated = user_blocks.where(~is_split).selectExpr(
        "*", "explode(sequence(0L, slices - 1)) AS slice"
    )
    routed = user_blocks.where(is_split).join(
        sliced_columns.select(*TASK, "col"), ["block", "col"]
    )
    return replicated.unionByName(routed).drop("col")


def _select_pattern_representatives(
    required_patterns: DataFrame,
    pattern_members: DataFrame,
    co_raters: DataFrame,
    count: int,
) -> DataFrame:
    """Return (block, slices, row) covering each required pattern's first `count` non-co-raters."""
    # Co-raters are nearly always sparse within a pattern, in which case only those among its
    # first members need to be skipped.
    prefix_size = get_tile_size(co_raters.sparkSession)
    prefix_count = count_if(F.col("place") <= prefix_size)
    skip_count = when(prefix_count + count <= prefix_size, prefix_count).otherwise(
        F.count("*")
    )
    skips_per_pattern = (
        co_raters.join(pattern_members, "row")
        .groupBy("block", *_PATTERN)
        .agg(skip_count.alias("in_the_way"))
    )
    required_patterns = required_patterns.join(
        skips_per_pattern, ["block", *_PATTERN], "left"
    )
    return (
        explode_range(
            required_patterns,
            f"least(group_size, coalesce(in_the_way, 0) + {count})",
            "place",
        )
        .join(pattern_members, [*_PATTERN, "place"])
        .join(co_raters, ["block", "row"], "left_anti")
        .select("block", "slices", "row")
    )


def _collect_cells(key: str) -> Column:
    return collect_list(struct(key, "stars")).alias("cells")
