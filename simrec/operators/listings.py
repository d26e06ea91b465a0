"""Find, cluster and merge duplicate business listings by comparing their sets of raters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, max_by

from simrec.functions.measures import jaccard, to_ticks
from simrec.functions.validity import has_ids, is_valid_rating
from simrec.operators.components import component_roots
from simrec.operators.key_filter import split_by_bloom_filter, resolve_duplicates
from simrec.operators.matrix import SparseMatrix
from simrec.operators.overlap import (
    HALF_SHARED,
    OverlapThreshold,
    find_overlapping_rows,
)
from simrec.operators.pairs import select_pair_side, symmetrize_pairs
from simrec.operators.ranking import top_n_per_group
from simrec.operators.ratings import RATING_KEY, distinct_visits
from simrec.operators.skew import join_totals, split_join
from simrec.workspace import materialize


def build_rater_sets(ratings: DataFrame) -> SparseMatrix:
    """Represent each business as the set of users who rated it, ignoring the stars."""
    return SparseMatrix(materialize(distinct_visits(ratings)), "business_id", "user_id")


def as_similar_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """(business_id_1, business_id_2, similarity, *others) from pairs with sizes and `common`."""
    return pairs.select(
        "business_id_1", "business_id_2", jaccard().alias("similarity"), *extra_cols
    )


def cluster_listings(
    matrix: SparseMatrix, threshold: OverlapThreshold = HALF_SHARED
) -> DataFrame:
    """Return (business_id, group_id, group_size, raters) for every business.

    Each group is a connected component of the similarity graph, identified by its smallest
    business id.
    """
    roots = component_roots(find_overlapping_rows(matrix, threshold), "row")
    rows = matrix.rows.join(roots, "row", "left").withColumn(
        "root", coalesce("root", "row")
    )
    rows = materialize(rows.select("id", "row", "copies", "root"))
    groups = materialize(
        rows.groupBy("root").agg(
            F.min("id").alias("group_id"), F.sum("copies").alias("group_size")
        )
    )
    labelled = materialize(join_totals(rows.drop("id"), groups, ["root"], "group_size"))
    return join_totals(
        matrix.members.drop("copies"), labelled, ["row"], "copies"
    ).selectExpr("id AS business_id", "group_id", "group_size", "size AS raters")


def merge_listings(ratings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the latest rating per user and group, with the number of listings the user rated.

    `groups` must contain every business in `ratings`. Most ratings keep their business id and have
    no duplicate within their group, so they bypass the shuffle.
    """
    keys = ["user_id", "group_id"]

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_stars = max_by("stars", "line_no").alias("stars")
        listing_count = count_distinct("business_id").alias("listings")
        return df.repartition(*keys).groupBy(keys).agg(latest_stars, listing_count)

    valid = ratings.where(is_valid_rating()).select("line_no", *RATING_KEY, "stars")
    id_map = groups.where("business_id != group_id").select("business_id", "group_id")
    to_remap, unchanged = split_by_bloom_filter(valid, id_map, ["business_id"])
    remapped = join_totals(
        to_remap, id_map, ["business_id"], "raters", "left", all_totals=groups
    )
    combined = unchanged.unionByName(
        materialize(remapped), allowMissingColumns=True
    ).withColumns(
        {
            "group_id": coalesce("group_id", "business_id"),
            "listings": lit(1).cast("bigint"),
        }
    )
    return resolve_duplicates(combined, keys, deduplicate)


def match_newcomers(
    known_ratings: DataFrame,
    new_ratings: DataFrame,
    threshold: OverlapThreshold = HALF_SHARED,
) -> DataFrame:
    """Match businesses that appear only in `new_ratings` to similar known businesses."""
    known = known_ratings.where(has_ids()).select(RATING_KEY)
    known_ids = known.select("business_id").distinct()
    new_ids = new_ratings.where(has_ids()).select("business_id").distinct()
    new_ids = materialize(new_ids.join(known_ids, "business_id", "left_anti"))
    new = new_ratings.join(new_ids, "business_id", "left_semi").select(RATING_KEY)
    matrix = build_rater_sets(known.union(new))
    pairs = find_overlapping_rows(matrix, threshold, touching=new_ids)
    return matrix.id_pairs_between(pairs, new_ids).select(
        col("business_id_1").alias("new_business_id"),
        col("business_id_2").alias("known_business_id"),
        col("common").alias("common_users"),
        jaccard().alias("similarity"),
    )


def recommend_by_shared_raters(
    matrix: SparseMatrix, threshold: OverlapThreshold = HALF_SHARED, top_n: int = 10
) -> DataFrame:
    """Rank each user's unvisited businesses by their total similarity to the visited ones.

    Businesses that share a matrix row have identical raters, so scores are summed per matrix row.
    """
    pairs = find_overlapping_rows(matrix, threshold).where("row_1 != row_2")
    weights = materialize(
        symmetrize_pairs(matrix.with_copies(pairs), "row")
        .withColumn("pull", jaccard() * col("copies_1"))
        .selectExpr("row_1", "size_1", "row_2 AS row", "pull")
    )
    visits = matrix.entries_of(matrix.rows.join(weights, "row", "left_semi"))
    visits = materialize(visits.withColumnRenamed("key", "user_id"))
    sources = select_pair_side(visits, 1, "row", "size", shared=("user_id",))
    scores = (
        split_join(weights, sources, ["row_1"], "size_1")
        .groupBy("user_id", "row")
        .agg(F.sum("pull").alias("score"))
        .join(visits, ["user_id", "row"], "left_anti")
    )
    return rank_top_businesses(scores, matrix.members, top_n)


def rank_top_businesses(scores: DataFrame, members: DataFrame, top_n: int) -> DataFrame:
    """Rank (user_id, row, score, ...) into top-N lists (user_id, place, business_id, score, ...).

    Ties go to the smaller business id. Only each user's top rows are expanded to business ids.
    """
    score_desc = to_ticks("score").desc()
    top_rows = top_n_per_group(scores, ["user_id"], [score_desc, "row"], top_n).drop(
        "place"
    )
    first_ids = members.where(f"seat <= {top_n}").selectExpr("row", "id AS business_id")
    candidates = top_rows.join(first_ids, "row")
    ranked = top_n_per_group(
        candidates, ["user_id"], [score_desc, "business_id"], top_n
    )
    return ranked.select("user_id", "place", "business_id", *scores.columns[2:])
