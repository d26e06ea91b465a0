"""Exact Jaccard similarity for businesses and users, and the queries built on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from simrec.functions.measures import jaccard
from simrec.operators.cooccurrence import most_similar_ids
from simrec.operators.evaluation import evaluate_pairs_against_rule
from simrec.operators.listings import (
    cluster_listings,
    merge_listings,
    recommend_by_shared_raters,
)
from simrec.operators.matrix import SparseMatrix
from simrec.operators.overlap import (
    HALF_SHARED,
    measure_listed_pairs,
    find_overlapping_ids,
)
from simrec.plans import inputs, sql
from simrec.sources.tables import read_table

# Exclude users who rated fewer businesses than this, as small sets produce spurious matches.
ACTIVE_USER_BUSINESSES = 20


def exact_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all business pairs with a Jaccard similarity of at least 0.5."""
    return find_overlapping_ids(
        inputs.read_business_sets(spark, data_dir), HALF_SHARED
    ).selectExpr(
        "business_id_1",
        "business_id_2",
        "common AS common_users",
        "jaccard AS similarity",
    )


EXACT_SIMILAR_PAIRS_SQL = f"""WITH {sql.SET_PAIRS}
SELECT business_id_1, business_id_2, common AS common_users, similarity
FROM pairs WHERE similarity >= 0.5"""


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active users who rated largely the same businesses, such as duplicate accounts."""
    visits = inputs.read_visits(spark, data_dir)
    user_sets = SparseMatrix(
        visits, "user_id", "business_id", min_size=ACTIVE_USER_BUSINESSES
    )
    return find_overlapping_ids(user_sets, HALF_SHARED).selectExpr(
        "user_id_1", "user_id_2", "common AS common_businesses", "jaccard AS similarity"
    )


SIMILAR_USERS_SQL = f"""WITH {sql.VISITS},
active AS (FROM visits QUALIFY count(*) OVER (PARTITION BY user_id) >= 20),
{sql.set_pairs("pairs", "active", "user")}
SELECT user_id_1, user_id_2, common AS common_businesses, similarity
FROM pairs WHERE similarity >= 0.5"""


def listed_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed pair's exact Jaccard similarity. Unknown businesses have zero raters."""
    pairs = inputs.listed_pairs(spark, data_dir)
    visits = inputs.read_visits(spark, data_dir)
    return measure_listed_pairs(pairs, visits, "business_id", "user_id").select(
        "business_id_1",
        "business_id_2",
        col("size_1").alias("raters_1"),
        col("size_2").alias("raters_2"),
        col("common").alias("common_users"),
        jaccard().alias("similarity"),
    )


LISTED_PAIR_JACCARD_SQL = f"""WITH {sql.SET_PAIRS}, {sql.LISTED_PAIRS},
sizes AS (SELECT business_id, count(*) AS n FROM visits GROUP BY business_id)
SELECT business_id_1, business_id_2, coalesce(a.n, 0) AS raters_1, coalesce(b.n, 0) AS raters_2,
    coalesce(common, 0) AS common_users,
    common_users / nullif(raters_1 + raters_2 - common_users, 0) AS similarity
FROM listed LEFT JOIN pairs USING (business_id_1, business_id_2)
    LEFT JOIN sizes a ON a.business_id = business_id_1
    LEFT JOIN sizes b ON b.business_id = business_id_2"""


def listed_pair_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the listed pairs against the ground-truth similar pairs."""
    pairs = read_table(spark, data_dir, "listed_pairs")
    return evaluate_pairs_against_rule(
        pairs, inputs.read_business_sets(spark, data_dir), HALF_SHARED
    )


LISTED_PAIR_QUALITY_SQL = f"""WITH {sql.SET_PAIRS}, {sql.LISTED_PAIRS},
true_pairs AS (SELECT * FROM pairs WHERE similarity >= 0.5)
{sql.precision_and_recall("listed NATURAL JOIN true_pairs", "listed", "true_pairs")}"""


def top_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 10 nearest neighbours by Jaccard similarity of their rater sets."""
    return most_similar_ids(inputs.read_business_sets(spark, data_dir), length=10)


TOP_SIMILAR_BUSINESSES_SQL = f"""WITH {sql.SET_PAIRS}, {sql.SYMMETRIC_PAIRS}
SELECT business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, similar_id)::INT AS place,
    similar_id, similarity
FROM directed QUALIFY place <= 10"""


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into connected components of the similarity graph, excluding singletons."""
    groups = cluster_listings(inputs.read_business_sets(spark, data_dir))
    return groups.where("group_size > 1").select(
        "business_id", "group_id", "group_size"
    )


_GROUPS_SQL = f"""RECURSIVE {sql.SET_PAIRS}, {sql.SYMMETRIC_PAIRS},
joins AS MATERIALIZED (SELECT * FROM directed WHERE similarity >= 0.5),
reached(business_id, origin) AS (
    SELECT business_id, business_id FROM joins
    UNION SELECT similar_id, origin FROM reached JOIN joins USING (business_id)
    WHERE origin < similar_id),
grouped AS (SELECT business_id, min(origin) AS group_id FROM reached GROUP BY business_id)"""

SIMILAR_BUSINESS_GROUPS_SQL = f"""WITH {_GROUPS_SQL}
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped"""


def merge_similar_listings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the ratings with each group of similar listings merged into one business."""
    groups = cluster_listings(inputs.read_business_sets(spark, data_dir))
    with inputs.open_output_store(
        spark, output_path, "merged_listings"
    ).change() as txn:
        groups = txn.replace("business_groups", groups)
        merged = merge_listings(read_table(spark, data_dir, "train_ratings"), groups)
        return txn.replace("merged_ratings", merged)


MERGE_SIMILAR_LISTINGS_SQL = f"""WITH {_GROUPS_SQL}
SELECT user_id, coalesce(group_id, business_id) AS group_id, arg_max(stars, line_no) AS stars,
    count(DISTINCT business_id) AS listings
FROM train_ratings LEFT JOIN grouped USING (business_id) WHERE {sql.IS_RATING} GROUP BY 1, 2"""


def shared_rater_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unvisited businesses per user by total Jaccard similarity to visited ones."""
    return recommend_by_shared_raters(inputs.read_business_sets(spark, data_dir))


SHARED_RATER_RECOMMENDATIONS_SQL = f"""WITH {sql.SET_PAIRS}, {sql.SYMMETRIC_PAIRS},
scores AS (
    SELECT user_id, similar_id AS business_id, sum(similarity) AS score
    FROM visits JOIN directed USING (business_id) WHERE similarity >= 0.5 GROUP BY 1, 2)
{sql.select_top_ten("scores ANTI JOIN visits USING (user_id, business_id)")}"""
