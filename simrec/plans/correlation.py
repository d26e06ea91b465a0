"""User-user and business-business Pearson correlations, computed over co-rated entries."""

from pyspark.sql import DataFrame, SparkSession

from simrec.functions.hashing import HASHES_20, Banding
from simrec.operators.item_cf import LINK_RULE, correlate_lsh_pairs
from simrec.operators.neighbourhood import correlated_pairs
from simrec.operators.overlap import OverlapThreshold, measure_listed_pairs
from simrec.operators.user_cf import NEIGHBOUR_THRESHOLD, UserModel
from simrec.plans import inputs, sql
from simrec.plans.minhash import LSH_SIMILAR_PAIRS_SQL


def user_pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each user pair with at least 150 co-rated businesses."""
    return correlated_pairs(
        inputs.ratings(spark, data_dir), "user_id", NEIGHBOUR_THRESHOLD
    ).selectExpr(
        "user_id_1",
        "user_id_2",
        "common AS common_businesses",
        "correlation AS similarity",
    )


USER_PEARSON_PAIRS_SQL = f"""WITH {sql.RATINGS}, {sql.correlations("pairs", "user", 150)}
SELECT id_1 AS user_id_1, id_2 AS user_id_2, common AS common_businesses, s AS similarity
FROM pairs"""


def item_pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each business pair with at least 500 common raters."""
    threshold = OverlapThreshold(min_common=LINK_RULE.min_common)
    return correlated_pairs(
        inputs.ratings(spark, data_dir), "business_id", threshold
    ).selectExpr(
        "business_id_1",
        "business_id_2",
        "common AS common_users",
        "correlation AS similarity",
    )


ITEM_PEARSON_PAIRS_SQL = f"""WITH {sql.RATINGS}, {sql.correlations("pairs", "business", 500)}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, common AS common_users, s AS similarity
FROM pairs"""


def item_pearson_gated(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the positively correlated MinHash LSH pairs that meet the minimum support."""
    visits = inputs.read_visits(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    pairs = correlate_lsh_pairs(visits, ratings, Banding(HASHES_20)).where(
        "correlation > 0"
    )
    model = pairs.selectExpr(
        "business_id_1",
        "business_id_2",
        "jaccard",
        "common AS common_users",
        "correlation",
    )
    return inputs.write_and_reload(model, output_path, "item_model")


ITEM_PEARSON_GATED_SQL = f"""SELECT business_id_1, business_id_2, found.similarity AS jaccard,
    common_users, correlated.similarity AS correlation
FROM ({LSH_SIMILAR_PAIRS_SQL}) found
    JOIN ({ITEM_PEARSON_PAIRS_SQL}) correlated USING (business_id_1, business_id_2)
WHERE correlated.similarity > 0"""


def listed_pair_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed pair's correlation with no minimum support; null if no common raters."""
    pairs = inputs.listed_pairs(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    return measure_listed_pairs(
        pairs, ratings, "business_id", "user_id", "stars"
    ).selectExpr(
        "business_id_1",
        "business_id_2",
        "common AS common_users",
        "correlation AS similarity",
    )


LISTED_PAIR_PEARSON_SQL = f"""WITH {sql.RATINGS}, {sql.LISTED_PAIRS},
{sql.correlations("pairs", "business", 1)}
SELECT business_id_1, business_id_2, coalesce(common, 0) AS common_users, s AS similarity
FROM listed LEFT JOIN pairs ON id_1 = business_id_1 AND id_2 = business_id_2"""


def user_neighbour_model(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Save the user model and return each user's neighbours ranked by descending similarity."""
    model = UserModel.fit(inputs.ratings(spark, data_dir))
    with inputs.open_output_store(spark, output_path, "user_model").change() as txn:
        model.save(txn)
        return txn.replace("neighbours", model.neighbour_table())


USER_NEIGHBOUR_MODEL_SQL = f"""WITH {sql.RATINGS}, {sql.user_model("users")}
SELECT id AS user_id, neighbour_id,
    row_number() OVER (PARTITION BY id ORDER BY round(s, 9) DESC, neighbour_id)::INT AS place,
    s AS similarity, a.mean AS user_mean, b.mean AS neighbour_mean
FROM users_links JOIN users_means a ON a.user_id = id
    JOIN users_means b ON b.user_id = neighbour_id"""
