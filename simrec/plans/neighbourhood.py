"""Predictions and recommendations from user-based and item-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession

from simrec.functions.hashing import HASHES_20, Banding
from simrec.operators.item_cf import ItemModel
from simrec.operators.neighbourhood import NEAREST_TEN
from simrec.operators.on_demand import predict_on_demand
from simrec.operators.user_cf import UserModel
from simrec.plans import inputs, sql
from simrec.plans.preparation import IUF_WEIGHTED_RATINGS_SQL

_PREDICTED = "line_no, user_id, business_id, stars, prediction"


def user_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default user-based prediction and its neighbour count for each test row."""
    return UserModel.fit(inputs.ratings(spark, data_dir)).predict(
        inputs.held_out(spark, data_dir)
    )


USER_CF_PREDICTIONS_SQL = f"""WITH {sql.RATINGS}, {sql.HELD_OUT}, {sql.USER_CF}
SELECT {_PREDICTED}, neighbours FROM user_cf"""


def user_cf_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbours that contribute to each user-based prediction, with their weights."""
    model = UserModel.fit(inputs.ratings(spark, data_dir))
    return model.explain(inputs.held_out(spark, data_dir)).drop(
        "user_id", "business_id", "stars"
    )


USER_CF_EXPLANATIONS_SQL = f"""WITH {sql.RATINGS}, {sql.HELD_OUT}, {sql.USER_CF}
SELECT line_no, place, neighbour_id, s AS similarity, neighbour_stars, neighbour_mean,
    s / sum(s) OVER (PARTITION BY line_no) AS weight
FROM held_out JOIN user_cf_votes USING (user_id, business_id)"""


def user_cf_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the 10 most similar neighbours instead of the default 11 least similar."""
    model = UserModel.fit(inputs.ratings(spark, data_dir))
    return model.predict(inputs.held_out(spark, data_dir), NEAREST_TEN)


USER_CF_NEAREST_SQL = f"""WITH {sql.RATINGS}, {sql.HELD_OUT}, {sql.user_model("users")},
{sql.user_cf("nearest", "users", limit=10, order="DESC")}
SELECT {_PREDICTED}, neighbours FROM nearest"""


def user_cf_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the top 10 raters by correlation, of any sign and with no minimum overlap."""
    return predict_on_demand(
        inputs.ratings(spark, data_dir), inputs.held_out(spark, data_dir)
    )


USER_CF_ON_DEMAND_SQL = f"""WITH {sql.RATINGS}, {sql.HELD_OUT}, {sql.means()},
raters AS (
    SELECT DISTINCT t.user_id, business_id, r.user_id AS rater, r.stars - mean AS deviation
    FROM held_out t JOIN ratings r USING (business_id) JOIN means m ON m.user_id = r.user_id
    WHERE r.user_id <> t.user_id),
correlated AS (
    SELECT p.user_id, rater, {sql.pearson("a.stars", "b.stars")} AS s
    FROM (SELECT DISTINCT user_id, rater FROM raters) p JOIN ratings a ON a.user_id = p.user_id
        JOIN ratings b ON b.user_id = rater AND b.business_id = a.business_id
    GROUP BY p.user_id, rater),
chosen AS (
    SELECT * FROM raters JOIN correlated USING (user_id, rater) QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY round(s, 9) DESC, rater) <= 10),
shifts AS (
    SELECT user_id, business_id, sum(s * deviation) / nullif(sum(abs(s)), 0) AS shift
    FROM chosen GROUP BY user_id, business_id)
SELECT line_no, user_id, business_id, stars, coalesce(mean, 3.5) + coalesce(shift, 0) AS prediction
FROM held_out LEFT JOIN means USING (user_id) LEFT JOIN shifts USING (user_id, business_id)"""


def user_cf_iuf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict using IUF-weighted user correlations, which upweight rarely rated businesses."""
    model = UserModel.fit(inputs.ratings(spark, data_dir), by_rarity=True)
    return model.predict(inputs.held_out(spark, data_dir)).drop("neighbours")


USER_CF_IUF_SQL = f"""WITH weighted AS ({IUF_WEIGHTED_RATINGS_SQL}), {sql.HELD_OUT},
{sql.user_model("users", "weighted", value="weighted_stars")},
{sql.user_cf("user_cf", "users", "weighted")}
SELECT {_PREDICTED} FROM user_cf"""


def item_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default item-based prediction and its neighbour count for each test row."""
    return ItemModel.fit(inputs.ratings(spark, data_dir)).predict(
        inputs.held_out(spark, data_dir)
    )


ITEM_CF_PREDICTIONS_SQL = f"""WITH {sql.RATINGS}, {sql.HELD_OUT}, {sql.ITEM_CF}
SELECT {_PREDICTED}, neighbours::INT AS neighbours FROM item_cf"""


def item_cf_minhash_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item-based predictions using only LSH candidate pairs from the 10 fixed bands."""
    model = ItemModel.fit(inputs.ratings(spark, data_dir), banding=Banding(HASHES_20))
    return model.predict(inputs.held_out(spark, data_dir))


ITEM_CF_MINHASH_GATED_SQL = f"""WITH {sql.RATINGS}, {sql.HELD_OUT},
{sql.visits_cte("visits", "ratings")}, {sql.correlations("supported", "business", 500)},
pairs AS (SELECT *, id_1 AS business_id_1, id_2 AS business_id_2 FROM supported),
{sql.banded_pairs_cte(HASHES_20)},
{sql.links("gated_links", "banded", "jaccard >= 0.5 AND first_band IS NOT NULL")},
{sql.means("gated_means")}, {sql.item_cf("item_cf", "gated")}
SELECT {_PREDICTED}, neighbours::INT AS neighbours FROM item_cf"""


def item_cf_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the user's ratings of neighbour businesses only, falling back to their mean."""
    model = ItemModel.fit(inputs.ratings(spark, data_dir))
    return model.predict_from_links(inputs.held_out(spark, data_dir))


ITEM_CF_NEIGHBOURS_SQL = f"""WITH {sql.RATINGS}, {sql.HELD_OUT}, {sql.item_model("items")},
chosen AS (
    SELECT t.line_no, s, r.stars
    FROM held_out t JOIN items_links ON id = t.business_id
        JOIN ratings r ON r.user_id = t.user_id AND r.business_id = neighbour_id
    QUALIFY row_number() OVER (PARTITION BY t.line_no ORDER BY round(s, 9), neighbour_id) <= 11),
scores AS (
    SELECT line_no, sum(s * stars) / sum(s) AS score, count(*) AS used FROM chosen GROUP BY line_no)
SELECT line_no, user_id, business_id, stars, coalesce(score, mean, 3.5) AS prediction,
    coalesce(used, 0)::INT AS neighbours
FROM held_out LEFT JOIN items_means USING (user_id) LEFT JOIN scores USING (line_no)"""


def user_cf_recommendations(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write each user's top 10 unrated businesses, scored by their nearest neighbours' ratings."""
    recommendations = UserModel.fit(inputs.ratings(spark, data_dir)).recommend()
    return inputs.write_and_reload(recommendations, output_path, "recommendations")


USER_CF_RECOMMENDATIONS_SQL = f"""WITH {sql.RATINGS}, {sql.user_model("users")},
unrated AS (
    SELECT id AS user_id, business_id FROM users_links JOIN ratings ON user_id = neighbour_id
    EXCEPT SELECT user_id, business_id FROM ratings),
{sql.user_cf("nearest", "users", requests="unrated", limit=10, order="DESC")}
{sql.select_top_ten("(SELECT user_id, business_id, prediction AS score FROM nearest)")}"""


def item_cf_recommendations(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write each user's top 10 unrated businesses, scored by their ratings of similar ones."""
    recommendations = ItemModel.fit(inputs.ratings(spark, data_dir)).recommend()
    return inputs.write_and_reload(recommendations, output_path, "recommendations")


ITEM_CF_RECOMMENDATIONS_SQL = f"""WITH {sql.RATINGS}, {sql.item_model("items")},
scores AS (
    SELECT user_id, id AS business_id, sum(s * stars) / sum(s) AS score, count(*) AS links
    FROM ratings JOIN items_links ON neighbour_id = ratings.business_id GROUP BY user_id, id)
{sql.select_top_ten("scores ANTI JOIN ratings USING (user_id, business_id)", "links")}"""
