"""Queries that clean, index, split and profile the ratings."""

from pyspark.sql import DataFrame, SparkSession

from simrec.jobs.prediction import write_holdout
from simrec.operators import profiling
from simrec.operators.indexing import EncodedRatings, index_ids
from simrec.operators.item_cf import LINK_RULE
from simrec.operators.ratings import (
    clean_ratings,
    mean_stars,
    rater_counts,
    aggregate_rating_versions,
    apply_iuf_weights,
)
from simrec.operators.user_cf import NEIGHBOUR_THRESHOLD
from simrec.plans import inputs, sql
from simrec.sources.tables import read_table
from simrec.workspace import new_output_path


def dedupe_ratings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the latest valid rating per (user, business), with statistics across its versions."""
    deduplicated = aggregate_rating_versions(
        read_table(spark, data_dir, "train_ratings")
    )
    return inputs.write_and_reload(deduplicated, output_path, "ratings")


DEDUPE_RATINGS_SQL = f"""SELECT user_id, business_id, max(line_no) AS line_no,
    arg_max(t.stars, t.line_no) AS stars, count(*) AS versions, avg(t.stars) AS mean_stars,
    max(t.stars) AS max_stars
FROM train_ratings t WHERE {sql.IS_RATING} GROUP BY user_id, business_id"""


def dense_id_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write a dense, deterministic index of user and business ids in the training and test sets."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("train_ratings", "test_ratings")
    )
    return inputs.write_and_reload(
        index_ids(train.union(test)), output_path, "id_index"
    )


DENSE_ID_INDEX_SQL = f"""WITH all_rows AS (FROM train_ratings UNION ALL FROM test_ratings),
{sql.ids_by_kind_cte("ids", "all_rows")}
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
FROM ids GROUP BY kind, id"""


def encode_ratings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the ratings with integer-encoded ids, then read them back and decode the ids."""
    encoded = EncodedRatings.of(inputs.ratings(spark, data_dir))
    with inputs.open_output_store(
        spark, output_path, "encoded_ratings"
    ).change() as txn:
        stored = EncodedRatings(
            txn.replace("encoded_ratings", encoded.ratings),
            txn.replace("users", encoded.users),
            txn.replace("businesses", encoded.businesses),
        )
    return stored.decoded()


ENCODE_RATINGS_SQL = f"""WITH {sql.RATINGS}
SELECT user_id, business_id, stars, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
    dense_rank() OVER (ORDER BY business_id) - 1 AS business_idx
FROM ratings"""


def user_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count and mean rating, as used by the neighbourhood models."""
    return mean_stars(
        clean_ratings(read_table(spark, data_dir, "train_ratings")), "user_id"
    )


USER_RATING_MEANS_SQL = f"""WITH {sql.RATINGS}
SELECT user_id, count(*) AS ratings, avg(stars) AS mean_stars FROM ratings GROUP BY user_id"""


def business_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rater count, valid rating count and mean rating."""
    return rater_counts(read_table(spark, data_dir, "train_ratings"))


BUSINESS_RATER_COUNTS_SQL = f"""WITH {sql.RATINGS}, {sql.VISITS}
SELECT business_id, count(*) AS raters, count(stars) AS ratings, avg(stars) AS mean_stars
FROM visits LEFT JOIN ratings USING (user_id, business_id) GROUP BY business_id"""


def iuf_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the ratings by inverse user frequency (IUF) to downweight popular businesses."""
    return apply_iuf_weights(inputs.ratings(spark, data_dir))


IUF_WEIGHTED_RATINGS_SQL = f"""WITH {sql.RATINGS}
SELECT user_id, business_id, stars, count(*) OVER (PARTITION BY business_id) AS raters,
    stars * ln((SELECT count(DISTINCT user_id) FROM ratings) / raters) AS weighted_stars
FROM ratings"""


def cold_start_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and businesses that appear only in the training set or only in the test set."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("train_ratings", "test_ratings")
    )
    return profiling.find_unmatched_ids(train, test)


COLD_START_IDS_SQL = f"""WITH {sql.ids_by_kind_cte("train", "train_ratings")},
{sql.ids_by_kind_cte("test", "test_ratings")}
SELECT kind, id, 'train_only' AS side, count(*) AS row_count
FROM train ANTI JOIN test USING (kind, id) GROUP BY kind, id
UNION ALL
SELECT kind, id, 'test_only', count(*)
FROM test ANTI JOIN train USING (kind, id) GROUP BY kind, id"""


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test rows already rated in the training set. This leakage understates measured error."""
    return profiling.find_leaked_rows(
        inputs.ratings(spark, data_dir), inputs.held_out(spark, data_dir)
    )


TRAIN_TEST_OVERLAP_SQL = f"""WITH {sql.RATINGS}, {sql.HELD_OUT}
SELECT t.line_no, user_id, business_id, t.stars AS test_stars, r.stars AS train_stars,
    t.stars = r.stars AS same_stars
FROM held_out t JOIN ratings r USING (user_id, business_id)"""


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating matrix's size, skew and pair counts to help plan a similarity job."""
    ratings = clean_ratings(read_table(spark, data_dir, "train_ratings"))
    return profiling.matrix_profile(
        ratings, NEIGHBOUR_THRESHOLD.min_common, LINK_RULE.min_common
    )


RATING_MATRIX_PROFILE_SQL = f"""WITH {sql.RATINGS}, {sql.KINDS}, {sql.ids_by_kind_cte("ids", "ratings")}
SELECT kind, count(n) AS id_count, coalesce(sum(n), 0)::BIGINT AS ratings,
    coalesce(max(n), 0) AS max_ratings, count(*) FILTER (n = 1) AS single_ids,
    count(*) FILTER (n >= CASE kind WHEN 'user' THEN 150 ELSE 500 END) AS supported_ids,
    coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS rating_pairs
FROM kinds LEFT JOIN (SELECT kind, count(*) AS n FROM ids GROUP BY kind, id) USING (kind)
GROUP BY kind"""


def approx_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user and business counts and activity quantiles for choosing support thresholds."""
    return profiling.activity_quantiles(read_table(spark, data_dir, "train_ratings"))


def holdout_split(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Hold out 20% of each user's ratings and write both splits as rating files."""
    output_path = output_path or new_output_path(spark, "holdout")
    return write_holdout(inputs.ratings(spark, data_dir), output_path).rows
