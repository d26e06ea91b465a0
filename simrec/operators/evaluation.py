"""Evaluation metrics for rating predictions, similar pairs and recommendation lists."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    sign,
    try_divide,
    when,
)

from simrec.functions.measures import rmse, squared_error, total
from simrec.functions.validity import is_valid_rating
from simrec.operators.key_filter import sparse_left_join
from simrec.operators.matrix import SparseMatrix
from simrec.operators.neighbourhood import DEFAULT_STARS
from simrec.operators.overlap import OverlapThreshold, find_overlapping_rows
from simrec.operators.pairs import distinct_pairs, canonicalize_pairs
from simrec.operators.ranking import add_row_numbers, top_n_per_group
from simrec.operators.ratings import RATING_KEY, mean_stars
from simrec.operators.reports import one_row_each
from simrec.operators.skew import explode_range, join_totals
from simrec.workspace import materialize

# Minimum held-out rating for a business to count as relevant to a user.
MIN_RELEVANT_STARS = 4.0


def error_summary(predictions: DataFrame) -> DataFrame:
    """Aggregate `stars` and `prediction` into a single row of (test_rows, mse, rmse)."""
    return predictions.agg(
        count("*").alias("test_rows"),
        avg(squared_error()).alias("mse"),
        rmse().alias("rmse"),
    )


def attach_predictions(
    held_out: DataFrame, predictions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join predictions to the held-out rows, averaging duplicate predictions for the same key."""
    mean_predictions = predictions.groupBy(RATING_KEY).agg(
        avg("prediction").alias("prediction")
    )
    return held_out.join(materialize(mean_predictions.dropna()), RATING_KEY, how)


def evaluate_predictions(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return one row with matched and unmatched pair counts, and the error on matched pairs.

    `actuals` must have one rating per user and business.
    """
    is_predicted = col("prediction").isNotNull()
    is_rated = col("stars").isNotNull()
    return attach_predictions(
        actuals.select(*RATING_KEY, "stars"), predictions, "full"
    ).agg(
        count_if(is_predicted & is_rated).alias("matched_pairs"),
        count_if(~is_rated).alias("predicted_only"),
        count_if(~is_predicted).alias("rated_only"),
        avg(squared_error()).alias("mse"),
        rmse().alias("rmse"),
    )


def baseline_errors(ratings: DataFrame, held_out: DataFrame) -> DataFrame:
    """Compute the RMSE of the default rating and the global, user and business means in one pass."""
    baselines = held_out.withColumns(
        {
            "constant": lit(DEFAULT_STARS),
            "global_mean": lit(ratings.agg(avg("stars")).first()[0]).cast("double"),
        }
    )
    for kind in ("user", "business"):
        means = materialize(mean_stars(ratings, f"{kind}_id"))
        baselines = join_totals(baselines, means, [f"{kind}_id"], "ratings", "left")
        baselines = baselines.withColumnRenamed("mean_stars", f"{kind}_mean").drop(
            "ratings"
        )
    predictors = ["constant", "global_mean", "user_mean", "business_mean"]
    errors = (
        baselines.unpivot("stars", predictors, "predictor", "guess")
        .withColumn("prediction", coalesce("guess", lit(DEFAULT_STARS)))
        .groupBy("predictor")
        .agg(
            count("*").alias("test_rows"),
            count_if(col("guess").isNull()).alias("fallback_rows"),
            rmse().alias("rmse"),
        )
    )
    report_keys = [{"predictor": name} for name in predictors]
    return one_row_each(report_keys, errors, counts=["test_rows", "fallback_rows"])


def errors_by_cold_start(
    predictions: Mapping[str, DataFrame], ratings: DataFrame
) -> DataFrame:
    """Segment each predictor's error by whether the user and the business appear in `ratings`."""
    all_predictions = materialize(
        union_with_labels(predictions, "predictor", *RATING_KEY, "stars", "prediction")
    )
    flagged = all_predictions
    for id_col in RATING_KEY:
        test_ids, train_ids = (
            df.select(id_col).distinct() for df in (all_predictions, ratings)
        )
        unseen_ids = test_ids.join(train_ids, id_col, "left_anti").withColumn(
            f"new_{id_col}", lit(True)
        )
        flagged = sparse_left_join(flagged, materialize(unseen_ids), [id_col])
    is_new_user, is_new_business = (
        expr(f"new_{id_col} OR {id_col} IS NULL") for id_col in RATING_KEY
    )
    segment = (
        when(is_new_user & is_new_business, "both_new")
        .when(is_new_user, "new_user")
        .when(is_new_business, "new_business")
        .otherwise("known")
    )
    return flagged.groupBy("predictor", segment.alias("segment")).agg(
        count("*").alias("test_rows"),
        rmse().alias("rmse"),
        expr("avg(abs(prediction - stars))").alias("mae"),
    )


def evaluate_pairs(
    predicted_pairs: DataFrame, true_pairs: DataFrame, id_col: str = "business_id"
) -> DataFrame:
    """Compute the precision and recall of unordered pairs against the ground truth."""
    predicted = distinct_pairs(predicted_pairs, id_col).withColumn("found", lit(1))
    actual = distinct_pairs(true_pairs, id_col).withColumn("truth", lit(1))
    joined = predicted.join(actual, [f"{id_col}_1", f"{id_col}_2"], "full")
    return _precision_and_recall(joined.withColumn("hit", col("found") * col("truth")))


def evaluate_pairs_against_rule(
    predicted_pairs: DataFrame, matrix: SparseMatrix, threshold: OverlapThreshold
) -> DataFrame:
    """Compute the precision and recall of `predicted_pairs` against all pairs meeting `threshold`.

    Ground-truth pairs are counted between matrix rows and never expanded into id pairs.
    """
    true_pairs = materialize(
        find_overlapping_rows(matrix, threshold).select("row_1", "row_2")
    )
    pairs = distinct_pairs(predicted_pairs, matrix.id)
    for side in (1, 2):
        members = matrix.members.selectExpr(
            f"id AS {matrix.id}_{side}", f"row AS row_{side}", "size"
        )
        pairs = join_totals(
            pairs, members, [f"{matrix.id}_{side}"], "size", "left"
        ).drop("size")
    hit_flags = canonicalize_pairs(true_pairs, "row").withColumn("hit", lit(1))
    flagged_pairs = canonicalize_pairs(pairs.select(true_pairs.columns), "row").join(
        hit_flags, true_pairs.columns, "left"
    )
    return _precision_and_recall(
        flagged_pairs.selectExpr("1 AS found", "hit", "0 AS truth").union(
            matrix.with_weight(true_pairs).selectExpr("0", "0", "weight")
        )
    )


def get_relevant_items(held_out: DataFrame) -> DataFrame:
    """Return distinct user-business pairs with a valid rating of at least `MIN_RELEVANT_STARS`."""
    relevant = held_out.where(is_valid_rating() & (col("stars") >= MIN_RELEVANT_STARS))
    return relevant.select(RATING_KEY).distinct()


def recommend_most_popular(
    ratings: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Recommend the most-rated businesses that each user has not rated, as a popularity baseline.

    `users` has (user_id, ratings). Each user's candidates are limited to the top `ratings + top_n`.
    """
    popularity = ratings.groupBy("business_id").count()
    popularity = add_row_numbers(
        popularity, [desc("count"), "business_id"], "position", start=1
    )
    candidate_ranks = explode_range(
        users.select("user_id", "ratings"), f"ratings + {top_n}", "position"
    )
    unrated = candidate_ranks.join(popularity, "position").join(
        ratings, RATING_KEY, "left_anti"
    )
    return top_n_per_group(unrated, ["user_id"], ["position"], top_n).select(
        *RATING_KEY, "place"
    )


def evaluate_recommendations(
    recommendations: Mapping[str, DataFrame], relevant_items: DataFrame
) -> DataFrame:
    """Compute ranking metrics per recommender, over users with recommendations and relevant items.

    `hit_rate` is the fraction of these users with at least one hit. `reciprocal_rank` is the mean
    reciprocal rank (MRR) of their first hit.
    """
    relevant_items = materialize(relevant_items)
    relevant_counts = materialize(
        relevant_items.groupBy("user_id").agg(count("*").alias("favourites"))
    )
    per_user = (
        union_with_labels(recommendations, "recommender", *RATING_KEY, "place")
        .join(relevant_counts, "user_id")
        .join(relevant_items.withColumn("hit", lit(1)), RATING_KEY, "left")
        .groupBy("recommender", "user_id", "favourites")
        .agg(
            count("*").alias("entries"),
            count("hit").alias("hits"),
            expr("coalesce(max(hit / place), 0)").alias("reciprocal_rank"),
        )
    )
    metrics = per_user.groupBy("recommender").agg(
        count("*").alias("judged_users"),
        F.sum("hits").alias("hits"),
        (F.sum("hits") / F.sum("entries")).alias("list_precision"),
        (F.sum("hits") / F.sum("favourites")).alias("list_recall"),
        avg(sign("hits")).alias("hit_rate"),
        avg("reciprocal_rank").alias("reciprocal_rank"),
    )
    report_keys = [{"recommender": name} for name in recommendations]
    return one_row_each(report_keys, metrics, counts=["judged_users", "hits"])


def union_with_labels(
    tables: Mapping[str, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    """Union the `columns` of several tables, recording each table's name in `label_col`."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), *columns) for name, df in tables.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def _precision_and_recall(pair_counts: DataFrame) -> DataFrame:
    true_positives = total("hit")
    num_predicted = total("found")
    num_actual = total("truth")
    return pair_counts.agg(
        true_positives.alias("true_positives"),
        (num_predicted - true_positives).alias("false_positives"),
        (num_actual - true_positives).alias("false_negatives"),
        try_divide(true_positives, num_predicted).alias("pair_precision"),
        try_divide(true_positives, num_actual).alias("pair_recall"),
    )
