"""Data profiling before a run: size, skew, and differences between the train and test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx, when

from simrec.functions.measures import pair_count
from simrec.functions.validity import has_ids
from simrec.operators.indexing import ID_KINDS, unpivot_ids
from simrec.operators.ratings import RATING_KEY
from simrec.operators.reports import one_row_each

# The rank error of an approximate quantile is at most the number of ids divided by this value.
QUANTILE_ACCURACY = 2_000

_KIND_ROWS = [{"kind": kind} for kind in ID_KINDS]


def matrix_profile(
    ratings: DataFrame, user_support: int, business_support: int
) -> DataFrame:
    """Return id counts, skew statistics and the number of rating pairs for each kind of id."""
    min_support = when(col("kind") == "user", user_support).otherwise(business_support)
    profile = (
        _count_rows_per_id(ratings)
        .groupBy("kind")
        .agg(
            count("*").alias("id_count"),
            F.sum("activity").alias("ratings"),
            F.max("activity").alias("max_ratings"),
            count_if(col("activity") == 1).alias("single_ids"),
            count_if(col("activity") >= min_support).alias("supported_ids"),
            F.sum(pair_count("activity")).alias("rating_pairs"),
        )
    )
    return one_row_each(_KIND_ROWS, profile, counts=profile.columns[1:])


def activity_quantiles(
    rows: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate quantiles of rows per id, by kind of id, without cleaning or sorting."""
    quantiles = percentile_approx(
        "activity", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    profile = (
        _count_rows_per_id(rows.where(has_ids()))
        .groupBy("kind")
        .agg(
            F.sum("activity").alias("row_count"),
            count("*").alias("id_count"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
    return one_row_each(_KIND_ROWS, profile, counts=["row_count", "id_count"])


def find_unmatched_ids(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Return the ids that occur only in train or only in test, with their row counts."""
    train = train_rows.select(*RATING_KEY, lit(True).alias("in_train"))
    test = test_rows.select(*RATING_KEY, lit(False).alias("in_train"))
    return (
        unpivot_ids(train.union(test), "in_train")
        .groupBy("kind", "id")
        .agg(count("*").alias("row_count"), count_if("in_train").alias("train_rows"))
        .where("train_rows IN (0, row_count)")
        .select(
            "kind",
            "id",
            when(col("train_rows") > 0, "train_only")
            .otherwise("test_only")
            .alias("side"),
            "row_count",
        )
    )


def find_leaked_rows(ratings: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Return the test rows whose (user, business) key also appears in the training ratings."""
    return (
        test_rows.withColumnRenamed("stars", "test_stars")
        .join(
            ratings.select(*RATING_KEY, col("stars").alias("train_stars")), RATING_KEY
        )
        .select(
            "line_no",
            *RATING_KEY,
            "test_stars",
            "train_stars",
            (col("test_stars") == col("train_stars")).alias("same_stars"),
        )
    )


def _count_rows_per_id(rows: DataFrame) -> DataFrame:
    return unpivot_ids(rows).groupBy("kind", "id").agg(count("*").alias("activity"))
